"""The scheduled job end to end: fetch every listing up to known stars, land it, load it, build the layers.

All state lives in one folder, so each run starts where the last one ended:

    raw_stars          the raw table, partitioned by repository; a run rewrites only those it crawls
    cursors            each repository's newest star in the table that the first run started from
    batch_<n>/crawls   the crawls that a call of the job found new, and their turn
    batch_<n>/turn_<t> what one run did: answers landed, records kept, repositories merged, and its report
    batch_<n>/steps    freshness and layer tests after the batch

Crawls of one repository are applied one after another. Crawls of different repositories share
neither keys nor cursors, so a run takes the next one of each at once.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import quality
from starledger.operators.incremental import EPOCH, RAW_COLUMNS
from starledger.operators.walks import WHOLE_ENDS, follow_walks, kept_records, listed_crawls, received_answers
from starledger.plans.common import raw_stars
from starledger.plans.daily_jobs import GATED_STEPS, STEP_SCHEMA, gated_build_steps
from starledger.plans.ingest_jobs import HOME, in_homes, page_record_winners, replayed_raw, stage_batch, stage_homes, stored_by_home
from starledger.session import new_run_dir
from starledger.sources.tables import is_written, overwrite_partitions, read_table, write_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = ("crawl_id bigint, repo_name string, started_at timestamp, cursor_before timestamp, responses bigint, records bigint, "
                 "inserted bigint, replaced bigint, ended string")


# Repositories are dealt over this many partitions at most, however many are tracked.
HOMES = 4096


def _home():
    """The partition of a row's repository."""
    return F.pmod(F.xxhash64("repo_name"), F.lit(HOMES))


def _reports(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The reports of all runs so far."""
    paths, batch = [], 0
    while is_written(spark, f"{state_dir}/batch_{batch}/crawls"):
        turn = 1
        while is_written(spark, f"{state_dir}/batch_{batch}/turn_{turn}/report"):
            paths.append(f"{state_dir}/batch_{batch}/turn_{turn}/report")
            turn += 1
        batch += 1
    return spark.read.parquet(*paths) if paths else None


def _cursors(spark: SparkSession, state_dir: str) -> DataFrame:
    """(repo_name, cursor_before): the newest star that no interrupted walk can have left others behind."""
    known, reports = spark.read.parquet(f"{state_dir}/cursors"), _reports(spark, state_dir)
    if reports is not None:
        known = known.unionByName(reports.filter(F.col("ended").isin(*WHOLE_ENDS)).select("repo_name", F.col("newest").alias("cursor_before")))
    return known.groupBy("repo_name").agg(F.max("cursor_before").alias("cursor_before"))


def _run(spark: SparkSession, answers: DataFrame, crawls: DataFrame, state_dir: str, step_dir: str) -> None:
    """Fetch, land and load one crawl per repository. After a stop, every part is done again or taken as written.

    The crawls are stored with their cursors first: their size then tells that they can be broadcast to the answers.
    """
    crawls = write_table(crawls.join(_cursors(spark, state_dir), "repo_name", "left"), f"{step_dir}/crawls")
    landing, staged = f"{step_dir}/landing", f"{step_dir}/merged"
    if is_written(spark, staged):
        # Stopped while the homes were swapped in: the staged ones are complete.
        followed, kept, batch, merged = (spark.read.parquet(f"{step_dir}/{n}") for n in ("followed", "kept", "batch", "merged"))
    else:
        answers = answers.join(crawls.select("crawl_id"), "crawl_id", "left_semi")
        followed = write_table(follow_walks(answers, crawls), f"{step_dir}/followed")
        landed = write_table(received_answers(answers, followed), landing)
        kept = write_table(kept_records(landed, followed), f"{step_dir}/kept")
        # Joined before the winners are picked, so that looking for their keys alone needs no other columns.
        loaded = kept.filter(F.col("login").isNotNull()).join(crawls.select("crawl_id", F.col("started_at").alias("loaded_at")), "crawl_id")
        winners = page_record_winners(loaded)
        stored = stored_by_home(spark, f"{state_dir}/raw_stars")
        crawled = {r[0] for r in crawls.select(_home()).distinct().collect()}
        batch, touched = stage_batch(stored.filter(in_homes(crawled)), winners.select(*RAW_COLUMNS, _home().alias(HOME)), step_dir)
        merged = stage_homes(stored, batch, set(touched), step_dir)
    if merged:
        overwrite_partitions(merged, f"{state_dir}/raw_stars", HOME)
    walked = followed.groupBy("crawl_id").agg(F.sum("received").alias("responses"), F.max("ended").alias("ended"))
    records = kept.groupBy("crawl_id").agg(F.count("login").alias("records"), F.max("starred_at").alias("newest"))
    keys = batch.groupBy("repo_name").agg(F.count_if(~F.col("stored")).alias("inserted"), F.count_if("stored").alias("replaced"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    report = crawls.join(walked, "crawl_id", "left").join(records, "crawl_id", "left").join(keys, "repo_name", "left")
    write_table(report.select("crawl_id", "repo_name", "started_at", "cursor_before", count("responses"), count("records"), count("inserted"),
                              count("replaced"), F.coalesce("ended", F.lit("open")).alias("ended"), "newest"), f"{step_dir}/report")


def _build(spark: SparkSession, state_dir: str, batch_dir: str, now) -> None:
    """Check the loaded table's freshness, and build and test the layers unless it is an error."""
    raw = replayed_raw(spark, state_dir)
    fresh = quality.source_freshness(raw, now).first()
    rows = [("freshness", 1, fresh["status"], fresh["age_seconds"])]
    if fresh["status"] == "error":
        log.warning("raw table is stale (%s s); the layer build is skipped", fresh["age_seconds"])
        rows += [(step, 2 + i, "skipped", None) for i, step in enumerate(GATED_STEPS)]
    else:
        rows += gated_build_steps(spark, raw, f"{batch_dir}/layers", now.date(), first_seq=2)
    write_table(spark.createDataFrame(rows, STEP_SCHEMA).coalesce(1), f"{batch_dir}/steps")


def fetch_and_load(spark: SparkSession, answers: DataFrame, raw: DataFrame, state_dir: str, now=None) -> DataFrame:
    """Apply all crawls of ``answers`` that the state does not have yet, build the layers, and return every crawl's report.

    ``answers`` holds what the listing answers to each request of a crawl, as ``star_pages`` does. ``raw`` is the table to
    start from, read by the first call only. A call that follows a stop first finishes what was begun. ``now`` is the
    time that freshness is judged at, by default that of the batch's last answer.
    """
    if not is_written(spark, f"{state_dir}/cursors"):
        write_table(raw.select(*RAW_COLUMNS).withColumn(HOME, _home()), f"{state_dir}/raw_stars", partition_by=[HOME])
        write_table(raw.groupBy("repo_name").agg(F.max("starred_at").alias("cursor_before")), f"{state_dir}/cursors")
    number, resumed = 0, True
    while resumed:
        while is_written(spark, f"{state_dir}/batch_{number}/steps"):
            number += 1
        batch_dir = f"{state_dir}/batch_{number}"
        resumed = is_written(spark, f"{batch_dir}/crawls")
        if not resumed:
            done = _reports(spark, state_dir)
            new = answers if done is None else answers.join(done.select("crawl_id"), "crawl_id", "left_anti")
            if new.isEmpty():
                break
            write_table(listed_crawls(new), f"{batch_dir}/crawls")
        crawls = spark.read.parquet(f"{batch_dir}/crawls")
        for turn in range(1, crawls.agg(F.max("turn")).first()[0] + 1):
            if not is_written(spark, f"{batch_dir}/turn_{turn}/report"):
                _run(spark, answers, crawls.filter(F.col("turn") == turn).drop("turn"), state_dir, f"{batch_dir}/turn_{turn}")
        latest = answers.join(crawls.select("crawl_id"), "crawl_id", "left_semi").agg(F.unix_micros(F.max("fetched_at"))).first()[0]
        _build(spark, state_dir, batch_dir, now or EPOCH + dt.timedelta(microseconds=latest))
    reports = _reports(spark, state_dir)
    return spark.createDataFrame([], REPORT_SCHEMA) if reports is None else reports.drop("newest")


def fetch_and_build(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """One row per crawl: the cursor it started from, what it received and loaded, and how it ended.

    Name a ``state_dir`` to go on from the last run; by default the job starts afresh in a new folder.
    """
    return fetch_and_load(spark, read_table(spark, folder, "repo_walks"), raw_stars(spark, folder),
                          state_dir or new_run_dir(spark, "fetch_and_build"))
