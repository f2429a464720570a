"""Accounts over time: renames, connected identities, re-stars, late rows, withdrawn stars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import days_floor_between, iso_instant, seconds_between
from starledger.operators.pages import crawl_summary, distinct_responses, flatten_pages
from starledger.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def sightings(raw: DataFrame, records: DataFrame) -> DataFrame:
    """(user_id, login, seen_at) from raw rows (load time) and records (extraction time)."""
    return raw.select("user_id", "login", F.col("loaded_at").alias("seen_at")).unionByName(
        records.select("user_id", "login", F.col("extracted_at").alias("seen_at"))
    ).filter(F.col("user_id").isNotNull())


def rename_history(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Accounts seen under two or more logins, with when each login was seen."""
    per_login = sightings(raw, records).groupBy("user_id", "login").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    # One row per login of an account: the window is bounded by how often it was renamed.
    logins = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return per_login.withColumn("logins", logins).filter(F.col("logins") >= 2).select(
        "user_id", "login", "first_seen", "last_seen", "logins")


def account_links(*frames: DataFrame) -> DataFrame:
    """Distinct (id, login) links; each frame has columns ``id`` and ``login``."""
    links = frames[0]
    for f in frames[1:]:
        links = links.unionByName(f)
    return links.filter(F.col("id").isNotNull() & F.col("login").isNotNull()).distinct()


def connected_identities(links: DataFrame) -> DataFrame:
    """Connected components of the id-login graph, labelled by their smallest id.

    Labels spread by alternating min-aggregations (ids -> logins -> ids) until no id's label
    falls; every round is two joins and two map-side-combined groupings, and its result is
    checkpointed to the shared folder so the lineage stays one round long. Rounds needed
    grow with the longest rename chain, not with the data.
    Returns (id, login_count, id_count, group_id) per id.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.checkpoint()
    labels = links.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        login_labels = links.join(labels, "id").groupBy("login").agg(F.min("label").alias("label"))
        proposed = links.join(login_labels, "login").groupBy("id").agg(F.min("label").alias("proposed"))
        updated = labels.join(proposed, "id", "left").select(
            "id", F.least("label", F.coalesce("proposed", "label")).alias("label"),
            (F.col("proposed") < F.col("label")).alias("_changed"),
        ).checkpoint()
        changed = updated.filter("_changed").count()
        labels = updated.select("id", "label")
        log.info("identity round %d: %d labels lowered", rounds, changed)
        if changed == 0:
            break
    login_groups = links.join(labels, "id").select("login", "label").distinct()
    group_logins = login_groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_logins"))
    group_ids = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_ids"))
    return labels.join(group_ids, "label").join(group_logins, "label", "left").select(
        F.col("id").alias("user_id"), F.col("label").alias("group_id"), "group_ids",
        F.coalesce("group_logins", F.lit(0)).cast("bigint").alias("group_logins"))


def restar_report(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Raw stars whose key was delivered again with a later time (starred again)."""
    newest = records.groupBy("login", "repo_name").agg(
        F.max(iso_instant("starred_at")).alias("new_starred_at"))
    return raw.join(newest, ["login", "repo_name"]).filter(
        F.col("new_starred_at") > F.col("starred_at")
    ).select(
        "login", "repo_name", "user_id", F.col("starred_at").alias("previous_starred_at"), "new_starred_at",
        days_floor_between("new_starred_at", "starred_at").alias("gap_days"),
    )


def late_arrivals(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Per load: records, repeats, late rows a strict cursor would lose, and the worst lateness.

    A load's cursor is the newest star over the raw table and all earlier loads (a running
    max over one row per load). A row repeats when its (login, repo, time) is in the raw
    table or an earlier load. The raw table is only probed with the loads' keys, which
    adaptive execution broadcasts when the loads are small, so it is never shuffled.
    """
    recs = records.select("load_id", "login", "repo_name", iso_instant("starred_at").alias("ts"))
    keys = ["login", "repo_name", "ts"]
    first_load = recs.groupBy(*keys).agg(F.min("load_id").alias("_first_load"))
    raw_keys = raw.select("login", "repo_name", F.col("starred_at").alias("ts"))
    in_raw = raw_keys.join(first_load.select(*keys), keys, "left_semi").distinct().withColumn(
        "_in_raw", F.lit(True))
    raw_max = raw.agg(F.max("starred_at")).scalar()
    per_load = recs.groupBy("load_id").agg(F.max("ts").alias("_load_max"))
    # One row per load: the running window needs no partitioning.
    earlier = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    cursors = per_load.select(
        "load_id", F.greatest(raw_max, F.max("_load_max").over(earlier)).alias("cursor"))
    flagged = (
        recs.join(first_load, keys, "left")
        .join(in_raw, keys, "left")
        .join(cursors, "load_id")
        .withColumn("_repeat", F.coalesce(F.col("_in_raw"), F.lit(False)) | (F.col("_first_load") < F.col("load_id")))
        .withColumn("_late", ~F.col("_repeat") & (F.col("ts") < F.col("cursor")))
    )
    out = flagged.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_repeat").alias("repeats"),
        F.count_if("_late").alias("late"),
        F.min(F.when(F.col("_late"), F.col("ts"))).alias("_earliest_late"),
        F.max("cursor").alias("_cursor"),
    )
    return out.select("load_id", "records", "repeats", "late",
                      seconds_between(F.col("_cursor"), F.col("_earliest_late")).alias("max_lateness_seconds"))


def unstar_detection(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw stars absent from a later complete walk (ended by an empty page) of their repository."""
    complete = crawl_summary(pages).filter(F.col("outcome") == F.lit("empty")).select(
        "crawl_id", F.col("repo_name").alias("crawl_repo"), "started_at")
    data = distinct_responses(pages).filter(F.col("response_class") == "data")
    seen = flatten_pages(data.join(complete.select("crawl_id"), "crawl_id", "left_semi")).select(
        "crawl_id", "user_id").filter(F.col("user_id").isNotNull()).distinct()
    candidates = raw.filter(F.col("user_id").isNotNull()).join(
        complete, F.col("repo_name") == F.col("crawl_repo")).filter(F.col("starred_at") < F.col("started_at"))
    return candidates.join(seen, ["crawl_id", "user_id"], "left_anti").select(
        "crawl_id", "repo_name", "login", "user_id", "starred_at")
