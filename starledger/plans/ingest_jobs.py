"""Loading jobs: cursor cuts, keyed upserts, incremental layer builds and load replays.

Plain Parquet has no MERGE, so every load writes the merged table to a new location and
reads it back; the previous state stays intact if a run fails.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import instant_literal, iso_instant, utc_date
from starledger.operators import incremental, layers
from starledger.operators.incremental import RAW_COLUMNS, RAW_KEY
from starledger.operators.keyed import latest_per_key, upsert_by_key
from starledger.operators.pages import star_records_from_pages
from starledger.plans.common import (
    DEFAULT_RUN_AT,
    ENRICH_CUTOFF,
    raw_stars,
    star_pages,
    star_records,
)
from starledger.session import new_run_dir
from starledger.sources.tables import (
    append_table,
    is_written,
    overwrite_partitions,
    read_table_or_none,
    write_table,
)

log = logging.getLogger(__name__)

LOOKBACK = dt.timedelta(days=7)

CURSOR_FILTER_SQL = r"""
WITH c AS (SELECT max(starred_at) AS cursor FROM raw_stars)
SELECT r.* FROM star_records r, c
WHERE c.cursor IS NULL OR (
  regexp_matches(r.starred_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$')
  AND CAST(timezone('UTC', TRY_CAST(r.starred_at AS TIMESTAMPTZ)) AS DATE) >= CAST(timezone('UTC', c.cursor) AS DATE))
"""

_PARSED = r"""CASE WHEN regexp_matches(starred_at,
  '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$')
  THEN TRY_CAST(starred_at AS TIMESTAMPTZ) END"""

DEDUPE_RECORDS_SQL = f"""
SELECT load_id, extracted_at, login, user_id, user_type, repo_name, starred_at FROM (
  SELECT *, row_number() OVER (PARTITION BY login, repo_name
    ORDER BY load_id DESC NULLS LAST, {_PARSED} DESC NULLS LAST, user_id DESC NULLS LAST,
             (user_type IS NOT NULL) DESC) AS rn
  FROM star_records) x
WHERE rn = 1
"""

MERGE_UPSERT_SQL = f"""
WITH w AS ({DEDUPE_RECORDS_SQL})
SELECT login, user_id, user_type, repo_name, starred_at, loaded_at FROM raw_stars r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.login = r.login AND w.repo_name = r.repo_name)
UNION ALL
SELECT login, user_id, user_type, repo_name, {_PARSED} AS starred_at, extracted_at AS loaded_at FROM w
"""

LOAD_METRICS_SQL = """
WITH k AS (SELECT DISTINCT login, repo_name FROM star_records),
p AS (SELECT k.*, EXISTS (SELECT 1 FROM raw_stars r WHERE r.login = k.login AND r.repo_name = k.repo_name) AS present
      FROM k)
SELECT (SELECT max(starred_at) FROM raw_stars) AS cursor, (SELECT count(*) FROM star_records) AS records,
       count(*) AS batch_keys, count(*) FILTER (WHERE NOT present) AS inserted,
       count(*) FILTER (WHERE present) AS replaced
FROM p
"""

_ENRICH = """
SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(repo_name, '_dbt_utils_surrogate_key_null_')) AS stargazer_pk,
       user_id, login AS username, repo_name, timezone('UTC', starred_at) AS starred_at,
       date_trunc('month', timezone('UTC', starred_at)) AS starred_month,
       date_trunc('year', timezone('UTC', starred_at)) AS starred_year
FROM {src} WHERE user_type = 'User' AND starred_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""


def _two_run_enrich_sql(lookback_days: int) -> str:
    run1 = _ENRICH.format(src="(SELECT * FROM raw_stars WHERE loaded_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')")
    run2 = _ENRICH.format(src="raw_stars")
    return f"""
WITH r1 AS ({run1}),
m AS (SELECT coalesce(max(starred_at), TIMESTAMP '1970-01-01 00:00:00') AS hw FROM r1),
r2 AS (SELECT x.* FROM ({run2}) x, m WHERE x.starred_at > m.hw - INTERVAL {lookback_days} DAY)
SELECT * FROM r1 WHERE stargazer_pk NOT IN (SELECT stargazer_pk FROM r2)
UNION ALL SELECT * FROM r2
"""


INCREMENTAL_ENRICH_SQL = _two_run_enrich_sql(0)
LOOKBACK_MERGE_SQL = _two_run_enrich_sql(7)

APPEND_THEN_DEDUPE_SQL = f"""
WITH h AS (
  SELECT login, user_id, user_type, repo_name, starred_at, loaded_at FROM raw_stars
  UNION ALL
  SELECT login, user_id, user_type, repo_name, {_PARSED}, extracted_at FROM star_records)
SELECT login, user_id, user_type, repo_name, starred_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, repo_name
    ORDER BY loaded_at DESC NULLS LAST, starred_at DESC NULLS LAST, login DESC NULLS LAST,
             (user_type IS NOT NULL) DESC) AS rn
  FROM h WHERE user_id IS NOT NULL) x
WHERE rn = 1
"""


@dataclass
class LoadReport:
    """What one load did: the cursor before it and the keys it inserted or replaced."""

    cursor: dt.datetime | None
    records: int
    inserted: int
    replaced: int
    written: bool


def cursor_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted records on or after the raw table's cursor date, columns unchanged."""
    raw = raw_stars(spark, folder)
    return incremental.cursor_filter(star_records(spark, folder), incremental.raw_cursor(raw),
                                     iso_instant("starred_at"))


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """One extracted record per login and repository: the latest load, then the latest star."""
    return incremental.dedupe_records(star_records(spark, folder))


def upsert_records(target: DataFrame, records: DataFrame, out_path: str) -> tuple[DataFrame, bool]:
    """Upsert a record batch into ``target`` and write the result to ``out_path``.

    An empty batch writes nothing and returns the target unchanged.
    """
    if records.isEmpty():
        return target, False
    merged = incremental.merge_upsert(target, records)
    return write_table(merged, out_path), True


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """All extracted records upserted into the raw table as one batch; the merged table."""
    merged, _ = upsert_records(raw_stars(spark, folder), star_records(spark, folder),
                               f"{new_run_dir(spark, 'merge_upsert')}/raw_stars")
    return merged


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Cursor before the upsert, records received, and keys inserted versus replaced."""
    return incremental.load_metrics(raw_stars(spark, folder), star_records(spark, folder))


def two_run_enrich(spark: SparkSession, raw: DataFrame, run_dir: str, cutoff: dt.datetime,
                   lookback: dt.timedelta | None) -> DataFrame:
    """Run 1 builds the enriched layer from rows loaded before ``cutoff``; run 2 is incremental.

    Run 2 reads the high-water mark of the written run-1 table, keeps rows strictly after it
    (less ``lookback``), replaces run-1 rows by surrogate key and writes the new table.
    """
    first = write_table(incremental.enriched_run(raw.filter(F.col("loaded_at") < instant_literal(cutoff))),
                        f"{run_dir}/enriched_v1", layers.ENRICHED_COMMENTS)
    mark = incremental.model_cursor(first)
    second = incremental.enriched_run(raw, mark, lookback)
    return write_table(incremental.replace_by_surrogate_key(first, second),
                       f"{run_dir}/enriched_v2", layers.ENRICHED_COMMENTS)


def incremental_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Two-run incremental enriched build with a strict high-water mark."""
    return two_run_enrich(spark, raw_stars(spark, folder), new_run_dir(spark, "incremental_enrich"),
                          ENRICH_CUTOFF, None)


def lookback_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Two-run incremental enriched build whose second run reprocesses the last seven days."""
    return two_run_enrich(spark, raw_stars(spark, folder), new_run_dir(spark, "lookback_merge"),
                          ENRICH_CUTOFF, LOOKBACK)


def append_then_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Append extracted records to the raw history, then keep one row per account and repository."""
    run = new_run_dir(spark, "append_then_dedupe")
    history_path = f"{run}/raw_history"
    write_table(raw_stars(spark, folder).select(*RAW_COLUMNS), history_path)
    append_table(incremental.records_as_raw(star_records(spark, folder)), history_path)
    history = spark.read.parquet(history_path)
    return write_table(incremental.dedupe_history(history), f"{run}/stars_deduplicated")


def page_record_winners(records: DataFrame) -> DataFrame:
    """One record per (login, repo_name): latest response, then smallest page, then position."""
    return latest_per_key(records, list(RAW_KEY),
                          [F.col("fetched_at"), -F.col("page"), -F.col("pos")])


def ingest_pages(spark: SparkSession, pages_df: DataFrame, raw: DataFrame | None, out_path: str,
                 run_at: dt.datetime, per_repo: bool = False) -> tuple[DataFrame, LoadReport]:
    """Daily ingest of landed responses into the raw table.

    Classifies responses, stops each crawl at its first terminal page, flattens records with
    a declared schema, keeps records from the cursor's date on (one cursor, or one per
    repository), keeps the latest record per key and upserts it with ``loaded_at = run_at``.
    The kept batch is landed first so that the emptiness test, the counts and the merge all
    read it instead of recomputing it. When no record is kept the raw table stays as it is, empty if there was none.
    """
    records = star_records_from_pages(pages_df).filter(F.col("login").isNotNull())
    if raw is None:
        cursor = incremental.raw_cursor(None)
        kept = incremental.cursor_filter(records, cursor, F.col("starred_at"))
    elif per_repo:
        cursor = raw.groupBy("repo_name").agg(F.max("starred_at").alias("cursor"))
        kept = incremental.cursor_filter(records, cursor, F.col("starred_at"), by=["repo_name"])
    else:
        cursor = incremental.raw_cursor(raw)
        kept = incremental.cursor_filter(records, cursor, F.col("starred_at"))
    global_cursor = None if raw is None else raw.agg(F.max("starred_at")).first()[0]
    batch = page_record_winners(kept).select(
        "login", "user_id", "user_type", "repo_name", "starred_at",
        instant_literal(run_at).alias("loaded_at"))
    batch = write_table(batch, f"{out_path}_batch")
    if batch.isEmpty():
        log.info("ingest: cursor %s, no records kept; raw table unchanged", global_cursor)
        return batch if raw is None else raw, LoadReport(global_cursor, 0, 0, 0, False)
    if raw is None:
        counts = (batch.count(), 0)
        merged = batch
    else:
        replaced = incremental.stored_keys(raw, batch).count()
        counts = (batch.count() - replaced, replaced)
        merged = upsert_by_key(raw.select(*RAW_COLUMNS), batch, list(RAW_KEY))
    out = write_table(merged, out_path)
    report = LoadReport(global_cursor, counts[0] + counts[1], counts[0], counts[1], True)
    log.info("ingest: cursor %s, %d inserted, %d replaced", global_cursor, counts[0], counts[1])
    return out, report


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ingest of the landed responses into the raw table under one global cursor."""
    run = new_run_dir(spark, "incremental_ingest")
    out, _ = ingest_pages(spark, star_pages(spark, folder), read_table_or_none(spark, folder, "raw_stars"),
                          f"{run}/raw_stars", DEFAULT_RUN_AT)
    return out


def incremental_ingest_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ingest with one cursor per repository, so new repositories get their whole history."""
    run = new_run_dir(spark, "incremental_ingest_per_repo")
    out, _ = ingest_pages(spark, star_pages(spark, folder), read_table_or_none(spark, folder, "raw_stars"),
                          f"{run}/raw_stars", DEFAULT_RUN_AT, per_repo=True)
    return out


# A raw table that is changed in steps is partitioned by home, so that a step rewrites only the
# homes its keys live in. A replacement stays in its key's home: no partition ever empties.
HOME = "home"
REPORT_SCHEMA = ("load_id bigint, records bigint, cursor_before timestamp, inserted bigint, replaced bigint, "
                 "rows_after bigint, cursor_after timestamp")


def stored_by_home(spark: SparkSession, table_path: str) -> DataFrame:
    """The table at ``table_path`` with each row's home."""
    return spark.read.parquet(table_path).withColumn(HOME, F.col(HOME).cast("bigint"))


def replayed_raw(spark: SparkSession, run_dir: str) -> DataFrame:
    """The raw table as the replay in ``run_dir`` has left it so far."""
    return spark.read.parquet(f"{run_dir}/raw_stars").select(*RAW_COLUMNS)


def in_homes(homes: set):
    """Condition that a row lives in one of ``homes``; None stands for the NULL home."""
    known = [h for h in homes if h is not None]
    cond = F.col(HOME).isin(known) if known else F.lit(False)
    return cond | F.col(HOME).isNull() if None in homes else cond


def _home_maxima(table: DataFrame) -> dict:
    return {r[0]: r[1] for r in table.groupBy(HOME).agg(F.max("starred_at")).collect()}


def _greatest(maxima: dict):
    known = [v for v in maxima.values() if v is not None]
    return max(known) if known else None


def stage_batch(searched: DataFrame, winners: DataFrame, step_dir: str) -> tuple[DataFrame, dict]:
    """Write ``winners`` with the homes they go to: (the batch, its number of stored keys by home).

    ``winners`` has one row per key, with the home that the key gets if it is new. ``searched`` is the part
    of the table that can hold these keys. In the batch, ``stored`` tells whether it held the key.
    """
    homes = searched.select(*RAW_KEY, HOME).join(winners.select(*RAW_KEY), list(RAW_KEY), "left_semi")
    homes = homes.groupBy(*RAW_KEY).agg(F.min(HOME).alias("_stored_in"), F.lit(True).alias("stored"))
    homed = winners.join(homes, list(RAW_KEY), "left").select(
        *RAW_COLUMNS, F.when(F.col("stored"), F.col("_stored_in")).otherwise(F.col(HOME)).cast("bigint").alias(HOME),
        F.coalesce("stored", F.lit(False)).alias("stored"))
    batch = write_table(homed, f"{step_dir}/batch")
    return batch, {r[0]: r[1] for r in batch.groupBy(HOME).agg(F.count_if("stored")).collect()}


def stage_homes(stored: DataFrame, batch: DataFrame, touched: set, step_dir: str) -> DataFrame | None:
    """Write the ``touched`` homes of the table merged with ``batch``, to be swapped in (None without a batch)."""
    if not touched:
        return None
    kept = stored.filter(in_homes(touched)).join(batch.select(*RAW_KEY), list(RAW_KEY), "left_anti")
    return write_table(kept.select(*RAW_COLUMNS, HOME).unionByName(batch.drop("stored")), f"{step_dir}/merged",
                       partition_by=[HOME])


def replay_loads(spark: SparkSession, raw: DataFrame, records: DataFrame, run_dir: str) -> DataFrame:
    """Apply each load of ``records`` in ascending ``load_id`` order onto ``raw``.

    The table lives at ``{run_dir}/raw_stars``, partitioned by home (``HOME``): the home of a key
    is the first load that brings it, and all rows that no load replaces share the NULL home. So
    the bulk of the table is written once, and a load looks for its keys, and rewrites rows, only
    among those that loads bring. The homes a load touches are merged with it, staged, and swapped
    in by dynamic partition overwrite. The cursor after a load comes from per-home maxima kept up to
    date from the staged homes, never from a scan of the whole table.

    Counts for every load come from one grouping (``load_step_counts``). A load without
    records writes nothing. Each finished load leaves its report row at
    ``{run_dir}/load_<id>/report``; a rerun with the same ``run_dir`` resumes at the first
    load without one. It may bring further loads: where their keys are missing among the replayed ones,
    the whole table is searched. Re-applying a half-finished load is safe, since an upsert applied
    twice gives the same table. Only per-load counts and per-home figures reach the driver.
    """
    table_path = f"{run_dir}/raw_stars"
    steps = [r.asDict() for r in incremental.load_step_counts(raw, records).orderBy("load_id").collect()]
    start_path = f"{run_dir}/start"
    if not is_written(spark, start_path):
        first_load = records.groupBy(*RAW_KEY).agg(F.min("load_id").alias(HOME))
        write_table(raw.select(*RAW_COLUMNS).join(first_load, list(RAW_KEY), "left").select(*RAW_COLUMNS, HOME), table_path,
                    partition_by=[HOME])
        write_table(raw.agg(F.max("starred_at").alias("cursor")).coalesce(1), start_path)
    cursor = spark.read.parquet(start_path).first()["cursor"]
    maxima = None
    reports = []
    for step in steps:
        load_id = step["load_id"]
        step_dir = f"{run_dir}/load_{load_id}"
        if is_written(spark, f"{step_dir}/report"):
            reports.append(f"{step_dir}/report")
            cursor = spark.read.parquet(f"{step_dir}/report").first()["cursor_after"]
            continue
        before = cursor
        if step["records"]:
            stored = stored_by_home(spark, table_path)
            if maxima is None:
                maxima = _home_maxima(stored)
            merged_path = f"{step_dir}/merged"
            if is_written(spark, merged_path):
                # Stopped while swapping homes in: the staged homes are complete, the table
                # may not be, so swap them in again instead of merging anew.
                merged = stored_by_home(spark, merged_path)
            else:
                winners = incremental.records_as_raw(incremental.dedupe_records(
                    records.filter(F.col("load_id") == F.lit(load_id)))).withColumn(HOME, F.lit(load_id))
                batch, touched = stage_batch(stored.filter(F.col(HOME).isNotNull()), winners, step_dir)
                if sum(touched.values()) < step["replaced"]:
                    batch, touched = stage_batch(stored, winners, step_dir)
                merged = stage_homes(stored, batch, set(touched), step_dir)
            maxima.update(_home_maxima(merged))
            overwrite_partitions(merged, table_path, HOME)
            cursor = _greatest(maxima)
        row = (load_id, step["records"], before, step["inserted"], step["replaced"], step["rows_after"], cursor)
        write_table(spark.createDataFrame([row], REPORT_SCHEMA).coalesce(1), f"{step_dir}/report")
        reports.append(f"{step_dir}/report")
    if not reports:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(*reports)


def replay_record_loads(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Apply the daily record loads one after another onto the raw table, reporting each step.

    Name the ``run_dir`` of a replay that was stopped to go on with it.
    """
    return replay_loads(spark, raw_stars(spark, folder), star_records(spark, folder),
                        run_dir or new_run_dir(spark, "replay_record_loads"))


def ingest_batch_sql(per_repo: bool) -> str:
    """Reference SQL of the kept ingest batch: one winning record per key, stamped with run_at."""
    from starledger.plans.crawl_reports import FLATTEN_PAGES_SQL

    if per_repo:
        cursor = ("c AS (SELECT repo_name, max(starred_at) AS cursor FROM raw_stars GROUP BY repo_name), "
                  "j AS (SELECT f.*, c.cursor FROM f LEFT JOIN c USING (repo_name))")
    else:
        cursor = ("c AS (SELECT max(starred_at) AS cursor FROM raw_stars), "
                  "j AS (SELECT f.*, c.cursor FROM f, c)")
    return f"""
WITH f AS ({FLATTEN_PAGES_SQL}), {cursor},
k AS (SELECT * FROM j WHERE login IS NOT NULL AND (cursor IS NULL OR (starred_at IS NOT NULL AND
      CAST(timezone('UTC', starred_at) AS DATE) >= CAST(timezone('UTC', cursor) AS DATE)))),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login, repo_name
                                                  ORDER BY fetched_at DESC, page ASC, pos ASC) AS rn FROM k) x
      WHERE rn = 1)
SELECT login, user_id, user_type, repo_name, starred_at, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS loaded_at FROM w
"""


def _ingest_sql(per_repo: bool) -> str:
    return f"""
WITH w AS ({ingest_batch_sql(per_repo)})
SELECT login, user_id, user_type, repo_name, starred_at, loaded_at FROM raw_stars r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.login = r.login AND w.repo_name = r.repo_name)
UNION ALL
SELECT login, user_id, user_type, repo_name, starred_at, loaded_at FROM w
"""


INCREMENTAL_INGEST_SQL = _ingest_sql(per_repo=False)
INCREMENTAL_INGEST_PER_REPO_SQL = _ingest_sql(per_repo=True)
