"""Scheduled jobs: the gated layer build, the daily run, full refresh and skip-if-unchanged.

Each job is one Spark application step by step: every layer is written in full to the run
folder and read back before it is tested, so a test reads the published files, and a
failed test step stops every later layer from being written.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import instant_literal
from starledger.operators import layers, quality
from starledger.operators.incremental import RAW_COLUMNS
from starledger.operators.pages import star_records_from_pages
from starledger.plans.common import DEFAULT_AS_OF, DEFAULT_RUN_AT, star_pages
from starledger.plans.ingest_jobs import ingest_pages, page_record_winners
from starledger.session import new_run_dir
from starledger.sources.tables import is_written, read_table, read_table_or_none, write_table

log = logging.getLogger(__name__)

STEP_SCHEMA = "step string, seq int, status string, detail bigint"
GATED_STEPS = ("base", "base_tests", "enriched", "enriched_tests", "rollup", "rollup_tests")


def _steps_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, STEP_SCHEMA)


def build_layers(spark: SparkSession, raw: DataFrame, out_dir: str, as_of: dt.date) -> list[tuple]:
    """Build and test base, enriched and rollup in order, stopping at the first failing test step.

    Returns one (step, status, detail) per step; a skipped step has a NULL detail and its
    layer is not written. Each test step brings back one row of failure counts.
    """
    results: list[tuple] = []
    failed = False

    def build(step: str, make, comments) -> DataFrame | None:
        nonlocal failed
        if failed:
            results.append((step, "skipped", None))
            return None
        written = write_table(make(), f"{out_dir}/{step}", comments)
        results.append((step, "ok", 0))
        return written

    def test(step: str, name: str, df: DataFrame | None) -> None:
        nonlocal failed
        if failed or df is None:
            results.append((step, "skipped", None))
            return
        counts = quality.run_checks(spark, name, df, quality.LAYER_CHECKS[name])
        total = int(counts.agg(F.sum("failures")).first()[0] or 0)
        if total > 0:
            failed = True
            log.warning("%s failed with %d failures; later layers are skipped", step, total)
        results.append((step, "fail" if total > 0 else "ok", total))

    base = build("base", lambda: layers.base_projection(raw, as_of), layers.BASE_COMMENTS)
    test("base_tests", "base", base)
    enriched = build("enriched", lambda: layers.enrich_stars(base), layers.ENRICHED_COMMENTS)
    test("enriched_tests", "enriched", enriched)
    rollup = build("rollup", lambda: layers.user_rollup(enriched), layers.ROLLUP_COMMENTS)
    test("rollup_tests", "rollup", rollup)
    return results


def gated_build_steps(spark: SparkSession, raw: DataFrame, out_dir: str, as_of: dt.date,
                      first_seq: int = 1) -> list[tuple]:
    """``build_layers`` as (step, seq, status, detail) rows."""
    return [(s, first_seq + i, st, d) for i, (s, st, d) in enumerate(build_layers(spark, raw, out_dir, as_of))]


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the three layers from the raw table, stopping at the first failing test."""
    raw = read_table(spark, folder, "raw_stars")
    run = new_run_dir(spark, "gated_build")
    return _steps_frame(spark, gated_build_steps(spark, raw, run, DEFAULT_AS_OF))


def run_daily(spark: SparkSession, pages_df: DataFrame, raw: DataFrame | None, out_dir: str,
              run_at: dt.datetime, now: dt.datetime | None = None) -> DataFrame:
    """The scheduled run: ingest, check freshness, then build the layers unless it is an error.

    The raw table stays loaded whatever the freshness status.
    """
    now = now or run_at
    ingested, report = ingest_pages(spark, pages_df, raw, f"{out_dir}/raw_stars", run_at)
    rows = [("ingest", 1, "ok", report.inserted + report.replaced)]
    fresh = quality.source_freshness(ingested, now).first()
    rows.append(("freshness", 2, fresh["status"], fresh["age_seconds"]))
    if fresh["status"] == "error":
        log.warning("raw table is stale (%s s); the layer build is skipped", fresh["age_seconds"])
        rows += [(s, 3 + i, "skipped", None) for i, s in enumerate(GATED_STEPS)]
    else:
        rows += gated_build_steps(spark, ingested, out_dir, run_at.date(), first_seq=3)
    return _steps_frame(spark, rows)


def run_on_state(spark: SparkSession, pages_df: DataFrame, raw: DataFrame | None, state_dir: str, run_at: dt.datetime) -> DataFrame:
    """``run_daily`` on the raw table that the last run in ``state_dir`` left; ``raw`` is where the first one starts.

    Each run has a folder of its own, which counts once its steps are written. A run that was stopped is
    done again from the same table.
    """
    number = 0
    while is_written(spark, f"{state_dir}/run_{number}/steps"):
        # A run that loaded nothing leaves the table as it was.
        if is_written(spark, loaded := f"{state_dir}/run_{number}/raw_stars"):
            raw = spark.read.parquet(loaded)
        number += 1
    out_dir = f"{state_dir}/run_{number}"
    return write_table(run_daily(spark, pages_df, raw, out_dir, run_at).coalesce(1), f"{out_dir}/steps")


def daily_run(spark: SparkSession, folder: str, state_dir: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Ingest landed responses, check freshness, then build and test the layers.

    Name a ``state_dir`` to go on from the last run; by default the job starts afresh in a new folder.
    """
    return run_on_state(spark, star_pages(spark, folder), read_table_or_none(spark, folder, "raw_stars"),
                        state_dir or new_run_dir(spark, "daily_run"), run_at)


def rebuild_raw(pages_df: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The raw table rebuilt from landed responses alone: latest record per key, no cursor."""
    records = star_records_from_pages(pages_df).filter(F.col("login").isNotNull())
    return page_record_winners(records).select(
        *[c for c in RAW_COLUMNS if c != "loaded_at"], instant_literal(run_at).alias("loaded_at"))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild raw and every layer from the landed responses; tests are reported, not blocking."""
    run = new_run_dir(spark, "full_refresh")
    raw = write_table(rebuild_raw(star_pages(spark, folder), DEFAULT_RUN_AT), f"{run}/raw_stars")
    base = write_table(layers.base_projection(raw, DEFAULT_RUN_AT.date()), f"{run}/base", layers.BASE_COMMENTS)
    enriched = write_table(layers.enrich_stars(base), f"{run}/enriched", layers.ENRICHED_COMMENTS)
    rollup = write_table(layers.user_rollup(enriched), f"{run}/rollup", layers.ROLLUP_COMMENTS)
    tests = quality.check_suite(spark, {"base": base, "enriched": enriched, "rollup": rollup})
    write_table(tests, f"{run}/test_results")
    for r in spark.read.parquet(f"{run}/test_results").filter("status = 'fail'").collect():
        log.warning("full refresh: %s.%s %s has %d failures", r.layer, r.column_name, r.test_name, r.failures)
    return rollup


def skip_unchanged_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily ingest; build the layers only when it loaded something."""
    run = new_run_dir(spark, "skip_unchanged_build")
    raw = read_table_or_none(spark, folder, "raw_stars")
    ingested, report = ingest_pages(spark, star_pages(spark, folder), raw, f"{run}/raw_stars", DEFAULT_RUN_AT)
    loaded = report.inserted + report.replaced
    if loaded > 0:
        build_layers(spark, ingested, run, DEFAULT_RUN_AT.date())
    else:
        log.info("nothing loaded; layer build skipped")
    return spark.createDataFrame([(loaded, loaded > 0)], "loaded bigint, build_ran boolean")


def _gated_sql(raw: str) -> str:
    from starledger.plans.quality_checks import check_suite_sql

    return f"""
WITH s AS ({check_suite_sql(raw)}),
b AS (SELECT sum(failures) AS f FROM s WHERE layer = 'base'),
e AS (SELECT sum(failures) AS f FROM s WHERE layer = 'enriched'),
r AS (SELECT sum(failures) AS f FROM s WHERE layer = 'rollup')
SELECT 'base' AS step, 1 AS seq, 'ok' AS status, CAST(0 AS BIGINT) AS detail
UNION ALL SELECT 'base_tests', 2, CASE WHEN b.f > 0 THEN 'fail' ELSE 'ok' END, b.f FROM b
UNION ALL SELECT 'enriched', 3, CASE WHEN b.f > 0 THEN 'skipped' ELSE 'ok' END,
                 CASE WHEN b.f > 0 THEN NULL ELSE 0 END FROM b
UNION ALL SELECT 'enriched_tests', 4, CASE WHEN b.f > 0 THEN 'skipped' WHEN e.f > 0 THEN 'fail' ELSE 'ok' END,
                 CASE WHEN b.f > 0 THEN NULL ELSE e.f END FROM b, e
UNION ALL SELECT 'rollup', 5, CASE WHEN b.f > 0 OR e.f > 0 THEN 'skipped' ELSE 'ok' END,
                 CASE WHEN b.f > 0 OR e.f > 0 THEN NULL ELSE 0 END FROM b, e
UNION ALL SELECT 'rollup_tests', 6,
                 CASE WHEN b.f > 0 OR e.f > 0 THEN 'skipped' WHEN r.f > 0 THEN 'fail' ELSE 'ok' END,
                 CASE WHEN b.f > 0 OR e.f > 0 THEN NULL ELSE r.f END FROM b, e, r
"""


def _daily_sql() -> str:
    from starledger.plans.ingest_jobs import INCREMENTAL_INGEST_SQL, ingest_batch_sql

    raw = f"({INCREMENTAL_INGEST_SQL})"
    return f"""
WITH n AS (SELECT count(*) AS k FROM ({ingest_batch_sql(False)}) w),
m AS (SELECT max(starred_at) AS newest FROM {raw} x),
a AS (SELECT epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(newest) AS us FROM m),
fr AS (SELECT CAST(trunc(us / 1000000) AS BIGINT) AS age,
              CASE WHEN us IS NULL OR us > 176400000000 THEN 'error' WHEN us > 90000000000 THEN 'warn'
                   ELSE 'pass' END AS status FROM a),
g AS ({_gated_sql(raw)})
SELECT 'ingest' AS step, 1 AS seq, 'ok' AS status, k AS detail FROM n
UNION ALL SELECT 'freshness', 2, status, age FROM fr
UNION ALL SELECT g.step, g.seq + 2, CASE WHEN fr.status = 'error' THEN 'skipped' ELSE g.status END,
                 CASE WHEN fr.status = 'error' THEN NULL ELSE g.detail END FROM g, fr
"""


def _full_refresh_sql() -> str:
    from starledger.plans.crawl_reports import FLATTEN_PAGES_SQL
    from starledger.plans.layer_reports import USER_ROLLUP_SQL

    rebuilt = f"""(SELECT login, user_id, user_type, repo_name, starred_at FROM (
      SELECT *, row_number() OVER (PARTITION BY login, repo_name ORDER BY fetched_at DESC, page, pos) AS rn
      FROM ({FLATTEN_PAGES_SQL}) f WHERE login IS NOT NULL) x WHERE rn = 1)"""
    return USER_ROLLUP_SQL.replace("FROM raw_stars", f"FROM {rebuilt} rebuilt")


GATED_BUILD_SQL = _gated_sql("raw_stars")
DAILY_RUN_SQL = _daily_sql()
FULL_REFRESH_SQL = _full_refresh_sql()
SKIP_UNCHANGED_BUILD_SQL = """
SELECT count(*) AS loaded, count(*) > 0 AS build_ran FROM ({batch}) w
"""


def _skip_sql() -> str:
    from starledger.plans.ingest_jobs import ingest_batch_sql

    return SKIP_UNCHANGED_BUILD_SQL.format(batch=ingest_batch_sql(False))


SKIP_UNCHANGED_BUILD_SQL = _skip_sql()
