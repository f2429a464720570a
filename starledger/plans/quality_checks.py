"""Declared data tests, freshness gates, cursors and record validation as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import incremental, layers, quality
from starledger.plans.common import DEFAULT_AS_OF, DEFAULT_NOW, raw_stars, star_records, tracked_repos
from starledger.plans.layer_reports import check_suite_over_layers
from starledger.session import new_run_dir
from starledger.sources.tables import read_table_or_none, write_table

_ENRICHED = """
SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(repo_name, '_dbt_utils_surrogate_key_null_')) AS stargazer_pk,
       user_id, login AS username, repo_name, timezone('UTC', starred_at) AS starred_at
FROM raw_stars WHERE user_type = 'User' AND starred_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""
_ROLLUP = f"""
SELECT username, user_id, count(DISTINCT repo_name) AS repos_starred,
       min(starred_at) AS first_starred_at, max(starred_at) AS last_starred_at
FROM ({_ENRICHED}) e GROUP BY username, user_id
"""

CHECK_NOT_NULL_SQL = """
SELECT login AS username, repo_name, 'user_id' AS column_name FROM raw_stars WHERE user_id IS NULL
UNION ALL SELECT login, repo_name, 'user_type' FROM raw_stars WHERE user_type IS NULL
UNION ALL SELECT login, repo_name, 'repo_name' FROM raw_stars WHERE repo_name IS NULL
"""

CHECK_UNIQUE_SQL = f"""
SELECT 'enriched' AS layer, 'stargazer_pk' AS column_name, stargazer_pk AS value, count(*) AS occurrences
FROM ({_ENRICHED}) e WHERE stargazer_pk IS NOT NULL GROUP BY stargazer_pk HAVING count(*) > 1
UNION ALL
SELECT 'rollup', 'user_id', CAST(user_id AS VARCHAR), count(*)
FROM ({_ROLLUP}) r WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT user_type, count(*) AS occurrences FROM raw_stars
WHERE user_type IS NOT NULL AND user_type NOT IN ('User', 'Bot') GROUP BY user_type
"""

def check_suite_sql(raw: str = "raw_stars") -> str:
    """Reference SQL of the thirteen declared tests over a raw source (a table or subquery)."""
    enriched = _ENRICHED.replace("FROM raw_stars", f"FROM {raw} raw_src")
    rollup = _ROLLUP.replace(_ENRICHED, enriched)
    return f"""
WITH e AS ({enriched}), r AS ({rollup}), t AS (
  SELECT 'base' AS layer, 'user_id' AS column_name, 'not_null' AS test_name,
         (SELECT count(*) FROM {raw} raw_src WHERE user_id IS NULL) AS failures
  UNION ALL SELECT 'base', 'user_type', 'not_null', (SELECT count(*) FROM {raw} raw_src WHERE user_type IS NULL)
  UNION ALL SELECT 'base', 'repo_name', 'not_null', (SELECT count(*) FROM {raw} raw_src WHERE repo_name IS NULL)
  UNION ALL SELECT 'base', 'user_type', 'accepted_values',
    (SELECT count(*) FROM {raw} raw_src WHERE user_type IS NOT NULL AND user_type NOT IN ('User', 'Bot'))
  UNION ALL SELECT 'enriched', 'stargazer_pk', 'unique',
    (SELECT count(*) FROM (SELECT stargazer_pk FROM e WHERE stargazer_pk IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'enriched', 'stargazer_pk', 'not_null', (SELECT count(*) FROM e WHERE stargazer_pk IS NULL)
  UNION ALL SELECT 'enriched', 'user_id', 'not_null', (SELECT count(*) FROM e WHERE user_id IS NULL)
  UNION ALL SELECT 'enriched', 'starred_at', 'not_null', (SELECT count(*) FROM e WHERE starred_at IS NULL)
  UNION ALL SELECT 'rollup', 'user_id', 'unique',
    (SELECT count(*) FROM (SELECT user_id FROM r WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'rollup', 'user_id', 'not_null', (SELECT count(*) FROM r WHERE user_id IS NULL)
  UNION ALL SELECT 'rollup', 'repos_starred', 'not_null', (SELECT count(*) FROM r WHERE repos_starred IS NULL)
  UNION ALL SELECT 'rollup', 'first_starred_at', 'not_null',
    (SELECT count(*) FROM r WHERE first_starred_at IS NULL)
  UNION ALL SELECT 'rollup', 'last_starred_at', 'not_null', (SELECT count(*) FROM r WHERE last_starred_at IS NULL)
)
SELECT layer, column_name, test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
"""


CHECK_SUITE_SQL = check_suite_sql()

SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(starred_at) AS newest FROM raw_stars),
a AS (SELECT newest, epoch_us(TIMESTAMPTZ '2026-11-01 06:00:00+00') - epoch_us(newest) AS us FROM m)
SELECT newest, CAST(trunc(us / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN us IS NULL THEN 'error' WHEN us > 176400000000 THEN 'error'
            WHEN us > 90000000000 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

FRESHNESS_BY_REPO_SQL = """
WITH m AS (SELECT repo_name, max(starred_at) AS newest FROM raw_stars GROUP BY repo_name),
a AS (SELECT t.repo_name, m.newest,
             epoch_us(TIMESTAMPTZ '2026-11-01 06:00:00+00') - epoch_us(m.newest) AS us
      FROM tracked_repos t LEFT JOIN m USING (repo_name))
SELECT repo_name, newest, CAST(trunc(us / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN us IS NULL THEN 'error' WHEN us > 176400000000 THEN 'error'
            WHEN us > 90000000000 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

RAW_CURSOR_SQL = "SELECT max(starred_at) AS cursor FROM raw_stars"

REPO_CURSORS_SQL = """
SELECT t.repo_name, m.cursor FROM tracked_repos t
LEFT JOIN (SELECT repo_name, max(starred_at) AS cursor FROM raw_stars GROUP BY repo_name) m USING (repo_name)
"""

QUARANTINE_BAD_RECORDS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY load_id, extracted_at, login, user_id, user_type, repo_name, starred_at)
         AS copy_no
  FROM star_records
)
SELECT load_id, login, repo_name, starred_at,
  CASE
    WHEN NOT regexp_matches(starred_at,
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$')
      OR TRY_CAST(starred_at AS TIMESTAMPTZ) IS NULL THEN 'unparsable_time'
    WHEN login IS NULL OR user_id IS NULL THEN 'missing_user'
    WHEN user_type IS NULL OR user_type NOT IN ('User', 'Bot') THEN 'unknown_type'
    WHEN copy_no > 1 THEN 'duplicate'
  END AS reason
FROM r
"""


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Base-layer rows failing a declared not-null test, one row per failing column."""
    base = layers.base_projection(raw_stars(spark, folder), DEFAULT_AS_OF)
    return quality.check_not_null(base, ["user_id", "user_type", "repo_name"], ["username", "repo_name"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys of the enriched layer and ids of the rollup that occur more than once."""
    enriched = layers.enrich_raw(raw_stars(spark, folder))
    rollup = layers.user_rollup(enriched)
    pk = quality.check_unique(enriched, "stargazer_pk").select(
        F.lit("enriched").alias("layer"), F.lit("stargazer_pk").alias("column_name"),
        F.col("stargazer_pk").alias("value"), "occurrences")
    uid = quality.check_unique(rollup, "user_id").select(
        F.lit("rollup").alias("layer"), F.lit("user_id").alias("column_name"),
        F.col("user_id").cast("string").alias("value"), "occurrences")
    return pk.unionByName(uid)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Account types outside User and Bot in the base layer, with their row counts."""
    return quality.check_accepted_values(raw_stars(spark, folder), "user_type")


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen declared tests over base, enriched and rollup, with counts and status."""
    return check_suite_over_layers(spark, raw_stars(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the newest raw star against the 25 h warning and 49 h error limits."""
    return quality.source_freshness(raw_stars(spark, folder), DEFAULT_NOW)


def freshness_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness per tracked repository; one without rows is an error."""
    return quality.freshness_by_repo(tracked_repos(spark, folder), raw_stars(spark, folder), DEFAULT_NOW)


def raw_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest cursor; a raw table that does not exist yet gives a NULL cursor."""
    return incremental.raw_cursor(read_table_or_none(spark, folder, "raw_stars"))


def repo_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked repository ingest cursors."""
    return incremental.repo_cursors(tracked_repos(spark, folder), raw_stars(spark, folder))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Validate extracted records: clean ones go on to loading, bad ones to quarantine.

    Both tables are written; the result reads them back as one frame of every record.
    """
    checked = quality.quarantine_reasons(star_records(spark, folder))
    run = new_run_dir(spark, "quarantine")
    checked_path = f"{run}/checked"
    checked = write_table(checked, checked_path)
    clean = write_table(checked.filter(F.col("reason").isNull()).drop("reason"), f"{run}/clean_records")
    bad = write_table(checked.filter(F.col("reason").isNotNull()), f"{run}/quarantined_records")
    out_cols = ["load_id", "login", "repo_name", "starred_at", "reason"]
    return clean.withColumn("reason", F.lit(None).cast("string")).select(*out_cols).unionByName(
        bad.select(*out_cols))
