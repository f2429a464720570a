"""Streaming jobs run over the landed tables until everything available is processed.

The landed files are read as a file stream with a declared schema; state and checkpoint
go to a fresh run folder in the shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.common import raw_stars
from starledger.session import new_run_dir
from starledger.streaming import jobs

PARSED_INSTANT_SQL = r"""CASE WHEN regexp_matches(starred_at,
  '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$')
  THEN TRY_CAST(starred_at AS TIMESTAMPTZ) END"""


def _stream_ingest_sql() -> str:
    from starledger.plans.crawl_reports import CLASSIFIED_SQL

    return f"""
WITH d AS (SELECT DISTINCT * FROM ({CLASSIFIED_SQL}) c WHERE response_class = 'data'),
e AS (SELECT crawl_id, repo_name, page, fetched_at, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i, body
      FROM d),
f AS (SELECT repo_name, page, CAST(i + 1 AS INTEGER) AS pos, fetched_at,
             json_extract_string(body, '$[' || i || '].user.login') AS login,
             CAST(json_extract(body, '$[' || i || '].user.id') AS BIGINT) AS user_id,
             json_extract_string(body, '$[' || i || '].user.type') AS user_type,
             TRY_CAST(json_extract_string(body, '$[' || i || '].starred_at') AS TIMESTAMPTZ) AS starred_at
      FROM e),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login, repo_name
                                                  ORDER BY fetched_at DESC, page, pos) AS rn
                     FROM f WHERE login IS NOT NULL) x WHERE rn = 1)
SELECT login, user_id, user_type, repo_name, starred_at, loaded_at FROM raw_stars r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.login = r.login AND w.repo_name = r.repo_name)
UNION ALL SELECT login, user_id, user_type, repo_name, starred_at, fetched_at FROM w
"""


def _stream_user_rollup_sql() -> str:
    from starledger.plans.ingest_jobs import MERGE_UPSERT_SQL
    from starledger.plans.layer_reports import USER_ROLLUP_SQL

    return USER_ROLLUP_SQL.replace("FROM raw_stars", f"FROM ({MERGE_UPSERT_SQL}) merged")


STREAM_INGEST_SQL = _stream_ingest_sql()
STREAM_USER_ROLLUP_SQL = _stream_user_rollup_sql()

STREAM_DEDUPE_RECORDS_SQL = f"""
WITH p AS (SELECT *, {PARSED_INSTANT_SQL} AS ts FROM star_records)
SELECT login, repo_name, ts AS starred_at, user_id, user_type, load_id AS first_load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY login, repo_name, ts
                               ORDER BY load_id ASC, user_id DESC NULLS LAST, (user_type IS NOT NULL) DESC) AS rn
  FROM p WHERE ts IS NOT NULL) x
WHERE rn = 1
"""

STREAM_REPO_HOURLY_STARS_SQL = f"""
SELECT repo_name, date_trunc('hour', starred_at) AS hour, count(*) AS stars, count(DISTINCT user_id) AS stargazers
FROM ({STREAM_DEDUPE_RECORDS_SQL}) s GROUP BY ALL
"""


def table_files(folder: str, name: str) -> str:
    """A pattern for exactly one table: a stream takes the single file or folder that it matches."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def stream_ingest(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream landed responses into the raw table, restartable from its checkpoint."""
    run = run_dir or new_run_dir(spark, "stream_ingest")
    return jobs.stream_ingest(spark, table_files(folder, "star_pages"), raw_stars(spark, folder), f"{run}/state", f"{run}/checkpoint")


def stream_user_rollup(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream extracted records into raw and keep the enriched layer and rollup current."""
    run = run_dir or new_run_dir(spark, "stream_user_rollup")
    return jobs.stream_user_rollup(spark, table_files(folder, "star_records"), raw_stars(spark, folder), f"{run}/state", f"{run}/checkpoint")


def stream_dedupe_records(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Distinct stars of the record stream."""
    run = run_dir or new_run_dir(spark, "stream_dedupe_records")
    return jobs.stream_dedupe_records(spark, table_files(folder, "star_records"), f"{run}/state", f"{run}/checkpoint")


def stream_repo_hourly_stars(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Hourly distinct stars and stargazers per repository from the record stream."""
    run = run_dir or new_run_dir(spark, "stream_repo_hourly_stars")
    return jobs.stream_repo_hourly_stars(spark, table_files(folder, "star_records"), f"{run}/state", f"{run}/checkpoint")
