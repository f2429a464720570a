"""Layer builds and the reports the team reads off them.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import layers, quality, reports
from starledger.plans.common import DEFAULT_AS_OF, SPAN_AS_OF, raw_stars, tracked_repos
from starledger.session import new_run_dir
from starledger.sources.tables import write_table

# Reference SQL (DuckDB, over views named after the tables) stating what each report returns.
ENRICHED_SQL = """
SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(repo_name, '_dbt_utils_surrogate_key_null_')) AS stargazer_pk,
       user_id, login AS username, repo_name,
       timezone('UTC', starred_at) AS starred_at,
       date_trunc('month', timezone('UTC', starred_at)) AS starred_month,
       date_trunc('year', timezone('UTC', starred_at)) AS starred_year
FROM raw_stars
WHERE user_type = 'User' AND starred_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""

USER_ROLLUP_SQL = f"""
SELECT username, user_id, count(DISTINCT repo_name) AS repos_starred,
       min(starred_at) AS first_starred_at, max(starred_at) AS last_starred_at,
       min(starred_month) AS first_starred_month, max(starred_month) AS last_starred_month
FROM ({ENRICHED_SQL}) e
GROUP BY username, user_id
"""

BASE_STARS_SQL = """
SELECT user_id, user_type, login AS username, repo_name, timezone('UTC', starred_at) AS starred_at,
       DATE '2026-11-01' AS load_dt
FROM raw_stars
"""

USER_ROLLUP_BY_ID_SQL = f"""
SELECT arg_max(username, (starred_at, username)) AS username, user_id,
       count(DISTINCT repo_name) AS repos_starred,
       min(starred_at) AS first_starred_at, max(starred_at) AS last_starred_at,
       min(starred_month) AS first_starred_month, max(starred_month) AS last_starred_month
FROM ({ENRICHED_SQL}) e
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

RECENT_USERS_SQL = f"""
SELECT * FROM ({USER_ROLLUP_SQL}) r
ORDER BY last_starred_at DESC, user_id ASC NULLS LAST, username ASC
LIMIT 10
"""

USERS_BY_BREADTH_SQL = f"""
SELECT username, user_id, repos_starred, first_starred_at FROM ({USER_ROLLUP_SQL}) r
ORDER BY repos_starred DESC, user_id ASC NULLS LAST, username ASC
"""

REPOS_BY_STARS_SQL = """
SELECT repo_name, count(*) AS total_stargazers FROM raw_stars
GROUP BY repo_name ORDER BY total_stargazers DESC, repo_name ASC
"""

BOT_ACTIVITY_SQL = """
SELECT repo_name, count(*) AS total_rows, count(*) FILTER (WHERE user_type = 'Bot') AS bot_rows,
       (count(*) FILTER (WHERE user_type = 'Bot')) / count(*) AS bot_share
FROM raw_stars GROUP BY repo_name
"""

LOAD_COVERAGE_SQL = """
SELECT t.repo_name, t.stars_reported, coalesce(c.n, 0) AS stars_loaded,
       CASE WHEN t.stars_reported <> 0 THEN coalesce(c.n, 0) / t.stars_reported END AS coverage
FROM tracked_repos t
LEFT JOIN (SELECT repo_name, count(*) AS n FROM raw_stars GROUP BY repo_name) c USING (repo_name)
"""

USER_COHORTS_SQL = f"""
SELECT first_starred_month, count(*) AS users FROM ({USER_ROLLUP_SQL}) r GROUP BY first_starred_month
"""

ENGAGEMENT_SPAN_SQL = f"""
SELECT username, user_id,
       CAST(floor(epoch_us(last_starred_at - first_starred_at) / 86400000000.0) AS BIGINT) AS span_days,
       CAST(floor(epoch_us(TIMESTAMP '2026-11-01 00:00:00' - last_starred_at) / 86400000000.0) AS BIGINT)
         AS idle_days
FROM ({USER_ROLLUP_SQL}) r
"""

USER_MONTHLY_ACTIVITY_SQL = f"""
SELECT user_id, starred_month, count(DISTINCT repo_name) AS stars
FROM ({ENRICHED_SQL}) e WHERE user_id IS NOT NULL GROUP BY user_id, starred_month
"""

STARRED_ALL_REPOS_SQL = f"""
WITH top5 AS (
  SELECT repo_name FROM raw_stars GROUP BY repo_name ORDER BY count(*) DESC, repo_name ASC LIMIT 5
), e AS (SELECT * FROM ({ENRICHED_SQL}) x WHERE user_id IS NOT NULL)
SELECT user_id, arg_max(username, (starred_at, username)) AS username,
       count(DISTINCT repo_name) AS repos_starred
FROM e GROUP BY user_id
HAVING count(DISTINCT repo_name) FILTER (WHERE repo_name IN (SELECT repo_name FROM top5))
       = (SELECT count(*) FROM top5)
"""

SAMPLE_RAW_ROWS_SQL = """
SELECT * FROM raw_stars ORDER BY login, repo_name LIMIT 5
"""


def _write(spark: SparkSession, name: str, df: DataFrame, comments=None) -> DataFrame:
    return write_table(df, f"{new_run_dir(spark, name)}/{name}", comments)


def enriched_layer(spark: SparkSession, folder: str) -> DataFrame:
    return layers.enrich_raw(raw_stars(spark, folder))


def rollup_layer(spark: SparkSession, folder: str) -> DataFrame:
    return layers.user_rollup(enriched_layer(spark, folder))


def base_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Base layer over the whole raw table, replaced in full and stamped with the load date."""
    base = layers.base_projection(raw_stars(spark, folder), DEFAULT_AS_OF)
    return _write(spark, "base_stars", base, layers.BASE_COMMENTS)


def enrich_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched layer built in full: human rows with surrogate key and month/year buckets."""
    return _write(spark, "enriched_stars", enriched_layer(spark, folder), layers.ENRICHED_COMMENTS)


def user_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship rollup: per (username, user_id), repositories starred and first/last star."""
    return _write(spark, "user_rollup", rollup_layer(spark, folder), layers.ROLLUP_COMMENTS)


def user_rollup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup keyed by the permanent id, named by the login of the latest star."""
    return layers.user_rollup_by_id(enriched_layer(spark, folder))


def recent_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rollup rows with the most recent last star."""
    return reports.recent_users(rollup_layer(spark, folder))


def users_by_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """All rollup users ranked by how many repositories they starred."""
    return reports.users_by_breadth(rollup_layer(spark, folder))


def repos_by_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per repository, largest first."""
    return reports.repos_by_stars(raw_stars(spark, folder))


def sample_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Five raw rows with all columns."""
    return reports.sample_rows(raw_stars(spark, folder), 5)


def bot_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Bot rows and their share per repository."""
    return reports.bot_activity(raw_stars(spark, folder))


def load_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows against reported star totals per tracked repository."""
    return reports.load_coverage(tracked_repos(spark, folder), raw_stars(spark, folder))


def user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup users per first-star month."""
    return reports.user_cohorts(rollup_layer(spark, folder))


def engagement_span(spark: SparkSession, folder: str) -> DataFrame:
    """Days between first and last star, and since the last, per rollup user."""
    return reports.engagement_span(rollup_layer(spark, folder), SPAN_AS_OF)


def user_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repositories starred per account and month."""
    return reports.user_monthly_activity(enriched_layer(spark, folder))


def starred_all_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that starred each of the five most-starred repositories."""
    raw = raw_stars(spark, folder)
    return reports.starred_all_repos(layers.enrich_raw(raw), reports.top_repos(raw, 5))


def check_suite_over_layers(spark: SparkSession, raw: DataFrame) -> DataFrame:
    base = layers.base_projection(raw, DEFAULT_AS_OF)
    enriched = layers.enrich_raw(raw)
    rollup = layers.user_rollup(enriched)
    return quality.check_suite(spark, {"base": base, "enriched": enriched, "rollup": rollup})
