"""Reports over repeated complete walks: star history, churn and coordinated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import coordination, star_history as history
from starledger.operators.pages import star_records_from_pages
from starledger.plans.common import raw_stars
from starledger.plans.crawl_reports import CRAWL_SUMMARY_SQL, FLATTEN_PAGES_SQL
from starledger.session import ensure_checkpoint_dir, new_run_dir
from starledger.sources.tables import read_table

STAR_HISTORY_SQL = f"""
WITH f AS ({FLATTEN_PAGES_SQL}), c AS ({CRAWL_SUMMARY_SQL}),
s AS (SELECT f.repo_name, user_id, starred_at, min(started_at) AS first_seen, max(started_at) AS last_seen,
             arg_max((login, user_type), (fetched_at, crawl_id, -page, -pos)) AS r
      FROM f JOIN c USING (crawl_id) WHERE user_id IS NOT NULL AND starred_at IS NOT NULL GROUP BY ALL)
SELECT repo_name, user_id, starred_at, r[1] AS login, r[2] AS user_type, first_seen, last_seen,
       (SELECT min(started_at) FROM c WHERE c.repo_name = s.repo_name AND outcome = 'empty' AND started_at > last_seen) AS withdrawn_by
FROM s
""".replace("FROM star_pages", "FROM repo_walks")

STARGAZER_CHURN_SQL = f"""
WITH h AS ({STAR_HISTORY_SQL}), c AS ({CRAWL_SUMMARY_SQL.replace("FROM star_pages", "FROM repo_walks")}),
m AS (SELECT repo_name, date_trunc('month', timezone('UTC', starred_at)) AS starred_month, count(*) AS new_stars,
             count(withdrawn_by) AS gone FROM h GROUP BY ALL)
SELECT repo_name, starred_month, new_stars, CASE WHEN whole THEN gone END AS withdrawn, CASE WHEN whole THEN gone / new_stars END AS churn
FROM (SELECT *, repo_name IN (SELECT repo_name FROM c WHERE outcome = 'empty') AS whole FROM m) x
"""


def repo_walks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "repo_walks")


def star_history(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """When each star was first and last listed and found withdrawn; the history in ``state_dir`` is brought up to date."""
    return history.update_history(repo_walks(spark, folder), state_dir or new_run_dir(spark, "star_history"))


def stargazer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Stars withdrawn since, against the new stars of each repository and month."""
    pages = repo_walks(spark, folder)
    return history.stargazer_churn(history.star_history(pages), history.whole_walks(pages))


def coordinated_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts, labelled human, that star the same repositories within minutes."""
    ensure_checkpoint_dir(spark)
    columns = ["user_id", "repo_name", "starred_at"]
    people = [t.filter("user_type = 'User'").select(*columns) for t in (raw_stars(spark, folder), star_records_from_pages(repo_walks(spark, folder)))]
    return coordination.coordinated_groups(people[0].unionByName(people[1]).dropna())
