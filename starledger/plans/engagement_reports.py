"""Engagement reports over the raw table: growth, cohorts, overlap, timing and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import engagement
from starledger.plans.common import TRENDING_AS_OF, raw_stars, tracked_repos

# Reference SQL (DuckDB). PAIRS: one row per human (user_id, repo_name) at its earliest star.
_HUMAN_ROWS = "SELECT * FROM raw_stars WHERE user_type = 'User' AND user_id IS NOT NULL"
_HUMANS = f"{_HUMAN_ROWS} AND starred_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'"
_PAIRS = f"""
SELECT user_id, repo_name, arg_max(login, (-epoch_us(starred_at), login)) AS username,
       timezone('UTC', min(starred_at)) AS starred_at,
       date_trunc('month', timezone('UTC', min(starred_at))) AS starred_month
FROM ({_HUMANS}) h GROUP BY user_id, repo_name
"""

STAR_GROWTH_SQL = f"""
WITH m AS (SELECT repo_name, starred_month, count(*) AS new_stars FROM ({_PAIRS}) p GROUP BY ALL)
SELECT repo_name, starred_month, new_stars,
       sum(new_stars) OVER (PARTITION BY repo_name ORDER BY starred_month) AS cumulative_stars FROM m
"""

NEW_VS_RETURNING_SQL = f"""
WITH p AS ({_PAIRS}), f AS (SELECT user_id, min(starred_month) AS first_month FROM p GROUP BY user_id)
SELECT repo_name, starred_month, count(*) FILTER (WHERE first_month = starred_month) AS new_accounts,
       count(*) FILTER (WHERE first_month < starred_month) AS returning_accounts
FROM p JOIN f USING (user_id) GROUP BY repo_name, starred_month
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', starred_at)) AS month FROM ({_HUMANS}) h),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
             count(*) AS active FROM m JOIN c USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since, a.active, s.cohort_size FROM a JOIN s USING (cohort_month)
"""

NEXT_REPO_TRANSITIONS_SQL = f"""
WITH s AS (SELECT user_id, repo_name AS from_repo,
                  lead(repo_name) OVER (PARTITION BY user_id ORDER BY starred_at, repo_name) AS to_repo
           FROM ({_PAIRS}) p)
SELECT from_repo, to_repo, count(*) AS transitions, count(DISTINCT user_id) AS accounts
FROM s WHERE to_repo IS NOT NULL GROUP BY ALL
"""

EARLY_ADOPTERS_SQL = f"""
SELECT repo_name, CAST(rank AS INTEGER) AS rank, user_id, username, starred_at FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY starred_at, user_id) AS rank FROM ({_PAIRS}) p) x
WHERE rank <= 100
"""

REPO_CO_STARS_SQL = f"""
WITH h AS (SELECT DISTINCT user_id, repo_name FROM ({_HUMAN_ROWS}) x),
s AS (SELECT repo_name, count(*) AS n FROM h GROUP BY repo_name),
p AS (SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared
      FROM h a JOIN h b ON a.user_id = b.user_id AND a.repo_name < b.repo_name GROUP BY ALL)
SELECT repo_a, repo_b, shared, sa.n + sb.n - shared AS either, shared / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN s sa ON sa.repo_name = repo_a JOIN s sb ON sb.repo_name = repo_b
"""

MONTHLY_ACTIVE_STARGAZERS_SQL = """
SELECT date_trunc('month', timezone('UTC', starred_at)) AS month, count(DISTINCT user_id) AS accounts,
       count(*) AS stars, count(DISTINCT repo_name) AS repos
FROM raw_stars WHERE user_type = 'User' AND user_id IS NOT NULL GROUP BY 1
"""

STAR_TIME_PROFILE_SQL = """
SELECT repo_name, CAST(isodow(timezone('UTC', starred_at)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', starred_at)) AS INTEGER) AS hour, count(*) AS stars
FROM raw_stars WHERE starred_at IS NOT NULL GROUP BY ALL
"""

REPO_STAR_VELOCITY_SQL = """
WITH d AS (SELECT repo_name, CAST(timezone('UTC', starred_at) AS DATE) AS day, count(*) AS stars
           FROM raw_stars WHERE starred_at IS NOT NULL GROUP BY ALL)
SELECT repo_name, day, stars,
  sum(stars) OVER (PARTITION BY repo_name ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
    AS stars_7d,
  sum(stars) OVER (PARTITION BY repo_name ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
    AS stars_28d
FROM d
"""

TRENDING_REPOS_SQL = """
WITH c AS (
  SELECT repo_name,
    count(*) FILTER (WHERE starred_at > TIMESTAMPTZ '2026-10-24 06:00:00+00'
                       AND starred_at <= TIMESTAMPTZ '2026-10-31 06:00:00+00') AS recent,
    count(*) FILTER (WHERE starred_at > TIMESTAMPTZ '2026-10-17 06:00:00+00'
                       AND starred_at <= TIMESTAMPTZ '2026-10-24 06:00:00+00') AS previous
  FROM raw_stars GROUP BY repo_name)
SELECT CAST(row_number() OVER (ORDER BY recent DESC, repo_name) AS INTEGER) AS rank, repo_name, recent, previous,
       CASE WHEN previous <> 0 THEN (recent - previous) / previous END AS growth
FROM c ORDER BY recent DESC, repo_name LIMIT 10
"""

TOP_REPOS_PER_MONTH_SQL = """
WITH m AS (SELECT date_trunc('month', timezone('UTC', starred_at)) AS month, repo_name, count(*) AS stars
           FROM raw_stars WHERE starred_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY stars DESC) AS INTEGER) AS rank FROM m)
SELECT * FROM r WHERE rank <= 3
"""


def star_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New and cumulative human stars per repository and month."""
    pairs = engagement.star_pairs(raw_stars(spark, folder), with_username=False)
    return engagement.star_growth(pairs)


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository and month, stars from new versus returning accounts."""
    pairs = engagement.star_pairs(raw_stars(spark, folder), with_username=False)
    return engagement.new_vs_returning(pairs)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of first-star cohorts."""
    return engagement.cohort_retention(raw_stars(spark, folder))


def next_repo_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which repository humans star next after a given one."""
    pairs = engagement.star_pairs(raw_stars(spark, folder), with_username=False)
    return engagement.next_repo_transitions(pairs)


def early_adopters(spark: SparkSession, folder: str) -> DataFrame:
    """The first hundred human stargazers of each repository."""
    return engagement.early_adopters(engagement.star_pairs(raw_stars(spark, folder)))


def repo_co_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Exact shared human stargazers and Jaccard overlap per repository pair."""
    return engagement.repo_co_stars(raw_stars(spark, folder))


# Brute force: every star time of a bot against every star of the same bot.
BOT_BURST_WINDOWS_SQL = """
WITH s AS (SELECT DISTINCT login, repo_name, starred_at FROM raw_stars
           WHERE user_type = 'Bot' AND login IS NOT NULL AND starred_at IS NOT NULL),
w AS (SELECT a.login, a.starred_at AS window_start, count(*) AS n
      FROM (SELECT DISTINCT login, starred_at FROM s) a JOIN s b ON a.login = b.login
       AND b.starred_at >= a.starred_at AND b.starred_at < a.starred_at + INTERVAL 1 HOUR
      GROUP BY ALL),
t AS (SELECT login, count(*) AS total_stars FROM s GROUP BY login)
SELECT w.login, w.window_start, w.window_start + INTERVAL 1 HOUR AS window_end, w.n AS stars_in_window,
       t.total_stars
FROM w JOIN t USING (login)
QUALIFY row_number() OVER (PARTITION BY w.login ORDER BY w.n DESC, w.window_start) = 1
"""


REPO_TOPIC_OVERLAP_SQL = f"""
WITH rt AS (SELECT DISTINCT repo_name, topic FROM (SELECT repo_name, unnest(topics) AS topic FROM tracked_repos) x
            WHERE topic IS NOT NULL),
h AS (SELECT DISTINCT x.user_id, rt.topic FROM ({_HUMANS}) x JOIN rt USING (repo_name)),
s AS (SELECT topic, count(*) AS n FROM h GROUP BY topic),
p AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared
      FROM h a JOIN h b ON a.user_id = b.user_id AND a.topic < b.topic GROUP BY ALL)
SELECT topic_a, topic_b, shared, CAST(sa.n + sb.n - shared AS BIGINT) AS either, shared / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN s sa ON sa.topic = topic_a JOIN s sb ON sb.topic = topic_b
"""


def approx_repo_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash estimate of the Jaccard overlap for every repository pair."""
    return engagement.approx_repo_similarity(raw_stars(spark, folder))


def approx_distinct_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct stargazers per repository and month."""
    return engagement.approx_distinct_stargazers(raw_stars(spark, folder))


def approx_star_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile time between consecutive stars per repository."""
    return engagement.approx_star_gap_quantiles(raw_stars(spark, folder))


def monthly_active_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct human accounts starring per month."""
    return engagement.monthly_active_stargazers(raw_stars(spark, folder))


def star_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stars per repository, weekday and hour."""
    return engagement.star_time_profile(raw_stars(spark, folder))


def repo_star_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stars per repository with rolling 7- and 28-day totals."""
    return engagement.repo_star_velocity(raw_stars(spark, folder))


def trending_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Ten repositories with most stars in the last week, with week-on-week growth."""
    return engagement.trending_repos(raw_stars(spark, folder), TRENDING_AS_OF)


def top_repos_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Three most-starred repositories of each month, ties sharing a rank."""
    return engagement.top_repos_per_month(raw_stars(spark, folder))


def bot_burst_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per bot account, the one-hour window with most of its stars, next to its total."""
    bots = raw_stars(spark, folder).filter(F.col("user_type") == F.lit("Bot"))
    return engagement.densest_star_windows(bots, 3600)


def repo_topic_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared human stargazers between repository topics: which topic communities share accounts."""
    return engagement.topic_overlap(raw_stars(spark, folder), tracked_repos(spark, folder))
