"""Reports over the raw table and the rollup: counts, rankings, spans, coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import days_floor_between, ntz_literal


def repos_by_stars(raw: DataFrame) -> DataFrame:
    """Raw rows per repository, all types and dirty rows included, largest first."""
    return (
        raw.groupBy("repo_name").agg(F.count(F.lit(1)).alias("total_stargazers"))
        .orderBy(F.desc("total_stargazers"), F.asc("repo_name"))
    )


def recent_users(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rollup rows with the latest last star; ties by user_id (NULL last), then name.

    Planned as a single top-k (``TakeOrderedAndProject``): each task keeps only its best ``k``.
    """
    return rollup.orderBy(
        F.desc("last_starred_at"), F.asc_nulls_last("user_id"), F.asc("username")).limit(k)


def users_by_breadth(rollup: DataFrame) -> DataFrame:
    """Every rollup user, widest first; ties by user_id (NULL last), then name."""
    return rollup.select("username", "user_id", "repos_starred", "first_starred_at").orderBy(
        F.desc("repos_starred"), F.asc_nulls_last("user_id"), F.asc("username"))


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """A quick look at ``n`` rows with all columns; which rows is left open."""
    return df.limit(n)


def bot_activity(raw: DataFrame) -> DataFrame:
    """Per repository: all rows, rows of type exactly ``Bot``, and the bot share."""
    return raw.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("user_type") == F.lit("Bot")).alias("bot_rows"),
    ).withColumn("bot_share", F.col("bot_rows") / F.col("total_rows"))


def load_coverage(tracked: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded raw rows against the star totals the host reports, per tracked repository."""
    loaded = raw.groupBy("repo_name").agg(F.count(F.lit(1)).alias("stars_loaded"))
    return tracked.select("repo_name", "stars_reported").join(loaded, "repo_name", "left").select(
        "repo_name", "stars_reported",
        F.coalesce("stars_loaded", F.lit(0)).cast("bigint").alias("stars_loaded"),
        F.when(F.col("stars_reported") != 0,
               F.coalesce("stars_loaded", F.lit(0)) / F.col("stars_reported")).alias("coverage"),
    )


def user_cohorts(rollup: DataFrame) -> DataFrame:
    """Rollup rows per first-star month."""
    return rollup.groupBy("first_starred_month").agg(F.count(F.lit(1)).alias("users"))


def engagement_span(rollup: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per rollup row: whole days from first to last star, and from the last star to ``as_of``."""
    as_of_col = ntz_literal(as_of)
    return rollup.select(
        "username", "user_id",
        days_floor_between("last_starred_at", "first_starred_at", ntz=True).alias("span_days"),
        days_floor_between(as_of_col, F.col("last_starred_at"), ntz=True).alias("idle_days"),
    )


def user_monthly_activity(enriched: DataFrame) -> DataFrame:
    """Distinct repositories per account and month; a rename's two rows count once."""
    return enriched.filter(F.col("user_id").isNotNull()).groupBy("user_id", "starred_month").agg(
        F.count_distinct("repo_name").alias("stars"))


def top_repos(raw: DataFrame, k: int) -> DataFrame:
    """The ``k`` repositories with the most raw rows, ties by name ascending."""
    return (
        raw.groupBy("repo_name").agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("repo_name")).limit(k).select("repo_name")
    )


def starred_all_repos(enriched: DataFrame, required: DataFrame) -> DataFrame:
    """Accounts with a row for every repository in ``required`` (a small, bounded set).

    ``required`` is broadcast: it is a top-k result and holds at most k rows.
    """
    with_id = enriched.filter(F.col("user_id").isNotNull())
    needed = required.agg(F.count(F.lit(1))).scalar()
    marked = with_id.join(F.broadcast(required.withColumn("_req", F.lit(True))), "repo_name", "left")
    per_user = marked.groupBy("user_id").agg(
        F.max_by("username", F.struct("starred_at", "username")).alias("username"),
        F.count_distinct("repo_name").alias("repos_starred"),
        F.count_distinct(F.when(F.col("_req"), F.col("repo_name"))).alias("_covered"),
    )
    return (
        per_user.filter((F.col("_covered") == needed) & (needed > 0))
        .select("user_id", "username", "repos_starred")
    )


def window_sum_by_day(df: DataFrame, key: str, day: str, count: str, days: int) -> F.Column:
    """Sum of ``count`` over the current and ``days - 1`` preceding calendar days of ``key``."""
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
    return F.sum(count).over(w)
