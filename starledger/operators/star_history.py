"""When each star was listed, from repeated complete walks, and when it was found withdrawn.

All that is known of a star combines in any order: the earliest and latest walk that lists it,
and its newest record. So a stored history takes further crawls one by one or all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import month_bucket, utc_wall_clock
from starledger.operators.pages import crawl_summary, star_records_from_pages
from starledger.sources.tables import append_table, overwrite_partitions, path_exists, write_table

STAR = ["repo_name", "user_id", "starred_at"]
HISTORY_COLUMNS = [*STAR, "login", "user_type", "first_seen", "last_seen", "withdrawn_by"]

#: Folders that a stored history is spread over by repository; an update rewrites those of its repositories only.
PARTS = 64


def listed_stars(pages: DataFrame) -> DataFrame:
    """One row per star listed in ``pages``: first and last walk that lists it, and its ``newest`` record."""
    walks = crawl_summary(pages).select("crawl_id", "started_at")
    records = star_records_from_pages(pages).filter("user_id is not null and starred_at is not null").join(walks, "crawl_id")
    newest = F.struct("fetched_at", "crawl_id", (-F.col("page")).alias("page"), (-F.col("pos")).alias("pos"), "login", "user_type")
    return records.groupBy(*STAR).agg(F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"), F.max(newest).alias("newest"))


def whole_walks(pages: DataFrame) -> DataFrame:
    """(repo_name, started_at) of the crawls that reached the end of their listing; no other proves an absence."""
    return crawl_summary(pages).filter("outcome = 'empty'").select("repo_name", "started_at")


def with_withdrawals(stars: DataFrame, walks: DataFrame) -> DataFrame:
    """``stars`` with ``withdrawn_by``: the first whole walk after the last one that lists the star.

    A repository has as many whole walks as it was crawled, so they fit one row.
    """
    times = walks.groupBy("repo_name").agg(F.collect_set("started_at").alias("_walks"))
    later = F.array_min(F.filter("_walks", lambda t: t > F.col("last_seen")))
    return stars.join(times, "repo_name", "left").withColumn("withdrawn_by", later).drop("_walks")


def star_history(pages: DataFrame) -> DataFrame:
    """The history that ``pages`` alone give."""
    return with_withdrawals(listed_stars(pages), whole_walks(pages)).select("*", "newest.login", "newest.user_type").select(*HISTORY_COLUMNS)


def update_history(pages: DataFrame, state_dir: str) -> DataFrame:
    """Bring the history stored in ``state_dir`` up to date with the crawls in ``pages``, and return it.

    Crawls have to arrive whole, in any order. Taking the same crawl again changes nothing, so an update that
    was stopped is repeated. Merged parts are staged before they replace the stored ones.
    """
    spark, table, walks = pages.sparkSession, f"{state_dir}/history", f"{state_dir}/whole_walks"
    part = F.pmod(F.xxhash64("repo_name"), F.lit(PARTS)).cast("int").alias("part")
    append_table(whole_walks(pages), walks)
    seen = write_table(listed_stars(pages).select("*", part), f"{state_dir}/listed")
    touched = [r.part for r in pages.select(part).distinct().collect()]
    stars = seen
    if path_exists(spark, table):
        stored = spark.read.parquet(table).filter(F.col("part").isin(touched))
        stars = stored.select(*seen.columns).unionByName(seen).groupBy("part", *STAR).agg(
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("newest").alias("newest"))
    merged = write_table(with_withdrawals(stars, spark.read.parquet(walks)), f"{state_dir}/merged")
    overwrite_partitions(merged, table, "part")
    return spark.read.schema(merged.schema).parquet(table).select("*", "newest.login", "newest.user_type").select(*HISTORY_COLUMNS)


def stargazer_churn(history: DataFrame, walks: DataFrame) -> DataFrame:
    """Per repository and month of the star: new stars, those withdrawn since, and their share.

    Repositories without a whole walk have null for the latter two.
    """
    months = history.groupBy("repo_name", month_bucket(utc_wall_clock("starred_at")).alias("starred_month")).agg(
        F.count(F.lit(1)).alias("new_stars"), F.count("withdrawn_by").alias("withdrawn"))
    proven = walks.select("repo_name", F.lit(True).alias("proven")).distinct()
    known = lambda c: F.when(F.col("proven"), c)
    return months.join(proven, "repo_name", "left").select(
        "repo_name", "starred_month", "new_stars", known(F.col("withdrawn")).alias("withdrawn"),
        known(F.col("withdrawn") / F.col("new_stars")).alias("churn"))
