"""A live leaderboard of repositories over an append-only history of star records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.operators.incremental import RAW_COLUMNS
from starledger.operators.pages import RESPONSE_SCHEMA, distinct_responses, flatten_pages
from starledger.sources.tables import is_written, write_table
from starledger.streaming.jobs import read_stream, run_stream
from starledger.streaming.state import KeyedTable, VersionedTable

ACCOUNT = ["user_id", "repo_name"]


def newest_stars(history: DataFrame) -> DataFrame:
    """(user_id, repo_name, starred_at): each human account's newest star of each repository."""
    people = history.filter("user_type = 'User' and user_id is not null and starred_at is not null")
    return people.groupBy(*ACCOUNT).agg(F.max("starred_at").alias("starred_at"))


def leaderboard(tracked: DataFrame, newest: DataFrame) -> DataFrame:
    """Tracked repositories by the accounts that starred them in the last seven days, then by all their accounts.

    The seven days end at the newest star of any tracked repository.
    """
    counted = newest.join(tracked.select("repo_name").distinct(), "repo_name", "left_semi")
    week = counted.agg(F.max("starred_at") - F.expr("INTERVAL '168' HOUR")).scalar()
    totals = counted.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("stargazers"), F.count_if(F.col("starred_at") > week).alias("stars_7d"), F.max("starred_at").alias("newest_star"))
    board = tracked.select("repo_id", "repo_name").join(totals, "repo_name", "left").fillna(0, ["stargazers", "stars_7d"])
    # One row per tracked repository is ranked.
    rank = F.row_number().over(Window.orderBy(F.desc("stars_7d"), F.desc("stargazers"), "repo_id"))
    return board.select(rank.alias("rank"), "repo_id", "repo_name", "stargazers", "stars_7d", "newest_star")


def stream_leaderboard(spark: SparkSession, landing: str, tracked: DataFrame, initial: DataFrame, state_root: str, checkpoint: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the records of landed responses to the history, and bring the leaderboard up to date after each batch.

    ``initial`` is the history so far; it is read once and never copied. Each batch adds a part
    of its own to ``{state_root}/history``. An account counts once per repository, by its newest star, so copies,
    renames and repeated stars change no count. That state is split by key, and a batch rewrites only
    the parts it touches. A batch that is replayed after a failure writes the same parts again.
    """
    start = f"{state_root}/start"
    if not is_written(spark, start):
        write_table(newest_stars(initial), start)
    stars = KeyedTable(spark, f"{state_root}/newest_stars", spark.read.parquet(start), ACCOUNT)
    history = VersionedTable(spark, f"{state_root}/history")
    board = VersionedTable(spark, f"{state_root}/leaderboard", leaderboard(tracked, stars.initial))

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy(*ACCOUNT).agg(F.max("starred_at").alias("starred_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = flatten_pages(distinct_responses(batch).filter("response_class = 'data'"))
        landed = history.write(batch_id, records.withColumnRenamed("fetched_at", "loaded_at").select(*RAW_COLUMNS))
        stars.update(batch_id, newest_stars(landed), merge)
        board.write(batch_id, leaderboard(tracked, stars.read()))

    run_stream(read_stream(spark, landing, RESPONSE_SCHEMA, file_glob, max_files_per_trigger), handle, checkpoint, "stream_leaderboard")
    return board.read_latest()
