"""One history of stars from every source, with the login that each account had at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import iso_instant, utc_date
from starledger.operators.archive import STAR_ACTION, STAR_EVENT
from starledger.session import ensure_checkpoint_dir


def account_sightings(tracked: DataFrame, raw: DataFrame, records: DataFrame, page_records: DataFrame, archive: DataFrame) -> DataFrame:
    """Every row of any source that shows an account id with a login: who, when seen, and which star, if it is one.

    ``repo_id`` is null for repositories that aren't tracked. The archive knows repositories by
    their id, the other sources by the tracked name.
    """
    names = tracked.select("repo_id", "repo_name")
    named = [
        raw.select("user_id", "login", "repo_name", "starred_at", F.col("loaded_at").alias("seen_at")),
        records.select("user_id", "login", "repo_name", iso_instant("starred_at").alias("starred_at"), F.col("extracted_at").alias("seen_at")),
        page_records.select("user_id", "login", "repo_name", "starred_at", F.col("fetched_at").alias("seen_at")),
    ]
    listed = reduce(DataFrame.unionByName, named).join(names, "repo_name", "left").drop("repo_name").withColumn("archived", F.lit(False))
    is_star = (F.col("event_type") == STAR_EVENT) & (F.col("action") == STAR_ACTION)
    events = archive.select(
        F.col("actor_id").alias("user_id"), F.col("actor_login").alias("login"), F.when(is_star, F.col("created_at")).alias("starred_at"),
        F.col("created_at").alias("seen_at"), "repo_id", F.lit(True).alias("archived")).join(names.select("repo_id"), "repo_id", "left_semi")
    others = archive.join(names.select("repo_id"), "repo_id", "left_anti").select(
        F.col("actor_id").alias("user_id"), F.col("actor_login").alias("login"), F.lit(None).cast("timestamp").alias("starred_at"),
        F.col("created_at").alias("seen_at"), F.lit(None).cast("bigint").alias("repo_id"), F.lit(True).alias("archived"))
    return listed.unionByName(events).unionByName(others).filter("user_id is not null and login is not null")


def with_login_at(stars: DataFrame, sightings: DataFrame) -> DataFrame:
    """``stars`` with ``login``: that of the account's latest sighting up to ``starred_at``, else of its earliest one.

    On equal times the greatest login counts. Sightings and stars meet day by day, and only one
    row a day is carried on to an account's later days, so that even an account with a great
    part of all rows is spread over many tasks.
    """
    logins = sightings.groupBy("user_id", F.col("seen_at").alias("_at")).agg(F.max("login").alias("_login"))
    columns = stars.columns
    moments = logins.withColumn("_star", F.lit(None).cast(stars.select(F.struct(*columns)).schema[0].dataType)).unionByName(
        stars.select("user_id", F.col("starred_at").alias("_at"), F.lit(None).cast("string").alias("_login"), F.struct(*columns).alias("_star")))
    moments = moments.withColumn("_day", utc_date("_at"))

    # With a range frame, a star also sees the login of its own instant.
    so_far = Window.partitionBy("user_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = moments.withColumn("_same_day", F.last("_login", ignorenulls=True).over(so_far)).filter("_star is not null")

    seen = F.when(F.col("_login").isNotNull(), F.col("_at"))
    days = moments.groupBy("user_id", "_day").agg(F.max_by("_login", seen).alias("_newest"), F.min_by("_login", seen).alias("_oldest"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    days = days.select(
        "user_id", "_day",
        F.last("_newest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("_oldest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first"))
    return same_day.join(days, ["user_id", "_day"]).select("_star.*", F.coalesce("_same_day", "_before", "_first").alias("login"))


def account_logins(sightings: DataFrame) -> DataFrame:
    """(user_id, login, renamed): a login of each account, and whether it was seen under others too."""
    logins = sightings.groupBy("user_id").agg(F.min("login").alias("login"), F.max("login").alias("_last"))
    return logins.select("user_id", "login", (F.col("login") != F.col("_last")).alias("renamed"))


def _distinct_stars(sightings: DataFrame) -> DataFrame:
    """Each star of a tracked repository once, with when it was first seen and whether the archive has it."""
    return sightings.filter("repo_id is not null and starred_at is not null").groupBy("user_id", "repo_id", "starred_at").agg(
        F.min("seen_at").alias("first_seen"), F.max("archived").alias("archived"))


def star_warehouse(tracked: DataFrame, sightings: DataFrame, accounts: DataFrame, renamed: DataFrame) -> DataFrame:
    """One row per star of a tracked repository: account, repository and instant, from whichever source.

    ``accounts`` is what ``account_logins`` finds, and ``renamed`` the ids of those with several logins. Most accounts keep
    their login; only the stars of the others are placed among their sightings. These are read several times, so they are
    picked out of all sources once and checkpointed. Store ``renamed`` first: its size then tells whether it can be broadcast.
    """
    ensure_checkpoint_dir(sightings.sparkSession)
    of_renamed = sightings.join(renamed, "user_id", "left_semi").checkpoint()
    named = _distinct_stars(sightings).join(accounts.filter("not renamed").drop("renamed"), "user_id").unionByName(
        with_login_at(_distinct_stars(of_renamed), of_renamed))
    return named.join(tracked.select("repo_id", "repo_name"), "repo_id").select(
        "user_id", "repo_id", "starred_at", "repo_name", "login", "first_seen", "archived")
