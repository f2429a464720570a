"""The public activity archive: backfill, reconciliation, repository names, candidates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import instant_literal
from starledger.operators.keyed import latest_per_key

STAR_EVENT = "WatchEvent"
STAR_ACTION = "started"
FORK_EVENT = "ForkEvent"


def archive_stars(archive: DataFrame) -> DataFrame:
    """Star events of the archive."""
    return archive.filter((F.col("event_type") == F.lit(STAR_EVENT)) & (F.col("action") == F.lit(STAR_ACTION)))


def tracked_archive_stars(archive: DataFrame, tracked: DataFrame, before: dt.datetime) -> DataFrame:
    """Archive stars on tracked repositories before ``before``, named by the tracked name.

    Repositories are matched on their permanent id, so renames and case changes in the
    archive do not matter.
    """
    names = tracked.select("repo_id", F.col("repo_name").alias("tracked_name"))
    return (
        archive_stars(archive).filter(F.col("created_at") < instant_literal(before))
        .join(names, "repo_id")
        .select(F.col("actor_login").alias("login"), F.col("actor_id").alias("user_id"),
                F.col("tracked_name").alias("repo_name"), F.col("created_at").alias("starred_at"))
    )


def untracked_candidates(archive: DataFrame, tracked: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` untracked repositories with most distinct archive stargazers.

    Each is named by its latest event; copies of an event change neither figure.
    """
    stars = archive_stars(archive).join(tracked.select("repo_id"), "repo_id", "left_anti")
    per_repo = stars.groupBy("repo_id").agg(
        F.count_distinct("actor_id").alias("stargazers"),
        F.max_by("repo_name", F.struct("created_at", "event_id")).alias("repo_name"),
    )
    top = per_repo.orderBy(F.desc("stargazers"), F.asc("repo_id")).limit(k)
    # The ranking window runs over the k rows kept by the top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("stargazers"), F.asc("repo_id")))
    return top.select(rank.cast("int").alias("rank"), "repo_id", "repo_name", "stargazers")


def repo_name_history(archive: DataFrame, tracked: DataFrame) -> DataFrame:
    """Every name a tracked repository carried in the archive, with first and last sighting."""
    current = tracked.select("repo_id", F.col("repo_name").alias("current_name"))
    events = archive.join(current, "repo_id")
    return events.groupBy("repo_id", "repo_name", "current_name").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count_distinct("event_id").alias("events"),
    ).select("repo_id", "repo_name", "current_name", "first_seen", "last_seen", "events",
             (F.col("repo_name") == F.col("current_name")).alias("is_current"))


def archive_backfill(archive: DataFrame, tracked: DataFrame, raw: DataFrame, cutover: dt.datetime) -> DataFrame:
    """Star history from the archive before ``cutover`` and the live raw table from it on.

    One row per (user_id, repo_name): latest star, then the live source, then greatest login.
    """
    old = tracked_archive_stars(archive, tracked, cutover).withColumn("source", F.lit("archive"))
    live = raw.filter(F.col("user_id").isNotNull() & (F.col("starred_at") >= instant_literal(cutover))).select(
        "login", "user_id", "repo_name", "starred_at", F.lit("live").alias("source"))
    both = old.unionByName(live)
    return latest_per_key(
        both, ["user_id", "repo_name"],
        [F.col("starred_at"), F.col("source") == F.lit("live"), F.col("login")],
    ).select("login", "user_id", "repo_name", "starred_at", "source")


def archive_reconciliation(archive: DataFrame, tracked: DataFrame, raw: DataFrame, until: dt.datetime) -> DataFrame:
    """Per tracked repository: (account, repository) pairs in both sources or only one,
    and pairs in both whose times never agree.

    Both sources are tagged and unioned, then reduced by two groupings, (pair, time) and
    pair; there is no join of the two event sets.
    """
    a = tracked_archive_stars(archive, tracked, until).select(
        "user_id", "repo_name", "starred_at", F.lit(True).alias("in_a"), F.lit(False).alias("in_r"))
    r = raw.filter(F.col("user_id").isNotNull() & (F.col("starred_at") < instant_literal(until))).select(
        "user_id", "repo_name", "starred_at", F.lit(False).alias("in_a"), F.lit(True).alias("in_r"))
    by_time = a.unionByName(r).groupBy("user_id", "repo_name", "starred_at").agg(
        F.bool_or("in_a").alias("in_a"), F.bool_or("in_r").alias("in_r"))
    by_pair = by_time.groupBy("user_id", "repo_name").agg(
        F.bool_or("in_a").alias("in_a"), F.bool_or("in_r").alias("in_r"),
        F.bool_or(F.col("in_a") & F.col("in_r")).alias("same_time"))
    per_repo = by_pair.groupBy("repo_name").agg(
        F.count_if(F.col("in_a") & F.col("in_r")).alias("both"),
        F.count_if(F.col("in_a") & ~F.col("in_r")).alias("archive_only"),
        F.count_if(~F.col("in_a") & F.col("in_r")).alias("raw_only"),
        F.count_if(F.col("in_a") & F.col("in_r") & ~F.col("same_time")).alias("time_mismatch"),
    )
    counts = ["both", "archive_only", "raw_only", "time_mismatch"]
    return tracked.select("repo_name").join(per_repo, "repo_name", "left").select(
        "repo_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def fork_to_star(archive: DataFrame, tracked: DataFrame, raw: DataFrame) -> DataFrame:
    """Accounts that forked a tracked repository in the archive, and whether and when they starred it.

    One row per forking (user_id, repo_name): the account's latest login on its fork events,
    its first fork, its first star from either source (archive star events, matched on the
    repository's permanent id, or raw rows with a known id), and whether that star came
    first. Repeated events and rows change nothing.

    Forks and stars are tagged and unioned, then reduced to first times by one hash grouping
    on the pair, so a busy pair is combined map-side and the raw table is never sorted. The
    login is picked from fork events alone and joined back on the same pair partitioning.
    """
    names = tracked.select("repo_id", F.col("repo_name").alias("tracked_name"))
    no_time = F.lit(None).cast("timestamp")
    fork_events = (archive.filter((F.col("event_type") == F.lit(FORK_EVENT)) & F.col("actor_id").isNotNull())
                   .join(names, "repo_id")
                   .select(F.col("actor_id").alias("user_id"), F.col("tracked_name").alias("repo_name"),
                           "created_at", F.col("actor_login").alias("login"), "event_id"))
    forks = fork_events.select("user_id", "repo_name", F.col("created_at").alias("forked_at"),
                               no_time.alias("starred_at"))
    archived = (archive_stars(archive).filter(F.col("actor_id").isNotNull()).join(names, "repo_id")
                .select(F.col("actor_id").alias("user_id"), F.col("tracked_name").alias("repo_name"),
                        no_time.alias("forked_at"), F.col("created_at").alias("starred_at")))
    live = raw.filter(F.col("user_id").isNotNull()).select(
        "user_id", "repo_name", no_time.alias("forked_at"), "starred_at")
    firsts = forks.unionByName(archived).unionByName(live).groupBy("user_id", "repo_name").agg(
        F.min("forked_at").alias("first_forked_at"),
        F.min("starred_at").alias("first_starred_at"),
    ).filter(F.col("first_forked_at").isNotNull())
    logins = fork_events.groupBy("user_id", "repo_name").agg(
        F.max_by("login", F.struct("created_at", "event_id", "login")).alias("login"))
    return firsts.join(logins, ["user_id", "repo_name"]).select(
        "user_id", "login", "repo_name", "first_forked_at", "first_starred_at",
        F.col("first_starred_at").isNotNull().alias("starred"),
        F.coalesce(F.col("first_starred_at") < F.col("first_forked_at"), F.lit(False)).alias("starred_before_fork"),
    )
