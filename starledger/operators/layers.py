"""The refinement layers: base, enriched and the per-user rollup.

base      one row per raw row, renamed and retyped, stamped with the load date
enriched  human rows only, with a surrogate key and month and year buckets
rollup    one row per (username, user_id): breadth and first/last activity
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import (
    epoch_ntz,
    load_date,
    month_bucket,
    surrogate_key,
    utc_wall_clock,
    year_bucket,
)

BASE_COLUMNS = ["user_id", "user_type", "username", "repo_name", "starred_at", "load_dt"]
ENRICHED_COLUMNS = ["stargazer_pk", "user_id", "username", "repo_name", "starred_at",
                    "starred_month", "starred_year"]
ROLLUP_COLUMNS = ["username", "user_id", "repos_starred", "first_starred_at", "last_starred_at",
                  "first_starred_month", "last_starred_month"]

# Column descriptions written with each layer.
BASE_COMMENTS = {
    "user_id": "Permanent numeric account id.",
    "user_type": "Account type as delivered: User, Bot or other.",
    "username": "Account login at load time; may change.",
    "repo_name": "Starred repository as owner/repo.",
    "starred_at": "Star time, UTC wall clock.",
    "load_dt": "Date of the rebuild that wrote the row.",
}
ENRICHED_COMMENTS = {
    "stargazer_pk": "MD5 surrogate key of user_id and repo_name.",
    "user_id": "Permanent numeric account id.",
    "username": "Account login at load time.",
    "repo_name": "Starred repository as owner/repo.",
    "starred_at": "Star time, UTC wall clock.",
    "starred_month": "First instant of the star's month.",
    "starred_year": "First instant of the star's year.",
}
ROLLUP_COMMENTS = {
    "username": "Account login.",
    "user_id": "Permanent numeric account id; the stable key.",
    "repos_starred": "Distinct tracked repositories this account starred.",
    "first_starred_at": "Earliest star over all tracked repositories.",
    "last_starred_at": "Latest star over all tracked repositories.",
    "first_starred_month": "Month of the earliest star.",
    "last_starred_month": "Month of the latest star.",
}


def base_projection(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Base layer: rename ``login`` to ``username``, make times UTC wall clock, stamp the date.

    No row is filtered, so nulls and unknown account types reach the layer's tests.
    """
    return raw.select(
        F.col("user_id"),
        F.col("user_type"),
        F.col("login").alias("username"),
        F.col("repo_name"),
        utc_wall_clock("starred_at").alias("starred_at"),
        load_date(as_of).alias("load_dt"),
    )


def human_filter(df: DataFrame) -> Column:
    """Keep accounts whose type is exactly ``User``; NULL and other types are dropped."""
    return df.filter(F.col("user_type") == F.lit("User"))


def enrich_stars(base: DataFrame, high_water: Column | None = None) -> DataFrame:
    """Enriched layer from base rows: humans strictly after ``high_water`` (default the epoch).

    ``high_water`` is a ``timestamp_ntz`` column expression; rows tying it, before it or with
    no time are left out. Nothing is deduplicated.
    """
    mark = epoch_ntz() if high_water is None else high_water
    kept = human_filter(base).filter(F.col("starred_at") > mark)
    return kept.select(
        surrogate_key("user_id", "repo_name").alias("stargazer_pk"),
        F.col("user_id"),
        F.col("username"),
        F.col("repo_name"),
        F.col("starred_at"),
        month_bucket("starred_at").alias("starred_month"),
        year_bucket("starred_at").alias("starred_year"),
    )


def enrich_raw(raw: DataFrame) -> DataFrame:
    """Enriched layer built in full straight from raw rows.

    The account-type filter is applied to the raw scan first, so it reaches the Parquet reader.
    """
    humans = raw.filter(F.col("user_type") == F.lit("User"))
    return enrich_stars(base_projection(humans))


def user_rollup(enriched: DataFrame) -> DataFrame:
    """Per (username, user_id): distinct repositories and first/last star and month.

    The exact distinct count is planned as a partial aggregate on (group, repo) before the
    shuffle, so a very active account costs one row per repository per task.
    """
    return enriched.groupBy("username", "user_id").agg(
        F.count_distinct("repo_name").alias("repos_starred"),
        F.min("starred_at").alias("first_starred_at"),
        F.max("starred_at").alias("last_starred_at"),
        F.min("starred_month").alias("first_starred_month"),
        F.max("starred_month").alias("last_starred_month"),
    )


def user_rollup_by_id(enriched: DataFrame) -> DataFrame:
    """Per permanent id: rollup over all names, named by the login of the latest star.

    One grouping on ``user_id`` computes the name too (``max_by`` over star time, then name).
    """
    with_id = enriched.filter(F.col("user_id").isNotNull())
    return with_id.groupBy("user_id").agg(
        F.max_by("username", F.struct("starred_at", "username")).alias("username"),
        F.count_distinct("repo_name").alias("repos_starred"),
        F.min("starred_at").alias("first_starred_at"),
        F.max("starred_at").alias("last_starred_at"),
        F.min("starred_month").alias("first_starred_month"),
        F.max("starred_month").alias("last_starred_month"),
    ).select(*ROLLUP_COLUMNS)
