"""Where the daily job drops delivered stars, so that lost ones can be loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.incremental import on_or_after_cursor_date, raw_cursor
from starledger.operators.layers import enrich_raw
from starledger.operators.pages import crawl_stops, distinct_responses, flatten_pages

#: Steps that can drop a record, in the order in which it passes them.
STEPS = ("stop", "login", "cursor", "key")

STAR = ["repo_name", "user_id"]


def records_by_step(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """All delivered records with ``step``: the number in ``STEPS`` of the first one that can drop it on its way into ``raw``.

    stop    the record's page comes after the response that ended the walk
    login   the record names no login
    cursor  the star is older than the day of the newest one in ``raw``
    key     nothing but another record of the same login and repository can have been loaded instead
    """
    responses = distinct_responses(pages)
    records = flatten_pages(responses.filter("response_class = 'data'")).join(crawl_stops(responses), "crawl_id", "left")
    loaded_from = raw_cursor(raw).scalar()
    step = (F.when(F.col("page") >= F.col("stop_page"), 0).when(F.col("login").isNull(), 1)
            .when(~on_or_after_cursor_date(F.col("starred_at"), loaded_from), 2).otherwise(3))
    return records.withColumn("step", step).drop("stop_page")


def trace_stars(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per delivered account and repository, with the step that dropped it on its way into the enriched layer.

    ``records`` come from ``records_by_step``, and ``loaded`` is the raw table after the load.
    ``dropped_by`` is null for stars that arrive, and ``filter`` for those that are in the raw table only. If
    several steps dropped records of a star, it names the last: that record came furthest.
    """
    arrived = loaded.select(*STAR, F.lit(False).alias("enriched")).unionByName(enrich_raw(loaded).select(*STAR, F.lit(True).alias("enriched")))
    arrived = arrived.filter("user_id is not null").groupBy(*STAR).agg(F.max("enriched").alias("enriched"))
    stars = records.filter("user_id is not null").groupBy(*STAR).agg(
        F.count(F.lit(1)).alias("records"), F.max("starred_at").alias("starred_at"), F.max("step").alias("step"))
    names = F.array(*[F.lit(s) for s in STEPS])
    dropped_by = F.when(F.col("enriched"), None).when(~F.col("enriched"), "filter").otherwise(names[F.col("step")])
    return stars.join(arrived, STAR, "left").select(*STAR, "records", "starred_at", dropped_by.alias("dropped_by"))


def lost_records(records: DataFrame, traced: DataFrame) -> DataFrame:
    """The records of stars that never reached the raw table, in its shape, to be upserted into it.

    A record without a login takes one that another record gives for its account. It is left out if there is none,
    since the raw table is keyed by login.
    """
    lost = records.join(traced.filter(F.col("dropped_by").isin(*STEPS)).select(*STAR), STAR, "left_semi")
    logins = records.filter("user_id is not null and login is not null").groupBy("user_id").agg(
        F.max_by("login", F.struct("fetched_at", "login")).alias("known_login"))
    return lost.join(logins, "user_id", "left").withColumn("login", F.coalesce("login", "known_login")).filter("login is not null").select(
        "login", "user_id", "user_type", "repo_name", "starred_at", F.col("fetched_at").alias("loaded_at"))
