"""Walks of a listing, followed answer by answer: what each received, and where it ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import iso_instant, utc_date
from starledger.operators.pages import TERMINAL_CLASSES, distinct_responses, flatten_pages

# Ends after which nothing newer than the cursor is left unread; other walks are interrupted.
WHOLE_ENDS = ("loaded", "empty", "page_cap")


def listed_crawls(answers: DataFrame) -> DataFrame:
    """(crawl_id, repo_name, started_at, turn): ``turn`` numbers each repository's crawls in time order."""
    crawls = answers.groupBy("crawl_id").agg(F.min("repo_name").alias("repo_name"), F.min("fetched_at").alias("started_at"))
    return crawls.withColumn("turn", F.row_number().over(Window.partitionBy("repo_name").orderBy("started_at", "crawl_id")))


def follow_walks(answers: DataFrame, crawls: DataFrame) -> DataFrame:
    """One row per page that a walk receives an answer for: which answers, and whether the walk ends there.

    A walk asks for pages 1, 2, ... An answer to a page that is rate-limited is followed by the next one, if there is
    any. The walk ends (``ended``) at an answer that ends the listing or is broken, or as ``loaded`` at
    the first record from before the UTC date of the repository's cursor; ``stop_pos`` is its position. No page after that is
    asked for. Where no answer is left it ends as ``open``; this is not marked, since nothing was received.

    ``crawls`` has ``crawl_id`` and ``cursor_before``. ``last`` is the latest answer received for the page and ``received`` their number.
    Windows hold a row per page of one walk, without bodies.
    """
    seen = distinct_responses(answers.join(crawls.select("crawl_id", "cursor_before"), "crawl_id"))
    old = F.transform("elements", lambda x: F.coalesce(utc_date(iso_instant(x["starred_at"])) < utc_date("cursor_before"), F.lit(False)))
    answer = F.struct("fetched_at", "attempt", "body", "response_class", F.array_position(old, F.lit(True)).alias("stop_pos"))
    # A page is asked for a few times at most.
    pages = seen.groupBy("crawl_id", "page").agg(F.array_sort(F.collect_list(answer)).alias("answers"))
    served = F.array_position(F.transform("answers", lambda a: a["response_class"] != "rate_limited"), F.lit(True)).cast("int")
    pages = pages.withColumn("served", served).withColumn("received", F.when(F.col("served") > 0, F.col("served")).otherwise(F.size("answers")))
    pages = pages.withColumn("last", F.element_at("answers", F.col("received")))
    ended = (F.when(F.col("served") == 0, "open").when(F.col("last.response_class").isin(*TERMINAL_CLASSES), F.col("last.response_class"))
             .when(F.col("last.stop_pos") > 0, "loaded"))
    pages = pages.select("crawl_id", "page", "received", F.struct("last.fetched_at", "last.attempt").alias("last"), "last.stop_pos", ended.alias("ended"))
    in_order = Window.partitionBy("crawl_id").orderBy("page")
    before = F.count("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return pages.withColumn("_nth", F.row_number().over(in_order)).withColumn("_ends", before).filter(
        (F.col("_nth") == F.col("page")) & (F.col("_ends") == 0)).drop("_nth", "_ends")


def received_answers(answers: DataFrame, followed: DataFrame) -> DataFrame:
    """The rows of ``answers`` that the followed walks received, as they were delivered."""
    asked = followed.select("crawl_id", "page", "last")
    return answers.join(asked, ["crawl_id", "page"]).filter(F.struct("fetched_at", "attempt") <= F.col("last")).select(*answers.columns)


def kept_records(landed: DataFrame, followed: DataFrame) -> DataFrame:
    """The records of landed answers, up to where their walk met a star that was loaded before."""
    data = distinct_responses(landed).filter(F.col("response_class") == "data")
    stops = followed.filter("stop_pos > 0").select("crawl_id", "page", "stop_pos")
    return flatten_pages(data).join(stops, ["crawl_id", "page"], "left").filter("stop_pos is null or pos < stop_pos").drop("stop_pos")
