"""Landed listing responses: classify, stop each crawl at its terminal page, flatten.

A crawl walks one repository's pages 1, 2, ... and lands one row per response. Only the
bodies of kept data pages are parsed, with a declared schema holding the four fields the
pipeline uses; everything else in a record is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions import iso_instant, retry_after_seconds, utc_date

# Declared schema of one data body: the fields a star record is built from.
RECORD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("starred_at", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("login", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
    ])),
]))

# Schema of a landed response row.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("rate_remaining", T.IntegerType()),
    T.StructField("rate_reset", T.LongType()),
    T.StructField("body", T.StringType()),
])

LOW_QUOTA = 50
# Quota assumed when a response carries no remaining-quota header.
MISSING_QUOTA = 999
PAGE_CAP_TEXT = "pagination is limited"
TERMINAL_CLASSES = ("empty", "page_cap", "error", "malformed")

FLAT_COLUMNS = ["crawl_id", "repo_name", "page", "attempt", "pos", "login", "user_id",
                "user_type", "starred_at", "fetched_at"]


def response_class(body="body", rate_remaining="rate_remaining") -> F.Column:
    """Class of one response body.

    A JSON array is ``empty`` or ``data`` (quota ignored). A JSON object with a text
    ``message`` is ``rate_limited`` when the remaining quota (999 if absent) is under 50,
    else ``page_cap`` when the message mentions the pagination limit, else ``error``.
    Anything else, such as HTML, cut-off JSON or JSON with text after it, is ``malformed``.
    """
    b = F.col(body)
    # Inside brackets a whole JSON value is one element; trailing text makes the list invalid.
    whole = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    length = F.json_array_length(b)
    keys = F.json_object_keys(b)
    message_is_text = F.expr(
        f"schema_of_variant(variant_get(try_parse_json({body}), '$.message')) = 'STRING'")
    message = F.get_json_object(b, "$.message")
    quota = F.coalesce(F.col(rate_remaining), F.lit(MISSING_QUOTA))
    return (
        F.when(~F.coalesce(whole, F.lit(False)), F.lit("malformed"))
        .when(length == 0, F.lit("empty"))
        .when(length > 0, F.lit("data"))
        .when(F.array_contains(keys, "message") & message_is_text,
              F.when(quota < LOW_QUOTA, F.lit("rate_limited"))
              .when(message.contains(PAGE_CAP_TEXT), F.lit("page_cap"))
              .otherwise(F.lit("error")))
        .otherwise(F.lit("malformed"))
    )


def classify_responses(pages: DataFrame) -> DataFrame:
    """Every response row, with its ``response_class`` and, for data pages, its element count."""
    return pages.withColumn("response_class", response_class()).withColumn(
        "records", F.when(F.col("response_class") == "data", F.json_array_length("body")))


def distinct_responses(pages: DataFrame, elements: T.ArrayType = RECORD_SCHEMA) -> DataFrame:
    """Classified responses, with exact duplicates of landed rows counted once.

    ``elements`` holds the parsed elements of a data body. ``body`` becomes a hash of itself, so
    that no body is shuffled; the elements are parsed only if something reads them.
    """
    classified = classify_responses(pages)
    parsed = classified.withColumns({
        "elements": F.when(F.col("response_class") == "data", F.from_json("body", elements)),
        "body": F.sha2("body", 256)})
    return parsed.dropDuplicates([c for c in parsed.columns if c != "elements"])


def crawl_stops(classified: DataFrame) -> DataFrame:
    """Per crawl, the smallest page holding a terminal response (NULL when the walk is open)."""
    terminal = F.col("response_class").isin(*TERMINAL_CLASSES)
    return classified.groupBy("crawl_id").agg(F.min(F.when(terminal, F.col("page"))).alias("stop_page"))


def truncate_at_terminal_page(pages: DataFrame, elements: T.ArrayType = RECORD_SCHEMA) -> DataFrame:
    """Data rows of each crawl before its first terminal page; all of them if none.

    The rows are those of ``distinct_responses``: parsed elements and a hash in place of the body.

    The per-crawl stop is an aggregate joined back on ``crawl_id``; adaptive execution
    broadcasts it when small and splits a hot crawl on the other side when not.
    """
    classified = distinct_responses(pages, elements)
    stops = crawl_stops(classified)
    return (
        classified.filter(F.col("response_class") == "data")
        .join(stops, "crawl_id", "left")
        .filter(F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
        .drop("stop_page")
    )


def flatten_pages(kept: DataFrame) -> DataFrame:
    """One typed row per element of each kept data body; ``pos`` is 1-based.

    Star times are read as UTC instants from ISO-8601 text with an offset (NULL otherwise).
    """
    elements = kept.select(
        "crawl_id", "repo_name", "page", "attempt", "fetched_at",
        F.posexplode("elements").alias("pos0", "rec"),
    )
    return elements.select(
        "crawl_id", "repo_name", "page", "attempt",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("rec.user.login").alias("login"),
        F.col("rec.user.id").alias("user_id"),
        F.col("rec.user.type").alias("user_type"),
        iso_instant(F.col("rec.starred_at")).alias("starred_at"),
        "fetched_at",
    )


def star_records_from_pages(pages: DataFrame) -> DataFrame:
    """Classify, truncate each crawl at its terminal page, and flatten: the record feed."""
    return flatten_pages(truncate_at_terminal_page(pages))


def take_until_cursor(records: DataFrame, cursor: DataFrame) -> DataFrame:
    """Literal early stop: per crawl, records before the first one older than the cursor date.

    ``cursor`` is a one-row frame with column ``cursor``. A record is old when its UTC date is
    before the cursor's UTC date; records after the first old one are dropped even if newer.
    """
    flagged = records.withColumn("cursor", cursor.agg(F.max("cursor")).scalar()).withColumn(
        "_old", F.col("cursor").isNotNull() & (utc_date("starred_at") < utc_date("cursor")))
    first_old = flagged.filter("_old").groupBy("crawl_id").agg(
        F.min(F.struct("page", "pos")).alias("_first_old"))
    return (
        flagged.join(first_old, "crawl_id", "left")
        .filter(F.col("_first_old").isNull() | (F.struct("page", "pos") < F.col("_first_old")))
        .select(*FLAT_COLUMNS)
    )


def running_page_total(kept: DataFrame) -> DataFrame:
    """Per crawl in (page, attempt) order: records on each kept page and the running total.

    The window runs over page rows of one crawl, a few hundred at most, after bodies are dropped.
    """
    from pyspark.sql import Window

    w = (Window.partitionBy("crawl_id").orderBy("page", "attempt", "fetched_at")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.select(
        "crawl_id", "page", "attempt", "fetched_at",
        F.col("records").cast("bigint").alias("page_records"),
    ).select(
        "crawl_id", "page", "attempt", "page_records",
        F.sum("page_records").over(w).alias("running_records"),
    )


def refetch_schedule(pages: DataFrame) -> DataFrame:
    """Rate-limited responses never followed by a data response for the same crawl and page."""
    classified = distinct_responses(pages).drop("body", "elements")
    limited = classified.filter(F.col("response_class") == "rate_limited").alias("l")
    recovered = classified.filter(F.col("response_class") == "data").select(
        "crawl_id", "page", F.col("fetched_at").alias("data_at")).alias("d")
    lost = limited.join(
        recovered,
        (F.col("l.crawl_id") == F.col("d.crawl_id")) & (F.col("l.page") == F.col("d.page"))
        & (F.col("d.data_at") > F.col("l.fetched_at")),
        "left_anti",
    )
    wait = retry_after_seconds("rate_reset", "fetched_at")
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), wait.cast("decimal(18,6)"))
    return lost.select(
        "crawl_id", "repo_name", "page", "fetched_at",
        wait.alias("wait_seconds"),
        (F.col("fetched_at") + delay).alias("retry_at"),
    )


def crawl_summary(pages: DataFrame) -> DataFrame:
    """One health line per crawl: size, records, rate limits and how the walk ended."""
    classified = distinct_responses(pages).drop("body", "elements")
    terminal = F.col("response_class").isin(*TERMINAL_CLASSES)
    # Terminal row with the smallest page, the latest response breaking ties.
    end_key = F.when(terminal, F.struct(F.col("page"), -F.unix_micros("fetched_at")))
    summary = classified.groupBy("crawl_id").agg(
        F.min("repo_name").alias("repo_name"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("response_class") == "data").alias("data_pages"),
        F.coalesce(F.sum(F.col("records")), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(F.col("response_class") == "rate_limited").alias("rate_limited"),
        F.min_by(F.col("response_class"), end_key).alias("_end"),
    )
    outcome = F.coalesce(F.col("_end"), F.lit("open"))
    return summary.select(
        "crawl_id", "repo_name", "started_at", "ended_at", "responses", "data_pages", "records",
        "rate_limited", outcome.alias("outcome"),
        outcome.isin("empty", "page_cap").alias("complete"),
    )


def crawl_latency(pages: DataFrame) -> DataFrame:
    """Per crawl, how long the walk took from first to last landed response, and its page rate.

    Sizes the daily fetch window: ``duration_seconds`` spans the first to the last response,
    ``pages`` counts distinct page numbers walked, ``retries`` counts later attempts of a page,
    and ``pages_per_minute`` is null for a walk landed in one instant. A response is one distinct
    (page, attempt, fetched_at) landing; bodies never enter the shuffle. Every figure is a
    map-side-combined aggregate, so one very large crawl costs no more than many small ones.
    """
    landed = pages.select("crawl_id", "repo_name", "page", "attempt", "fetched_at").dropDuplicates()
    per_crawl = landed.groupBy("crawl_id").agg(
        F.min("repo_name").alias("repo_name"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("page").alias("pages"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
    )
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return per_crawl.select(
        "crawl_id", "repo_name", "started_at", "ended_at", "responses", "pages", "retries",
        duration.alias("duration_seconds"),
        F.when(duration > 0, F.col("pages") * F.lit(60.0) / duration).alias("pages_per_minute"),
    )
