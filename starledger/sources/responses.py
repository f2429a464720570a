"""Landing listing responses and loading records without a declared schema."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions import utc_date
from starledger.operators.pages import RESPONSE_SCHEMA, truncate_at_terminal_page
from starledger.sources.tables import append_table


def data_elements_as_json_lines(pages: DataFrame) -> DataFrame:
    """Each element of each kept data body as its own JSON text, in column ``value``."""
    kept = truncate_at_terminal_page(pages, T.ArrayType(T.StringType()))
    return kept.select(F.explode("elements").alias("value"))


def infer_record_schema(pages: DataFrame, landing: str) -> DataFrame:
    """Land kept records as JSON lines, then load them letting Spark infer the column types.

    Inference samples the landed files on the executors (ISO times become timestamps), so no
    record passes through the driver; nested objects come back as structs.
    """
    data_elements_as_json_lines(pages).write.mode("overwrite").text(landing)
    spark = pages.sparkSession
    return spark.read.option("inferTimestamp", "true").option("prefersDecimal", "false").json(landing)


def read_landed_responses(spark, path: str) -> DataFrame:
    """Landed responses under ``path`` read with their declared schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


# Quota headers of the listing API.
REMAINING_HEADER = "X-RateLimit-Remaining"
RESET_HEADER = "X-RateLimit-Reset"


def classify_body(body: str | None, rate_remaining: int | None) -> str:
    """Python twin of ``operators.pages.response_class`` for one response, used while walking."""
    return _walk_classifier()(body, rate_remaining)


def _walk_classifier():
    """The classifier as a closure, so executors receive it by value with the walk."""
    def classify(body, rate_remaining):
        try:
            value = json.loads(body) if body is not None else None
        except ValueError:
            return "malformed"
        if isinstance(value, list):
            return "empty" if not value else "data"
        if isinstance(value, dict) and isinstance(value.get("message"), str):
            quota = 999 if rate_remaining is None else rate_remaining
            if quota < 50:
                return "rate_limited"
            return "page_cap" if "pagination is limited" in value["message"] else "error"
        return "malformed"

    return classify


def http_fetch(base_url: str, token: str | None = None, timeout: float = 30.0):
    """A fetch function for ``paged_fetch`` that calls a paged star-listing HTTP endpoint.

    ``GET {base_url}/repos/{owner}/{repo}/stargazers?per_page=..&page=..`` with the
    star-time media type; returns (body, remaining quota, quota reset epoch seconds).
    """
    import urllib.error
    import urllib.request

    def fetch(repo_name: str, page: int, per_page: int):
        url = f"{base_url.rstrip('/')}/repos/{repo_name}/stargazers?per_page={per_page}&page={page}"
        headers = {"Accept": "application/vnd.github.star+json"}
        if token:
            headers["Authorization"] = f"Bearer {token}"
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as resp:
                body, hdrs = resp.read().decode("utf-8", "replace"), resp.headers
        except urllib.error.HTTPError as err:
            body, hdrs = err.read().decode("utf-8", "replace"), err.headers
        remaining = hdrs.get(REMAINING_HEADER)
        reset = hdrs.get(RESET_HEADER)
        return body, int(remaining) if remaining else None, int(reset) if reset else None

    return fetch


def paged_fetch(repos: DataFrame, fetch, landing: str, per_page: int = 100,
                started_at: dt.datetime | None = None) -> DataFrame:
    """Walk each repository's paged listing on the executors, land every response, and read the landing.

    ``fetch(repo_name, page, per_page)`` returns (body, rate_remaining, rate_reset). A walk takes
    pages 1, 2, ... until a terminal response (empty, page cap, error, malformed) or a rate limit,
    which is landed too. Responses are added to those already under ``landing``.

    ``repos`` has ``repo_name`` and optionally:

    - ``crawl_id``: the walk's id; by default one made from the name and ``started_at`` (now).
    - ``since``: a cursor. The walk ends after the first page with a star from before its UTC date.
    - ``first_page``: where to resume a walk that a rate limit ended, as its second attempt.
    """
    spark = repos.sparkSession
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    fresh_id = F.shiftrightunsigned(F.xxhash64("repo_name", F.lit(started_at.isoformat())), 1)
    optional = {"crawl_id": fresh_id, "since": F.lit(None).cast("timestamp"), "first_page": F.lit(None).cast("int")}
    walks = repos.select("repo_name", *[
        (F.coalesce(F.col(c), default) if c in repos.columns else default).alias(c) for c, default in optional.items()])
    walks = walks.withColumn("since", utc_date("since").cast("string")).distinct()
    classify, fields = _walk_classifier(), RESPONSE_SCHEMA.fieldNames()

    def oldest_date(body: str) -> str:
        dates = []
        for record in json.loads(body):
            try:
                at = dt.datetime.fromisoformat(record["starred_at"])
                dates.append((at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).date().isoformat())
            except (KeyError, TypeError, ValueError, OverflowError):
                continue  # A record without a readable time does not end the walk.
        return min(dates, default="9999")

    def walk(batches):
        for batch in batches:
            for repo_name, crawl_id, since, first_page in batch.itertuples(index=False):
                resumed = first_page == first_page and first_page is not None
                page, attempt = (int(first_page), 2) if resumed else (1, 1)
                while True:
                    body, remaining, reset = fetch(repo_name, page, per_page)
                    now = dt.datetime.now(dt.timezone.utc)
                    yield pd.DataFrame([(int(crawl_id), repo_name, page, attempt, now, remaining, reset, body)], columns=fields)
                    if classify(body, remaining) != "data" or since and oldest_date(body) < since:
                        break
                    page, attempt = page + 1, 1

    tasks = max(1, spark.sparkContext.defaultParallelism)
    append_table(walks.repartition(tasks, "repo_name").mapInPandas(walk, RESPONSE_SCHEMA), landing)
    return read_landed_responses(spark, landing)
