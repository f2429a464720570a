"""Jobs over landed listing responses: classification, truncation, flattening, crawl health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import incremental, pages
from starledger.plans.common import raw_stars, star_pages
from starledger.session import new_run_dir
from starledger.sources.responses import infer_record_schema

# Reference SQL (DuckDB): response classes and the crawl walks built on them.
CLASSIFIED_SQL = """
SELECT *,
  CASE
    WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
    WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN 'data'
    WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.message') = 'VARCHAR' THEN
      CASE WHEN coalesce(rate_remaining, 999) < 50 THEN 'rate_limited'
           WHEN contains(json_extract_string(body, '$.message'), 'pagination is limited') THEN 'page_cap'
           ELSE 'error' END
    ELSE 'malformed'
  END AS response_class
FROM star_pages
"""

CLASSIFY_RESPONSES_SQL = f"""
SELECT crawl_id, repo_name, page, attempt, fetched_at, response_class FROM ({CLASSIFIED_SQL}) c
"""

_KEPT = f"""
WITH c AS (SELECT DISTINCT * FROM ({CLASSIFIED_SQL}) x),
s AS (SELECT crawl_id, min(page) FILTER (WHERE response_class IN ('empty', 'page_cap', 'error', 'malformed'))
             AS stop_page FROM c GROUP BY crawl_id)
SELECT c.* FROM c JOIN s USING (crawl_id)
WHERE c.response_class = 'data' AND (s.stop_page IS NULL OR c.page < s.stop_page)
"""

TRUNCATE_AT_TERMINAL_PAGE_SQL = f"""
SELECT crawl_id, repo_name, page, attempt, fetched_at, CAST(json_array_length(body) AS INTEGER) AS records
FROM ({_KEPT}) k
"""

FLATTEN_PAGES_SQL = f"""
WITH k AS ({_KEPT}),
e AS (SELECT crawl_id, repo_name, page, attempt, fetched_at,
             unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i, body FROM k)
SELECT crawl_id, repo_name, page, attempt, CAST(i + 1 AS INTEGER) AS pos,
       json_extract_string(body, '$[' || i || '].user.login') AS login,
       CAST(json_extract(body, '$[' || i || '].user.id') AS BIGINT) AS user_id,
       json_extract_string(body, '$[' || i || '].user.type') AS user_type,
       TRY_CAST(json_extract_string(body, '$[' || i || '].starred_at') AS TIMESTAMPTZ) AS starred_at,
       fetched_at
FROM e
"""

RUNNING_PAGE_TOTAL_SQL = f"""
SELECT crawl_id, page, attempt, CAST(json_array_length(body) AS BIGINT) AS page_records,
       sum(json_array_length(body)) OVER (PARTITION BY crawl_id ORDER BY page, attempt, fetched_at
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_records
FROM ({_KEPT}) k
"""

REFETCH_SCHEDULE_SQL = f"""
WITH c AS (SELECT DISTINCT crawl_id, repo_name, page, attempt, fetched_at, rate_remaining, rate_reset,
                           response_class FROM ({CLASSIFIED_SQL}) x),
l AS (SELECT * FROM c WHERE response_class = 'rate_limited'
      AND NOT EXISTS (SELECT 1 FROM c d WHERE d.response_class = 'data' AND d.crawl_id = c.crawl_id
                      AND d.page = c.page AND d.fetched_at > c.fetched_at)),
w AS (SELECT *, greatest(coalesce(rate_reset, 0) - CAST(floor(epoch(fetched_at)) AS BIGINT), 0) + 5
               AS wait_seconds FROM l)
SELECT crawl_id, repo_name, page, fetched_at, wait_seconds,
       fetched_at + to_seconds(wait_seconds) AS retry_at FROM w
"""

CRAWL_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({CLASSIFIED_SQL}) x),
t AS (SELECT crawl_id, arg_min(response_class, (page, -epoch_us(fetched_at))) AS outcome
      FROM c WHERE response_class IN ('empty', 'page_cap', 'error', 'malformed') GROUP BY crawl_id),
a AS (SELECT crawl_id, min(repo_name) AS repo_name, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
             count(*) AS responses, count(*) FILTER (WHERE response_class = 'data') AS data_pages,
             CAST(coalesce(sum(CASE WHEN response_class = 'data' THEN json_array_length(body) END), 0) AS BIGINT)
               AS records,
             count(*) FILTER (WHERE response_class = 'rate_limited') AS rate_limited
      FROM c GROUP BY crawl_id)
SELECT a.*, coalesce(t.outcome, 'open') AS outcome, coalesce(t.outcome, 'open') IN ('empty', 'page_cap') AS complete
FROM a LEFT JOIN t USING (crawl_id)
"""

CRAWL_LATENCY_SQL = """
WITH l AS (SELECT DISTINCT crawl_id, repo_name, page, attempt, fetched_at FROM star_pages),
a AS (SELECT crawl_id, min(repo_name) AS repo_name, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
             count(*) AS responses, count(DISTINCT page) AS pages,
             count(*) FILTER (WHERE attempt > 1) AS retries
      FROM l GROUP BY crawl_id)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS duration_seconds,
       CASE WHEN ended_at > started_at
            THEN pages * 60.0 / ((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) END AS pages_per_minute
FROM a
"""

TAKE_UNTIL_CURSOR_SQL = f"""
WITH f AS ({FLATTEN_PAGES_SQL}),
c AS (SELECT max(starred_at) AS cursor FROM raw_stars),
o AS (SELECT f.*, (c.cursor IS NOT NULL AND CAST(timezone('UTC', f.starred_at) AS DATE)
                    < CAST(timezone('UTC', c.cursor) AS DATE)) AS is_old FROM f, c),
fo AS (SELECT crawl_id, min((page, pos)) AS first_old FROM o WHERE is_old GROUP BY crawl_id)
SELECT crawl_id, repo_name, page, attempt, pos, login, user_id, user_type, starred_at, fetched_at
FROM o LEFT JOIN fo USING (crawl_id)
WHERE fo.first_old IS NULL OR (page, pos) < fo.first_old
"""


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response with its class: data, empty, rate_limited, page_cap, error, malformed."""
    return pages.classify_responses(star_pages(spark, folder)).select(
        "crawl_id", "repo_name", "page", "attempt", "fetched_at", "response_class")


def truncate_at_terminal_page(spark: SparkSession, folder: str) -> DataFrame:
    """Data pages of each crawl before the page that ended its walk, with element counts."""
    kept = pages.truncate_at_terminal_page(star_pages(spark, folder))
    return kept.select("crawl_id", "repo_name", "page", "attempt", "fetched_at",
                       F.col("records").cast("int").alias("records"))


def flatten_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed star record per element of each kept data page."""
    return pages.star_records_from_pages(star_pages(spark, folder))


def take_until_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Literal early stop of each crawl at its first record older than the raw cursor's date."""
    records = pages.star_records_from_pages(star_pages(spark, folder))
    return pages.take_until_cursor(records, incremental.raw_cursor(raw_stars(spark, folder)))


def running_page_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running record totals after each kept page of a crawl."""
    return pages.running_page_total(pages.truncate_at_terminal_page(star_pages(spark, folder)))


def refetch_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-limited pages never fetched again, with when each may be retried."""
    return pages.refetch_schedule(star_pages(spark, folder))


def crawl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One health line per crawl."""
    return pages.crawl_summary(star_pages(spark, folder))


def crawl_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl, walk duration and pages per minute, to size the daily fetch window."""
    return pages.crawl_latency(star_pages(spark, folder))


def infer_body_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the landed data pages loaded with column types inferred from their text."""
    return infer_record_schema(star_pages(spark, folder), new_run_dir(spark, "inferred_records"))
