"""Hand-built cases: whole JSON bodies, streams over folder tables, human rows and empty first runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starledger.operators.engagement import repo_co_stars
from starledger.operators.pages import refetch_schedule, response_class, truncate_at_terminal_page
from starledger.plans import ingest_jobs, stream_jobs
from starledger.session import new_run_dir
from starledger.sources.responses import paged_fetch

UTC = dt.timezone.utc


def test_text_after_valid_json_is_malformed(spark):
    # Bodies made up for the test, some deliberately damaged.
    bodies = {'[{"a": 1}]<html>': "malformed", '{"message": "x"} t': "malformed", "[] []": "malformed", None: "malformed",
              '[{"a": 1}]': "data", " [] ": "empty", '{"message": "x"}': "error"}
    df = spark.createDataFrame([(b, 4000) for b in bodies], "body string, rate_remaining int")
    assert {r[0]: r[1] for r in df.select("body", response_class()).collect()} == bodies


@pytest.mark.parametrize("report", ["stream_dedupe_records", "stream_ingest"])
def test_streams_read_folder_tables_like_single_files(spark, sf0001, report):
    folder = new_run_dir(spark, "folder-tables")
    for name in ("star_records", "star_pages", "raw_stars"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    run = getattr(stream_jobs, report)
    one, many = run(spark, sf0001), run(spark, folder)
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_co_stars_count_rows_from_before_the_epoch(spark):
    old = dt.datetime(1969, 12, 31, tzinfo=UTC)
    raw = spark.createDataFrame([("a", 1, "User", "x", old), ("a", 1, "User", "y", old), ("b", 2, "Bot", "x", old)],
                                "login string, user_id long, user_type string, repo_name string, starred_at timestamp")
    assert repo_co_stars(raw).count() == 1


def test_first_ingest_without_records_gives_an_empty_raw_table(spark, sf0001):
    pages = spark.read.parquet(os.path.join(sf0001, "star_pages.parquet")).limit(0)
    out, report = ingest_jobs.ingest_pages(spark, pages, None, new_run_dir(spark, "first") + "/raw", dt.datetime(2027, 1, 1, tzinfo=UTC))
    assert out.count() == 0 and "starred_at" in out.columns


def made_up_listing(limited_page: int | None = None):
    """Answers three pages of one star each and two broken records, newest first, made up for the tests; one page may be rate-limited."""
    def fetch(repo_name, page, per_page):
        if page == limited_page:
            return '{"message": "slow down"}', 0, 1_800_000_000
        if page > 3:
            return "[]", 4000, None
        return f'[null, {{"starred_at": "unknown"}}, {{"starred_at": "2026-12-{10 - page:02d}T08:00:00Z", "user": {{"login": "u{page}", "id": {page}, "type": "User"}}}}]', 4000, None

    return fetch


def test_daily_walks_add_up_and_stop_at_their_cursor(spark):
    landing = new_run_dir(spark, "walks") + "/responses"
    repos = spark.createDataFrame([("a/x",), ("b/y",)], "repo_name string")
    day = dt.datetime(2026, 12, 10, 6, tzinfo=UTC)
    assert paged_fetch(repos, made_up_listing(), landing, started_at=day).count() == 8
    since = repos.withColumn("since", F.lit(dt.datetime(2026, 12, 9, 12, tzinfo=UTC)))
    both = paged_fetch(since, made_up_listing(), landing, started_at=day + dt.timedelta(days=1))
    assert both.count() == 8 + 4 and both.select("crawl_id").distinct().count() == 4
    assert truncate_at_terminal_page(both).count() == 6 + 4


def test_a_rate_limited_walk_resumes_at_the_lost_page(spark):
    landing = new_run_dir(spark, "walks") + "/responses"
    repos = spark.createDataFrame([("a/x",)], "repo_name string")
    first = paged_fetch(repos, made_up_listing(limited_page=2), landing)
    assert [r.page for r in first.orderBy("page").collect()] == [1, 2]
    lost = refetch_schedule(first).select("crawl_id", "repo_name", F.col("page").alias("first_page"))
    whole = paged_fetch(lost, made_up_listing(), landing)
    assert sorted((r.page, r.attempt) for r in whole.collect()) == [(1, 1), (2, 1), (2, 2), (3, 1), (4, 1)]
    assert sorted(r.page for r in truncate_at_terminal_page(whole).collect()) == [1, 2, 3]
    assert refetch_schedule(whole).isEmpty()
