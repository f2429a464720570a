"""Defaults shared by the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.tables import read_table

UTC = dt.timezone.utc

# Fixed clocks and parameters of the scheduled jobs, so that reruns give the same answer.
DEFAULT_AS_OF = dt.date(2026, 11, 1)
DEFAULT_NOW = dt.datetime(2026, 11, 1, 6, 0, 0, tzinfo=UTC)
DEFAULT_RUN_AT = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=UTC)
TRENDING_AS_OF = dt.datetime(2026, 10, 31, 6, 0, 0, tzinfo=UTC)
SPAN_AS_OF = dt.datetime(2026, 11, 1, 0, 0, 0)
ENRICH_CUTOFF = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=UTC)
ARCHIVE_CUTOVER = dt.datetime(2022, 7, 1, 0, 0, 0, tzinfo=UTC)


def raw_stars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_stars")


def star_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_records")


def star_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_pages")


def tracked_repos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracked_repos")


def watch_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_archive")
