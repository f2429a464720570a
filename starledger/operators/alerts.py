"""Days on which a repository got far more or far fewer stars than usual."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import utc_date


def daily_stars(stars: DataFrame) -> DataFrame:
    """(repo_name, day, stars) for each UTC day from a repository's first star to the day before the newest star of all.

    Days without stars count 0, up to the end, so that a repository gone silent shows.
    """
    counts = stars.filter("starred_at is not null").groupBy("repo_name", utc_date("starred_at").alias("day")).agg(F.count(F.lit(1)).alias("stars"))
    last = F.date_sub(stars.agg(F.max(utc_date("starred_at"))).scalar(), 1)
    spans = counts.groupBy("repo_name").agg(F.min("day").alias("first")).withColumn("last", last).filter("first <= last")
    zeros = spans.select("repo_name", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("bigint").alias("stars"))
    return counts.filter(F.col("day") <= last).unionByName(zeros).groupBy("repo_name", "day").agg(F.sum("stars").alias("stars"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _median(values: Column, size: int) -> Column:
    return _once(F.sort_array(values), lambda v: (F.get(v, F.lit((size - 1) // 2)) + F.get(v, F.lit(size // 2))) / F.lit(2.0))


def star_alerts(stars: DataFrame, window: int = 28, limit: float = 5) -> DataFrame:
    """One row per repository and day whose stars lie outside what the ``window`` days before it suggest.

    ``usual`` is the median of those days, and ``spread`` the median distance from it. A day is a
    ``spike`` or a ``drop`` if it is off by more than ``limit`` times the spread, or times 1 if the
    spread is smaller. Days with a shorter past are not judged. A launch hardly moves a median, so
    it doesn't hide what follows.

    Stars are counted per day before anything is ordered: a repository is one row a day here,
    however many stars it gets.
    """
    past = Window.partitionBy("repo_name").orderBy("day").rowsBetween(-window, -1)
    days = daily_stars(stars).withColumn("_past", F.collect_list("stars").over(past)).filter(F.size("_past") == window)
    norm = _once(_median(F.col("_past"), window), lambda usual: F.struct(
        usual.alias("usual"), _median(F.transform("_past", lambda n: F.abs(n - usual)), window).alias("spread")))
    days = days.select("repo_name", "day", "stars", norm.alias("_norm")).select("repo_name", "day", "stars", "_norm.usual", "_norm.spread")
    off = F.col("stars") - F.col("usual")
    return days.filter(F.abs(off) > limit * F.greatest("spread", F.lit(1.0))).select(
        "repo_name", "day", "stars", "usual", "spread", F.when(off > 0, "spike").otherwise("drop").alias("kind"))
