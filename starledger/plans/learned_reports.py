"""Learned reports: bot scoring, star forecasts and recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import learning, recommendation
from starledger.plans.common import UTC, raw_stars, tracked_repos, watch_archive

RECOMMEND_AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)


def bot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every account for being a bot, learnt from labelled accounts' behaviour and names."""
    return learning.bot_classifier(raw_stars(spark, folder))


def star_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's new stars per repository from a linear trend over the last year."""
    return learning.star_forecast(raw_stars(spark, folder))


def recommend_repos(spark: SparkSession, folder: str, as_of: dt.datetime = RECOMMEND_AS_OF) -> DataFrame:
    """Ten repositories for each account that it had not starred before ``as_of``, learned from all stars until then."""
    pairs = recommendation.starred_pairs(raw_stars(spark, folder), watch_archive(spark, folder), tracked_repos(spark, folder))
    return recommendation.recommend(pairs, as_of)
