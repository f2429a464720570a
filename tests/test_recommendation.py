"""Recommendations: their rules, and held-out stars found against popularity alone."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from starledger.functions import instant_literal
from starledger.operators import recommendation
from starledger.plans.common import raw_stars, tracked_repos, watch_archive
from starledger.plans.learned_reports import RECOMMEND_AS_OF


@pytest.mark.parametrize("folder_fixture", ["sf001", "sf0001"])
def test_recommendations_find_more_later_stars_than_popularity(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    pairs = recommendation.starred_pairs(raw_stars(spark, folder), watch_archive(spark, folder), tracked_repos(spark, folder))
    early, later, stars = collections.defaultdict(set), collections.defaultdict(set), collections.Counter()
    for user, repo, before in pairs.select("user_id", "repo_id", F.col("starred_at") < instant_literal(RECOMMEND_AS_OF)).collect():
        (early if before else later)[user].add(repo)
        stars[repo] += before
    given = collections.defaultdict(list)
    for r in recommendation.recommend(pairs, RECOMMEND_AS_OF).orderBy("user_id", "rank").collect():
        given[r.user_id].append(r.repo_id)
        assert r.rank == len(given[r.user_id])
    known = set().union(*early.values())
    popular = sorted(known, key=lambda r: (-stars[r], r))
    found = by_popularity = 0
    for user, starred in early.items():
        assert len(set(given[user])) == len(given[user]) == min(10, len(known - starred))
        assert not starred & set(given[user]) and set(given[user]) <= known
        found += len(later[user] & set(given[user]))
        by_popularity += len(later[user] & set([r for r in popular if r not in starred][:10]))
    assert given.keys() == early.keys() and found > by_popularity > 0


def test_repositories_starred_together_are_recommended_together(spark):
    # Made up: two circles with their own repositories, and one that everybody likes.
    rows = [(u, r + 10 * (u % 2), "2025-06-01") for u in range(400) for r in range(5) if (u // 2 + r) % 5]
    pairs = spark.createDataFrame([*rows, (1_000, 0, "2025-06-01"), (1_001, 10, "2025-06-01")], "user_id long, repo_id long, t string")
    pairs = pairs.select("user_id", "repo_id", F.col("t").cast("timestamp").alias("starred_at"))
    got = recommendation.recommend(pairs, RECOMMEND_AS_OF, k=4).filter("user_id >= 1000").collect()
    assert {r.repo_id for r in got if r.user_id == 1_000} == {1, 2, 3, 4}
    assert {r.repo_id for r in got if r.user_id == 1_001} == {11, 12, 13, 14}
    assert recommendation.recommend(pairs.limit(0), RECOMMEND_AS_OF).count() == 0
