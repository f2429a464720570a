"""Star history, churn and coordinated accounts: reference SQL, brute force and updates in steps."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from starledger.operators import coordination, star_history
from starledger.plans import walk_reports
from starledger.session import ensure_checkpoint_dir, new_run_dir
from tests.conftest import duck, rows_of, same_bag, sql_rows


@pytest.mark.parametrize("name", ["star_history", "stargazer_churn"])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = rows_of(getattr(walk_reports, name)(spark, folder))
    assert got and same_bag(got, sql_rows(duck(folder), getattr(walk_reports, f"{name.upper()}_SQL")))


def test_history_in_steps_equals_all_at_once(spark, sf0001):
    pages, state = walk_reports.repo_walks(spark, sf0001), new_run_dir(spark, "test_history")
    starts = ["2026-12-01", "2026-07-01", "2026-07-01", "2026-09-01"]  # out of order, and one twice
    rest = pages.filter(~pages.fetched_at.cast("date").cast("string").isin(starts))
    for part in [*(pages.filter(pages.fetched_at.cast("date") == d) for d in starts), rest]:
        stored = star_history.update_history(part, state)
    assert same_bag(rows_of(stored), rows_of(star_history.star_history(pages)))


def groups_by_brute_force(stars: set[tuple], window: dt.timedelta, min_repos: int) -> set[tuple]:
    by_user = collections.defaultdict(lambda: collections.defaultdict(list))
    for user, repo, at in stars:
        by_user[user][repo].append(at)
    partners = collections.defaultdict(set)
    for a, b in itertools.combinations(by_user, 2):
        shared = by_user[a].keys() & by_user[b].keys()
        if sum(any(abs(x - y) <= window for x in by_user[a][r] for y in by_user[b][r]) for r in shared) >= min_repos:
            partners[a].add(b)
            partners[b].add(a)
    out = set()
    for user in partners:
        group, new = {user}, [user]
        while new:
            new = [p for u in new for p in partners[u] if p not in group]
            group.update(new)
        out.add((user, min(group), len(group), len(partners[user])))
    return out


def test_coordinated_accounts_match_brute_force(spark):
    ensure_checkpoint_dir(spark)
    rng, start, stars = random.Random(2), dt.datetime(2026, 3, 1), set()
    for user in range(220):  # made up: some move in loose packs, and one repository is starred by all at once
        stars.add((user, "o/launch", start + dt.timedelta(seconds=rng.randint(0, 500))))
        for repo in rng.sample(range(9), rng.randint(1, 7)):
            for _ in range(rng.choice([1, 1, 2])):
                stars.add((user, f"o/{repo}", start + dt.timedelta(hours=repo * (user % 9), minutes=rng.choice([0, 5, 10, 15, 20, 55]))))
    table = spark.createDataFrame(sorted(stars), "user_id long, repo_name string, starred_at timestamp").repartition(5)
    expected = groups_by_brute_force(stars, dt.timedelta(minutes=10), 3)
    assert 20 < len(expected)
    assert {tuple(r) for r in coordination.coordinated_groups(table).collect()} == expected
    assert coordination.coordinated_groups(table.limit(0)).count() == 0


def test_stars_are_gathered_once_and_accounts_compared_where_they_meet(spark):
    ensure_checkpoint_dir(spark)
    path = new_run_dir(spark, "test_stars")
    # Made up: 40 accounts star one repository in the same minute, and 0 and 1 three others together as well.
    stars = spark.range(160).selectExpr("id % 40 AS user_id", "concat('o/', id div 40) AS repo_name",
                                        "timestamp'2026-03-01' + make_dt_interval(0, IF(id < 40 OR id % 40 < 2, 0, int(id))) AS starred_at")
    stars.unionByName(stars).write.parquet(f"{path}/stars")
    pairs = coordination.coordinated_pairs(spark.read.parquet(f"{path}/stars"), dt.timedelta(minutes=10), 3)
    assert [tuple(r) for r in pairs.collect()] == [(0, 1)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "array_intersect" in plan
