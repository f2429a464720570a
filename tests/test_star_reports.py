"""Alerts, the star warehouse, traced stars, tool stacks and the leaderboard: reference SQL, brute force and restarts."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import pytest

from starledger.operators import alerts, stacks, warehouse
from starledger.operators.incremental import RAW_KEY
from starledger.operators.keyed import upsert_by_key
from starledger.plans import star_reports
from starledger.plans.common import raw_stars, star_pages, tracked_repos
from starledger.session import new_run_dir
from starledger.sources.tables import append_table
from starledger.streaming.leaderboard import stream_leaderboard
from tests.conftest import duck, rows_of, same_bag, sql_rows

UTC = dt.timezone.utc


@pytest.mark.parametrize("name", ["star_warehouse", "trace_stars", "stream_leaderboard"])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = rows_of(getattr(star_reports, name)(spark, folder))
    want = sql_rows(duck(folder), getattr(star_reports, f"{name.upper()}_SQL"))
    assert got and same_bag(got, want), f"{len(got)} rows, {len(want)} expected"


def test_alerts_match_reference_sql(spark, sf01):
    got = rows_of(star_reports.star_alerts(spark, sf01))
    assert got and same_bag(got, sql_rows(duck(sf01), star_reports.STAR_ALERTS_SQL))


def test_alerts_show_a_launch_and_a_silence_but_not_the_days_after(spark):
    start = dt.datetime(2026, 1, 1, 12, tzinfo=UTC)
    per_day = {"a/steady": [10] * 60, "a/launch": [10] * 40 + [100] + [10] * 19, "a/silent": [10] * 40 + [0] * 20, "a/young": [1] * 5 + [99]}
    rows = [(repo, start + dt.timedelta(days=day)) for repo, days in per_day.items() for day, n in enumerate(days) for _ in range(n)]
    got = rows_of(alerts.star_alerts(spark.createDataFrame(rows, "repo_name string, starred_at timestamp")).orderBy("repo_name", "day"))
    assert got[0] == ("a/launch", dt.date(2026, 2, 10), 100, 10.0, 0.0, "spike")
    # Once half of the past weeks is silent, silence is usual.
    assert {r[0] for r in got[1:]} == {"a/silent"} and {r[5] for r in got[1:]} == {"drop"}
    assert [r[1] for r in got[1:]] == [dt.date(2026, 2, 10) + dt.timedelta(days=i) for i in range(len(got) - 1)] and 13 <= len(got) - 1 <= 15


def test_warehouse_names_accounts_as_they_were_known_at_the_time(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 3, day, hour, tzinfo=UTC)

    stars = spark.createDataFrame([(1, at(1)), (1, at(5, 3)), (1, at(5, 9)), (1, at(9)), (2, at(1))], "user_id bigint, starred_at timestamp")
    seen = spark.createDataFrame([(1, "old", at(2)), (1, "mid", at(5, 9)), (1, "mad", at(5, 9)), (1, "new", at(8)), (2, "b", at(3)), (2, "c", at(3))],
                                 "user_id bigint, login string, seen_at timestamp")
    got = rows_of(warehouse.with_login_at(stars, seen).orderBy("user_id", "starred_at").select("login"))
    assert got == [("old",), ("old",), ("mid",), ("new",), ("c",)]


def test_lost_records_can_be_loaded(spark, sf001):
    run = new_run_dir(spark, "test_trace")
    traced = star_reports.trace_stars(spark, sf001, run)
    raw, lost = (spark.read.parquet(f"{run}/{t}") for t in ("raw_stars", "lost_records"))
    winners = lost.orderBy("loaded_at").dropDuplicates(list(RAW_KEY))
    healed = upsert_by_key(raw, winners, list(RAW_KEY))
    missing = traced.filter("dropped_by in ('stop', 'cursor')")
    assert missing.count() and not missing.join(healed, ["repo_name", "user_id"], "left_anti").join(
        winners.select("repo_name", "user_id"), ["repo_name", "user_id"], "left_semi").count()
    assert not lost.join(raw, ["repo_name", "user_id"], "left_semi").count()


@pytest.mark.parametrize("min_share", [0.01, 0.05, 0.9])
def test_stacks_equal_a_count_of_every_subset(spark, sf0001, min_share):
    con = duck(sf0001)
    owned = collections.defaultdict(set)
    for user, repo in sql_rows(con, "SELECT user_id, repo_name FROM raw_stars WHERE user_type = 'User' AND user_id IS NOT NULL AND starred_at > '1970-01-01 00:00:00+00'"):
        owned[user].add(repo)
    common = lambda items: sum(set(items) <= have for have in owned.values())
    total, repos = len(owned), sorted(set().union(*owned.values()))
    single = {r: common([r]) / total for r in repos}
    want, level = [], [(r,) for r in repos if single[r] >= min_share]
    while level:
        longer = ((*items, r) for items in level for r in repos if r > items[-1])
        counted = [(items, common(items)) for items in longer]
        level = [items for items, n in counted if n / total >= min_share]
        for items, n in counted:
            if n / total >= min_share and len(items) >= 3:
                chance = 1.0
                for r in items:
                    chance *= single[r]
                want.append((",".join(items), len(items), n, n / total, n / total / chance))
    raw = spark.read.parquet(f"{sf0001}/raw_stars.parquet")
    got = rows_of(stacks.tool_stacks(star_reports.layers.enrich_raw(raw), min_share))
    assert {r[:3] for r in got} == {r[:3] for r in want} and len(got) == len(want)
    lifts = {r[0]: r[3:] for r in want}
    assert all(r[3:] == pytest.approx(lifts[r[0]]) for r in got)


def test_stacks_read_the_stars_once_with_nulls_and_repeats(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(user, repo) for user in (1, 2, 3) for repo in ("a/a", "b/b", "c/c", "c/c", None)] + [(4, None), (None, "a/a"), (None, None)]
    schema = "user_id bigint, repo_name string"
    got = rows_of(stacks.tool_stacks(spark.createDataFrame(rows, schema).mapInArrow(counted, schema), 0.5))
    assert got == [("a/a,b/b,c/c", 3, 3, 0.75, round(0.75 / 0.75 ** 3, 9))]
    assert read.value == len(rows)


def test_stacks_of_no_accounts(spark):
    assert stacks.tool_stacks(spark.createDataFrame([], "user_id bigint, repo_name string")).count() == 0


def test_leaderboard_goes_on_where_it_stopped(spark, sf001):
    run = new_run_dir(spark, "test_leaderboard")
    tracked, raw = tracked_repos(spark, sf001), raw_stars(spark, sf001)
    pages = star_pages(spark, sf001)
    halves = [pages.filter("page % 2 = 0"), pages.filter("page % 2 = 1"), pages.filter("page = 1")]
    for landed, repeat in itertools.zip_longest(halves, [None]):
        append_table(landed.coalesce(1), f"{run}/landing")
        board = stream_leaderboard(spark, f"{run}/landing", tracked, raw, f"{run}/state", f"{run}/checkpoint")
    assert same_bag(rows_of(board), sql_rows(duck(sf001), star_reports.STREAM_LEADERBOARD_SQL))


def test_only_renamed_accounts_are_placed_among_their_sightings(spark, monkeypatch):
    day = lambda d: dt.datetime(2026, 5, d)
    seen = spark.createDataFrame(
        [(1, "ann", 7, day(2), day(9), False), (1, "ann", 7, day(2), day(3), True), (1, "ann", None, None, day(1), True),
         (2, "bob", 7, day(4), day(4), False), (2, "rob", 7, day(6), day(6), False), (2, "bob", 7, day(8), day(8), False)],
        "user_id long, login string, repo_id long, starred_at timestamp, seen_at timestamp, archived boolean")
    place, placed = warehouse.with_login_at, []

    def counted(stars, sightings):
        placed.append((stars.count(), sightings.count()))
        return place(stars, sightings)

    monkeypatch.setattr(warehouse, "with_login_at", counted)
    accounts = warehouse.account_logins(seen)
    tracked = spark.createDataFrame([(7, "o/r")], "repo_id long, repo_name string")
    got = warehouse.star_warehouse(tracked, seen, accounts, accounts.filter("renamed").select("user_id"))
    assert {tuple(r) for r in got.collect()} == {
        (1, 7, day(2), "o/r", "ann", day(3), True), (2, 7, day(4), "o/r", "bob", day(4), False),
        (2, 7, day(6), "o/r", "rob", day(6), False), (2, 7, day(8), "o/r", "bob", day(8), False)}
    assert placed == [(3, 3)]


def test_warehouse_picks_out_renamed_accounts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    day = lambda d: dt.datetime(2026, 5, d)
    rows = [(1, "ann", 7, day(2), day(2), False), (2, "bob", 7, day(4), day(4), False), (2, "bob", 7, day(4), day(4), False),
            (2, "rob", None, None, day(5), True), (2, "rob", 7, None, day(5), True), (2, "bob", 7, day(6), day(8), True), (None, "eve", 7, day(1), day(1), True)]
    schema = "user_id long, login string, repo_id long, starred_at timestamp, seen_at timestamp, archived boolean"
    accounts = spark.createDataFrame([(1, "ann", False), (2, "bob", True)], "user_id long, login string, renamed boolean")
    tracked = spark.createDataFrame([(7, "o/r")], "repo_id long, repo_name string")
    seen = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    got = warehouse.star_warehouse(tracked, seen, accounts, accounts.filter("renamed").select("user_id")).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 7, day(2), "o/r", "ann", day(2), False), (2, 7, day(4), "o/r", "bob", day(4), False), (2, 7, day(6), "o/r", "rob", day(8), True)]
    # Once for all stars, once for the renamed accounts.
    assert read.value == 2 * len(rows)
