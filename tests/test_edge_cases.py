"""Hand-built rows for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starledger.functions import iso_instant, month_bucket, retry_after_seconds, surrogate_key, utc_wall_clock
from starledger.operators import incremental, layers, pages, quality
from starledger.session import session_conf

UTC = dt.timezone.utc
RAW_DDL = "login string, user_id bigint, user_type string, repo_name string, starred_at timestamp, loaded_at timestamp"


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00"))


def raw_frame(spark, rows):
    load = t("2024-03-06T06:00:00Z")
    return spark.createDataFrame([(*r[:4], t(r[4]), load) for r in rows], RAW_DDL)


# Six starting stars: a year end, a leap day, a bucket start, a bot, the epoch, a large id.
FIRST_RUN = [
    ("ann", 1, "User", "acme/a", "2023-12-31T23:59:59Z"),
    ("ann", 1, "User", "acme/b", "2024-02-29T12:00:00Z"),
    ("bo", 2, "User", "acme/a", "2024-01-01T00:00:00Z"),
    ("ci-bot", 3, "Bot", "acme/a", "2024-03-05T08:00:00Z"),
    ("zero", 4, "User", "acme/b", "1970-01-01T00:00:00Z"),
    ("big", 3000000000, "User", "acme/b", "2024-02-01T00:00:00Z"),
]


def test_first_run_layer_sizes(spark):
    raw = raw_frame(spark, FIRST_RUN)
    base = layers.base_projection(raw, "2024-03-06")
    enriched = layers.enrich_stars(base)
    rollup = layers.user_rollup(enriched)
    assert (raw.count(), base.count(), enriched.count(), rollup.count()) == (6, 6, 4, 3)
    ann = rollup.filter("user_id = 1").first()
    assert ann.repos_starred == 2
    assert ann.first_starred_month == dt.datetime(2023, 12, 1)
    assert ann.last_starred_month == dt.datetime(2024, 2, 1)
    assert dict(base.select("username", "load_dt").collect())["big"] == dt.date(2024, 3, 6)


def test_restar_moves_first_star_forward(spark):
    raw = raw_frame(spark, FIRST_RUN)
    batch = spark.createDataFrame(
        [(9, t("2024-03-10T06:00:00Z"), "bo", 2, "User", "acme/a", "2024-03-10T00:00:00Z")],
        "load_id bigint, extracted_at timestamp, login string, user_id bigint, user_type string, "
        "repo_name string, starred_at string")
    merged = incremental.merge_upsert(raw, batch)
    rollup = layers.user_rollup(layers.enrich_raw(merged))
    assert merged.count() == 6 and rollup.count() == 3
    assert rollup.filter("user_id = 2").first().first_starred_at == dt.datetime(2024, 3, 10)


def test_rename_splits_rollup_and_duplicates_key(spark):
    rows = FIRST_RUN + [("bo2", 2, "User", "acme/b", "2024-03-11T00:00:00Z"),
                        ("bo2", 2, "User", "acme/a", "2024-03-12T00:00:00Z")]
    raw = raw_frame(spark, rows)
    enriched = layers.enrich_raw(raw)
    rollup = layers.user_rollup(enriched)
    assert rollup.filter("user_id = 2").count() == 2
    assert quality.check_unique(rollup, "user_id").count() == 1
    assert quality.check_unique(enriched, "stargazer_pk").count() == 1
    by_id = layers.user_rollup_by_id(enriched).filter("user_id = 2").first()
    assert (by_id.username, by_id.repos_starred) == ("bo2", 2)


def test_unknown_and_missing_types_fail_the_right_checks(spark):
    rows = FIRST_RUN + [("org", 8, "Organization", "acme/a", "2024-03-13T00:00:00Z"),
                        ("nil", 9, None, "acme/a", "2024-03-14T00:00:00Z")]
    base = layers.base_projection(raw_frame(spark, rows), "2024-03-14")
    assert [tuple(r) for r in quality.check_accepted_values(base, "user_type").collect()] == [("Organization", 1)]
    nn = quality.check_not_null(base, ["user_id", "user_type", "repo_name"], ["username", "repo_name"])
    assert [tuple(r) for r in nn.collect()] == [("nil", "acme/a", "user_type")]
    suite = {(r.layer, r.column_name, r.test_name): r.failures
             for r in quality.check_suite(spark, {"base": base}).collect()}
    assert suite[("base", "user_type", "accepted_values")] == 1
    assert suite[("base", "user_type", "not_null")] == 1
    assert suite[("base", "user_id", "not_null")] == 0


@pytest.mark.parametrize("now,status", [
    ("2024-03-06T09:00:00Z", "pass"),
    ("2024-03-06T09:00:01Z", "warn"),
    ("2024-03-07T09:00:00Z", "warn"),
    ("2024-03-07T09:00:01Z", "error"),
])
def test_freshness_boundaries(spark, now, status):
    got = quality.source_freshness(raw_frame(spark, FIRST_RUN), t(now)).first()
    assert got.status == status


def test_freshness_of_empty_table_is_error(spark):
    empty = spark.createDataFrame([], RAW_DDL)
    got = quality.source_freshness(empty, t("2024-03-06T09:00:00Z")).first()
    assert (got.newest, got.age_seconds, got.status) == (None, None, "error")


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(1, "acme/a"), (1, "acme/b"), (2, "acme/a"), (None, "acme/a")],
                               "user_id bigint, repo_name string")
    got = [r[0] for r in df.select(surrogate_key("user_id", "repo_name")).collect()]
    assert got == ["42c7dc6a23922fc5e5fac059d2697f05", "9c12b7a009fdec8e2ef06a9deb368369",
                   "5efde1ebd9b98694ead07e7b696d48fc", "8d406fea842ab9ef01c4e9e1ac736c8a"]


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(t("2024-03-10T06:30:00Z"),), (t("2023-12-31T23:59:59Z"),)], "ts timestamp")
    expected = [(dt.datetime(2024, 3, 10, 6, 30), dt.datetime(2024, 3, 1)),
                (dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2023, 12, 1))]
    for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
        with session_conf(spark, {"spark.sql.session.timeZone": zone}):
            got = [tuple(r) for r in df.select(utc_wall_clock("ts").alias("w"),
                                                month_bucket(utc_wall_clock("ts"))).collect()]
        assert got == expected, zone


@pytest.mark.parametrize("text,ok", [
    ("2026-11-03T10:22:41Z", True), ("2026-11-03T10:22:41+00:00", True), ("2026-11-03T12:22:41+02:00", True),
    (" 2026-11-03T10:22:41Z", False), ("2026-11-03T10:22:41", False), ("2026-13-03T10:22:41Z", False),
    ("not a time", False), (None, False),
])
def test_iso_instant_parsing(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(iso_instant("s").alias("v")).first().v
    assert (got is not None) == ok
    if ok:
        assert got.replace(tzinfo=None) == dt.datetime(2026, 11, 3, 10, 22, 41) or "+02:00" in text


# Response cases at clock epoch second 1000 (made-up bodies for the test).
RESPONSES = [
    ('[{"starred_at":"2024-01-01T00:00:00Z","user":{"login":"a","id":1,"type":"User"}}]', 3, 1060, "data", None),
    ("[]", 4000, None, "empty", None),
    ('{"message":"slow down"}', 49, 1060, "rate_limited", 65),
    ('{"message":"slow down"}', 0, None, "rate_limited", 5),
    ('{"message":"slow down"}', 50, 1060, "error", None),
    ('{"message":"pagination is limited here"}', 4000, None, "page_cap", None),
    ('{"message":"pagination is limited here"}', 10, 900, "rate_limited", 5),
    ('{"message":"no such repo"}', None, None, "error", None),
    ("<html>", None, None, "malformed", None),
    ('[{"starred_at":"2024-01-01', None, None, "malformed", None),
    (' {"message": 5} ', None, None, "malformed", None),
]


def test_response_classes_and_waits(spark):
    at = dt.datetime.fromtimestamp(1000, UTC)
    df = spark.createDataFrame(
        [(1, "acme/a", i + 1, 1, at, rem, reset, body) for i, (body, rem, reset, _, _) in enumerate(RESPONSES)],
        pages.RESPONSE_SCHEMA)
    got = pages.classify_responses(df).select(
        "response_class", retry_after_seconds("rate_reset", "fetched_at").alias("wait")).collect()
    for (body, _, _, cls, wait), row in zip(RESPONSES, got):
        assert row.response_class == cls, body
        if wait is not None:
            assert row.wait == wait


def _page(crawl, repo, page, records, fetched="2024-03-01T06:00:00Z", attempt=1, remaining=4000, body=None):
    import json

    if body is None:
        body = json.dumps([{"starred_at": s, "user": {"login": lg, "id": i, "type": "User"}} for lg, i, s in records])
    return (crawl, repo, page, attempt, t(fetched), remaining, None, body)


def test_truncation_stops_each_crawl_at_its_first_terminal_page(spark):
    rows = [
        _page(1, "acme/a", 1, [("a", 1, "2024-03-01T00:00:00Z")]),
        _page(1, "acme/a", 2, [], body='{"message":"boom"}'),
        _page(1, "acme/a", 3, [("c", 3, "2024-02-01T00:00:00Z")]),
        _page(2, "acme/a", 1, [("d", 4, "2024-03-01T00:00:00Z")]),
        _page(2, "acme/a", 2, [], body='{"message":"quota"}', remaining=1),
        _page(2, "acme/a", 2, [("e", 5, "2024-02-01T00:00:00Z")], attempt=2, fetched="2024-03-01T07:00:00Z"),
        _page(2, "acme/a", 3, [], body="[]"),
    ]
    df = spark.createDataFrame(rows + rows[:1], pages.RESPONSE_SCHEMA)
    kept = sorted((r.crawl_id, r.page, r.attempt) for r in pages.truncate_at_terminal_page(df).collect())
    assert kept == [(1, 1, 1), (2, 1, 1), (2, 2, 2)]
    summary = {r.crawl_id: (r.outcome, r.complete, r.rate_limited, r.responses)
               for r in pages.crawl_summary(df).collect()}
    assert summary == {1: ("error", False, 0, 3), 2: ("empty", True, 1, 4)}
    assert pages.refetch_schedule(df).count() == 0


def test_crawl_latency_counts_each_landing_once(spark):
    rows = [
        _page(1, "acme/a", 1, [("a", 1, "2024-03-01T00:00:00Z")], fetched="2024-03-01T06:00:00Z"),
        _page(1, "acme/a", 2, [], body='{"message":"quota"}', remaining=1, fetched="2024-03-01T06:00:30Z"),
        _page(1, "acme/a", 2, [], attempt=2, fetched="2024-03-01T06:01:30Z"),
        _page(2, "acme/b", 1, [], body="<html>", fetched="2024-03-01T07:00:00Z"),
        (3, "acme/c", None, 1, None, None, None, "[]"),
    ]
    df = spark.createDataFrame(rows + rows[:2], pages.RESPONSE_SCHEMA)
    got = {r.crawl_id: (r.responses, r.pages, r.retries, r.duration_seconds, r.pages_per_minute)
           for r in pages.crawl_latency(df).collect()}
    assert got == {1: (3, 2, 1, 90.0, 2 * 60.0 / 90.0), 2: (1, 1, 0, 0.0, None), 3: (1, 0, 0, None, None)}


def test_take_until_cursor_is_order_dependent(spark):
    cursor = spark.createDataFrame([(t("2024-03-01T12:00:00Z"),)], "cursor timestamp")
    new_old_new = [_page(1, "acme/a", 1, [("n1", 1, "2024-03-02T00:00:00Z"), ("o", 2, "2024-02-01T00:00:00Z"),
                                           ("n2", 3, "2024-03-03T00:00:00Z")])]
    old_new = [_page(2, "acme/a", 1, [("o", 2, "2024-02-01T00:00:00Z"), ("n", 3, "2024-03-03T00:00:00Z")])]
    df = spark.createDataFrame(new_old_new + old_new, pages.RESPONSE_SCHEMA)
    records = pages.star_records_from_pages(df)
    kept = pages.take_until_cursor(records, cursor)
    assert sorted((r.crawl_id, r.login) for r in kept.collect()) == [(1, "n1")]
    by_date = incremental.cursor_filter(records, cursor, F.col("starred_at"))
    assert by_date.filter("crawl_id = 1").count() == 2


def test_cursor_date_keeps_earlier_records_of_the_same_day(spark):
    cursor = spark.createDataFrame([(t("2024-03-05T08:00:00Z"),)], "cursor timestamp")
    recs = spark.createDataFrame([("cy", t("2024-03-05T07:00:00Z")), ("old", t("2024-03-04T23:59:59Z")),
                                  ("nil", None)], "login string, starred_at timestamp")
    kept = incremental.cursor_filter(recs, cursor, F.col("starred_at"))
    assert [r.login for r in kept.collect()] == ["cy"]
    no_cursor = spark.createDataFrame([(None,)], "cursor timestamp")
    assert incremental.cursor_filter(recs, no_cursor, F.col("starred_at")).count() == 3


def test_high_water_mark_drops_ties_and_lookback_recovers_them(spark):
    raw = raw_frame(spark, FIRST_RUN)
    first = incremental.enriched_run(raw)
    mark = incremental.model_cursor(first)
    late = raw_frame(spark, [("di", 6, "User", "acme/a", "2024-02-29T12:00:00Z"),
                             ("ed", 7, "User", "acme/a", "2024-01-15T00:00:00Z")])
    everything = raw.unionByName(late)
    strict = incremental.replace_by_surrogate_key(first, incremental.enriched_run(everything, mark))
    lookback = incremental.replace_by_surrogate_key(
        first, incremental.enriched_run(everything, mark, dt.timedelta(days=7)))
    assert {r.username for r in strict.collect()} == {"ann", "bo", "big"}
    assert {r.username for r in lookback.collect()} == {"ann", "bo", "big", "di"}
    replay = incremental.replace_by_surrogate_key(
        lookback, incremental.enriched_run(everything, incremental.model_cursor(lookback), dt.timedelta(days=7)))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, lookback.collect()))


def test_quarantine_reasons_in_order(spark):
    # Made-up records: one clean row, its exact copy, and one row per failure reason.
    ddl = "load_id bigint, extracted_at timestamp, login string, user_id bigint, user_type string, " \
          "repo_name string, starred_at string"
    at = t("2026-11-02T06:00:00Z")
    rows = [
        (1, at, "a", 1, "User", "acme/a", "2026-11-01T00:00:00Z"),
        (1, at, "a", 1, "User", "acme/a", "2026-11-01T00:00:00Z"),
        (1, at, "b", 2, "User", "acme/a", " 2026-11-01T00:00:00Z"),
        (1, at, "c", None, "User", "acme/a", "2026-11-01T00:00:00Z"),
        (1, at, "d", 4, "Organization", "acme/a", "2026-11-01T00:00:00Z"),
        (2, at, "a", 1, "User", "acme/a", "2026-11-01T00:00:00Z"),
    ]
    got = sorted((r.login, r.load_id, r.reason or "") for r in
                 quality.quarantine_reasons(spark.createDataFrame(rows, ddl)).collect())
    assert got == [("a", 1, ""), ("a", 1, "duplicate"), ("a", 2, ""), ("b", 1, "unparsable_time"),
                   ("c", 1, "missing_user"), ("d", 1, "unknown_type")]


def test_empty_batch_leaves_target_unwritten(spark, tmp_path):
    from starledger.plans.ingest_jobs import upsert_records

    raw = raw_frame(spark, FIRST_RUN)
    empty = spark.createDataFrame([], "load_id bigint, extracted_at timestamp, login string, user_id bigint, "
                                      "user_type string, repo_name string, starred_at string")
    out, written = upsert_records(raw, empty, str(tmp_path / "raw"))
    assert not written and out is raw and not (tmp_path / "raw").exists()
