"""The end-to-end crawl job against a walk that is simulated answer by answer, and its restart."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starledger.operators.pages import RESPONSE_SCHEMA, classify_responses
from starledger.plans import crawl_jobs
from starledger.session import new_run_dir
from starledger.sources.tables import read_table

COLUMNS = ["crawl_id", "repo_name", "started_at", "cursor_before", "responses", "records", "inserted", "replaced", "ended"]


def simulate(answers: list, raw: list) -> tuple[set, dict]:
    """(report rows, raw table by key) after all crawls, each walked page by page."""
    table = {(r.login, r.repo_name): r.starred_at for r in raw}
    newest: dict = {}
    for r in raw:
        newest[r.repo_name] = max(newest.get(r.repo_name, r.starred_at), r.starred_at)
    crawls = collections.defaultdict(set)
    for a in answers:
        crawls[a.crawl_id].add(a)
    reports = set()
    for crawl_id, rows in sorted(crawls.items(), key=lambda c: (min(a.fetched_at for a in c[1]), c[0])):
        repo, start = min(a.repo_name for a in rows), min(a.fetched_at for a in rows)
        cursor, kept, received, ended, page = newest.get(repo), [], 0, None, 1
        waiting = collections.defaultdict(list)
        for a in sorted(rows, key=lambda a: (a.fetched_at, a.attempt)):
            waiting[a.page].append(a)
        while not ended:
            if not waiting[page]:
                ended = "open"
                break
            answer = waiting[page].pop(0)
            received += 1
            if answer.response_class == "rate_limited":
                continue
            if answer.response_class != "data":
                ended = answer.response_class
                break
            for pos, x in enumerate(json.loads(answer.body)):
                at = dt.datetime.fromisoformat(x["starred_at"]).replace(tzinfo=None)
                if cursor and at.date() < cursor.date():
                    ended = "loaded"
                    break
                kept.append((answer.fetched_at, -page, -pos, x["user"]["login"], at))
            page += 1
        keys = {(k[3], repo): k for k in sorted(kept, key=lambda k: k[:3]) if k[3] is not None}
        replaced = len(keys.keys() & table.keys())
        reports.add((crawl_id, repo, start, cursor, received, sum(k[3] is not None for k in kept), len(keys) - replaced, replaced, ended))
        table.update({key: k[4] for key, k in keys.items()})
        if ended in ("loaded", "empty", "page_cap") and kept:
            newest[repo] = max([k[4] for k in kept] + [cursor] * (cursor is not None))
    return reports, table


@pytest.fixture(scope="module")
def inputs(spark, request):
    folder = request.getfixturevalue("odd")
    answers = read_table(spark, folder, "repo_walks")
    # Some of the walked repositories are in the table already, so cursors and replaced rows occur from the start.
    known = answers.filter("repo_name < 'd'").select("repo_name").distinct()
    raw = read_table(spark, folder, "raw_stars").limit(500).crossJoin(F.broadcast(known.withColumnRenamed("repo_name", "walked")))
    raw = raw.withColumn("repo_name", F.col("walked")).drop("walked").filter("starred_at < '2026-07-20'").dropDuplicates(["login", "repo_name"])
    run = new_run_dir(spark, "test_crawls")
    answers.write.parquet(f"{run}/answers")
    raw.write.parquet(f"{run}/raw")
    return spark.read.parquet(f"{run}/answers"), spark.read.parquet(f"{run}/raw")


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.select(*COLUMNS).collect()}


def loaded(spark, state: str) -> dict:
    return {(r.login, r.repo_name): r.starred_at for r in spark.read.parquet(f"{state}/raw_stars").collect()}


def test_crawls_match_a_simulated_walk_also_after_a_stop(spark, inputs, monkeypatch):
    answers, raw = inputs
    expected, table = simulate(classify_responses(answers).collect(), raw.collect())
    assert {r[-1] for r in expected} >= {"loaded", "empty", "open"}

    # The first call stops while it swaps months in, the second one brings the rest and later crawls.
    state, swap, calls = new_run_dir(spark, "test_state"), crawl_jobs.overwrite_partitions, []

    def stop_at_third(*args):
        calls.append(1)
        if len(calls) == 3:
            raise InterruptedError
        swap(*args)

    monkeypatch.setattr(crawl_jobs, "overwrite_partitions", stop_at_third)
    early = answers.join(answers.groupBy("crawl_id").agg(F.min("fetched_at").alias("t")).filter("t < '2026-11-15'"), "crawl_id").drop("t")
    with pytest.raises(InterruptedError):
        crawl_jobs.fetch_and_load(spark, early, raw, state)
    got = rows(crawl_jobs.fetch_and_load(spark, answers, raw, state))
    assert got == expected
    assert loaded(spark, state) == table
    steps = {r.step: r.status for r in spark.read.parquet(f"{state}/batch_0/steps").collect()}
    assert steps["freshness"] in ("pass", "warn", "error") and len(steps) == 7

    # Nothing new: no crawl is applied twice.
    before = len(calls)
    assert rows(crawl_jobs.fetch_and_load(spark, answers, raw, state)) == expected and len(calls) == before


def test_a_run_rewrites_only_crawled_repositories(spark, monkeypatch):
    raw = spark.range(400).selectExpr("concat('u', id) AS login", "id AS user_id", "'User' AS user_type", "concat('o/r', id % 4) AS repo_name",
                                      "timestamp'2026-10-01 00:00:00' AS starred_at", "timestamp'2026-10-01 06:00:00' AS loaded_at")
    # An answer made up for the test: one new star, on the day of the newest one known.
    body = json.dumps([{"starred_at": "2026-10-01T05:00:00Z", "user": {"login": "new", "id": 1000, "type": "User"}}])
    answers = spark.createDataFrame([(1, "o/r1", 1, 1, dt.datetime(2026, 10, 1, 7), 4000, None, body)], RESPONSE_SCHEMA)
    swap, swapped = crawl_jobs.overwrite_partitions, []

    def seen(merged, *args):
        swapped.append({(r.repo_name, r["count"]) for r in merged.groupBy("repo_name").count().collect()})
        swap(merged, *args)

    monkeypatch.setattr(crawl_jobs, "overwrite_partitions", seen)
    state = new_run_dir(spark, "test_state")
    report = crawl_jobs.fetch_and_load(spark, answers, raw, state).first()
    assert (report.inserted, report.replaced, report.ended) == (1, 0, "open")
    assert swapped == [{("o/r1", 101)}]
    assert len(loaded(spark, state)) == 401


def test_a_run_stores_its_crawls_and_looks_for_keys_alone(spark, monkeypatch):
    raw = spark.createDataFrame([("a", 1, "User", "o/r", dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 1))],
                                "login string, user_id bigint, user_type string, repo_name string, starred_at timestamp, loaded_at timestamp")
    # An answer made up for the test, delivered twice: a repeated star, one without an account and one known already.
    users = [{"login": "new", "id": 2, "type": "User"}, {"login": "new", "id": 2, "type": "User"}, None, {"login": "a", "id": 1, "type": "User"}]
    body = json.dumps([{"starred_at": "2026-10-01T05:00:00Z", "user": u} for u in users])
    answers = spark.createDataFrame([(1, "o/r", 1, 1, dt.datetime(2026, 10, 1, 7), 4000, None, body)] * 2, RESPONSE_SCHEMA)
    follow, stage, read, plans = crawl_jobs.follow_walks, crawl_jobs.stage_batch, [], []

    def followed(answers, crawls):
        read.extend(crawls.inputFiles())
        return follow(answers, crawls)

    def staged(searched, winners, step_dir):
        plans.append(winners.select("login", "repo_name")._jdf.queryExecution().optimizedPlan().toString())
        return stage(searched, winners, step_dir)

    monkeypatch.setattr(crawl_jobs, "follow_walks", followed)
    monkeypatch.setattr(crawl_jobs, "stage_batch", staged)
    state = new_run_dir(spark, "test_state")
    report = crawl_jobs.fetch_and_load(spark, answers, raw, state).first()
    assert (report.responses, report.records, report.inserted, report.replaced) == (1, 3, 1, 1)
    assert set(loaded(spark, state)) == {("a", "o/r"), ("new", "o/r")}
    assert read and {tuple(f.split("/")[-3:-1]) for f in read} == {("turn_1", "crawls")}
    assert len(plans) == 1 and "max_by" not in plans[0]
