"""Streams that go on from a checkpoint: which state a small batch rewrites, and which late copies are dropped."""

from __future__ import annotations

import datetime as dt
import glob

from starledger.operators.incremental import dedupe_history
from starledger.plans import daily_jobs
from starledger.session import new_run_dir
from starledger.sources.tables import read_table
from starledger.streaming import jobs
from tests.conftest import rows_of

RECORD = "load_id long, extracted_at timestamp, login string, user_id long, user_type string, repo_name string, starred_at string"


def land(spark, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(path)


def record(day: int, login: str, star: str = "2026-11-01T00:00:00Z") -> tuple:
    return day, dt.datetime(2026, 11, day, 6), login, sum(map(ord, login)), "User", "o/r", star


def test_a_small_batch_leaves_most_state_alone_and_a_restart_loses_nothing(spark):
    run = new_run_dir(spark, "test_stream")
    args = (spark, f"{run}/records", f"{run}/state", f"{run}/checkpoint")
    land(spark, f"{run}/records", [record(1, f"user{i}") for i in range(500)])
    assert jobs.stream_dedupe_records(*args).count() == 500
    land(spark, f"{run}/records", [record(2, "user7"), record(2, "late"), record(2, "user8", "2026-11-02T00:00:00Z")])
    assert jobs.stream_dedupe_records(*args).count() == 502
    first, second = (len(glob.glob(f"{run.removeprefix('file://')}/state/stars/v{n:012d}/part=*")) for n in (0, 1))
    assert first == 64 and second <= 3


def test_copies_are_dropped_within_the_delay_only(spark):
    run = new_run_dir(spark, "test_history_stream")
    args = (spark, f"{run}/records", f"{run}/history", f"{run}/checkpoint")
    counts = []
    for rows in ([record(1, "a"), record(1, "a"), record(1, "b")],  # a copy in the same load
                 [record(2, "a"), record(2, "c")],  # a copy the next day
                 [record(12, "d")],  # moves the watermark on to day 9
                 [record(12, "a"), record(3, "e")]):  # a copy after the delay stays; a record from before the watermark goes
        land(spark, f"{run}/records", rows)
        counts.append(sorted(r[0] for r in rows_of(jobs.stream_record_history(*args).select("login"))))
    assert counts == [["a", "b"], ["a", "b", "c"], ["a", "b", "c", "d"], ["a", "a", "b", "c", "d"]]
    assert dedupe_history(jobs.stream_record_history(*args)).count() == 4


def test_daily_runs_build_on_each_other(spark, sf0001):
    state = new_run_dir(spark, "test_daily")
    first = {r.step: r for r in daily_jobs.daily_run(spark, sf0001, state).collect()}
    after = {tuple(r)[:4] for r in spark.read.parquet(f"{state}/run_0/raw_stars").collect()}
    start = {tuple(r)[:4] for r in read_table(spark, sf0001, "raw_stars").select("login", "user_id", "user_type", "repo_name").collect()}
    second = {r.step: r for r in daily_jobs.daily_run(spark, sf0001, state).collect()}
    again = {tuple(r)[:4] for r in spark.read.parquet(f"{state}/run_1/raw_stars").collect()}
    assert len(after) > len(start)
    # The second run starts from a newer cursor, so it loads less and changes no key.
    assert second["ingest"].detail < first["ingest"].detail and again == after
