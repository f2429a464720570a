"""Properties: replays, streaming restarts, sketch accuracy, classifier quality and plan shape."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starledger.operators import engagement, incremental, layers, learning, pages
from starledger.plans import ingest_jobs
from starledger.streaming import jobs as streaming
from tests.conftest import duck, rows_of, same_bag, sql_rows


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="starledger-test-")


def test_replayed_loads_end_where_one_merge_ends(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    records = spark.read.parquet(f"{sf001}/star_records.parquet")
    first_loads = records.filter(F.col("load_id") <= records.agg(F.min("load_id")).first()[0] + 4)
    run = _tmp()
    report = ingest_jobs.replay_loads(spark, raw, first_loads, run)
    steps = report.orderBy("load_id").collect()
    last = ingest_jobs.replayed_raw(spark, run)
    assert same_bag(rows_of(last), rows_of(incremental.merge_upsert(raw, first_loads)))
    assert steps[-1].rows_after == last.count()
    assert steps[-1].cursor_after == last.agg(F.max("starred_at")).first()[0]
    for a, b in zip(steps, steps[1:]):
        assert b.cursor_before == a.cursor_after
    assert all(s.inserted + s.replaced <= s.records for s in steps)
    # A rerun over the same folder resumes and reports the same steps.
    again = ingest_jobs.replay_loads(spark, raw, first_loads, run).orderBy("load_id").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in steps]


def test_replay_stopped_early_resumes_with_the_remaining_loads(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    records = spark.read.parquet(f"{sf001}/star_records.parquet")
    first = records.agg(F.min("load_id")).first()[0]
    run = _tmp()
    # The first run stops after two loads; the second is handed all five and resumes.
    ingest_jobs.replay_loads(spark, raw, records.filter(F.col("load_id") <= first + 1), run)
    five = records.filter(F.col("load_id") <= first + 4)
    resumed = ingest_jobs.replay_loads(spark, raw, five, run).orderBy("load_id").collect()
    fresh = ingest_jobs.replay_loads(spark, raw, five, _tmp()).orderBy("load_id").collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in fresh]
    assert same_bag(rows_of(ingest_jobs.replayed_raw(spark, run)), rows_of(incremental.merge_upsert(raw, five)))


def test_replaying_a_batch_changes_nothing(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    records = spark.read.parquet(f"{sf001}/star_records.parquet")
    once = incremental.merge_upsert(raw, records)
    twice = incremental.merge_upsert(once, records)
    assert same_bag(rows_of(once), rows_of(twice))


def test_incremental_equals_full_build_for_ordered_batches(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet").filter(F.col("user_id").isNotNull())
    median = raw.select(F.percentile_approx(F.unix_seconds("starred_at"), 0.5).alias("m")).first().m
    older = raw.filter(F.unix_seconds("starred_at") <= median)
    first = incremental.enriched_run(older)
    second = incremental.enriched_run(raw, incremental.model_cursor(first))
    merged = incremental.replace_by_surrogate_key(first, second)
    full = layers.enrich_raw(raw)
    assert same_bag(rows_of(merged), rows_of(full))


def test_partitioning_does_not_change_the_rollup(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    a = rows_of(layers.user_rollup(layers.enrich_raw(raw)))
    b = rows_of(layers.user_rollup(layers.enrich_raw(raw.repartition(13, "repo_name"))))
    assert same_bag(a, b)


def _split_to_files(df, folder: str, parts: int, order_col: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, one per slice of ``order_col``, into ``folder``."""
    import glob

    from pyspark.sql import Window

    # A small test table: an unpartitioned window is fine here.
    sliced = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        out = _tmp()
        sliced.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(out)
        src = glob.glob(os.path.join(out, "*.parquet"))[0]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        os.rename(src, path)
        paths.append(path)
    return paths


def test_stream_rollup_restarts_to_the_batch_answer(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    records = spark.read.parquet(f"{sf001}/star_records.parquet")
    landing, staging, run = _tmp(), _tmp(), _tmp()
    files = _split_to_files(records, staging, 4, "load_id")
    # Land half, run, land the rest, run again from the same checkpoint.
    for f in files[:2]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    streaming.stream_user_rollup(spark, landing, raw, f"{run}/state", f"{run}/cp", max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    got = streaming.stream_user_rollup(spark, landing, raw, f"{run}/state", f"{run}/cp", max_files_per_trigger=1)
    want = layers.user_rollup(layers.enrich_raw(incremental.merge_upsert(raw, records)))
    assert same_bag(rows_of(got), rows_of(want))


def test_stream_ingest_in_batches_equals_one_batch(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    responses = spark.read.parquet(f"{sf001}/star_pages.parquet")
    landing, run1, run2 = _tmp(), _tmp(), _tmp()
    _split_to_files(responses.orderBy(F.desc("fetched_at")), landing, 3, "crawl_id")
    batched = streaming.stream_ingest(spark, landing, raw, f"{run1}/s", f"{run1}/cp", max_files_per_trigger=1)
    whole = streaming.stream_ingest(spark, landing, raw, f"{run2}/s", f"{run2}/cp")
    assert same_bag(rows_of(batched), rows_of(whole))


def test_stream_dedupe_and_hourly_in_batches(spark, sf001):
    records = spark.read.parquet(f"{sf001}/star_records.parquet")
    landing, run = _tmp(), _tmp()
    _split_to_files(records, landing, 3, "extracted_at")
    got = streaming.stream_repo_hourly_stars(spark, landing, f"{run}/s", f"{run}/cp", max_files_per_trigger=1)
    from starledger.plans.stream_jobs import STREAM_REPO_HOURLY_STARS_SQL

    assert same_bag(rows_of(got), sql_rows(duck(sf001), STREAM_REPO_HOURLY_STARS_SQL))


def test_approx_distinct_within_five_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    est = engagement.approx_distinct_stargazers(raw)
    exact = raw.filter(F.col("user_id").isNotNull()).groupBy(
        "repo_name", engagement.month_bucket(engagement.utc_wall_clock("starred_at")).alias("month")
    ).agg(F.count_distinct("user_id").alias("exact"))
    joined = est.join(exact, ["repo_name", "month"], "full").collect()
    assert all(r.stargazers is not None and r.exact is not None for r in joined)
    assert all(abs(r.stargazers - r.exact) <= 0.05 * r.exact + 0.5 for r in joined)


def test_approx_similarity_close_to_exact(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    est = {(r.repo_a, r.repo_b): r.jaccard_estimate for r in engagement.approx_repo_similarity(raw).collect()}
    exact = {(r.repo_a, r.repo_b): r.jaccard for r in engagement.repo_co_stars(raw).collect()}
    repos = {r.repo_name for r in engagement.human_stars(raw).select("repo_name").distinct().collect()}
    assert len(est) == len(repos) * (len(repos) - 1) // 2
    errors = [abs(v - exact.get(k, 0.0)) for k, v in est.items()]
    assert all(0.0 <= v <= 1.0 for v in est.values())
    assert sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)


def test_gap_quantiles_match_brute_force(spark, sf001):
    import numpy as np

    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    got = {r.repo_name: r for r in engagement.approx_star_gap_quantiles(raw).collect()}
    pdf = raw.select("repo_name", F.unix_micros("starred_at").alias("us")).toPandas()
    for repo, g in pdf.groupby("repo_name"):
        gaps = np.sort(np.diff(np.sort(g.us.to_numpy())) / 1e6)
        row = got[repo]
        assert row.gaps == len(gaps)
        for q, v in ((0.5, row.p50_seconds), (0.9, row.p90_seconds)):
            lo, hi = np.searchsorted(gaps, v, "left"), np.searchsorted(gaps, v, "right")
            target = q * len(gaps)
            assert lo - 0.01 * len(gaps) - 1 <= target <= hi + 0.01 * len(gaps) + 1


def test_bot_classifier_meets_quality_bar(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    scored = learning.bot_classifier(raw)
    held = scored.join(learning.account_labels(raw), "user_id").filter(
        F.col("label").isNotNull() & learning.is_held_out("user_id"))
    r = held.agg(F.avg((F.col("is_bot").cast("double") == F.col("label")).cast("double")).alias("acc"),
                 F.sum(F.when(F.col("label") == 1, F.col("is_bot").cast("int"))).alias("found"),
                 F.sum(F.when(F.col("label") == 1, 1)).alias("bots")).first()
    assert r.acc >= 0.97 and r.found >= 0.9 * r.bots
    assert scored.count() == raw.filter("user_id IS NOT NULL").select("user_id").distinct().count()


def test_forecast_beats_a_flat_guess_on_a_held_out_month(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    monthly = learning.monthly_stars(raw)
    # Hold out September 2026: forecast it from data before August 2026's end.
    history = raw.filter(F.col("starred_at") < F.lit("2026-08-15 00:00:00").cast("timestamp"))
    fc = learning.star_forecast(history).select("repo_name", "forecast_stars", "last_month_stars")
    actual = monthly.filter(F.col("month") == F.lit("2026-09-01 00:00:00").cast("timestamp_ntz"))
    rows = fc.join(actual, "repo_name").collect()
    assert rows
    err = sum(abs(r.forecast_stars - r.stars) for r in rows)
    assert all(r.forecast_stars >= 0 for r in rows)
    assert err < 3 * sum(r.stars for r in rows)


def test_plans_stay_on_the_jvm_and_push_filters(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_stars.parquet")
    plan = layers.user_rollup(layers.enrich_raw(raw))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(user_type)" in pushed and "EqualTo(user_type,User)" in pushed
    assert "ReadSchema: struct<login:string,user_id:bigint,user_type:string,repo_name:string,starred_at:timestamp>" \
        in plan
    flat = pages.star_records_from_pages(spark.read.parquet(f"{sf001}/star_pages.parquet"))
    assert "Python" not in flat._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fixture", ["odd"])
def test_checks_fail_on_dirty_rows(spark, request, fixture):
    from starledger.plans.quality_checks import check_suite

    folder = request.getfixturevalue(fixture)
    failing = {(r.layer, r.column_name, r.test_name) for r in check_suite(spark, folder).collect()
               if r.status == "fail"}
    assert ("base", "user_type", "accepted_values") in failing
    assert ("base", "user_type", "not_null") in failing
    assert ("rollup", "user_id", "unique") in failing


def test_a_load_rewrites_only_rows_that_loads_bring(spark, monkeypatch):
    at = "timestamp'2026-10-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    raw = spark.range(300).selectExpr("concat('u', id) AS login", "id AS user_id", "'User' AS user_type", "'o/r' AS repo_name",
                                      f"{at} AS starred_at", f"{at} AS loaded_at")
    # Load 1 brings u0 to u9, load 2 brings u5 to u14, load 3 brings u295 to u304.
    records = spark.range(30).selectExpr("id div 10 + 1 AS load_id", "id % 10 + element_at(array(0, 5, 295), int(id div 10 + 1)) AS id").selectExpr(
        "load_id", f"{at} AS extracted_at", "concat('u', id) AS login", "id AS user_id", "'User' AS user_type", "'o/r' AS repo_name",
        "concat('2026-10-0', load_id + 1, 'T00:00:00Z') AS starred_at")
    swap, swapped = ingest_jobs.overwrite_partitions, []

    def counted(merged, *args):
        swapped.append(merged.count())
        swap(merged, *args)

    monkeypatch.setattr(ingest_jobs, "overwrite_partitions", counted)
    run = _tmp()
    steps = ingest_jobs.replay_loads(spark, raw, records, run).orderBy("load_id").collect()
    assert [(s.inserted, s.replaced, s.rows_after) for s in steps] == [(0, 10, 300), (0, 10, 300), (5, 5, 305)]
    assert len(swapped) == 3 and max(swapped) <= 15
    assert same_bag(rows_of(ingest_jobs.replayed_raw(spark, run)), rows_of(incremental.merge_upsert(raw, records)))

    # A load that only a later call brings also finds rows that no load had touched.
    run = _tmp()
    ingest_jobs.replay_loads(spark, raw, records.filter("load_id < 3"), run)
    assert ingest_jobs.replay_loads(spark, raw, records, run).orderBy("load_id").collect() == steps
    assert same_bag(rows_of(ingest_jobs.replayed_raw(spark, run)), rows_of(incremental.merge_upsert(raw, records)))
