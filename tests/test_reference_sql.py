"""Every report with reference SQL returns exactly what that SQL returns, on clean and odd tables."""

from __future__ import annotations

import pytest

from starledger.plans import (
    crawl_reports,
    daily_jobs,
    engagement_reports,
    history_reports,
    ingest_jobs,
    layer_reports,
    quality_checks,
    stream_jobs,
)
from tests.conftest import duck, rows_of, same_bag, sql_rows

CASES = {
    "base_stars": (layer_reports.base_stars, layer_reports.BASE_STARS_SQL),
    "enrich_stars": (layer_reports.enrich_stars, layer_reports.ENRICHED_SQL),
    "user_rollup": (layer_reports.user_rollup, layer_reports.USER_ROLLUP_SQL),
    "user_rollup_by_id": (layer_reports.user_rollup_by_id, layer_reports.USER_ROLLUP_BY_ID_SQL),
    "recent_users": (layer_reports.recent_users, layer_reports.RECENT_USERS_SQL),
    "users_by_breadth": (layer_reports.users_by_breadth, layer_reports.USERS_BY_BREADTH_SQL),
    "repos_by_stars": (layer_reports.repos_by_stars, layer_reports.REPOS_BY_STARS_SQL),
    "bot_activity": (layer_reports.bot_activity, layer_reports.BOT_ACTIVITY_SQL),
    "load_coverage": (layer_reports.load_coverage, layer_reports.LOAD_COVERAGE_SQL),
    "user_cohorts": (layer_reports.user_cohorts, layer_reports.USER_COHORTS_SQL),
    "engagement_span": (layer_reports.engagement_span, layer_reports.ENGAGEMENT_SPAN_SQL),
    "user_monthly_activity": (layer_reports.user_monthly_activity, layer_reports.USER_MONTHLY_ACTIVITY_SQL),
    "starred_all_repos": (layer_reports.starred_all_repos, layer_reports.STARRED_ALL_REPOS_SQL),
    "check_not_null": (quality_checks.check_not_null, quality_checks.CHECK_NOT_NULL_SQL),
    "check_unique": (quality_checks.check_unique, quality_checks.CHECK_UNIQUE_SQL),
    "check_accepted_values": (quality_checks.check_accepted_values, quality_checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_suite": (quality_checks.check_suite, quality_checks.CHECK_SUITE_SQL),
    "source_freshness": (quality_checks.source_freshness, quality_checks.SOURCE_FRESHNESS_SQL),
    "freshness_by_repo": (quality_checks.freshness_by_repo, quality_checks.FRESHNESS_BY_REPO_SQL),
    "raw_cursor": (quality_checks.raw_cursor, quality_checks.RAW_CURSOR_SQL),
    "repo_cursors": (quality_checks.repo_cursors, quality_checks.REPO_CURSORS_SQL),
    "quarantine_bad_records": (quality_checks.quarantine_bad_records, quality_checks.QUARANTINE_BAD_RECORDS_SQL),
    "classify_responses": (crawl_reports.classify_responses, crawl_reports.CLASSIFY_RESPONSES_SQL),
    "truncate_at_terminal_page": (crawl_reports.truncate_at_terminal_page,
                                  crawl_reports.TRUNCATE_AT_TERMINAL_PAGE_SQL),
    "flatten_pages": (crawl_reports.flatten_pages, crawl_reports.FLATTEN_PAGES_SQL),
    "take_until_cursor": (crawl_reports.take_until_cursor, crawl_reports.TAKE_UNTIL_CURSOR_SQL),
    "running_page_total": (crawl_reports.running_page_total, crawl_reports.RUNNING_PAGE_TOTAL_SQL),
    "refetch_schedule": (crawl_reports.refetch_schedule, crawl_reports.REFETCH_SCHEDULE_SQL),
    "crawl_summary": (crawl_reports.crawl_summary, crawl_reports.CRAWL_SUMMARY_SQL),
    "crawl_latency": (crawl_reports.crawl_latency, crawl_reports.CRAWL_LATENCY_SQL),
    "cursor_filter": (ingest_jobs.cursor_filter, ingest_jobs.CURSOR_FILTER_SQL),
    "dedupe_records": (ingest_jobs.dedupe_records, ingest_jobs.DEDUPE_RECORDS_SQL),
    "merge_upsert": (ingest_jobs.merge_upsert, ingest_jobs.MERGE_UPSERT_SQL),
    "load_metrics": (ingest_jobs.load_metrics, ingest_jobs.LOAD_METRICS_SQL),
    "incremental_enrich": (ingest_jobs.incremental_enrich, ingest_jobs.INCREMENTAL_ENRICH_SQL),
    "lookback_merge": (ingest_jobs.lookback_merge, ingest_jobs.LOOKBACK_MERGE_SQL),
    "append_then_dedupe": (ingest_jobs.append_then_dedupe, ingest_jobs.APPEND_THEN_DEDUPE_SQL),
    "incremental_ingest": (ingest_jobs.incremental_ingest, ingest_jobs.INCREMENTAL_INGEST_SQL),
    "incremental_ingest_per_repo": (ingest_jobs.incremental_ingest_per_repo,
                                    ingest_jobs.INCREMENTAL_INGEST_PER_REPO_SQL),
    "star_growth": (engagement_reports.star_growth, engagement_reports.STAR_GROWTH_SQL),
    "new_vs_returning": (engagement_reports.new_vs_returning, engagement_reports.NEW_VS_RETURNING_SQL),
    "cohort_retention": (engagement_reports.cohort_retention, engagement_reports.COHORT_RETENTION_SQL),
    "next_repo_transitions": (engagement_reports.next_repo_transitions,
                              engagement_reports.NEXT_REPO_TRANSITIONS_SQL),
    "early_adopters": (engagement_reports.early_adopters, engagement_reports.EARLY_ADOPTERS_SQL),
    "repo_co_stars": (engagement_reports.repo_co_stars, engagement_reports.REPO_CO_STARS_SQL),
    "monthly_active_stargazers": (engagement_reports.monthly_active_stargazers,
                                  engagement_reports.MONTHLY_ACTIVE_STARGAZERS_SQL),
    "star_time_profile": (engagement_reports.star_time_profile, engagement_reports.STAR_TIME_PROFILE_SQL),
    "repo_star_velocity": (engagement_reports.repo_star_velocity, engagement_reports.REPO_STAR_VELOCITY_SQL),
    "trending_repos": (engagement_reports.trending_repos, engagement_reports.TRENDING_REPOS_SQL),
    "top_repos_per_month": (engagement_reports.top_repos_per_month, engagement_reports.TOP_REPOS_PER_MONTH_SQL),
    "bot_burst_windows": (engagement_reports.bot_burst_windows, engagement_reports.BOT_BURST_WINDOWS_SQL),
    "repo_topic_overlap": (engagement_reports.repo_topic_overlap, engagement_reports.REPO_TOPIC_OVERLAP_SQL),
    "untracked_candidates": (history_reports.untracked_candidates, history_reports.UNTRACKED_CANDIDATES_SQL),
    "repo_name_history": (history_reports.repo_name_history, history_reports.REPO_NAME_HISTORY_SQL),
    "archive_backfill": (history_reports.archive_backfill, history_reports.ARCHIVE_BACKFILL_SQL),
    "archive_reconciliation": (history_reports.archive_reconciliation,
                               history_reports.ARCHIVE_RECONCILIATION_SQL),
    "archive_fork_to_star": (history_reports.archive_fork_to_star, history_reports.FORK_TO_STAR_SQL),
    "rename_history": (history_reports.rename_history, history_reports.RENAME_HISTORY_SQL),
    "restar_report": (history_reports.restar_report, history_reports.RESTAR_REPORT_SQL),
    "late_arrivals": (history_reports.late_arrivals, history_reports.LATE_ARRIVALS_SQL),
    "gated_build": (daily_jobs.gated_build, daily_jobs.GATED_BUILD_SQL),
    "daily_run": (daily_jobs.daily_run, daily_jobs.DAILY_RUN_SQL),
    "full_refresh": (daily_jobs.full_refresh, daily_jobs.FULL_REFRESH_SQL),
    "skip_unchanged_build": (daily_jobs.skip_unchanged_build, daily_jobs.SKIP_UNCHANGED_BUILD_SQL),
    "stream_ingest": (stream_jobs.stream_ingest, stream_jobs.STREAM_INGEST_SQL),
    "stream_user_rollup": (stream_jobs.stream_user_rollup, stream_jobs.STREAM_USER_ROLLUP_SQL),
    "stream_dedupe_records": (stream_jobs.stream_dedupe_records, stream_jobs.STREAM_DEDUPE_RECORDS_SQL),
    "stream_repo_hourly_stars": (stream_jobs.stream_repo_hourly_stars, stream_jobs.STREAM_REPO_HOURLY_STARS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    fn, sql = CASES[name]
    got = rows_of(fn(spark, folder))
    want = sql_rows(duck(folder), sql)
    assert same_bag(got, want), f"{name}: {len(got)} rows vs {len(want)} expected"


def test_ordered_reports_keep_their_order(spark, sf001):
    con = duck(sf001)
    for fn, sql in [(layer_reports.repos_by_stars, layer_reports.REPOS_BY_STARS_SQL),
                    (layer_reports.recent_users, layer_reports.RECENT_USERS_SQL),
                    (layer_reports.users_by_breadth, layer_reports.USERS_BY_BREADTH_SQL)]:
        assert rows_of(fn(spark, sf001)) == sql_rows(con, sql)


def test_sample_rows_are_distinct_raw_rows(spark, sf001):
    got = rows_of(layer_reports.sample_raw_rows(spark, sf001))
    raw = set(map(repr, rows_of(spark.read.parquet(f"{sf001}/raw_stars.parquet"))))
    assert len(got) == 5 and len(set(map(repr, got))) == 5
    assert all(repr(r) in raw for r in got)
