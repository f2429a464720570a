"""Jobs over all stars: one history of every source, lost stars, alerts, tool stacks and a live leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import alerts, layers, stacks, tracing, warehouse
from starledger.operators.pages import star_records_from_pages
from starledger.plans.common import DEFAULT_RUN_AT, raw_stars, star_pages, star_records, tracked_repos, watch_archive
from starledger.plans.crawl_reports import CLASSIFIED_SQL, FLATTEN_PAGES_SQL
from starledger.plans.ingest_jobs import INCREMENTAL_INGEST_SQL, ingest_pages
from starledger.plans.stream_jobs import PARSED_INSTANT_SQL, table_files
from starledger.session import new_run_dir
from starledger.sources.tables import write_table
from starledger.streaming import leaderboard

STAR_ALERTS_SQL = """
WITH c AS (SELECT repo_name, CAST(timezone('UTC', starred_at) AS DATE) AS day, count(*) AS stars FROM raw_stars GROUP BY ALL),
g AS (SELECT repo_name, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM c) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY repo_name),
d AS (SELECT repo_name, day, coalesce(stars, 0) AS stars FROM g LEFT JOIN c USING (repo_name, day)),
p AS (SELECT *, list(stars) OVER (PARTITION BY repo_name ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS past FROM d),
u AS (SELECT *, list_aggregate(past, 'median') AS usual FROM p WHERE len(past) = 28),
s AS (SELECT *, list_aggregate(list_transform(past, lambda x: abs(x - usual)), 'median') AS spread FROM u)
SELECT repo_name, day, stars, usual, spread, CASE WHEN stars > usual THEN 'spike' ELSE 'drop' END AS kind
FROM s WHERE abs(stars - usual) > 5 * greatest(spread, 1)
"""

STAR_WAREHOUSE_SQL = f"""
WITH n AS (
  SELECT user_id, login, repo_name, starred_at, loaded_at AS seen FROM raw_stars
  UNION ALL SELECT user_id, login, repo_name, {PARSED_INSTANT_SQL}, extracted_at FROM star_records
  UNION ALL SELECT user_id, login, repo_name, starred_at, fetched_at FROM ({FLATTEN_PAGES_SQL}) f),
s AS (
  SELECT user_id, login, repo_id, starred_at, seen, false AS archived FROM n LEFT JOIN tracked_repos t USING (repo_name)
  UNION ALL
  SELECT actor_id, actor_login, t.repo_id, CASE WHEN event_type = 'WatchEvent' AND action = 'started' THEN a.created_at END, a.created_at, true
  FROM watch_archive a LEFT JOIN tracked_repos t ON a.repo_id = t.repo_id),
k AS (SELECT * FROM s WHERE user_id IS NOT NULL AND login IS NOT NULL),
l AS (SELECT user_id, seen, max(login) AS login FROM k GROUP BY ALL),
o AS (SELECT user_id, arg_min(login, seen) AS login FROM l GROUP BY ALL),
w AS (SELECT user_id, repo_id, starred_at, min(seen) AS first_seen, bool_or(archived) AS archived FROM k
      WHERE repo_id IS NOT NULL AND starred_at IS NOT NULL GROUP BY ALL)
SELECT w.user_id, w.repo_id, w.starred_at, t.repo_name, coalesce(l.login, o.login) AS login, first_seen, archived
FROM w ASOF LEFT JOIN l ON w.user_id = l.user_id AND w.starred_at >= l.seen
JOIN o ON w.user_id = o.user_id JOIN tracked_repos t ON w.repo_id = t.repo_id
"""

# Records of all data responses, wherever they lie in their walk.
_DELIVERED_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({CLASSIFIED_SQL}) x),
s AS (SELECT crawl_id, min(page) FILTER (WHERE response_class IN ('empty', 'page_cap', 'error', 'malformed')) AS stop_page FROM c GROUP BY ALL),
e AS (SELECT repo_name, fetched_at, coalesce(page >= stop_page, false) AS after_stop,
             unnest(json_extract(body, '$[*]')) AS r FROM c JOIN s USING (crawl_id) WHERE response_class = 'data')
SELECT repo_name, fetched_at, after_stop, json_extract_string(r, '$.user.login') AS login, CAST(json_extract(r, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(r, '$.user.type') AS user_type, TRY_CAST(json_extract_string(r, '$.starred_at') AS TIMESTAMPTZ) AS starred_at
FROM e
"""

TRACE_STARS_SQL = f"""
WITH d AS ({_DELIVERED_SQL}), a AS ({INCREMENTAL_INGEST_SQL}),
m AS (SELECT CAST(timezone('UTC', max(starred_at)) AS DATE) AS day FROM raw_stars),
p AS (SELECT d.*, CASE WHEN after_stop THEN 1 WHEN login IS NULL THEN 2
                       WHEN day IS NOT NULL AND coalesce(CAST(timezone('UTC', starred_at) AS DATE) < day, true) THEN 3 ELSE 4 END AS step FROM d, m),
g AS (SELECT repo_name, user_id, count(*) AS records, max(starred_at) AS starred_at, max(step) AS step FROM p WHERE user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT repo_name, user_id, bool_or(coalesce(user_type = 'User' AND starred_at > TIMESTAMPTZ '1970-01-01 00:00:00+00', false)) AS enriched FROM a GROUP BY ALL)
SELECT g.repo_name, g.user_id, records, g.starred_at,
       CASE WHEN enriched THEN NULL WHEN NOT enriched THEN 'filter' ELSE ['stop', 'login', 'cursor', 'key'][step] END AS dropped_by
FROM g LEFT JOIN r ON g.repo_name = r.repo_name AND g.user_id = r.user_id
"""

STREAM_LEADERBOARD_SQL = f"""
WITH h AS (SELECT user_id, user_type, repo_name, starred_at FROM raw_stars
           UNION ALL SELECT user_id, user_type, repo_name, starred_at FROM ({_DELIVERED_SQL}) d),
n AS (SELECT repo_id, repo_name, user_id, max(starred_at) AS newest FROM tracked_repos t JOIN h USING (repo_name)
      WHERE user_type = 'User' AND user_id IS NOT NULL AND starred_at IS NOT NULL GROUP BY ALL),
b AS (SELECT t.repo_id, t.repo_name, count(user_id) AS stargazers,
             count(*) FILTER (WHERE newest > (SELECT max(newest) FROM n) - INTERVAL 168 HOUR) AS stars_7d, max(newest) AS newest_star
      FROM tracked_repos t LEFT JOIN n USING (repo_id) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY stars_7d DESC, stargazers DESC, repo_id) AS INTEGER) AS rank, * FROM b
"""


def star_warehouse(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Write one history of stars from every source, and return it."""
    run, tracked = run_dir or new_run_dir(spark, "star_warehouse"), tracked_repos(spark, folder)
    listed = write_table(star_records_from_pages(star_pages(spark, folder)), f"{run}/page_records")
    seen = warehouse.account_sightings(tracked, raw_stars(spark, folder), star_records(spark, folder), listed, watch_archive(spark, folder))
    accounts = write_table(warehouse.account_logins(seen), f"{run}/accounts")
    renamed = write_table(accounts.filter("renamed").select("user_id"), f"{run}/renamed")
    return write_table(warehouse.star_warehouse(tracked, seen, accounts, renamed), f"{run}/stars")


def trace_stars(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Follow every delivered star through the daily load; records of the lost ones are written to ``lost_records`` in ``run_dir``."""
    run, raw, pages = run_dir or new_run_dir(spark, "trace_stars"), raw_stars(spark, folder), star_pages(spark, folder)
    loaded, _ = ingest_pages(spark, pages, raw, f"{run}/raw_stars", DEFAULT_RUN_AT)
    records = write_table(tracing.records_by_step(pages, raw), f"{run}/records")
    traced = write_table(tracing.trace_stars(records, loaded), f"{run}/trace")
    write_table(tracing.lost_records(records, traced), f"{run}/lost_records")
    return traced


def star_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a repository got far more or far fewer stars than in the four weeks before."""
    return alerts.star_alerts(raw_stars(spark, folder))


def tool_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more repositories that at least one account in a hundred has starred completely."""
    return stacks.tool_stacks(layers.enrich_raw(raw_stars(spark, folder)))


def stream_leaderboard(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The leaderboard once all landed responses have streamed in. Name the ``run_dir`` of an earlier run to go on with it."""
    run = run_dir or new_run_dir(spark, "stream_leaderboard")
    return leaderboard.stream_leaderboard(spark, table_files(folder, "star_pages"), tracked_repos(spark, folder), raw_stars(spark, folder),
                                          f"{run}/state", f"{run}/checkpoint")
