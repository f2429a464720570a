"""Archive and account-history jobs: backfill, reconciliation, renames, identities, withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import archive, identity
from starledger.plans.common import (
    ARCHIVE_CUTOVER,
    raw_stars,
    star_pages,
    star_records,
    tracked_repos,
    watch_archive,
)
from starledger.session import new_run_dir
from starledger.sources.tables import write_table

_PARSED = r"""CASE WHEN regexp_matches(starred_at,
  '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$')
  THEN TRY_CAST(starred_at AS TIMESTAMPTZ) END"""

UNTRACKED_CANDIDATES_SQL = """
WITH s AS (SELECT * FROM watch_archive WHERE event_type = 'WatchEvent' AND action = 'started'
           AND repo_id NOT IN (SELECT repo_id FROM tracked_repos)),
p AS (SELECT repo_id, count(DISTINCT actor_id) AS stargazers, arg_max(repo_name, (created_at, event_id)) AS repo_name
      FROM s GROUP BY repo_id)
SELECT CAST(row_number() OVER (ORDER BY stargazers DESC, repo_id) AS INTEGER) AS rank, repo_id, repo_name, stargazers
FROM p ORDER BY stargazers DESC, repo_id LIMIT 20
"""

REPO_NAME_HISTORY_SQL = """
SELECT w.repo_id, w.repo_name, t.repo_name AS current_name, min(w.created_at) AS first_seen,
       max(w.created_at) AS last_seen, count(DISTINCT event_id) AS events, w.repo_name = t.repo_name AS is_current
FROM watch_archive w JOIN tracked_repos t USING (repo_id) GROUP BY w.repo_id, w.repo_name, t.repo_name
"""

_ARCHIVE_STARS = """
SELECT w.actor_login AS login, w.actor_id AS user_id, t.repo_name, w.created_at AS starred_at
FROM watch_archive w JOIN tracked_repos t USING (repo_id)
WHERE w.event_type = 'WatchEvent' AND w.action = 'started' AND w.created_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'
"""

ARCHIVE_BACKFILL_SQL = f"""
WITH u AS (
  SELECT *, 'archive' AS source FROM ({_ARCHIVE_STARS}) a
  UNION ALL
  SELECT login, user_id, repo_name, starred_at, 'live' FROM raw_stars
  WHERE user_id IS NOT NULL AND starred_at >= TIMESTAMPTZ '2022-07-01 00:00:00+00')
SELECT login, user_id, repo_name, starred_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, repo_name
                               ORDER BY starred_at DESC, source = 'live' DESC, login DESC) AS rn FROM u) x
WHERE rn = 1
"""

ARCHIVE_RECONCILIATION_SQL = f"""
WITH a AS ({_ARCHIVE_STARS}),
r AS (SELECT user_id, repo_name, starred_at FROM raw_stars
      WHERE user_id IS NOT NULL AND starred_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'),
ap AS (SELECT DISTINCT user_id, repo_name FROM a), rp AS (SELECT DISTINCT user_id, repo_name FROM r),
m AS (SELECT DISTINCT a.user_id, a.repo_name FROM a JOIN r USING (user_id, repo_name, starred_at)),
p AS (SELECT coalesce(ap.user_id, rp.user_id) AS user_id, coalesce(ap.repo_name, rp.repo_name) AS repo_name,
             ap.user_id IS NOT NULL AS in_a, rp.user_id IS NOT NULL AS in_r
      FROM ap FULL OUTER JOIN rp USING (user_id, repo_name)),
c AS (SELECT p.repo_name, count(*) FILTER (WHERE in_a AND in_r) AS "both",
             count(*) FILTER (WHERE in_a AND NOT in_r) AS archive_only,
             count(*) FILTER (WHERE in_r AND NOT in_a) AS raw_only,
             count(*) FILTER (WHERE in_a AND in_r AND m.user_id IS NULL) AS time_mismatch
      FROM p LEFT JOIN m USING (user_id, repo_name) GROUP BY p.repo_name)
SELECT t.repo_name, coalesce(c."both", 0) AS "both", coalesce(archive_only, 0) AS archive_only,
       coalesce(raw_only, 0) AS raw_only, coalesce(time_mismatch, 0) AS time_mismatch
FROM tracked_repos t LEFT JOIN c USING (repo_name)
"""

RENAME_HISTORY_SQL = """
WITH s AS (SELECT user_id, login, loaded_at AS t FROM raw_stars WHERE user_id IS NOT NULL
           UNION ALL SELECT user_id, login, extracted_at FROM star_records WHERE user_id IS NOT NULL),
p AS (SELECT user_id, login, min(t) AS first_seen, max(t) AS last_seen FROM s GROUP BY ALL)
SELECT user_id, login, first_seen, last_seen, count(*) OVER (PARTITION BY user_id) AS logins FROM p
QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
"""

RESTAR_REPORT_SQL = f"""
WITH n AS (SELECT login, repo_name, max({_PARSED}) AS new_starred_at FROM star_records GROUP BY ALL)
SELECT r.login, r.repo_name, r.user_id, r.starred_at AS previous_starred_at, n.new_starred_at,
       CAST(floor((epoch_us(n.new_starred_at) - epoch_us(r.starred_at)) / 86400000000.0) AS BIGINT) AS gap_days
FROM raw_stars r JOIN n USING (login, repo_name) WHERE n.new_starred_at > r.starred_at
"""

LATE_ARRIVALS_SQL = f"""
WITH rec AS (SELECT load_id, login, repo_name, {_PARSED} AS ts FROM star_records),
lm AS (SELECT load_id, max(ts) AS m FROM rec GROUP BY load_id),
cur AS (SELECT load_id, greatest((SELECT max(starred_at) FROM raw_stars),
                                 max(m) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               AS cursor FROM lm),
f AS (SELECT rec.*, cur.cursor,
        (EXISTS (SELECT 1 FROM raw_stars r WHERE r.login = rec.login AND r.repo_name = rec.repo_name
                 AND r.starred_at = rec.ts)
         OR EXISTS (SELECT 1 FROM rec e WHERE e.login = rec.login AND e.repo_name = rec.repo_name
                    AND e.ts = rec.ts AND e.load_id < rec.load_id)) AS rep
      FROM rec JOIN cur USING (load_id))
SELECT load_id, count(*) AS records, count(*) FILTER (WHERE rep) AS repeats,
       count(*) FILTER (WHERE NOT rep AND ts < cursor) AS late,
       CAST(trunc((epoch_us(max(cursor)) - epoch_us(min(ts) FILTER (WHERE NOT rep AND ts < cursor))) / 1000000)
            AS BIGINT) AS max_lateness_seconds
FROM f GROUP BY load_id
"""


FORK_TO_STAR_SQL = """
WITH f AS (SELECT w.actor_id AS user_id, t.repo_name, min(w.created_at) AS first_forked_at,
                  arg_max(w.actor_login, (w.created_at, w.event_id, w.actor_login)) AS login
           FROM watch_archive w JOIN tracked_repos t USING (repo_id)
           WHERE w.event_type = 'ForkEvent' AND w.actor_id IS NOT NULL GROUP BY ALL),
s AS (SELECT user_id, repo_name, min(starred_at) AS first_starred_at FROM (
        SELECT w.actor_id AS user_id, t.repo_name, w.created_at AS starred_at
        FROM watch_archive w JOIN tracked_repos t USING (repo_id)
        WHERE w.event_type = 'WatchEvent' AND w.action = 'started' AND w.actor_id IS NOT NULL
        UNION ALL SELECT user_id, repo_name, starred_at FROM raw_stars WHERE user_id IS NOT NULL) x
      GROUP BY ALL)
SELECT f.user_id, f.login, f.repo_name, f.first_forked_at, s.first_starred_at,
       s.first_starred_at IS NOT NULL AS starred,
       coalesce(s.first_starred_at < f.first_forked_at, false) AS starred_before_fork
FROM f LEFT JOIN s USING (user_id, repo_name)
"""


def untracked_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most-starred untracked repositories in the archive."""
    return archive.untracked_candidates(watch_archive(spark, folder), tracked_repos(spark, folder))


def repo_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive name of each tracked repository, with first and last sighting."""
    return archive.repo_name_history(watch_archive(spark, folder), tracked_repos(spark, folder))


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Star history from the archive before the cutover and the live raw table after; written."""
    backfilled = archive.archive_backfill(watch_archive(spark, folder), tracked_repos(spark, folder),
                                          raw_stars(spark, folder), ARCHIVE_CUTOVER)
    return write_table(backfilled, f"{new_run_dir(spark, 'archive_backfill')}/stars_backfilled")


def archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Archive star pairs against raw pairs over their common period, per tracked repository."""
    return archive.archive_reconciliation(watch_archive(spark, folder), tracked_repos(spark, folder),
                                          raw_stars(spark, folder), ARCHIVE_CUTOVER)


def rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts seen under more than one login."""
    return identity.rename_history(raw_stars(spark, folder), star_records(spark, folder))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids grouped into identities linked by shared logins over all sources."""
    links = identity.account_links(
        raw_stars(spark, folder).select(F.col("user_id").alias("id"), "login"),
        star_records(spark, folder).select(F.col("user_id").alias("id"), "login"),
        watch_archive(spark, folder).select(F.col("actor_id").alias("id"), F.col("actor_login").alias("login")),
    )
    return identity.connected_identities(links)


def restar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stars whose time moved forward because the account starred again."""
    return identity.restar_report(raw_stars(spark, folder), star_records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, repeated records and late records a strict cursor would lose."""
    return identity.late_arrivals(raw_stars(spark, folder), star_records(spark, folder))


def unstar_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stars missing from a later complete walk of their repository."""
    return identity.unstar_detection(star_pages(spark, folder), raw_stars(spark, folder))


def archive_fork_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that forked a tracked repository, with whether and when they starred it."""
    return archive.fork_to_star(watch_archive(spark, folder), tracked_repos(spark, folder),
                                raw_stars(spark, folder))
