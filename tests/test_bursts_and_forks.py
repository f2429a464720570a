"""Densest star windows against brute force, and fork-to-star pairs on hand-built events."""

from __future__ import annotations

import datetime as dt
import random

from starledger.operators import archive, engagement

UTC = dt.timezone.utc
STAR_DDL = "login string, repo_name string, starred_at timestamp"
ARCHIVE_DDL = ("event_id bigint, event_type string, actor_id bigint, actor_login string, repo_id bigint, "
               "repo_name string, action string, created_at timestamp")
RAW_DDL = "login string, user_id bigint, user_type string, repo_name string, starred_at timestamp, loaded_at timestamp"
BASE = dt.datetime(2024, 5, 1, 0, 0, 0, tzinfo=UTC)


def at(seconds: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def utc(v: dt.datetime | None) -> dt.datetime | None:
    """A collected time as an aware UTC instant (collected times are naive local times)."""
    return v.astimezone(UTC) if v is not None else None


def brute_force(rows, width):
    """Per login: (start, count, total) of the densest window, trying every star time."""
    stars = {(login, repo, ts) for login, repo, ts in rows if login is not None and ts is not None}
    out = {}
    for login in {s[0] for s in stars}:
        times = sorted(ts for l, _, ts in stars if l == login)
        best = None
        for start in sorted(set(times)):
            n = sum(1 for ts in times if start <= ts < start + dt.timedelta(seconds=width))
            if best is None or n > best[1]:
                best = (start, n)
        out[login] = (best[0], best[1], len(times))
    return out


def densest(spark, rows, width):
    df = engagement.densest_star_windows(spark.createDataFrame(rows, STAR_DDL), width)
    got = {}
    for r in df.collect():
        assert r.window_end - r.window_start == dt.timedelta(seconds=width)
        got[r.login] = (utc(r.window_start), r.stars_in_window, r.total_stars)
    return got


def test_window_edges_buckets_ties_and_repeats(spark):
    width = 3600
    rows = [
        # Two stars exactly one width apart: the end is open, so each window holds one.
        ("edge", "r/a", at(0)), ("edge", "r/b", at(3600)),
        # Windows that start late in one hour and reach into the next; of the two holding four
        # stars (from 3000 and from 3599), the earlier wins.
        ("cross", "r/a", at(3000)), ("cross", "r/b", at(3599)), ("cross", "r/c", at(3600)),
        ("cross", "r/d", at(6599)), ("cross", "r/e", at(6600)), ("cross", "r/f", at(-5000)),
        # Two windows of two stars each: the earlier start wins.
        ("tie", "r/a", at(10)), ("tie", "r/b", at(20)), ("tie", "r/c", at(8000)), ("tie", "r/d", at(8001)),
        # Repeated rows count once; two repositories at the same instant count twice.
        ("dup", "r/a", at(50)), ("dup", "r/a", at(50)), ("dup", "r/b", at(50)), ("dup", "r/a", at(5000)),
        # Rows without a login or a time are left out.
        (None, "r/a", at(0)), ("dup", "r/c", None),
        ("single", "r/a", at(-7200)),
    ]
    want = brute_force(rows, width)
    got = densest(spark, rows, width)
    assert got == want
    assert got["cross"] == (at(3000), 4, 6)
    assert got["edge"] == (at(0), 1, 2)
    assert got["tie"] == (at(10), 2, 4)
    assert got["dup"] == (at(50), 2, 3)


def test_random_histories_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for login in ["a-bot", "b-bot", "c-bot", "quiet"]:
        n = 3 if login == "quiet" else 300
        for _ in range(n):
            rows.append((login, f"r/{rng.randrange(40)}", at(rng.randrange(5 * 3600))))
    rows += rows[:25]
    for width in (60, 900, 3600):
        assert densest(spark, rows, width) == brute_force(rows, width)


def archive_frame(spark, rows):
    return spark.createDataFrame(
        [(i, kind, uid, login, rid, name, action, ts) for i, kind, uid, login, rid, name, action, ts in rows],
        ARCHIVE_DDL)


def test_fork_to_star_pairs(spark):
    tracked = spark.createDataFrame([(10, "acme/a"), (11, "acme/b")], "repo_id bigint, repo_name string")
    events = archive_frame(spark, [
        # Forked, then starred later in the archive (under an old repository name).
        (1, "ForkEvent", 1, "ann", 10, "acme/old-a", None, at(100)),
        (2, "WatchEvent", 1, "ann", 10, "acme/old-a", "started", at(500)),
        # Starred first, forked later; the fork event is repeated.
        (3, "WatchEvent", 2, "bo", 11, "acme/b", "started", at(10)),
        (4, "ForkEvent", 2, "bo", 11, "acme/b", None, at(900)),
        (4, "ForkEvent", 2, "bo", 11, "acme/b", None, at(900)),
        # Forked twice under two logins; the star comes from the raw table.
        (5, "ForkEvent", 3, "cy-old", 10, "acme/a", None, at(200)),
        (6, "ForkEvent", 3, "cy", 10, "acme/a", None, at(300)),
        # Forked, never starred; other events and untracked forks do not count.
        (7, "ForkEvent", 4, "dee", 11, "acme/b", None, at(50)),
        (8, "PushEvent", 4, "dee", 10, "acme/a", None, at(60)),
        (9, "ForkEvent", 5, "eve", 99, "other/x", None, at(70)),
        (10, "ForkEvent", None, "ghost", 10, "acme/a", None, at(80)),
    ])
    raw = spark.createDataFrame([
        ("cy", 3, "User", "acme/a", at(250), at(1000)),
        ("cy", 3, "User", "acme/a", at(250), at(1000)),
        ("dee", None, "User", "acme/b", at(40), at(1000)),
    ], RAW_DDL)
    got = {(r.user_id, r.repo_name): (r.login, utc(r.first_forked_at), utc(r.first_starred_at),
                                       r.starred, r.starred_before_fork)
           for r in archive.fork_to_star(events, tracked, raw).collect()}
    assert got == {
        (1, "acme/a"): ("ann", at(100), at(500), True, False),
        (2, "acme/b"): ("bo", at(900), at(10), True, True),
        (3, "acme/a"): ("cy", at(200), at(250), True, False),
        (4, "acme/b"): ("dee", at(50), None, False, False),
    }
