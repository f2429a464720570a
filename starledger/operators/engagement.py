"""Engagement analytics over stars: growth, cohorts, transitions, overlap and timing.

Most reports start from *pairs*: one row per human (user_id, repo_name) at its earliest
star. Per-account windows therefore run over at most one row per tracked repository, and
per-repository windows over one row per day or month, never over raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import instant_literal, month_bucket, utc_wall_clock

# Bins of the one-permutation MinHash sketch used for approximate overlap.
SKETCH_BINS = 1024


def human_rows(raw: DataFrame) -> DataFrame:
    """Raw rows of type exactly User with a known id, whatever their time."""
    return raw.filter((F.col("user_type") == F.lit("User")) & F.col("user_id").isNotNull())


def human_stars(raw: DataFrame) -> DataFrame:
    """Human rows of the enriched layer, which starts after the epoch."""
    return human_rows(raw).filter(F.col("starred_at") > F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)))


def star_pairs(raw: DataFrame, with_username: bool = True) -> DataFrame:
    """One row per human (user_id, repo_name) at its earliest star; username of that row.

    On a tie at the earliest time the greatest username is taken. Reports that do not show
    the name pass ``with_username=False``: picking a string per group needs a sort-based
    aggregate, while the earliest time alone is a hash aggregate.
    """
    aggs = [F.min("starred_at").alias("first_star")]
    if with_username:
        earliest_then_name = F.struct((-F.unix_micros("starred_at")).alias("t"), F.col("login").alias("n"))
        aggs.append(F.max_by("login", earliest_then_name).alias("username"))
    pairs = human_stars(raw).groupBy("user_id", "repo_name").agg(*aggs)
    ntz = utc_wall_clock("first_star")
    return pairs.select("user_id", "repo_name", *(["username"] if with_username else []),
                        ntz.alias("starred_at"), month_bucket(ntz).alias("starred_month"))


def star_growth(pairs: DataFrame) -> DataFrame:
    """New pairs per repository and month, and their running total per repository."""
    monthly = pairs.groupBy("repo_name", "starred_month").agg(F.count(F.lit(1)).alias("new_stars"))
    w = (Window.partitionBy("repo_name").orderBy("starred_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_stars", F.sum("new_stars").over(w))


def new_vs_returning(pairs: DataFrame) -> DataFrame:
    """Per repository and month: pairs from accounts new to the tracked set vs returning."""
    first = F.min("starred_month").over(Window.partitionBy("user_id"))
    flagged = pairs.withColumn("_first", first)
    return flagged.groupBy("repo_name", "starred_month").agg(
        F.count_if(F.col("_first") == F.col("starred_month")).alias("new_accounts"),
        F.count_if(F.col("_first") < F.col("starred_month")).alias("returning_accounts"),
    )


def months_between_buckets(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month bucket to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Per first-star month cohort and month offset: active accounts and cohort size.

    Work is on distinct (account, month) rows; every account is active in its own cohort
    month, so the cohort size is the offset-0 count, read by a window over the small result.
    """
    months = human_stars(raw).select(
        "user_id", month_bucket(utc_wall_clock("starred_at")).alias("month")).distinct()
    with_cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    counts = with_cohort.groupBy(
        "cohort_month", months_between_buckets(F.col("month"), F.col("cohort_month")).alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def next_repo_transitions(pairs: DataFrame) -> DataFrame:
    """Counts of consecutive (repository -> next repository) steps in each account's stars.

    ``pairs`` has one row per account and repository, so an account makes a step once at most and
    the steps count the accounts too.
    """
    w = Window.partitionBy("user_id").orderBy("starred_at", "repo_name")
    steps = pairs.select("user_id", F.col("repo_name").alias("from_repo"),
                         F.lead("repo_name").over(w).alias("to_repo")).filter(F.col("to_repo").isNotNull())
    return steps.groupBy("from_repo", "to_repo").agg(
        F.count(F.lit(1)).alias("transitions")).withColumn("accounts", F.col("transitions"))


def early_adopters(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` accounts of each repository by first star, then id.

    The rank filter is planned as a per-partition top-k before the shuffle, so a popular
    repository ships at most ``k`` rows per task.
    """
    w = Window.partitionBy("repo_name").orderBy("starred_at", "user_id")
    return (
        pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select("repo_name", F.col("rank").cast("int"), "user_id", "username", "starred_at")
    )


def set_overlap(members: DataFrame, member: str, item: str, a: str, b: str) -> DataFrame:
    """Exact shared members and Jaccard index for item pairs sharing a member.

    ``members`` holds (member, item) rows; repeats count once. Members are grouped by the
    set of items they hold (a set combined map-side, bounded by the number of items, so a
    very active member costs no more than others). Pairs are emitted once per distinct set
    with its member count, then summed, and each item's member count is read off the same
    sets. Columns: ``a``, ``b`` (``a < b``), shared, either, jaccard.
    """
    per_member = members.filter(F.col(item).isNotNull()).groupBy(member).agg(
        F.array_sort(F.collect_set(item)).alias("items"))
    sets = per_member.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    sizes = sets.select(F.explode("items").alias(item), "n").groupBy(item).agg(F.sum("n").alias("members"))
    pairs = (
        sets.filter(F.size("items") > 1)
        .select(F.explode("items").alias(a), "items", "n")
        .select(a, F.explode("items").alias(b), "n")
        .filter(F.col(a) < F.col(b))
    )
    shared = pairs.groupBy(a, b).agg(F.sum("n").cast("bigint").alias("shared"))
    size_a = sizes.select(F.col(item).alias(a), F.col("members").alias("n_a"))
    size_b = sizes.select(F.col(item).alias(b), F.col("members").alias("n_b"))
    joined = shared.join(size_a, a).join(size_b, b)
    either = (F.col("n_a") + F.col("n_b") - F.col("shared")).cast("bigint")
    return joined.select(a, b, "shared", either.alias("either"), (F.col("shared") / either).alias("jaccard"))


def repo_co_stars(raw: DataFrame) -> DataFrame:
    """Exact shared accounts and Jaccard index for repository pairs sharing an account.

    Accounts are grouped by the set of repositories they starred (``set_overlap``), so work
    per set is bounded by the tracked set's size.
    """
    return set_overlap(human_rows(raw), "user_id", "repo_name", "repo_a", "repo_b")


def repo_topics(tracked: DataFrame) -> DataFrame:
    """Distinct (repo_name, topic) of the tracked repositories; empty and NULL topics drop out."""
    return (tracked.select("repo_name", F.explode("topics").alias("topic"))
            .filter(F.col("topic").isNotNull()).distinct())


def topic_overlap(raw: DataFrame, tracked: DataFrame) -> DataFrame:
    """Exact shared human stargazers and Jaccard index for pairs of repository topics.

    An account belongs to a topic when it starred a tracked repository carrying that topic.
    The topic list is as small as the tracked set, so joining it to the stars does not move
    the star rows; accounts are then grouped by their topic sets (``set_overlap``).
    """
    members = human_stars(raw).select("user_id", "repo_name").join(repo_topics(tracked), "repo_name")
    return set_overlap(members, "user_id", "topic", "topic_a", "topic_b")


def minhash_sketches(humans: DataFrame, bins: int = SKETCH_BINS) -> DataFrame:
    """One-permutation MinHash: per (repo_name, bin) the least hash value of its accounts.

    One 64-bit hash per row picks the bin and the value; the grouping combines map-side,
    so a repository costs at most ``bins`` rows after the shuffle whatever its size.
    """
    shift = bins.bit_length() - 1
    if bins != 1 << shift:
        raise ValueError("bins must be a power of two")
    h = F.xxhash64(F.col("user_id"))
    return humans.select(
        "repo_name",
        (h.bitwiseAND(F.lit(bins - 1))).cast("int").alias("bin"),
        F.shiftrightunsigned(h, shift).alias("value"),
    ).groupBy("repo_name", "bin").agg(F.min("value").alias("value"))


def approx_repo_similarity(raw: DataFrame, bins: int = SKETCH_BINS) -> DataFrame:
    """Estimated Jaccard index of human stargazers for every repository pair.

    Estimate = bins where both sketches hold the same least value / bins filled in either.
    The report is over every pair, so its pair list is the product of the per-repository
    summary (one row per repository) with itself; everything that grows with the stars is
    reduced to at most ``bins`` rows per repository before that.
    """
    humans = human_rows(raw).select("user_id", "repo_name")
    sketch = minhash_sketches(humans, bins)
    filled = sketch.groupBy("repo_name").agg(F.count(F.lit(1)).alias("filled"))
    a = sketch.select(F.col("repo_name").alias("repo_a"), "bin", F.col("value").alias("va"))
    b = sketch.select(F.col("repo_name").alias("repo_b"), "bin", F.col("value").alias("vb"))
    common = (
        a.join(b, "bin").filter(F.col("repo_a") < F.col("repo_b"))
        .groupBy("repo_a", "repo_b")
        .agg(F.count(F.lit(1)).alias("both"), F.count_if(F.col("va") == F.col("vb")).alias("same"))
    )
    repos_a = filled.select(F.col("repo_name").alias("repo_a"), F.col("filled").alias("fa"))
    repos_b = filled.select(F.col("repo_name").alias("repo_b"), F.col("filled").alias("fb"))
    all_pairs = repos_a.crossJoin(repos_b).filter(F.col("repo_a") < F.col("repo_b"))
    est = all_pairs.join(common, ["repo_a", "repo_b"], "left").select(
        "repo_a", "repo_b",
        (F.coalesce("same", F.lit(0))
         / (F.col("fa") + F.col("fb") - F.coalesce("both", F.lit(0)))).alias("jaccard_estimate"),
    )
    return est


def approx_distinct_stargazers(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per repository and month, bots included.

    A DataSketches HLL sketch per group: small groups are counted in its coupon modes,
    which are exact in practice, and large ones keep about 0.8% relative error at
    ``lg_config_k = 14``. Sketches combine map-side and stay small for small groups.
    """
    rows = raw.filter(F.col("user_id").isNotNull() & F.col("starred_at").isNotNull())
    sketches = rows.groupBy(
        "repo_name", month_bucket(utc_wall_clock("starred_at")).alias("month"),
    ).agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    return sketches.select("repo_name", "month",
                           F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("stargazers"))


def star_gaps(raw: DataFrame) -> DataFrame:
    """Seconds between consecutive stars of each repository, one row per gap.

    Ordering a whole repository in one task would put a hot repository on one executor, so
    the order is split by hour: gaps inside an hour come from a window over that hour, and
    the gap into each hour from the previous non-empty hour's last star, found by a window
    over per-hour summaries (at most one row per repository and hour).
    """
    rows = raw.filter(F.col("starred_at").isNotNull()).select(
        "repo_name", F.unix_micros("starred_at").alias("us"))
    rows = rows.withColumn("hour", F.floor(F.col("us") / F.lit(3_600_000_000)))
    inner_w = Window.partitionBy("repo_name", "hour").orderBy("us")
    inner = rows.select("repo_name", (F.col("us") - F.lag("us").over(inner_w)).alias("gap_us")).filter(
        F.col("gap_us").isNotNull())
    hours = rows.groupBy("repo_name", "hour").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
    hour_w = Window.partitionBy("repo_name").orderBy("hour")
    across = hours.select("repo_name", (F.col("first_us") - F.lag("last_us").over(hour_w)).alias("gap_us")).filter(
        F.col("gap_us").isNotNull())
    return inner.unionByName(across).select("repo_name", (F.col("gap_us") / F.lit(1_000_000)).alias("gap_seconds"))


def approx_star_gap_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per repository: exact gap count and approximate median and 90th percentile gap."""
    gaps = star_gaps(raw)
    q = F.percentile_approx("gap_seconds", [0.5, 0.9], accuracy)
    return gaps.groupBy("repo_name").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        "repo_name", "gaps", F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p90_seconds"))


def monthly_active_stargazers(raw: DataFrame) -> DataFrame:
    """Per month: distinct human accounts, their stars and the repositories they starred."""
    humans = raw.filter((F.col("user_type") == F.lit("User")) & F.col("user_id").isNotNull())
    return humans.groupBy(month_bucket(utc_wall_clock("starred_at")).alias("month")).agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count(F.lit(1)).alias("stars"),
        F.count_distinct("repo_name").alias("repos"),
    )


def star_time_profile(raw: DataFrame) -> DataFrame:
    """Stars per repository, ISO weekday (1 = Monday) and hour of day, in UTC."""
    ntz = utc_wall_clock("starred_at")
    return raw.filter(F.col("starred_at").isNotNull()).groupBy(
        "repo_name", (F.weekday(ntz) + 1).cast("int").alias("weekday"), F.hour(ntz).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("stars"))


def repo_star_velocity(raw: DataFrame) -> DataFrame:
    """Daily stars per repository with rolling 7- and 28-calendar-day totals."""
    daily = raw.filter(F.col("starred_at").isNotNull()).groupBy(
        "repo_name", F.to_date(utc_wall_clock("starred_at")).alias("day"),
    ).agg(F.count(F.lit(1)).alias("stars"))
    by_day = Window.partitionBy("repo_name").orderBy(F.unix_date("day"))
    return daily.select(
        "repo_name", "day", "stars",
        F.sum("stars").over(by_day.rangeBetween(-6, 0)).alias("stars_7d"),
        F.sum("stars").over(by_day.rangeBetween(-27, 0)).alias("stars_28d"),
    )


def trending_repos(raw: DataFrame, as_of: dt.datetime, k: int = 10) -> DataFrame:
    """The ``k`` repositories with most stars in the 7 days to ``as_of``, and growth on the week before."""
    t = F.col("starred_at")
    end = instant_literal(as_of)
    week = F.make_dt_interval(F.lit(7))
    recent = (t > end - week) & (t <= end)
    previous = (t > end - week - week) & (t <= end - week)
    counts = raw.groupBy("repo_name").agg(
        F.count_if(recent).alias("recent"), F.count_if(previous).alias("previous"))
    top = counts.orderBy(F.desc("recent"), F.asc("repo_name")).limit(k)
    # The ranking window runs over the k rows kept by the top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("recent"), F.asc("repo_name")))
    return top.select(
        rank.cast("int").alias("rank"), "repo_name", "recent", "previous",
        F.when(F.col("previous") != 0, (F.col("recent") - F.col("previous")) / F.col("previous")).alias("growth"),
    )


def top_repos_per_month(raw: DataFrame, k: int = 3) -> DataFrame:
    """Per month, repositories ranked by stars (ties share a rank); ranks up to ``k``."""
    monthly = raw.filter(F.col("starred_at").isNotNull()).groupBy(
        month_bucket(utc_wall_clock("starred_at")).alias("month"), "repo_name",
    ).agg(F.count(F.lit(1)).alias("stars"))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("stars")))
    return monthly.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)


def densest_star_windows(stars: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Per account: the half-open window ``[start, start + width)`` holding most of its stars.

    A star is one distinct (login, repo_name, starred_at); repeated rows count once. Windows
    start at one of the account's star times, the earliest start winning a tie. Columns:
    login, window_start, window_end, stars_in_window, total_stars.

    Sorting an account's whole history in one task would put a busy bot on one executor, so
    time is cut into buckets of ``width_seconds``. A window starting in bucket ``b`` holds the
    stars of ``b`` at or after its start plus the stars of ``b + 1`` strictly before its
    offset from the start of ``b + 1``. Both counts come from windows over one
    (login, bucket) group, built from per-instant counts; with the listing's whole-second
    times a group holds at most ``2 * width_seconds`` rows however active the account is.
    """
    width_us = width_seconds * 1_000_000
    timed = stars.filter(F.col("login").isNotNull() & F.col("starred_at").isNotNull()).select(
        "login", "repo_name", F.unix_micros("starred_at").alias("us"))
    per_instant = (timed.groupBy("login", "us").agg(F.count_distinct("repo_name").cast("bigint").alias("n"))
                   .withColumn("bucket", F.floor(F.col("us") / F.lit(width_us)))
                   .withColumn("offset", F.col("us") - F.col("bucket") * F.lit(width_us)))
    # Starts (kind 0) carry their own bucket's counts; bucket b + 1 joins group b as kind 1.
    starts = per_instant.select("login", "bucket", "offset", "us", F.col("n"), F.lit(0).alias("next_n"),
                                F.lit(0).alias("kind"))
    following = per_instant.select("login", (F.col("bucket") - 1).alias("bucket"), "offset",
                                   F.lit(None).cast("bigint").alias("us"), F.lit(0).cast("bigint").alias("n"),
                                   F.col("n").alias("next_n"), F.lit(1).alias("kind"))
    group = Window.partitionBy("login", "bucket")
    # At an equal offset a start sorts before the next bucket's rows, which are then excluded.
    ahead = group.orderBy(F.col("offset").desc(), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    behind = group.orderBy("offset", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = starts.unionByName(following).select(
        "login", "us", "kind", "n",
        F.sum("n").over(ahead).alias("from_start"),
        F.sum("next_n").over(behind).alias("from_next"),
    ).filter(F.col("kind") == 0)
    in_window = F.col("from_start") + F.col("from_next")
    best = counted.groupBy("login").agg(
        F.sum("n").alias("total_stars"),
        F.max_by(F.struct(in_window.alias("stars"), F.col("us").alias("us")),
                 F.struct(in_window, -F.col("us"))).alias("best"),
    )
    start = F.timestamp_micros(F.col("best.us"))
    return best.select(
        "login",
        start.alias("window_start"),
        (start + F.make_dt_interval(secs=F.lit(width_seconds))).alias("window_end"),
        F.col("best.stars").cast("bigint").alias("stars_in_window"),
        F.col("total_stars").cast("bigint"),
    )
