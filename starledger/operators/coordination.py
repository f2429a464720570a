"""Accounts that star the same repositories at nearly the same moments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.components import connected_components


def coordinated_pairs(stars: DataFrame, window: dt.timedelta, min_repos: int) -> DataFrame:
    """Pairs (a, b) of accounts, a < b, with stars at most ``window`` apart on ``min_repos`` repositories or more.

    ``stars`` has (user_id, repo_name, starred_at); repeats count once. Repositories are numbered by popularity. If two
    accounts share ``min_repos`` of them, the rarest they share is followed by ``min_repos - 1`` others in both
    accounts' lists. So each account is looked up without its ``min_repos - 1`` most popular repositories, where
    the crowds are. Look-ups go by repository and stretch of time: no task gets a whole
    repository. Each brings along the hashed stretches of all the account's stars, so that accounts which meet on too few
    repositories are dropped where they meet. The pairs left are then compared on the times themselves.
    """
    width = int(window.total_seconds() * 1_000_000)

    def stretch(repo, at, hashed=F.hash):
        """Hash of a repository and the stretch of four windows that ``at`` lies in."""
        return hashed(repo, at - F.pmod(at, F.lit(4 * width)))

    def stretches_near(repo, at, hashed=F.hash):
        return F.array_distinct(F.array(stretch(repo, at - width, hashed), stretch(repo, at + width, hashed)))

    # One row per repository: a window over a table of that size needs no partitioning.
    numbers = stars.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n")).select(
        "repo_name", F.row_number().over(Window.orderBy("n", "repo_name")).alias("repo"))
    numbered = stars.join(F.broadcast(numbers), "repo_name").select("user_id", "repo", F.unix_micros("starred_at").alias("at"))
    accounts = numbered.repartition("user_id").groupBy("user_id").agg(F.array_sort(F.collect_set(F.struct("repo", "at"))).alias("s")).select(
        "user_id", F.col("s.repo").alias("repos"), F.col("s.at").alias("times")).filter(F.size(F.array_distinct("repos")) >= min_repos).checkpoint()

    listed = F.arrays_zip("repos", "times")
    rare = F.explode(F.filter(listed, lambda s: s["repos"] <= F.element_at(F.array_distinct("repos"), -min_repos))).alias("s")
    left = accounts.select(F.col("user_id").alias("a"), F.zip_with("repos", "times", lambda r, t: stretch(r, t)).alias("a_all"), rare).select(
        "a", "a_all", F.col("s.times").alias("a_at"), stretch(F.col("s.repos"), F.col("s.times"), F.xxhash64).alias("stretch"))
    right = accounts.select(F.col("user_id").alias("b"), F.flatten(F.zip_with("repos", "times", lambda r, t: stretches_near(r, t))).alias("b_all"), rare).select(
        "b", "b_all", F.col("s.times").alias("b_at"), F.explode(stretches_near(F.col("s.repos"), F.col("s.times"), F.xxhash64)).alias("stretch"))
    found = left.join(right, "stretch").filter(
        (F.col("a") < F.col("b")) & (F.abs(F.col("a_at") - F.col("b_at")) <= width)
        & (F.size(F.array_intersect("a_all", "b_all")) >= min_repos)).select("a", "b").distinct()

    sides = found.join(accounts.select(F.col("user_id").alias("a"), listed.alias("left")), "a").join(
        accounts.select(F.col("user_id").alias("b"), listed.alias("right")), "b")
    together = F.filter("right", lambda r: F.exists("left", lambda x: (x["repos"] == r["repos"]) & (F.abs(x["times"] - r["times"]) <= width)))
    return sides.filter(F.size(F.array_distinct(F.transform(together, lambda r: r["repos"]))) >= min_repos).select("a", "b")


def coordinated_groups(stars: DataFrame, window: dt.timedelta = dt.timedelta(minutes=10), min_repos: int = 3) -> DataFrame:
    """(user_id, group_id, group_accounts, partners) for each account in a pair; groups are connected over any number of pairs."""
    pairs = coordinated_pairs(stars, window, min_repos).checkpoint()
    partners = pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("partners"))
    groups = connected_components(pairs).select(F.col("id").alias("user_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_accounts"))
    return partners.join(groups, "user_id").join(sizes, "group_id").select("user_id", "group_id", "group_accounts", "partners")
