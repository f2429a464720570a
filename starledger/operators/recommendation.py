"""Recommend repositories to accounts: what is popular of late, weighted by what they starred together with.

The model is one square matrix over the repositories with most recent stars. It is counted from all accounts,
block by block, and every block of accounts is scored with it at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import instant_literal

#: Repositories that can be recommended. This bounds the model, which every executor gets.
CANDIDATES = 1_000

#: A star counts half after so many days.
HALF_LIFE_DAYS = 365

#: Accounts that a pair of repositories is taken to share, and would share by chance, before any are counted.
PRIOR = 20.0

ACCOUNTS_AT_ONCE = 4_096


def starred_pairs(raw: DataFrame, archive: DataFrame, tracked: DataFrame) -> DataFrame:
    """(user_id, repo_id, starred_at): each account and repository once, at the earliest star in either table."""
    live = raw.join(tracked.select("repo_name", "repo_id"), "repo_name").select("user_id", "repo_id", "starred_at")
    archived = archive.filter("event_type = 'WatchEvent' and action = 'started'").select(
        F.col("actor_id").alias("user_id"), "repo_id", F.col("created_at").alias("starred_at"))
    stars = live.unionByName(archived).filter("user_id is not null and repo_id is not null")
    return stars.groupBy("user_id", "repo_id").agg(F.min("starred_at").alias("starred_at"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(accounts, 0/1 matrix of what they starred) for batches of (user_id, items)."""
    for batch in batches:
        for first in range(0, len(batch), ACCOUNTS_AT_ONCE):
            rows = batch.slice(first, ACCOUNTS_AT_ONCE)
            starred, items = np.zeros((len(rows), size), np.float32), rows.column(1)
            owner = np.repeat(np.arange(len(rows)), items.value_lengths().to_numpy())
            starred[owner, items.flatten().to_numpy()] = 1
            yield rows.column(0), starred


def recommend(pairs: DataFrame, as_of: dt.datetime, k: int = 10, candidates: int = CANDIDATES) -> DataFrame:
    """(user_id, rank, repo_id): up to ``k`` repositories, best first, that each account had not starred before ``as_of``.

    Only pairs before ``as_of`` are learned from. An account gets fewer if fewer of the ``candidates`` are left. A
    repository's score is its recent stars times the average lift between it and the account's own: how
    much oftener the two are starred by the same account than by chance.
    """
    spark = pairs.sparkSession
    known = pairs.filter(F.col("starred_at") < instant_literal(as_of))
    age = (F.lit(as_of.timestamp()) - F.unix_seconds("starred_at")) / 86_400
    popular = known.groupBy("repo_id").agg(F.sum(F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)).alias("recent"), F.count(F.lit(1)).alias("stars"))
    items = popular.orderBy(F.desc("recent"), "repo_id").limit(candidates).toPandas()
    size = len(items)
    numbered = spark.createDataFrame(list(zip(items.repo_id.tolist(), range(size), strict=True)), "repo_id bigint, item int")
    # One list per account, of candidates only, so it is no longer than the model is wide.
    listed = known.join(F.broadcast(numbered), "repo_id", "left").groupBy("user_id").agg(F.collect_list("item").alias("items"))

    def count_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), np.int64)
        for _, starred in _blocks(batches, size):
            total += (starred.T @ starred).astype(np.int64)
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[a, b])], ["a", "b", "n"])

    together = np.zeros((size, size))
    counted = listed.mapInArrow(count_together, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    together[counted.a, counted.b] = counted.n
    accounts, stars = max(1, listed.count()), items.stars.to_numpy(float)
    lift = (together + PRIOR) / (np.outer(stars, stars) / accounts + PRIOR)
    weights = (lift * items.recent.to_numpy(float)).astype(np.float32)
    ids, k = items.repo_id.to_numpy(), min(k, size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for accounts, starred in _blocks(batches, size):
            # An account without candidates of its own gets the popular ones.
            own = starred.sum(axis=1, keepdims=True)
            scores = np.where(own > 0, starred @ weights / np.maximum(own, 1), items.recent.to_numpy(np.float32))
            scores[starred > 0] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            row, rank = np.nonzero(np.take_along_axis(scores, best, axis=1) > -np.inf)
            yield pa.RecordBatch.from_arrays([accounts.take(pa.array(row)), pa.array((rank + 1).astype(np.int32)), pa.array(ids[best[row, rank]])],
                                             ["user_id", "rank", "repo_id"])

    return listed.mapInArrow(score, "user_id bigint, rank int, repo_id bigint")
