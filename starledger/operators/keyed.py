"""Keyed reductions that stay correct and balanced when one key is very hot.

Picking one row per key is written as a grouped ``max_by`` over an ordering struct rather
than as ``row_number`` over a window: the aggregate combines map-side before the shuffle, so
a key holding a third of all rows still ships one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULL sorts lowest).

    ``order`` should be a total order on the rows of one key; rows that tie on it are exact
    copies for the purposes of the caller.
    """
    value_cols = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    winner = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_struct)
    return (
        df.groupBy(*keys)
        .agg(winner.alias("_w"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in value_cols])
        .select(*df.columns)
    )


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` tuple (NULL sorts lowest)."""
    value_cols = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    winner = F.min_by(F.struct(*[F.col(c) for c in value_cols]), order_struct)
    return (
        df.groupBy(*keys)
        .agg(winner.alias("_w"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in value_cols])
        .select(*df.columns)
    )


def not_null_first(c) -> Column:
    """Ordering value under which a non-NULL ``c`` beats a NULL one."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull()


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key occurs in ``batch``; insert the other batch rows.

    ``batch`` must already hold one row per key. The anti-join ships only the batch's keys,
    which adaptive execution broadcasts when the batch is small, so the target is scanned
    once and never shuffled for a daily load.
    """
    batch_keys = batch.select(*keys)
    kept = target.join(batch_keys, on=list(keys), how="left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))
