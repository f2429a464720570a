"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id's CRC-32 falls in the given part."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def training_labels(labels: DataFrame, label_col: str, parts: int, part: int, at_most: int | None = None) -> DataFrame:
    """(doc_id, label) of the rows to learn from, one per document.

    With ``at_most``, that many rows of each label at most, chosen by a hash of the id so that
    the choice is the same in every run.
    """
    rows = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(F.col("doc_id"), parts, part))
    rows = rows.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    if at_most is None:
        return rows
    chosen = [rows.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most) for k in (0, 1)]
    return chosen[0].unionByName(chosen[1])
