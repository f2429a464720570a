"""Exact duplicates: which documents hold the same text, and which of them stays."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.tables import read_table

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")

_LONGEST = Decimal(2**31)
_ID_SPAN = Decimal(2**64)
_LEAST_ID = Decimal(-(2**63))


def without_white_space(text: Column) -> Column:
    """The text with ASCII white space deleted; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def content_hash(text: Column) -> Column:
    """The 128-bit content hash that documents are grouped by."""
    return F.unhex(F.md5(text))


def _preference(text: Column, doc_id: Column) -> Column:
    """A number that is smallest for the longest text and, among those, the smallest id.

    One fixed-width number keeps the aggregation below a hash aggregation, which combines a
    large group of copies before the shuffle. Rows without an id get null and are never chosen.
    """
    length = F.char_length(F.coalesce(text, F.lit(""))).cast("decimal(10,0)")
    return (F.lit(_LONGEST) - length) * F.lit(_ID_SPAN) + (doc_id.cast("decimal(19,0)") - F.lit(_LEAST_ID))


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null counts as empty.
    Of equal texts the longest original stays, then the one with the smallest id.

    Texts are grouped by their 128-bit hash and, within a hash, by their bytes, so two texts
    whose hashes collide stay apart. Copies are combined before the shuffle, which moves each
    distinct text about once; the decision returns to the rows over their digests alone.

    Rows that repeat an id and text share one decision, so all or none of them are kept. In a
    group without any id ``keep_id`` is null and every row is kept. Columns of ``docs`` named
    like a new column are replaced; others pass through.
    """
    text = without_white_space(F.col(text_col))
    groups = (
        docs.select(digest(text).alias("_hash"), text.alias("_bytes"),
                    _preference(F.col(text_col), F.col(id_col)).alias("_rank"))
        .groupBy("_hash", "_bytes").agg(F.count(F.lit(1)).alias("_size"), F.min("_rank").alias("_best"))
        .filter(F.col("_size") > 1)
        .select(
            F.col("_hash").alias("_group_hash"), F.unhex(F.sha2("_bytes", 256)).alias("_group_sha"), "_size",
            (F.col("_best") % F.lit(_ID_SPAN) + F.lit(_LEAST_ID)).cast("bigint").alias("_keep"),
        )
    )
    rows = docs.withColumns({"_hash": digest(text), "_sha": F.unhex(F.sha2(text, 256))})
    joined = rows.join(groups, (F.col("_hash") == F.col("_group_hash")) & (F.col("_sha") == F.col("_group_sha")), "left")
    keep_id = F.when(F.col("_size").isNull(), F.col(id_col)).otherwise(F.col("_keep"))
    return joined.withColumns({
        "keep_id": keep_id,
        "group_size": F.coalesce("_size", F.lit(1)).cast("bigint"),
        "kept": F.col(id_col).eqNullSafe(keep_id),
        "text_sha256": F.lower(F.hex("_sha")),
    }).drop("_hash", "_sha", "_group_hash", "_group_sha", "_size", "_keep")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, one of each distinct text, with the columns of ``docs``.

    The rows to keep are settled on ids and digests first. The texts then move once, spread by
    id, so that a large group of copies never meets in one task.
    """
    key = {"_row_id": F.coalesce(F.col(id_col).cast("string"), F.lit("")),
           "_row_sha": F.unhex(F.sha2(without_white_space(F.col(text_col)), 256))}
    keepers = mark_exact_duplicates(docs, id_col, text_col).filter("kept").select(
        *[c.alias(name) for name, c in key.items()])
    return docs.withColumns(key).join(keepers, list(key), "left_semi").dropDuplicates(list(key)).select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: the document that stays for its text, the group's size, and a digest."""
    docs = read_table(spark, folder, "documents")
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
