"""Text quality: gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from starledger.llm.labels import held_out, training_labels
from starledger.llm.text_arrays import SPACE, utf8_slices, word_hashes
from starledger.sources.tables import read_table

# One document in five is kept from training; a score from 0.3 on counts as good.
PARTS, HELD_OUT_PART, THRESHOLD = 5, 0, 0.3

#: Most labelled documents of each label that the model is fitted on.
SAMPLE_ROWS = 20_000

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "loud": b"!",
    "bar": b"|<>{}[]\\/=_",
    "symbol": b"#$%&*@^~+",
    "newline": b"\n",
}

STATISTICS = ["log_bytes", "log_words", "word_length", *[f"{k}_share" for k in _KINDS], "beyond_ascii_share",
              "distinct_words", "repeated_words", "distinct_pairs"]

_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _i, _chars in enumerate(_KINDS.values()):
    _KIND_OF[list(_chars)] = _i
_KIND_OF[128:] = len(_KINDS) + 1


def _distinct(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """How many different values each row owns."""
    keys = np.unique((values & ~np.uint64(0xFFFFF)) ^ owner.astype(np.uint64)) if rows <= 1 << 20 else None
    if keys is None:
        raise ValueError("too many rows in one slice")
    return np.bincount((keys & np.uint64(0xFFFFF)).astype(np.int64), minlength=rows)


def text_statistics(column: pa.Array) -> np.ndarray:
    """``STATISTICS`` of each text, over its whole length; an empty or null text gives zeros."""
    parts = [np.zeros((0, len(STATISTICS)))]
    for _, data, offsets in utf8_slices(column):
        rows = len(offsets) - 1
        owner_of_byte = np.repeat(np.arange(rows), np.diff(offsets))
        kinds = len(_KINDS) + 2
        counts = np.bincount(owner_of_byte * kinds + _KIND_OF[data], minlength=rows * kinds).reshape(rows, kinds)
        length = np.diff(offsets)
        spaces = np.bincount(owner_of_byte, SPACE[data], rows)
        words, owner = word_hashes(data, offsets)
        n_words = np.bincount(owner, minlength=rows)
        follows = owner[1:] == owner[:-1]
        repeats = np.bincount(owner[1:], follows & (words[1:] == words[:-1]), rows)
        pairs = (words[:-1] * np.uint64(3) + words[1:])[follows]
        some_bytes, some_words = np.maximum(length, 1), np.maximum(n_words, 1)
        parts.append(np.column_stack([
            np.log1p(length), np.log1p(n_words), (length - spaces) / some_words,
            *(counts[:, i] / some_bytes for i in range(len(_KINDS))), counts[:, -1] / some_bytes,
            _distinct(words, owner, rows) / some_words, repeats / some_words,
            _distinct(pairs, owner[1:][follows], rows) / some_words,
        ]))
    return np.concatenate(parts)


def document_statistics(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, statistics) of every document; the whole text is read, and only numbers leave the task."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(1)).astype(np.float64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), lists], ["doc_id", "statistics"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, "doc_id bigint, statistics array<double>")


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Learn ``labels.quality`` from the statistics of at most ``sample_rows`` documents per label.

    The held-out part is never read. Without labels the model answers 0.5 for every text.
    """
    chosen = training_labels(labels, "quality", PARTS, HELD_OUT_PART, sample_rows)
    rows = document_statistics(docs).join(chosen, "doc_id").select("statistics", "label", "doc_id").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.array(rows["statistics"].tolist(), float).reshape(len(rows), len(STATISTICS))
    return fit_boosted_trees(x, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for better text, computed on each whole text.

    A column of that name is replaced; null and empty texts are scored as texts of length 0.
    """
    others = [c for c in docs.columns if c != score_col]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField(score_col, T.DoubleType())])
    at = others.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.probabilities(text_statistics(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*others, score_col])

    return docs.select(*others).mapInArrow(score, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with the columns of ``docs``."""
    model = fit_quality_model(docs, labels)
    return score_quality(docs, model, score_col="_quality").filter(F.col("_quality") >= threshold).select(*docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with its quality score, and whether it was kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), PARTS, HELD_OUT_PART).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
