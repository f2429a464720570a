"""Passages that repeat across documents: every repeat after the first is removed.

A window is a run of consecutive words. Comparing all windows of a corpus would move several
times its size. Two equal windows also pick the same anchor, the smallest hash among the short
word runs inside; anchors are a seventh as many. Only windows around an anchor that occurs twice
are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.text_arrays import mixed, utf8_slices, word_hashes
from starledger.sources.tables import read_table

WINDOW, ANCHOR = 20, 8

_U64 = np.uint64
_ODD = mixed(np.arange(256, dtype=_U64), 4) | _U64(1)
_FULL = _U64(2**64 - 1)


def run_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``width`` words from each word on; the last ``width - 1`` have none."""
    value = np.zeros(max(0, len(words) - width + 1), _U64)
    for k in range(width):
        value += words[k:k + len(value)] * _ODD[(k + 61 * seed) % 256]
    return mixed(value, seed)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` consecutive values, in a logarithmic number of passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(words: np.ndarray, last: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the anchors. ``last``: for each word, where its text ends."""
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U64)
    runs = run_hashes(words, anchor)
    reach = window - anchor + 1
    smallest = _sliding(runs, reach, np.minimum)
    smallest[np.arange(n) + window > last[:n]] = 0
    # A run is an anchor if it is the smallest of some window, that is, of the window around it whose smallest is largest.
    edge = np.zeros(reach - 1, _U64)
    chosen = np.flatnonzero((_sliding(np.concatenate([edge, smallest, edge]), reach, np.maximum) == runs) & (runs > 0))
    return chosen, runs[chosen]


def _repeated(rows: DataFrame, first_too: bool) -> DataFrame:
    """(doc, twin, place) of the rows of ``_places`` whose run occurs more than once, with or without its first.

    Equal hashes lie next to each other in a sorted partition, so they are compared as they
    stream by and no group is ever held. Rows that are wholly equal count once.
    """
    names = ["doc", "twin", "place"]

    def listed(rows: pa.Table, keep: np.ndarray) -> list[pa.RecordBatch]:
        rows = rows.filter(pa.array(keep)).select(names)
        place = rows["place"].to_numpy()
        return rows.set_column(2, "place", pa.array(np.where(place < 0, ~place, place))).to_batches()

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, repeats = None, False  # the last row so far, held until its successor is known
        for batch in batches:
            rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
            columns = [c.to_numpy() for c in rows.columns]
            new = np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[:len(rows)]
            rows, (value, check, *_, place) = rows.filter(pa.array(new)), [c[new] for c in columns]
            if not len(value):
                continue
            same = (value[1:] == value[:-1]) & (check[1:] == check[:-1])
            keep = np.append(repeats, same) | (place < 0)
            if first_too:
                keep[:-1] |= same
            waiting, repeats = rows.slice(len(rows) - 1).to_batches()[0], bool(keep[-1])
            yield from listed(rows.slice(0, len(rows) - 1), keep[:-1])
        if repeats:
            yield from listed(pa.Table.from_batches([waiting]), np.array([True]))

    return rows.repartition("hash").sortWithinPartitions("hash", "check", *names).mapInArrow(flag, "doc bigint, twin int, place int")


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of a batch (doc, twin, text, ...): its rows, word hashes, their text, and each text's first and last word."""
    for first, data, offsets in utf8_slices(batch.column(2)):
        words, owner = word_hashes(data, offsets)
        last = np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))
        yield batch.slice(first, len(offsets) - 1), words, owner, np.append(0, last[:-1]), last


def _places(rows: pa.RecordBatch, hashes: np.ndarray, check: np.ndarray, owner: np.ndarray, places: np.ndarray, first_too: bool) -> pa.RecordBatch:
    """(hash, check, doc, twin, place) of the runs of a slice, for ``_repeated``.

    Runs that the slice alone shows to be repeats have ``~place``. All but the first of them need no
    further comparison and get the hash of their stretch of the document. So a passage that is in every
    document sends one row a slice to the task of its hash, and the rest are dealt over all tasks. Rows
    stay in the order of the text, in which shuffle files compress best.
    """
    doc, twin = (rows.column(i).to_numpy() for i in (0, 1))
    by_id = np.lexsort((twin, doc))
    other = np.append(False, (np.diff(doc[by_id]) != 0) | (np.diff(twin[by_id]) != 0))
    rank = np.empty(len(doc), np.int64)
    rank[by_id] = np.cumsum(other)

    order = np.lexsort((places, rank[owner], hashes))
    hashes, check, owner, places = hashes[order], check[order], owner[order], places[order].astype(np.int32)
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (check[1:] == check[:-1]))[:len(hashes)]
    copy = same & np.append(False, (np.diff(rank[owner]) == 0) & (np.diff(places) == 0))[:len(hashes)]
    hashes, check, owner, places, same = (x[~copy] for x in (hashes, check, owner, places, same))
    known = same.copy()
    if first_too:
        known[:-1] |= same[1:]
    stretch = mixed(mixed(doc[owner].astype(_U64), 5) + (places >> 10).astype(_U64), 6)
    columns = [np.where(same, stretch, hashes).view(np.int64), np.where(same, np.int32(0), check), doc[owner], twin[owner], np.where(known, ~places, places)]
    in_text = np.argsort(order[~copy])
    return pa.RecordBatch.from_arrays([pa.array(c[in_text]) for c in columns], ["hash", "check", "doc", "twin", "place"])


def _covered(listed: pa.ListArray, firsts: np.ndarray, before: int, after: int, size: int, lasts: np.ndarray) -> np.ndarray:
    """Which words lie from ``before`` words ahead of a listed place to ``after`` beyond it, in the same text."""
    owner = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    at = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + firsts[owner]
    steps = np.bincount(np.maximum(at - before, firsts[owner]), minlength=size + 1) - np.bincount(np.minimum(at + after, lasts[owner]), minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words left, joined by single spaces.

    Words are runs without ASCII white space. A word goes if it is in a run of ``window`` words
    that also starts earlier: in a row with a smaller id, or further up in the same text. All
    runs are judged on the input. Null counts as a text without words. Rows that repeat an id
    with another text are ordered by a hash of the text; rows that repeat both are one document.
    Rows without an id come last. Columns of ``docs`` with these names are replaced.

    Runs are equal if 96 bits of their hashes are.
    """
    added = ["n_words", "n_removed", "kept_text"]
    kept = [c for c in docs.columns if c not in added]
    # Both joins below take the texts from these same columns, so Spark moves the texts once.
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("doc"),
        F.coalesce(F.pmod(F.xxhash64(text_col), F.lit(1 << 16)), F.lit(0)).cast("int").alias("twin"),
        F.col(text_col).alias("text"), F.struct(*[c for c in kept if c != text_col]).alias("row"))
    reach = window - anchor + 1

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, owner, first, last in _slices(batch):
                at, hashes = anchors(words, last[owner], window, anchor)
                yield _places(rows, hashes, np.zeros(len(at), np.int32), owner[at], at - first[owner[at]], first_too=True)

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, owner, first, last in _slices(batch):
                near = _covered(rows.column(3), first, reach - 1, 1, len(words), last)
                at = np.flatnonzero(near & (np.arange(len(words)) + window <= last[owner]))
                check = (run_hashes(words, window, 2)[at] >> _U64(32)).astype(np.uint32).view(np.int32)
                yield _places(rows, run_hashes(words, window, 1)[at], check, owner[at], at - first[owner[at]], first_too=False)

    found = "hash bigint, check int, doc bigint, twin int, place int"

    def per_document(places: DataFrame) -> DataFrame:
        return places.groupBy("doc", "twin").agg(F.collect_list("place").alias("places"))

    repeated = per_document(_repeated(texts.drop("row").mapInArrow(list_anchors, found), first_too=True))
    windows = texts.join(repeated, ["doc", "twin"]).select("doc", "twin", "text", "places", "row").mapInArrow(list_windows, found)
    removed = per_document(_repeated(windows, first_too=False))

    rows = texts.join(removed, ["doc", "twin"], "left").select("text", "places", "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, places in zip(batch.column(0), batch.column(1), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if places.as_py() is None:
                    gone.append(0)
                else:
                    size = len(words)
                    drop = _covered(pa.array([places.as_py()], pa.list_(pa.int32())), np.array([0]), 0, window, size, np.array([size]))
                    gone.append(int(drop.sum()))
                    words = [w for w, d in zip(words, drop.tolist(), strict=True) if not d]
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[::2], pa.array(counts), pa.array(gone), pa.array(texts, pa.string())], ["text", "row", *added])

    schema = T.StructType([rows.schema["text"], rows.schema["row"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return rows.mapInArrow(cut, schema).select(*[(F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in kept], *added)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its words, how many went as repeats, and a digest of the text that is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
