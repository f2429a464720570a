"""Byte strings that repeat anywhere in a corpus: every repeat after the first is removed.

A window is a run of ``WINDOW`` bytes of one text. Consecutive windows that share their smallest
``GRAM``-byte string form a segment, and equal windows share that string wherever they stand. So
segments are grouped by it, and windows are compared within a group only:

1. Copies of a whole segment are collapsed: the first stays, the others repeat it altogether.
2. Where different segments are left in a group, the beginnings or ends of longer passages, a suffix array
   of the group's segments puts equal windows next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.suffix_groups import ragged, suffix_arrays
from starledger.llm.text_arrays import EXACT_CODES, RollingHash, mixed, utf8_slices
from starledger.session import new_run_dir
from starledger.sources.tables import read_table, write_table

WINDOW, GRAM = 100, 40

#: Different segments that one suffix array takes. Those of a larger group are compared window by window.
MOST_SEGMENTS = 256

#: Symbols whose suffixes are sorted together.
SYMBOLS_AT_ONCE = 1 << 20

OTHER_CODES = mixed(np.arange(1, 257, dtype=np.uint64), 78)

NAMES = ["key", "digest", "doc", "twin", "start", "windows"]
SEGMENT = "key bigint, digest bigint, doc bigint, twin int, start int, windows int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, in a logarithmic number of passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Hashes:
    """Two independent 64-bit hashes of any ranges of one slice."""

    def __init__(self, data: np.ndarray):
        self._one, self._other = RollingHash(EXACT_CODES[data]), RollingHash(OTHER_CODES[data])

    def key(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mixed(self._one.of(starts, starts + sizes))

    def digest(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mixed(self._other.of(starts, starts + sizes), 1)


def segments(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """(start, number of windows, key, digest) of the segments of one slice of texts."""
    count = max(0, len(data) - window + 1)
    inside = np.arange(count) + window <= np.repeat(offsets[1:], np.diff(offsets))[:count]
    at = np.flatnonzero(inside)
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(data)
    grams = hashes.key(np.arange(len(data) - gram + 1), gram)
    smallest = _smallest(grams, window - gram + 1)
    # A segment ends when a smaller string comes in, when the smallest drops out, and with its text.
    new = np.ones(count, bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (grams[:count - 1] == smallest[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new[at])
    starts, windows = at[first], np.diff(np.append(first, len(at)))
    return starts, windows, smallest[starts], hashes.digest(starts, windows + window - 1)


def _without_near_repeats(rows: pa.Table) -> pa.RecordBatch:
    """``rows`` (``NAMES``), where all but the first of those with equal key and digest lose their digest.

    They are known to be repeats, wherever else their text occurs; a key of their own spreads them. So
    a very common text takes one row of a batch to where its copies are compared.
    """
    key, digest, doc, twin, start, _ = (c.to_numpy() for c in rows.columns)
    both = key ^ (digest * 3)
    order = np.argsort(both, kind="stable")
    same = both[order[1:]] == both[order[:-1]]
    order = order[np.append(False, same) | np.append(same, False)] if len(order) else order
    order = order[np.lexsort([c[order] for c in (start, twin, doc, digest, key)])]
    again = np.append(False, (key[order[1:]] == key[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]]))[:len(order)]
    known = np.zeros(len(key), bool)
    known[order[again]] = True
    key = np.where(known, mixed(doc.astype(np.uint64), 5).view(np.int64), key)
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(digest, mask=known), *(c.combine_chunks() for c in rows.columns[2:])], NAMES)


def _segment_rows(rows: pa.RecordBatch, owner: np.ndarray, key: np.ndarray, digest: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    owner = pa.array(owner)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), rows.column(0).take(owner), rows.column(1).take(owner),
         pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))], NAMES)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted segments that repeat (key null), and the first of each text whose key has other texts too.

    Rows stream by: of the last key, only its first and its latest row are held.
    """
    names = ["doc", "twin", "start", "windows", "key"]
    held, shown = None, False
    for batch in batches:
        known = pc.is_null(batch.column("digest"))
        repeats = batch.filter(known)
        if len(repeats):
            yield pa.RecordBatch.from_arrays([*repeats.columns[2:], pa.nulls(len(repeats), pa.int64())], names)
        rows = pa.Table.from_batches([*([held] if held is not None else []), batch.filter(pc.invert(known))]).combine_chunks()
        if not len(rows):
            continue
        before = 0 if held is None else len(held)
        changed = np.column_stack([np.append(True, c[1:] != c[:-1]) for c in (x.to_numpy() for x in rows.columns[:5])])
        new_key, new_text = changed[:, 0], changed[:, :2].any(axis=1)
        group = np.cumsum(new_key) - 1
        mixed_key = np.bincount(group, new_text)[group] > 1
        # Rows that are equal in everything are one document's.
        repeated, unclear = ~new_text & changed.any(axis=1), new_text & mixed_key
        repeated[:before] = False
        unclear[1 if before and not shown else 0:before] = False
        key = np.where(unclear, rows["key"].to_numpy(), 0)
        out = pa.table([*rows.columns[2:], pa.array(key, mask=~unclear)], names).filter(pa.array(repeated | unclear))
        first = int(np.flatnonzero(new_key)[-1])
        shown = bool(mixed_key[first])
        held = rows.take([first, len(rows) - 1] if first < len(rows) - 1 else [first]).combine_chunks().to_batches()[0]
        yield from out.to_batches()


def repeated_windows(keys: np.ndarray, texts: list[bytes], places: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(segment, window in it) of the windows that also start earlier in another segment with the same key.

    ``keys`` are in order. ``places`` has a column each for document, twin and start.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    last = np.append(keys[1:] != keys[:-1], True)
    # A text's end ranks below every byte, the end of the group's last text below all of the group.
    symbols = data.astype(np.int32) + 2
    symbols[starts + sizes] = np.where(last, 0, 1)
    bounds = np.append(0, (starts + sizes + 1)[last])
    segment = np.repeat(np.arange(len(texts)), sizes + 1)
    order = suffix_arrays(symbols, np.diff(bounds))
    order = order[order - starts[segment[order]] <= sizes[segment[order]] - window]
    view = np.lib.stride_tricks.sliding_window_view(data, window)
    same = (view[order[1:]] == view[order[:-1]]).all(axis=1) & (keys[segment[order[1:]]] == keys[segment[order[:-1]]])
    run = np.cumsum(np.append(0, ~same))[:len(order)]
    order, run = (x[np.append(False, same) | np.append(same, False)] if len(order) else x for x in (order, run))
    owner = segment[order]
    offset = order - starts[owner]
    by = np.lexsort([places[owner, 2] + offset, places[owner, 1], places[owner, 0], run])
    later = by[np.append(False, run[by][1:] == run[by][:-1])[:len(by)]]
    later = later[np.argsort(order[later])]
    return owner[later], offset[later]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``: the UTF-8 bytes that are left (binary).

    A byte goes if it is in a string of ``window`` bytes that also starts earlier: in a row with a smaller id, or
    further up in the same text; strings may overlap. All are judged on the input. ``n_spans``
    counts the maximal runs of removed bytes. A cut may fall within a letter of several bytes.

    Null counts as an empty text. Rows that repeat an id with another text are ordered by a hash of the text; rows that
    repeat both are one document. Rows without an id come last. Columns of ``docs`` with the new names are
    replaced. Whole segments are equal if two 64-bit hashes are; a task's memory depends on its longest text.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    kept = [c for c in docs.columns if c not in added]
    # Both joins below take the texts from these same columns, so Spark moves the texts once.
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("doc"),
        F.coalesce(F.pmod(F.xxhash64(text_col), F.lit(1 << 16)), F.lit(0)).cast("int").alias("twin"),
        F.col(text_col).alias("text"), F.struct(*[c for c in kept if c != text_col]).alias("row"))

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, data, offsets in utf8_slices(batch.column(2)):
                start, windows, key, digest = segments(data, offsets, window, gram)
                owner = np.searchsorted(offsets, start, side="right") - 1
                found.append(_segment_rows(batch.slice(first), owner, key, digest, start - offsets[owner], windows))
            if found:
                yield _without_near_repeats(pa.Table.from_batches(found).combine_chunks())

    in_order = lambda rows: rows.repartition("key").sortWithinPartitions(*NAMES)
    judged = in_order(texts.drop("row").mapInArrow(list_segments, SEGMENT)).mapInArrow(_judge, "doc bigint, twin int, start int, windows int, key bigint")
    judged = write_table(judged, f"{new_run_dir(docs.sparkSession, 'strings')}/segments")

    unclear = judged.filter("key is not null")
    large = unclear.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > MOST_SEGMENTS).select("key", F.lit(True).alias("large"))
    wanted = unclear.join(large, "key", "left").groupBy("doc", "twin").agg(
        F.collect_list(F.struct("start", "windows", "key", F.coalesce("large", F.lit(False)).alias("large"))).alias("places"))

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The wanted segments with their bytes; those of a large group as single windows, keyed by what they hold."""
        for batch in batches:
            for first, data, offsets in utf8_slices(batch.column(2)):
                rows = batch.slice(first, len(offsets) - 1)
                places = rows.column(3)
                owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
                start, windows, key, large = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
                at = start + offsets[owner]
                small = np.flatnonzero(~large)
                if len(small):
                    whole = _segment_rows(rows, owner[small], key[small], np.zeros(len(small), np.int64), start[small], windows[small])
                    size = windows[small] + window - 1
                    held = pa.BinaryArray.from_buffers(pa.binary(), len(small), [None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)),
                                                                                 pa.py_buffer(data[ragged(at[small], size)])])
                    yield pa.RecordBatch.from_arrays([*whole.columns, held], [*NAMES, "bytes"])
                if large.any():
                    each = ragged(at[large], windows[large])
                    owner = np.repeat(owner[large], windows[large])
                    hashes = Hashes(data)
                    single = _segment_rows(rows, owner, hashes.key(each, window), hashes.digest(each, window), each - offsets[owner], np.ones(len(each)))
                    single = _without_near_repeats(pa.Table.from_batches([single]))
                    yield pa.RecordBatch.from_arrays([*single.columns, pa.nulls(len(single), pa.binary())], [*NAMES, "bytes"])

    spans = "doc bigint, twin int, start int, windows int"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # whole segments, up to the last key so far
        latest = None  # the single window before this batch

        def repeats(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            if not len(rows):
                return
            keys, texts = rows["key"].to_numpy(), rows["bytes"].to_pylist()
            places = np.column_stack([rows[c].to_numpy() for c in ("doc", "twin", "start")])
            segment, offset = repeated_windows(keys, texts, places, window)
            first = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (offset[1:] != offset[:-1] + 1))[:len(segment)])
            doc, twin, start = places[segment[first]].T
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(twin.astype(np.int32)), pa.array((start + offset[first]).astype(np.int32)),
                                              pa.array(np.diff(np.append(first, len(segment))).astype(np.int32))], ["doc", "twin", "start", "windows"])

        for batch in batches:
            alone = pc.is_null(batch.column("bytes"))
            windows, whole = batch.filter(alone).select(NAMES), batch.filter(pc.invert(alone))
            if len(windows):
                rows = pa.Table.from_batches([*([latest] if latest is not None else []), windows]).combine_chunks()
                columns = [c.to_numpy(zero_copy_only=False) for c in rows.columns[:5]]
                changed = [np.append(True, c[1:] != c[:-1]) for c in columns]
                again = ~changed[0] & ~changed[1] & (changed[2] | changed[3] | changed[4]) | pc.is_null(rows["digest"]).to_numpy()
                again[:len(rows) - len(windows)] = False
                latest = windows.slice(len(windows) - 1)
                yield from rows.filter(pa.array(again)).select(["doc", "twin", "start", "windows"]).to_batches()
            if len(whole):
                waiting.append(whole)
            if sum(b.column("bytes").nbytes for b in waiting) > SYMBOLS_AT_ONCE:
                rows = pa.Table.from_batches(waiting).combine_chunks()
                keys = rows["key"].to_numpy()
                end = int(np.searchsorted(keys, keys[-1]))
                yield from repeats(rows.slice(0, end))
                waiting = rows.slice(end).to_batches()
        if waiting:
            yield from repeats(pa.Table.from_batches(waiting).combine_chunks())

    cut = texts.join(wanted, ["doc", "twin"]).select("doc", "twin", "text", "places", "row").mapInArrow(cut_segments, f"{SEGMENT}, bytes binary")
    removed = judged.filter("key is null").drop("key").unionByName(in_order(cut).mapInArrow(compare, spans))
    per_text = removed.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    rows = texts.join(per_text, ["doc", "twin"], "left").select("text", "places", "row")

    def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch.column(0)):
                part = batch.slice(first, len(offsets) - 1)
                places, size = part.column(1), len(data)
                owner = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, windows = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
                at = start + offsets[owner]
                gone = np.cumsum(np.bincount(at, minlength=size + 1) - np.bincount(at + windows + window - 1, minlength=size + 1))[:size] > 0
                edge = gone & np.append(True, ~gone[:-1])[:size]
                edge[offsets[:-1][offsets[:-1] < size]] = gone[offsets[:-1][offsets[:-1] < size]]
                total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
                left = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
                rest = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(left), pa.py_buffer(np.ascontiguousarray(data[~gone]))])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(np.diff(offsets)), pa.array(total(gone)), pa.array(total(edge)), rest],
                                                 ["text", "row", *added])

    schema = T.StructType([rows.schema["text"], rows.schema["row"], *(T.StructField(c, T.LongType()) for c in added[:3]), T.StructField(added[3], T.BinaryType())])
    return rows.mapInArrow(keep_rest, schema).select(*[(F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in kept], *added)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its bytes, how many went as repeats and in how many runs, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
