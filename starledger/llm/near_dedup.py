"""Near-duplicate documents by their word shingles: similarity sketches, banding, exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.text_arrays import LOWER_CODES, mixed, utf8_slices, word_hashes
from starledger.operators.components import connected_components
from starledger.session import new_run_dir
from starledger.sources.tables import read_table, write_table

# Bands times rows are the coordinates of a sketch. At a similarity of 0.8, two documents share
# no band with a chance of (1 - 0.8**5)**30, about one in 150,000.
BANDS, BAND_ROWS = 30, 5

_U64 = np.uint64
_FULL = _U64(2**64 - 1)
_ODD = mixed(np.arange(64, dtype=_U64), 3) | _U64(1)

#: Part of a sketch's coordinates that must agree for a pair to be compared in full. At a true
#: similarity of 0.8 fewer agree with a chance of about one in 300,000.
LEAST_AGREEMENT = 0.65

#: Documents of a band that one task compares at a time.
BLOCK_ROWS = 512

# A band's hub is its smallest id after an exclusive-or with one of these, so that a group of
# copies that shares many bands gets a few hubs and not one only.
_HUB_MASKS = (0, 0x2AAAAAAAAAAAAAAA, 0x3333333333333333, 0x5A5A5A5A5A5A5A5A)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text of a slice, and the text that each is in.

    A shingle is ``width`` consecutive words; a text with fewer has its whole word sequence as one.
    """
    words, owner = word_hashes(data, offsets, LOWER_CODES)
    rows, n = len(offsets) - 1, len(words)
    counts = np.bincount(owner, minlength=rows)
    last = np.cumsum(counts)
    full = np.arange(n) + width <= last[owner]
    value = np.zeros(max(0, n - width + 1), _U64)
    for k in range(width):
        value += words[k:k + len(value)] * _ODD[k]
    value, of = value[full[:len(value)]], owner[full]
    # A text with fewer words than a shingle: its words in order, and how many they are.
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = counts[short].astype(_U64)
    for k in range(width - 1):
        more = counts[short] > k
        whole[more] += words[(last - counts)[short[more]] + k] * _ODD[k]
    value, of = mixed(np.concatenate([value, whole])), np.concatenate([of, short])
    bits = _U64(max(1, int(rows).bit_length()))
    _, first = np.unique((of.astype(_U64) << (_U64(64) - bits)) | (value >> bits), return_index=True)
    return value[first], of[first]


def similarity_sketches(shingles: np.ndarray, owner: np.ndarray, rows: int, size: int) -> np.ndarray:
    """(rows, size) sketches whose coordinates agree between two sets as often as the sets overlap.

    Every round throws all elements of a set into the coordinates and fills those that are still
    empty with the smallest hash that fell in. The first ``size`` rounds choose the coordinate by
    a hash; later round number ``size + i`` puts every element into coordinate i, so none stays
    empty. Most sets are filled after a few rounds. An empty set keeps all coordinates at their maximum.
    """
    sketch = np.full(rows * size, _FULL)
    todo = np.ones(len(shingles), bool)
    for turn in range(2 * size):
        if not todo.all():
            shingles, owner = shingles[todo], owner[todo]
        if not len(shingles):
            break
        value = mixed(shingles, turn)
        place = (value >> _U64(40)).astype(np.int64) % size if turn < size else np.full(len(value), turn - size)
        slot = owner * size + place
        free = sketch[slot] == _FULL
        np.minimum.at(sketch, slot[free], mixed(value[free], 1_000))
        open_rows = (sketch.reshape(rows, size) == _FULL).any(axis=1)
        todo = open_rows[owner]
    return sketch.reshape(rows, size)


def _sums(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    out = np.zeros(rows, _U64)
    np.add.at(out, owner, values)
    return out


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, sketch) per row.

    ``set_a`` and ``set_b`` are a 128-bit hash of the whole set. ``bands`` hashes the coordinates
    band by band, and ``sketch`` keeps one byte of each.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = BANDS * BAND_ROWS
        for batch in batches:
            for first, data, offsets in utf8_slices(batch.column(1)):
                rows = len(offsets) - 1
                shingles, owner = shingle_sets(data, offsets, width)
                values = similarity_sketches(shingles, owner, rows, size)
                bands = np.broadcast_to(np.arange(BANDS, dtype=_U64), (rows, BANDS)).copy()
                for k in range(BAND_ROWS):
                    bands = mixed(bands * _U64(3) + values.reshape(rows, BANDS, BAND_ROWS)[:, :, k], k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows), pa.array(np.bincount(owner, minlength=rows)),
                    *(pa.array(_sums(mixed(shingles, seed), owner, rows).view(np.int64)) for seed in (21, 22)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), rows, [None, pa.py_buffer((values & _U64(255)).astype(np.uint8).tobytes())]).cast(pa.binary()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary")


def _shingle_table(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): each document's whole set, as 64-bit hashes."""
    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch.column(1)):
                shingles, owner = shingle_sets(data, offsets, width)
                ends = np.searchsorted(owner, np.arange(len(offsets) - 1), side="right")
                sets = [part.tobytes() for part in np.split(shingles, ends[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(list_sets, "doc_id bigint, shingles binary")


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two whole shingle sets overlap by ``percent`` of their union or more."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_linked(np.frombuffer(x.as_buffer(), _U64), np.frombuffer(y.as_buffer(), _U64), percent)
                    for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    one, other = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def _with_alike_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose sketches agree enough to be worth a full comparison."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in batch.columns[2:])
            yield pa.RecordBatch.from_arrays([c.filter(pa.array((x == y).mean(axis=1) >= LEAST_AGREEMENT)) for c in batch.columns[:2]], ["a", "b"])

    one, other = (sketches.select(F.col("rep").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a bigint, b bigint")


def _missing_links(members: DataFrame, components: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a band but lie in different components so far.

    A band is compared block by block: each of its documents is sent to the tasks of the block
    pairs it belongs to. Pairs with like sketches are compared in full there, the likest first,
    until their components are joined; so only links leave the task, and never the pairs. A pair
    that shares several bands is compared in the first of them.
    """
    labelled = members.join(components.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    mixed_bands = labelled.groupBy("key", "band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.count(F.lit(1)).alias("_size"))
    mixed_bands = mixed_bands.filter("_low < _high").select("key", "band", F.floor((F.col("_size") - 1) / BLOCK_ROWS + 1).cast("int").alias("_blocks"))
    rows = labelled.join(mixed_bands, ["key", "band"]).join(sketches.select("rep", "bands", "sketch"), "rep").join(
        sets.select(F.col("doc_id").alias("rep"), "shingles"), "rep")
    block = F.pmod(F.xxhash64("rep"), F.col("_blocks")).cast("int")
    rows = rows.withColumn("block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    rows = rows.select("key", "band", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "block", "rep", "component", "bands", "sketch", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        rep, component, block = (table[c].to_numpy().copy() for c in ("rep", "component", "block"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(rep), -1)
        bands = pc.list_flatten(table["bands"]).to_numpy().reshape(len(rep), BANDS)
        band, low, high = (table[c][0].as_py() for c in ("band", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        shingles = [np.frombuffer(x.as_buffer(), _U64) for x in table["shingles"]]
        links = []
        for i in left:
            j = right[(component[right] != component[i]) & ((rep[right] > rep[i]) | (low != high))]
            agreement = (sketch[j] == sketch[i]).mean(axis=1)
            agreement[(bands[j, :band] == bands[i, :band]).any(axis=1)] = 0
            for k in j[np.argsort(-agreement, kind="stable")][:np.count_nonzero(agreement >= LEAST_AGREEMENT)]:
                if component[k] != component[i] and _linked(shingles[i], shingles[k], percent):
                    links.append((rep[i], rep[k]))
                    component[component == component[k]] = component[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return rows.groupBy("key", "band", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs``: groups linked by near-duplicate texts.

    A text's set holds its distinct ``width``-word shingles, with A-Z in lower case; a shorter text
    is one shingle. Texts are linked if their sets overlap by ``percent`` of their union or more. A
    group is named by its smallest id, and the row with that id is kept. Texts without words are
    linked with nothing, and so are rows without an id, which are kept and have no group.

    Documents with equal sets count once. Those that share a band of their sketches are first
    compared with a few hubs of the band, which settles most groups with few comparisons. Pairs
    of a band that are then still apart are compared too, so no group is cut short.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")
    sketches = write_table(sketch_documents(docs, id_col, text_col, width), f"{run}/sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy(*same_set).agg(F.min("doc_id").alias("rep"))
    reps = usable.join(classes.select("rep"), F.col("doc_id") == F.col("rep"), "left_semi").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("rep"), "bands", "sketch")

    banded = reps.select("rep", F.posexplode("bands").alias("band", "key"))
    mask = F.element_at(F.array(*[F.lit(m) for m in _HUB_MASKS]), F.col("band") % len(_HUB_MASKS) + 1)
    hubs = banded.groupBy("key", "band").agg(F.min(F.col("rep").bitwiseXOR(mask)).alias("_hub"), F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    members = write_table(banded.join(hubs, ["key", "band"]).select("key", "band", "rep", F.col("_hub").bitwiseXOR(mask).alias("hub")), f"{run}/members")
    ids = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sets = write_table(_shingle_table(texts.join(ids, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]), f"{run}/sets")

    to_hubs = members.filter("rep <> hub").select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct()
    links = write_table(_confirmed(_with_alike_sketches(to_hubs, reps), sets, percent), f"{run}/hub-links")
    components = connected_components(links)
    more = write_table(_missing_links(members, components, reps, sets, percent), f"{run}/more-links")
    components = connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    named = classes.join(components.withColumnRenamed("id", "rep"), "rep", "left").select(*same_set, F.coalesce("component", "rep").alias("_component"))
    named = named.select(*[F.col(c).alias(f"_{c}") for c in same_set], "_component")
    matches = [F.col(c) == F.col(f"_{c}") for c in same_set]
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("_component")), F.col("doc_id"))
    return sketches.join(named, matches, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near-duplicates of documents that stay."""
    gone = near_duplicate_groups(docs, id_col, text_col, width, percent).filter("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its shingles, the group of near-duplicates it is in, and whether it stays."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=4)
