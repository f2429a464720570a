"""Mixing sources to target weights.

The words of each source are packed into blocks of a fixed length. The mix is a row of output
shards, whose slots are dealt to the sources by multinomial draws. The n-th slot of a source
takes the block at place n of a pseudorandom permutation of that source's blocks, so no list of
blocks is ever shuffled or held; slots and blocks meet in a join by source and block number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.text_arrays import SPACE, mixed
from starledger.sources.tables import read_table

# Weights are dealt to the sources in code-point order, over and over; the mix holds this many
# words for each word there is, and takes no text more often than MOST_TIMES.
WEIGHTS, FACTOR, MOST_TIMES = (5, 2, 1), 1.5, 2

BLOCK_WORDS = 128

#: Slots that a worker lists at a time, and in one task about.
RUN_SLOTS, TASK_SLOTS = 1 << 14, 1 << 20

#: Documents are dealt into buckets of about this many to find their places in a source.
BUCKET_ROWS = 20_000

#: Stands between two documents that share a block.
DOCUMENT_BREAK = "\n\n"

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, factor: float = FACTOR,
                   most_times: int = MOST_TIMES) -> list[float]:
    """Words to take of each source: shares of ``factor`` times all words by weight.

    A source stops at ``most_times`` its size; what it cannot give is shared among the others by
    weight, until none is above.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), factor * sum(sizes)
    while open_ones:
        share = left / sum(weight[i] for i in open_ones)
        full = {i for i in open_ones if share * weight[i] > most_times * sizes[i]}
        for i in full or open_ones:
            target[i] = float(most_times * sizes[i]) if full else share * weight[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ones -= full
    return target


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, named by ``key``, sends each index.

    A four-round Feistel network permutes the next power of four; a result beyond the size is
    sent through again until it falls inside.
    """
    half = (np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2))).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for step in range(4):
            left, right = right, left ^ (mixed(right ^ (key[todo] << np.uint64(32)), step) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo[todo] = value[todo] >= size[todo].astype(np.uint64)
    return value.astype(np.int64)


def deal_slots(slots: list[int], shard_slots: int, seed: int = 0) -> np.ndarray:
    """(shards, sources) slot counts: multinomial draws by what each source has left to give.

    A draw that exceeds what a source has left is drawn again among the others, so that the
    columns sum to ``slots``.
    """
    rng, left, shards = np.random.default_rng(seed), np.array(slots, np.int64), []
    while left.sum():
        room, counts = min(shard_slots, int(left.sum())), np.zeros_like(left)
        while need := room - int(counts.sum()):
            free = left - counts
            counts += np.minimum(rng.multinomial(need, free / free.sum()), free)
        shards.append(counts)
        left = left - counts
    return np.array(shards, np.int64).reshape(len(shards), len(slots))


@dataclass(frozen=True)
class Mix:
    places: DataFrame  # docs with _source_no, _size (words), _start (first word's place in the source), _row (unique)
    slots: DataFrame   # shard, slot, source_no, block
    sources: DataFrame  # source_no, source, source_size, target
    block_words: int


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             block_words: int = BLOCK_WORDS, shard_slots: int | None = None, weights: tuple[int, ...] = WEIGHTS,
             factor: float = FACTOR, most_times: int = MOST_TIMES, seed: int = 0) -> Mix:
    """Place every document in its source's row of words, and deal the slots of the mix.

    One row per source and shard goes through the driver. A null source is a source of its own, the
    last. By default there are as many shards as slots in each, so that a mix of any size has many
    shards and their list stays short. The sources lie in a pseudorandom order within a shard.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("_size", word_count(F.col(text_col)))
    found = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, weights, factor, most_times)
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source_no int, source string, source_size bigint, target double")

    buckets = max(1, sum(r["rows"] for r in found) // BUCKET_ROWS)
    placed = sized.join(F.broadcast(sources.select(F.col("source_no").alias("_source_no"), F.col("source").alias("_source"))),
                        F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(buckets)))
    # One row per source and bucket; a bucket starts where those before it end.
    bucket_starts = placed.groupBy("_source_no", "_bucket").agg(F.sum("_size").alias("_words")).select(
        "_source_no", "_bucket", (F.sum("_words").over(Window.partitionBy("_source_no").orderBy("_bucket")) - F.col("_words")).alias("_before"))
    order = Window.partitionBy("_source_no", "_bucket").orderBy(id_col, "_size", F.xxhash64(text_col))
    places = (
        placed.withColumns({"_start": F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"),
                            "_in_bucket": F.row_number().over(order)})
        .join(bucket_starts, ["_source_no", "_bucket"])
        .withColumns({"_start": F.col("_start") + F.col("_before"), "_row": F.struct("_bucket", "_in_bucket")})
        .drop("_before", "_bucket", "_in_bucket"))

    blocks = [-(-size // block_words) for size in sizes]
    taken = [round(t * b / s) if s else 0 for t, b, s in zip(targets, blocks, sizes, strict=True)]
    counts = deal_slots(taken, shard_slots or max(1, math.isqrt(sum(taken))), seed)
    room = counts.sum(axis=1)
    before = np.cumsum(counts, axis=0) - counts
    within = np.cumsum(counts, axis=1) - counts
    runs = [(shard, int(room[shard]), i, int(within[shard, i]), int(before[shard, i]), int(counts[shard, i]), blocks[i])
            for shard, i in np.argwhere(counts).tolist()]
    plan = spark.createDataFrame(runs, "shard int, room bigint, source_no int, slot bigint, nth bigint, count bigint, blocks bigint")
    plan = plan.withColumn("_at", F.explode(F.expr(f"sequence(0L, count - 1, {RUN_SLOTS}L)"))).select(
        "shard", "room", "source_no", (F.col("slot") + F.col("_at")).alias("slot"), (F.col("nth") + F.col("_at")).alias("nth"),
        F.least(F.lit(RUN_SLOTS), F.col("count") - F.col("_at")).alias("count"), "blocks")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                nth = run["nth"] + np.arange(run["count"])
                size = np.full(len(nth), run["blocks"])
                room, order = np.full(len(nth), run["room"]), np.full(len(nth), run["shard"] + seed * 7_919, np.uint64)
                slot = permuted(run["slot"] + np.arange(len(nth)), room, order)
                key = (run["source_no"] * 1_000_003 + nth // size + seed * 7_919).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(nth), run["shard"], np.int32)), pa.array(slot),
                     pa.array(np.full(len(nth), run["source_no"], np.int32)), pa.array(permuted(nth % size, size, key))],
                    ["shard", "slot", "source_no", "block"])

    # A given number of tasks, since Spark would merge so few rows into one.
    slots = plan.repartition(1 + sum(taken) // TASK_SLOTS, "shard", "source_no", "slot").mapInArrow(take, "shard int, slot bigint, source_no int, block bigint")
    return Mix(places, slots, sources, block_words)


def taken_words(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per row of ``docs``: id, ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of it.

    ``options`` are those of ``plan_mix``. A document without words has size and taken 0.
    """
    mix = plan_mix(docs, id_col, **options)
    length = F.lit(mix.block_words)
    last = F.floor((F.col("_start") + F.greatest("_size", F.lit(1)) - 1) / length)
    pieces = mix.places.select(id_col, "_source_no", "_row", "_size", "_start",
                               F.explode(F.sequence(F.floor(F.col("_start") / length), last)).alias("_block"))
    words = F.least(F.col("_start") + F.col("_size"), (F.col("_block") + 1) * length) - F.greatest("_start", F.col("_block") * length)
    times = mix.slots.groupBy(F.col("source_no").alias("_source_no"), F.col("block").alias("_block")).agg(F.count(F.lit(1)).alias("_times"))
    # Spark takes the dealt slots for a small table and would broadcast them; they grow with the mix.
    taken = pieces.withColumn("_words", words).join(times.hint("merge"), ["_source_no", "_block"], "left").groupBy(
        id_col, "_source_no", "_row", "_size").agg(F.sum(F.col("_words") * F.coalesce("_times", F.lit(0))).alias("taken"))
    return taken.join(F.broadcast(mix.sources), F.col("_source_no") == F.col("source_no")).select(
        id_col, F.col("_size").alias("size"), "source_size", "target", F.col("taken").cast("bigint").alias("taken"))


def mixed_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: one row per slot with ``shard``, ``slot`` and the columns of ``docs``.

    Texts are cut where a word starts, and keep their white space: the blocks of a document put
    together are its text. Documents that share a block have a blank line between them. The other
    columns are those of the document that the block begins with. Columns of ``docs`` named
    ``shard`` or ``slot`` are dropped.
    """
    mix = plan_mix(docs, id_col, text_col, **options)
    length = mix.block_words
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    others = [c for c in columns if c != text_col]
    rows = mix.places.filter("_size > 0").select("_source_no", "_start", F.col(text_col).alias("_text"), F.struct(*others).alias("_doc"))
    schema = T.StructType([rows.schema["_source_no"], T.StructField("_block", T.LongType()), T.StructField("_start", T.LongType()),
                           T.StructField("_text", T.StringType()), rows.schema["_doc"]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, text = batch.column(1)[i].as_py(), batch.column(2)[i].as_py().encode()
                in_word = ~SPACE[np.frombuffer(text, np.uint8)]
                in_word[1:] &= ~in_word[:-1]
                words = np.flatnonzero(in_word)
                edges = np.arange(start // length, (start + len(words) - 1) // length + 2) * length
                edges = np.clip(edges, start, start + len(words))
                cuts = np.append(words, len(text))[edges - start]
                cuts[0] = 0  # White space before the first word.
                texts = [text[a:b].decode() for a, b in itertools.pairwise(cuts.tolist())]
                same = pa.array(np.zeros(len(texts), np.int64))
                part = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(same), pa.array(edges[:-1] // length), pa.array(edges[:-1]), pa.array(texts, pa.string()), part.column(3).take(same)],
                    schema.fieldNames())

    blocks = rows.mapInArrow(cut, schema).groupBy("_source_no", "_block").agg(
        F.sort_array(F.collect_list(F.struct("_start", "_text", "_doc"))).alias("_parts"))
    chosen = mix.slots.select("shard", "slot", F.col("source_no").alias("_source_no"), F.col("block").alias("_block")).hint("merge").join(blocks, ["_source_no", "_block"])
    first = F.col("_parts")[0]["_doc"]
    return chosen.select("shard", "slot", *[
        (F.array_join(F.col("_parts")["_text"], DOCUMENT_BREAK) if c == text_col else first[c]).alias(c) for c in columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words that the mix takes."""
    return taken_words(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
