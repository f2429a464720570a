"""Exact search for the highest inner products, over all vectors.

Vectors are taken by descending length. A query's k-th best score so far bounds what can still
matter: once the product of lengths falls below it, all shorter vectors are done with. Before
that, the first coordinates of an SVD rotation give most of each product, and the Cauchy-Schwarz
inequality bounds the rest; only pairs that may still enter are multiplied out in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.sources.tables import read_table

SCALE = 1024.0

#: Vectors in one task's block, and queries that meet it at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048

#: Vectors that the rotation is fitted on. It affects speed only: any rotation gives the same results.
ROTATION_SAMPLE = 5_000


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, nth, v): components as floor(1024 * x); rows with null or non-finite parts are left out.

    ``nth`` tells rows apart that repeat an id.
    """
    v = F.col("v")
    finite = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite).withColumn("v", F.transform(v, lambda x: F.floor(x * SCALE)))
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("vec_id").orderBy("v")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as float64, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def best_products(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """(queries, k) scores and row numbers of the best vectors; unfilled places have score -inf.

    ``ids`` and ``query_ids`` have a row's id and its ``nth``. Ties go to the smaller id. Products
    are exact whole numbers below 2**53.
    """
    length = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids[:, 1], ids[:, 0], -length))
    ids, vectors, length = ids[order], vectors[order], length[order]
    head = max(1, rotation.shape[1] // 4)
    turned, turned_queries = vectors @ rotation, queries @ rotation
    rest, rest_queries = (np.linalg.norm(x[:, head:], axis=1) for x in (turned, turned_queries))
    query_length = np.linalg.norm(queries, axis=1)
    scores, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    at, step = 0, 256
    while at < len(ids):
        part = slice(at, at + step)
        # Rounding in the bounds must not hide a pair that ties with the k-th best.
        slack = 1e-9 * query_length * length[at] + 1e-6
        open_ones = np.flatnonzero(query_length * length[at] + slack >= scores[:, -1])
        if not len(open_ones):
            break
        bound = turned_queries[open_ones, :head] @ turned[part, :head].T + np.outer(rest_queries[open_ones], rest[part])
        may = bound + slack[open_ones, None] >= scores[open_ones, -1:]
        may &= (query_ids[open_ones, None, :] != ids[None, part, :]).any(axis=2)
        asked, columns = open_ones[may.any(axis=1)], np.flatnonzero(may.any(axis=0))
        if len(asked):
            may = may[may.any(axis=1)][:, columns]
            found = np.where(may, queries[asked] @ vectors[at + columns].T, -np.inf)
            all_scores = np.hstack([scores[asked], found])
            all_rows = np.hstack([rows[asked], np.broadcast_to(at + columns, found.shape)])
            best = np.lexsort((ids[all_rows, 0], -all_scores), axis=1)[:, :k]
            scores[asked], rows[asked] = (np.take_along_axis(x, best, axis=1) for x in (all_scores, all_rows))
        at, step = at + step, min(2 * step, 2_048)
    return scores, np.where(rows >= 0, order[rows], -1)


def search(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all other rows.

    ``is_query`` is a condition on ``vec_id``. Vectors of unequal length are compared as if
    filled up with zeros. Queries and vectors meet block by block, so a task holds one block of
    each; then the blocks' best are ranked together. Rows that repeat a query's id are queries
    and candidates of their own.
    """
    rows = whole_vectors(vectors, id_col, vector_col)
    size = rows.agg(F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("v"))).first()
    width = max(1, size[2] or 1)
    parts, query_parts = size[0] // BLOCK_VECTORS + 1, size[1] // BLOCK_QUERIES + 1
    # A bounded sample: its rotation puts what most vectors share into the first coordinates.
    sample = _matrix(pa.chunked_array([pa.array([r["v"] for r in rows.limit(ROTATION_SAMPLE).select("v").collect()], pa.list_(pa.float64()))]), width)
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]

    spread = F.xxhash64("vec_id", "nth")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("part", F.pmod(spread, F.lit(parts)).cast("int")).withColumn("query_part", every(query_parts))
    queries = rows.filter(is_query).withColumn("query_part", F.pmod(spread, F.lit(query_parts)).cast("int")).withColumn("part", every(parts))

    def meet(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = (np.column_stack([t["vec_id"].to_numpy(), t["nth"].to_numpy()]).reshape(-1, 2) for t in (candidates, queries))
        if not len(ids) or not len(query_ids):
            scores, found = np.zeros((0, k)), np.zeros((0, k), int)
        else:
            scores, found = best_products(ids, _matrix(candidates["v"], width), query_ids, _matrix(queries["v"], width), rotation, k)
        q, place = np.nonzero(scores > -np.inf)
        return pa.table({"query_id": query_ids[q, 0], "query_nth": query_ids[q, 1].astype(np.int32), "vec_id": ids[found[q, place], 0],
                         "score": scores[q, place].astype(np.int64)})

    best = candidates.groupBy("part", "query_part").cogroup(queries.groupBy("part", "query_part")).applyInArrow(
        meet, "query_id bigint, query_nth int, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id", "query_nth").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
