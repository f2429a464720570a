"""Clusters vectors around centroids, skipping the distances that earlier ones rule out.

Each vector remembers its distance to every centroid and the round in which it was measured. Since then
the centroid has moved by some total displacement, however long its path was; by the triangle
inequality the distance has changed by no more than the length of that displacement. Centroids of all
rounds are kept for this. Only where these bounds leave more than one candidate are distances
measured again, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import new_run_dir
from starledger.sources.tables import read_table, write_table

CLUSTERS, ROUNDS, COMPONENTS, SCALE = 16, 3, 64, 64

#: Scaled components stay below this, so that distances are exact whole numbers.
LARGEST = 1 << 22

STATE = "v array<int>, cluster int, distance bigint, measured array<float>, measured_in array<tinyint>"


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``v``, each component x as floor(scale * x).

    Rows whose vector is null, has another length or has components that are null, not finite or beyond
    ``LARGEST`` are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    good = (F.size(v) == components) & F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * scale < LARGEST - 1), F.lit(False)))
    return vectors.filter(good).withColumn("v", F.transform(v, lambda x: F.floor(x * scale).cast("int")))


def first_centroids(vectors: DataFrame, k: int = CLUSTERS, seed: int = 1, id_col: str = "vec_id") -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 digests, in that order."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")), 256)
    rows = vectors.filter(F.col(id_col).isNotNull()).select(digest.alias("digest"), "v").orderBy("digest", "v").limit(k).collect()
    return np.array([r.v for r in rows], np.int64)


def _distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances; whole numbers below 2**53."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def assign(vectors: np.ndarray, cluster: np.ndarray, measured: np.ndarray, measured_in: np.ndarray,
           history: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(nearest centroid, squared distance, distances measured) for each vector; ties go to the smaller number.

    ``history`` holds the centroids of each round up to now. ``measured`` and ``measured_in`` are the distances to all
    centroids as last measured, and when; both are brought up to date in place. A round of -1 means never.
    """
    now, k = len(history) - 1, history.shape[1]
    own, best, evaluations = cluster.copy(), np.full(len(vectors), np.inf), 0
    moved = np.linalg.norm(history - history[now], axis=2)  # by round and centroid, from then to now
    since = np.where(measured_in < 0, np.inf, moved[measured_in, np.arange(k)])
    # Distances are stored as 32-bit floats; the slack covers their rounding.
    least = measured * (1 - 1e-6) - since - 1e-6
    for j in range(k):  # the distance to a vector's own centroid is part of the result
        at = np.flatnonzero(own == j)
        best[at] = _distances(vectors[at], history[now, j])
        measured[at, j], measured_in[at, j] = np.sqrt(best[at]), now
        evaluations += len(at)
    limit = np.sqrt(best) * (1 + 1e-6)
    for j in range(k):
        at = np.flatnonzero((own != j) & (least[:, j] <= limit))
        found = _distances(vectors[at], history[now, j])
        measured[at, j], measured_in[at, j] = np.sqrt(found), now
        evaluations += len(at)
        nearer = (found < best[at]) | ((found == best[at]) & (j < cluster[at]))
        cluster[at[nearer]], best[at[nearer]] = j, found[nearer]
    return cluster, best, evaluations


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column without nulls as an array, with a row per vector."""
    column = batch.column(name)
    flat = column.flatten() if pa.types.is_list(column.type) else column
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` after one more assignment; a table without the remembered distances starts afresh."""
    k, kept = history.shape[1], [c for c in state.columns if c not in ("v", "cluster", "distance", "measured", "measured_in")]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, n = _column(batch, "v").astype(float), len(batch)
            if "cluster" in batch.schema.names:
                cluster, measured = _column(batch, "cluster")[:, 0].copy(), _column(batch, "measured").astype(float)
                measured_in = _column(batch, "measured_in").astype(int)
            else:
                cluster, measured, measured_in = np.zeros(n, np.int32), np.zeros((n, k)), np.full((n, k), -1)
            cluster, distance, _ = assign(vectors, cluster, measured, measured_in, history)
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * k)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.ravel())) for x in (measured.astype(np.float32), measured_in.astype(np.int8))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), batch.column("v"), pa.array(cluster.astype(np.int32)), pa.array(distance.astype(np.int64)), *lists],
                [*kept, "v", "cluster", "distance", "measured", "measured_in"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in state.select(*kept).schema), STATE])
    return state.mapInArrow(update, fields)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays.

    Spark sums by cluster and component; k times the number of components values reach the driver.
    """
    sums = state.select("cluster", F.posexplode("v").alias("component", "x")).groupBy("cluster", "component").agg(
        F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
    moved = centroids.copy()
    for r in sums.collect():
        moved[r.cluster, r.component] = r.total // r.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1, id_col: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (with ``v``) with ``cluster`` and squared ``distance``, and the final centroids.

    The first centroids are vectors picked by a hash of their ids. Every round assigns each vector
    to its nearest centroid and moves the centroids to the mean; then the vectors are assigned once more.
    A row per input row is returned, repeated rows included. With fewer than ``k`` vectors there are as many
    clusters as vectors. A table without vectors gives no rows and no centroids.

    Each round reads what the one before wrote to the shared work area, so a lost executor costs part of a round.
    """
    centroids = first_centroids(vectors, k, seed, id_col)
    if not len(centroids):
        return vectors.limit(0).selectExpr("*", "int(null) as cluster", "bigint(null) as distance"), centroids
    folder, history, state = new_run_dir(vectors.sparkSession, "centroids"), centroids[None], vectors
    for n in range(rounds):
        state = write_table(_assigned(state, history), f"{folder}/round_{n}")
        history = np.concatenate([history, _means(state, history[-1])[None]])
    state = write_table(_assigned(state, history), f"{folder}/last")
    return state.drop("measured", "measured_in"), history[-1]


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the sums of the distances and a digest of the centroid."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).select("vec_id", "v")
    assigned, centroids = cluster_vectors(vectors)
    digests = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per cluster: small enough to broadcast whatever the number of vectors.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(named), "cluster")
    return assigned.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", assigned.agg(F.sum("distance")).scalar().alias("inertia"), "centroid_sha256")
