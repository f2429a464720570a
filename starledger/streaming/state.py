"""Versioned tables for ``foreachBatch`` sinks.

Micro-batch ``n`` reads the newest version committed before ``n`` and writes version ``n``
in full. A batch replayed after a failure therefore recomputes the same version from the
same input: at-least-once delivery gives exactly-once tables. Versions are plain Parquet
folders in a shared location, listed through the Hadoop file system of the session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.tables import write_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class VersionedTable:
    """A table whose states live in ``root/v<batch>``; a version counts once it is committed."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def committed_versions(self) -> list[int]:
        fs, jpath = _fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                success = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(success):
                    out.append(int(name[1:]))
        return sorted(out)

    def read_before(self, version: int) -> DataFrame | None:
        """The newest committed state older than ``version``, else the initial state."""
        older = [v for v in self.committed_versions() if v < version]
        if older:
            return self.spark.read.parquet(self._path(older[-1]))
        return self.initial

    def read_latest(self) -> DataFrame | None:
        versions = self.committed_versions()
        return self.spark.read.parquet(self._path(versions[-1])) if versions else self.initial

    def write(self, version: int, df: DataFrame) -> DataFrame:
        return write_table(df, self._path(version))


class KeyedTable:
    """A table split by a hash of its key, of which a version holds only the parts that its batch touches.

    A part's newest committed version counts; a part without one still has its rows of ``initial``. A batch
    that is replayed after a failure finds the parts as they were before it.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, keys: Sequence[str], parts: int = 64):
        self.initial = initial
        self._versions = VersionedTable(spark, root)
        self._part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
        self._parts = range(parts)

    def _newest(self, before: int | None) -> dict[int, str]:
        """Path of each part's newest version."""
        newest = {}
        for version in self._versions.committed_versions():
            if before is None or version < before:
                fs, path = _fs(self._versions.spark, self._versions._path(version))
                names = [status.getPath().getName() for status in fs.listStatus(path)]
                newest.update({int(n.removeprefix("part=")): f"{self._versions._path(version)}/{n}" for n in names if n.startswith("part=")})
        return newest

    def read(self, before: int | None = None, parts: Sequence[int] | None = None) -> DataFrame:
        """The rows of ``parts`` (all by default) as left by the batches before ``before``."""
        wanted, newest = self._parts if parts is None else parts, self._newest(before)
        rows = self.initial.filter(self._part.isin([p for p in wanted if p not in newest]))
        if paths := [newest[p] for p in wanted if p in newest]:
            rows = rows.unionByName(self._versions.spark.read.schema(self.initial.schema).parquet(*paths))
        return rows

    def update(self, version: int, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write version ``version``: ``merge(stored rows, batch)`` for the parts that ``batch`` has keys in."""
        touched = [r[0] for r in batch.select(self._part).distinct().collect()]
        if touched:
            merged = merge(self.read(version, touched), batch).withColumn("part", self._part)
            write_table(merged.repartition("part"), self._versions._path(version), partition_by=["part"])
