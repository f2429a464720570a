"""Table scans and full-replacement writes over Parquet folders.

Tables live as Parquet under a folder per table. A job never overwrites a table it reads in
the same plan: it writes the new state to its own location and reads it back, which also
cuts the lineage so that a lost executor recomputes from the written files only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import RECOMMENDED_CONF, session_conf


class TableMissing(LookupError):
    """Raised when a table that a job needs has not been written yet."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: a ``name.parquet`` file or folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _is_missing(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Scan table ``name`` of ``folder``. Filters and projections push into the Parquet scan."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(table_path(folder, name))
    except AnalysisException as err:
        if _is_missing(err):
            raise TableMissing(table_path(folder, name)) from err
        raise


def read_table_or_none(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame | None:
    """Like ``read_table``, but a table that does not exist yet gives ``None``.

    Only absence is forgiven; any other read failure propagates.
    """
    try:
        return read_table(spark, folder, name, schema)
    except TableMissing:
        return None


def with_comments(df: DataFrame, comments: dict[str, str] | None) -> DataFrame:
    """Attach column descriptions as field metadata, which Parquet keeps in its schema."""
    if not comments:
        return df
    cols = []
    for field in df.schema.fields:
        text = comments.get(field.name)
        cols.append(F.col(field.name).alias(field.name, metadata={"comment": text}) if text else F.col(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, comments: dict[str, str] | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full with ``df`` and return a scan of what was written."""
    spark = df.sparkSession
    writer = with_comments(df, comments).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_conf(spark, {"spark.sql.parquet.outputTimestampType":
                              RECOMMENDED_CONF["spark.sql.parquet.outputTimestampType"]}):
        writer.parquet(path)
    return spark.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` (created when absent)."""
    spark = df.sparkSession
    with session_conf(spark, {"spark.sql.parquet.outputTimestampType":
                              RECOMMENDED_CONF["spark.sql.parquet.outputTimestampType"]}):
        df.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to completion (its commit marker is present)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of the table at ``path`` that ``df`` holds rows for.

    Other partitions stay as they are. ``df`` must not read the partitions it replaces; stage
    it first (``write_table``) when it is derived from the same table.
    """
    spark = df.sparkSession
    with session_conf(spark, {"spark.sql.parquet.outputTimestampType":
                              RECOMMENDED_CONF["spark.sql.parquet.outputTimestampType"]}):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
