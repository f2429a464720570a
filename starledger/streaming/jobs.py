"""Streaming ingest, rollup maintenance, record deduplication and hourly counts.

Every job reads its source with a declared schema, runs ``foreachBatch`` with a checkpoint
in the shared folder, and keeps its tables as ``VersionedTable``s. A batch re-merges only
the keys it touches: the stored rows of those keys are found with a semi-join on the
batch's keys (broadcast by adaptive execution when the batch is small), merged with the
batch, and put back beside the untouched rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions import iso_instant
from starledger.operators import layers
from starledger.operators.incremental import RAW_COLUMNS, RAW_KEY, record_order
from starledger.operators.keyed import latest_per_key
from starledger.operators.pages import RESPONSE_SCHEMA, distinct_responses, flatten_pages
from starledger.streaming.state import KeyedTable, VersionedTable

RECORD_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("login", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("starred_at", T.StringType()),
])

STAR_KEY = ("login", "repo_name", "starred_at")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def merge_touched(state: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """New state: for keys in ``batch``, the best row of stored and batch rows by ``order``.

    Rows of untouched keys pass through unchanged; only touched keys are shuffled.
    """
    cols = state.columns
    touched = batch.select(*keys).distinct()
    affected = state.join(touched, list(keys), "left_semi")
    untouched = state.join(touched, list(keys), "left_anti")
    merged = latest_per_key(affected.unionByName(batch.select(*cols)), keys, order)
    return untouched.select(*cols).unionByName(merged.select(*cols))


def run_stream(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        stream.writeStream.queryName(name).foreachBatch(handler)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Stream ingest -------------------------------------------------------------------------

def _with_page_rank(raw: DataFrame) -> DataFrame:
    """Raw rows carry the rank of the record that wrote them; stored rows have none."""
    return raw.select(*RAW_COLUMNS).withColumn("_rank", F.lit(None).cast(
        "struct<fetched_at:timestamp,neg_page:int,neg_pos:int>"))


def stream_ingest(spark: SparkSession, landing: str, initial_raw: DataFrame, state_root: str,
                  checkpoint: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert star records from newly landed responses into the raw table, batch by batch.

    Every data response is used whatever its page (a walk cannot be cut across batches);
    per key the record of the latest response, then the smallest page and position, wins,
    with ``loaded_at`` its response time. Restarts resume from the checkpoint.
    """
    table = KeyedTable(spark, f"{state_root}/raw_stars", _with_page_rank(initial_raw), RAW_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        data = distinct_responses(batch).filter(F.col("response_class") == "data")
        records = flatten_pages(data).filter(F.col("login").isNotNull())
        rank = F.struct(F.col("fetched_at").alias("fetched_at"), (-F.col("page")).alias("neg_page"),
                        (-F.col("pos")).alias("neg_pos"))
        incoming = records.select(
            "login", "user_id", "user_type", "repo_name", "starred_at",
            F.col("fetched_at").alias("loaded_at"), rank.alias("_rank"))
        table.update(batch_id, incoming, lambda state, new: merge_touched(state, new, RAW_KEY, [F.col("_rank")]))

    run_stream(read_stream(spark, landing, RESPONSE_SCHEMA, file_glob, max_files_per_trigger),
               handle, checkpoint, "stream_ingest")
    return table.read().select(*RAW_COLUMNS)


# Stream rollup -------------------------------------------------------------------------

_RECORD_RANK = "struct<load_id:bigint,ts:timestamp,user_id:bigint,typed:boolean>"


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def stream_user_rollup(spark: SparkSession, records_path: str, initial_raw: DataFrame, state_root: str,
                       checkpoint: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep raw, enriched and rollup current as record batches stream in.

    Each batch is upserted into raw under the keyed-upsert rules (across batches the same
    winner as one big batch). Enriched rows of the touched keys are rebuilt, and rollup
    rows are recomputed only for the (username, user_id) groups those keys belonged to
    before or after, so a repeated star can move a first star forward.
    """
    raw_t = VersionedTable(spark, f"{state_root}/raw_stars", initial_raw.select(*RAW_COLUMNS).withColumn(
        "_rank", F.lit(None).cast(_RECORD_RANK)))
    initial_enriched = layers.enrich_raw(initial_raw)
    enr_t = VersionedTable(spark, f"{state_root}/enriched", initial_enriched)
    roll_t = VersionedTable(spark, f"{state_root}/rollup", layers.user_rollup(initial_enriched))
    group = ["username", "user_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        order = record_order()
        rank = F.struct(*[o.alias(n) for o, n in zip(order, ("load_id", "ts", "user_id", "typed"))])
        incoming = batch.select(
            "login", "user_id", "user_type", "repo_name", iso_instant("starred_at").alias("starred_at"),
            F.col("extracted_at").alias("loaded_at"), rank.alias("_rank"))
        raw_prev = raw_t.read_before(batch_id)
        raw_new = raw_t.write(batch_id, merge_touched(raw_prev, incoming, RAW_KEY, [F.col("_rank")]))
        keys = incoming.select(*RAW_KEY).distinct()
        touched_raw = raw_new.join(keys, list(RAW_KEY), "left_semi")
        enr_prev = enr_t.read_before(batch_id)
        old_rows = enr_prev.join(keys.withColumnRenamed("login", "username"), ["username", "repo_name"], "left_semi")
        new_rows = layers.enrich_raw(touched_raw.select(*RAW_COLUMNS))
        enr_new = enr_t.write(batch_id, enr_prev.join(
            keys.withColumnRenamed("login", "username"), ["username", "repo_name"], "left_anti"
        ).select(*layers.ENRICHED_COLUMNS).unionByName(new_rows))
        groups = old_rows.select(*group).unionByName(new_rows.select(*group)).distinct()
        roll_prev = roll_t.read_before(batch_id)
        kept = roll_prev.join(groups, _null_safe_keys(roll_prev, groups, group), "left_anti")
        affected = enr_new.join(groups, _null_safe_keys(enr_new, groups, group), "left_semi")
        roll_t.write(batch_id, kept.select(*layers.ROLLUP_COLUMNS).unionByName(
            layers.user_rollup(affected).select(*layers.ROLLUP_COLUMNS)))

    run_stream(read_stream(spark, records_path, RECORD_SCHEMA, file_glob, max_files_per_trigger),
               handle, checkpoint, "stream_user_rollup")
    return roll_t.read_latest().select(*layers.ROLLUP_COLUMNS)


# Stream dedupe and hourly counts -------------------------------------------------------

def _distinct_star_rows(batch: DataFrame) -> DataFrame:
    """Batch records as distinct-star candidates ranked by first arrival."""
    parsed = batch.withColumn("ts", iso_instant("starred_at")).filter(F.col("ts").isNotNull())
    rank = F.struct((-F.col("load_id")).alias("neg_load"), F.col("user_id").alias("user_id"),
                    F.col("user_type").isNotNull().alias("typed"))
    return parsed.select(
        "login", "repo_name", F.col("ts").alias("starred_at"), "user_id", "user_type",
        F.col("load_id").alias("first_load_id"), rank.alias("_rank"))


_STAR_COLUMNS = ["login", "repo_name", "starred_at", "user_id", "user_type", "first_load_id"]


def _empty_stars(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "login string, repo_name string, starred_at timestamp, user_id bigint, "
                                     "user_type string, first_load_id bigint, "
                                     "_rank struct<neg_load:bigint,user_id:bigint,typed:boolean>")


def stream_dedupe_records(spark: SparkSession, records_path: str, state_root: str, checkpoint: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct stars of the record stream, each with the id and type of its first arrival.

    Two records are one star when login, repository and star instant agree (``Z`` and
    ``+00:00`` forms match); first arrival is the smallest load, then greatest id, then a
    known type. Unparsable times are dropped.
    """
    stars = KeyedTable(spark, f"{state_root}/stars", _empty_stars(spark), STAR_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stars.update(batch_id, _distinct_star_rows(batch), lambda state, new: merge_touched(state, new, STAR_KEY, [F.col("_rank")]))

    run_stream(read_stream(spark, records_path, RECORD_SCHEMA, file_glob, max_files_per_trigger),
               handle, checkpoint, "stream_dedupe_records")
    return stars.read().select(*_STAR_COLUMNS)


def stream_record_history(spark: SparkSession, records_path: str, history_path: str, checkpoint: str,
                          delay: str = "3 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append extracted records to a raw history as they arrive, each star of a login once within ``delay``.

    A daily load brings the previous day's records again; these copies are dropped by Spark's own state, which forgets a
    star once ``delay`` has passed since its extraction. A copy that comes later is appended again, and a record that
    was extracted more than ``delay`` before the newest one seen by earlier batches is dropped as too late. ``dedupe_history`` keeps one row per
    account and repository downstream, so repeats that stay are harmless.
    """
    records = read_stream(spark, records_path, RECORD_SCHEMA, None, max_files_per_trigger).select(
        "login", "user_id", "user_type", "repo_name", iso_instant("starred_at").alias("starred_at"), F.col("extracted_at").alias("loaded_at"))
    once = records.withWatermark("loaded_at", delay).dropDuplicatesWithinWatermark(list(STAR_KEY))
    query = once.writeStream.queryName("stream_record_history").format("parquet").option("path", history_path).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(once.schema).parquet(history_path)


def hour_bucket(ts) -> Column:
    """Start of the UTC hour holding an instant, as an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def stream_repo_hourly_stars(spark: SparkSession, records_path: str, state_root: str, checkpoint: str,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly distinct stars and stargazers per repository, by star time, over the whole stream.

    Distinct stars are kept as in ``stream_dedupe_records``; a batch recounts only the
    (repository, hour) groups its stars fall in, so late rows land in their own hour.
    """
    stars = VersionedTable(spark, f"{state_root}/stars", _empty_stars(spark))
    hourly = VersionedTable(spark, f"{state_root}/hourly", spark.createDataFrame(
        [], "repo_name string, hour timestamp, stars bigint, stargazers bigint"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = _distinct_star_rows(batch)
        stars_new = stars.write(batch_id, merge_touched(stars.read_before(batch_id), incoming, STAR_KEY,
                                                        [F.col("_rank")]))
        groups = incoming.select("repo_name", hour_bucket(F.col("starred_at")).alias("hour")).distinct()
        recount = (
            stars_new.withColumn("hour", hour_bucket(F.col("starred_at")))
            .join(groups, ["repo_name", "hour"], "left_semi")
            .groupBy("repo_name", "hour")
            .agg(F.count(F.lit(1)).alias("stars"), F.count_distinct("user_id").alias("stargazers"))
        )
        prev = hourly.read_before(batch_id)
        hourly.write(batch_id, prev.join(groups, ["repo_name", "hour"], "left_anti").select(
            "repo_name", "hour", "stars", "stargazers").unionByName(recount))

    run_stream(read_stream(spark, records_path, RECORD_SCHEMA, file_glob, max_files_per_trigger),
               handle, checkpoint, "stream_repo_hourly_stars")
    return hourly.read_latest()
