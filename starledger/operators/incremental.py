"""Cursors, keyed upserts and incremental layer builds.

Cursors stay one-row DataFrames joined by broadcast, so a plan never waits on the driver
for them; a one-row frame is the only thing ever broadcast here without a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import epoch_ntz, instant_literal, iso_instant, utc_date
from starledger.operators.keyed import latest_per_key, not_null_first, upsert_by_key
from starledger.operators.layers import ENRICHED_COLUMNS, base_projection, enrich_stars

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
RAW_KEY = ("login", "repo_name")
RAW_COLUMNS = ["login", "user_id", "user_type", "repo_name", "starred_at", "loaded_at"]


def raw_cursor(raw: DataFrame | None, column: str = "starred_at") -> DataFrame:
    """One row: the greatest ``column`` over all rows; NULL for an empty or missing table."""
    if raw is None:
        return _null_cursor()
    return raw.agg(F.max(column).alias("cursor"))


def _null_cursor() -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.range(1).select(F.lit(None).cast("timestamp").alias("cursor"))


def repo_cursors(tracked: DataFrame, raw: DataFrame) -> DataFrame:
    """Per tracked repository, the greatest raw star time under exactly its name (or NULL)."""
    per_repo = raw.groupBy("repo_name").agg(F.max("starred_at").alias("cursor"))
    return tracked.select("repo_name").join(per_repo, "repo_name", "left")


def model_cursor(target: DataFrame | None, column: str = "starred_at") -> DataFrame:
    """One row ``high_water``: the target's greatest ``column``, or the epoch when it is empty."""
    if target is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.range(1).select(epoch_ntz().alias("high_water"))
    return target.agg(F.coalesce(F.max(column), epoch_ntz()).alias("high_water"))


def on_or_after_cursor_date(time_col: Column, cursor_col: Column) -> Column:
    """True when ``time_col``'s UTC date is on or after the cursor's, or there is no cursor.

    Without a cursor every record passes; with one, a NULL time never does.
    """
    return cursor_col.isNull() | (time_col.isNotNull() & (utc_date(time_col) >= utc_date(cursor_col)))


def cursor_filter(records: DataFrame, cursor: DataFrame, time_col: Column,
                  by: Sequence[str] = ()) -> DataFrame:
    """Keep records whose time falls on or after the cursor's UTC date.

    ``cursor`` has column ``cursor`` and, with ``by``, one row per group; records of a group
    without a cursor are all kept. The global cursor is a one-row frame read as a scalar
    subquery (computed once, then a constant in the filter); the per-group cursors are an
    aggregate, which adaptive execution broadcasts when small.
    """
    cols = records.columns
    if by:
        joined = records.join(cursor.select(*by, "cursor"), list(by), "left")
    else:
        joined = records.withColumn("cursor", cursor.agg(F.max("cursor")).scalar())
    return joined.filter(on_or_after_cursor_date(time_col, F.col("cursor"))).select(*cols)


def record_order(arrival: str = "load_id") -> list[Column]:
    """Winner order among extracted records of one key.

    Greatest arrival, then greatest parsed star time (unparsable loses), then greatest
    ``user_id``, then a known ``user_type`` before a NULL one.
    """
    return [F.col(arrival), iso_instant("starred_at"), F.col("user_id"), not_null_first("user_type")]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One extracted record per (login, repo_name): the latest by ``record_order``."""
    return latest_per_key(records, list(RAW_KEY), record_order())


def records_as_raw(records: DataFrame) -> DataFrame:
    """Extracted records in the raw table's shape, arriving at their extraction time."""
    return records.select(
        "login", "user_id", "user_type", "repo_name",
        iso_instant("starred_at").alias("starred_at"),
        F.col("extracted_at").alias("loaded_at"),
    )


def merge_upsert(target: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Upsert extracted records into a raw table keyed on (login, repo_name).

    The batch is reduced to one record per key, which then replaces the stored row whatever
    the two times are; new keys are inserted and every other row stays.
    """
    winners = records_as_raw(dedupe_records(batch_records))
    return upsert_by_key(target.select(*RAW_COLUMNS), winners, list(RAW_KEY))


def stored_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Those of ``keys`` that ``target`` holds, once each.

    The table is cut down to the batch's keys before anything is made distinct, so a small batch
    is broadcast and the table is not shuffled.
    """
    return target.select(*RAW_KEY).join(keys.select(*RAW_KEY), list(RAW_KEY), "left_semi").distinct()


def load_metrics(target: DataFrame, batch_records: DataFrame) -> DataFrame:
    """One row describing an upsert: cursor before it, records, keys inserted and replaced."""
    cursor = target.agg(F.max("starred_at")).scalar()
    records = batch_records.agg(F.count(F.lit(1))).scalar()
    keys = batch_records.select(*RAW_KEY).distinct()
    replaced = stored_keys(target, keys).agg(F.count(F.lit(1))).scalar()
    return keys.agg(F.count(F.lit(1)).alias("batch_keys")).select(
        cursor.alias("cursor"), records.alias("records"), "batch_keys",
        (F.col("batch_keys") - replaced).alias("inserted"), replaced.alias("replaced"))


def enriched_run(raw: DataFrame, high_water: DataFrame | None = None,
                 lookback: dt.timedelta | None = None) -> DataFrame:
    """Enriched rows of ``raw`` strictly after a high-water mark (minus an optional lookback).

    ``high_water`` is a one-row frame with column ``high_water`` (timestamp_ntz).
    """
    humans = raw.filter(F.col("user_type") == F.lit("User"))
    if high_water is None:
        return enrich_stars(base_projection(humans))
    mark = F.col("high_water")
    if lookback is not None:
        mark = mark - F.make_dt_interval(F.lit(lookback.days), F.lit(0), F.lit(0),
                                         F.lit(lookback.seconds).cast("decimal(18,6)"))
    # The same cut on the stored instant reaches the scan, which then skips older row groups.
    since = high_water.agg(F.max(instant_literal(EPOCH) + (mark - epoch_ntz()))).scalar()
    base = base_projection(humans.filter(F.col("starred_at") > since))
    joined = base.withColumn("high_water", high_water.agg(F.max("high_water")).scalar())
    return enrich_stars(joined, mark).select(*ENRICHED_COLUMNS)


def replace_by_surrogate_key(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Drop target rows whose ``stargazer_pk`` occurs among ``new_rows``; add all new rows."""
    keys = new_rows.select("stargazer_pk").distinct()
    kept = target.select(*ENRICHED_COLUMNS).join(keys, "stargazer_pk", "left_anti").select(*ENRICHED_COLUMNS)
    return kept.unionByName(new_rows.select(*ENRICHED_COLUMNS))


def arrivals_union(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Raw rows (arriving at ``loaded_at``) and extracted records (at ``extracted_at``) as one history."""
    return raw.select(*RAW_COLUMNS).unionByName(records_as_raw(records))


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per (user_id, repo_name) of an append-only history; NULL ids are dropped.

    Winner: latest arrival, then latest star time, then greatest login, then a known type.
    Keying on the permanent id merges the two rows a rename leaves.
    """
    with_id = history.filter(F.col("user_id").isNotNull())
    return latest_per_key(
        with_id, ["user_id", "repo_name"],
        [F.col("loaded_at"), F.col("starred_at"), F.col("login"), not_null_first("user_type")],
    ).select(*RAW_COLUMNS)


def load_step_counts(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Per load of ``records``, applied in ascending ``load_id`` onto ``raw``: the counts.

    Keys are never deleted, so a key is new to the table at load L exactly when it is absent
    from ``raw`` and L is the first load holding it. That gives records, inserted, replaced
    and rows_after for every load from one grouping, without replaying the loads.
    """
    from pyspark.sql import Window

    raw_keys = stored_keys(raw, records).withColumn("_in_raw", F.lit(True))
    per_key = records.groupBy("load_id", *RAW_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    first_load = records.groupBy(*RAW_KEY).agg(F.min("load_id").alias("_first"))
    flagged = per_key.join(first_load, list(RAW_KEY)).join(raw_keys, list(RAW_KEY), "left")
    is_new = F.col("_in_raw").isNull() & (F.col("load_id") == F.col("_first"))
    counts = flagged.groupBy("load_id").agg(
        F.sum("_rows").cast("bigint").alias("records"),
        F.count_if(is_new).alias("inserted"),
        F.count_if(~is_new).alias("replaced"),
    )
    base_rows = raw.agg(F.count(F.lit(1))).scalar()
    # One row per load: a window over a table of that size needs no partitioning.
    running = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "load_id", "records", "inserted", "replaced",
        (base_rows + F.sum("inserted").over(running)).alias("rows_after"),
    )
