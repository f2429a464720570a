"""Data-quality checks, freshness and record validation.

Row-level checks return the offending rows, so an empty result is a pass. The suite reduces
each layer to failure counts with one aggregation pass per layer plus one grouping per
uniqueness test.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import instant_literal, iso_instant, seconds_between

WARN_AFTER = dt.timedelta(hours=25)
ERROR_AFTER = dt.timedelta(hours=49)
ACCEPTED_USER_TYPES = ("User", "Bot")


def check_not_null(df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) where a declared not-null column is NULL.

    A single scan: each row carries the names of its NULL columns, exploded into failures.
    """
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c.lower())) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(*id_columns, failing.alias("_failing"))
        .filter(F.size("_failing") > 0)
        .select(*id_columns, F.explode("_failing").alias("column_name"))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str] = ACCEPTED_USER_TYPES) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact text), with their row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is not_null, unique or accepted_values."""

    column: str
    kind: str
    values: tuple[str, ...] = ()


BASE_CHECKS = (
    Check("user_id", "not_null"),
    Check("user_type", "not_null"),
    Check("repo_name", "not_null"),
    Check("user_type", "accepted_values", ACCEPTED_USER_TYPES),
)
ENRICHED_CHECKS = (
    Check("stargazer_pk", "unique"),
    Check("stargazer_pk", "not_null"),
    Check("user_id", "not_null"),
    Check("starred_at", "not_null"),
)
ROLLUP_CHECKS = (
    Check("user_id", "unique"),
    Check("user_id", "not_null"),
    Check("repos_starred", "not_null"),
    Check("first_starred_at", "not_null"),
    Check("last_starred_at", "not_null"),
)
LAYER_CHECKS = {"base": BASE_CHECKS, "enriched": ENRICHED_CHECKS, "rollup": ROLLUP_CHECKS}


def run_checks(spark: SparkSession, layer: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of ``checks`` over ``df``: (layer, column_name, test_name, failures, status).

    Not-null and accepted-values tests share one aggregation pass; each unique test is one
    grouping of its column with map-side combining.
    """
    parts = []
    row_checks = [c for c in checks if c.kind in ("not_null", "accepted_values")]
    if row_checks:
        aggs = []
        for i, c in enumerate(row_checks):
            if c.kind == "not_null":
                cond = F.col(c.column).isNull()
            else:
                cond = F.col(c.column).isNotNull() & ~F.col(c.column).isin(*c.values)
            aggs.append(F.count_if(cond).alias(f"f{i}"))
        counts = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(c.column).alias("column_name"),
                     F.lit(c.kind).alias("test_name"), F.col(f"f{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(row_checks)
        ]))
        parts.append(counts.select(stack.alias("t")).select("t.*"))
    for c in checks:
        if c.kind == "unique":
            pos = list(checks).index(c)
            failures = check_unique(df.select(c.column), c.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(
                F.lit(-1 - pos).alias("pos"), F.lit(c.column).alias("column_name"),
                F.lit("unique").alias("test_name"), F.col("failures").cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(layer).alias("layer"), "column_name", "test_name", "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def check_suite(spark: SparkSession, layers: dict[str, DataFrame]) -> DataFrame:
    """All declared tests over the given layers (any of base, enriched, rollup)."""
    results = [run_checks(spark, name, df, LAYER_CHECKS[name]) for name, df in layers.items()]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def freshness_status(age_micros) -> F.Column:
    """``error`` past 49 hours, ``warn`` past 25 hours, else ``pass``; no age is ``error``."""
    warn = int(WARN_AFTER.total_seconds() * 1_000_000)
    error = int(ERROR_AFTER.total_seconds() * 1_000_000)
    return (
        F.when(age_micros.isNull(), F.lit("error"))
        .when(age_micros > F.lit(error), F.lit("error"))
        .when(age_micros > F.lit(warn), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def source_freshness(raw: DataFrame, now: dt.datetime, column: str = "starred_at") -> DataFrame:
    """One row: the newest event time, its age in whole seconds at ``now``, and a status."""
    now_col = instant_literal(now)
    newest = raw.agg(F.max(column).alias("newest"))
    age_micros = F.unix_micros(now_col) - F.unix_micros(F.col("newest"))
    return newest.select(
        "newest",
        seconds_between(now_col, F.col("newest")).alias("age_seconds"),
        freshness_status(age_micros).alias("status"),
    )


def freshness_by_repo(tracked: DataFrame, raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Freshness per tracked repository; a repository without rows is ``error``."""
    now_col = instant_literal(now)
    newest = raw.groupBy("repo_name").agg(F.max("starred_at").alias("newest"))
    age_micros = F.unix_micros(now_col) - F.unix_micros(F.col("newest"))
    return tracked.select("repo_name").join(newest, "repo_name", "left").select(
        "repo_name",
        "newest",
        seconds_between(now_col, F.col("newest")).alias("age_seconds"),
        freshness_status(age_micros).alias("status"),
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Every record once, with the first reason it is bad, or NULL when it is clean.

    Exact copies within a load are grouped with their count, so of n identical rows one keeps
    its reason and n - 1 are ``duplicate``; grouping combines map-side, so a record repeated
    many times costs one partial row per task.
    """
    cols = records.columns
    grouped = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    reason = (
        F.when(iso_instant("starred_at").isNull(), F.lit("unparsable_time"))
        .when(F.col("login").isNull() | F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("user_type").isNull() | ~F.col("user_type").isin(*ACCEPTED_USER_TYPES),
              F.lit("unknown_type"))
    )
    return (
        grouped.withColumn("_reason", reason)
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
        .withColumn("reason", F.coalesce(
            F.col("_reason"), F.when(F.col("_i") > 1, F.lit("duplicate"))))
        .select(*cols, "reason")
    )
