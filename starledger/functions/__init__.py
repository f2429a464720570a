"""Column functions shared by every layer: keys, time buckets, zone-free time conversions."""

from starledger.functions.columns import (
    epoch_ntz,
    SURROGATE_NULL,
    days_floor_between,
    instant_literal,
    iso_instant,
    load_date,
    month_bucket,
    ntz_literal,
    repo_full_name,
    retry_after_seconds,
    seconds_between,
    surrogate_key,
    utc_date,
    utc_wall_clock,
    year_bucket,
)

__all__ = [
    "epoch_ntz",
    "SURROGATE_NULL",
    "days_floor_between",
    "instant_literal",
    "iso_instant",
    "load_date",
    "month_bucket",
    "ntz_literal",
    "repo_full_name",
    "retry_after_seconds",
    "seconds_between",
    "surrogate_key",
    "utc_date",
    "utc_wall_clock",
    "year_bucket",
]
