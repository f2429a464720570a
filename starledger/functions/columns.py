"""Scalar column functions.

All time handling here is independent of ``spark.sql.session.timeZone``: instants are turned
into UTC wall-clock ``timestamp_ntz`` values by arithmetic on epoch microseconds, and buckets
are taken from those zone-free values, so a job gives the same months on every machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key, as the key generator of the
# enriched layer writes it.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``: the default high-water mark."""
    return ntz_literal(dt.datetime(1970, 1, 1))


def instant_literal(value: dt.datetime) -> Column:
    """A ``timestamp`` literal of an instant; a naive value is read as UTC, never as local time."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock value, built from text so no zone applies."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


# ISO-8601 date-time with an explicit offset: Z or +hh:mm / -hh:mm, optional fraction.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts) -> Column:
    """``timestamp`` instant -> ``timestamp_ntz`` holding its UTC wall-clock time."""
    # One-microsecond interval times the epoch microseconds: exact long arithmetic, and a
    # ``timestamp_ntz`` plus an interval never consults a zone.
    return epoch_ntz() + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a ``timestamp`` instant."""
    return F.to_date(utc_wall_clock(ts))


def month_bucket(ntz) -> Column:
    """First instant of the month of a ``timestamp_ntz`` value, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(_col(ntz)), "MM").cast("timestamp_ntz")


def year_bucket(ntz) -> Column:
    """First instant of the year of a ``timestamp_ntz`` value, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(_col(ntz)), "YEAR").cast("timestamp_ntz")


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; a NULL part is written as a marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def load_date(as_of: dt.date | str | None = None) -> Column:
    """The stamp of a rebuild: a fixed date for repeatable runs, else today's date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def iso_instant(text) -> Column:
    """Parse ISO-8601 text with an explicit offset into a ``timestamp``; anything else is NULL.

    Surrounding white space, a missing offset or an impossible date all give NULL, so the
    result never depends on the session time zone.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(c))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both instants), fractions dropped."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (diff / F.lit(_MICROS_PER_SECOND)).cast("bigint")


def days_floor_between(later, earlier, ntz: bool = False) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    if ntz:
        later, earlier = _ntz_micros(later), _ntz_micros(earlier)
    else:
        later, earlier = F.unix_micros(_col(later)), F.unix_micros(_col(earlier))
    return F.floor((later - earlier) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def _ntz_micros(ntz) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` value, zone-free."""
    interval = _col(ntz) - epoch_ntz()
    return (
        F.extract(F.lit("DAY"), interval).cast("bigint") * F.lit(_MICROS_PER_DAY)
        + F.extract(F.lit("HOUR"), interval).cast("bigint") * F.lit(3_600 * _MICROS_PER_SECOND)
        + F.extract(F.lit("MINUTE"), interval).cast("bigint") * F.lit(60 * _MICROS_PER_SECOND)
        + (F.extract(F.lit("SECOND"), interval) * F.lit(_MICROS_PER_SECOND)).cast("bigint")
    )


def repo_full_name(owner, repo) -> Column:
    """``owner/repo`` from its two halves."""
    return F.concat(_col(owner), F.lit("/"), _col(repo))


def retry_after_seconds(rate_reset, fetched_at) -> Column:
    """Seconds to wait after a rate-limited response: ``max(reset - now, 0) + 5``.

    ``rate_reset`` is epoch seconds (a missing one counts as 0); ``now`` is the response time,
    fractions dropped.
    """
    now = F.unix_seconds(_col(fetched_at))
    reset = F.coalesce(_col(rate_reset), F.lit(0).cast("bigint"))
    return (F.greatest(reset - now, F.lit(0).cast("bigint")) + F.lit(5)).cast("bigint")
