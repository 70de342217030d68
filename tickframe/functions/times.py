"""Epoch conversions and time buckets.

Buckets are computed on epoch microseconds, so they do not depend on the
session time zone and are always aligned to 1970-01-01 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-millisecond value accepted as an event time by the loader:
# 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MS = 253402300799999

# Largest magnitude that still fits a Spark timestamp (microseconds in a long).
_MAX_TS_MS = 9223372036854775


def epoch_ms_to_ts(ms: Column, low: int = -_MAX_TS_MS, high: int = _MAX_TS_MS) -> Column:
    """Timestamp of epoch milliseconds, null when ``ms`` is null or outside [low, high]."""
    return F.when(ms.between(low, high), F.timestamp_millis(ms))


def floor_ts(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def unix_day_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_hour(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 UTC (the hour a timestamp falls in)."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(1000)).cast("bigint")
