"""Lookback refresh logic.

An incremental run recomputes only rows at or after the target's latest
time minus a lookback, then merges them by key.  The cutoff is global (not
per symbol) and measured from the target, not the wall clock, so reruns are
repeatable.  An empty or missing target is a first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.schemas import RESOLUTIONS


def high_water_mark(target: DataFrame, ts: str) -> DataFrame:
    """One row: the greatest non-null ``ts`` in the whole table."""
    return target.agg(F.max(ts).alias(f"max_{ts}"))


def latest_micros(target: DataFrame, ts: str) -> int | None:
    """The high-water mark in epoch microseconds; None for an empty table.

    Only this one number reaches the driver, which keeps the cutoff exact
    and independent of any time zone.
    """
    return target.agg(F.unix_micros(F.max(ts))).first()[0]


def cutoff_from(mark_micros: int | None, lookback_seconds: int) -> int | None:
    """Inclusive lower bound of the lookback; None means no bound (first run)."""
    if mark_micros is None:
        return None
    return mark_micros - lookback_seconds * 1_000_000


def since(df: DataFrame, ts: str, cutoff_micros: int | None) -> DataFrame:
    """Rows with ``ts`` at or after the cutoff (all rows when there is none).

    The cutoff folds to a timestamp literal, so the filter reaches the
    Parquet scan; rows with a null ``ts`` never pass.
    """
    if cutoff_micros is None:
        return df
    return df.filter(F.col(ts) >= F.timestamp_micros(F.lit(cutoff_micros)))


def check_candle_lookback(width: str, lookback_seconds: int) -> None:
    """A candle lookback must be a whole number of buckets, so a refresh never
    replaces a complete candle with a partial one."""
    seconds = RESOLUTIONS[width].seconds
    if lookback_seconds % seconds:
        raise ValueError(f"lookback of {lookback_seconds}s is not a whole number of {width} buckets")


def since_high_water(
    src: DataFrame, target: DataFrame | None, src_ts: str, target_ts: str, lookback_seconds: int
) -> DataFrame:
    """Source rows at or after the target's latest ``target_ts`` minus the
    lookback; every source row when the target is missing or empty."""
    mark = latest_micros(target, target_ts) if target is not None else None
    return since(src, src_ts, cutoff_from(mark, lookback_seconds))
