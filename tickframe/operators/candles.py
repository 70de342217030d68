"""Open/high/low/close/volume candles.

``ohlcv`` aggregates trades into one-minute candles; ``rollup_ohlcv`` builds
the wider resolutions from minute candles.  Rolling up gives the same rows
as aggregating trades directly, and reads far fewer rows.

Open and close are ``min_by``/``max_by`` over a single exact decimal key, so
the aggregation runs as a hash aggregate with a partial (map-side) step and
never keeps a list of prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_ts, unix_day_date
from tickframe.schemas import RESOLUTIONS

CANDLE_COLUMNS = ("symbol", "bucket_ts", "open", "high", "low", "close", "volume", "n_trades")

_TWO_POW_64 = "18446744073709551616"
_TWO_POW_63 = "9223372036854775808"


def _dec(text: str) -> Column:
    return F.lit(text).cast("decimal(20,0)")


def trade_order_key(ts: Column, trade_id: Column, bucket_seconds: int) -> Column:
    """Exact decimal ordering ``(ts, trade_id)`` inside one bucket.

    The offset of ``ts`` within its bucket (microseconds, bounded by the
    width) is placed above the full 64-bit trade id; a null time sorts by id
    alone, which is the order of the null-time candle.
    """
    micros = F.unix_micros(ts)
    offset = F.coalesce(F.pmod(micros, F.lit(bucket_seconds * 1_000_000)), F.lit(0))
    return offset.cast("decimal(20,0)") * _dec(_TWO_POW_64) + (trade_id.cast("decimal(20,0)") + _dec(_TWO_POW_63))


def ohlcv(trades: DataFrame, width: str = "1m", ts: str = "event_ts") -> DataFrame:
    """One candle per symbol and bucket of ``ts`` that holds a trade.

    Buckets are half-open and labelled by their start; trades with a null
    time form one candle per symbol with a null ``bucket_ts``.  Open and close
    are the first and last price by ``(ts, trade_id)``; volume sums quantity.
    """
    seconds = RESOLUTIONS[width].seconds
    key = trade_order_key(F.col(ts), F.col("trade_id"), seconds)
    return (
        trades.select("symbol", floor_ts(F.col(ts), seconds).alias("bucket_ts"), "price", "qty", key.alias("_k"))
        .groupBy("symbol", "bucket_ts")
        .agg(
            F.min_by("price", "_k").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "_k").alias("close"),
            F.sum("qty").alias("volume"),
            F.count(F.lit(1)).alias("n_trades"),
        )
        .select(*CANDLE_COLUMNS)
    )


def rollup_ohlcv(candles: DataFrame, width: str) -> DataFrame:
    """Wider candles from narrower ones, aligned to 1970-01-01 00:00 UTC.

    Open comes from the earliest input candle and close from the latest,
    highs and lows are the extremes, and volume and trade counts are summed.
    A null bucket stays null (its group holds a single input candle).
    """
    seconds = RESOLUTIONS[width].seconds
    order = F.coalesce(F.col("bucket_ts"), F.timestamp_micros(F.lit(0)))
    return (
        candles.select(
            "symbol",
            floor_ts(F.col("bucket_ts"), seconds).alias("_bucket"),
            order.alias("_k"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "n_trades",
        )
        .groupBy("symbol", "_bucket")
        .agg(
            F.min_by("open", "_k").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "_k").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("n_trades").alias("n_trades"),
        )
        .withColumnRenamed("_bucket", "bucket_ts")
        .select(*CANDLE_COLUMNS)
    )


def with_bucket_date(candles: DataFrame) -> DataFrame:
    """Add ``bucket_date``, the UTC day of ``bucket_ts`` that candle tables partition on."""
    return candles.withColumn("bucket_date", unix_day_date(F.col("bucket_ts")))


def series_density(candles: DataFrame) -> DataFrame:
    """Per symbol: first and last minute with a candle, the number of candles
    and the number of empty whole minutes between them (sparse series)."""
    minute = F.lit(60_000_000)
    return (
        candles.filter(F.col("bucket_ts").isNotNull())
        .groupBy("symbol")
        .agg(
            F.min("bucket_ts").alias("first_bucket"),
            F.max("bucket_ts").alias("last_bucket"),
            F.count(F.lit(1)).alias("n_candles"),
        )
        .withColumn(
            "n_empty",
            (
                F.floor((F.unix_micros("last_bucket") - F.unix_micros("first_bucket")) / minute)
                + 1
                - F.col("n_candles")
            ).cast("bigint"),
        )
    )


def vwap(trades: DataFrame) -> DataFrame:
    """Volume and volume-weighted average price per symbol and minute, one row for each minute candle."""
    turnover = F.col("price").cast("double") * F.col("qty").cast("double")
    sums = trades.groupBy("symbol", F.col("minute_bucket").alias("bucket_ts")).agg(
        F.sum("qty").cast("decimal(38,9)").alias("volume"), F.sum(turnover).alias("_turnover")
    )
    return sums.select("symbol", "bucket_ts", "volume", (F.col("_turnover") / F.col("volume").cast("double")).alias("vwap"))


DAY_SECONDS = 86_400


def rolling_day(candles: DataFrame) -> DataFrame:
    """For each minute candle, the figures of its symbol's last 24 hours.

    The window follows the clock: it holds candles later than the row's own
    minute less 24 hours, up to that minute. A task gets one day of one symbol
    and the day before it, however long the history is. Candles without a
    time are left out. The change in price is null if it exceeds its type.
    """
    seconds = F.unix_seconds("bucket_ts")
    day = F.floor(seconds / DAY_SECONDS)
    timed = candles.filter(F.col("bucket_ts").isNotNull()).withColumns({"_at": seconds, "_own": day})
    dealt = timed.withColumn("_day", F.explode(F.array("_own", F.col("_own") + 1)))
    last_day = Window.partitionBy("symbol", "_day").orderBy("_at").rangeBetween(1 - DAY_SECONDS, 0)
    rolled = dealt.select(
        "symbol", "bucket_ts", "_own", "_day", "close",
        F.first("open").over(last_day).alias("open"),
        F.max("high").over(last_day).alias("high"),
        F.min("low").over(last_day).alias("low"),
        F.sum("volume").over(last_day).cast("decimal(38,9)").alias("volume"),
        F.sum("n_trades").over(last_day).alias("n_trades"),
    ).filter("_own = _day")
    change = (F.col("close").try_cast("decimal(37,9)") - F.col("open").try_cast("decimal(37,9)")).try_cast("decimal(38,9)")
    return rolled.withColumn("price_change", change).select(
        *CANDLE_COLUMNS,
        "price_change",
        (F.lit(100.0) * F.col("price_change").cast("double") / F.col("open").cast("double")).alias("price_change_pct"),
    )
