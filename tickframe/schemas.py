"""Declared schemas of every layer, and the candle resolutions.

Readers always pass one of these schemas so that nothing is inferred at scan
time.  Prices and quantities are exact ``decimal(38,9)``; all times are UTC
instants (``timestamp``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(38, 9)
MONEY = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FEED_MESSAGES = _schema(
    ("message_id", LongType()),
    ("subscription", StringType()),
    ("received_ts", TimestampType()),
    ("attempt", IntegerType()),
    ("data", StringType()),
)

# Messages the loader can't store, with the reason.
REJECTED_MESSAGES = _schema(
    ("message_id", LongType()),
    ("attempt", IntegerType()),
    ("subscription", StringType()),
    ("received_ts", TimestampType()),
    ("data", StringType()),
    ("reason", StringType()),
)

RAW_TRADES = _schema(
    ("stream", StringType()),
    ("event_ts", TimestampType()),
    ("ingest_ts", TimestampType()),
    ("payload", StringType()),
)
RAW_ORDERBOOK = RAW_TRADES
# Raw candles and tickers name their stream-key column ``s``.
RAW_CANDLES = _schema(
    ("s", StringType()),
    ("event_ts", TimestampType()),
    ("ingest_ts", TimestampType()),
    ("payload", StringType()),
)
RAW_TICKERS = RAW_CANDLES

SYMBOL_SNAPSHOTS = _schema(
    ("snapshot_id", LongType()),
    ("taken_ts", TimestampType()),
    (
        "symbols",
        ArrayType(_schema(("symbol", StringType()), ("status", StringType()))),
    ),
)

STAGED_TRADES = _schema(
    ("stream", StringType()),
    ("ingest_ts", TimestampType()),
    ("event_ts", TimestampType()),
    ("symbol", StringType()),
    ("trade_id", LongType()),
    ("price", PRICE),
    ("qty", PRICE),
    ("is_buyer_maker", BooleanType()),
    ("trade_ts", TimestampType()),
    ("event_time_ws", TimestampType()),
)

CLEAN_TRADES = _schema(
    ("stream", StringType()),
    ("ingest_ts", TimestampType()),
    ("event_ts", TimestampType()),
    ("trade_ts", TimestampType()),
    ("event_time_ws", TimestampType()),
    ("symbol", StringType()),
    ("trade_id", LongType()),
    ("price", PRICE),
    ("qty", PRICE),
    ("is_buyer_maker", BooleanType()),
    ("event_date", DateType()),
    ("minute_bucket", TimestampType()),
    ("hour_bucket", TimestampType()),
)
TRADE_KEY = ("symbol", "trade_id")

CANDLES = _schema(
    ("symbol", StringType()),
    ("bucket_ts", TimestampType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", PRICE),
    ("n_trades", LongType()),
)
CANDLE_KEY = ("symbol", "bucket_ts")

ORDER_LINES = _schema(
    ("date_date", DateType()),
    ("orders_id", LongType()),
    ("pdt_id", LongType()),
    ("revenue", MONEY),
    ("quantity", LongType()),
)
PRODUCT_COSTS = _schema(("products_id", LongType()), ("purchSE_PRICE", StringType()))
SHIPMENTS = _schema(
    ("orders_id", LongType()),
    ("shipping_fee", MONEY),
    ("shipping_fee_1", MONEY),
    ("logCost", MONEY),
    ("ship_cost", StringType()),
)

TABLE_SCHEMAS = {
    "feed_messages": FEED_MESSAGES,
    "raw_trades": RAW_TRADES,
    "raw_orderbook": RAW_ORDERBOOK,
    "raw_depth": RAW_ORDERBOOK,
    "raw_candles": RAW_CANDLES,
    "raw_tickers": RAW_TICKERS,
    "symbol_snapshots": SYMBOL_SNAPSHOTS,
    "order_lines": ORDER_LINES,
    "product_costs": PRODUCT_COSTS,
    "shipments": SHIPMENTS,
}


@dataclass(frozen=True)
class Resolution:
    """A candle width and the lookback its incremental refresh re-reads."""

    name: str
    seconds: int
    lookback_seconds: int


# Candle widths and their incremental lookbacks: 1m/20 minutes, 5m/2 hours,
# 15m/6 hours, 1h/2 days, 1d/30 days.  Each lookback is a whole number of
# buckets, so a refresh never replaces a full candle with a partial one.
RESOLUTIONS = {
    "1m": Resolution("1m", 60, 20 * 60),
    "5m": Resolution("5m", 5 * 60, 2 * 3600),
    "15m": Resolution("15m", 15 * 60, 6 * 3600),
    "1h": Resolution("1h", 3600, 2 * 86400),
    "1d": Resolution("1d", 86400, 30 * 86400),
}
ROLLUP_WIDTHS = ("5m", "15m", "1h", "1d")

# Late arrivals the clean-trade refresh still merges: 10 minutes before the
# target's latest event time.
TRADE_LOOKBACK_SECONDS = 10 * 60

# Raw feed tables and the feed label each one reports under.
RAW_FEED_TABLES = (
    ("trade", "raw_trades", "stream"),
    ("orderbook", "raw_orderbook", "stream"),
    ("candles", "raw_candles", "s"),
    ("tickers", "raw_tickers", "s"),
)
