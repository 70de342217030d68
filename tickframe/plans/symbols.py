"""Trading-universe jobs over saved exchange symbol lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import feeds as feed_ops
from tickframe.operators import symbols as ops
from tickframe.operators.trades import clean_trades
from tickframe.session import use_utc
from tickframe.sources.tables import read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "symbol_snapshots")


def active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, the lower-cased symbols with status TRADING."""
    return ops.active_symbols(_snapshots(spark, tables_dir))


def symbol_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that changed status, appeared or disappeared between snapshots."""
    return ops.status_changes(_snapshots(spark, tables_dir))


def latest_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current trading universe and the four streams of each symbol."""
    return ops.subscription_streams(ops.latest_active_symbols(_snapshots(spark, tables_dir)))


def only_active_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message log rows of symbols trading in the latest snapshot."""
    decoded = feed_ops.decode_messages(read_table(spark, tables_dir, "feed_messages"))
    active = ops.latest_active_symbols(_snapshots(spark, tables_dir))
    return feed_ops.only_active(decoded, active).select("message_id", "subscription", "received_ts", "attempt", "data")


def only_active_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trades of symbols trading at the time of each trade."""
    trades = clean_trades(read_table(spark, tables_dir, "raw_trades"))
    return ops.only_active_trades(trades, _snapshots(spark, tables_dir))
