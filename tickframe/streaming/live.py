"""The market kept current from the live message log, for the symbols that are trading.

Each micro-batch reads the saved symbol lists anew, so a list that arrives
while the stream runs holds from the next batch on. The batch is decoded once and
lands in one write, partitioned by raw table and batch: a replayed batch
replaces its own partitions, and neither loses nor doubles a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.feeds import RAW_TABLES, decode_messages, route_table
from tickframe.operators.symbols import trading_when_received
from tickframe.plans.market import MarketTables
from tickframe.streaming.market import refresh_market_batch

LANDED = "stream_key string, event_ts timestamp, ingest_ts timestamp, payload string, snapshot_id bigint, dest string, batch bigint"


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """All landed messages: dest, stream_key, event_ts, ingest_ts, payload, snapshot_id and batch."""
    return spark.read.schema(LANDED).parquet(path).select("dest", "stream_key", "event_ts", "ingest_ts", "payload", "snapshot_id", "batch")


def land_trading_messages(messages: DataFrame, snapshots: DataFrame, path: str, batch_id: int) -> None:
    """Land the messages of one batch whose symbol was trading when they were received.

    Each raw table is a folder ``dest=<table>`` under ``path``.
    """
    landed = trading_when_received(decode_messages(messages), snapshots).select(
        "stream_key", "event_ts", F.col("received_ts").alias("ingest_ts"), F.col("data").alias("payload"), "snapshot_id",
        route_table(F.col("subscription")).alias("dest"), F.lit(batch_id).cast("bigint").alias("batch"),
    )
    (
        landed.filter(F.col("dest").isin(*RAW_TABLES)).hint("rebalance", "dest")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dest", "batch").parquet(path)
    )


def _start(messages: DataFrame, each_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_active_landing(
    messages: DataFrame, read_snapshots: Callable[[], DataFrame], path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start landing the messages of trading symbols; ``read_snapshots`` is called for each batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_trading_messages(batch, read_snapshots(), path, batch_id)

    return _start(messages, each_batch, checkpoint, available_now)


def start_live_market(
    messages: DataFrame,
    read_snapshots: Callable[[], DataFrame],
    landing: str,
    tables: MarketTables,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing the messages of trading symbols and keeping trades and candles current from them."""
    spark = messages.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_trading_messages(batch, read_snapshots(), landing, batch_id)
        landed = read_landed(spark, landing).filter((F.col("dest") == "raw_trades") & (F.col("batch") == batch_id))
        raw = landed.select(F.col("stream_key").alias("stream"), "event_ts", "ingest_ts", "payload")
        refresh_market_batch(spark, raw, batch_id, tables)

    return _start(messages, each_batch, checkpoint, available_now)
