"""Feed landing jobs: message log to raw tables.

``land`` decodes the log once and writes it once, partitioned by destination
(four raw tables and the quarantine of rejected messages). Redelivered copies
are kept: the raw layer is at-least-once, and the clean layer removes
duplicates later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe.operators import feeds as ops
from tickframe.operators.drift import feed_schema
from tickframe.operators.reports import (
    feed_freshness,
    feed_lag_quantiles,
    ingest_rate_by_minute,
    message_redeliveries,
    raw_feed_redeliveries,
    union_raw_feeds,
)
from tickframe.plans.market import MarketTables, all_candles, build_candles, build_trades
from tickframe.schemas import RAW_FEED_TABLES, REJECTED_MESSAGES, TABLE_SCHEMAS
from tickframe.session import new_work_dir, use_utc
from tickframe.sources.raw import publish_by_topic, read_topics
from tickframe.sources.tables import read_table

DESTINATIONS = (*ops.RAW_TABLES, ops.REJECTED)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feed_messages")


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_messages(_messages(spark, tables_dir))


def land(decoded: DataFrame, root: str) -> None:
    """Append accepted messages to their raw tables and rejected ones to the quarantine, all under ``root``.

    One write serves all destinations: each message fills the columns of its
    own, and a reader asks only for those of one table.
    """
    rejected = F.col("reason").isNotNull()
    dest = F.when(rejected, F.lit(ops.REJECTED)).otherwise(ops.route_table(F.col("subscription")))
    keys = {
        key: F.when(~rejected & F.col("subscription").isin([r[0] for r in ops.FEED_ROUTES if r[4] == key]), F.col("stream_key"))
        for key in ("stream", "s")
    }
    accepted = {"event_ts": "event_ts", "ingest_ts": "received_ts", "payload": "data"}
    refused = ("message_id", "attempt", "subscription", "received_ts", "data", "reason")
    rows = decoded.select(
        *[column.alias(key) for key, column in keys.items()],
        *[F.when(~rejected, F.col(c)).alias(name) for name, c in accepted.items()],
        *[F.when(rejected, F.col(c)).alias(c) for c in refused],
        dest.alias("dest"),
    )
    rows.filter(F.col("dest").isNotNull()).write.mode("append").partitionBy("dest").parquet(root)


def read_destination(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """One raw table or the quarantine, as ``land`` wrote it under ``root``."""
    schema = REJECTED_MESSAGES if dest == ops.REJECTED else TABLE_SCHEMAS[dest]
    rows = spark.read.schema(StructType([*schema.fields, StructField("dest", StringType())])).parquet(root)
    return rows.filter(F.col("dest") == dest).select(*schema.names)


def destination_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in each destination, those without any included: (dest, n_rows)."""
    parts = [read_destination(spark, root, d).select(F.lit(d).alias("dest"), F.count(F.lit(1)).alias("n_rows")) for d in DESTINATIONS]
    return reduce(DataFrame.unionByName, parts)


def land_raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch landing of the whole message log; returns rows per destination."""
    root = new_work_dir(spark, "landing")
    land(_decoded(spark, tables_dir), root)
    return destination_counts(spark, root)


def feed_to_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the message log to candles: land all feeds, clean the trades that
    arrived and build the five candle tables; returns every candle with its width."""
    root = new_work_dir(spark, "feed-to-candles")
    land(_decoded(spark, tables_dir), f"{root}/raw")
    tables = MarketTables(root)
    build_candles(spark, build_trades(spark, read_destination(spark, f"{root}/raw", "raw_trades"), tables), tables)
    return all_candles(spark, tables)


def route_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed, topic and raw table of every delivery."""
    return ops.route_feeds(_messages(spark, tables_dir))


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope classification of every delivery."""
    return _decoded(spark, tables_dir).select("message_id", "attempt", "is_object", "data_kind", "symbol_kind")


def stream_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'symbol@eventtype' key of every accepted delivery."""
    return ops.accepted(_decoded(spark, tables_dir)).select("message_id", "attempt", "stream_key")


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every accepted delivery and whether it fell back to the receive time."""
    return ops.accepted(_decoded(spark, tables_dir)).select("message_id", "attempt", "event_ts", "used_fallback")


def raw_rows_query(raw_table: str):
    """Job shaping the accepted messages of one feed into its raw rows."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return ops.to_raw(_decoded(spark, tables_dir), raw_table)

    job.__name__ = f"{raw_table}_from_messages"
    job.__doc__ = f"Accepted messages shaped into {raw_table} rows."
    return job


raw_trades_from_messages = raw_rows_query("raw_trades")
raw_orderbook_from_messages = raw_rows_query("raw_orderbook")
raw_candles_from_messages = raw_rows_query("raw_candles")
raw_tickers_from_messages = raw_rows_query("raw_tickers")


def rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries the loader cannot store, with the reason."""
    return ops.rejected_messages(_decoded(spark, tables_dir))


def publish_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan the message log out to one folder per topic and read it back."""
    routed = ops.topic_messages(_messages(spark, tables_dir))
    path = new_work_dir(spark, "topics")
    publish_by_topic(routed, path)
    return read_topics(spark, path)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of every feed's messages, with the time of the first and last of each."""
    return feed_schema(_messages(spark, tables_dir))


def message_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker message ids delivered more than once."""
    return message_redeliveries(_messages(spark, tables_dir))


def _raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return union_raw_feeds([(feed, read_table(spark, tables_dir, table), key) for feed, table, key in RAW_FEED_TABLES])


def raw_feed_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table, rows that repeat an earlier payload."""
    return raw_feed_redeliveries(_raw_feeds(spark, tables_dir))


def ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per feed per minute of load time."""
    return ingest_rate_by_minute(_raw_feeds(spark, tables_dir))


def lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate load-delay percentiles per feed."""
    return feed_lag_quantiles(_raw_feeds(spark, tables_dir))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event and load time per feed and symbol."""
    return feed_freshness(_raw_feeds(spark, tables_dir))
