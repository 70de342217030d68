"""Per-micro-batch refresh of trades and all five candle tables.

Each micro-batch of raw trades is merged into the clean trade table (latest
valid copy wins, whatever batch it came in). The merge lists the minutes it
touched, and exactly their candles are computed anew at every width, however
late the trades are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.plans.market import MarketTables, refresh_changed_candles
from tickframe.streaming.trades import merge_trade_batch


def refresh_market_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: MarketTables) -> None:
    """Merge one micro-batch of raw trades and bring the candles it touches up to date."""
    changes = f"{tables.changes}/batch={batch_id}"
    merge_trade_batch(spark, batch, tables.trades, changes)
    refresh_changed_candles(spark, tables, spark.read.parquet(changes))


def start_market_refresh(
    raw_stream: DataFrame, tables: MarketTables, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query that keeps trades and candles under ``tables`` current."""
    spark = raw_stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_market_batch(spark, batch, batch_id, tables)

    writer = raw_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
