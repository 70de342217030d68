"""Continuous landing of the four feeds from a message log.

One streaming query per destination (four raw tables and the quarantine),
each with a file sink and its own checkpoint: a file sink commits every
micro-batch atomically in its metadata log, so a restart neither loses nor
duplicates rows.  Each raw-table query filters its subscription before
decoding, so every message is decoded once for its feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators import feeds as ops
from tickframe.sources.messages import read_messages


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of (message_id, subscription, received_ts, attempt, data)."""
    return read_messages(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)


def start_landing(
    messages: DataFrame, root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the five landing queries; destinations are ``root/<dest>``."""
    queries = []
    outputs = {table: ops.to_raw(ops.decode_messages(messages.filter(messages.subscription == sub)), table)
               for sub, _, _, table, _, _ in ops.FEED_ROUTES}
    outputs[ops.REJECTED] = ops.rejected_messages(ops.decode_messages(messages))
    for dest, df in outputs.items():
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{root}/{dest}")
            .option("checkpointLocation", f"{checkpoint_root}/{dest}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def start_topic_fanout(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Continuously fan messages out to one folder per topic (Parquet rows,
    the message text unchanged), committed exactly once per micro-batch."""
    writer = (
        ops.topic_messages(messages)
        .writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
