"""The message log, read as a table or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.schemas import FEED_MESSAGES


def read_messages(
    spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered feed messages (message_id, subscription, received_ts,
    attempt, data) from Parquet files at ``path``, as a batch DataFrame or a
    file stream.  Any source with these columns can stand in for it."""
    if not streaming:
        return spark.read.schema(FEED_MESSAGES).parquet(path)
    reader = spark.readStream.schema(FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
