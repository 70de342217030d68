"""Append-only raw stores, JSON Lines exchange files and per-topic fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.functions.json import json_text_is_object, parse_complete_json
from tickframe.schemas import RAW_TRADES

# Written form of times in JSON Lines files: UTC, microseconds, literal 'Z'.
ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Read form: the trailing zone designator is parsed, so any session zone works.
ISO_WITH_ZONE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"


def _iso_utc(col: str):
    return F.date_format(F.to_utc_timestamp(F.col(col), F.current_timezone()), ISO_UTC_MICROS)


def append_raw(raw: DataFrame, path: str) -> None:
    """Append rows to a raw store as they are: no dedup, no rewrite of
    existing files, so a replayed load keeps both copies."""
    raw.write.mode("append").parquet(path)


def read_raw(spark: SparkSession, path: str, schema: StructType = RAW_TRADES) -> DataFrame:
    """Scan a raw store with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def write_raw_jsonl(raw: DataFrame, path: str) -> None:
    """Write raw rows as JSON Lines: ISO-8601 UTC times ending in 'Z' with
    microseconds, and the payload nested as a JSON object (not a string).

    A payload that is a JSON object is embedded as its own text, so it reads
    back unchanged but for line breaks, which become spaces; any other payload
    is stored as a JSON string.
    """
    head = F.to_json(
        F.struct(
            F.col("stream"),
            _iso_utc("event_ts").alias("event_ts"),
            _iso_utc("ingest_ts").alias("ingest_ts"),
        )
    )
    # An object's own text begins and ends with a brace; white space around it would be lost in a line.
    bare = F.col("payload").startswith("{") & F.col("payload").endswith("}")
    is_object = bare & json_text_is_object(parse_complete_json(F.col("payload")))
    as_string = F.regexp_extract(F.to_json(F.struct(F.col("payload").alias("p"))), r'^\{"p":(.*)\}$', 1)
    payload = F.when(is_object, F.translate("payload", "\r\n", "  ")).when(F.col("payload").isNotNull(), as_string)
    raw.select(head.alias("h"), payload.alias("p")).select(
        F.when(
            F.col("p").isNull(), F.col("h")
        ).otherwise(
            F.concat(F.expr("left(h, length(h) - 1)"), F.when(F.col("h") == "{}", F.lit("")).otherwise(F.lit(",")),
                     F.lit('"payload":'), F.col("p"), F.lit("}"))
        ).alias("value")
    ).write.mode("overwrite").text(path)


def read_raw_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines raw rows back; the nested payload returns as its JSON text."""
    lines = spark.read.schema("stream string, event_ts string, ingest_ts string, payload string").json(path)
    return lines.select(
        "stream",
        F.to_timestamp("event_ts", ISO_WITH_ZONE).alias("event_ts"),
        F.to_timestamp("ingest_ts", ISO_WITH_ZONE).alias("ingest_ts"),
        "payload",
    )


def publish_by_topic(messages: DataFrame, path: str) -> None:
    """Fan messages out to one folder per topic; each row is the message text
    unchanged, line breaks included, with no key and no order."""
    messages.select("topic", F.col("value")).write.mode("overwrite").partitionBy("topic").parquet(path)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """All topic folders read back as (topic, value)."""
    return spark.read.schema("value string, topic string").parquet(path).select("topic", "value")
