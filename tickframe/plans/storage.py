"""Storage jobs: partitioned trade layout and JSON Lines exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.market import MarketTables, _raw, build_trades
from tickframe.session import new_work_dir
from tickframe.sources.raw import read_raw_jsonl, write_raw_jsonl


def partition_report(trades: DataFrame) -> DataFrame:
    """One row per hour partition: trades and distinct symbols in it."""
    return trades.groupBy("hour_bucket").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("symbol").alias("n_symbols")
    )


def write_partitioned_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean trades partitioned by hour, read them back and report
    what each partition holds."""
    tables = MarketTables(new_work_dir(spark, "trades-layout"))
    return partition_report(build_trades(spark, _raw(spark, tables_dir), tables))


def raw_jsonl_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trades written as JSON Lines and read back."""
    path = new_work_dir(spark, "raw-jsonl")
    write_raw_jsonl(_raw(spark, tables_dir), path)
    return read_raw_jsonl(spark, path)
