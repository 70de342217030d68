"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table splits into many partitions on its own and is returned
    untouched; a table stored as one or two row groups would otherwise run
    all its per-row work (JSON decoding) in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Scan a Parquet table with its declared schema (nothing is inferred)."""
    declared = schema if schema is not None else TABLE_SCHEMAS[name]
    return spread_small_input(spark.read.schema(declared).parquet(table_path(tables_dir, name)))


def stream_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` for a file stream source.

    File stream sources list a folder; a glob on the table's own path lets
    them read a table stored as one file as well as a folder of files.
    """
    return f"{table_path(tables_dir, name)}*"
