"""Tables and shared storage of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import new_work_dir
from tickframe.sources.tables import spread_small_input, table_path

#: Spark's setting for deleting shuffle files when the query that made them ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting for the most bytes that one batch of rows takes on its way to Python.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """From now on, send rows to Python about 2 MB at a time instead of up to 64 MB.

    Each running task holds its batch in the executor's JVM and in its Python
    worker, and neither gives all of that memory back. Results don't depend on it.
    """
    spark.conf.set(BATCH_BYTES, str(2 << 20))


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one corpus table, spread over all cores when it is small."""
    return spread_small_input(spark.read.parquet(table_path(tables_dir, name)))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: what follows reads files that survive a lost executor.
    The shuffle files behind the table are of no more use then, and are deleted at once.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, label), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fold(column: str, parts: int):
    """A fixed share of rows by checksum of their id: 0 to ``parts`` - 1."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts
