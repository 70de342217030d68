"""Partitioned Parquet tables of clean trades and candles.

Trades are laid out by UTC hour of ``event_ts`` (``event_date``/``event_hour``
folders) and candles by UTC day of ``bucket_ts`` (``bucket_date``), both
sorted by symbol and time inside each file so that Parquet statistics skip
row groups of other symbols.  Partition values are dates and integers, which
read back the same in any session time zone.

Writes use a rebalance on the partition columns: adaptive execution splits
a busy hour over several tasks and packs quiet hours together, so file sizes
stay even when one symbol or burst dominates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from tickframe.functions.times import hour_of_day, unix_day_date
from tickframe.schemas import CANDLES, CLEAN_TRADES


@dataclass(frozen=True)
class TableLayout:
    """Columns, partition columns and clustering of one table."""

    schema: StructType
    partitions: tuple[tuple[str, object], ...]
    cluster_by: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)

    @property
    def partition_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.partitions)

    def partition_exprs(self) -> dict[str, Column]:
        return {name: build() for name, (build, _) in self.partitions}

    def read_schema(self) -> StructType:
        """Stored columns plus typed partition columns (types come from here,
        not from inference on folder names)."""
        fields = [f for f in self.schema.fields if f.name not in self.partition_names]
        fields += [StructField(name, dtype, True) for name, (_, dtype) in self.partitions]
        return StructType(fields)


TRADES_LAYOUT = TableLayout(
    schema=CLEAN_TRADES,
    partitions=(
        ("event_date", (lambda: unix_day_date(F.col("event_ts")), DateType())),
        ("event_hour", (lambda: hour_of_day(F.col("event_ts")), IntegerType())),
    ),
    cluster_by=("symbol", "event_ts", "trade_id"),
)

# The same table with the payload of each trade, which settles ties between copies that
# arrive in different batches. Readers of the clean trades don't see it.
TRADES_WITH_PAYLOAD_LAYOUT = TableLayout(
    schema=StructType([*CLEAN_TRADES.fields, StructField("payload", StringType(), True)]),
    partitions=TRADES_LAYOUT.partitions,
    cluster_by=TRADES_LAYOUT.cluster_by,
)

CANDLES_LAYOUT = TableLayout(
    schema=CANDLES,
    partitions=(("bucket_date", (lambda: unix_day_date(F.col("bucket_ts")), DateType())),),
    cluster_by=("symbol", "bucket_ts"),
)


def with_partition_columns(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Rows with the layout's partition columns computed."""
    return df.withColumns(layout.partition_exprs())


def _arranged(df: DataFrame, layout: TableLayout) -> DataFrame:
    parts = list(layout.partition_names)
    rows = with_partition_columns(df.select(*layout.columns), layout)
    return rows.hint("rebalance", *parts).sortWithinPartitions(*parts, *layout.cluster_by)


def write_table(df: DataFrame, path: str, layout: TableLayout) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    _arranged(df, layout).write.mode("overwrite").partitionBy(*layout.partition_names).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, layout: TableLayout) -> None:
    """Rewrite only the partitions ``df`` has rows for; others stay untouched."""
    (
        _arranged(df, layout)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*layout.partition_names)
        .parquet(path)
    )


def append_table(df: DataFrame, path: str, layout: TableLayout) -> None:
    """Add ``df`` to the table without touching existing files."""
    _arranged(df, layout).write.mode("append").partitionBy(*layout.partition_names).parquet(path)


def read_table_at(spark: SparkSession, path: str, layout: TableLayout, with_partitions: bool = False) -> DataFrame:
    """The table at ``path`` in its declared column order."""
    df = spark.read.schema(layout.read_schema()).parquet(path)
    cols = list(layout.columns)
    if with_partitions:
        cols += [c for c in layout.partition_names if c not in cols]
    return df.select(*cols)


def table_exists(spark: SparkSession, path: str, layout: TableLayout) -> bool:
    """Whether a table has been written at ``path``."""
    try:
        spark.read.schema(layout.read_schema()).parquet(path).schema
        return True
    except AnalysisException:
        return False


def latest_micros_in(spark: SparkSession, path: str, layout: TableLayout, ts: str) -> int | None:
    """Greatest ``ts`` in the table, in epoch microseconds (None when empty).

    The partition columns are derived from ``ts``, so the greatest value lies
    in the newest non-null partition: the partition columns are aggregated
    first (Parquet returns them without decoding any column), then ``ts`` is
    read from that one partition only.
    """
    df = read_table_at(spark, path, layout, with_partitions=True)
    names = list(layout.partition_names)
    newest = (
        df.select(*names)
        .filter(F.col(names[0]).isNotNull())
        .agg(F.max(F.struct(*names)).alias("p"))
        .first()["p"]
    )
    if newest is None:
        return None
    match = F.lit(True)
    for name in names:
        match = match & (F.col(name) == F.lit(newest[name]))
    return df.filter(match).agg(F.unix_micros(F.max(ts))).first()[0]


def since_in_table(df: DataFrame, layout: TableLayout, ts: str, cutoff_micros: int | None) -> DataFrame:
    """Rows of a table read with its partition columns whose ``ts`` is at or
    after the cutoff; the cutoff's partition bound prunes older partitions."""
    if cutoff_micros is None:
        return df
    bound = F.timestamp_micros(F.lit(cutoff_micros))
    first_day = unix_day_date(bound)
    day_col = layout.partition_names[0]
    return df.filter((F.col(day_col) >= first_day) & (F.col(ts) >= bound))


_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_path(path: str, layout: TableLayout, values: dict) -> str:
    """Folder of one partition (dates and integers need no escaping)."""
    parts = [f"{name}={_NULL_PARTITION if values[name] is None else values[name]}" for name in layout.partition_names]
    return "/".join([path.rstrip("/"), *parts])


def clear_partition(spark: SparkSession, path: str, layout: TableLayout, values: dict) -> None:
    """Overwrite one partition with no rows (a merge moved all its rows away)."""
    stored = [f for f in layout.schema.fields if f.name not in layout.partition_names]
    empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stored])
    empty.write.mode("overwrite").parquet(partition_path(path, layout, values))
