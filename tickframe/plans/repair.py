"""Repair of tables that incremental runs left behind the raw data.

A run with a lookback never sees trades that arrive later than it. The repair
rebuilds the clean trades beside the stored table, compares both hour by hour
by digests that do not depend on the order of rows, and rewrites only the hours
that differ. The candle tables follow day by day in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.candles import ohlcv, rollup_ohlcv
from tickframe.operators.trades import clean_trades
from tickframe.plans.layers import refresh_market_layers
from tickframe.plans.market import MarketTables, read_candles, read_trades
from tickframe.schemas import ROLLUP_WIDTHS
from tickframe.session import new_work_dir
from tickframe.sources.layout import CANDLES_LAYOUT, TRADES_LAYOUT, TableLayout, read_table_at, table_exists, write_table
from tickframe.sources.upsert import remove_own_folder, replace_partitions, same_keys


def partition_digests(table: DataFrame, layout: TableLayout) -> DataFrame:
    """Rows and a digest of the contents of each partition.

    Equal sets of rows give equal digests in any order. Null flags are hashed
    along, since a hash passes over nulls.
    """
    columns = [F.col(c) for c in layout.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return table.groupBy(*layout.partition_names).agg(
        F.count(F.lit(1)).alias("n_rows"), F.struct(F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).alias("digest")
    )


def repair_table(spark: SparkSession, rebuilt: DataFrame, path: str, layout: TableLayout) -> DataFrame:
    """Make the table at ``path`` equal to ``rebuilt``, rewriting only partitions that differ.

    Returns one row per partition that has rows before or after: its partition
    columns, ``n_before``, ``n_after`` and ``changed``.
    """
    work = new_work_dir(spark, "repair")
    fresh, report = f"{work}/table", f"{work}/report"
    write_table(rebuilt, fresh, layout)
    names = layout.partition_names
    after = partition_digests(read_table_at(spark, fresh, layout, with_partitions=True), layout)
    if table_exists(spark, path, layout):
        before = partition_digests(read_table_at(spark, path, layout, with_partitions=True), layout)
    else:
        before = after.limit(0)
    before = before.select(*[F.col(n).alias(f"_key_{n}") for n in names], F.col("n_rows").alias("n_before"), F.col("digest").alias("_old"))
    compared = after.join(before, same_keys(names), "full").select(
        *[F.coalesce(n, f"_key_{n}").alias(n) for n in names],
        F.coalesce("n_before", F.lit(0)).alias("n_before"),
        F.coalesce("n_rows", F.lit(0)).alias("n_after"),
        (~(F.col("n_before").eqNullSafe(F.col("n_rows")) & F.col("_old").eqNullSafe(F.col("digest")))).alias("changed"),
    )
    # Written before the table changes, since the comparison reads it. One row per partition.
    compared.coalesce(1).write.parquet(report)
    found = spark.read.parquet(report)
    changed = [r.asDict() for r in found.where("changed").select(*names).collect()]
    replace_partitions(spark, path, fresh, changed, layout)
    remove_own_folder(spark, fresh)
    return found


def repair_late_hours(spark: SparkSession, raw: DataFrame, tables: MarketTables) -> DataFrame:
    """Bring the clean trades and all candle tables to what a full build of ``raw`` gives.

    Returns one row per hour of trades: ``hour_bucket``, ``n_before``, ``n_after`` and
    ``changed``. A second run over the same rows finds no changed hour.
    """
    hours = repair_table(spark, clean_trades(raw), tables.trades, TRADES_LAYOUT)
    repair_table(spark, ohlcv(read_trades(spark, tables), "1m"), tables.candles("1m"), CANDLES_LAYOUT)
    for width in ROLLUP_WIDTHS:
        repair_table(spark, rollup_ohlcv(read_candles(spark, tables, "1m"), width), tables.candles(width), CANDLES_LAYOUT)
    refresh_market_layers(spark, tables)
    hour = F.timestamp_seconds(F.unix_date("event_date").cast("long") * 86400 + F.col("event_hour") * 3600)
    return hours.select(hour.alias("hour_bucket"), "n_before", "n_after", "changed")
