"""Merge by key into a partitioned Parquet table.

A matched target row is replaced whole, new keys are inserted and nothing
is deleted.  Parquet has no row-level merge, so the merge is expressed as
DataFrame work: the kept target rows are an anti-join of the touched
partitions against the update keys, unioned with the updates, and written
back with dynamic partition overwrite so untouched partitions are never
rewritten.  A rerun with the same updates writes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickframe.session import new_work_dir
from tickframe.sources.layout import (
    TableLayout,
    clear_partition,
    overwrite_partitions,
    read_table_at,
    table_exists,
    with_partition_columns,
    write_table,
)


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not among the updates, plus every update."""
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def partition_values(df: DataFrame, layout: TableLayout) -> list[dict]:
    """Distinct partition values of ``df`` (one small row per partition)."""
    return [row.asDict() for row in df.select(*layout.partition_names).distinct().collect()]


def only_partitions(df: DataFrame, layout: TableLayout, values: list[dict]) -> DataFrame:
    """Rows of ``df`` in the listed partitions.

    A plain list of the first partition column's values prunes files; a join
    with the short list of partitions does the rest, so the plan stays small
    however many there are.
    """
    names = layout.partition_names
    first = {v[names[0]] for v in values}
    near = F.col(names[0]).isin([v for v in first if v is not None])
    if None in first:
        near = near | F.col(names[0]).isNull()
    schema = StructType([StructField(f"_{n}", dtype, True) for n, (_, dtype) in layout.partitions])
    listed = df.sparkSession.createDataFrame([tuple(v[n] for n in names) for v in values], schema)
    same = reduce(and_, (F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names))
    return df.filter(near).join(F.broadcast(listed), same, "left_semi")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def upsert_table(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    layout: TableLayout,
    keys_fix_partition: bool = False,
) -> None:
    """Merge ``updates`` into the table at ``path`` by ``keys``.

    ``keys_fix_partition`` says a key always lands in the same partition (a
    candle's key holds its bucket).  Otherwise a replaced row may sit in
    another partition than its update, and a key-only scan of the target
    finds those partitions so the old copy is removed too.
    """
    if not table_exists(spark, path, layout):
        write_table(updates, path, layout)
        return
    if keys_fix_partition:
        # Candle updates come from tables already written (trades or minute
        # candles), so reading them twice is cheaper than staging them.
        upd = with_partition_columns(updates.select(*layout.columns), layout)
    else:
        # Trade updates come from decoding raw rows and are read several times
        # below; materialise them once so that work is not repeated and a lost
        # executor cannot force a recompute from raw data.
        staged = new_work_dir(spark, "merge-updates")
        updates.select(*layout.columns).write.parquet(staged)
        upd = with_partition_columns(spark.read.schema(layout.schema).parquet(staged), layout)

    target = read_table_at(spark, path, layout, with_partitions=True)
    touched = partition_values(upd, layout)
    left = []
    if not keys_fix_partition:
        new_place = upd.select(*keys, *[F.col(n).alias(f"_u_{n}") for n in layout.partition_names])
        differs = ~reduce(and_, (F.col(n).eqNullSafe(F.col(f"_u_{n}")) for n in layout.partition_names))
        left = partition_values(target.select(*keys, *layout.partition_names).join(new_place, list(keys)).filter(differs), layout)
        touched += [v for v in left if v not in touched]
    if not touched:
        if not keys_fix_partition:
            remove_own_folder(spark, staged)
        return
    merged = merge_rows(only_partitions(target, layout, touched).select(*layout.columns), upd.select(*layout.columns), keys)
    overwrite_partitions(merged, path, layout)
    if left:
        # A partition whose every row moved to another partition received no
        # rows, so the overwrite left it as it was: clear it explicitly.
        after = only_partitions(read_table_at(spark, path, layout, with_partitions=True), layout, left)
        for v in partition_values(after.join(new_place, list(keys)).filter(differs), layout):
            clear_partition(spark, path, layout, v)
    if not keys_fix_partition:
        remove_own_folder(spark, staged)


def same_keys(keys: Sequence[str], other: str = "_key_"):
    """Null-safe equality of keys with the same columns under a prefix."""
    return reduce(and_, (F.col(k).eqNullSafe(F.col(f"{other}{k}")) for k in keys))


def replace_keys(
    spark: SparkSession, path: str, changed: DataFrame, updates: DataFrame, keys: Sequence[str], layout: TableLayout
) -> None:
    """Put ``updates`` in the place of all rows whose key is among ``changed``.

    A changed key without an update is removed. Keys must fix their partition;
    nulls are equal. Only partitions of changed keys are rewritten.
    """
    if not table_exists(spark, path, layout):
        write_table(updates, path, layout)
        return
    touched = partition_values(with_partition_columns(changed, layout), layout)
    if not touched:
        return
    gone = changed.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct()
    target = only_partitions(read_table_at(spark, path, layout, with_partitions=True), layout, touched)
    merged = target.select(*layout.columns).join(gone, same_keys(keys), "left_anti").unionByName(updates.select(*layout.columns))
    staged = new_work_dir(spark, "replaced-keys")
    write_table(merged, staged, layout)
    replace_partitions(spark, path, staged, touched, layout)
    remove_own_folder(spark, staged)


def replace_partitions(spark: SparkSession, path: str, source: str, values: list[dict], layout: TableLayout) -> None:
    """Give the listed partitions of the table at ``path`` the rows that the table at ``source`` has there."""
    if not values:
        return
    rows = only_partitions(read_table_at(spark, source, layout, with_partitions=True), layout, values)
    filled = {tuple(v[n] for n in layout.partition_names) for v in partition_values(rows, layout)}
    overwrite_partitions(rows.select(*layout.columns), path, layout)
    for v in values:
        if tuple(v[n] for n in layout.partition_names) not in filled:
            clear_partition(spark, path, layout, v)
