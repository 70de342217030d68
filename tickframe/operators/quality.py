"""Declarative data checks: not-null counts and unique keys.

A check fails when it finds any violating row.  Every check of a table is
an aggregate, so one pass computes all its not-null counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and its ``null_count`` (zero included)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values on more than one row, with ``n_rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


@dataclass(frozen=True)
class TableChecks:
    """The checks declared for one model: not-null columns and an optional key."""

    model: str
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()


def check_results(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Results of one model's checks: model, check, columns, failures, passed."""
    parts = []
    if checks.not_null:
        parts.append(
            check_not_null(df, checks.not_null).select(
                F.lit(checks.model).alias("model"),
                F.lit("not_null").alias("check"),
                F.col("column_name").alias("columns"),
                F.col("null_count").alias("failures"),
            )
        )
    if checks.unique:
        dup = check_unique(df, checks.unique).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(
            dup.select(
                F.lit(checks.model).alias("model"),
                F.lit("unique").alias("check"),
                F.lit(",".join(checks.unique)).alias("columns"),
                "failures",
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def run_checks(tables: Sequence[tuple[DataFrame, TableChecks]]) -> DataFrame:
    """All check results of a suite in one DataFrame."""
    return reduce(DataFrame.unionByName, [check_results(df, checks) for df, checks in tables])


@dataclass(frozen=True)
class Measured:
    """What one look at a table found: its rows, and the failures of each check in declared order."""

    n_rows: int
    results: tuple[tuple[str, str, str, int], ...]

    @property
    def n_failed(self) -> int:
        """Checks, not rows, that failed."""
        return sum(failures > 0 for *_, failures in self.results)


def measure(df: DataFrame, checks: TableChecks) -> Measured:
    """Count the rows of a table and the violations of its checks.

    Rows and nulls take one pass; only these counts reach the driver.
    """
    nulls = [F.count_if(F.col(c).isNull()) for c in checks.not_null]
    n_rows, *found = df.agg(F.count(F.lit(1)), *nulls).first()
    results = [(checks.model, "not_null", c, n) for c, n in zip(checks.not_null, found, strict=True)]
    if checks.unique:
        results.append((checks.model, "unique", ",".join(checks.unique), check_unique(df, checks.unique).count()))
    return Measured(n_rows, tuple(results))


def failed_checks(results: DataFrame) -> DataFrame:
    """Checks that found violations."""
    return results.filter(~F.col("passed"))
