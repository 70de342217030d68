"""Builds that stop where a check fails.

Every layer names the layers it is built from. They are built in that order,
and each is checked before anything is built from it. Behind a closed gate
nothing is written, so the tables there keep what an earlier build left.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.quality import Measured, TableChecks, measure
from tickframe.operators.trades import stage_trades
from tickframe.plans.market import (
    RAW_CHECKS,
    STAGING_CHECKS,
    TRADES_CHECKS,
    WIDTHS,
    MarketTables,
    _raw,
    build_candle_table,
    build_trades,
    candle_checks,
)
from tickframe.schemas import ROLLUP_WIDTHS
from tickframe.session import new_work_dir

LOG = logging.getLogger(__name__)

#: Gates of a build: report failed checks only, or stop what depends on a layer with any failed check.
GATES = ("none", "all")


@dataclass(frozen=True)
class Layer:
    """One step of a build: what it needs, how it is made and what must hold for it.

    ``build`` writes the layer if it is a table, and returns it.
    """

    needs: tuple[str, ...]
    build: Callable[[], DataFrame]
    checks: TableChecks


def in_order(layers: Mapping[str, Layer]) -> list[str]:
    """Names of the layers, each after those it needs; an error if they need each other in a circle."""
    order: list[str] = []
    while len(order) < len(layers):
        ready = [name for name, layer in layers.items() if name not in order and set(layer.needs) <= set(order)]
        if not ready:
            raise ValueError(f"layers need each other or an unknown layer: {sorted(set(layers) - set(order))}")
        order += ready
    return order


def build_layers(layers: Mapping[str, Layer], gate: str) -> dict[str, Measured | None]:
    """Build and check every layer in order; None for those that a failed check stopped.

    Under gate 'all' a layer with a failed check stops all that need it,
    directly or through others. Every failed check is logged.
    """
    if gate not in GATES:
        raise ValueError(f"unknown gate {gate!r}, expected one of {GATES}")
    found: dict[str, Measured | None] = {}
    for name in in_order(layers):
        layer = layers[name]
        if gate == "all" and any(found[n] is None or found[n].n_failed for n in layer.needs):
            LOG.warning("%s is not built: a check failed in a layer it needs", name)
            found[name] = None
            continue
        found[name] = measure(layer.build(), layer.checks)
        for model, check, columns, failures in found[name].results:
            if failures:
                LOG.warning("check failed: %s %s(%s) found %d rows", model, check, columns, failures)
    return found


def market_layers(spark: SparkSession, raw: DataFrame, tables: MarketTables) -> dict[str, Layer]:
    """The layers from raw trades to the five candle tables."""
    layers = {
        "raw": Layer((), lambda: raw, RAW_CHECKS),
        "staging": Layer(("raw",), lambda: stage_trades(raw), STAGING_CHECKS),
        "trades": Layer(("staging",), lambda: build_trades(spark, raw, tables), TRADES_CHECKS),
    }
    for width in WIDTHS:
        needs = ("ohlcv_1m",) if width in ROLLUP_WIDTHS else ("trades",)
        layers[f"ohlcv_{width}"] = Layer(needs, lambda w=width: build_candle_table(spark, tables, w), candle_checks(width))
    return layers


RESULTS = "gate string, model string, check string, columns string, failures bigint, passed boolean"


def gated_build(spark: SparkSession, raw: DataFrame, tables: MarketTables, gate: str = "all") -> DataFrame:
    """Build the market tables layer by layer under a gate.

    Adds the result of every check that ran to the table of checks. Returns one
    row per layer: gate, model, built, n_rows and failed_checks, the last two
    null for a layer that was stopped.
    """
    found = build_layers(market_layers(spark, raw, tables), gate)
    results = [(gate, *r, r[-1] == 0) for m in found.values() if m for r in m.results]
    spark.createDataFrame(results, RESULTS).coalesce(1).write.mode("append").parquet(f"{tables.checks}_by_gate")
    rows = [(gate, name, m is not None, m and m.n_rows, m and m.n_failed) for name, m in found.items()]
    return spark.createDataFrame(rows, "gate string, model string, built boolean, n_rows bigint, failed_checks bigint")


def market_gated_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two full builds of the same tables: one that only reports failed checks, and one that stops at them."""
    raw = _raw(spark, tables_dir)
    tables = MarketTables(new_work_dir(spark, "gated"))
    return gated_build(spark, raw, tables, "none").unionByName(gated_build(spark, raw, tables, "all"))
