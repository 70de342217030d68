"""Builds that stop at failed checks."""

from __future__ import annotations

import pytest

from tickframe.operators.quality import TableChecks
from tickframe.plans.gates import Layer, build_layers, gated_build, in_order
from tickframe.plans.market import TABLE_NAMES, MarketTables, table_counts
from tickframe.session import new_work_dir

from tests.builders import raw_trades


def test_a_failed_check_stops_everything_behind_it(spark):
    built = []

    def layer(name, needs, values, unique=()):
        def build():
            built.append(name)
            return spark.createDataFrame([(v,) for v in values], "a int")

        return Layer(needs, build, TableChecks(name, ("a",), unique))

    layers = {
        "report": layer("report", ("candles", "symbols"), [1]),
        "candles": layer("candles", ("trades",), [1]),
        "trades": layer("trades", ("raw",), [1, 1, 2, None], ("a",)),
        "raw": layer("raw", (), [1, 2]),
        "symbols": layer("symbols", ("raw",), []),
    }
    found = build_layers(layers, "all")
    assert built == ["raw", "trades", "symbols"]
    assert {n: m and (m.n_rows, m.n_failed) for n, m in found.items()} == {
        "raw": (2, 0), "trades": (4, 2), "symbols": (0, 0), "candles": None, "report": None,
    }
    assert all(build_layers(layers, "none").values())
    with pytest.raises(ValueError):
        build_layers(layers, "some")


def test_layers_that_need_each_other_are_refused():
    checks = TableChecks("x", ())
    with pytest.raises(ValueError):
        in_order({"a": Layer(("b",), lambda: None, checks), "b": Layer(("a",), lambda: None, checks)})


def test_stopped_tables_keep_what_they_held(spark):
    day = "2025-12-03 "
    good = raw_trades(spark, [("AAA", i, "5", "1", f"{day}12:0{i}:00", f"{day}12:0{i}:01") for i in range(5)])
    tables = MarketTables(new_work_dir(spark, "gates"))
    assert all(r.built for r in gated_build(spark, good, tables, "all").collect())
    before = {r.name: r.n_rows for r in table_counts(spark, tables).collect()}
    bad = good.unionByName(raw_trades(spark, [(None, 9, "5", "1", f"{day}13:00:00", f"{day}13:00:01"), ("AAA", 8, "5", "1", f"{day}13:00:00", f"{day}13:00:01")]))
    report = {r.model: (r.built, r.n_rows, r.failed_checks) for r in gated_build(spark, bad, tables, "all").collect()}
    assert report == {"raw": (True, 7, 0), "staging": (True, 7, 1)} | {n: (False, None, None) for n in TABLE_NAMES}
    assert {r.name: r.n_rows for r in table_counts(spark, tables).collect()} == before
    gated_build(spark, bad, tables, "none")
    assert {r.name: r.n_rows for r in table_counts(spark, tables).collect()}["trades"] == before["trades"] + 1
    kept = spark.read.parquet(f"{tables.checks}_by_gate")
    assert kept.filter("gate = 'all'").count() == 69 + 10 and kept.filter("gate = 'none' and not passed").count() == 1
