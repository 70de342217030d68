"""Publishing layers and the per-micro-batch market refresh."""

from __future__ import annotations

from tickframe.operators.candles import ohlcv
from tickframe.operators.trades import STAGED_COLUMNS, clean_trades, stage_trades
from tickframe.plans import layers
from tickframe.plans.market import WIDTHS
from tickframe.sources.tables import read_table


def test_layers_are_published_in_their_namespaces(spark, tables_dir):
    listed = {(r.layer, r.name): r for r in layers.published_layers(spark, tables_dir).collect()}
    assert set(listed) == {
        ("bronze", "raw_trades"),
        ("staging", "staged_trades"),
        ("silver", "trades"),
        *[("gold", f"ohlcv_{w}") for w in WIDTHS],
    }
    assert listed[("staging", "staged_trades")].kind == "view"
    # Each published table holds what its files hold.
    trades = clean_trades(read_table(spark, tables_dir, "raw_trades"))
    assert listed[("silver", "trades")].n_rows == trades.count() > 0
    assert listed[("gold", "ohlcv_1m")].n_rows == ohlcv(trades, "1m").count() > 0
    namespaces = {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()}
    assert {"bronze", "staging", "silver", "gold"} <= namespaces
    raw = read_table(spark, tables_dir, "raw_trades")
    view = spark.table("staging.staged_trades").select(*STAGED_COLUMNS)
    staged = stage_trades(raw).select(*STAGED_COLUMNS)
    assert view.exceptAll(staged).count() == 0 and staged.exceptAll(view).count() == 0
