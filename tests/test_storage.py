"""Partitioned tables, merges, raw stores and exchange files."""

from __future__ import annotations

import os

from tickframe.operators.trades import clean_trades
from tickframe.plans.market import MarketTables, build_trades, read_trades
from tickframe.session import new_work_dir
from tickframe.sources.layout import TRADES_LAYOUT
from tickframe.sources.raw import append_raw, read_raw, read_raw_jsonl, write_raw_jsonl
from tickframe.sources.upsert import upsert_table

from tests.builders import raw_trades

D = "2025-12-03 "


def _files(root):
    out = {}
    for folder, _, names in os.walk(root.removeprefix("file:")):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(folder, n)] = os.path.getmtime(os.path.join(folder, n))
    return out


def test_moved_trade_leaves_its_old_partition(spark):
    tables = MarketTables(new_work_dir(spark, "moved"))
    start = raw_trades(spark, [
        ("AAA", 1, "10", "1", D + "10:15:00", D + "10:15:01"),
        ("AAA", 2, "11", "1", D + "11:15:00", D + "11:15:01"),
        ("BBB", 1, "12", "1", D + "12:15:00", D + "12:15:01"),
    ])
    build_trades(spark, start, tables)
    untouched = {p: t for p, t in _files(tables.trades).items() if "event_hour=12" in p}
    # A correction of AAA 1 dated in another hour moves it out of hour 10.
    update = clean_trades(raw_trades(spark, [("AAA", 1, "10.5", "1", D + "11:30:00", D + "11:31:00")]))
    upsert_table(spark, tables.trades, update, ("symbol", "trade_id"), TRADES_LAYOUT)
    rows = {(r.symbol, r.trade_id): r for r in read_trades(spark, tables).collect()}
    assert len(rows) == 3 and str(rows[("AAA", 1)].price) == "10.500000000"
    hours = {r.event_hour for r in spark.read.parquet(tables.trades).select("event_hour").collect()}
    assert hours == {11, 12}
    assert {p: t for p, t in _files(tables.trades).items() if "event_hour=12" in p} == untouched
    upsert_table(spark, tables.trades, update, ("symbol", "trade_id"), TRADES_LAYOUT)
    assert sorted(map(tuple, read_trades(spark, tables).collect())) == sorted(map(tuple, rows.values()))


def test_append_keeps_replayed_copies(spark):
    store = f"{new_work_dir(spark, 'append')}/raw"
    raw = raw_trades(spark, [("AAA", 1, "10", "1", D + "10:15:00", D + "10:15:01")] * 2)
    append_raw(raw, store)
    append_raw(raw, store)
    assert read_raw(spark, store).count() == 4


def test_jsonl_round_trip_keeps_text_and_nulls(spark):
    path = new_work_dir(spark, "jsonl")
    raw = raw_trades(spark, [("AAA", 1, "10", "1", D + "10:15:00.123456", D + "10:15:01", True)])
    # A made-up row with null times and a payload that is not JSON.
    odd = spark.createDataFrame([("x@trade", None, None, "not json")], raw.schema)
    both = raw.unionByName(odd)
    write_raw_jsonl(both, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert any('"payload":{"stream"' in line and 'Z"' in line for line in lines)
    back = read_raw_jsonl(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, both.collect()), key=str)
