"""Golden cases: latest-copy dedup, ties, bucket edges, invalid rows and the
global lookback cutoff, on a hand-built set of trades."""

from __future__ import annotations

import pytest

from tickframe.operators.candles import ohlcv, rollup_ohlcv
from tickframe.operators.trades import clean_from_valid, clean_trades, stage_trades, valid_trades
from tickframe.plans.market import MarketTables, build_candles, build_trades, read_candles, read_trades, refresh_candles, refresh_trades
from tickframe.session import new_work_dir

from tests.builders import at, dec, raw_trades

D = "2025-12-03 "
BATCH_1 = [
    ("AAA", 1, "100", "1", D + "12:00:05", D + "12:00:06"),
    ("AAA", 2, "105", "2", D + "12:00:20", D + "12:00:21"),
    ("AAA", 2, "106", "2", D + "12:00:20", D + "12:00:30", True),
    ("AAA", 3, "99", "0.5", D + "12:00:59.999", D + "12:01:00.100"),
    ("AAA", 4, "101", "1.5", D + "12:00:59.999", D + "12:01:00.200"),
    ("AAA", 5, "102", "1", D + "12:01:00", D + "12:01:00.300"),
    ("AAA", 5, "0", "1", D + "12:01:00", D + "12:01:10"),
    ("AAA", 6, "103", "0", D + "12:01:30", D + "12:01:31"),
    (None, 7, "50", "1", D + "12:01:40", D + "12:01:41"),
    ("AAA", 8, "110", "3", D + "12:05:00", D + "12:05:01"),
    ("BBB", 1, "10", "4", D + "12:00:10", D + "12:00:11"),
]
BATCH_2 = [
    ("AAA", 9, "98", "1", D + "11:55:00", D + "12:06:00"),
    ("AAA", 10, "97", "1", D + "11:54:59.999", D + "12:06:01"),
    ("BBB", 2, "11", "1", D + "11:52:00", D + "12:06:02"),
    ("AAA", 1, "100.5", "1", D + "12:00:05", D + "12:06:03", True),
]


def candle_rows(df):
    return sorted(
        (r.symbol, r.bucket_ts, r.open, r.high, r.low, r.close, r.volume, r.n_trades) for r in df.collect()
    )


def c(symbol, minute, o, h, lo, cl, v, n):
    return (symbol, at(D + minute).replace(tzinfo=None), dec(o), dec(h), dec(lo), dec(cl), dec(v), n)


@pytest.fixture()
def batch_1(spark):
    return raw_trades(spark, BATCH_1)


def test_clean_trades_keep_latest_valid_copy(spark, batch_1):
    rows = {(r.symbol, r.trade_id): r for r in clean_trades(batch_1).collect()}
    assert set(rows) == {("AAA", 1), ("AAA", 2), ("AAA", 3), ("AAA", 4), ("AAA", 5), ("AAA", 8), ("BBB", 1)}
    assert rows[("AAA", 2)].price == dec("106")
    assert rows[("AAA", 5)].price == dec("102")
    assert rows[("AAA", 3)].minute_bucket == at(D + "12:00:00").replace(tzinfo=None)
    assert rows[("AAA", 5)].minute_bucket == at(D + "12:01:00").replace(tzinfo=None)
    assert rows[("AAA", 8)].hour_bucket == at(D + "12:00:00").replace(tzinfo=None)


def test_candles_of_golden_batch(spark, batch_1):
    m1 = ohlcv(clean_trades(batch_1), "1m")
    assert candle_rows(m1) == sorted(
        [
            c("AAA", "12:00:00", "100", "106", "99", "101", "5", 4),
            c("AAA", "12:01:00", "102", "102", "102", "102", "1", 1),
            c("AAA", "12:05:00", "110", "110", "110", "110", "3", 1),
            c("BBB", "12:00:00", "10", "10", "10", "10", "4", 1),
        ]
    )
    assert candle_rows(rollup_ohlcv(m1, "5m")) == sorted(
        [
            c("AAA", "12:00:00", "100", "106", "99", "102", "6", 5),
            c("AAA", "12:05:00", "110", "110", "110", "110", "3", 1),
            c("BBB", "12:00:00", "10", "10", "10", "10", "4", 1),
        ]
    )
    fifteen = [
        c("AAA", "12:00:00", "100", "110", "99", "110", "9", 6),
        c("BBB", "12:00:00", "10", "10", "10", "10", "4", 1),
    ]
    assert candle_rows(rollup_ohlcv(m1, "15m")) == sorted(fifteen)
    assert candle_rows(rollup_ohlcv(m1, "1h")) == sorted(fifteen)
    day = [(s, at(D + "00:00:00").replace(tzinfo=None), *rest) for s, _, *rest in fifteen]
    assert candle_rows(rollup_ohlcv(m1, "1d")) == sorted(day)


def test_incremental_run_applies_global_cutoff(spark):
    tables = MarketTables(new_work_dir(spark, "golden"))
    first = raw_trades(spark, BATCH_1)
    both = raw_trades(spark, BATCH_1 + BATCH_2)
    trades = build_trades(spark, first, tables)
    build_candles(spark, trades, tables)
    refresh_trades(spark, both, tables)
    refresh_candles(spark, tables)
    after = {(r.symbol, r.trade_id): r for r in read_trades(spark, tables).collect()}
    assert len(after) == 8
    assert ("AAA", 9) in after and ("AAA", 10) not in after and ("BBB", 2) not in after
    assert after[("AAA", 1)].price == dec("100.5")
    minutes = candle_rows(read_candles(spark, tables, "1m"))
    assert len(minutes) == 5
    opening = [r for r in minutes if r[0] == "AAA" and r[1] == at(D + "12:00:00").replace(tzinfo=None)]
    assert opening[0][2] == dec("100.5")
    assert clean_trades(both).count() == 10


def test_refresh_is_idempotent(spark):
    tables = MarketTables(new_work_dir(spark, "golden-rerun"))
    both = raw_trades(spark, BATCH_1 + BATCH_2)
    build_trades(spark, raw_trades(spark, BATCH_1), tables)
    refresh_trades(spark, both, tables)
    once = sorted(tuple(r) for r in read_trades(spark, tables).collect())
    refresh_trades(spark, both, tables)
    assert sorted(tuple(r) for r in read_trades(spark, tables).collect()) == once


def test_refresh_from_valid_rows_leaves_old_loads_out(spark):
    tables = MarketTables(new_work_dir(spark, "golden-valid"))
    raw = raw_trades(spark, BATCH_1 + BATCH_2 + [("AAA", 11, "99", "1", D + "12:30:00", D + "12:30:01")])
    build_trades(spark, raw, tables)
    later = raw.unionByName(raw_trades(spark, [("AAA", 11, "98", "1", D + "12:30:00", D + "12:31:00", True)]))
    read = []

    def clean(rows):
        read.append(rows.count())
        return clean_from_valid(rows)

    refresh_trades(spark, valid_trades(stage_trades(later, keep_payload=True)), tables, clean=clean)
    assert read == [2]
    after = {(r.symbol, r.trade_id): r.price for r in read_trades(spark, tables).collect()}
    assert len(after) == 11 and after[("AAA", 11)] == dec("98")


def test_empty_target_counts_as_first_run(spark):
    tables = MarketTables(new_work_dir(spark, "golden-empty"))
    build_trades(spark, raw_trades(spark, BATCH_1).limit(0), tables)
    refresh_trades(spark, raw_trades(spark, BATCH_1 + BATCH_2), tables)
    assert read_trades(spark, tables).count() == 10


def test_incremental_rerun_changes_nothing(spark):
    from tickframe.plans.market import WIDTHS, full_refresh, incremental_run

    tables = MarketTables(new_work_dir(spark, "golden-scheduled"))
    both = raw_trades(spark, BATCH_1 + BATCH_2)
    full_refresh(spark, raw_trades(spark, BATCH_1), tables)
    incremental_run(spark, both, tables)

    def snapshot():
        out = {"trades": sorted(map(tuple, read_trades(spark, tables).collect()))}
        for w in WIDTHS:
            out[w] = sorted(map(tuple, read_candles(spark, tables, w).collect()))
        return out

    first = snapshot()
    checks = incremental_run(spark, both, tables)
    assert snapshot() == first
    assert checks.count() == 69
    status = spark.read.parquet(tables.run_status).first()
    assert status.n_failed == checks.filter("NOT passed").count()
