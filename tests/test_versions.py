"""Candle versions against candles built anew from the trades loaded by each time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tickframe.operators.candles import CANDLE_COLUMNS
from tickframe.operators.versions import candle_versions
from tickframe.plans.market import ohlcv_1m, point_in_time_candles

from tests.builders import UTC, at, raw_trades, trade_payload

START = dt.datetime(2025, 12, 3, 12, 0)


def candles_known(rows, now):
    """The minute candles of the trades loaded up to ``now``, in plain Python."""
    latest = {}
    for symbol, trade_id, price, qty, event, load in rows:
        if load <= now and Decimal(price) > 0 and Decimal(qty) > 0:
            copy = (load, event, trade_payload(symbol, trade_id, price, qty, at(event)), Decimal(price), Decimal(qty))
            latest[symbol, trade_id] = max(copy, latest.get((symbol, trade_id), copy))
    minutes = {}
    for (symbol, trade_id), (_, event, _, price, qty) in latest.items():
        minutes.setdefault((symbol, event[:16]), []).append((event, trade_id, price, qty))
    candles = {}
    for key, trades in minutes.items():
        trades.sort()
        prices = [t[2] for t in trades]
        candles[key] = (prices[0], max(prices), min(prices), prices[-1], sum(t[3] for t in trades), len(trades))
    return candles


def test_versions_equal_candles_of_the_trades_loaded_by_then(spark):
    # Made-up trades: few ids, so that most are repeated, corrected or moved to another minute.
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        event = START + dt.timedelta(seconds=rng.choice([0, 10, 10, 50, 60, 70, 130]))
        load = START + dt.timedelta(seconds=rng.randint(200, 280))
        price, qty = rng.choice(["0", "1.5", "2", "2", "99999999999999999999.000000001"]), rng.choice(["0", "1", "1", "0.5"])
        rows.append((rng.choice("AAB"), rng.randint(1, 25), price, qty, str(event), str(load)))
    rows += rows[:50]
    versions = candle_versions(raw_trades(spark, rows)).collect()

    for second in range(199, 282):
        now = START + dt.timedelta(seconds=second)
        held = [
            v for v in versions
            if v.known_from <= now and (v.known_to is None or now < v.known_to)
        ]
        got = {(v.symbol, str(v.bucket_ts)[:16]): tuple(v)[4:] for v in held}
        assert len(got) == len(held)
        assert got == candles_known(rows, str(now))

    by_candle = {}
    for v in sorted(versions, key=lambda v: v.known_from):
        last = by_candle.get((v.symbol, v.bucket_ts))
        assert last is None or last.known_to < v.known_from or tuple(last)[4:] != tuple(v)[4:]
        by_candle[v.symbol, v.bucket_ts] = v


def test_trades_without_a_time_and_no_trades(spark):
    load = dt.datetime(2025, 12, 3, 13, 0, tzinfo=UTC)
    payload = trade_payload("AAA", 1, "2", "3", load)
    raw = spark.createDataFrame([("aaa@trade", None, load, payload)] * 2, raw_trades(spark, [("A", 1, 1, 1, str(START), str(START))]).schema)
    (only,) = candle_versions(raw).collect()
    assert (only.symbol, only.bucket_ts, only.known_to, only.close, only.n_trades) == ("AAA", None, None, 2, 1)
    assert candle_versions(raw.limit(0)).count() == 0


def test_what_still_stands_are_the_minute_candles(spark, tables_dir):
    standing = point_in_time_candles(spark, tables_dir).filter("known_to is null").select(*CANDLE_COLUMNS)
    candles = ohlcv_1m(spark, tables_dir).select(*CANDLE_COLUMNS)
    assert standing.count() == candles.count() > 0
    assert standing.exceptAll(candles).count() == 0
