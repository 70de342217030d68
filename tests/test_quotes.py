"""Quotes, order books and backfilled candles against plain Python over small made-up feeds."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from tests.builders import at, epoch_ms, raw_trades
from tickframe.operators import quotes
from tickframe.operators.candles import ohlcv
from tickframe.operators.reports import backfilled_candles, exchange_candles
from tickframe.operators.trades import clean_trades
from tickframe.schemas import RAW_CANDLES, RAW_ORDERBOOK, RAW_TICKERS

START = at("2025-12-03 10:00:00")


def test_book_after_each_update_over_several_stretches(spark, monkeypatch):
    monkeypatch.setattr(quotes, "REPLAYED_UPDATES", 7)
    rng = random.Random(3)
    rows, expected, books = [], {}, {}
    for symbol in ("AAA", "BBB"):
        book = {"b": {}, "a": {}}
        for update in range(10, 70, 2):
            changes = {
                side: [[str(rng.randint(1, 9)), rng.choice(["0", "0.00", "1.5", "2"])] for _ in range(rng.randint(0, 4))]
                for side in "ba"
            }
            changes["b"].append(["no price", "1"])
            for side in "ba":
                for price, qty in changes[side]:
                    if price != "no price":
                        book[side].pop(Decimal(price), None)
                        if Decimal(qty) > 0:
                            book[side][Decimal(price)] = Decimal(qty)
            event_ts = START + dt.timedelta(seconds=update)
            event = {"s": symbol.lower(), "u": update, **changes}
            text = json.dumps({"data": event} if update % 4 else event)
            rows.append(("x@depthUpdate", event_ts, event_ts, text))
            rows.append(("x@depthUpdate", event_ts, event_ts - dt.timedelta(seconds=1), text.replace("1.5", "77")))
            bid, ask = max(book["b"], default=None), min(book["a"], default=None)
            expected[symbol, update] = (bid, book["b"].get(bid), ask, book["a"].get(ask))
            books[symbol, update] = {("bid", p, q) for p, q in book["b"].items()} | {("ask", p, q) for p, q in book["a"].items()}
    rows.append(("x@depthUpdate", START, START, "{}"))
    rng.shuffle(rows)
    got = quotes.top_of_book(spark.createDataFrame(rows, RAW_ORDERBOOK)).collect()
    assert len(got) == len(expected)
    assert {(r.symbol, r.update_id): (r.bid_price, r.bid_qty, r.ask_price, r.ask_qty) for r in got} == expected
    assert all(r.event_ts.replace(tzinfo=dt.timezone.utc) == START + dt.timedelta(seconds=r.update_id) for r in got)
    history = quotes.level_history(spark.createDataFrame(rows, RAW_ORDERBOOK)).collect()
    for (symbol, update), book in books.items():
        held = [r for r in history if r.symbol == symbol and r.from_update_id <= update and (r.to_update_id is None or r.to_update_id > update)]
        assert len(held) == len(book) and {(r.side, r.price, r.qty) for r in held} == book
    starts = {(r.symbol, r.side, r.price, r.from_update_id): r for r in history}
    assert len(starts) == len(history)
    # A run ends only where the quantity changes.
    assert all((n := starts.get((r.symbol, r.side, r.price, r.to_update_id))) is None or n.qty != r.qty for r in history)


def test_latest_quote_of_each_trade(spark):
    rng = random.Random(4)
    seconds = [rng.randrange(5 * 3600) for _ in range(60)]
    trades = [
        (rng.choice(["AAA", "BBB", "CCC"]), i, "10.123456789", "1", str(START + dt.timedelta(seconds=s))[:19], "2025-12-04 00:00:00")
        for i, s in enumerate(seconds)
    ]
    tickers = []
    for i in range(12):
        event_ts = START + dt.timedelta(seconds=rng.choice(seconds[:20]) if i % 2 else rng.randrange(5 * 3600))
        event = {"s": rng.choice(["aaa", "BBB"]), "b": str(9 + i), "a": str(10 + i), "B": "1"}
        tickers += [("x", event_ts, START + dt.timedelta(hours=i), json.dumps({"data": event}))] * 2
    tickers.append(("x", START, START, json.dumps({"s": "AAA", "b": "0", "a": "1"})))
    got = quotes.with_quotes(
        clean_trades(raw_trades(spark, trades)), quotes.ticker_quotes(spark.createDataFrame(tickers, RAW_TICKERS))
    ).collect()
    assert len(got) == len(trades)
    for r in got:
        event_ts = START + dt.timedelta(seconds=seconds[r.trade_id])
        known = [
            (t[1], t[2], json.loads(t[3])["data"]) for t in tickers[:-1]
            if t[1] <= event_ts and json.loads(t[3])["data"]["s"].upper() == r.symbol
        ]
        if not known:
            assert (r.quote_ts, r.bid, r.ask, r.effective_spread) == (None,) * 4
            continue
        quote_ts, _, event = max(known, key=lambda k: k[:2])
        bid, ask = Decimal(event["b"]), Decimal(event["a"])
        assert (r.quote_ts.replace(tzinfo=dt.timezone.utc), r.bid, r.ask) == (quote_ts, bid, ask)
        assert r.effective_spread == abs(2 * Decimal("10.123456789") - bid - ask)


def test_exchange_candle_replaces_one_with_fewer_trades(spark):
    def kline(minute, n, close="5", final=True, **more):
        k = {"t": epoch_ms(START) + 60_000 * minute, "o": "1", "h": "9", "l": "1", "c": close, "v": "3", "n": n, "x": final} | more
        return ("x", START, START, json.dumps({"data": {"s": "aaa", "k": k}}))

    trades = [("AAA", i, "2", "1", f"2025-12-03 10:0{m}:10", "2025-12-04 00:00:00") for i, m in enumerate([0, 0, 1, 3])]
    klines = [kline(0, 2), kline(1, 2), kline(2, 4), kline(3, 5, final=False), kline(4, 0), kline(5, 3, o=None)]
    own = ohlcv(clean_trades(raw_trades(spark, trades)), "1m")
    got = backfilled_candles(own, exchange_candles(spark.createDataFrame(klines, RAW_CANDLES))).collect()
    assert sorted((r.bucket_ts.minute, r.source, r.n_trades, int(r.close)) for r in got) == [
        (0, "trades", 2, 2), (1, "exchange", 2, 5), (2, "exchange", 4, 5), (3, "trades", 1, 2)
    ]


def test_an_enormous_price_spoils_no_other_trade(spark):
    day = "2025-12-03 10:00:"
    trades = [("AAA", 1, "1e28", "1", f"{day}10", f"{day}10"), ("AAA", 2, "5.5", "1", f"{day}11", f"{day}11")]
    ticker = spark.createDataFrame([("x", START, START, json.dumps({"s": "AAA", "b": "5", "a": "6.5"}))], RAW_TICKERS)
    got = quotes.with_quotes(clean_trades(raw_trades(spark, trades)), quotes.ticker_quotes(ticker)).collect()
    assert {r.trade_id: r.effective_spread for r in got} == {1: Decimal("19999999999999999999999999988.5"), 2: Decimal("0.5")}
