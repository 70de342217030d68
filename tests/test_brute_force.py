"""Clean trades and candles against a brute-force computation in Python,
on generated trades with repeats, corrections, ties and invalid rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickframe.operators.candles import ohlcv, rollup_ohlcv
from tickframe.operators.trades import clean_trades

from tests.builders import raw_trades

BASE = dt.datetime(2025, 12, 3, 12, 0, tzinfo=dt.timezone.utc)
WIDTHS = {"1m": 60, "5m": 300, "1h": 3600}

# Made-up trades: few symbols and ids so keys repeat; times on a coarse grid so
# ties on ingest and event time happen; zero prices and quantities are invalid.
trade = st.tuples(
    st.sampled_from(["AAA", "BBB"]),
    st.integers(min_value=1, max_value=6),
    st.sampled_from(["0", "1.5", "2", "2.25", "3"]),
    st.sampled_from(["0", "1", "0.5"]),
    st.integers(min_value=0, max_value=40),
    st.integers(min_value=0, max_value=6),
)


def _rows(draws):
    out = []
    for symbol, tid, price, qty, ev_step, lag in draws:
        ev = BASE + dt.timedelta(seconds=15 * ev_step)
        ing = ev + dt.timedelta(seconds=lag)
        out.append((symbol, tid, price, qty, ev.strftime("%Y-%m-%d %H:%M:%S"), ing.strftime("%Y-%m-%d %H:%M:%S")))
    return out


def _expected_clean(rows):
    best = {}
    for symbol, tid, price, qty, ev, ing in rows:
        if Decimal(price) <= 0 or Decimal(qty) <= 0:
            continue
        key = (symbol, tid)
        cand = (ing, ev, price, qty)
        if key not in best or (cand[0], cand[1]) > (best[key][0], best[key][1]):
            best[key] = cand
    return best


def _expected_candles(clean, seconds):
    groups = {}
    for (symbol, tid), (ing, ev, price, qty) in clean.items():
        t = dt.datetime.strptime(ev, "%Y-%m-%d %H:%M:%S")
        epoch = int((t - dt.datetime(1970, 1, 1)).total_seconds())
        bucket = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch - epoch % seconds)
        groups.setdefault((symbol, bucket), []).append((t, tid, Decimal(price), Decimal(qty)))
    out = {}
    for key, items in groups.items():
        items.sort()
        prices = [p for _, _, p, _ in items]
        out[key] = (items[0][2], max(prices), min(prices), items[-1][2], sum(q for *_, q in items), len(items))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=25))
def test_candles_match_brute_force(spark, draws):
    rows = _rows(draws)
    # Rows that tie on ingest and event time but differ in price make the
    # winner depend on payload order; keep such draws out of this comparison.
    seen = {}
    for symbol, tid, price, qty, ev, ing in rows:
        if Decimal(price) > 0 and Decimal(qty) > 0:
            seen.setdefault((symbol, tid, ev, ing), set()).add((price, qty))
    if any(len(v) > 1 for v in seen.values()):
        return
    clean = _expected_clean(rows)
    trades = clean_trades(raw_trades(spark, rows)).cache()
    got_clean = {(r.symbol, r.trade_id): (r.price, r.qty) for r in trades.collect()}
    assert got_clean == {k: (Decimal(v[2]), Decimal(v[3])) for k, v in clean.items()}
    m1 = ohlcv(trades, "1m")
    for width, seconds in WIDTHS.items():
        df = m1 if width == "1m" else rollup_ohlcv(m1, width)
        got = {
            (r.symbol, r.bucket_ts): (r.open, r.high, r.low, r.close, r.volume, r.n_trades) for r in df.collect()
        }
        want = _expected_candles(clean, seconds)
        assert set(got) == set(want)
        for key, value in want.items():
            assert tuple(Decimal(x) if i < 5 else x for i, x in enumerate(got[key])) == value
    trades.unpersist()
