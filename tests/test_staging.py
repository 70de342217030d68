"""Typing of raw trade payloads: trade object choice, key case, value types."""

from __future__ import annotations

from decimal import Decimal

from tickframe.operators.trades import stage_trades
from tickframe.schemas import RAW_TRADES

from tests.builders import at

# Made-up payloads, one per rule of the staging step.
PAYLOADS = [
    '{"e":"trade","E":1764763205003,"s":"aaa","t":5,"p":"1.5","q":"2","T":1764763205000,"m":true}',
    '{"stream":"aaa@trade","data":{"s":"AAA","t":6,"p":"0.123456789","q":"1","T":1764763205000}}',
    '{"stream":"x","data":"not an object","s":"ROOT","t":7}',
    '{"data":{"s":7,"t":"8","p":0.25,"q":"abc","T":"1764763205000"}}',
    '{"s":"BBB","t":9,"p":"1","q":"1","T":9000000000000000000,"E":1.5}',
    '{"s":"CCC","t":10,"p":"2","q":"1","T":1764763205}',
    "not json",
    None,
]


def test_staging_rules(spark):
    ts = at("2025-12-03 12:00:00")
    raw = spark.createDataFrame([("S@trade", ts, ts, p) for p in PAYLOADS], RAW_TRADES)
    rows = stage_trades(raw).collect()
    assert len(rows) == len(PAYLOADS)
    assert all(r.stream == "s@trade" for r in rows)
    first, enveloped, not_object, odd, out_of_range, seconds, broken, missing = rows
    assert (first.symbol, first.trade_id, first.price, first.is_buyer_maker) == ("AAA", 5, Decimal("1.5"), True)
    assert first.trade_ts == at("2025-12-03 12:00:05").replace(tzinfo=None)
    assert first.event_time_ws == at("2025-12-03 12:00:05.003").replace(tzinfo=None)
    assert (enveloped.symbol, enveloped.trade_id, enveloped.price) == ("AAA", 6, Decimal("0.123456789"))
    assert (not_object.symbol, not_object.trade_id) == ("ROOT", 7)
    assert (odd.symbol, odd.trade_id, odd.price, odd.qty) == (None, 8, Decimal("0.25"), None)
    assert odd.trade_ts == at("2025-12-03 12:00:05").replace(tzinfo=None)
    assert (out_of_range.trade_ts, out_of_range.event_time_ws) == (None, None)
    assert seconds.trade_ts.year == 1970
    assert all(v is None for v in list(broken)[3:]) and all(v is None for v in list(missing)[3:])
