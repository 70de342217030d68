"""Accept, fallback and reject branches of message landing."""

from __future__ import annotations

from tickframe.operators import feeds as ops
from tickframe.operators.feeds import decode_messages, rejected_messages, route_feeds, to_raw
from tickframe.plans.feeds import destination_counts, land, read_destination
from tickframe.session import new_work_dir
from tickframe.sources.tables import read_table

from tests.builders import at, messages

# Made-up messages covering every branch of the loader.
CASES = [
    ("trades-sub", '{"data":{"s":"AAA","e":"trade","T":1764763205000}}'),
    ("trades-sub", '{"data":{"s":"AAA","e":"someType","T":1764763205000}}'),
    ("trades-sub", '{"data":{"s":"AAA","e":"trade"}}'),
    ("trades-sub", '{"data":{"s":"AAA","e":"trade","T":"1764763205000"}}'),
    ("trades-sub", '{"data":{"s":"AAA","e":"trade","T":9000000000000000000}}'),
    ("trades-sub", "{}"),
    ("trades-sub", '{"data":null}'),
    ("trades-sub", '{"data":{"s":null}}'),
    ("trades-sub", '{"data":{"s":1}}'),
    ("trades-sub", "[1]"),
    ("trades-sub", "{bad"),
    ("trades-sub", ""),
    ("trades-sub", '﻿{"data":{"s":"AAA"}}'),
    ("trades-sub", '{"data":{"s":"AAA"}} trailing'),
    ("candles-sub", '{"data":{"s":"BBB","e":"kline","E":1,"k":{"T":1764763259999}}}'),
    ("candles-sub", '{"data":{"s":"BBB","e":"kline","E":1,"k":5}}'),
    ("orderbook-sub", '{"data":{"s":"CCC","e":"depthUpdate","E":1764763205000,"T":1}}'),
    ("tickers-sub", '{"data":{"s":"DDD","e":null,"E":1764763205000}}'),
    ("trades-sub", '{"stream":"x@trade","data":"AAA"}'),
    ("trades-sub", '{"data":[1,2]}'),
]
RECEIVED = at("2025-12-03 12:30:00").replace(tzinfo=None)
EVENT = at("2025-12-03 12:00:05").replace(tzinfo=None)


def test_accept_fallback_and_reject(spark):
    decoded = {r.message_id: r for r in decode_messages(messages(spark, CASES)).collect()}
    keys = {i: (r.reason, r.stream_key, r.event_ts, r.used_fallback) for i, r in decoded.items()}
    assert keys[1] == (None, "aaa@trade", EVENT, False)
    assert keys[2] == (None, "aaa@someType", EVENT, False)
    assert keys[3][:2] == (None, "aaa@trade") and keys[3][2:] == (RECEIVED, True)
    assert keys[4][2:] == (RECEIVED, True)
    assert keys[5][2:] == (RECEIVED, True)
    assert keys[6] == (None, "@", RECEIVED, True)
    assert [keys[i][0] for i in (7, 8, 9)] == ["bad_data", "bad_symbol", "bad_symbol"]
    assert [keys[i][0] for i in (10, 11, 12, 13, 14)] == ["bad_json"] * 5
    assert keys[15][2] == at("2025-12-03 12:00:59.999").replace(tzinfo=None)
    assert keys[16][3] is True
    assert keys[17][2] == EVENT
    assert keys[18][1] == "ddd@"
    assert keys[19][0] == "bad_data" and keys[20][0] == "bad_data"


def test_envelope_kinds(spark):
    decoded = {r.message_id: r for r in decode_messages(messages(spark, CASES)).collect()}
    assert (decoded[1].is_object, decoded[1].data_kind, decoded[1].symbol_kind) == (True, "object", "string")
    assert (decoded[6].data_kind, decoded[6].symbol_kind) == ("missing", "missing")
    assert (decoded[7].data_kind, decoded[7].symbol_kind) == ("null", None)
    assert decoded[8].symbol_kind == "null" and decoded[9].symbol_kind == "other"
    assert (decoded[10].is_object, decoded[10].data_kind) == (False, None)


def test_raw_rows_keep_text_and_key_column_names(spark):
    decoded = decode_messages(messages(spark, CASES))
    trades = to_raw(decoded, "raw_trades")
    assert trades.columns == ["stream", "event_ts", "ingest_ts", "payload"]
    assert to_raw(decoded, "raw_candles").columns[0] == "s"
    texts = {r.payload for r in trades.collect()}
    assert CASES[0][1] in texts and "{}" in texts
    assert trades.count() + rejected_messages(decoded).filter("subscription = 'trades-sub'").count() == 16


def test_routing_ignores_the_text(spark):
    routed = route_feeds(messages(spark, CASES)).collect()
    assert {(r.feed, r.topic, r.raw_table) for r in routed} == {
        ("trade", "trades-topic", "raw_trades"),
        ("candles", "candles-topic", "raw_candles"),
        ("orderbook", "orderbook-topic", "raw_orderbook"),
        ("tickers", "tickers-topic", "raw_tickers"),
    }


def test_one_write_lands_every_destination(spark, tables_dir):
    decoded = ops.decode_messages(read_table(spark, tables_dir, "feed_messages").unionByName(messages(spark, CASES)))
    root = new_work_dir(spark, "landing-test")
    land(decoded, root)
    wanted = {t: ops.to_raw(decoded, t) for t in ops.RAW_TABLES} | {ops.REJECTED: ops.rejected_messages(decoded)}
    for dest, want in wanted.items():
        got = read_destination(spark, root, dest)
        assert got.columns == want.columns and got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    land(decoded.filter("reason is null"), f"{root}-clean")
    assert {r.dest: r.n_rows for r in destination_counts(spark, f"{root}-clean").collect()}[ops.REJECTED] == 0
