"""Complete JSON texts, exact numbers, files that keep every row, and pruned refreshes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tickframe.functions.numbers import text_to_money
from tickframe.operators.candles import vwap
from tickframe.operators.feeds import decode_messages
from tickframe.operators.finance import mean_money
from tickframe.operators.reports import redelivery_summary
from tickframe.operators.trades import clean_trades, stage_trades
from tickframe.plans.layers import publish_table
from tickframe.plans.market import MarketTables, incremental_run, read_candles, read_trades, refresh_trades
from tickframe.session import new_work_dir, use_utc
from tickframe.sources.layout import TRADES_LAYOUT
from tickframe.sources.raw import publish_by_topic, read_raw_jsonl, read_topics, write_raw_jsonl
from tickframe.sources.upsert import only_partitions

NOON = dt.datetime(2025, 11, 3, 12)
RAW = "stream string, event_ts timestamp, ingest_ts timestamp, payload string"


def trade(minute: float, loaded: float, trade_id: int, price: str, symbol: str | None = "abc"):
    """A made-up raw trade row; times are minutes after noon."""
    at = NOON + dt.timedelta(minutes=minute)
    payload = {"s": symbol, "t": trade_id, "p": price, "q": "2", "T": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}
    return ("abc@trade", at, NOON + dt.timedelta(minutes=loaded), json.dumps(payload))


def test_accepts_complete_objects_only(spark):
    use_utc(spark)
    # Made-up and deliberately damaged message texts.
    good = '{"data":{"s":"a","e":"trade"}}'
    texts = {
        good: True, f"{good}\n": True, f"\t{good} ": True, '{"x":1,"x":2}': True, "{}": True,
        f'{good} {{"x":1}}': False, f"{good}}}": False, f"{good},1": False, "": False, "[1]": False, good[:-1]: False, f"﻿{good}": False,
    }
    rows = [(i, "trades-sub", NOON, 1, t) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "message_id long, subscription string, received_ts timestamp, attempt int, data string")
    got = {r.data: r.is_object for r in decode_messages(messages).collect()}
    assert got == texts


def test_numbers_keep_all_digits(spark):
    raw = spark.createDataFrame([("s", NOON, NOON, '{"s":"a","t":1,"p":12345678901.123456789,"q":"0.5"}')], RAW)
    assert stage_trades(raw).first().price == Decimal("12345678901.123456789")
    money = spark.createDataFrame([("12345678901234567",), (" 2.345 ",), ("x",)], "t string").select(text_to_money(F.col("t")))
    assert [r[0] for r in money.collect()] == [None, Decimal("2.35"), None]
    total = spark.createDataFrame([(Decimal("45000.01"), 3_000_001), (Decimal("-0.03"), 2)], "t decimal(28,2), n long")
    assert [r[0] for r in total.select(mean_money(F.col("t"), F.col("n"))).collect()] == [Decimal("0.01"), Decimal("-0.02")]


def test_files_keep_line_breaks_and_number_text(spark):
    work = new_work_dir(spark, "exact")
    padded = [' {"a":1.10}', '{"a":1} ', '{"a":1}\n']
    rows = [("s", NOON, NOON, '{"p":1.10,\n"q":2}'), ("s", None, NOON, "a\nb"), ("s", NOON, NOON, None), *[("s", NOON, NOON, p) for p in padded]]
    write_raw_jsonl(spark.createDataFrame(rows, RAW), f"{work}/jsonl")
    got = {r.payload for r in read_raw_jsonl(spark, f"{work}/jsonl").collect()}
    assert got == {'{"p":1.10, "q":2}', "a\nb", None, *padded}
    messages = [("t", "one\ntwo"), ("t", ""), ("u", "x")]
    publish_by_topic(spark.createDataFrame(messages, "topic string, value string"), f"{work}/topics")
    assert sorted(tuple(r) for r in read_topics(spark, f"{work}/topics").collect()) == sorted(messages)


def test_rows_without_a_symbol_are_invalid_in_the_redelivery_summary(spark):
    raw = spark.createDataFrame([trade(0, 0, 1, "5", None), trade(0, 1, 1, "5", None), trade(0, 0, 2, "0", None)], RAW)
    row = redelivery_summary(stage_trades(raw)).first()
    assert (row.symbol, row.raw_rows, row.invalid_rows, row.clean_trades, row.repeated_keys) == (None, 3, 3, 0, 0)


def test_pruned_refresh_equals_a_full_one_and_is_published(spark):
    use_utc(spark)
    tables = MarketTables(new_work_dir(spark, "pruned"))
    old = [trade(m, m, m, "5") for m in range(0, 120, 5)]
    refresh_trades(spark, spark.createDataFrame(old, RAW), tables)
    # A late copy moves trade 110 to before the cutoff, another one corrects trade 115.
    new = [trade(20, 125, 110, "7"), trade(115, 126, 115, "8"), trade(125, 125, 125, "9")]
    raw = spark.createDataFrame(old + new, RAW)
    publish_table(spark, "silver", "trades", tables.trades)
    incremental_run(spark, raw, tables)
    got = {r.trade_id: r.price for r in read_trades(spark, tables).collect()}
    expected = {r.trade_id: r.price for r in clean_trades(raw).collect()} | {110: Decimal(5)}
    assert got == expected
    assert spark.table("silver.trades").count() == len(expected)
    assert read_candles(spark, tables, "1m").count() > 0


def test_many_partitions_make_a_small_plan(spark):
    values = [{"event_date": dt.date(2025, 1, 1) + dt.timedelta(days=i // 24), "event_hour": i % 24} for i in range(2000)]
    values.append({"event_date": None, "event_hour": None})
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), 3), (dt.date(2020, 1, 1), 3), (None, None)], "event_date date, event_hour int")
    assert only_partitions(rows, TRADES_LAYOUT, values).count() == 2


def test_weighted_prices(spark):
    use_utc(spark)
    trades = clean_trades(spark.createDataFrame([trade(0, 0, 1, "5"), trade(0.5, 1, 2, "7"), trade(3, 3, 3, "9")], RAW))
    assert sorted((float(r.volume), r.vwap) for r in vwap(trades).collect()) == [(2.0, 9.0), (4.0, 6.0)]
