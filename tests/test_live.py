"""Live tables: late trades, symbol lists that change while a stream runs, restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickframe.operators.candles import ohlcv, rollup_ohlcv
from tickframe.operators.trades import clean_trades
from tickframe.plans.market import WIDTHS, MarketTables, read_candles, read_trades
from tickframe.schemas import FEED_MESSAGES, SYMBOL_SNAPSHOTS
from tickframe.session import new_work_dir, use_utc
from tickframe.sources.tables import read_table
from tickframe.streaming.landing import read_message_stream
from tickframe.streaming.live import read_landed, start_active_landing, start_live_market

from tests.builders import at, raw_trades, trade_payload
from tests.test_repair import same

DAY = "2025-12-03 "


def assert_market_equals_full_build(spark, tables, raw):
    trades = clean_trades(raw)
    assert same(read_trades(spark, tables), trades)
    minutes = ohlcv(trades, "1m")
    for width in WIDTHS:
        assert same(read_candles(spark, tables, width), minutes if width == "1m" else rollup_ohlcv(minutes, width))


def test_a_symbol_listed_between_two_batches_passes_from_the_second_on(spark):
    use_utc(spark)
    work = new_work_dir(spark, "lists")

    def send(n, minute):
        received = at(f"{DAY}12:{minute}:00")
        text = '{"data":%s}' % trade_payload("NEWCOIN", n, "5", "1", received)
        spark.createDataFrame([(n, "trades-sub", received, 1, text)], FEED_MESSAGES).write.mode("append").parquet(f"{work}/source")

    def listed(n, minute, status):
        row = (n, at(f"{DAY}12:{minute}:00"), [("NEWCOIN", status)])
        spark.createDataFrame([row], SYMBOL_SNAPSHOTS).write.mode("append").parquet(f"{work}/lists")

    def run():
        stream = read_message_stream(spark, f"{work}/source", 1)
        read = lambda: spark.read.schema(SYMBOL_SNAPSHOTS).parquet(f"{work}/lists")
        start_active_landing(stream, read, f"{work}/raw", f"{work}/checkpoint").awaitTermination()
        return {(r.ingest_ts.astimezone(dt.timezone.utc).minute, r.snapshot_id) for r in read_landed(spark, f"{work}/raw").collect()}

    listed(1, 10, "HALT")
    send(1, 20)
    assert run() == set()
    listed(2, 30, "TRADING")
    send(2, 40)
    send(3, 25)
    assert run() == {(40, 2)}


def test_live_market_survives_restarts(spark, tables_dir):
    use_utc(spark)
    work = new_work_dir(spark, "live")
    messages = read_table(spark, tables_dir, "feed_messages")
    tables = MarketTables(f"{work}/tables")
    for part in (0, 1, 2):
        messages.filter(F.pmod(F.xxhash64("message_id", "attempt"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{work}/source")
        stream = read_message_stream(spark, f"{work}/source", 1)
        read = lambda: read_table(spark, tables_dir, "symbol_snapshots")
        start_live_market(stream, read, f"{work}/raw", tables, f"{work}/checkpoint").awaitTermination()
    landed = read_landed(spark, f"{work}/raw").filter("dest = 'raw_trades'")
    assert landed.count() > 0
    assert_market_equals_full_build(spark, tables, landed.select(F.col("stream_key").alias("stream"), "event_ts", "ingest_ts", "payload"))
