"""Laws of the candle and trade tables on the small input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickframe.operators.candles import ohlcv, rollup_ohlcv
from tickframe.operators.trades import clean_trades
from tickframe.sources.tables import read_table


@pytest.fixture(scope="module")
def trades(spark, tables_dir):
    return clean_trades(read_table(spark, tables_dir, "raw_trades")).cache()


@pytest.mark.parametrize("width", ["5m", "15m", "1h", "1d"])
def test_rollup_equals_direct_aggregation(trades, width):
    rolled = rollup_ohlcv(ohlcv(trades, "1m"), width)
    direct = ohlcv(trades, width)
    assert rolled.exceptAll(direct).count() == 0
    assert direct.exceptAll(rolled).count() == 0


def test_open_and_close_lie_between_low_and_high(trades):
    m1 = ohlcv(trades, "1m")
    broken = m1.filter(
        (F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
        | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high"))
    )
    assert broken.count() == 0


def test_volume_and_count_are_conserved(trades):
    per_symbol = trades.groupBy("symbol").agg(F.sum("qty").alias("v"), F.count(F.lit(1)).alias("n"))
    for width in ("1m", "1d"):
        candles = ohlcv(trades, "1m")
        if width != "1m":
            candles = rollup_ohlcv(candles, width)
        sums = candles.groupBy("symbol").agg(F.sum("volume").alias("v"), F.sum("n_trades").alias("n"))
        assert per_symbol.exceptAll(sums).count() == 0


def test_clean_trades_are_unique_per_key(trades):
    assert trades.groupBy("symbol", "trade_id").count().filter("count > 1").count() == 0


def test_null_time_trades_form_one_candle_per_symbol(spark):
    from tests.builders import raw_trades

    raw = raw_trades(spark, [("AAA", 1, "5", "1", "2025-12-03 12:00:00", "2025-12-03 12:00:01")])
    # Made-up rows whose payload has no time: their candle has a null bucket.
    no_time = spark.createDataFrame(
        [("aaa@trade", None, raw.first().ingest_ts, '{"s":"AAA","t":%d,"p":"%s","q":"1"}' % (i, p))
         for i, p in ((3, "7"), (2, "6"))],
        raw.schema,
    )
    m1 = {r.bucket_ts: r for r in ohlcv(clean_trades(raw.unionByName(no_time)), "1m").collect()}
    assert m1[None].n_trades == 2 and str(m1[None].open) == "6.000000000" and str(m1[None].close) == "7.000000000"
    day = {r.bucket_ts: r for r in rollup_ohlcv(ohlcv(clean_trades(raw.unionByName(no_time)), "1m"), "1d").collect()}
    assert day[None].n_trades == 2 and str(day[None].open) == "6.000000000"
