"""Hours that lost late trades are found and rewritten, and nothing else."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tickframe.operators.candles import ohlcv, rollup_ohlcv
from tickframe.operators.trades import clean_trades
from tickframe.plans.market import WIDTHS, MarketTables, full_refresh, incremental_run, read_candles, read_trades
from tickframe.plans.repair import partition_digests, repair_late_hours
from tickframe.session import new_work_dir, use_utc
from tickframe.sources.layout import TRADES_LAYOUT, read_table_at

from tests.builders import raw_trades


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_hours_that_lost_trades_are_rewritten(spark):
    use_utc(spark)
    day = "2025-12-03 "
    first = [("AAA", i, "5", "1", f"{day}{8 + i:02}:10:00", f"{day}{8 + i:02}:10:01") for i in range(6)]
    later = [
        ("AAA", 20, "7", "1", f"{day}09:20:00", f"{day}14:01:00"),  # five hours late
        ("AAA", 2, "9", "1", f"{day}10:10:00", f"{day}14:02:00"),  # corrects a price
        ("AAA", 3, "5", "1", f"{day}13:30:00", f"{day}14:03:00"),  # moves away and leaves its hour empty
        ("AAA", 21, "8", "1", f"{day}14:00:00", f"{day}14:04:00"),
    ]
    tables = MarketTables(new_work_dir(spark, "repair-test"))
    full_refresh(spark, raw_trades(spark, first), tables)
    raw = raw_trades(spark, first + later)
    incremental_run(spark, raw, tables)
    files = lambda: {f: f.stat().st_mtime_ns for f in Path(tables.trades.removeprefix("file:")).rglob("*.parquet")}
    untouched = {f: t for f, t in files().items() if "event_hour=8/" in str(f) or "event_hour=12/" in str(f)}
    report = {r.hour_bucket.hour: (r.n_before, r.n_after, r.changed) for r in repair_late_hours(spark, raw, tables).collect()}
    assert report[8] == (1, 1, False) and report[9] == (1, 2, True) and report[10] == (1, 1, True) and report[12] == (1, 1, False)
    assert untouched and untouched.items() <= files().items()
    want = clean_trades(raw)
    assert same(read_trades(spark, tables), want)
    minutes = ohlcv(want, "1m")
    for width in WIDTHS:
        assert same(read_candles(spark, tables, width), minutes if width == "1m" else rollup_ohlcv(minutes, width))
    again = repair_late_hours(spark, raw, tables)
    assert again.filter("changed").count() == 0 and again.agg(F.sum("n_after")).first()[0] == want.count()


def test_digests_see_nulls_that_change_places(spark):
    raw = raw_trades(spark, [("AAA", 1, "5", "1", "2025-12-03 12:00:00", "2025-12-03 12:00:01")])
    trade = clean_trades(raw)
    a = trade.withColumn("trade_ts", F.lit(None).cast("timestamp"))
    b = trade.withColumn("trade_ts", F.col("event_time_ws")).withColumn("event_time_ws", F.lit(None).cast("timestamp"))
    digest = lambda t: partition_digests(t.withColumn("event_hour", F.lit(1)), TRADES_LAYOUT).first().digest
    assert digest(a) != digest(b)
