"""Market-data batch jobs: clean trades, candles and their checks.

``full_refresh`` rebuilds every table from the raw trades; ``incremental_run``
merges only what falls inside each table's lookback.  The one-minute candle
table is written once and every wider resolution is rolled up from the
written table, so trades are aggregated a single time.

The functions taking ``(spark, tables_dir)`` are ready-made jobs over a
folder of input tables; they return their result as a DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.times import floor_ts
from tickframe.operators import quality
from tickframe.operators.candles import CANDLE_COLUMNS, ohlcv, rolling_day, rollup_ohlcv, series_density, vwap
from tickframe.operators.incremental import check_candle_lookback, cutoff_from, since
from tickframe.operators.quotes import level_history, ticker_quotes, top_of_book, with_quotes
from tickframe.operators.reports import (
    backfilled_candles,
    exchange_candles,
    final_klines,
    kline_reconciliation,
    late_trades,
    redelivery_summary,
    trade_id_gaps,
)
from tickframe.operators.trades import (
    CLEAN_COLUMNS,
    STAGED_COLUMNS,
    clean_trades,
    dedupe_latest,
    stage_trades,
    valid_trades,
    with_time_buckets,
)
from tickframe.operators.versions import candle_versions
from tickframe.schemas import (
    CANDLE_KEY,
    RESOLUTIONS,
    ROLLUP_WIDTHS,
    TRADE_KEY,
    TRADE_LOOKBACK_SECONDS,
)
from tickframe.session import new_work_dir, shared_root, use_utc
from tickframe.sources.layout import (
    CANDLES_LAYOUT,
    TRADES_LAYOUT,
    clear_partition,
    latest_micros_in,
    overwrite_partitions,
    read_table_at,
    since_in_table,
    table_exists,
    with_partition_columns,
    write_table,
)
from tickframe.sources.tables import read_table
from tickframe.sources.upsert import only_partitions, partition_values, replace_keys, same_keys, upsert_table

LOG = logging.getLogger(__name__)

WIDTHS = ("1m", *ROLLUP_WIDTHS)
TABLE_NAMES = ("trades", *[f"ohlcv_{w}" for w in WIDTHS])

# Declared checks of every layer: not-null columns and unique keys.
RAW_CHECKS = quality.TableChecks("raw", ("stream", "ingest_ts"))
STAGING_CHECKS = quality.TableChecks(
    "staging", ("stream", "ingest_ts", "event_ts", "symbol", "trade_id", "price", "qty", "trade_ts")
)
TRADES_CHECKS = quality.TableChecks("trades", CLEAN_COLUMNS, TRADE_KEY)


def candle_checks(width: str) -> quality.TableChecks:
    return quality.TableChecks(f"ohlcv_{width}", CANDLE_COLUMNS, CANDLE_KEY)


@dataclass(frozen=True)
class MarketTables:
    """Locations of the clean trade table and the five candle tables."""

    root: str

    @property
    def trades(self) -> str:
        return f"{self.root}/silver/trades"

    def candles(self, width: str) -> str:
        return f"{self.root}/gold/ohlcv_{width}"

    @property
    def checks(self) -> str:
        return f"{self.root}/checks"

    @property
    def run_status(self) -> str:
        return f"{self.root}/run_status"

    @property
    def changes(self) -> str:
        """Per micro-batch, the symbols and minutes whose trades it touched."""
        return f"{self.root}/changes"

    def path(self, name: str) -> str:
        return self.trades if name == "trades" else self.candles(name.removeprefix("ohlcv_"))


def read_trades(spark: SparkSession, tables: MarketTables) -> DataFrame:
    return read_table_at(spark, tables.trades, TRADES_LAYOUT)


def read_candles(spark: SparkSession, tables: MarketTables, width: str) -> DataFrame:
    return read_table_at(spark, tables.candles(width), CANDLES_LAYOUT)


def build_trades(spark: SparkSession, raw: DataFrame, tables: MarketTables) -> DataFrame:
    """Full build of the clean trade table, partitioned by hour of event time."""
    write_table(clean_trades(raw), tables.trades, TRADES_LAYOUT)
    return read_trades(spark, tables)


def build_candle_table(spark: SparkSession, tables: MarketTables, width: str) -> DataFrame:
    """Full build of one candle table, partitioned by day: minutes from the
    clean trade table, wider candles from the minute table."""
    if width == "1m":
        candles = ohlcv(read_trades(spark, tables), "1m")
    else:
        candles = rollup_ohlcv(read_candles(spark, tables, "1m"), width)
    write_table(candles, tables.candles(width), CANDLES_LAYOUT)
    return read_candles(spark, tables, width)


def build_candles(spark: SparkSession, trades: DataFrame, tables: MarketTables) -> dict[str, DataFrame]:
    """Full build of all five candle tables, each partitioned by day.

    The minute table is written first and re-read by the four rollups.
    """
    write_table(ohlcv(trades, "1m"), tables.candles("1m"), CANDLES_LAYOUT)
    return {"1m": read_candles(spark, tables, "1m")} | {w: build_candle_table(spark, tables, w) for w in ROLLUP_WIDTHS}


def quality_suite(spark: SparkSession, raw: DataFrame, tables: MarketTables) -> DataFrame:
    """Results of all 69 declared checks over raw, staging, trades and candles."""
    staged = stage_trades(raw)
    suite = [
        (raw, RAW_CHECKS),
        (staged, STAGING_CHECKS),
        (read_trades(spark, tables), TRADES_CHECKS),
        *[(read_candles(spark, tables, w), candle_checks(w)) for w in WIDTHS],
    ]
    return quality.run_checks(suite)


def record_checks(spark: SparkSession, raw: DataFrame, tables: MarketTables) -> DataFrame:
    """Run the suite, keep its results next to the tables and return them.

    Every check is reported, passed or not.  Any failure marks the run
    failed in ``run_status`` (one row: passed, n_failed) and is logged; the
    tables stay in place so the failures can be inspected.
    """
    quality_suite(spark, raw, tables).write.mode("overwrite").parquet(tables.checks)
    results = spark.read.parquet(tables.checks)
    n_failed = F.count_if(~F.col("passed"))
    status = results.agg((n_failed == 0).alias("passed"), n_failed.alias("n_failed"))
    status.coalesce(1).write.mode("overwrite").parquet(tables.run_status)
    for row in quality.failed_checks(results).collect():
        LOG.warning("check failed: %s %s(%s) found %d rows", row.model, row.check, row.columns, row.failures)
    return results


def table_counts(spark: SparkSession, tables: MarketTables) -> DataFrame:
    """Row count of each written table: (name, n_rows)."""
    parts = []
    for name in TABLE_NAMES:
        layout = TRADES_LAYOUT if name == "trades" else CANDLES_LAYOUT
        df = read_table_at(spark, tables.path(name), layout)
        parts.append(df.select(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)


def full_refresh(spark: SparkSession, raw: DataFrame, tables: MarketTables) -> DataFrame:
    """Rebuild trades and candles from every raw row (lookbacks ignored), then
    run all checks.  Returns the check results."""
    trades = build_trades(spark, raw, tables)
    build_candles(spark, trades, tables)
    return record_checks(spark, raw, tables)


def refresh_trades(
    spark: SparkSession,
    raw: DataFrame,
    tables: MarketTables,
    lookback_seconds: int = TRADE_LOOKBACK_SECONDS,
    clean: Callable[[DataFrame], DataFrame] = clean_trades,
) -> None:
    """Incremental refresh of the clean trade table from the raw trades.

    Merges clean trades at or after the target's latest event time minus the
    lookback, by (symbol, trade_id).  A missing or empty target is a first run
    and takes every row.

    Copies of one trade may carry different event times, so deduplication must
    see every copy that can displace a recent one.  All of those were loaded no
    earlier than the first row that is recent by event time; older loads are
    not read.  ``clean`` makes clean trades of the rows: with
    ``clean_from_valid``, ``raw`` holds rows that are typed and valid already."""
    exists = table_exists(spark, tables.trades, TRADES_LAYOUT)
    mark = latest_micros_in(spark, tables.trades, TRADES_LAYOUT, "event_ts") if exists else None
    if mark is None:
        write_table(clean(raw), tables.trades, TRADES_LAYOUT)
        return
    cutoff = cutoff_from(mark, lookback_seconds)
    unknown = F.count_if(F.col("ingest_ts").isNull()).alias("unknown")
    first = since(raw, "event_ts", cutoff).agg(F.unix_micros(F.min("ingest_ts")).alias("micros"), unknown).first()
    if first.micros is None and not first.unknown:
        return
    if not first.unknown:
        raw = raw.filter(F.col("ingest_ts") >= F.timestamp_micros(F.lit(first.micros)))
    upsert_table(spark, tables.trades, since(clean(raw), "event_ts", cutoff), TRADE_KEY, TRADES_LAYOUT)


def rebuild_days(spark: SparkSession, raw: DataFrame, tables: MarketTables, days: list) -> None:
    """Replace every clean trade dated on ``days`` with trades rebuilt from all
    raw rows; other dates are not rewritten.  Only the hour partitions of
    those days are touched."""
    wanted = F.col("event_date").isin(list(days))
    rebuilt = clean_trades(raw).filter(wanted)
    before = read_table_at(spark, tables.trades, TRADES_LAYOUT, with_partitions=True).filter(wanted)
    old_parts = {(r.event_date, r.event_hour) for r in before.select("event_date", "event_hour").distinct().collect()}
    overwrite_partitions(rebuilt, tables.trades, TRADES_LAYOUT)
    new_parts = {
        (r.event_date, r.event_hour)
        for r in with_partition_columns(rebuilt, TRADES_LAYOUT).select("event_date", "event_hour").distinct().collect()
    }
    for day, hour in sorted(old_parts - new_parts):
        clear_partition(spark, tables.trades, TRADES_LAYOUT, {"event_date": day, "event_hour": hour})


def _candle_cutoff(spark: SparkSession, tables: MarketTables, width: str, lookback_seconds: int) -> int | None:
    check_candle_lookback(width, lookback_seconds)
    path = tables.candles(width)
    exists = table_exists(spark, path, CANDLES_LAYOUT)
    mark = latest_micros_in(spark, path, CANDLES_LAYOUT, "bucket_ts") if exists else None
    return cutoff_from(mark, lookback_seconds)


def _merge_candles(spark: SparkSession, tables: MarketTables, width: str, updates: DataFrame, first_run: bool) -> None:
    path = tables.candles(width)
    if first_run:
        write_table(updates, path, CANDLES_LAYOUT)
    else:
        upsert_table(spark, path, updates, CANDLE_KEY, CANDLES_LAYOUT, keys_fix_partition=True)


def refresh_ohlcv(spark: SparkSession, tables: MarketTables, lookback_seconds: int | None = None) -> None:
    """Recompute one-minute candles from clean trades at or after the minute
    table's latest bucket minus the lookback (20 minutes by default) and merge
    them by (symbol, bucket_ts).  A missing or empty table is a first run."""
    lookback = RESOLUTIONS["1m"].lookback_seconds if lookback_seconds is None else lookback_seconds
    cutoff = _candle_cutoff(spark, tables, "1m", lookback)
    trades = read_table_at(spark, tables.trades, TRADES_LAYOUT, with_partitions=True)
    recent = since_in_table(trades, TRADES_LAYOUT, "event_ts", cutoff)
    _merge_candles(spark, tables, "1m", ohlcv(recent.select(*CLEAN_COLUMNS), "1m"), cutoff is None)


def refresh_rollup(spark: SparkSession, tables: MarketTables, width: str, lookback_seconds: int | None = None) -> None:
    """Recompute ``width`` candles from the (refreshed) minute table at or
    after the wider table's latest bucket minus its lookback and merge them."""
    lookback = RESOLUTIONS[width].lookback_seconds if lookback_seconds is None else lookback_seconds
    cutoff = _candle_cutoff(spark, tables, width, lookback)
    minutes = read_table_at(spark, tables.candles("1m"), CANDLES_LAYOUT, with_partitions=True)
    recent = since_in_table(minutes, CANDLES_LAYOUT, "bucket_ts", cutoff)
    _merge_candles(spark, tables, width, rollup_ohlcv(recent.select(*CANDLE_COLUMNS), width), cutoff is None)


def refresh_candles(spark: SparkSession, tables: MarketTables, lookbacks: dict[str, int] | None = None) -> None:
    """Refresh the minute candles, then every rollup from the refreshed minute
    table, each within its own lookback."""
    lookbacks = lookbacks or {}
    for width in WIDTHS:
        check_candle_lookback(width, lookbacks.get(width, RESOLUTIONS[width].lookback_seconds))
    refresh_ohlcv(spark, tables, lookbacks.get("1m"))
    for width in ROLLUP_WIDTHS:
        refresh_rollup(spark, tables, width, lookbacks.get(width))


def refresh_changed_candles(spark: SparkSession, tables: MarketTables, changed: DataFrame) -> None:
    """Compute the candles of the ``changed`` (symbol, minute_bucket) anew at every width.

    Only partitions with a changed candle are read and rewritten. A candle
    whose trades are all gone is removed.
    """
    minutes = changed.select("symbol", F.col("minute_bucket").alias("bucket_ts")).distinct()
    for width in WIDTHS:
        bucket = floor_ts(F.col("bucket_ts"), RESOLUTIONS[width].seconds)
        keys = minutes.select("symbol", bucket.alias("bucket_ts")).distinct()
        wanted = keys.select(*[F.col(k).alias(f"_key_{k}") for k in CANDLE_KEY])
        if width == "1m":
            source, layout, timed = tables.trades, TRADES_LAYOUT, minutes.withColumnRenamed("bucket_ts", "event_ts")
        else:
            source, layout, timed = tables.candles("1m"), CANDLES_LAYOUT, keys
        rows = only_partitions(
            read_table_at(spark, source, layout, with_partitions=True),
            layout,
            partition_values(with_partition_columns(timed, layout), layout),
        )
        if width == "1m":
            same = same_keys(("symbol",)) & F.col("minute_bucket").eqNullSafe(F.col("_key_bucket_ts"))
            candles = ohlcv(rows.join(wanted, same, "left_semi"), "1m")
        else:
            same = same_keys(("symbol",)) & bucket.eqNullSafe(F.col("_key_bucket_ts"))
            candles = rollup_ohlcv(rows.join(wanted, same, "left_semi"), width)
        replace_keys(spark, tables.candles(width), keys, candles, CANDLE_KEY, CANDLES_LAYOUT)


def incremental_run(spark: SparkSession, raw: DataFrame, tables: MarketTables) -> DataFrame:
    """The scheduled run: merge trades, then candles, within their lookbacks,
    then bring published tables up to date and run all checks.  Returns the
    check results."""
    from tickframe.plans.layers import refresh_market_layers

    refresh_trades(spark, raw, tables)
    refresh_candles(spark, tables)
    refresh_market_layers(spark, tables)
    return record_checks(spark, raw, tables)


def all_candles(spark: SparkSession, tables: MarketTables) -> DataFrame:
    """Every candle of the five tables with its ``width``."""
    parts = [read_candles(spark, tables, w).select(F.lit(w).alias("width"), *CANDLE_COLUMNS) for w in WIDTHS]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_trades")


def staged_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trade row typed, none dropped."""
    return stage_trades(_raw(spark, tables_dir)).select(*STAGED_COLUMNS)


def valid_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw trade rows that pass the validity rule, repeats kept."""
    return valid_trades(stage_trades(_raw(spark, tables_dir))).select(*STAGED_COLUMNS)


def latest_trade_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid copy of each (symbol, trade_id)."""
    staged = stage_trades(_raw(spark, tables_dir), keep_payload=True)
    return dedupe_latest(valid_trades(staged)).select(*STAGED_COLUMNS)


def trades_with_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated trades with their UTC date, minute and hour buckets."""
    staged = stage_trades(_raw(spark, tables_dir), keep_payload=True)
    bucketed = with_time_buckets(dedupe_latest(valid_trades(staged)))
    return bucketed.select("symbol", "trade_id", "event_ts", "event_date", "minute_bucket", "hour_bucket")


def clean_trades_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean trade table, computed without writing it."""
    return clean_trades(_raw(spark, tables_dir))


def build_trades_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the clean trade table: written partitioned by hour,
    checked for nulls and duplicate keys, and read back."""
    raw = _raw(spark, tables_dir)
    tables = MarketTables(new_work_dir(spark, "trades-full"))
    trades = build_trades(spark, raw, tables)
    quality.check_results(trades, TRADES_CHECKS).write.parquet(tables.checks)
    return trades


def trades_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event time over all clean trades and the number of clean trades."""
    trades = clean_trades(_raw(spark, tables_dir))
    return trades.agg(F.max("event_ts").alias("max_event_ts"), F.count(F.lit(1)).alias("n_trades"))


def candles_query(width: str):
    """Job computing the candles of one width from the raw trades (not written)."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        m1 = ohlcv(clean_trades(_raw(spark, tables_dir)), "1m")
        return m1 if width == "1m" else rollup_ohlcv(m1, width)

    job.__name__ = f"ohlcv_{width}"
    job.__doc__ = f"{width} candles per symbol from the clean trades."
    return job


ohlcv_1m = candles_query("1m")
ohlcv_5m = candles_query("5m")
ohlcv_15m = candles_query("15m")
ohlcv_1h = candles_query("1h")
ohlcv_1d = candles_query("1d")


def build_candles_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the five candle tables (each partitioned by day) with
    their checks; returns every candle with its width."""
    raw = _raw(spark, tables_dir)
    tables = MarketTables(new_work_dir(spark, "candles-full"))
    trades = build_trades(spark, raw, tables)
    candles = build_candles(spark, trades, tables)
    quality.run_checks([(candles[w], candle_checks(w)) for w in WIDTHS]).write.parquet(tables.checks)
    return all_candles(spark, tables)


def market_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job as a full refresh; returns (name, n_rows) per table."""
    from tickframe.plans.layers import publish_market_layers

    raw = _raw(spark, tables_dir)
    tables = MarketTables(new_work_dir(spark, "market-full"))
    full_refresh(spark, raw, tables)
    publish_market_layers(spark, tables_dir, tables)
    return table_counts(spark, tables)


def ohlcv_vwap_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price of each symbol and minute."""
    return vwap(clean_trades(_raw(spark, tables_dir)))


def candle_series_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, minutes with and without a one-minute candle between its
    first and last candle."""
    return series_density(ohlcv_1m(spark, tables_dir))


def null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per declared column of the raw and staged trade layers."""
    raw = _raw(spark, tables_dir)
    raw_nulls = quality.check_not_null(raw, RAW_CHECKS.not_null).select(F.lit("raw").alias("layer"), "*")
    staged = quality.check_not_null(stage_trades(raw), STAGING_CHECKS.not_null).select(F.lit("staging").alias("layer"), "*")
    return raw_nulls.unionByName(staged)


def staged_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade keys on more than one staged row, with their distinct prices."""
    staged = stage_trades(_raw(spark, tables_dir)).filter(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    return (
        staged.groupBy("symbol", "trade_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("price").alias("n_prices"))
        .filter(F.col("n_rows") > 1)
    )


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build, then every declared check with its failures."""
    raw = _raw(spark, tables_dir)
    tables = MarketTables(new_work_dir(spark, "checks"))
    return full_refresh(spark, raw, tables)


def trade_id_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing trade ids per symbol among the clean trades.

    The id pairs are read at several block levels; a reliable checkpoint in
    the shared folder keeps the raw decoding and deduplication to one pass.
    """
    shared_root(spark)
    ids = clean_trades(_raw(spark, tables_dir)).select("symbol", "trade_id").checkpoint()
    return trade_id_gaps(ids)


def late_trades_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, clean trades loaded later than the trade lookback allows."""
    return late_trades(clean_trades(_raw(spark, tables_dir)))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: raw rows, invalid rows, clean trades, repeats and corrections."""
    return redelivery_summary(stage_trades(_raw(spark, tables_dir)))


def ohlcv_1m_backfilled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute candles from trades, with the exchange's own where trades were lost."""
    exchange = exchange_candles(read_table(spark, tables_dir, "raw_candles"))
    return backfilled_candles(ohlcv_1m(spark, tables_dir), exchange)


def trades_with_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trades with the bid and ask quoted when they happened."""
    return with_quotes(clean_trades(_raw(spark, tables_dir)), ticker_quotes(read_table(spark, tables_dir, "raw_tickers")))


def orderbook_top_of_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best bid and ask per symbol after every order-book update."""
    use_utc(spark)
    return top_of_book(read_table(spark, tables_dir, "raw_depth"))


def orderbook_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each price level of the order books held which quantity."""
    use_utc(spark)
    return level_history(read_table(spark, tables_dir, "raw_depth"))


def rolling_24h_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and traded minute, the price range, volume and price change of the last 24 hours."""
    return rolling_day(ohlcv_1m(spark, tables_dir))


def point_in_time_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each minute candle, with the time during which it was the one known."""
    return candle_versions(_raw(spark, tables_dir))


def kline_vs_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final exchange klines against minute candles built from trades."""
    use_utc(spark)
    klines = final_klines(read_table(spark, tables_dir, "raw_candles"))
    return kline_reconciliation(klines, ohlcv_1m(spark, tables_dir))
