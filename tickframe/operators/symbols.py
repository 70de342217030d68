"""Exchange symbol lists: trading universe, status changes and filters.

A snapshot is one saved copy of the exchange's symbol list.  Snapshot
headers (id and time) are one row per fetch; symbol rows are one per listed
symbol per fetch, a small dimension compared with trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_ts

TRADING = "TRADING"

# Streams a subscriber opens for each trading symbol, in subscription order.
FEED_SUFFIXES = ("trade", "kline_1m", "depth", "ticker")


def listed_symbols(snapshots: DataFrame) -> DataFrame:
    """One row per listed symbol per snapshot: snapshot_id, taken_ts, symbol, status."""
    return snapshots.select(
        "snapshot_id", "taken_ts", F.explode("symbols").alias("_s")
    ).select("snapshot_id", "taken_ts", F.col("_s.symbol").alias("symbol"), F.col("_s.status").alias("status"))


def active_symbols(snapshots: DataFrame) -> DataFrame:
    """Per snapshot, the lower-cased symbols whose status is exactly TRADING."""
    return (
        listed_symbols(snapshots)
        .filter(F.col("status") == TRADING)
        .select("snapshot_id", "taken_ts", F.lower("symbol").alias("symbol"))
        .dropDuplicates(["snapshot_id", "symbol"])
    )


def latest_snapshot_id(snapshots: DataFrame) -> DataFrame:
    """One row: the id of the snapshot with the greatest taken_ts (ties: greatest id)."""
    return snapshots.agg(
        F.max_by("snapshot_id", F.struct("taken_ts", "snapshot_id")).alias("snapshot_id")
    )


def latest_active_symbols(snapshots: DataFrame) -> DataFrame:
    """Lower-cased trading symbols of the most recent snapshot."""
    latest = F.broadcast(latest_snapshot_id(snapshots))
    return active_symbols(snapshots).join(latest, "snapshot_id", "left_semi").select("symbol").distinct()


def subscription_streams(symbols: DataFrame) -> DataFrame:
    """The four feed streams of each symbol: symbol, feed and 'symbol@feed'."""
    feeds = F.array(*[F.lit(f) for f in FEED_SUFFIXES])
    return symbols.select("symbol", F.explode(feeds).alias("feed")).withColumn(
        "stream_name", F.concat("symbol", F.lit("@"), "feed")
    )


def snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """Snapshot headers in time order with the id and time of the one before.

    Only the headers (one small row per fetch) are ordered; symbol lists are
    joined afterwards by id.
    """
    order = Window.orderBy("taken_ts", "snapshot_id")
    return snapshots.select("snapshot_id", "taken_ts").withColumns(
        {
            "prev_snapshot_id": F.lag("snapshot_id").over(order),
            "next_taken_ts": F.lead("taken_ts").over(order),
        }
    )


def status_changes(snapshots: DataFrame) -> DataFrame:
    """Symbols whose status changed, appeared or disappeared between
    consecutive snapshots (symbols compared exactly; two nulls are equal)."""
    seq = snapshot_sequence(snapshots).filter(F.col("prev_snapshot_id").isNotNull())
    listed = listed_symbols(snapshots).select("snapshot_id", "symbol", "status")
    now = seq.join(listed, "snapshot_id").select(
        "snapshot_id", "taken_ts", "symbol", F.col("status").alias("new_status"), F.lit(True).alias("_now")
    )
    before = seq.join(listed.withColumnRenamed("snapshot_id", "prev_snapshot_id"), "prev_snapshot_id").select(
        "snapshot_id", "taken_ts", "symbol", F.col("status").alias("old_status"), F.lit(True).alias("_before")
    )
    both = now.join(before, ["snapshot_id", "taken_ts", "symbol"], "full_outer")
    changed = (
        F.col("_now").isNull()
        | F.col("_before").isNull()
        | ~F.col("new_status").eqNullSafe(F.col("old_status"))
    )
    return both.filter(changed).select("snapshot_id", "taken_ts", "symbol", "old_status", "new_status")


def governing_snapshot(trades: DataFrame, snapshots: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Rows with ``snapshot_id`` of the latest snapshot taken at or before
    their time ``ts``; rows without a time or older than every snapshot
    are left out.

    Each closed snapshot span is cut into the UTC hours it covers (one small
    row per hour of the snapshots' time range, broadcast after a size check),
    so a trade is joined on its hour and compared with the few spans of that
    hour only.  Trades at or after the most recent snapshot take its id,
    which is read once as a single value.  The trades are scanned once and
    never multiplied: spans do not overlap.
    """
    seq = snapshot_sequence(snapshots)
    # Of snapshots taken at the same instant only the greatest id governs.
    seq = seq.filter(F.col("next_taken_ts").isNull() | (F.col("next_taken_ts") > F.col("taken_ts")))
    latest = seq.filter(F.col("next_taken_ts").isNull()).select(F.unix_micros("taken_ts"), "snapshot_id").first()
    if latest is None:
        # No snapshot at all: no trade has a governing snapshot.
        return trades.filter(F.lit(False)).withColumn("snapshot_id", F.lit(None).cast("bigint"))
    latest_from, latest_id = latest
    hour = F.expr("INTERVAL 1 HOUR")
    last_micro = F.timestamp_micros(F.unix_micros("next_taken_ts") - 1)
    spans = seq.filter(F.col("next_taken_ts").isNotNull()).select(
        F.col("snapshot_id").alias("_span_id"),
        F.col("taken_ts").alias("_from"),
        F.col("next_taken_ts").alias("_to"),
        F.explode(F.sequence(floor_ts(F.col("taken_ts"), 3600), floor_ts(last_micro, 3600), hour)).alias("_hour"),
    )
    timed = trades.filter(F.col(ts).isNotNull()).withColumn("_hour", floor_ts(F.col(ts), 3600))
    cond = (
        (timed["_hour"] == spans["_hour"])
        & (timed[ts] >= spans["_from"])
        & (timed[ts] < spans["_to"])
    )
    joined = timed.join(spans, cond, "left")
    after_latest = F.col(ts) >= F.timestamp_micros(F.lit(latest_from))
    snapshot_id = F.coalesce(F.col("_span_id"), F.when(after_latest, F.lit(latest_id)))
    return joined.withColumn("snapshot_id", snapshot_id.cast("bigint")).filter(F.col("snapshot_id").isNotNull()).select(
        *trades.columns, "snapshot_id"
    )


def only_active_trades(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Trades whose symbol was TRADING in the latest snapshot taken at or before
    the trade; trades without a time or older than every snapshot are left out.

    After the governing snapshot is found, each trade matches at most one
    (snapshot_id, symbol) listing, so the join never multiplies rows.
    """
    governed = governing_snapshot(trades.select("symbol", "trade_id", "event_ts", "price", "qty"), snapshots)
    trading = listed_symbols(snapshots).filter(F.col("status") == TRADING).select("snapshot_id", "symbol").distinct()
    return governed.join(trading, ["snapshot_id", "symbol"]).select(
        "symbol", "trade_id", "event_ts", "price", "qty", "snapshot_id"
    )


def trading_when_received(decoded: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accepted messages whose symbol was TRADING in the symbol list that held
    when they were received, with that list's ``snapshot_id``.

    ``decoded`` comes from ``decode_messages``. Messages without a symbol or older than
    the first list are left out; symbols are compared lower-cased.
    """
    named = decoded.filter(F.col("reason").isNull() & (F.col("data_kind") == "object") & (F.col("symbol_kind") == "string"))
    listed = active_symbols(snapshots).select("snapshot_id", "symbol")
    return governing_snapshot(named, snapshots, "received_ts").join(listed, ["snapshot_id", "symbol"], "left_semi")
