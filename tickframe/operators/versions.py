"""Minute candles as they were known at any time.

Trades arrive late, repeated and corrected, so a candle changes after its
minute has passed. ``candle_versions`` gives each state of each candle with the
time during which it held. A backtest that reads only what was known at
its own clock then sees no later corrections.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_ts
from tickframe.operators.trades import dedupe_latest, stage_trades, valid_trades

_EXACT = Context(prec=76)
_LIMIT = Decimal(10) ** 29
_AMOUNT = pa.decimal128(38, 9)
_AMOUNTS = ("open", "high", "low", "close", "volume")
_VERSIONS = pa.schema(
    [("symbol", pa.string()), ("bucket", pa.int64()), ("known_from", pa.int64()), ("known_to", pa.int64())]
    + [(name, _AMOUNT) for name in _AMOUNTS]
    + [("n_trades", pa.int64())]
)


class _Candle:
    """One candle while its changes are read in order of time.

    Each of open, high, low and close is the price of the trade that comes first
    in some order. Of trades that stay for good only the first is kept;
    those to be replaced wait in a heap until their time is over.
    """

    def __init__(self) -> None:
        self.staying: list[tuple | None] = [None] * 4
        self.leaving: list[list[tuple]] = [[] for _ in range(4)]
        self.volume, self.n_trades = Decimal(0), 0

    def add(self, until: int | None, ts: int, trade_id: int, price: Decimal, qty: Decimal) -> None:
        self.volume, self.n_trades = _EXACT.add(self.volume, qty), self.n_trades + 1
        for i, order in enumerate(((ts, trade_id), (price.copy_negate(),), (price,), (-ts, -trade_id))):
            if until is not None:
                heappush(self.leaving[i], (order, until, price))
            elif self.staying[i] is None or order < self.staying[i][0]:
                self.staying[i] = (order, until, price)

    def remove(self, qty: Decimal) -> None:
        self.volume, self.n_trades = _EXACT.subtract(self.volume, qty), self.n_trades - 1

    def values(self, now: int) -> tuple | None:
        """The six values at a time, or None while the candle has no trade."""
        if not self.n_trades:
            return None
        prices = []
        for staying, leaving in zip(self.staying, self.leaving, strict=True):
            while leaving and leaving[0][1] <= now:
                heappop(leaving)
            prices.append(min((x for x in (staying, leaving[0] if leaving else None) if x), key=lambda x: x[0])[2])
        return (*prices, self.volume if self.volume < _LIMIT else None, self.n_trades)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Versions from changes that are sorted by candle and time."""
    key = now = since = held = None
    candle, out = _Candle(), []

    def settle(values: tuple | None) -> None:
        """Ends the version that was held if the changes up to ``now`` made another one."""
        nonlocal since, held
        if values != held:
            if held is not None:
                out.append((*key, since, now, *held))
            since, held = now, values

    for batch in batches:
        for symbol, bucket, at, is_new, *trade in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (symbol, bucket) or now != at:
                if key is not None:
                    settle(candle.values(now))
                if key != (symbol, bucket):
                    if held is not None:
                        out.append((*key, since, None, *held))
                    key, candle, held = (symbol, bucket), _Candle(), None
                now = at
            if is_new:
                candle.add(*trade)
            else:
                candle.remove(trade[-1])
        if out:
            yield _batch(out)
            out.clear()
    if key is not None:
        settle(candle.values(now))
        if held is not None:
            out.append((*key, since, None, *held))
        if out:
            yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _VERSIONS)], schema=_VERSIONS)


def candle_versions(raw: DataFrame) -> DataFrame:
    """Every version of each one-minute candle, with the load times from and up to which it held.

    A version holds from ``known_from`` up to, but not including, ``known_to``,
    which is null for what still stands. At any time the versions that hold are
    the candles of the trades loaded by then. Rows loaded at the same instant act
    together, and loads that leave a candle as it was begin no version. A trade
    whose later copy lies in another minute leaves its old candle.

    Repeats are dropped where the copies of a trade meet. The changes of a candle are then
    read as a sorted stream that holds one candle at a time, of which only
    trades yet to be replaced are kept.
    """
    # One shuffle by trade serves all three steps on its copies.
    staged = valid_trades(stage_trades(raw, keep_payload=True)).repartition("symbol", "trade_id")
    copies = dedupe_latest(staged, ("symbol", "trade_id", "ingest_ts")).withColumn("_value", F.struct("event_ts", "price", "qty"))
    loads = Window.partitionBy("symbol", "trade_id").orderBy("ingest_ts")
    changed = copies.withColumn("_last", F.lag("_value").over(loads)).filter(~F.col("_value").eqNullSafe(F.col("_last")))
    held = changed.select(
        "symbol",
        F.unix_micros(floor_ts(F.col("event_ts"), 60)).alias("bucket"),
        F.unix_micros("ingest_ts").alias("since"),
        F.unix_micros(F.lead("ingest_ts").over(loads)).alias("until"),
        F.coalesce(F.unix_micros("event_ts"), F.lit(0)).alias("ts"),
        "trade_id", "price", "qty",
    )
    change = F.explode(
        F.filter(
            F.array(
                F.struct(F.col("since").alias("at"), F.lit(True).alias("is_new")),
                F.struct(F.col("until").alias("at"), F.lit(False).alias("is_new")),
            ),
            lambda c: c["at"].isNotNull(),
        )
    )
    changes = (
        held.select("*", change.alias("_c"))
        .select("symbol", "bucket", "_c.at", "_c.is_new", "until", "ts", "trade_id", "price", "qty")
        .repartition("symbol", "bucket")
        .sortWithinPartitions("symbol", "bucket", "at")
    )
    amounts = ", ".join(f"{name} decimal(38,9)" for name in _AMOUNTS)
    versions = changes.mapInArrow(_replay, f"symbol string, bucket long, known_from long, known_to long, {amounts}, n_trades long")
    return versions.select(
        "symbol",
        F.timestamp_micros("bucket").alias("bucket_ts"),
        F.timestamp_micros("known_from").alias("known_from"),
        F.timestamp_micros("known_to").alias("known_to"),
        *_AMOUNTS,
        "n_trades",
    )
