"""Quotes and order books: best bid and ask, and the trades made at them."""

from __future__ import annotations

from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.json import evaluate_once, is_json_object, json_member, parse_json_text
from tickframe.functions.times import floor_ts
from tickframe.operators.trades import dedupe_latest, latest_first

DECIMAL = "decimal(38,9)"
#: Updates of one symbol that a task replays at a time.
REPLAYED_UPDATES = 2000


def _event(payload: str) -> Column:
    """The event of a payload: its ``data`` member when that is an object, else the whole."""
    root = parse_json_text(F.col(payload))
    data = json_member(root, "$.data")
    return F.when(is_json_object(data), data).otherwise(root)


def ticker_quotes(raw_tickers: DataFrame) -> DataFrame:
    """Best bid and ask of every ticker row that has both above zero."""
    v = F.col("_v")
    quotes = raw_tickers.select("event_ts", "ingest_ts", "payload", _event("payload").alias("_v")).select(
        "event_ts",
        "ingest_ts",
        "payload",
        F.upper(F.try_variant_get(v, "$.s", "string")).alias("symbol"),
        F.try_variant_get(v, "$.b", DECIMAL).alias("bid"),
        F.try_variant_get(v, "$.a", DECIMAL).alias("ask"),
    )
    return evaluate_once(quotes).filter("symbol is not null and bid > 0 and ask > 0 and event_ts is not null")


def with_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade with its symbol's latest quote at or before it.

    Trades and quotes meet by symbol and hour. Each hour begins with the last
    quote of the hours before, so no task needs a symbol's whole history.
    Trades without a time are left out; ties between quotes go to the latest
    load, then the greatest payload.
    """
    hour = floor_ts(F.col("event_ts"), 3600).alias("_hour")
    trades = trades.filter("event_ts is not null").select("symbol", hour, "event_ts", F.struct("trade_id", "price", "qty").alias("_trade"))
    quote = F.struct("event_ts", "ingest_ts", "payload", "bid", "ask").alias("_quote")
    quotes = quotes.select("symbol", hour, quote)
    closing = quotes.groupBy("symbol", "_hour").agg(F.max("_quote").alias("_quote"))
    hours = trades.groupBy("symbol", "_hour").agg(F.lit(True).alias("_traded")).join(closing, ["symbol", "_hour"], "full")
    before = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        hours.withColumn("_quote", F.last("_quote", ignorenulls=True).over(before))
        .filter("_traded and _quote is not null")
        .select("symbol", "_hour", "_quote")
    )
    events = quotes.unionByName(opening).withColumn("event_ts", F.col("_quote.event_ts")).unionByName(trades, allowMissingColumns=True)
    order = Window.partitionBy("symbol", "_hour").orderBy(
        "event_ts", F.col("_trade").isNotNull(), "_quote.ingest_ts", "_quote.payload"
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = events.withColumn("_quote", F.last("_quote", ignorenulls=True).over(so_far)).filter("_trade is not null")
    # Two places less leave room for exact sums. The rare amounts that need all places lose their last decimals instead.
    amounts = [F.col(c) for c in ("_trade.price", "_quote.bid", "_quote.ask")]
    price, bid, ask = (c.try_cast("decimal(36,9)") for c in amounts)
    exact = F.abs((price - bid) + (price - ask)).try_cast(DECIMAL)
    price, bid, ask = (c.try_cast("decimal(38,7)") for c in amounts)
    rounded = F.abs(F.try_add(F.try_subtract(price, bid), F.try_subtract(price, ask))).try_cast(DECIMAL)
    return met.select(
        "symbol",
        "_trade.trade_id",
        "event_ts",
        "_trade.price",
        "_trade.qty",
        F.col("_quote.event_ts").alias("quote_ts"),
        "_quote.bid",
        "_quote.ask",
        F.coalesce(exact, rounded).alias("effective_spread"),
    )


def _replay(rows: pd.DataFrame) -> pd.DataFrame:
    """Best levels after each update of one stretch; rows without an update are the book it starts from."""
    # Level changes of one update come before the row of the update itself.
    rows = rows.sort_values(["update_id", "is_update"], kind="stable")
    books, tops, out = {"b": {}, "a": {}}, {"b": [], "a": []}, []
    for update, done, micros, side, price, qty in zip(
        *(rows[c] for c in ("update_id", "is_update", "micros", "side", "price", "qty")), strict=True
    ):
        if not done:
            if qty > 0:
                if price not in books[side]:
                    heappush(tops[side], -price if side == "b" else price)
                books[side][price] = qty
            else:
                books[side].pop(price, None)
            continue
        best = []
        for side, sign in (("b", -1), ("a", 1)):
            top, book = tops[side], books[side]
            while top and sign * top[0] not in book:
                heappop(top)
            best += [sign * top[0], book[sign * top[0]]] if top else [None, None]
        out.append((rows["symbol"].iat[0], update, micros, *best))
    columns = ["symbol", "update_id", "micros", "bid_price", "bid_qty", "ask_price", "ask_qty"]
    return pd.DataFrame(out, columns=columns).astype({"micros": "Int64"})


def depth_updates(raw_depth: DataFrame) -> DataFrame:
    """Order-book updates by symbol and ``update_id``: event_ts and the named levels ``b`` and ``a``.

    A repeated id counts once, by its latest load.
    """
    v = F.col("_v")
    parsed = raw_depth.select("event_ts", "ingest_ts", "payload", _event("payload").alias("_v")).select(
        "event_ts",
        "ingest_ts",
        "payload",
        F.upper(F.try_variant_get(v, "$.s", "string")).alias("symbol"),
        F.try_variant_get(v, "$.u", "bigint").alias("update_id"),
        *[F.try_variant_get(v, f"$.{side}", "array<array<string>>").alias(side) for side in "ba"],
    )
    usable = evaluate_once(parsed).filter("symbol is not null and update_id is not null")
    return dedupe_latest(usable, ("symbol", "update_id"), latest_first("event_ts", "payload")).drop("payload", "ingest_ts")


def named_levels(updates: DataFrame, *keep: str) -> DataFrame:
    """The levels that each update names: its columns ``keep``, side ('b' or 'a'), price and the last qty given for it."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("levels")) for side in "ba"])
    return (
        updates.select(*keep, F.inline(sides))
        .select(*keep, "side", F.posexplode("levels").alias("place", "level"))
        .withColumn("price", F.get("level", F.lit(0)).try_cast(DECIMAL))
        .withColumn("qty", F.get("level", F.lit(1)).try_cast(DECIMAL))
        .filter("price is not null and qty is not null")
        .groupBy(*keep, "side", "price")
        .agg(F.max_by("qty", "place").alias("qty"))
    )


def level_history(raw_depth: DataFrame) -> DataFrame:
    """How long each price level of the order books held which quantity.

    One row per run of updates with the same quantity above 0. The book after
    update u is the rows with ``from_update_id`` <= u and ``to_update_id`` null or above u.
    Only the updates that name one price are ordered together.
    """
    levels = named_levels(depth_updates(raw_depth), "symbol", "update_id", "event_ts")
    level = Window.partitionBy("symbol", "side", "price").orderBy("update_id")
    changes = levels.withColumn("_before", F.lag("qty", 1, 0).over(level)).filter("qty <> _before")
    runs = changes.withColumns({"to_update_id": F.lead("update_id").over(level), "to_ts": F.lead("event_ts").over(level)})
    return runs.filter("qty > 0").select(
        "symbol",
        F.when(F.col("side") == "b", "bid").otherwise("ask").alias("side"),
        "price",
        "qty",
        F.col("update_id").alias("from_update_id"),
        "to_update_id",
        F.col("event_ts").alias("from_ts"),
        "to_ts",
    )


def _in_stretches(updates: DataFrame) -> DataFrame:
    """Each update with the number of its stretch, ``part``: fewer than twice ``REPLAYED_UPDATES`` updates of a symbol in a row.

    Updates are counted by ranges of ids, and only these counts are added up
    in order. The updates of a busy symbol are never sorted in one task.
    """
    ranged = updates.withColumn("_range", F.floor(F.col("update_id") / REPLAYED_UPDATES))
    counts = ranged.groupBy("symbol", "_range").agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy("symbol").orderBy("_range"))
    stretches = counts.select("symbol", "_range", F.floor((up_to - F.col("_n")) / REPLAYED_UPDATES).alias("part"))
    return ranged.join(stretches, ["symbol", "_range"]).drop("_range")


def top_of_book(raw_depth: DataFrame) -> DataFrame:
    """Best bid and ask of a symbol after each order-book update.

    Updates apply in the order of their ids to a book that starts empty; a
    repeated id counts once, by its latest load. Each symbol's updates are cut
    into stretches. A level lives until its price is named again, so the book
    at the start of a stretch is known without replaying the ones before.
    """
    updates = _in_stretches(depth_updates(raw_depth))

    levels = named_levels(updates, "symbol", "part", "update_id")
    named_again = F.lead("part").over(Window.partitionBy("symbol", "side", "price").orderBy("update_id"))
    last = updates.groupBy("symbol").agg(F.max("part").alias("last"))
    opening = (
        levels.withColumn("until", named_again)
        .filter("qty > 0")
        .join(last, "symbol")
        .withColumn("until", F.coalesce("until", "last"))
        .filter("until > part")
        .withColumn("part", F.explode(F.expr("sequence(part + 1, until)")))
        .withColumn("update_id", F.lit(-(2**63)).cast("bigint"))
    )
    columns = ["symbol", "part", "update_id", "side", "price", "qty"]
    changes = levels.select(columns).unionByName(opening.select(columns)).withColumn("is_update", F.lit(False))
    marks = updates.select("symbol", "part", "update_id", F.unix_micros("event_ts").alias("micros"), F.lit(True).alias("is_update"))
    best = f"symbol string, update_id long, micros long, bid_price {DECIMAL}, bid_qty {DECIMAL}, ask_price {DECIMAL}, ask_qty {DECIMAL}"
    replayed = changes.unionByName(marks, allowMissingColumns=True).groupBy("symbol", "part").applyInPandas(_replay, best)
    return replayed.select(
        "symbol", "update_id", F.timestamp_micros("micros").alias("event_ts"), "bid_price", "bid_qty", "ask_price", "ask_qty"
    )
