"""Message log to raw feed rows.

Each delivered message is routed by its subscription, decoded once, and
either shaped into a row of its feed's raw table or rejected with a reason.
The accept/reject line: a message is stored unless its text is not a JSON
object, its ``data`` member exists but is not an object, or ``data.s``
exists but is not a string.  A missing ``data`` counts as an empty object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.json import evaluate_once, json_kind, json_member, json_text_is_object, parse_complete_json
from tickframe.functions.times import MAX_EPOCH_MS, epoch_ms_to_ts

# Subscription -> feed, broker topic, raw table, stream-key column of that
# table, and the payload path holding the event time in epoch milliseconds.
FEED_ROUTES = (
    ("trades-sub", "trade", "trades-topic", "raw_trades", "stream", "$.data.T"),
    ("candles-sub", "candles", "candles-topic", "raw_candles", "s", "$.data.k.T"),
    ("orderbook-sub", "orderbook", "orderbook-topic", "raw_orderbook", "stream", "$.data.E"),
    ("tickers-sub", "tickers", "tickers-topic", "raw_tickers", "s", "$.data.E"),
)
RAW_TABLES = tuple(route[3] for route in FEED_ROUTES)
REJECTED = "rejected"


def _by_subscription(subscription: Column, field: int) -> Column:
    expr = None
    for route in FEED_ROUTES:
        cond = subscription == F.lit(route[0])
        expr = F.when(cond, F.lit(route[field])) if expr is None else expr.when(cond, F.lit(route[field]))
    return expr


def route_table(subscription: Column) -> Column:
    """The raw table that a subscription's messages land in."""
    return _by_subscription(subscription, 3)


def route_feeds(messages: DataFrame) -> DataFrame:
    """Tag each delivery with its feed, topic and raw table, by subscription only
    (the text is not read, so broken messages are routed too)."""
    sub = F.col("subscription")
    return messages.select(
        "message_id",
        "attempt",
        "received_ts",
        _by_subscription(sub, 1).alias("feed"),
        _by_subscription(sub, 2).alias("topic"),
        _by_subscription(sub, 3).alias("raw_table"),
    )


def topic_messages(messages: DataFrame) -> DataFrame:
    """Every delivery as (topic, value): its topic and its text unchanged."""
    return messages.select(_by_subscription(F.col("subscription"), 2).alias("topic"), F.col("data").alias("value"))


def _kind_of_member(parent_kind: Column, member: Column) -> Column:
    """Kind of a member of an object, or null when the parent is not an object.
    A missing parent counts as an empty object, so its members are missing."""
    return (
        F.when(parent_kind == "object", json_kind(member))
        .when(parent_kind == "missing", F.lit("missing"))
    )


def _coarse(kind: Column, kept: tuple[str, ...]) -> Column:
    """``kind`` when it is one of ``kept``, 'other' for any other kind."""
    return F.when(kind.isin(*kept), kind).when(kind.isNotNull(), F.lit("other"))


def event_time_field(subscription: Column, root: Column) -> Column:
    """The variant member holding the feed's event time."""
    expr = None
    for route in FEED_ROUTES:
        value = json_member(root, route[5])
        cond = subscription == F.lit(route[0])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def stream_key(root: Column) -> Column:
    """'symbol@eventtype' of a parsed message: lower-cased ``data.s``, '@' and
    ``data.e`` with its case kept; a missing part is the empty string."""
    symbol = F.lower(F.coalesce(F.try_variant_get(root, "$.data.s", "string"), F.lit("")))
    event_type = F.coalesce(F.try_variant_get(root, "$.data.e", "string"), F.lit(""))
    return F.concat(symbol, F.lit("@"), event_type)


def event_time(root: Column, subscription: Column, fallback: Column) -> Column:
    """The feed's event time: epoch milliseconds from ``data.T`` (trades),
    ``data.E`` (order book, tickers) or ``data.k.T`` (klines) when that field
    is a JSON integer in range, else ``fallback``."""
    field = event_time_field(subscription, root)
    ms = F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))
    return F.coalesce(epoch_ms_to_ts(ms, 0, MAX_EPOCH_MS), fallback)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every message once.

    Adds ``is_object``, ``data_kind`` ('object', 'missing', 'null', 'other';
    null unless the text is an object), ``symbol_kind`` (same kinds for
    ``data.s``), the lower-cased ``symbol``, the stream key, the feed's
    event time with its fallback flag, and the reject ``reason`` (null for
    accepted messages).
    """
    root = parse_complete_json(F.col("data"))
    parsed = messages.withColumn("_root", root)
    r = F.col("_root")
    is_object = json_text_is_object(r)
    data = json_member(r, "$.data")
    data_kind = F.when(is_object, _coarse(json_kind(data), ("object", "missing", "null")))
    symbol_kind = _coarse(_kind_of_member(data_kind, json_member(r, "$.data.s")), ("string", "missing", "null"))
    symbol = F.lower(F.coalesce(F.try_variant_get(r, "$.data.s", "string"), F.lit("")))
    decoded = parsed.select(
        *messages.columns,
        is_object.alias("is_object"),
        data_kind.alias("data_kind"),
        symbol_kind.alias("symbol_kind"),
        symbol.alias("symbol"),
        stream_key(r).alias("stream_key"),
        event_time(r, F.col("subscription"), F.lit(None).cast("timestamp")).alias("_feed_ts"),
    )
    decoded = evaluate_once(decoded)
    reason = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("data_kind").isin("null", "other"), F.lit("bad_data"))
        .when(F.col("symbol_kind").isin("null", "other"), F.lit("bad_symbol"))
    )
    return (
        decoded.withColumn("reason", reason)
        .withColumn("used_fallback", F.col("_feed_ts").isNull())
        .withColumn("event_ts", F.coalesce(F.col("_feed_ts"), F.col("received_ts")))
        .drop("_feed_ts")
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages the loader stores."""
    return decoded.filter(F.col("reason").isNull())


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages the loader cannot store, with the first reason that applies."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "message_id", "attempt", "subscription", "received_ts", "data", "reason"
    )


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted messages, rejected messages with their reason)."""
    return accepted(decoded), rejected_messages(decoded)


def to_raw(decoded: DataFrame, raw_table: str) -> DataFrame:
    """Raw rows of one feed: stream key, event time, load time and the message
    text exactly as received.  Candles and tickers name the key column ``s``."""
    route = next(r for r in FEED_ROUTES if r[3] == raw_table)
    return accepted(decoded).filter(F.col("subscription") == route[0]).select(
        F.col("stream_key").alias(route[4]),
        "event_ts",
        F.col("received_ts").alias("ingest_ts"),
        F.col("data").alias("payload"),
    )


def only_active(decoded: DataFrame, active_symbols: DataFrame) -> DataFrame:
    """Messages whose ``data.s`` is a string naming a trading symbol.

    The symbol list is one exchange listing, small enough for the planner to
    broadcast, so the message log is not shuffled.
    """
    keyed = decoded.filter((F.col("data_kind") == "object") & (F.col("symbol_kind") == "string"))
    symbols = active_symbols.select(F.col("symbol").alias("_active")).distinct()
    return keyed.join(symbols, keyed["symbol"] == symbols["_active"], "left_semi")
