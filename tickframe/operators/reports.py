"""Monitoring reports over raw and clean tables.

Every per-symbol report is a grouped aggregate with a map-side partial
step, so a symbol holding a large share of all trades is reduced on each
executor before the shuffle.  Per-symbol orderings (trade id gaps) are split
into id ranges so that no single task sorts a whole symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.json import evaluate_once, json_member, parse_json_text
from tickframe.functions.times import epoch_ms_to_ts, floor_ts, millis_between
from tickframe.operators.candles import CANDLE_COLUMNS
from tickframe.operators.trades import dedupe_latest, latest_first
from tickframe.schemas import PRICE, TRADE_LOOKBACK_SECONDS

# Width in bits of the id blocks used to order trade ids: a window never
# holds more than 2**16 rows, however a symbol's ids are spread.
ID_BLOCK_BITS = 16


def trade_id_gaps(trades: DataFrame, bits: int = ID_BLOCK_BITS) -> DataFrame:
    """Per symbol, every pair of consecutive trade ids more than 1 apart.

    Consecutive ids are found in a hierarchy of id blocks.  Level 0 pairs
    neighbouring ids inside one block of 2**bits ids; each higher level
    summarises the non-empty blocks of the level below by their smallest and
    largest id and pairs neighbouring blocks inside one parent block.  Every
    pair of consecutive ids shares a block at exactly one level, so each gap
    is found once, and no window partition holds more than 2**bits rows even
    when one symbol carries a third of all trades.
    """
    level = trades.select("symbol", F.col("trade_id").alias("_lo"), F.col("trade_id").alias("_hi"))
    pairs = []
    shift = 0
    while True:
        parent = shift + bits
        keys = [F.col("symbol")] if parent >= 64 else [F.col("symbol"), F.shiftright("_lo", parent)]
        neighbour = F.lead("_lo").over(Window.partitionBy(*keys).orderBy("_lo"))
        pairs.append(
            level.withColumn("_next", neighbour)
            .filter(F.col("_next").isNotNull())
            .select("symbol", F.col("_hi").alias("id_before"), F.col("_next").alias("id_after"))
        )
        if parent >= 64:
            break
        level = level.groupBy("symbol", F.shiftright("_lo", parent).alias("_block")).agg(
            F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")
        )
        shift = parent
    gaps = reduce(DataFrame.unionByName, pairs)
    return gaps.withColumn("n_missing", F.col("id_after") - F.col("id_before") - 1).filter(F.col("n_missing") > 0)


def late_trades(trades: DataFrame, lookback_seconds: int = TRADE_LOOKBACK_SECONDS) -> DataFrame:
    """Per symbol: trades with a time, those loaded later than the lookback
    allows, and the largest load delay in milliseconds."""
    delay = millis_between(F.col("ingest_ts"), F.col("event_ts"))
    return (
        trades.filter(F.col("event_ts").isNotNull())
        .select("symbol", delay.alias("_d"))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.count_if(F.col("_d") > lookback_seconds * 1000).alias("n_late"),
            F.max("_d").alias("max_delay_ms"),
        )
    )


def redelivery_summary(staged: DataFrame) -> DataFrame:
    """Per symbol: raw rows, invalid rows, clean trades, repeated and corrected ids.

    One pass: rows are first combined per (symbol, trade_id) (partial
    aggregation collapses repeated deliveries on each executor), then per
    symbol.  A row is valid when it has a symbol, id, price and quantity
    and both numbers are above zero; rows without a symbol are reported
    together, all as invalid.
    """
    zero = F.lit(0).cast(PRICE)
    valid = (
        F.col("symbol").isNotNull()
        & F.col("trade_id").isNotNull()
        & F.coalesce((F.col("price") > zero) & (F.col("qty") > zero), F.lit(False))
    )
    per_key = (
        staged.select("symbol", "trade_id", "price", valid.alias("_valid"))
        .groupBy("symbol", "trade_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("_valid")).alias("_valid_rows"),
            F.count_distinct(F.when(F.col("_valid"), F.col("price"))).alias("_prices"),
        )
    )
    return per_key.groupBy("symbol").agg(
        F.sum("_rows").alias("raw_rows"),
        (F.sum("_rows") - F.sum("_valid_rows")).alias("invalid_rows"),
        F.count_if(F.col("_valid_rows") > 0).alias("clean_trades"),
        F.count_if(F.col("_valid_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_prices") > 1).alias("corrected_keys"),
    )


def exchange_candles(raw_candles: DataFrame) -> DataFrame:
    """The exchange's own final one-minute candles, in the columns of ours.

    The latest delivery counts; rows that lack a value, or count no trades, are ignored.
    """
    root = parse_json_text(F.col("payload"))
    v = F.col("_v")
    k = json_member(v, "$.data.k")
    numbers = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}
    fields = evaluate_once(
        raw_candles.select("ingest_ts", "payload", root.alias("_v")).select(
            "ingest_ts",
            "payload",
            F.try_variant_get(k, "$.x", "boolean").alias("_final"),
            F.upper(F.try_variant_get(v, "$.data.s", "string")).alias("symbol"),
            epoch_ms_to_ts(F.try_variant_get(k, "$.t", "bigint")).alias("bucket_ts"),
            *[F.try_variant_get(k, f"$.{key}", "decimal(38,9)").alias(name) for name, key in numbers.items()],
            F.try_variant_get(k, "$.n", "bigint").alias("n_trades"),
        )
    )
    whole = fields.filter("_final and n_trades > 0").dropna(subset=list(CANDLE_COLUMNS))
    return dedupe_latest(whole, ("symbol", "bucket_ts"), latest_first("payload")).select(*CANDLE_COLUMNS)


def backfilled_candles(own: DataFrame, exchange: DataFrame) -> DataFrame:
    """Own minute candles, replaced whole by the exchange's where that one counts more trades.

    ``source`` says which was taken: 'trades' or 'exchange'.
    """
    key = ["symbol", "bucket_ts"]
    values = [c for c in CANDLE_COLUMNS if c not in key]
    ours = own.filter("bucket_ts is not null").select(*key, F.struct(*values).alias("_own"))
    both = ours.join(exchange.select(*key, F.struct(*values).alias("_exchange")), key, "full")
    lost = F.col("_own").isNull() | F.coalesce(F.col("_exchange.n_trades") > F.col("_own.n_trades"), F.lit(False))
    taken = both.select(
        *key,
        F.when(lost, F.col("_exchange")).otherwise(F.col("_own")).alias("_candle"),
        F.when(lost, F.lit("exchange")).otherwise(F.lit("trades")).alias("source"),
    )
    return taken.select(*key, "_candle.*", "source")


def final_klines(raw_candles: DataFrame) -> DataFrame:
    """Final one-minute klines from raw candle rows, latest delivery per
    (symbol, bucket_ts): symbol, bucket_ts, close, volume, n."""
    root = parse_json_text(F.col("payload"))
    parsed = raw_candles.select("ingest_ts", "payload", root.alias("_v"))
    v = F.col("_v")
    k = json_member(v, "$.data.k")
    fields = evaluate_once(
        parsed.select(
            "ingest_ts",
            "payload",
            F.try_variant_get(k, "$.x", "boolean").alias("_final"),
            F.upper(F.try_variant_get(v, "$.data.s", "string")).alias("symbol"),
            epoch_ms_to_ts(F.try_variant_get(k, "$.t", "bigint")).alias("bucket_ts"),
            F.try_variant_get(k, "$.c", "decimal(38,9)").alias("close"),
            F.try_variant_get(k, "$.v", "decimal(38,9)").alias("volume"),
            F.try_variant_get(k, "$.n", "bigint").alias("n"),
        )
    )
    final = fields.filter(F.col("_final"))
    latest = dedupe_latest(final, ("symbol", "bucket_ts"), latest_first("payload"))
    return latest.select("symbol", "bucket_ts", "close", "volume", "n")


def kline_reconciliation(klines: DataFrame, candles: DataFrame) -> DataFrame:
    """Exchange klines against candles built from trades, per symbol and minute."""
    c = candles.filter(F.col("bucket_ts").isNotNull()).select(
        "symbol", "bucket_ts", F.col("close").alias("_c_close"), F.col("volume").alias("_c_volume"), "n_trades"
    )
    k = klines.withColumn("_in_k", F.lit(True))
    joined = k.join(c.withColumn("_in_c", F.lit(True)), ["symbol", "bucket_ts"], "full_outer")
    in_k = F.coalesce(F.col("_in_k"), F.lit(False))
    in_c = F.coalesce(F.col("_in_c"), F.lit(False))
    # One place less leaves room for an exact difference; larger amounts lose their last decimals instead.
    narrow, rounded = "decimal(37,9)", "decimal(38,7)"

    def diff(a: str, b: str) -> Column:
        exact = (F.col(a).try_cast(narrow) - F.col(b).try_cast(narrow)).try_cast(PRICE)
        return F.coalesce(exact, F.try_subtract(F.col(a).try_cast(rounded), F.col(b).try_cast(rounded)).try_cast(PRICE))

    close_diff, volume_diff = diff("close", "_c_close"), diff("volume", "_c_volume")
    trades_diff = F.col("n") - F.col("n_trades")
    both = in_k & in_c
    matches = both & F.coalesce((close_diff == 0) & (volume_diff == 0) & (trades_diff == 0), F.lit(False))
    return joined.select(
        "symbol",
        "bucket_ts",
        in_k.alias("in_klines"),
        in_c.alias("in_candles"),
        F.when(both, close_diff).alias("close_diff"),
        F.when(both, volume_diff).alias("volume_diff"),
        F.when(both, trades_diff).alias("trades_diff"),
        matches.alias("matches"),
    )


def union_raw_feeds(feeds: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows of several raw tables with a ``feed`` label and a common ``stream`` column."""
    parts = [
        df.select(F.lit(feed).alias("feed"), F.col(key).alias("stream"), "event_ts", "ingest_ts", "payload")
        for feed, df, key in feeds
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed: exact row count and approximate 50/90/99th percentiles of load delay (ms)."""
    lag = millis_between(F.col("ingest_ts"), F.col("event_ts"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        raw.filter(F.col("event_ts").isNotNull())
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(
            "feed",
            "n_rows",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p90_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )


def feed_freshness(raw: DataFrame) -> DataFrame:
    """Per feed and symbol (stream key before '@', lower-cased): rows, latest
    event time and latest load time."""
    symbol = F.lower(F.substring_index(F.col("stream"), "@", 1))
    return raw.groupBy("feed", symbol.alias("symbol")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("event_ts").alias("last_event_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def ingest_rate_by_minute(raw: DataFrame, late_seconds: int = TRADE_LOOKBACK_SECONDS) -> DataFrame:
    """Rows loaded per feed per minute of load time, and how many were late."""
    delay_us = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    late = F.coalesce(delay_us > F.lit(late_seconds * 1_000_000), F.lit(False))
    return raw.groupBy("feed", floor_ts(F.col("ingest_ts"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")
    )


def text_digest(text: str):
    """Grouping key standing for a text: its length and SHA-256 digest.

    Grouping by the digest moves 40 bytes per row through the shuffle
    instead of the whole message; two different texts of equal length share
    a key only on a SHA-256 collision.  A null text keeps a null key.
    """
    return F.when(F.col(text).isNotNull(), F.struct(F.octet_length(text).alias("n"), F.sha2(F.col(text), 256).alias("h")))


def raw_feed_redeliveries(raw: DataFrame) -> DataFrame:
    """Per feed: rows, distinct payload texts, payloads stored more than once
    and the extra rows they make."""
    per_payload = raw.groupBy("feed", text_digest("payload").alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_payload.groupBy("feed")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_payloads"),
            F.count_if(F.col("_n") > 1).alias("n_repeated_payloads"),
        )
        .withColumn("n_extra_rows", F.col("n_rows") - F.col("n_payloads"))
    )


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Broker message ids delivered more than once, with attempts and times.

    Deliveries are first combined per (message_id, text digest), which
    collapses identical copies on each executor, then per message id; both
    steps are hash aggregations with fixed-width buffers.
    """
    per_text = messages.groupBy("message_id", text_digest("data").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("attempt").alias("_attempt"),
        F.min("received_ts").alias("_first"),
        F.max("received_ts").alias("_last"),
    )
    return (
        per_text.groupBy("message_id")
        .agg(
            F.sum("_n").alias("n_deliveries"),
            F.max("_attempt").alias("max_attempt"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
            (F.count(F.lit(1)) == 1).alias("same_text"),
        )
        .filter(F.col("n_deliveries") > 1)
    )


def candle_drift(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Candles where an incremental build differs from a full build.

    ``side`` is 'full_only', 'incremental_only' or 'different'; a null
    bucket compares equal to a null bucket.
    """
    values = ("open", "high", "low", "close", "volume", "n_trades")
    f = full.select("symbol", "bucket_ts", *[F.col(c).alias(f"f_{c}") for c in values], F.lit(True).alias("_f"))
    i = incremental.select(
        F.col("symbol").alias("_is"), F.col("bucket_ts").alias("_ib"),
        *[F.col(c).alias(f"i_{c}") for c in values], F.lit(True).alias("_i"),
    )
    cond = f["symbol"].eqNullSafe(i["_is"]) & f["bucket_ts"].eqNullSafe(i["_ib"])
    joined = f.join(i, cond, "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"f_{c}").eqNullSafe(F.col(f"i_{c}")) for c in values])
    side = (
        F.when(F.col("_i").isNull(), F.lit("full_only"))
        .when(F.col("_f").isNull(), F.lit("incremental_only"))
        .when(~same, F.lit("different"))
    )
    return joined.select(
        F.coalesce(F.col("symbol"), F.col("_is")).alias("symbol"),
        F.when(F.col("_f").isNotNull(), F.col("bucket_ts")).otherwise(F.col("_ib")).alias("bucket_ts"),
        side.alias("side"),
        F.col("f_n_trades").alias("full_n_trades"),
        F.col("i_n_trades").alias("incr_n_trades"),
    ).filter(F.col("side").isNotNull())

