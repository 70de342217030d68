"""Raw trades to clean trades.

``stage_trades`` types every raw row, ``valid_trades`` keeps usable rows,
``dedupe_latest`` keeps the latest valid copy of each trade and
``with_time_buckets`` adds the partition and candle buckets.  ``clean_trades``
chains the four in that order: validity is checked before deduplication, so
an invalid redelivery can never displace a valid trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.json import evaluate_once
from tickframe.functions.times import epoch_ms_to_ts, floor_ts, unix_day_date
from tickframe.schemas import PRICE

STAGED_COLUMNS = (
    "stream",
    "ingest_ts",
    "event_ts",
    "symbol",
    "trade_id",
    "price",
    "qty",
    "is_buyer_maker",
    "trade_ts",
    "event_time_ws",
)
CLEAN_COLUMNS = (
    "stream",
    "ingest_ts",
    "event_ts",
    "trade_ts",
    "event_time_ws",
    "symbol",
    "trade_id",
    "price",
    "qty",
    "is_buyer_maker",
    "event_date",
    "minute_bucket",
    "hour_bucket",
)


# Fields read from a trade object.  The exchange's keys differ only by case
# (t/T, e/E), so the payload is parsed with the keys as they are and the
# parsed struct is then renamed by position.  ``s`` is kept as a variant to
# tell a JSON string from other values, ``p`` and ``q`` so that unquoted numbers
# keep all digits; the rest arrive as text and are converted afterwards.
_TRADE_KEYS = "s variant, t string, p variant, q variant, m string, T string, E string"
_TRADE_NAMES = "s variant, id string, price variant, qty variant, maker string, trade_ms string, event_ms string"
PAYLOAD_SCHEMA = f"struct<{_TRADE_KEYS}, data: struct<{_TRADE_KEYS}>>"
_RENAMED = f"struct<{_TRADE_NAMES}, data: struct<{_TRADE_NAMES}>>"
_FIELDS = ("s", "id", "price", "qty", "maker", "trade_ms", "event_ms")


def trade_fields(parsed: Column) -> dict[str, Column]:
    """The trade's fields from a parsed payload (``PAYLOAD_SCHEMA``): those of
    the ``data`` member when that is an object (a combined-stream envelope),
    else those of the root.

    ``data`` parses to a non-null struct exactly when it is a JSON object,
    because every declared field accepts any JSON value.
    """
    data = parsed.getField("data")
    return {name: F.when(data.isNotNull(), data.getField(name)).otherwise(parsed.getField(name)) for name in _FIELDS}


def stage_trades(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Type every raw trade row, dropping none.

    ``symbol`` is the upper-cased ``s`` when it is a JSON string; ``t``,
    ``p``, ``q``, ``m``, ``T`` and ``E`` become the id, exact price and
    quantity, maker flag, trade time and exchange event time.  A missing key,
    JSON null or an unconvertible value gives null, never an error.
    ``keep_payload`` carries the payload text along for tie-breaking.

    The payload is parsed once per row into a column; every field is then
    read from that column.
    """
    parsed = evaluate_once(
        raw.select(
            "stream",
            "ingest_ts",
            "event_ts",
            "payload",
            F.from_json(F.col("payload"), PAYLOAD_SCHEMA).cast(_RENAMED).alias("_parsed"),
        )
    )
    f = trade_fields(F.col("_parsed"))
    symbol = F.when(F.schema_of_variant(f["s"]) == "STRING", F.try_variant_get(f["s"], "$", "string"))
    cols = [
        F.lower("stream").alias("stream"),
        "ingest_ts",
        "event_ts",
        F.upper(symbol).alias("symbol"),
        f["id"].try_cast("bigint").alias("trade_id"),
        F.try_variant_get(f["price"], F.lit("$"), "decimal(38,9)").alias("price"),
        F.try_variant_get(f["qty"], F.lit("$"), "decimal(38,9)").alias("qty"),
        f["maker"].try_cast("boolean").alias("is_buyer_maker"),
        epoch_ms_to_ts(f["trade_ms"].try_cast("bigint")).alias("trade_ts"),
        epoch_ms_to_ts(f["event_ms"].try_cast("bigint")).alias("event_time_ws"),
    ]
    if keep_payload:
        cols.append("payload")
    return parsed.select(*cols)


def valid_trades(staged: DataFrame) -> DataFrame:
    """Rows with a symbol, id, price and quantity, price and quantity above zero.

    Null times and a null maker flag do not exclude a row.
    """
    zero = F.lit(0).cast(PRICE)
    return staged.filter(
        F.col("symbol").isNotNull()
        & F.col("trade_id").isNotNull()
        & (F.col("price") > zero)
        & (F.col("qty") > zero)
    )


def latest_first(*tie_breaks: str) -> list[Column]:
    """Ordering that puts the most recently ingested copy first, ties broken
    by the greatest value of each further column."""
    return [F.col("ingest_ts").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breaks]


def dedupe_latest(
    df: DataFrame,
    keys: tuple[str, ...] = ("symbol", "trade_id"),
    order_by: list[Column] | None = None,
) -> DataFrame:
    """One row per key: the first row in ``order_by``.

    By default the latest ingest wins; ties go to the greatest event time,
    then payload text, then stream key, so the choice is deterministic.

    A top-1 ``row_number`` filter plans as a window group limit, which keeps
    only the best row per key on each side of the shuffle.  The key holds the
    trade id, so a busy symbol spreads over all partitions.
    """
    order = order_by if order_by is not None else latest_first("event_ts", "payload", "stream")
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(window)).filter("_rn = 1").drop("_rn")


def with_time_buckets(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Add the UTC ``event_date``, ``minute_bucket`` and ``hour_bucket`` of ``ts``."""
    col = F.col(ts)
    return df.withColumns(
        {
            "event_date": unix_day_date(col),
            "minute_bucket": floor_ts(col, 60),
            "hour_bucket": floor_ts(col, 3600),
        }
    )


def clean_from_valid(valid: DataFrame) -> DataFrame:
    """Clean trades from validated typed rows that still carry their payload:
    the latest copy of each trade, with its time buckets."""
    return with_time_buckets(dedupe_latest(valid)).select(*CLEAN_COLUMNS)


def clean_trades(raw: DataFrame) -> DataFrame:
    """The clean trade table: stage, validate, keep the latest valid copy, bucket."""
    return clean_from_valid(valid_trades(stage_trades(raw, keep_payload=True)))
