"""Small hand-built inputs for tests.

All symbols, ids, prices and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tickframe.schemas import FEED_MESSAGES, RAW_TRADES

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_ms(ts: dt.datetime) -> int:
    return int(round(ts.timestamp() * 1000))


def trade_payload(symbol, trade_id, price, qty, event_ts: dt.datetime, enveloped: bool = False) -> str:
    body = {
        "e": "trade",
        "E": epoch_ms(event_ts) + 3,
        "s": symbol,
        "t": trade_id,
        "p": str(price),
        "q": str(qty),
        "T": epoch_ms(event_ts),
        "m": False,
        "M": True,
    }
    if enveloped:
        stream = f"{(symbol or '').lower()}@trade"
        return json.dumps({"stream": stream, "data": body}, separators=(",", ":"))
    return json.dumps(body, separators=(",", ":"))


def raw_trades(spark: SparkSession, rows) -> DataFrame:
    """Raw trade rows from (symbol, trade_id, price, qty, event_ts, ingest_ts[, enveloped])."""
    out = []
    for r in rows:
        symbol, trade_id, price, qty, event_ts, ingest_ts = r[:6]
        enveloped = r[6] if len(r) > 6 else False
        ev, ing = at(event_ts), at(ingest_ts)
        out.append(
            (f"{(symbol or '').lower()}@trade", ev, ing, trade_payload(symbol, trade_id, price, qty, ev, enveloped))
        )
    return spark.createDataFrame(out, RAW_TRADES)


def messages(spark: SparkSession, rows) -> DataFrame:
    """Message-log rows from (subscription, data text); ids count from 1."""
    received = at("2025-12-03 12:30:00")
    return spark.createDataFrame(
        [(i + 1, sub, received, 1, text) for i, (sub, text) in enumerate(rows)], FEED_MESSAGES
    )


def dec(text: str) -> Decimal:
    return Decimal(text)
