"""Order-insensitive row comparison between Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("decimal", value.normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("timestamp", value)
    return (type(value).__name__, value)


def canonical(rows) -> list:
    """Rows as sorted tuples of normalised values (nulls sort first)."""
    keyed = [tuple((v is None, repr(_norm(v))) for v in row) for row in rows]
    return sorted(keyed)


def assert_same_rows(spark_rows, duck_rows) -> None:
    got, want = canonical(spark_rows), canonical(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference"
    # Repeated rows count as often as they occur.
    only_got = Counter(got) - Counter(want)
    only_want = Counter(want) - Counter(got)
    assert not only_got and not only_want, f"differ: {list(only_got)[:3]} vs {list(only_want)[:3]}"
