"""Which fields and types the messages of a feed hold, and since when.

JSON of any depth has no fixed schema that a column expression could walk, so
texts are walked in Python. Each Arrow batch sends on one row per path and
type, not one per message.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def value_types(text: str) -> set[tuple[str, str]]:
    """Paths and types of all values in a JSON text; one that isn't a complete value is ('$', 'invalid')."""
    try:
        # Numbers are not converted: only their being numbers counts, and they may have any length.
        waiting = [("$", json.loads(text, parse_int=lambda _: 0, parse_constant=_refuse))]
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    found = set()
    while waiting:
        path, value = waiting.pop()
        found.add((path, _KINDS[type(value)]))
        if isinstance(value, dict):
            # A lone surrogate in a key is no text that a table could hold.
            waiting += [(f"{path}.{key.encode(errors='replace').decode()}", member) for key, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", element) for element in value]
    return found


def _seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        types = rows["data"].map(lambda text: sorted(value_types(text or "")))
        seen = rows.drop(columns="data").assign(type=types).explode("type")
        seen = seen.assign(path=seen["type"].str[0], type=seen["type"].str[1])
        yield (
            seen.groupby(["subscription", "path", "type"], dropna=False)["received"]
            .agg(n_rows="count", first="min", last="max").reset_index()
        )


def feed_schema(messages: DataFrame) -> DataFrame:
    """Per subscription, path and JSON type: the messages that hold such a value, and when the first and last came.

    A member adds '.' and its key to the path of its object, an element '[]' to that
    of its array; the whole text is '$'. Keys are compared exactly, and of a
    repeated key the last value counts. Text that is no complete JSON value has type 'invalid'.
    """
    rows = messages.select("subscription", F.unix_micros("received_ts").alias("received"), "data")
    seen = rows.mapInPandas(_seen, "subscription string, path string, type string, n_rows bigint, first bigint, last bigint")
    return seen.groupBy("subscription", "path", "type").agg(
        F.sum("n_rows").alias("n_rows"),
        F.timestamp_micros(F.min("first")).alias("first_ts"),
        F.timestamp_micros(F.max("last")).alias("last_ts"),
    )
