"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tickframe.functions.json import (
    is_json_object,
    json_kind,
    json_member,
    json_text_is_object,
    parse_complete_json,
    parse_json_text,
)
from tickframe.functions.numbers import text_to_money
from tickframe.functions.times import (
    MAX_EPOCH_MS,
    epoch_ms_to_ts,
    floor_ts,
    unix_day_date,
)

__all__ = [
    "is_json_object",
    "MAX_EPOCH_MS",
    "epoch_ms_to_ts",
    "floor_ts",
    "json_kind",
    "json_member",
    "json_text_is_object",
    "parse_complete_json",
    "parse_json_text",
    "text_to_money",
    "unix_day_date",
]
