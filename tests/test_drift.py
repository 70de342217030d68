"""Fields and types found in made-up messages."""

from __future__ import annotations

from tickframe.operators.drift import feed_schema, value_types
from tickframe.schemas import FEED_MESSAGES

from tests.builders import at


def test_types_of_values():
    assert value_types('{"t": 1, "T": [[1.5, "x"], []], "t": null, "a.b": {"": true}}') == {
        ("$", "object"), ("$.t", "null"), ("$.T", "array"), ("$.T[]", "array"), ("$.T[][]", "number"), ("$.T[][]", "string"),
        ("$.a.b", "object"), ("$.a.b.", "boolean"),
    }
    assert value_types('{"\\ud800":1}') == {("$", "object"), ("$.?", "number")}
    for text in ("", "{", "\ufeff{}", "NaN", "1 2", "[" * 100_000):
        assert value_types(text) == {("$", "invalid")}
    assert value_types("9" * 10_000) == {("$", "number")}


def test_rows_and_times_of_each_type(spark):
    rows = [("a", 0, '{"x":1}'), ("a", 5, '{"x":1,"y":[1,2]}'), ("a", 3, '{"x":"1"}'), ("b", 4, "oops"), ("a", 5, '{"x":1,"y":[1,2]}')]
    messages = [(i, sub, at(f"2025-12-03 12:00:0{s}"), 1, text) for i, (sub, s, text) in enumerate(rows)]
    got = feed_schema(spark.createDataFrame(messages, FEED_MESSAGES).repartition(3)).collect()
    assert {(r.subscription, r.path, r.type): (r.n_rows, r.first_ts.second, r.last_ts.second) for r in got} == {
        ("a", "$", "object"): (4, 0, 5), ("a", "$.x", "number"): (3, 0, 5), ("a", "$.x", "string"): (1, 3, 3),
        ("a", "$.y", "array"): (2, 5, 5), ("a", "$.y[]", "number"): (2, 5, 5), ("b", "$", "invalid"): (1, 4, 4),
    }
