"""The feed decoder against the loader rules written with Python's json module."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickframe.functions.times import MAX_EPOCH_MS
from tickframe.operators.feeds import decode_messages

from tests.builders import messages

RECEIVED = dt.datetime(2025, 12, 3, 12, 30)
TIME_FIELD = {"trades-sub": ("T",), "orderbook-sub": ("E",), "tickers-sub": ("E",), "candles-sub": ("k", "T")}

# Made-up message parts: values of every JSON kind for each member.
scalar = st.one_of(
    st.none(),
    st.sampled_from(["AAA", "bbb", "CcC"]),
    st.integers(min_value=-5, max_value=10**19),
    st.sampled_from([1.5, 0.0]),
)
time_value = st.one_of(st.integers(min_value=-10, max_value=300_000_000_000_000), st.sampled_from(["17", None, 2.5]))
data_obj = st.fixed_dictionaries(
    {},
    optional={
        "s": scalar,
        "e": st.one_of(st.none(), st.sampled_from(["trade", "depthUpdate", "kline"]), st.integers(0, 9)),
        "T": time_value,
        "E": time_value,
        "k": st.one_of(st.fixed_dictionaries({}, optional={"T": time_value}), scalar),
    },
)
envelope = st.fixed_dictionaries({}, optional={"stream": st.just("x@y"), "data": st.one_of(data_obj, scalar, st.lists(st.integers(), max_size=2))})


def _text(draw_env, corruption):
    text = json.dumps(draw_env, separators=(",", ":"))
    if corruption == "cut":
        return text[: max(1, len(text) // 2)]
    if corruption == "bom":
        return "﻿" + text
    if corruption == "trailing":
        return text + " x"
    if corruption == "array":
        return "[" + text + "]"
    if corruption == "empty":
        return ""
    return text


def expected(sub: str, text: str):
    """(reason, stream_key, event_ms or None) following the loader rules."""
    try:
        root = json.loads(text)
    except ValueError:
        return ("bad_json", None, None)
    if not isinstance(root, dict):
        return ("bad_json", None, None)
    data = root.get("data", {})
    if not isinstance(data, dict):
        return ("bad_data", None, None)
    if "s" in data and not isinstance(data["s"], str):
        return ("bad_symbol", None, None)
    e = data.get("e")
    key = (data.get("s") or "").lower() + "@" + ("" if e is None else str(e))
    value = data
    for part in TIME_FIELD[sub]:
        value = value.get(part) if isinstance(value, dict) else None
    ok = isinstance(value, int) and not isinstance(value, bool) and 0 <= value <= MAX_EPOCH_MS
    return (None, key, value if ok else None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TIME_FIELD)),
            envelope,
            st.sampled_from(["none", "none", "none", "cut", "bom", "trailing", "array", "empty"]),
        ),
        min_size=5,
        max_size=40,
    )
)
def test_decoder_follows_loader_rules(spark, cases):
    rows = [(sub, _text(env, corruption)) for sub, env, corruption in cases]
    got = {r.message_id: r for r in decode_messages(messages(spark, rows)).collect()}
    for i, (sub, text) in enumerate(rows, start=1):
        reason, key, ms = expected(sub, text)
        row = got[i]
        assert row.reason == reason, text
        if reason is None:
            assert row.stream_key == key, text
            want = RECEIVED if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
            assert row.event_ts == want, text
            assert row.used_fallback == (ms is None), text
