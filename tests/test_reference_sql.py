"""Every job with a fixed result returns the same rows as its reference SQL."""

from __future__ import annotations

import pytest

from tickframe.plans import feeds, finance, market, storage, symbols
from tickframe.plans.reference import reference_sql

from tests.rows import assert_same_rows


def test_jsonl_roundtrip_returns_rows_unchanged(spark, duck, tables_dir):
    got = storage.raw_jsonl_roundtrip(spark, tables_dir).collect()
    want = duck.execute("SELECT stream, event_ts, ingest_ts, payload FROM raw_trades").fetchall()
    assert_same_rows(got, want)


def test_lag_quantiles_are_within_one_percent_of_exact_rank(spark, duck, tables_dir):
    import math

    got = {r.feed: r for r in feeds.lag_quantiles(spark, tables_dir).collect()}
    lags = duck.execute(
        "SELECT feed, CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000.0) AS BIGINT) AS lag "
        "FROM (" + reference_sql("raw_feed_rows") + ") WHERE event_ts IS NOT NULL"
    ).fetchall()
    by_feed = {}
    for feed, lag in lags:
        by_feed.setdefault(feed, []).append(lag)
    assert set(got) == set(by_feed)
    for feed, values in by_feed.items():
        values.sort()
        n = len(values)
        assert got[feed].n_rows == n
        for q, value in ((0.5, got[feed].p50_ms), (0.9, got[feed].p90_ms), (0.99, got[feed].p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


ODD_CASES = [
    (market.clean_trades_query, "clean_trades"),
    (market.ohlcv_1m, "candles_1m"),
    (market.ohlcv_1d, "candles_1d"),
    (market.redelivery_report, "redelivery_summary"),
    (market.staged_duplicate_keys, "staged_duplicate_keys"),
    (feeds.decode_envelope, "envelope_kinds"),
    (feeds.rejected, "rejected_messages"),
    (feeds.message_redelivery_report, "message_redeliveries"),
    (feeds.ingest_rate, "ingest_rate_by_minute"),
    (finance.finance_days, "finance_days"),
    (symbols.symbol_status_changes, "symbol_status_changes"),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    import os

    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    import duckdb

    from tests.conftest import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    yield con
    con.close()
