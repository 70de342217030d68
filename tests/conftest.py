"""Shared fixtures: a local Spark session, the small table folder and DuckDB."""

from __future__ import annotations

import os
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

# Collected timestamps are rendered in the process time zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "feed_messages",
    "raw_trades",
    "raw_orderbook",
    "raw_candles",
    "raw_tickers",
    "symbol_snapshots",
    "order_lines",
    "product_costs",
    "shipments",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    yield con
    con.close()
