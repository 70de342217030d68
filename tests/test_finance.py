"""Money rounding of the finance mart."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tickframe.functions.numbers import text_to_money
from tickframe.operators.finance import mean_money


def test_text_to_money(spark):
    # Made-up price texts: padded, empty, not a number, half cents.
    texts = [" 12.345 ", "", None, "abc", "-0.005", "2", "0.004999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_money(F.col("t")).alias("m")).collect()
    assert [r.m for r in rows] == [Decimal("12.35"), None, None, None, Decimal("-0.01"), Decimal("2.00"), Decimal("0.00")]


def test_mean_money_rounds_half_away_from_zero(spark):
    cases = [("0.25", 2, "0.13"), ("-0.25", 2, "-0.13"), ("10.00", 3, "3.33"), ("0.05", 4, "0.01"), ("1.00", 0, None)]
    df = spark.createDataFrame([(Decimal(t), n) for t, n, _ in cases], "total decimal(38,2), n bigint")
    got = [r.m for r in df.select(mean_money(F.col("total"), F.col("n")).alias("m")).collect()]
    assert got == [None if e is None else Decimal(e) for _, _, e in cases]
