"""Shop finance mart jobs.

``build_mart`` stages the three sources as views, builds the margin views,
writes the daily mart as a table and runs the key checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import finance as ops
from tickframe.operators import quality
from tickframe.plans.layers import publish_table
from tickframe.session import new_work_dir
from tickframe.sources.tables import read_table

ORDERS_CHECKS = quality.TableChecks("orders_margin", ("orders_id",), ("orders_id",))
OPERATIONAL_CHECKS = quality.TableChecks("orders_operational", ("orders_id",), ("orders_id",))
DAYS_CHECKS = quality.TableChecks("finance_days", ("date_date",), ("date_date",))


def stage_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with the product column named products_id."""
    return ops.stage_sales(read_table(spark, tables_dir, "order_lines"))


def stage_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a numeric purchase_price."""
    return ops.stage_product(read_table(spark, tables_dir, "product_costs"))


def stage_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments with log_cost and a numeric ship_cost."""
    return ops.stage_ship(read_table(spark, tables_dir, "shipments"))


def shipping_fee_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose two fee columns disagree."""
    return ops.shipping_fee_mismatches(read_table(spark, tables_dir, "shipments"))


def sales_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order, product) pairs repeated across sales lines."""
    return ops.sales_key_duplicates(read_table(spark, tables_dir, "order_lines"))


def sales_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase cost and margin of every sales line."""
    return ops.sales_margin(stage_sales(spark, tables_dir), stage_product(spark, tables_dir))


def orders_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: date and totals of revenue, quantity, cost and margin."""
    return ops.orders_margin(sales_margin(spark, tables_dir))


def orders_operational(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: margin after shipping fees and costs."""
    return ops.orders_operational(orders_margin(spark, tables_dir), stage_ship(spark, tables_dir))


def finance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily finance mart."""
    return ops.finance_days(orders_operational(spark, tables_dir))


def build_mart(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The whole finance job; returns the key-check results.

    Staging and intermediate steps are temporary views; the daily mart is
    written under ``root`` and published as table ``mart.finance_days``;
    repeated sales keys are written as a report.
    """
    ops.stage_sales(read_table(spark, tables_dir, "order_lines")).createOrReplaceTempView("stg_sales")
    ops.stage_product(read_table(spark, tables_dir, "product_costs")).createOrReplaceTempView("stg_product")
    ops.stage_ship(read_table(spark, tables_dir, "shipments")).createOrReplaceTempView("stg_ship")
    lines = ops.sales_margin(spark.table("stg_sales"), spark.table("stg_product"))
    lines.createOrReplaceTempView("int_sales_margin")
    orders = ops.orders_margin(spark.table("int_sales_margin"))
    orders.createOrReplaceTempView("int_orders_margin")
    operational = ops.orders_operational(spark.table("int_orders_margin"), spark.table("stg_ship"))
    operational.createOrReplaceTempView("int_orders_operational")
    ops.finance_days(spark.table("int_orders_operational")).write.mode("overwrite").parquet(f"{root}/finance_days")
    publish_table(spark, "mart", "finance_days", f"{root}/finance_days")
    days = spark.table("mart.finance_days")
    ops.sales_key_duplicates(read_table(spark, tables_dir, "order_lines")).write.mode("overwrite").parquet(
        f"{root}/sales_key_duplicates"
    )
    results = quality.run_checks(
        [
            (spark.table("int_orders_margin"), ORDERS_CHECKS),
            (spark.table("int_orders_operational"), OPERATIONAL_CHECKS),
            (days, DAYS_CHECKS),
        ]
    )
    results.write.mode("overwrite").parquet(f"{root}/checks")
    return spark.read.parquet(f"{root}/checks")


def build_finance_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the finance job and return the published daily mart."""
    root = new_work_dir(spark, "finance")
    build_mart(spark, tables_dir, root)
    return spark.read.parquet(f"{root}/finance_days").select(
        "date_date", "nb_transactions", "quantity", "revenue", "average_basket", "margin",
        "operational_margin", "purchase_cost", "shipping_fee", "log_cost", "ship_cost",
    )


