"""Shop finance mart: staged sources, line and order margins, daily totals.

Money is exact decimal with two places, rounded half away from zero.  Joins
are left joins from the sales lines, so no sale disappears when its product
or shipment is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import text_to_money

MONEY = "decimal(38,2)"


def _money(col: Column) -> Column:
    return F.round(col, 2).cast(MONEY)


def stage_sales(order_lines: DataFrame) -> DataFrame:
    """Sales lines with ``pdt_id`` renamed to ``products_id``; nothing dropped."""
    return order_lines.select(
        "date_date", "orders_id", F.col("pdt_id").alias("products_id"), "revenue", "quantity"
    )


def stage_product(product_costs: DataFrame) -> DataFrame:
    """Products with the misspelt price column as a number ``purchase_price``."""
    return product_costs.select("products_id", text_to_money(F.col("purchSE_PRICE")).alias("purchase_price"))


def stage_ship(shipments: DataFrame) -> DataFrame:
    """Shipments with ``log_cost`` and the text carrier cost as a number."""
    return shipments.select(
        "orders_id",
        "shipping_fee",
        "shipping_fee_1",
        F.col("logCost").alias("log_cost"),
        text_to_money(F.col("ship_cost")).alias("ship_cost"),
    )


def shipping_fee_mismatches(shipments: DataFrame) -> DataFrame:
    """Shipments whose two shipping-fee columns are both set and disagree."""
    return shipments.filter(
        F.col("shipping_fee").isNotNull()
        & F.col("shipping_fee_1").isNotNull()
        & (F.col("shipping_fee") != F.col("shipping_fee_1"))
    ).select("orders_id", "shipping_fee", "shipping_fee_1", (F.col("shipping_fee_1") - F.col("shipping_fee")).alias("diff"))


def sales_key_duplicates(order_lines: DataFrame) -> DataFrame:
    """(order, product) pairs on more than one sales line."""
    return (
        order_lines.groupBy("orders_id", "pdt_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("total_quantity"))
        .filter(F.col("n_lines") > 1)
    )


def sales_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sales line: purchase price, purchase cost and margin.

    The product catalog is a dimension; it is broadcast after a size check.
    """
    catalog = products.select("products_id", "purchase_price")
    lines = sales.join(catalog, "products_id", "left")
    cost = _money(F.col("quantity") * F.col("purchase_price"))
    return lines.select(
        "products_id",
        "orders_id",
        "date_date",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "quantity",
        F.col("purchase_price").cast(MONEY).alias("purchase_price"),
        cost.alias("purchase_cost"),
    ).withColumn("margin", _money(F.col("revenue") - F.col("purchase_cost")))


def orders_margin(lines: DataFrame) -> DataFrame:
    """Per order: earliest line date and sums of revenue, quantity, cost and margin."""
    return lines.groupBy("orders_id").agg(
        F.min("date_date").alias("date_date"),
        _money(F.sum("revenue")).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        _money(F.sum("purchase_cost")).alias("purchase_cost"),
        _money(F.sum("margin")).alias("margin"),
    )


def orders_operational(orders: DataFrame, ship: DataFrame) -> DataFrame:
    """Per order: margin after shipping fee, preparation and carrier costs.

    Both sides are keyed by ``orders_id``; the order side is already
    partitioned on it by its aggregation, so only shipments are shuffled.
    """
    joined = orders.join(ship.select("orders_id", "shipping_fee", "log_cost", "ship_cost"), "orders_id", "left")
    operational = _money(F.col("margin") + F.col("shipping_fee") - F.col("log_cost") - F.col("ship_cost"))
    return joined.select(
        "orders_id",
        "date_date",
        operational.alias("operational_margin"),
        "quantity",
        "revenue",
        "purchase_cost",
        "margin",
        F.col("shipping_fee").cast(MONEY).alias("shipping_fee"),
        F.col("log_cost").cast(MONEY).alias("log_cost"),
        F.col("ship_cost").cast(MONEY).alias("ship_cost"),
    )


def mean_money(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to two places, exactly.

    Works on whole cents so that no intermediate rounding can move a value
    across a half-cent boundary.
    """
    cents = (total * 100).cast("decimal(38,0)")
    # The remainder goes first, so that the division has no digits to round.
    doubled = (F.abs(cents) * 2 + n).cast("decimal(38,0)")
    half_up = F.floor((doubled - doubled % (n * 2)) / (n * 2))
    signed = F.when(cents < 0, -half_up).otherwise(half_up)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / 100).cast(MONEY))


def finance_days(operational: DataFrame) -> DataFrame:
    """Daily mart: orders, quantity, money sums and the average order revenue."""
    sums = ("revenue", "margin", "operational_margin", "purchase_cost", "shipping_fee", "log_cost", "ship_cost")
    agg = operational.groupBy("date_date").agg(
        F.count(F.lit(1)).alias("nb_transactions"),
        F.sum("quantity").alias("quantity"),
        F.count("revenue").alias("_n_revenue"),
        *[F.sum(c).alias(c) for c in sums],
    )
    return agg.select(
        "date_date",
        "nb_transactions",
        "quantity",
        _money(F.col("revenue")).alias("revenue"),
        mean_money(F.col("revenue"), F.col("_n_revenue")).alias("average_basket"),
        *[_money(F.col(c)).alias(c) for c in sums if c != "revenue"],
    )
