"""Publishing results into layer namespaces.

Each layer is a catalog namespace named exactly ``bronze``, ``staging``,
``silver`` or ``gold`` (an explicit namespace is used as given, never
prefixed).  Tables are external tables over files already written, so
publishing copies nothing; the staging layer is a view over bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import shared_root
from tickframe.sources.tables import table_path

LAYERS = ("bronze", "staging", "silver", "gold")

# The staging view: one typed row per bronze raw trade row (same rules as
# tickframe.operators.trades.stage_trades, written as Spark SQL).
STAGED_TRADES_VIEW_SQL = """
WITH parsed AS (
  SELECT stream, ingest_ts, event_ts, try_parse_json(payload) AS root
  FROM bronze.raw_trades
),
trade AS (
  SELECT stream, ingest_ts, event_ts,
         CASE WHEN try_variant_get(root, '$.data', 'struct<_:int>') IS NOT NULL
              THEN try_variant_get(root, '$.data', 'variant') ELSE root END AS t
  FROM parsed
)
SELECT
  lower(stream) AS stream,
  ingest_ts,
  event_ts,
  CASE WHEN schema_of_variant(try_variant_get(t, '$.s', 'variant')) = 'STRING'
       THEN upper(try_variant_get(t, '$.s', 'string')) END AS symbol,
  try_variant_get(t, '$.t', 'bigint') AS trade_id,
  try_variant_get(t, '$.p', 'decimal(38,9)') AS price,
  try_variant_get(t, '$.q', 'decimal(38,9)') AS qty,
  try_variant_get(t, '$.m', 'boolean') AS is_buyer_maker,
  CASE WHEN abs(try_variant_get(t, '$.T', 'bigint')) <= 9223372036854775
       THEN timestamp_millis(try_variant_get(t, '$.T', 'bigint')) END AS trade_ts,
  CASE WHEN abs(try_variant_get(t, '$.E', 'bigint')) <= 9223372036854775
       THEN timestamp_millis(try_variant_get(t, '$.E', 'bigint')) END AS event_time_ws
FROM trade
"""


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a layer namespace whose default location is under the shared root."""
    location = f"{shared_root(spark)}/catalog/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def publish_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Expose Parquet files at ``path`` as table ``namespace.name``."""
    ensure_namespace(spark, namespace)
    qualified = f"`{namespace}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    register_partitions(spark, namespace, name)
    return f"{namespace}.{name}"


def register_partitions(spark: SparkSession, namespace: str, name: str) -> None:
    """Make the table list the partitions that its files have now."""
    qualified = f"`{namespace}`.`{name}`"
    if any(c.isPartition for c in spark.catalog.listColumns(f"{namespace}.{name}")):
        spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {qualified}")


def refresh_market_layers(spark: SparkSession, tables) -> None:
    """After a run that changed the files of ``tables``: bring the published tables over them up to date."""
    from tickframe.plans.market import WIDTHS

    published = [("silver", "trades", tables.trades), *[("gold", f"ohlcv_{w}", tables.candles(w)) for w in WIDTHS]]
    for namespace, name, path in published:
        if spark.catalog.tableExists(f"{namespace}.{name}"):
            detail = spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{name}`").where("col_name = 'Location'").first()
            if detail and detail.data_type.split(":")[-1].lstrip("/") == path.split(":")[-1].lstrip("/"):
                register_partitions(spark, namespace, name)


def publish_view(spark: SparkSession, namespace: str, name: str, query: str) -> str:
    """Expose a SQL query as view ``namespace.name``."""
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {query}")
    return f"{namespace}.{name}"


def publish_market_layers(spark: SparkSession, tables_dir: str, tables) -> list[str]:
    """Publish raw trades (bronze), the staging view, clean trades (silver) and
    the five candle tables (gold)."""
    from tickframe.plans.market import WIDTHS

    names = [
        publish_table(spark, "bronze", "raw_trades", table_path(tables_dir, "raw_trades")),
        publish_view(spark, "staging", "staged_trades", STAGED_TRADES_VIEW_SQL),
        publish_table(spark, "silver", "trades", tables.trades),
    ]
    names += [publish_table(spark, "gold", f"ohlcv_{w}", tables.candles(w)) for w in WIDTHS]
    return names


def published_summary(spark: SparkSession) -> DataFrame:
    """Rows, latest time and volume of every published view and table of trades
    and candles, read by name: (layer, name, n_rows, last_ts, volume)."""
    from tickframe.plans.market import WIDTHS

    names = [("staging", "staged_trades", "event_ts", "qty"), ("silver", "trades", "event_ts", "qty")]
    names += [("gold", f"ohlcv_{w}", "bucket_ts", "volume") for w in WIDTHS]
    query = " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS name, count(*) AS n_rows, max({ts}) AS last_ts,"
        f" CAST(sum({amount}) AS DECIMAL(38,9)) AS volume FROM {layer}.{name}"
        for layer, name, ts, amount in names
    )
    return spark.sql(query)


def published_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the market tables, publish every layer and list what each holds:
    (layer, name, kind, n_rows)."""
    from tickframe.plans.market import MarketTables, _raw, build_candles, build_trades
    from tickframe.session import new_work_dir

    raw = _raw(spark, tables_dir)
    tables = MarketTables(new_work_dir(spark, "layers"))
    build_candles(spark, build_trades(spark, raw, tables), tables)
    names = publish_market_layers(spark, tables_dir, tables)
    rows = []
    for qualified in names:
        namespace, name = qualified.split(".")
        kind = "view" if namespace == "staging" else "table"
        rows.append(
            spark.table(qualified).select(
                F.lit(namespace).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"),
                F.count(F.lit(1)).alias("n_rows"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
