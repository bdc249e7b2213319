"""Jobs over the captured change feeds: filtered and flattened changes, keyed
tables of current rows, snapshots, version histories and change monitoring.

Each job is a function of ``(spark, data_dir)``; ``*_SQL`` constants state the
same results in SQL over the captured tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import cdc
from stockflow.operators import inventory as inv
from stockflow.session import new_work_dir
from stockflow.sources.tables import Tables
from stockflow.streaming.dimensions import DimensionStore, captured_changes

FEEDS = ("product_changes", "customer_changes", "supplier_changes")
DIMENSION_FIELDS = {
    "product_changes": inv.PRODUCT_FIELDS,
    "customer_changes": inv.CUSTOMER_FIELDS,
    "supplier_changes": inv.SUPPLIER_FIELDS,
}
#: Ids asked for by the price lookup; a repeat and an unknown id are part of the list.
PRICE_LOOKUP_IDS = [17, 1, 2, 17, 3, 999999999999]


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return getattr(Tables(spark, data_dir), name)


def ingested_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture transform chain over all three feeds: one row per kept change
    (re-deliveries once), routed topic, key id, op and metadata."""
    parts = []
    for name in FEEDS:
        chain = cdc.transform_chain(_feed(spark, data_dir, name), ["id", *DIMENSION_FIELDS[name]])
        parts.append(chain.select("topic", "id", "op", "_rowtime", "_seq"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.dropDuplicates(["topic", "_seq"])


def dimension_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each dimension held when capture began (snapshot reads only)."""
    def snap(name: str, name_expr, email_expr) -> DataFrame:
        rows = (_feed(spark, data_dir, name)
                .where((F.col("op") == "r") & (F.col("source.db") == "inventory"))
                .dropDuplicates(["_seq"]))
        return rows.select(F.col("source.table").alias("table"), F.col("key.id").alias("id"),
                           name_expr.alias("name"), email_expr.alias("email"), "_rowtime", "_seq")

    products = snap("product_changes", F.col("after.name"), F.lit(None).cast("string"))
    customers = snap("customer_changes",
                     F.concat(F.col("after.first_name"), F.lit(" "), F.col("after.last_name")),
                     F.col("after.email"))
    suppliers = snap("supplier_changes", F.col("after.name"), F.col("after.email"))
    rows = products.unionByName(customers).unionByName(suppliers)
    return rows.groupBy("table", "id").agg(
        F.max_by(F.struct("name", "email"), F.struct("_rowtime", "_seq")).alias("v"),
        F.count(F.lit(1)).alias("row_count"),
    ).select("table", "id", "v.name", "v.email", "row_count")


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table of products: current row per id, deleted products removed."""
    changes = _feed(spark, data_dir, "product_changes").where(F.col("source.db") == "inventory")
    return cdc.latest_by_key(changes, inv.PRODUCT_FIELDS)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table of customers: current row per id, deleted customers removed."""
    changes = _feed(spark, data_dir, "customer_changes").where(F.col("source.db") == "inventory")
    return cdc.latest_by_key(changes, inv.CUSTOMER_FIELDS)


def current_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table of suppliers: current row per id, deleted suppliers removed."""
    changes = _feed(spark, data_dir, "supplier_changes").where(F.col("source.db") == "inventory")
    return cdc.latest_by_key(changes, inv.SUPPLIER_FIELDS)


def cdc_table_filter(spark: SparkSession, data_dir: str, databases=("inventory",),
                     exclude=("inventory.suppliers",)) -> DataFrame:
    """Change rows of the system-of-record database, minus excluded tables."""
    parts = [cdc.select_tables(_feed(spark, data_dir, n), databases, exclude).select(
        "topic", F.col("source.table").alias("table"), F.col("key.id").alias("id"), "op", "_seq")
        for n in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cdc_unwrap_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened product changes; deletes carry their before image and ``_deleted``."""
    changes = _feed(spark, data_dir, "product_changes").where(F.col("source.db") == "inventory")
    return cdc.unwrap(changes, ["id", *inv.PRODUCT_FIELDS], deletes="mark")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of products: validity interval of every version."""
    changes = cdc.system_of_record(_feed(spark, data_dir, "product_changes"))
    return cdc.version_history(changes, inv.PRODUCT_FIELDS)


def customer_history(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 0) -> DataFrame:
    """Type-2 history of customers, merged into the dimension store under ``folder`` (by default a new one).

    Later loads into one folder count ``batch_id`` up.
    """
    store = DimensionStore(spark, folder or new_work_dir(spark, "customer-history"))
    store.merge(captured_changes(_feed(spark, data_dir, "customer_changes"), "customer_changes"), batch_id)
    return store.versions("customers")


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that changed a product's list price, with old and new price."""
    changes = cdc.system_of_record(_feed(spark, data_dir, "product_changes")).where(F.col("op") == "u")
    old, new = F.col("before.price"), F.col("after.price")
    return changes.where(~old.eqNullSafe(new)).select(
        F.col("key.id").alias("id"), F.col("_rowtime").alias("changed_at"),
        old.alias("old_price"), new.alias("new_price"),
        F.when(old != 0, ((new - old) / old * 100).cast("double")).alias("pct_change"))


def deleted_products_still_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted products that later sale lines still name, with line and unit counts."""
    t = Tables(spark, data_dir)
    changes = t.product_changes.where(F.col("source.db") == "inventory")
    latest = changes.groupBy(F.col("key.id").alias("id")).agg(
        F.max_by(F.struct("op", "_rowtime"), F.struct("_rowtime", "_seq")).alias("l"))
    deleted = latest.where(F.col("l.op") == "d").select("id", F.col("l._rowtime").alias("deleted_at"))
    lines = inv.once_per_id(t.sales_order_details).select("product_id", "quantity", "_rowtime")
    after = lines.join(deleted, lines.product_id == deleted.id, "inner").where(
        F.col("_rowtime") > F.col("deleted_at"))
    counts = after.groupBy("id").agg(F.count(F.lit(1)).alias("lines_after"),
                                     F.sum("quantity").alias("units_after"))
    return deleted.join(counts, "id", "left").select(
        "id", "deleted_at", F.coalesce("lines_after", F.lit(0)).cast("long").alias("lines_after"),
        F.coalesce("units_after", F.lit(0)).cast("long").alias("units_after"))


def _all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [_feed(spark, data_dir, n).dropDuplicates(["_seq"]).select(
        F.col("source.db").alias("db"), F.col("source.table").alias("table_name"), "op",
        F.col("key.id").alias("id"), "ts_ms", "_rowtime", "_seq") for n in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def change_volume_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured changes per source table, operation and hour."""
    rows = _all_changes(spark, data_dir)
    return rows.groupBy("db", "table_name", "op", F.date_trunc("hour", "_rowtime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("id").alias("keys"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven source tables as the database holds them."""
    t = Tables(spark, data_dir)
    parts = []
    for label, name in (("customers", "customer_changes"), ("suppliers", "supplier_changes"),
                        ("products", "product_changes")):
        changes = getattr(t, name).where(F.col("source.db") == "inventory")
        parts.append(cdc.live_key_count(changes).select(F.lit(label).alias("table_name"), "rows"))
    for name in ("sales_orders", "sales_order_details", "purchase_orders", "purchase_order_details"):
        parts.append(getattr(t, name).agg(F.countDistinct("id").alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows").cast("long").alias("rows"))


def price_lookup_many(spark: SparkSession, data_dir: str, ids=tuple(PRICE_LOOKUP_IDS)) -> DataFrame:
    """Current prices for a list of product ids; repeated ids give one row.

    The id list filter reaches the Parquet scan of the change feed, so only
    the listed keys' changes are read and aggregated.
    """
    wanted = sorted(set(ids))
    changes = (_feed(spark, data_dir, "product_changes")
               .where((F.col("source.db") == "inventory") & F.col("key.id").isin(wanted)))
    return cdc.latest_by_key(changes, inv.PRODUCT_FIELDS).select(
        F.col("rowkey").alias("id"), "price", "cost")


def capture_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of capture delay per feed and day.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    partial summaries across tasks; its rank error is at most n / accuracy.
    """
    rows = _all_changes(spark, data_dir).withColumn(
        "lag_ms", F.unix_millis("_rowtime") - F.col("ts_ms"))
    agg = rows.groupBy("table_name", F.to_date("_rowtime").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.percentile_approx("lag_ms", [0.5, 0.99], accuracy).alias("q"),
        F.max("lag_ms").alias("max_ms"))
    return agg.select("table_name", "day", "changes", F.col("q")[0].cast("long").alias("p50_ms"),
                      F.col("q")[1].cast("long").alias("p99_ms"), F.col("max_ms").cast("long").alias("max_ms"))


# ---------------------------------------------------------------------------
# The same results as SQL over the captured tables.

INGEST_CHANGE_FEEDS_SQL = """
SELECT DISTINCT regexp_replace(topic, '^([^.]*)\\.([^.]*)\\.([^.]*)$', '\\1_\\3') AS topic,
       key.id AS id, op, _rowtime, _seq
FROM (SELECT topic, key, op, _rowtime, _seq, source FROM product_changes
      UNION ALL SELECT topic, key, op, _rowtime, _seq, source FROM customer_changes
      UNION ALL SELECT topic, key, op, _rowtime, _seq, source FROM supplier_changes)
WHERE source.db = 'inventory' AND op <> 'd'
"""

DIMENSION_SNAPSHOT_LOAD_SQL = """
WITH s AS (
  SELECT DISTINCT source.table AS "table", key.id AS id, after.name AS name, CAST(NULL AS VARCHAR) AS email, _rowtime, _seq
  FROM product_changes WHERE op = 'r' AND source.db = 'inventory'
  UNION ALL
  SELECT DISTINCT source.table, key.id, after.first_name || ' ' || after.last_name, after.email, _rowtime, _seq
  FROM customer_changes WHERE op = 'r' AND source.db = 'inventory'
  UNION ALL
  SELECT DISTINCT source.table, key.id, after.name, after.email, _rowtime, _seq
  FROM supplier_changes WHERE op = 'r' AND source.db = 'inventory')
SELECT "table", id, arg_max_null(name, (_rowtime, _seq)) AS name, arg_max_null(email, (_rowtime, _seq)) AS email,
       count(*) AS row_count
FROM s GROUP BY "table", id
"""

_CURRENT_SQL = """
SELECT key.id AS rowkey, {cols}, _rowtime AS last_rowtime FROM (
  SELECT *, row_number() OVER (PARTITION BY key.id ORDER BY _rowtime DESC, _seq DESC) AS rn
  FROM {table} WHERE source.db = 'inventory')
WHERE rn = 1 AND op <> 'd'
"""

CURRENT_PRODUCTS_SQL = _CURRENT_SQL.format(
    table="product_changes", cols="after.name, after.description, after.price, after.cost")
CURRENT_CUSTOMERS_SQL = _CURRENT_SQL.format(
    table="customer_changes",
    cols="after.first_name, after.last_name, after.email, after.city, after.country")
CURRENT_SUPPLIERS_SQL = _CURRENT_SQL.format(
    table="supplier_changes", cols="after.name, after.email, after.city, after.country")

CDC_TABLE_FILTER_SQL = """
SELECT topic, source.table AS "table", key.id AS id, op, _seq FROM (
  SELECT topic, key, op, source, _seq FROM product_changes
  UNION ALL SELECT topic, key, op, source, _seq FROM customer_changes
  UNION ALL SELECT topic, key, op, source, _seq FROM supplier_changes)
WHERE source.db IN ('inventory') AND op IS NOT NULL
  AND source.db || '.' || source.table NOT IN ('inventory.suppliers')
"""

CDC_UNWRAP_WITH_DELETES_SQL = """
SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
       CASE WHEN op = 'd' THEN before.name ELSE after.name END AS name,
       CASE WHEN op = 'd' THEN before.description ELSE after.description END AS description,
       CASE WHEN op = 'd' THEN before.price ELSE after.price END AS price,
       CASE WHEN op = 'd' THEN before.cost ELSE after.cost END AS cost,
       coalesce(op = 'd', false) AS _deleted, _rowtime, _seq
FROM product_changes WHERE source.db = 'inventory'
"""

_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM {table} WHERE source.db = 'inventory'),
h AS (SELECT key.id AS id, op, _seq AS version_seq, _rowtime AS valid_from,
             lead(_rowtime) OVER (PARTITION BY key.id ORDER BY _rowtime, _seq) AS valid_to, after FROM c)
SELECT id, version_seq, valid_from, valid_to, {cols} FROM h WHERE op <> 'd'
"""

PRODUCT_HISTORY_SQL = _HISTORY_SQL.format(
    table="product_changes",
    cols="after.name, after.description, after.price, after.cost, valid_to IS NULL AS is_current")
CUSTOMER_HISTORY_SQL = _HISTORY_SQL.format(
    table="customer_changes",
    cols="after.first_name, after.last_name, after.email, after.city, after.country")

PRODUCT_PRICE_CHANGES_SQL = """
SELECT key.id AS id, _rowtime AS changed_at, before.price AS old_price, after.price AS new_price,
       CASE WHEN before.price <> 0 THEN CAST((after.price - before.price) / before.price * 100 AS DOUBLE) END
         AS pct_change
FROM (SELECT DISTINCT * FROM product_changes WHERE source.db = 'inventory' AND op = 'u')
WHERE before.price IS DISTINCT FROM after.price
"""

DELETED_PRODUCTS_STILL_SOLD_SQL = """
WITH latest AS (
  SELECT key.id AS id, op, _rowtime FROM product_changes WHERE source.db = 'inventory'
  QUALIFY row_number() OVER (PARTITION BY key.id ORDER BY _rowtime DESC, _seq DESC) = 1),
d AS (SELECT id, _rowtime AS deleted_at FROM latest WHERE op = 'd'),
l AS (SELECT DISTINCT * FROM sales_order_details)
SELECT d.id, d.deleted_at, count(l.id) AS lines_after, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units_after
FROM d LEFT JOIN l ON l.product_id = d.id AND l._rowtime > d.deleted_at
GROUP BY d.id, d.deleted_at
"""

_ALL_CHANGES_SQL = """
SELECT DISTINCT 'p' AS feed, source.db AS db, source.table AS table_name, op, key.id AS id, ts_ms, _rowtime, _seq FROM product_changes
UNION ALL SELECT DISTINCT 'c', source.db, source.table, op, key.id, ts_ms, _rowtime, _seq FROM customer_changes
UNION ALL SELECT DISTINCT 's', source.db, source.table, op, key.id, ts_ms, _rowtime, _seq FROM supplier_changes
"""

CHANGE_VOLUME_BY_TABLE_SQL = f"""
SELECT db, table_name, op, date_trunc('hour', _rowtime) AS hour_start, count(*) AS changes,
       count(DISTINCT id) AS keys
FROM ({_ALL_CHANGES_SQL}) GROUP BY ALL
"""

TABLE_ROW_COUNTS_SQL = """
WITH latest AS (
  SELECT source.table AS t, key.id AS id, op FROM (
    SELECT source, key, op, _rowtime, _seq FROM customer_changes
    UNION ALL SELECT source, key, op, _rowtime, _seq FROM supplier_changes
    UNION ALL SELECT source, key, op, _rowtime, _seq FROM product_changes)
  WHERE source.db = 'inventory'
  QUALIFY row_number() OVER (PARTITION BY source.table, key.id ORDER BY _rowtime DESC, _seq DESC) = 1)
SELECT n AS table_name, coalesce((SELECT count(*) FROM latest WHERE t = n AND op <> 'd'), 0) AS rows
FROM (VALUES ('customers'), ('suppliers'), ('products')) v(n)
UNION ALL SELECT 'sales_orders', count(DISTINCT id) FROM sales_orders
UNION ALL SELECT 'sales_order_details', count(DISTINCT id) FROM sales_order_details
UNION ALL SELECT 'purchase_orders', count(DISTINCT id) FROM purchase_orders
UNION ALL SELECT 'purchase_order_details', count(DISTINCT id) FROM purchase_order_details
"""

PRICE_LOOKUP_MANY_SQL = f"""
SELECT rowkey AS id, price, cost FROM ({CURRENT_PRODUCTS_SQL})
WHERE rowkey IN (17, 1, 2, 17, 3, 999999999999)
"""
