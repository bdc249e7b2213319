"""Jobs that join order lines to their headers and to the dimension rows
current at the time of each sale or purchase.

Each job is a function of ``(spark, data_dir)`` that reads the captured tables
of ``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
result as plain SQL over the same tables (used by the tests as an
independent check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import inventory as inv
from stockflow.operators.temporal import join_as_of, join_within
from stockflow.sources.tables import Tables


def lines_of(details: DataFrame, product_id: int | None) -> DataFrame:
    """Order lines of one product, or all of them. Copies of a line name the same
    product, so the filter can run in the scan, before copies are removed."""
    return details if product_id is None else details.where(F.col("product_id") == product_id)


def sales_enriched_full(spark: SparkSession, data_dir: str, product_id: int | None = None) -> DataFrame:
    """Enriched sales, of one product if given, with the line's ``_seq`` and the catalog cost used."""
    t = Tables(spark, data_dir)
    return inv.enrich_sales(t.sales_orders, lines_of(t.sales_order_details, product_id),
                            t.customer_changes, t.product_changes)


def purchases_enriched_full(spark: SparkSession, data_dir: str, product_id: int | None = None) -> DataFrame:
    """Enriched purchases, of one product if given, with the line's ``_seq``."""
    t = Tables(spark, data_dir)
    return inv.enrich_purchases(t.purchase_orders, lines_of(t.purchase_order_details, product_id),
                                t.supplier_changes, t.product_changes)


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line with its order header (within one second), customer and product."""
    return sales_enriched_full(spark, data_dir).select(inv.SALES_ENRICHED_COLUMNS)


def purchases_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase line with its order header (within one second), supplier and product."""
    return purchases_enriched_full(spark, data_dir).select(inv.PURCHASES_ENRICHED_COLUMNS)


def interval_join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines paired with their headers when record times are within one second."""
    t = Tables(spark, data_dir)
    lines = t.sales_order_details.select(
        F.col("id").alias("order_details_id"), "sales_order_id", F.col("_rowtime").alias("line_rowtime"))
    headers = inv.once_per_id(t.sales_orders).select(
        F.col("id").alias("order_id"), F.col("_rowtime").alias("header_rowtime"))
    pairs = join_within(lines, headers, "sales_order_id", "order_id", 1.0, "line_rowtime", "header_rowtime")
    # Line copies are identical, so they are removed after the join, where rows
    # are already partitioned by the order id (one shuffle of the lines, not two).
    pairs = pairs.dropDuplicates(["sales_order_id", "order_details_id"])
    return pairs.select("order_id", "order_details_id", "header_rowtime", "line_rowtime",
                        F.greatest("header_rowtime", "line_rowtime").alias("_rowtime"))


def as_of_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line with the product row current at the line's record time."""
    t = Tables(spark, data_dir)
    lines = inv.once_per_id(t.sales_order_details).select(
        F.col("id").alias("order_details_id"), "product_id", F.col("price").alias("line_price"), "_rowtime")
    joined = join_as_of(lines, inv.dimension_versions(t.product_changes, inv.PRODUCT_FIELDS),
                        fact_key="product_id", fields=["name", "price", "cost"], out="v")
    return joined.select("order_details_id", "product_id", "line_price",
                         F.col("v.name").alias("product_name"), F.col("v.price").alias("catalog_price"),
                         F.col("v.cost").alias("catalog_cost"), F.col("v._rowtime").alias("version_rowtime"))


def unjoined_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines that never reach the enriched sales, with the first reason that applies."""
    t = Tables(spark, data_dir)
    lines = t.sales_order_details.select(
        "id", "sales_order_id", "product_id", F.col("_rowtime").alias("l_rowtime"))
    headers = inv.once_per_id(t.sales_orders).select(
        F.col("id").alias("h_id"), F.col("customer_id"), F.col("_rowtime").alias("h_rowtime"))
    # Header ids are unique once copies are removed, so the left join keeps one
    # row per line delivery; line copies are identical and removed after it.
    with_header = lines.join(headers, lines.sales_order_id == headers.h_id, "left").dropDuplicates(
        ["sales_order_id", "id"])
    gap_us = F.unix_micros("l_rowtime") - F.unix_micros("h_rowtime")
    within = F.abs(gap_us) <= 1_000_000
    staged = with_header.select(
        "id", "sales_order_id", "product_id", "customer_id",
        F.col("h_id").isNotNull().alias("_has_header"),
        (F.col("h_id").isNotNull() & within).alias("_in_window"),
        (gap_us / 1000).cast("long").alias("gap_ms"),
        F.greatest("l_rowtime", "h_rowtime").alias("_t"),
    )
    paired = staged.where("_in_window")
    with_product = join_as_of(paired, inv.dimension_versions(t.product_changes, []), fact_key="product_id",
                              fact_time="_t", fields=[], out="p", how="left")
    with_customer = join_as_of(with_product, inv.dimension_versions(t.customer_changes, []),
                               fact_key="customer_id", fact_time="_t", fields=[], out="c", how="left")
    checked = with_customer.select(
        "id", "sales_order_id", "product_id", "gap_ms",
        F.when(F.col("p").isNull(), "no_product").when(F.col("c").isNull(), "no_customer").alias("reason"))
    unpaired = staged.where(~F.col("_in_window")).select(
        "id", "sales_order_id", "product_id", "gap_ms",
        F.when(~F.col("_has_header"), "no_header").otherwise("outside_window").alias("reason"))
    return (checked.unionByName(unpaired).where(F.col("reason").isNotNull())
            .select("id", "sales_order_id", "product_id", "reason", "gap_ms"))


def sales_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales order: lines, units and value over all its captured lines."""
    t = Tables(spark, data_dir)
    headers = inv.once_per_id(t.sales_orders).select(F.col("id").alias("order_id"), "customer_id")
    lines = inv.once_per_id(t.sales_order_details)
    # Aggregate lines per order first (partial aggregation), then join to headers.
    per_order = lines.groupBy(F.col("sales_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("amount"))
    return headers.join(per_order, "order_id", "left").select(
        "order_id", "customer_id",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))


# ---------------------------------------------------------------------------
# The same results as SQL over the captured tables.

SALES_ENRICHED_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_orders),
l AS (SELECT DISTINCT * FROM sales_order_details),
pairs AS (
  SELECT l.product_id, h.id AS order_id, l.id AS order_details_id, h.order_date,
         l.price AS product_price, l.quantity AS product_qty, h.customer_id,
         greatest(l._rowtime, h._rowtime) AS t, l._seq AS line_seq
  FROM l JOIN h ON l.sales_order_id = h.id
  WHERE abs(epoch_us(l._rowtime) - epoch_us(h._rowtime)) <= 1000000),
pc AS (
  SELECT pairs.*, c.op AS c_op, c.after AS c_after
  FROM pairs JOIN customer_changes c
    ON c.key.id = pairs.customer_id AND c.source.db = 'inventory' AND c._rowtime <= pairs.t
  QUALIFY row_number() OVER (PARTITION BY pairs.order_details_id ORDER BY c._rowtime DESC, c._seq DESC) = 1),
pp AS (
  SELECT pc.*, p.op AS p_op, p.after AS p_after
  FROM pc JOIN product_changes p
    ON p.key.id = pc.product_id AND p.source.db = 'inventory' AND p._rowtime <= pc.t
  QUALIFY row_number() OVER (PARTITION BY pc.order_details_id ORDER BY p._rowtime DESC, p._seq DESC) = 1)
SELECT product_id, order_id, order_details_id, order_date,
       p_after.name AS product_name, p_after.description AS product_desc,
       product_price, product_qty, customer_id,
       c_after.first_name AS customer_fname, c_after.last_name AS customer_lname,
       c_after.email AS customer_email, c_after.city AS customer_city,
       c_after.country AS customer_country, t AS _rowtime
FROM pp WHERE c_op <> 'd' AND p_op <> 'd'
"""

#: Enriched sales with the line's delivery offset and the catalog cost used (for derived checks).
SALES_ENRICHED_FULL_SQL = SALES_ENRICHED_SQL.replace(
    "c_after.country AS customer_country, t AS _rowtime",
    "c_after.country AS customer_country, t AS _rowtime, line_seq AS _seq, p_after.cost AS _product_cost")

PURCHASES_ENRICHED_SQL = """
WITH h AS (SELECT DISTINCT * FROM purchase_orders),
l AS (SELECT DISTINCT * FROM purchase_order_details),
pairs AS (
  SELECT l.product_id, h.id AS order_id, l.id AS order_details_id, h.order_date,
         l.cost AS product_cost, l.quantity AS product_qty, h.supplier_id,
         greatest(l._rowtime, h._rowtime) AS t, l._seq AS line_seq
  FROM l JOIN h ON l.purchase_order_id = h.id
  WHERE abs(epoch_us(l._rowtime) - epoch_us(h._rowtime)) <= 1000000),
ps AS (
  SELECT pairs.*, s.op AS s_op, s.after AS s_after
  FROM pairs JOIN supplier_changes s
    ON s.key.id = pairs.supplier_id AND s.source.db = 'inventory' AND s._rowtime <= pairs.t
  QUALIFY row_number() OVER (PARTITION BY pairs.order_details_id ORDER BY s._rowtime DESC, s._seq DESC) = 1),
pp AS (
  SELECT ps.*, p.op AS p_op, p.after AS p_after
  FROM ps JOIN product_changes p
    ON p.key.id = ps.product_id AND p.source.db = 'inventory' AND p._rowtime <= ps.t
  QUALIFY row_number() OVER (PARTITION BY ps.order_details_id ORDER BY p._rowtime DESC, p._seq DESC) = 1)
SELECT product_id, order_id, order_details_id, order_date,
       p_after.name AS product_name, p_after.description AS product_desc,
       product_cost, product_qty, supplier_id,
       s_after.name AS supplier_name, s_after.email AS supplier_email,
       s_after.city AS supplier_city, s_after.country AS supplier_country, t AS _rowtime
FROM pp WHERE s_op <> 'd' AND p_op <> 'd'
"""

PURCHASES_ENRICHED_FULL_SQL = PURCHASES_ENRICHED_SQL.replace(
    "s_after.country AS supplier_country, t AS _rowtime",
    "s_after.country AS supplier_country, t AS _rowtime, line_seq AS _seq")

INTERVAL_JOIN_LINES_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_orders), l AS (SELECT DISTINCT * FROM sales_order_details)
SELECT h.id AS order_id, l.id AS order_details_id, h._rowtime AS header_rowtime,
       l._rowtime AS line_rowtime, greatest(h._rowtime, l._rowtime) AS _rowtime
FROM l JOIN h ON l.sales_order_id = h.id
WHERE abs(epoch_us(l._rowtime) - epoch_us(h._rowtime)) <= 1000000
"""

AS_OF_PRODUCT_JOIN_SQL = """
WITH l AS (SELECT DISTINCT * FROM sales_order_details),
m AS (
  SELECT l.id AS order_details_id, l.product_id, l.price AS line_price, p.op, p.after, p._rowtime AS vt
  FROM l JOIN product_changes p
    ON p.key.id = l.product_id AND p.source.db = 'inventory' AND p._rowtime <= l._rowtime
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY p._rowtime DESC, p._seq DESC) = 1)
SELECT order_details_id, product_id, line_price, after.name AS product_name,
       after.price AS catalog_price, after.cost AS catalog_cost, vt AS version_rowtime
FROM m WHERE op <> 'd'
"""

UNJOINED_SALE_LINES_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_orders), l AS (SELECT DISTINCT * FROM sales_order_details),
j AS (
  SELECT l.id, l.sales_order_id, l.product_id, h.id AS h_id, h.customer_id,
         CAST(trunc((epoch_us(l._rowtime) - epoch_us(h._rowtime)) / 1000) AS BIGINT) AS gap_ms,
         abs(epoch_us(l._rowtime) - epoch_us(h._rowtime)) <= 1000000 AS in_window,
         greatest(l._rowtime, h._rowtime) AS t
  FROM l LEFT JOIN h ON l.sales_order_id = h.id),
pv AS (
  SELECT j.id, (SELECT p.op FROM product_changes p
                WHERE p.key.id = j.product_id AND p.source.db = 'inventory' AND p._rowtime <= j.t
                ORDER BY p._rowtime DESC, p._seq DESC LIMIT 1) AS p_op,
               (SELECT c.op FROM customer_changes c
                WHERE c.key.id = j.customer_id AND c.source.db = 'inventory' AND c._rowtime <= j.t
                ORDER BY c._rowtime DESC, c._seq DESC LIMIT 1) AS c_op
  FROM j WHERE in_window),
r AS (
  SELECT j.id, j.sales_order_id, j.product_id, j.gap_ms,
    CASE WHEN j.h_id IS NULL THEN 'no_header'
         WHEN NOT j.in_window THEN 'outside_window'
         WHEN pv.p_op IS NULL OR pv.p_op = 'd' THEN 'no_product'
         WHEN pv.c_op IS NULL OR pv.c_op = 'd' THEN 'no_customer' END AS reason
  FROM j LEFT JOIN pv ON j.id = pv.id)
SELECT id, sales_order_id, product_id, reason, gap_ms FROM r WHERE reason IS NOT NULL
"""

SALES_ORDER_TOTALS_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_orders), l AS (SELECT DISTINCT * FROM sales_order_details)
SELECT h.id AS order_id, h.customer_id, count(l.id) AS line_count,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.quantity * l.price), 0) AS DECIMAL(38,2)) AS amount
FROM h LEFT JOIN l ON l.sales_order_id = h.id
GROUP BY h.id, h.customer_id
"""
