"""Sales, purchasing and data-quality reports over the captured streams.

Each report is a function of ``(spark, data_dir)``; ``*_SQL`` constants state
the exact reports in SQL (approximate ones have none: their tests check the
stated error bounds instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import inventory as inv
from stockflow.operators.temporal import join_as_of, previous_max
from stockflow.plans.enrichment import (
    PURCHASES_ENRICHED_FULL_SQL,
    SALES_ENRICHED_FULL_SQL,
    purchases_enriched_full,
    sales_enriched_full,
)
from stockflow.sources.tables import Tables

ORDER_STREAMS = ("sales_orders", "sales_order_details", "purchase_orders", "purchase_order_details")
#: Lateness a streaming job tolerates before it drops a row.
WATERMARK_DELAY_SECONDS = 600



def validate_order_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each distinct sale and purchase line; the reason is the first rule it fails."""
    t = Tables(spark, data_dir)

    def check(df: DataFrame, stream: str, amount: str) -> DataFrame:
        reason = (F.when(F.col("product_id").isNull(), "null_product")
                  .when(F.col("quantity").isNull(), "null_quantity")
                  .when(F.col("quantity") <= 0, "bad_quantity")
                  .when(F.col(amount).isNull(), "null_amount"))
        return inv.once_per_id(df).select(F.lit(stream).alias("stream"), "id", reason.alias("reason"))

    out = check(t.sales_order_details, "sales", "price").unionByName(
        check(t.purchase_order_details, "purchases", "cost"))
    return out.withColumn("accepted", F.col("reason").isNull())


def dedup_redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales line stream with every re-delivery removed (one row per ``_seq``)."""
    return Tables(spark, data_dir).sales_order_details.dropDuplicates(["_seq"])


def late_rows_beyond_watermark(spark: SparkSession, data_dir: str,
                               delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per stream and day: rows, and rows later than a watermark of ``delay`` allows.

    Arrival order is ``_seq``. The watermark a row meets is the largest record
    time seen before it minus the delay; ``max_lateness_seconds`` is the
    largest amount by which a row falls short of it.
    """
    t = Tables(spark, data_dir)
    parts = [getattr(t, n).select(F.lit(n).alias("stream"), "_rowtime", "_seq").dropDuplicates(["_seq"])
             for n in ORDER_STREAMS]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    seen = previous_max(rows, ["stream"], "_seq", "_rowtime", "_prev_max")
    shortfall_us = (F.unix_micros("_prev_max") - F.lit(delay_seconds * 1_000_000)) - F.unix_micros("_rowtime")
    checked = seen.withColumn("_short", F.when(shortfall_us > 0, shortfall_us))
    return checked.groupBy("stream", F.to_date("_rowtime").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_short").alias("late_rows"),
        F.coalesce(F.floor(F.max("_short") / 1_000_000), F.lit(0)).cast("long").alias("max_lateness_seconds"))


def daily_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, lines and revenue (line prices) per product per UTC day."""
    s = sales_enriched_full(spark, data_dir)
    return s.groupBy("product_id", F.to_date("_rowtime").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("product_qty"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.col("product_qty") * F.col("product_price")), F.lit(0)).cast("decimal(38,2)")
        .alias("revenue"))


def normalized_country(c) -> F.Column:
    """Country spelling with surrounding white space removed and upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, orders and customers per customer country."""
    s = sales_enriched_full(spark, data_dir)
    return s.groupBy(normalized_country("customer_country").alias("country"),
                     F.to_date("_rowtime").alias("day")).agg(
        F.coalesce(F.sum(F.col("product_qty") * F.col("product_price")), F.lit(0)).cast("decimal(38,2)")
        .alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"))


def gross_margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost of goods at the catalog cost current at each sale, and margin."""
    s = sales_enriched_full(spark, data_dir)
    costed = (F.col("product_qty").isNotNull() & F.col("product_price").isNotNull()
              & F.col("_product_cost").isNotNull())
    zero = F.lit(0).cast("decimal(38,2)")
    agg = s.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(costed, F.col("product_qty"))), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.when(costed, F.col("product_qty") * F.col("product_price"))), zero)
        .cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("product_qty") * F.col("_product_cost"))), zero)
        .cast("decimal(38,2)").alias("cost_of_goods"),
        F.count(F.when(~costed, 1)).alias("uncosted_lines"))
    return agg.select("product_id", "units", "revenue", "cost_of_goods",
                      (F.col("revenue") - F.col("cost_of_goods")).cast("decimal(38,2)").alias("margin"),
                      "uncosted_lines")


def supplier_purchase_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchase spend, lines and units per supplier."""
    p = purchases_enriched_full(spark, data_dir)
    return p.groupBy("supplier_id", F.to_date("_rowtime").alias("day")).agg(
        F.max_by("supplier_name", F.struct("_rowtime", "order_details_id")).alias("supplier_name"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("product_qty"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.col("product_qty") * F.col("product_cost")), F.lit(0)).cast("decimal(38,2)")
        .alias("spend"))


def top_customers_by_spend(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest total spend."""
    s = sales_enriched_full(spark, data_dir)
    spend = s.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.col("product_qty") * F.col("product_price")), F.lit(0)).cast("decimal(38,2)")
        .alias("spend"),
        F.countDistinct("order_id").alias("orders"))
    top = inv.ranked(spend, [], [F.col("spend").desc(), F.col("customer_id").asc()], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "customer_id", "spend", "orders")


def purchase_cost_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines whose cost differs from the catalog cost current at that time."""
    t = Tables(spark, data_dir)
    lines = inv.once_per_id(t.purchase_order_details).select(
        "id", "product_id", F.col("cost").alias("line_cost"), "_rowtime")
    joined = join_as_of(lines, inv.dimension_versions(t.product_changes, ["cost"]),
                        fact_key="product_id", fields=["cost"], out="v")
    return joined.where(~F.col("line_cost").eqNullSafe(F.col("v.cost"))).select(
        "id", "product_id", "line_cost", F.col("v.cost").alias("catalog_cost"), "_rowtime")


def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per product, from one HyperLogLog sketch each.

    ``lg_config_k`` 14 gives a relative standard error of about 0.8 %, and near
    exact counts for products with few customers.
    """
    s = sales_enriched_full(spark, data_dir)
    sketch = F.hll_sketch_agg("customer_id", F.lit(lg_config_k))
    return s.groupBy("product_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_line_quantity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of units per sale line, per product."""
    s = sales_enriched_full(spark, data_dir).where(F.col("product_qty").isNotNull())
    agg = s.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("product_qty", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("product_id", "lines", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def heavy_hitter_products(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all sale lines.

    One scan: line counts per product are combined inside each task before
    the shuffle, so shuffled data is bounded by tasks x products, not lines;
    the total is the sum of these counts. Shares are exact.
    """
    lines = inv.once_per_id(Tables(spark, data_dir).sales_order_details).select("product_id")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("product_id").isNotNull() & (F.col("n") >= total * F.lit(threshold))).select(
        "product_id", (F.col("n") / total).cast("double").alias("est_share"))


def filter_large_sale_lines(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Distinct sale lines with quantity above ``threshold``."""
    # Copies of a line are identical, so the filter may run before removing
    # them; that lets it reach the Parquet scan.
    lines = Tables(spark, data_dir).sales_order_details.where(F.col("quantity") > threshold)
    return inv.once_per_id(lines).select("id", "sales_order_id", "product_id", "quantity", "_rowtime")


# ---------------------------------------------------------------------------
# The same results as SQL.

VALIDATE_ORDER_STREAMS_SQL = """
WITH j AS (
  SELECT 'sales' AS stream, id, CASE WHEN product_id IS NULL THEN 'null_product'
    WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity <= 0 THEN 'bad_quantity'
    WHEN price IS NULL THEN 'null_amount' END AS reason FROM (SELECT DISTINCT * FROM sales_order_details)
  UNION ALL
  SELECT 'purchases', id, CASE WHEN product_id IS NULL THEN 'null_product'
    WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity <= 0 THEN 'bad_quantity'
    WHEN cost IS NULL THEN 'null_amount' END FROM (SELECT DISTINCT * FROM purchase_order_details))
SELECT stream, id, reason, reason IS NULL AS accepted FROM j
"""

DEDUP_REDELIVERED_ROWS_SQL = "SELECT DISTINCT * FROM sales_order_details"

LATE_ROWS_BEYOND_WATERMARK_SQL = f"""
WITH r AS (
  SELECT DISTINCT 'sales_orders' AS stream, _rowtime, _seq FROM sales_orders
  UNION ALL SELECT DISTINCT 'sales_order_details', _rowtime, _seq FROM sales_order_details
  UNION ALL SELECT DISTINCT 'purchase_orders', _rowtime, _seq FROM purchase_orders
  UNION ALL SELECT DISTINCT 'purchase_order_details', _rowtime, _seq FROM purchase_order_details),
m AS (SELECT *, max(_rowtime) OVER (PARTITION BY stream ORDER BY _seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r),
s AS (SELECT *, epoch_us(prev_max) - {WATERMARK_DELAY_SECONDS} * 1000000 - epoch_us(_rowtime) AS short FROM m)
SELECT stream, CAST(_rowtime AS DATE) AS day, count(*) AS rows, count(CASE WHEN short > 0 THEN 1 END) AS late_rows,
       CAST(coalesce(floor(max(CASE WHEN short > 0 THEN short END) / 1000000), 0) AS BIGINT) AS max_lateness_seconds
FROM s GROUP BY ALL
"""

DAILY_SALES_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(_rowtime AS DATE) AS day, count(*) AS lines,
       CAST(coalesce(sum(product_qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(product_qty * product_price), 0) AS DECIMAL(38,2)) AS revenue
FROM ({SALES_ENRICHED_FULL_SQL}) GROUP BY ALL
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT upper(trim(customer_country)) AS country, CAST(_rowtime AS DATE) AS day,
       CAST(coalesce(sum(product_qty * product_price), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM ({SALES_ENRICHED_FULL_SQL}) GROUP BY ALL
"""

GROSS_MARGIN_BY_PRODUCT_SQL = f"""
WITH s AS (SELECT *, product_qty IS NOT NULL AND product_price IS NOT NULL AND _product_cost IS NOT NULL AS costed
           FROM ({SALES_ENRICHED_FULL_SQL}))
SELECT product_id, CAST(coalesce(sum(CASE WHEN costed THEN product_qty END), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN costed THEN product_qty * product_price END), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN costed THEN product_qty * _product_cost END), 0) AS DECIMAL(38,2)) AS cost_of_goods,
       CAST(coalesce(sum(CASE WHEN costed THEN product_qty * product_price END), 0)
            - coalesce(sum(CASE WHEN costed THEN product_qty * _product_cost END), 0) AS DECIMAL(38,2)) AS margin,
       count(CASE WHEN NOT costed THEN 1 END) AS uncosted_lines
FROM s GROUP BY product_id
"""

SUPPLIER_PURCHASE_SPEND_SQL = f"""
SELECT supplier_id, CAST(_rowtime AS DATE) AS day,
       arg_max_null(supplier_name, (_rowtime, order_details_id)) AS supplier_name, count(*) AS lines,
       CAST(coalesce(sum(product_qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(product_qty * product_cost), 0) AS DECIMAL(38,2)) AS spend
FROM ({PURCHASES_ENRICHED_FULL_SQL}) GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH c AS (
  SELECT customer_id, CAST(coalesce(sum(product_qty * product_price), 0) AS DECIMAL(38,2)) AS spend,
         count(DISTINCT order_id) AS orders
  FROM ({SALES_ENRICHED_FULL_SQL}) GROUP BY customer_id)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, spend, orders FROM (
  SELECT *, row_number() OVER (ORDER BY spend DESC, customer_id) AS rank FROM c) WHERE rank <= 20
"""

PURCHASE_COST_MISMATCHES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_order_details),
m AS (
  SELECT l.id, l.product_id, l.cost AS line_cost, p.after.cost AS catalog_cost, p.op, l._rowtime
  FROM l JOIN product_changes p ON p.key.id = l.product_id AND p.source.db = 'inventory' AND p._rowtime <= l._rowtime
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY p._rowtime DESC, p._seq DESC) = 1)
SELECT id, product_id, line_cost, catalog_cost, _rowtime FROM m
WHERE op <> 'd' AND line_cost IS DISTINCT FROM catalog_cost
"""

FILTER_LARGE_SALE_LINES_SQL = """
SELECT id, sales_order_id, product_id, quantity, _rowtime FROM (SELECT DISTINCT * FROM sales_order_details)
WHERE quantity > 3
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM sales_order_details), n AS (SELECT count(*) AS total FROM l)
SELECT product_id, CAST(count(*) AS DOUBLE) / (SELECT total FROM n) AS est_share
FROM l WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT total FROM n)
"""
