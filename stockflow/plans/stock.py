"""Jobs over the supply-and-demand ledger: stock levels, demand windows,
out-of-stock alerts and the reports built on them.

Each job is a function of ``(spark, data_dir)``. ``*_SQL`` constants state the
same results as SQL over the captured tables, for independent checking.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import forecast as fc
from stockflow.operators import inventory as inv
from stockflow.operators.temporal import join_as_of
from stockflow.plans.enrichment import (
    PURCHASES_ENRICHED_FULL_SQL,
    SALES_ENRICHED_FULL_SQL,
    purchases_enriched_full,
    sales_enriched_full,
)
from stockflow.sources.sinks import stored
from stockflow.sources.tables import Tables

UTC = _dt.timezone.utc
#: Default instant of the point-in-time stock report.
STOCK_AS_OF = _dt.datetime(2025, 9, 8, tzinfo=UTC)
#: Product followed by the single-product lookups.
WATCHED_PRODUCT = 17


def ledger(spark: SparkSession, data_dir: str, product_id: int | None = None) -> DataFrame:
    """All stock movements, or those of one product."""
    return inv.supply_and_demand(sales_enriched_full(spark, data_dir, product_id),
                                 purchases_enriched_full(spark, data_dir, product_id))


#: What stock and demand need of an enriched order line.
LINE_COLUMNS = ["product_id", "order_details_id", "product_qty", "_rowtime", "_seq"]


def stored_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Enriched sales and purchases, computed once for jobs that read them in several steps."""
    return (stored(sales_enriched_full(spark, data_dir).select(LINE_COLUMNS), "sales"),
            stored(purchases_enriched_full(spark, data_dir).select(LINE_COLUMNS), "purchases"))


def stored_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock after every movement, from a ledger that is computed once."""
    return inv.stock_changelog(stored(ledger(spark, data_dir), "ledger"))


def supply_and_demand_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated sales and positive purchases merged into one movement stream."""
    return ledger(spark, data_dir).select("product_id", "quantity", "_kind", "order_details_id",
                                          "_rowtime", "_seq")


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock level per product: the all-time sum of its movements."""
    return inv.current_stock(ledger(spark, data_dir))


def stock_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new stock total of a product after every movement."""
    return stored_changelog(spark, data_dir).select(
        "product_id", "_kind", "order_details_id", "_rowtime", "stock_level")


def product_stock_lookup(spark: SparkSession, data_dir: str, product_id: int = WATCHED_PRODUCT) -> DataFrame:
    """Pull query: the current stock row of one product."""
    return inv.current_stock(ledger(spark, data_dir, product_id)).select(F.col("product_id").alias("rowkey"), "product_id", "stock_level")


def hopping_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product in 3-minute windows advancing by 1 minute."""
    return inv.hopping_demand(sales_enriched_full(spark, data_dir))


def demand_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, the new total of each of its three windows."""
    return inv.demand_changelog(sales_enriched_full(spark, data_dir)).select(
        "product_id", "order_details_id", "window_start", "window_start_time", "window_end_time",
        "demand_last_3mins")


def out_of_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with the sale's record time and delivery offset (for sinks)."""
    sales, purchases = stored_lines(spark, data_dir)
    stock_updates = inv.stock_changelog(inv.supply_and_demand(sales, purchases))
    return inv.out_of_stock_events(inv.demand_by_sale(sales), stock_updates)


def out_of_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand updates paired with the stock after the same sale, kept when stock <= 0."""
    return out_of_stock_alerts(spark, data_dir).select(inv.OUT_OF_STOCK_COLUMNS)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and lines sold per product per UTC hour."""
    sales = sales_enriched_full(spark, data_dir)
    return (sales.groupBy("product_id", F.window("_rowtime", "1 hour").alias("w"))
            .agg(F.coalesce(F.sum("product_qty"), F.lit(0)).cast("long").alias("units"),
                 F.count(F.lit(1)).alias("lines"))
            .select("product_id", F.col("w.start").alias("hour_start"), "units", "lines"))


def top_products_by_daily_demand(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units sold on each UTC day."""
    sales = sales_enriched_full(spark, data_dir)
    daily = sales.groupBy(F.to_date("_rowtime").alias("day"), "product_id").agg(
        F.coalesce(F.sum("product_qty"), F.lit(0)).cast("long").alias("units"),
        F.max_by("product_name", F.struct("_rowtime", "order_details_id")).alias("product_name"))
    top = inv.ranked(daily, ["day"], [F.col("units").desc(), F.col("product_id").asc()], n)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "units")


def product_movements(spark: SparkSession, data_dir: str, product_id: int = WATCHED_PRODUCT,
                      side: str = "supply") -> DataFrame:
    """One product's supply (or demand) movements in the ledger."""
    return inv.movements(ledger(spark, data_dir, product_id), product_id, side).select(
        "product_id", "quantity", "_kind", "order_details_id", "_rowtime")


def stockout_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each product's stock stayed at or below zero."""
    return inv.stockout_intervals(stored(stored_changelog(spark, data_dir), "stock"))


def days_of_cover(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Days of stock left at the average daily demand of the last week."""
    sales, purchases = stored_lines(spark, data_dir)
    stock = inv.current_stock(inv.supply_and_demand(sales, purchases))
    return inv.days_of_cover(stock, sales, days)


def stock_as_of_time(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STOCK_AS_OF) -> DataFrame:
    """Each product's stock as of an instant, counting movements recorded by then."""
    return inv.stock_as_of(ledger(spark, data_dir), as_of)


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and UTC day with movements: the stock after the day's last
    movement, and its value at the catalog cost current at the end of the day
    (inventory valuation; negative stock is a backlog and is valued too)."""
    t = Tables(spark, data_dir)
    changelog = stored_changelog(spark, data_dir)
    closing = changelog.groupBy("product_id", F.to_date("_rowtime").alias("day")).agg(
        F.max_by("stock_level", F.struct(*[F.col(c) for c in inv.LEDGER_ORDER])).alias("closing_stock"),
        F.count(F.lit(1)).alias("movements"))
    day_end = F.to_utc_timestamp(F.col("day").cast("timestamp"), "UTC") + F.expr("INTERVAL 1 DAY") \
        - F.expr("INTERVAL 1 MICROSECOND")
    valued = join_as_of(closing.withColumn("_day_end", day_end),
                        inv.dimension_versions(t.product_changes, ["cost"]), fact_key="product_id",
                        fact_time="_day_end", fields=["cost"], out="v", how="left")
    return valued.select(
        "product_id", "day", "closing_stock", "movements", F.col("v.cost").alias("unit_cost"),
        (F.col("closing_stock") * F.col("v.cost")).cast("decimal(38,2)").alias("closing_value"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's units for the next hour from its hourly sales
    history, with its current stock and the stock projected after that hour."""
    sales, purchases = stored_lines(spark, data_dir)
    series = fc.hourly_series(sales)
    model = fc.fit(fc.with_features(series))
    upcoming = fc.next_hour(series, model)
    stock = inv.current_stock(inv.supply_and_demand(sales, purchases))
    return upcoming.join(stock, "product_id", "left").select(
        "product_id", F.col("hour_start").alias("forecast_hour_start"), "forecast_units",
        F.col("recent").alias("recent_mean"), F.col("seasonal").alias("same_hour_mean"),
        "weight_recent", "weight_seasonal", "training_hours", "stock_level",
        (F.col("stock_level") - F.col("forecast_units")).alias("projected_stock"))


# ---------------------------------------------------------------------------
# The same results as SQL over the captured tables.

LEDGER_SQL = f"""
WITH se AS ({SALES_ENRICHED_FULL_SQL}), pe AS ({PURCHASES_ENRICHED_FULL_SQL})
SELECT product_id, -CAST(product_qty AS BIGINT) AS quantity, 1 AS _kind, order_details_id, _rowtime, _seq FROM se
UNION ALL
SELECT product_id, CAST(product_qty AS BIGINT) AS quantity, 0 AS _kind, order_details_id, _rowtime, _seq FROM pe
"""

SUPPLY_AND_DEMAND_LEDGER_SQL = LEDGER_SQL

CURRENT_STOCK_SQL = f"""
WITH lg AS ({LEDGER_SQL})
SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS stock_level FROM lg GROUP BY product_id
"""

STOCK_CHANGELOG_FULL_SQL = f"""
WITH lg AS ({LEDGER_SQL})
SELECT product_id, _kind, order_details_id, _rowtime, _seq,
       CAST(coalesce(sum(quantity) OVER (PARTITION BY product_id ORDER BY _rowtime, _kind, _seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
         AS stock_level
FROM lg
"""

STOCK_CHANGELOG_SQL = f"""
SELECT product_id, _kind, order_details_id, _rowtime, stock_level FROM ({STOCK_CHANGELOG_FULL_SQL})
"""

PRODUCT_STOCK_LOOKUP_SQL = f"""
SELECT product_id AS rowkey, product_id, stock_level FROM ({CURRENT_STOCK_SQL}) WHERE product_id = {WATCHED_PRODUCT}
"""

_SALE_WINDOWS_SQL = f"""
SELECT se.*, date_trunc('minute', se._rowtime) - to_minutes(r.i) AS window_start
FROM ({SALES_ENRICHED_FULL_SQL}) se CROSS JOIN range(3) r(i)
"""

HOPPING_DEMAND_SQL = f"""
SELECT product_id AS rowkey, product_id, window_start, window_start + INTERVAL 3 MINUTE AS window_end,
       strftime(window_start, '%H:%M:%S') AS window_start_time,
       strftime(window_start + INTERVAL 3 MINUTE, '%H:%M:%S') AS window_end_time,
       CAST(coalesce(sum(product_qty), 0) AS BIGINT) AS demand_last_3mins
FROM ({_SALE_WINDOWS_SQL}) GROUP BY product_id, window_start
"""

DEMAND_CHANGELOG_FULL_SQL = f"""
SELECT product_id, order_details_id, window_start,
       strftime(window_start, '%H:%M:%S') AS window_start_time,
       strftime(window_start + INTERVAL 3 MINUTE, '%H:%M:%S') AS window_end_time,
       CAST(coalesce(sum(product_qty) OVER (PARTITION BY product_id, window_start ORDER BY _rowtime, _seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
         AS demand_last_3mins,
       _rowtime
FROM ({_SALE_WINDOWS_SQL})
"""

DEMAND_CHANGELOG_SQL = f"""
SELECT product_id, order_details_id, window_start, window_start_time, window_end_time, demand_last_3mins
FROM ({DEMAND_CHANGELOG_FULL_SQL})
"""

OUT_OF_STOCK_EVENTS_SQL = f"""
WITH d AS ({DEMAND_CHANGELOG_FULL_SQL}), s AS ({STOCK_CHANGELOG_FULL_SQL})
SELECT d.product_id AS rowkey, d.product_id, d.order_details_id, d.window_start, d.window_start_time,
       d.window_end_time, s.stock_level, d.demand_last_3mins,
       d.demand_last_3mins - s.stock_level AS quantity_to_purchase
FROM d JOIN s ON s._kind = 1 AND s.order_details_id = d.order_details_id AND s.product_id = d.product_id
WHERE s.stock_level <= 0
"""

HOURLY_DEMAND_SQL = f"""
SELECT product_id, date_trunc('hour', _rowtime) AS hour_start,
       CAST(coalesce(sum(product_qty), 0) AS BIGINT) AS units, count(*) AS lines
FROM ({SALES_ENRICHED_FULL_SQL}) GROUP BY ALL
"""

TOP_PRODUCTS_BY_DAILY_DEMAND_SQL = f"""
WITH daily AS (
  SELECT CAST(_rowtime AS DATE) AS day, product_id, CAST(coalesce(sum(product_qty), 0) AS BIGINT) AS units,
         arg_max_null(product_name, (_rowtime, order_details_id)) AS product_name
  FROM ({SALES_ENRICHED_FULL_SQL}) GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, product_id, product_name, units FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY units DESC, product_id) AS rank FROM daily)
WHERE rank <= 10
"""

PRODUCT_MOVEMENTS_SQL = f"""
SELECT product_id, quantity, _kind, order_details_id, _rowtime FROM ({LEDGER_SQL})
WHERE product_id = {WATCHED_PRODUCT} AND quantity > 0
"""

STOCKOUT_INTERVALS_SQL = f"""
WITH c AS (
  SELECT *, lag(stock_level) OVER (PARTITION BY product_id ORDER BY _rowtime, _kind, _seq) AS prev
  FROM ({STOCK_CHANGELOG_FULL_SQL})),
f AS (
  SELECT *, (stock_level <= 0 AND (prev IS NULL OR prev > 0)) AS is_start,
         (stock_level > 0 AND prev <= 0) AS is_end FROM c),
n AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_id ORDER BY _rowtime, _kind, _seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM f)
SELECT product_id,
       min(CASE WHEN stock_level <= 0 THEN _rowtime END) AS start_time,
       min(CASE WHEN is_end THEN _rowtime END) AS end_time,
       min(CASE WHEN stock_level <= 0 THEN stock_level END) AS min_stock,
       count(CASE WHEN stock_level <= 0 AND _kind = 1 THEN 1 END) AS sales_during
FROM n WHERE island > 0 AND (stock_level <= 0 OR is_end)
GROUP BY product_id, island
"""

DAYS_OF_COVER_SQL = f"""
WITH se AS ({SALES_ENRICHED_FULL_SQL}),
st AS ({CURRENT_STOCK_SQL}),
t AS (SELECT max(_rowtime) AS t_end FROM se),
r AS (SELECT product_id, sum(product_qty) AS recent_units FROM se, t
      WHERE _rowtime > t_end - INTERVAL 7 DAY AND _rowtime <= t_end GROUP BY product_id)
SELECT st.product_id, st.stock_level, coalesce(r.recent_units, 0) / 7.0 AS daily_demand,
       CASE WHEN coalesce(r.recent_units, 0) > 0 THEN st.stock_level / (r.recent_units / 7.0) END AS days_of_cover
FROM st LEFT JOIN r ON st.product_id = r.product_id WHERE st.stock_level > 0
"""

STOCK_AS_OF_TIME_SQL = f"""
SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS stock_level, count(*) AS movements
FROM ({LEDGER_SQL}) WHERE _rowtime <= TIMESTAMPTZ '2025-09-08 00:00:00+00' GROUP BY product_id
"""

DAILY_CLOSING_STOCK_SQL = f"""
WITH c AS ({STOCK_CHANGELOG_FULL_SQL}),
d AS (
  SELECT product_id, CAST(_rowtime AS DATE) AS day,
         arg_max_null(stock_level, (_rowtime, _kind, _seq)) AS closing_stock, count(*) AS movements
  FROM c GROUP BY 1, 2),
v AS (
  SELECT d.*, (SELECT CASE WHEN p.op <> 'd' THEN p.after.cost END FROM product_changes p
               WHERE p.key.id = d.product_id AND p.source.db = 'inventory'
                 AND p._rowtime < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMPTZ)
               ORDER BY p._rowtime DESC, p._seq DESC LIMIT 1) AS unit_cost
  FROM d)
SELECT product_id, day, closing_stock, movements, unit_cost,
       CAST(closing_stock * unit_cost AS DECIMAL(38,2)) AS closing_value
FROM v
"""
