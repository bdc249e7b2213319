"""Jobs that plan purchase orders from the out-of-stock inbox.

Each job is a function of ``(spark, data_dir)``; ``*_SQL`` constants state the
same results in SQL. The SQL states the repeat rule recursively (each
candidate looks at its predecessor), independently of the run-based window
formulation the Spark job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators import inventory as inv
from stockflow.operators import replenish as rp
from stockflow.plans.stock import OUT_OF_STOCK_EVENTS_SQL, out_of_stock_alerts
from stockflow.session import new_work_dir
from stockflow.sources.sinks import write_inbox_files, write_table
from stockflow.sources.streams import read_stream
from stockflow.sources.tables import Tables
from stockflow.streaming.stages import _start, run

#: Cycles at or below this one count as already read and planned by the drain job.
PROCESSED_THROUGH_CYCLE = 120960
SUPPLIER_ID = 1


def _plan(spark: SparkSession, data_dir: str, inbox: DataFrame):
    t = Tables(spark, data_dir)
    versions = inv.dimension_versions(t.product_changes, ["cost"])
    return rp.plan_purchases(inbox, versions, rp.max_id(t.purchase_orders), rp.max_id(t.purchase_order_details),
                             supplier_id=SUPPLIER_ID)


def replenishment_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase order lines planned from the inbox, cycle by cycle."""
    _, _, lines = _plan(spark, data_dir, Tables(spark, data_dir).dc_out_of_stock_events)
    return lines


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase order headers: one per poll cycle with alerts, even if all lines are skipped."""
    _, headers, _ = _plan(spark, data_dir, Tables(spark, data_dir).dc_out_of_stock_events)
    return headers


def suppress_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reorder candidate, ordered or skipped because the previous order carried it."""
    candidates, _, _ = _plan(spark, data_dir, Tables(spark, data_dir).dc_out_of_stock_events)
    return candidates.select("cycle", "product_id", "quantity", "ordered")


def assign_purchase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and line ids for every candidate, upward from the highest ids in use."""
    candidates, _, _ = _plan(spark, data_dir, Tables(spark, data_dir).dc_out_of_stock_events)
    return candidates.select("cycle", "product_id", "purchase_order_id", "line_id")


def max_reorder_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and product: the largest quantity asked for and the distinct alerts."""
    return rp.reorder_candidates(Tables(spark, data_dir).dc_out_of_stock_events).select(
        "cycle", "product_id", "quantity", "alerts")


def reorder_cost_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inbox alerts with the catalog cost current at their poll."""
    t = Tables(spark, data_dir)
    inbox = rp.distinct_inbox(t.dc_out_of_stock_events).select(
        "product_id", "stock_level", "demand_last_3mins", "quantity_to_purchase", "cycle")
    # Each distinct alert is kept whole: the as-of join preserves every fact row.
    return rp.with_cost(inbox, inv.dimension_versions(t.product_changes, ["cost"])).select(
        "product_id", "stock_level", "demand_last_3mins", "quantity_to_purchase", "cycle", "cost")


def count_distinct_inbox_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct products waiting in each poll."""
    return rp.pending_products(Tables(spark, data_dir).dc_out_of_stock_events)


def max_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest id of each order table (0 when empty), the base for new ids."""
    t = Tables(spark, data_dir)
    parts = [getattr(t, n).agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"))
             .select(F.lit(n).alias("table"), "max_id")
             for n in ("sales_orders", "sales_order_details", "purchase_orders", "purchase_order_details")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drain_inbox(spark: SparkSession, data_dir: str, processed_through: int = PROCESSED_THROUGH_CYCLE) -> DataFrame:
    """The inbox after removing the alerts of processed polls."""
    return rp.unprocessed(Tables(spark, data_dir).dc_out_of_stock_events, processed_through)


def alerts_as_inbox(alerts: DataFrame) -> DataFrame:
    """Alerts as the poll reads them: inbox columns plus the reading cycle."""
    return alerts.select(*rp.INBOX_COLUMNS, rp.poll_cycle("_rowtime").alias("cycle"))


def deliver_alerts(spark: SparkSession, alerts_dir: str, inbox: str, checkpoint: str) -> StreamingQuery:
    """Deliver every alert written to ``alerts_dir`` into the inbox, a table kept as files.

    The checkpoint marks what has been delivered; only a delivery that failed
    midway is repeated.
    """
    alerts = read_stream(spark, alerts_dir, spark.read.parquet(alerts_dir).schema)
    return _start(alerts, checkpoint, handler=lambda batch, _: write_inbox_files(batch, inbox, rp.INBOX_COLUMNS), name="inbox")


def inbox_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inbox after the delivery of all out-of-stock alerts."""
    work = new_work_dir(spark, "inbox-files")
    alerts, inbox = os.path.join(work, "alerts"), os.path.join(work, "inbox")
    write_table(out_of_stock_alerts(spark, data_dir).select(rp.INBOX_COLUMNS), alerts)
    run(deliver_alerts(spark, alerts, inbox, os.path.join(work, "checkpoint")))
    return spark.read.parquet(inbox)


def replenish_from_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: order streams and change feeds to alerts, inbox polls and planned lines.

    The alerts are delivered to an inbox table (under the checkpoint root)
    first, as the alert sink does; planning then reads that table, so the
    alert pipeline runs once however many planning steps read the inbox.
    """
    inbox_path = os.path.join(new_work_dir(spark, "inbox"), "dc_out_of_stock_events")
    write_table(alerts_as_inbox(out_of_stock_alerts(spark, data_dir)), inbox_path, sort_by=["cycle"])
    _, _, lines = _plan(spark, data_dir, spark.read.parquet(inbox_path))
    return lines


# ---------------------------------------------------------------------------
# The same results as SQL.

def _plan_sql(inbox_sql: str) -> str:
    """Candidates with ids and the repeat decision, for an inbox given as SQL."""
    return f"""
WITH RECURSIVE inbox AS (SELECT DISTINCT * FROM ({inbox_sql})),
cycles AS (SELECT cycle, row_number() OVER (ORDER BY cycle) AS order_rank FROM (SELECT DISTINCT cycle FROM inbox)),
raw AS (SELECT cycle, product_id, max(quantity_to_purchase) AS quantity FROM inbox GROUP BY ALL),
costed AS (
  SELECT raw.*, p.op, p.after.cost AS cost FROM raw JOIN product_changes p
    ON p.key.id = raw.product_id AND p.source.db = 'inventory'
   AND p._rowtime <= TIMESTAMPTZ '2025-09-01 00:00:00+00' + to_seconds(raw.cycle * 5)
  QUALIFY row_number() OVER (PARTITION BY raw.cycle, raw.product_id ORDER BY p._rowtime DESC, p._seq DESC) = 1),
cand AS (SELECT c.cycle, c.product_id, c.quantity, c.cost, y.order_rank
         FROM costed c JOIN cycles y USING (cycle) WHERE c.op <> 'd'),
start AS (SELECT (SELECT coalesce(max(id), 0) FROM purchase_orders) AS po,
                 (SELECT coalesce(max(id), 0) FROM purchase_order_details) AS pod),
s AS (
  SELECT c.cycle, c.product_id, c.quantity, c.order_rank, true AS ordered FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM cand p WHERE p.product_id = c.product_id AND p.order_rank = c.order_rank - 1)
  UNION ALL
  SELECT c.cycle, c.product_id, c.quantity, c.order_rank, NOT (s.ordered AND s.quantity <> 100)
  FROM s JOIN cand c ON c.product_id = s.product_id AND c.order_rank = s.order_rank + 1),
ids AS (
  SELECT cand.*, start.po + cand.order_rank AS purchase_order_id,
         start.pod + row_number() OVER (ORDER BY cand.cycle, cand.product_id) AS line_id
  FROM cand, start)
SELECT ids.*, s.ordered FROM ids JOIN s USING (cycle, product_id)
"""


_INBOX_SQL = "SELECT * FROM dc_out_of_stock_events"
PLAN_CANDIDATES_SQL = _plan_sql(_INBOX_SQL)

REPLENISHMENT_ORDER_LINES_SQL = f"""
SELECT purchase_order_id, line_id AS id, product_id, quantity, cost, cycle
FROM ({PLAN_CANDIDATES_SQL}) WHERE ordered
"""

SUPPRESS_REPEAT_ORDERS_SQL = f"SELECT cycle, product_id, quantity, ordered FROM ({PLAN_CANDIDATES_SQL})"

ASSIGN_PURCHASE_IDS_SQL = f"SELECT cycle, product_id, purchase_order_id, line_id FROM ({PLAN_CANDIDATES_SQL})"

REPLENISHMENT_ORDERS_SQL = f"""
WITH c AS ({PLAN_CANDIDATES_SQL}),
cycles AS (SELECT cycle, row_number() OVER (ORDER BY cycle) AS order_rank
           FROM (SELECT DISTINCT cycle FROM dc_out_of_stock_events))
SELECT (SELECT coalesce(max(id), 0) FROM purchase_orders) + cycles.order_rank AS id, cycles.cycle,
       1756684800000 + cycles.cycle * 5000 AS order_date, CAST(1 AS BIGINT) AS supplier_id,
       count(CASE WHEN c.ordered THEN 1 END) AS line_count
FROM cycles LEFT JOIN c ON c.cycle = cycles.cycle
GROUP BY cycles.cycle, cycles.order_rank
"""

MAX_REORDER_QUANTITY_SQL = """
SELECT cycle, product_id, max(quantity_to_purchase) AS quantity, count(*) AS alerts
FROM (SELECT DISTINCT * FROM dc_out_of_stock_events) GROUP BY cycle, product_id
"""

REORDER_COST_JOIN_SQL = """
WITH i AS (SELECT DISTINCT * FROM dc_out_of_stock_events),
m AS (
  SELECT i.product_id, i.stock_level, i.demand_last_3mins, i.quantity_to_purchase, i.cycle,
         p.op, p.after.cost AS cost,
         row_number() OVER (PARTITION BY i.product_id, i.window_start_time, i.window_end_time, i.stock_level,
                                         i.demand_last_3mins, i.quantity_to_purchase, i.cycle, i.inserted_at
                            ORDER BY p._rowtime DESC, p._seq DESC) AS rn
  FROM i JOIN product_changes p ON p.key.id = i.product_id AND p.source.db = 'inventory'
   AND p._rowtime <= TIMESTAMPTZ '2025-09-01 00:00:00+00' + to_seconds(i.cycle * 5))
SELECT product_id, stock_level, demand_last_3mins, quantity_to_purchase, cycle, cost
FROM m WHERE rn = 1 AND op <> 'd'
"""

COUNT_DISTINCT_INBOX_PRODUCTS_SQL = """
SELECT cycle, count(DISTINCT product_id) AS products, count(*) AS rows FROM dc_out_of_stock_events GROUP BY cycle
"""

MAX_IDS_SQL = """
SELECT 'sales_orders' AS "table", CAST(coalesce(max(id), 0) AS BIGINT) AS max_id FROM sales_orders
UNION ALL SELECT 'sales_order_details', coalesce(max(id), 0) FROM sales_order_details
UNION ALL SELECT 'purchase_orders', coalesce(max(id), 0) FROM purchase_orders
UNION ALL SELECT 'purchase_order_details', coalesce(max(id), 0) FROM purchase_order_details
"""

DRAIN_INBOX_SQL = f"SELECT DISTINCT * FROM dc_out_of_stock_events WHERE cycle > {PROCESSED_THROUGH_CYCLE}"

_ALERTS_INBOX_SQL = OUT_OF_STOCK_EVENTS_SQL.replace(
    "d.demand_last_3mins - s.stock_level AS quantity_to_purchase",
    "d.demand_last_3mins - s.stock_level AS quantity_to_purchase, d._rowtime AS _sale_rowtime")

REPLENISH_FROM_STOCK_ALERTS_SQL = f"""
SELECT purchase_order_id, line_id AS id, product_id, quantity, cost, cycle
FROM ({_plan_sql(f'''
  SELECT product_id, window_start_time, window_end_time, stock_level, demand_last_3mins, quantity_to_purchase,
         CASE WHEN _sale_rowtime < TIMESTAMPTZ '2025-09-01 00:00:00+00' THEN 0
              ELSE CAST(floor((epoch_us(_sale_rowtime) - epoch_us(TIMESTAMPTZ '2025-09-01 00:00:00+00')) / 5000000) AS BIGINT) + 1
         END AS cycle
  FROM ({_ALERTS_INBOX_SQL})''')}) WHERE ordered
"""

INBOX_DELIVERY_FILES_SQL = f"""
SELECT product_id, window_start_time, window_end_time, stock_level, demand_last_3mins, quantity_to_purchase
FROM ({OUT_OF_STOCK_EVENTS_SQL})
"""

PURCHASE_ORDER_BOOK_SQL = f"""
WITH o AS (SELECT DISTINCT ON (id) id, supplier_id, order_date, false AS planned FROM purchase_orders
           UNION ALL SELECT id, supplier_id, order_date, true FROM ({REPLENISHMENT_ORDERS_SQL})),
l AS (SELECT * FROM (SELECT DISTINCT ON (id) purchase_order_id, quantity, cost FROM purchase_order_details)
      UNION ALL SELECT purchase_order_id, quantity, cost FROM ({REPLENISHMENT_ORDER_LINES_SQL}))
SELECT id, any_value(planned) AS planned, any_value(supplier_id) AS supplier_id, any_value(order_date) AS order_date,
       count(purchase_order_id) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * cost), 0) AS DECIMAL(38,2)) AS amount
FROM o LEFT JOIN l ON purchase_order_id = id GROUP BY id
"""
