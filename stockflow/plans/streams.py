"""Streaming jobs over the captured tables, each run to the end of the
available input and returned as the table it produced.

Work folders (checkpoints, outputs) are new folders under the session's
checkpoint root (``spark.checkpoint.dir``), one per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import inventory as inv
from stockflow.plans.enrichment import sales_enriched_full
from stockflow.plans.stock import DEMAND_CHANGELOG_SQL
from stockflow.session import new_work_dir, path_exists
from stockflow.sources.sinks import write_table
from stockflow.sources.tables import table_path
from stockflow.streaming import push

WATCHED_CUSTOMER = 101
WATCHED_PRODUCT = 17
FIRST_N = 10

DEMAND_CHANGELOG_COLUMNS = ["product_id", "order_details_id", "window_start", "window_start_time",
                            "window_end_time", "demand_last_3mins"]


def first_n_sale_lines(spark: SparkSession, data_dir: str, n: int = FIRST_N) -> DataFrame:
    """The first ``n`` sale line records read from the earliest position; the query then stops."""
    work = new_work_dir(spark, "first-n")
    return push.first_n(spark, table_path(data_dir, "sales_order_details"), "sales_order_details", n,
                        os.path.join(work, "out"), os.path.join(work, "checkpoint"))


def watch_customer_orders(spark: SparkSession, data_dir: str, customer_id: int = WATCHED_CUSTOMER) -> DataFrame:
    """Every order of one customer pushed to a handler; returns what the handler received."""
    work = new_work_dir(spark, "watch")
    out = os.path.join(work, "handled")
    push.watch_orders(spark, table_path(data_dir, "sales_orders"), customer_id,
                      push.folder_handler(out), os.path.join(work, "checkpoint")).awaitTermination()
    schema = "id long, order_date long, _rowtime timestamp"
    handled = (spark.read.schema(schema).parquet(out).select("id", "order_date", "_rowtime")
               if path_exists(spark, out) else spark.createDataFrame([], schema))
    return handled.dropDuplicates(["id"])


def demand_changelog_events(spark: SparkSession, data_dir: str, product_id: int = WATCHED_PRODUCT) -> DataFrame:
    """The published demand changelog read back as a stream of events, following one product."""
    work = new_work_dir(spark, "demand-changelog")
    published = os.path.join(work, "demand_changelog")
    changelog = inv.demand_changelog(sales_enriched_full(spark, data_dir)).select(DEMAND_CHANGELOG_COLUMNS)
    write_table(changelog, published, sort_by=["product_id", "window_start"])
    schema = spark.read.parquet(published).schema
    events = push.read_changelog(spark, published, schema, F.col("product_id") == product_id)
    return push.collect_stream(spark, events, os.path.join(work, "events"), os.path.join(work, "checkpoint"))


FIRST_N_SALE_LINES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM sales_order_details) ORDER BY _seq LIMIT 10
"""

WATCH_CUSTOMER_ORDERS_SQL = """
SELECT DISTINCT id, order_date, _rowtime FROM sales_orders WHERE customer_id = 101
"""

DEMAND_CHANGELOG_EVENTS_SQL = f"SELECT * FROM ({DEMAND_CHANGELOG_SQL}) WHERE product_id = {WATCHED_PRODUCT}"
