"""Jobs that shape rows into records for message logs and search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.stock import OUT_OF_STOCK_EVENTS_SQL, out_of_stock_alerts
from stockflow.sources import sinks
from stockflow.sources.tables import Tables

SEARCH_DOCUMENT_FIELDS = ["product_id", "window_start_time", "window_end_time", "stock_level",
                          "demand_last_3mins", "quantity_to_purchase"]


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales order record (re-deliveries included) as rowtime, JSON key and JSON value."""
    orders = Tables(spark, data_dir).sales_orders
    return sinks.topic_records(orders, "id", ["id", "order_date", "customer_id", "sourcedc"], keep=["_seq"])


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines as integer-keyed records with JSON values, one per delivery."""
    lines = Tables(spark, data_dir).sales_order_details.dropDuplicates(["_seq"])
    return sinks.to_records(lines, "id", ["id", "sales_order_id", "product_id", "quantity", "price", "sourcedc"])


def out_of_stock_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts as search documents stamped with their sale's record time in Unix milliseconds."""
    alerts = out_of_stock_alerts(spark, data_dir)
    docs = sinks.search_documents(alerts, SEARCH_DOCUMENT_FIELDS)
    return docs.select("product_id", "order_details_id", "window_start", "timestamp", "document")


def export_out_of_stock_documents(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the alert documents as JSON-lines files for a bulk load."""
    sinks.write_search_documents(out_of_stock_search_export(spark, data_dir), path)


TOPIC_RECORDS_SQL = """
SELECT strftime(_rowtime, '%Y/%m/%d %H:%M:%S.%g') || ' Z' AS rowtime,
       json_object('id', id)::VARCHAR AS key,
       json_object('id', id, 'order_date', order_date, 'customer_id', customer_id, 'sourcedc', sourcedc)::VARCHAR
         AS value,
       _seq
FROM sales_orders
"""

ENCODE_RECORDS_SQL = """
SELECT id AS key,
       '{"id":' || coalesce(CAST(id AS VARCHAR), 'null')
       || ',"sales_order_id":' || coalesce(CAST(sales_order_id AS VARCHAR), 'null')
       || ',"product_id":' || coalesce(CAST(product_id AS VARCHAR), 'null')
       || ',"quantity":' || coalesce(CAST(quantity AS VARCHAR), 'null')
       || ',"price":' || coalesce(CAST(price AS VARCHAR), 'null')
       || ',"sourcedc":' || coalesce(CAST(to_json(sourcedc) AS VARCHAR), 'null') || '}' AS value,
       _rowtime AS timestamp
FROM (SELECT DISTINCT * FROM sales_order_details)
"""

OUT_OF_STOCK_SEARCH_EXPORT_SQL = f"""
WITH a AS ({OUT_OF_STOCK_EVENTS_SQL.replace(
    "d.demand_last_3mins - s.stock_level AS quantity_to_purchase",
    "d.demand_last_3mins - s.stock_level AS quantity_to_purchase, epoch_us(d._rowtime) // 1000 AS ts")})
SELECT product_id, order_details_id, window_start, ts AS timestamp,
       json_object('product_id', product_id, 'window_start_time', window_start_time,
                   'window_end_time', window_end_time, 'stock_level', stock_level,
                   'demand_last_3mins', demand_last_3mins, 'quantity_to_purchase', quantity_to_purchase,
                   'timestamp', ts)::VARCHAR AS document
FROM a
"""
