"""Declared schemas of the captured tables.

Streams are read with these schemas rather than inferred ones, so a job fails
fast on a changed producer instead of silently reading the wrong types.
"""

from __future__ import annotations

from pyspark.sql import types as T

META = [
    T.StructField("_rowtime", T.TimestampType()),
    T.StructField("_seq", T.LongType()),
]

MONEY = T.DecimalType(10, 2)

PRODUCT_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("cost", MONEY),
])

CUSTOMER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])

SUPPLIER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])


def change_envelope(row: T.StructType) -> T.StructType:
    """Schema of a captured change: topic, key, op, commit time, source, images."""
    return T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("source", T.StructType([
            T.StructField("db", T.StringType()),
            T.StructField("table", T.StringType()),
        ])),
        T.StructField("before", row),
        T.StructField("after", row),
        *META,
    ])


SALES_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_date", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sourcedc", T.StringType()),
    *META,
])

PURCHASE_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_date", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("sourcedc", T.StringType()),
    *META,
])

SALES_ORDER_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sales_order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("sourcedc", T.StringType()),
    *META,
])

PURCHASE_ORDER_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("purchase_order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("cost", MONEY),
    T.StructField("sourcedc", T.StringType()),
    *META,
])

OUT_OF_STOCK_INBOX = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("window_start_time", T.StringType()),
    T.StructField("window_end_time", T.StringType()),
    T.StructField("stock_level", T.LongType()),
    T.StructField("demand_last_3mins", T.LongType()),
    T.StructField("quantity_to_purchase", T.LongType()),
    T.StructField("cycle", T.LongType()),
    T.StructField("inserted_at", T.TimestampType()),
])

TABLES = {
    "product_changes": change_envelope(PRODUCT_ROW),
    "customer_changes": change_envelope(CUSTOMER_ROW),
    "supplier_changes": change_envelope(SUPPLIER_ROW),
    "sales_orders": SALES_ORDERS,
    "sales_order_details": SALES_ORDER_DETAILS,
    "purchase_orders": PURCHASE_ORDERS,
    "purchase_order_details": PURCHASE_ORDER_DETAILS,
    "dc_out_of_stock_events": OUT_OF_STOCK_INBOX,
}

#: Image schema of each dimension change feed.
ROWS = {
    "product_changes": PRODUCT_ROW,
    "customer_changes": CUSTOMER_ROW,
    "supplier_changes": SUPPLIER_ROW,
}
