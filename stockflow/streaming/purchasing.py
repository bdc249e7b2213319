"""Work off the out-of-stock inbox and keep the book of planned purchase orders.

A micro-batch holds whole polls of the inbox, in ascending order. It plans one
order for each poll and writes two tables, then a record that both are complete.
Only orders with that record count, so a job that stops between two writes plans
the same orders again under the same ids, and every alert is acted on once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow import schemas
from stockflow.operators import inventory as inv
from stockflow.operators import replenish as rp
from stockflow.session import path_exists
from stockflow.sources.streams import read_stream
from stockflow.streaming.stages import _start

ORDER = "id long, cycle long, order_date long, supplier_id long, line_count long, batch long"
CANDIDATE = ("purchase_order_id long, line_id long, cycle long, product_id long, quantity long, cost decimal(10,2), "
             "ordered boolean, batch long")
DONE = "last_order_id long, last_line_id long, batch long"


class PurchaseBook:
    """Planned orders and their lines, under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _complete(self, name: str, schema: str) -> DataFrame:
        return self._read(name, schema).join(self._read("done", DONE).select("batch"), "batch", "left_semi")

    def orders(self) -> DataFrame:
        """Headers of all planned orders, those without lines included."""
        return self._complete("orders", ORDER).drop("batch")

    def lines(self) -> DataFrame:
        """Lines of all planned orders."""
        return self._complete("candidates", CANDIDATE).where("ordered").select(
            "purchase_order_id", F.col("line_id").alias("id"), "product_id", "quantity", "cost", "cycle")

    def waiting(self, inbox: DataFrame) -> DataFrame:
        """The inbox without the alerts that have been acted on."""
        return inbox.join(self.orders().select("cycle"), "cycle", "left_anti")

    def plan(self, alerts: DataFrame, batch_id: int, product_versions: DataFrame, first_ids: tuple[int, int], supplier_id: int = 1) -> None:
        """Plan the orders of some polls and enter them; ``first_ids`` are the highest order and line ids before this book."""
        earlier = self._read("done", DONE).where(F.col("batch") < batch_id)
        order_id, line_id = earlier.agg(F.max("last_order_id"), F.max("last_line_id")).first()
        order_id, line_id = max(first_ids[0], order_id or 0), max(first_ids[1], line_id or 0)
        # Only files of earlier batches: those of a stopped attempt at this one are written anew.
        last_order = self._read("candidates", CANDIDATE).where(
            (F.col("batch") < batch_id) & (F.col("purchase_order_id") == order_id) & F.col("ordered")).select("product_id", "quantity")
        candidates, headers, _ = rp.plan_purchases(
            alerts, product_versions, F.lit(order_id).cast("long"), F.lit(line_id).cast("long"), supplier_id=supplier_id,
            previous_lines=last_order)
        write = lambda rows, name: rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")
        write(candidates.select("purchase_order_id", "line_id", "cycle", "product_id", "quantity", "cost", "ordered"), "candidates")
        write(headers, "orders")
        last = lambda name, schema, column, before: F.greatest(F.lit(before), F.coalesce(
            self._read(name, schema).where(F.col("batch") == batch_id).select(F.max(column)).scalar(), F.lit(0)))
        write(self.spark.range(1).select(last("orders", ORDER, "id", order_id).alias("last_order_id"),
                                         last("candidates", CANDIDATE, "line_id", line_id).alias("last_line_id")), "done")


def purchase_book_stream(spark: SparkSession, inbox: str, product_changes: str, out_dir: str, checkpoint: str, *,
                         first_ids: tuple[int, int], supplier_id: int = 1) -> StreamingQuery:
    """Plan purchase orders from the polls that arrive in the inbox folder."""
    book = PurchaseBook(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = spark.read.schema(schemas.TABLES["product_changes"]).parquet(product_changes)
        book.plan(batch, batch_id, inv.dimension_versions(changes, ["cost"]), first_ids, supplier_id)

    return _start(read_stream(spark, inbox, "dc_out_of_stock_events"), checkpoint, handler=handle, name="purchase_book")


def order_totals(orders: DataFrame, lines: DataFrame, book: PurchaseBook) -> DataFrame:
    """Lines, units and amount of every purchase order, captured (each id once) or planned."""
    columns = ["id", "supplier_id", "order_date"]
    headers = inv.once_per_id(orders).select(*columns, F.lit(False).alias("planned")).unionByName(
        book.orders().select(*columns, F.lit(True).alias("planned")))
    rows = inv.once_per_id(lines).select(F.col("purchase_order_id").alias("id"), F.col("quantity").cast("long").alias("quantity"), "cost").unionByName(
        book.lines().select(F.col("purchase_order_id").alias("id"), "quantity", "cost"))
    totals = rows.groupBy("id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"),
                                    F.sum(F.col("quantity") * F.col("cost")).alias("amount"))
    return headers.join(totals, "id", "left").select(
        "id", "planned", "supplier_id", "order_date", F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))
