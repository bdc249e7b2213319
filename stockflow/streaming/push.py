"""Push queries: deliver a stream's rows to a handler as they arrive.

``subscribe`` hands every micro-batch to a user function through
``foreachBatch``; the checkpoint records the last handled batch, so a restart
hands over only what came after it. ``first_n`` ends by itself after ``n``
rows. Stream starts can be 'earliest' or 'latest' (a delivery mark saved at
first start).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockflow.sources.streams import from_position, read_or_save_mark, read_stream
from stockflow.streaming.stages import run


def subscribe(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, *,
              available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Deliver each micro-batch of ``df`` to ``handler(batch, batch_id)`` until stopped."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def folder_handler(out_dir: str, dedup_key: str | None = None) -> Callable[[DataFrame, int], None]:
    """A handler that stores each micro-batch in a folder named by its batch id
    (overwrite, so a retried batch replaces its own rows)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates([dedup_key]) if dedup_key else batch
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    return handle


def watch_orders(spark: SparkSession, source: str, customer_id: int, handler: Callable[[DataFrame, int], None],
                 checkpoint: str, *, watermark: str = "1 hour", max_files_per_trigger: int | None = None
                 ) -> StreamingQuery:
    """Push each new order of one customer (each order id once) to ``handler``."""
    orders = (read_stream(spark, source, "sales_orders", max_files_per_trigger)
              .where(F.col("customer_id") == customer_id)
              .withWatermark("_rowtime", watermark).dropDuplicatesWithinWatermark(["id"])
              .select("id", "order_date", "_rowtime"))
    return subscribe(orders, handler, checkpoint, name=f"watch_customer_{customer_id}")


def offset_of_nth(spark: SparkSession, source: str, schema: T.StructType, n: int, offset_col: str) -> int | None:
    """An offset below or at which at least ``n`` distinct records lie; null when there are fewer.

    Tries ranges from offset 0 that grow sixteenfold. File statistics of the
    offset let each try skip the row groups beyond its range.
    """
    rows = spark.read.schema(schema).parquet(source).select(offset_col)
    bound = max(n, 1)
    while bound < 1 << 63:
        if rows.where(F.col(offset_col) <= bound).distinct().limit(n).count() == n:
            return bound
        bound *= 16
    return None


def first_n(spark: SparkSession, source: str, name: str | T.StructType, n: int, out_dir: str, checkpoint: str,
            offset_col: str = "_seq", max_files_per_trigger: int | None = None) -> DataFrame:
    """The first ``n`` records of a stream read from its earliest record, each
    delivery once; the query stops itself once ``n`` rows were handed over.

    Offsets are not negative and grow in the order of arrival, so the stream
    is read only up to an offset that has ``n`` records below it: row groups
    beyond it are skipped. Per micro-batch only the smallest offsets still
    needed are kept (a per-task top-k, never the whole batch in one task); the
    running count is at most ``n``. Records without an offset are left out.
    """
    taken = {"rows": 0, "last": -1}
    stream = read_stream(spark, source, name, max_files_per_trigger)
    last = offset_of_nth(spark, source, stream.schema, n, offset_col)
    stream = stream.where(F.col(offset_col).isNotNull() if last is None else F.col(offset_col) <= last)

    def handle(batch: DataFrame, batch_id: int) -> None:
        need = n - taken["rows"]
        if need <= 0:
            return
        # What lies at or below the last offset taken is a repeated delivery.
        new = batch.where(F.col(offset_col) > taken["last"]).dropDuplicates([offset_col])
        rows = new.orderBy(offset_col).limit(need)
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
        written = spark.read.schema(batch.schema).parquet(os.path.join(out_dir, f"batch_id={batch_id}")).agg(
            F.count(F.lit(1)).alias("rows"), F.max(offset_col).alias("last")).first()
        if written["rows"]:
            taken.update(rows=taken["rows"] + written["rows"], last=written["last"])

    query = subscribe(stream, handle, checkpoint, name=f"first_{n}")
    while query.isActive and taken["rows"] < n:
        query.awaitTermination(1)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.parquet(out_dir).drop("batch_id")


def stream_from_latest(spark: SparkSession, source: str, name: str, mark_path: str,
                       handler: Callable[[DataFrame, int], None], checkpoint: str, *,
                       offset_col: str = "_seq", watermark: str = "1 hour",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read a stream from 'latest': only records delivered after the mark saved at first start.

    Repeated deliveries of one offset are handed over once. A restart uses
    its checkpoint, and the saved mark never moves.
    """
    current = spark.read.schema(read_stream(spark, source, name).schema).parquet(source)
    mark = read_or_save_mark(spark, mark_path, current, offset_col)
    stream = from_position(read_stream(spark, source, name, max_files_per_trigger), mark, offset_col)
    stream = stream.withWatermark("_rowtime", watermark).dropDuplicatesWithinWatermark([offset_col])
    return subscribe(stream, handler, checkpoint, name=f"{name}_from_latest")


def read_changelog(spark: SparkSession, path: str, schema, key_filter=None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A persisted table's published updates read back as a stream of independent events."""
    stream = read_stream(spark, path, schema, max_files_per_trigger)
    return stream.where(key_filter) if key_filter is not None else stream


def collect_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run ``stream`` to the end of its available input into ``out_dir`` and read the result."""
    run(subscribe(stream, folder_handler(out_dir), checkpoint))
    try:
        return spark.read.schema(stream.schema).parquet(out_dir).select(stream.schema.fieldNames())
    except Exception as exc:  # no micro-batch had rows, so nothing was written
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], stream.schema)
