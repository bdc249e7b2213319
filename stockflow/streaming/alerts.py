"""Out-of-stock alerts kept step by step, with bounded state.

Each step takes a batch of ledger movements and keeps, per product, the stock balance
and the totals of its open demand windows. A movement is applied only once
the watermark (largest record time seen minus the allowed delay) has passed
its record time, so every movement that can still arrive is in place and the
movements of a product apply in ledger order ``(_rowtime, _kind, _seq)``: the
alerts equal the batch job's. Window totals whose window ended before the
watermark are dropped from the state; the balance never expires.

State lives in versioned folders under ``state_dir`` (one per micro-batch,
written with overwrite), so a retried micro-batch recomputes from the state
of the batch before it. All per-batch work is distributed Spark operators:
the same bucketed running totals as the batch job, seeded with the state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.scalar import reorder_quantity
from stockflow.operators import inventory as inv
from stockflow.operators.temporal import explode_windows, running_total

WINDOW_SECONDS = 180
ADVANCE_SECONDS = 60
MOVE_COLUMNS = ["product_id", "quantity", "_kind", "order_details_id", "_rowtime", "_seq"]
#: Watermark of the final flush, after the input has ended: later than any record.
END_OF_INPUT_MICROS = 253402300799 * 1_000_000


def _list_batches(spark: SparkSession, state_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_COMMITTED")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _state_path(state_dir: str, batch_id: int, part: str) -> str:
    return os.path.join(state_dir, f"batch_id={batch_id}", part)


class AlertState:
    """Readers and writers of one state version."""

    BALANCE = "product_id long, balance long"
    WINDOWS = "product_id long, window_start timestamp, window_end timestamp, total long"
    PENDING = "product_id long, quantity long, _kind int, order_details_id long, _rowtime timestamp, _seq long"
    META = "watermark_us long"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def previous(self, batch_id: int) -> int | None:
        earlier = [b for b in _list_batches(self.spark, self.state_dir) if b < batch_id]
        return earlier[-1] if earlier else None

    def read(self, batch_id: int | None, part: str, schema: str) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(_state_path(self.state_dir, batch_id, part))

    def watermark(self, batch_id: int | None) -> int | None:
        if batch_id is None:
            return None
        row = self.read(batch_id, "meta", self.META).first()
        return None if row is None else row["watermark_us"]

    def write(self, batch_id: int, balance: DataFrame, windows: DataFrame, pending: DataFrame,
              watermark_us: int | None) -> None:
        balance.write.mode("overwrite").parquet(_state_path(self.state_dir, batch_id, "balance"))
        windows.write.mode("overwrite").parquet(_state_path(self.state_dir, batch_id, "windows"))
        pending.write.mode("overwrite").parquet(_state_path(self.state_dir, batch_id, "pending"))
        self.spark.createDataFrame([(watermark_us,)], self.META).write.mode("overwrite").parquet(
            _state_path(self.state_dir, batch_id, "meta"))
        self.spark.createDataFrame([(1,)], "ok int").write.mode("overwrite").parquet(
            _state_path(self.state_dir, batch_id, "_COMMITTED"))


def _add_to_balance(balance: DataFrame, moves: DataFrame) -> DataFrame:
    """The stock per product after more movements."""
    moved = moves.groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("balance"))
    return (balance.unionByName(moved).groupBy("product_id")
            .agg(F.sum("balance").cast("long").alias("balance")))


def apply_movements(moves: DataFrame, batch_id: int, state: AlertState, out_dir: str,
                    delay_seconds: int, final: bool = False, watermark_us: int | None = None,
                    changelog_dir: str | None = None) -> None:
    """Advance the alert state by one micro-batch of ledger movements.

    ``watermark_us`` sets the watermark of this batch directly (a caller that
    knows its input up to an instant is complete); otherwise it follows the
    largest record time seen minus ``delay_seconds``. With ``changelog_dir``
    the batch also publishes the stock after every applied movement
    (``stock/``) and every window total update (``demand/``): the streaming
    forms of the two changelogs.
    """
    spark = state.spark
    prev = state.previous(batch_id)
    wm_prev = state.watermark(prev)
    new = moves.select(MOVE_COLUMNS)
    balance = state.read(prev, "balance", AlertState.BALANCE)
    if wm_prev is not None:
        # Rows behind the watermark can no longer be placed in order or in a window.
        # They still change the stock, and are stored on their own.
        is_late = F.unix_micros("_rowtime") <= F.lit(wm_prev)
        late_path = _state_path(state.state_dir, batch_id, "late")
        new.where(is_late).write.mode("overwrite").parquet(late_path)
        late = spark.read.schema(AlertState.PENDING).parquet(late_path)
        balance = _add_to_balance(balance, late)
        new = new.where(~is_late)
    pending = state.read(prev, "pending", AlertState.PENDING).unionByName(new)
    if final:
        wm = END_OF_INPUT_MICROS
    elif watermark_us is not None:
        wm = max(w for w in (wm_prev, watermark_us) if w is not None)
    else:
        seen = moves.agg(F.max(F.unix_micros("_rowtime")).alias("m")).first()["m"]
        candidates = [w for w in (wm_prev, None if seen is None else seen - delay_seconds * 1_000_000)
                      if w is not None]
        wm = max(candidates) if candidates else None
    if wm is None:
        state.write(batch_id, balance,
                    state.read(prev, "windows", AlertState.WINDOWS), pending, None)
        return
    is_ready = F.unix_micros("_rowtime") <= F.lit(wm)
    ready = pending.where(is_ready)
    rest = pending.where(~is_ready)

    stock = running_total(ready, "product_id", "quantity", inv.LEDGER_ORDER, "_run")
    stock = (stock.join(balance, "product_id", "left")
             .withColumn("stock_level", F.col("_run") + F.coalesce("balance", F.lit(0))))
    new_balance = _add_to_balance(balance, ready)

    windows = state.read(prev, "windows", AlertState.WINDOWS)
    # A sale carries the stock after it, so only sales that alert are repeated for their windows.
    sold = stock.where(F.col("_kind") == inv.SALE).withColumn("product_qty", -F.col("quantity"))
    by_sale = inv.demand_by_sale(sold, WINDOW_SECONDS, ADVANCE_SECONDS, keep=["stock_level"])

    def with_open_windows(sales: DataFrame) -> DataFrame:
        """One row per sale and window, counting what earlier batches sold in it."""
        return (inv.demand_by_window(sales, WINDOW_SECONDS, ADVANCE_SECONDS)
                .join(windows.select("product_id", "window_start", "total"), ["product_id", "window_start"], "left")
                .withColumn("demand_last_3mins", (F.col("demand_last_3mins") + F.coalesce("total", F.lit(0))).cast("long")))

    still_open = ready.where((F.col("_kind") == inv.SALE) & (F.unix_micros("_rowtime") > wm - WINDOW_SECONDS * 1_000_000))
    exploded = explode_windows(still_open.withColumn("product_qty", -F.col("quantity")), "_rowtime", WINDOW_SECONDS, ADVANCE_SECONDS)
    new_windows = (windows.unionByName(exploded.groupBy("product_id", "window_start", "window_end").agg(
        F.coalesce(F.sum("product_qty"), F.lit(0)).cast("long").alias("total")))
        .groupBy("product_id", "window_start", "window_end").agg(F.sum("total").cast("long").alias("total"))
        .where(F.unix_micros("window_end") > F.lit(wm)))

    alerts = with_open_windows(by_sale.where("stock_level <= 0")).select(
        F.col("product_id").alias("rowkey"), "product_id", "order_details_id", "window_start",
        "window_start_time", "window_end_time", "stock_level", "demand_last_3mins",
        reorder_quantity("stock_level", "demand_last_3mins").alias("quantity_to_purchase"), "_rowtime")
    alerts.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    if changelog_dir is not None:
        stock.select("product_id", "_kind", "order_details_id", "_rowtime", "stock_level").write.mode(
            "overwrite").parquet(os.path.join(changelog_dir, "stock", f"batch_id={batch_id}"))
        with_open_windows(by_sale).select(
            "product_id", "order_details_id", "window_start", "window_start_time", "window_end_time",
            "demand_last_3mins").write.mode("overwrite").parquet(
            os.path.join(changelog_dir, "demand", f"batch_id={batch_id}"))
    state.write(batch_id, new_balance, new_windows, rest, None if final else wm)


def flush_alerts(spark: SparkSession, out_dir: str, state_dir: str, changelog_dir: str | None = None) -> None:
    """At the end of a finite input, apply every pending movement."""
    state = AlertState(spark, state_dir)
    batches = _list_batches(spark, state_dir)
    nxt = (batches[-1] + 1) if batches else 0
    empty = spark.createDataFrame([], AlertState.PENDING)
    apply_movements(empty, nxt, state, out_dir, 0, final=True, changelog_dir=changelog_dir)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts written so far, with the record time of their sale."""
    return spark.read.parquet(out_dir).drop("batch_id")

