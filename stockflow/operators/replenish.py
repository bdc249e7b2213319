"""Replenishment: turn the out-of-stock inbox into purchase orders.

The inbox is polled every few seconds; each poll that finds alerts becomes one
purchase order (a header even if all its lines are then skipped). A product
is skipped when the previous order already carries it, unless that line asked
for exactly the opening-stock quantity. All steps are set-based: candidate
reduction is a grouped aggregate, the catalog cost is an as-of join, ids are
a distributed dense numbering, and the repeat rule is a per-product window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.temporal import join_as_of

#: Poll cycle 0 starts here; cycle c polls at this instant plus c x POLL_SECONDS.
INBOX_EPOCH = _dt.datetime(2025, 9, 1, tzinfo=_dt.timezone.utc)
POLL_SECONDS = 5
#: A previous line of exactly this quantity (the opening stock) never suppresses a repeat.
EXEMPT_QUANTITY = 100
#: Cycles per numbering bucket when ids are assigned.
CYCLES_PER_BUCKET = 1024

INBOX_COLUMNS = ["product_id", "window_start_time", "window_end_time", "stock_level",
                 "demand_last_3mins", "quantity_to_purchase"]


def poll_time(cycle: Column | str, epoch: _dt.datetime = INBOX_EPOCH, poll_seconds: int = POLL_SECONDS) -> Column:
    cycle = F.col(cycle) if isinstance(cycle, str) else cycle
    epoch_us = int(epoch.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(epoch_us) + cycle * F.lit(poll_seconds * 1_000_000))


def poll_cycle(t: Column | str, epoch: _dt.datetime = INBOX_EPOCH, poll_seconds: int = POLL_SECONDS) -> Column:
    """The poll that reads an alert recorded at ``t``: the first poll after it,
    or cycle 0 for anything recorded before the epoch."""
    t = F.col(t) if isinstance(t, str) else t
    epoch_us = int(epoch.timestamp()) * 1_000_000
    delta = F.unix_micros(t) - F.lit(epoch_us)
    return F.when(delta < 0, F.lit(0).cast("long")).otherwise(
        F.floor(delta / F.lit(poll_seconds * 1_000_000)).cast("long") + 1)


def distinct_inbox(inbox: DataFrame) -> DataFrame:
    """Identical inbox rows are one alert (the sink delivers at least once)."""
    return inbox.distinct()


def reorder_candidates(inbox: DataFrame) -> DataFrame:
    """Per poll cycle and product: the largest quantity asked for, and the number of distinct alerts."""
    return distinct_inbox(inbox).groupBy("cycle", "product_id").agg(
        F.max("quantity_to_purchase").alias("quantity"), F.count(F.lit(1)).alias("alerts"))


def pending_products(inbox: DataFrame) -> DataFrame:
    """Per poll cycle: exact number of distinct products, and rows including repeats."""
    return inbox.groupBy("cycle").agg(F.countDistinct("product_id").alias("products"),
                                      F.count(F.lit(1)).alias("rows"))


def with_cost(candidates: DataFrame, product_versions: DataFrame, epoch: _dt.datetime = INBOX_EPOCH,
              poll_seconds: int = POLL_SECONDS, strategy: str = "auto") -> DataFrame:
    """Attach the catalog cost current at each poll; unknown or deleted products drop out."""
    timed = candidates.withColumn("_poll_time", poll_time("cycle", epoch, poll_seconds))
    joined = join_as_of(timed, product_versions, fact_key="product_id", fact_time="_poll_time",
                        fields=["cost"], out="_v", strategy=strategy)
    return joined.withColumn("cost", F.col("_v.cost")).drop("_v", "_poll_time")


def assign_ids(df: DataFrame, order: list, start: Column, out: str, bucket: Column) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, without a global sort in one task.

    ``bucket`` must be a coarse, non-decreasing function of ``order`` (for
    example ``cycle div 1024``). Rows are numbered within their bucket by
    ``row_number``; each bucket's offset is the running count of the buckets
    before it, from a small per-bucket count table.
    """
    rows = df.withColumn("_id_b", bucket)
    counts = rows.groupBy("_id_b").agg(F.count(F.lit(1)).alias("_id_n"))
    offsets = counts.select("_id_b", F.coalesce(F.sum("_id_n").over(
        Window.orderBy("_id_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_id_off"))
    numbered = rows.withColumn("_id_rn", F.row_number().over(Window.partitionBy("_id_b").orderBy(*order)))
    return (numbered.join(offsets, "_id_b", "inner")
            .withColumn(out, (start + F.col("_id_off") + F.col("_id_rn")).cast("long"))
            .drop("_id_b", "_id_n", "_id_off", "_id_rn"))


def max_id(df: DataFrame, column: str = "id") -> Column:
    """The highest id in ``df`` (0 when empty), as a scalar subquery column."""
    return F.coalesce(df.select(F.max(column).cast("long")).scalar(), F.lit(0).cast("long"))


def order_cycles(inbox: DataFrame, start_order_id: Column,
                 cycles_per_bucket: int = CYCLES_PER_BUCKET) -> DataFrame:
    """One purchase order per poll cycle that found alerts: ``cycle, purchase_order_id, order_rank``."""
    cycles = inbox.select("cycle").distinct()
    ids = assign_ids(cycles, ["cycle"], start_order_id, "purchase_order_id",
                     F.floor(F.col("cycle") / cycles_per_bucket))
    return ids.withColumn("order_rank", F.col("purchase_order_id") - start_order_id)


def suppress_repeats(candidates: DataFrame, exempt_quantity: int = EXEMPT_QUANTITY) -> DataFrame:
    """Add ``ordered``: false when the previous order (rank - 1) carried an
    ordered line for the same product whose quantity is not ``exempt_quantity``.

    Applied in order, the rule alternates inside a run of consecutive orders:
    a run starts when the product was not a candidate on the previous order
    or asked there for the exempt quantity, and the 1st, 3rd, 5th... candidates
    of each run are ordered. Needs ``order_rank``, ``product_id``, ``quantity``.
    """
    w = Window.partitionBy("product_id").orderBy("order_rank")
    prev_rank = F.lag("order_rank").over(w)
    prev_qty = F.lag("quantity").over(w)
    new_run = (prev_rank.isNull() | (prev_rank != F.col("order_rank") - 1)
               | prev_qty.eqNullSafe(F.lit(exempt_quantity)))
    flagged = candidates.withColumn("_run_start", F.when(new_run, F.col("order_rank")))
    flagged = flagged.withColumn("_run_start", F.last("_run_start", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return flagged.withColumn("ordered", F.pmod(F.col("order_rank") - F.col("_run_start"), F.lit(2)) == 0
                              ).drop("_run_start")


def units_beyond_orders() -> Column:
    """What a candidate still lacks once the units ordered before it are counted in.

    For candidates whose stock does not hold earlier orders yet: each ordered
    candidate brings the units on order up to its ``quantity``, so a later one
    lacks only what exceeds the largest quantity ordered before it (0 if
    nothing). Needs ``product_id``, ``cycle``, ``quantity``, ``ordered``.
    """
    before = Window.partitionBy("product_id").orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    on_order = F.max(F.when(F.col("ordered"), F.col("quantity"))).over(before)
    return F.greatest(F.col("quantity") - F.greatest(on_order, F.lit(0)), F.lit(0)).cast("long")


def plan_purchases(inbox: DataFrame, product_versions: DataFrame, start_order_id: Column,
                   start_line_id: Column, supplier_id: int = 1, epoch: _dt.datetime = INBOX_EPOCH,
                   poll_seconds: int = POLL_SECONDS, exempt_quantity: int = EXEMPT_QUANTITY,
                   previous_lines: DataFrame | None = None, cost_strategy: str = "auto"):
    """Plan purchase orders from an inbox of alerts (with ``cycle``).

    ``previous_lines`` (``product_id, quantity``) are the lines of the last
    order planned before this inbox, so the repeat rule continues across
    planning runs.

    Returns ``(candidates, headers, lines)``: every costed candidate with its
    order id, line id and ``ordered`` flag; one header per cycle with alerts
    (``id, cycle, order_date, supplier_id, line_count``); and the ordered lines
    (``purchase_order_id, id, product_id, quantity, cost, cycle``).
    """
    orders = order_cycles(inbox, start_order_id)
    candidates = with_cost(reorder_candidates(inbox), product_versions, epoch, poll_seconds, cost_strategy)
    candidates = candidates.join(orders, "cycle", "inner")
    candidates = assign_ids(candidates, ["cycle", "product_id"], start_line_id, "line_id",
                            F.floor(F.col("cycle") / CYCLES_PER_BUCKET))
    if previous_lines is not None:
        # The last order's lines sit just before this run's first order; they
        # start their runs, so the window marks them ordered, as they were.
        prior = previous_lines.select(
            F.lit(None).cast("long").alias("cycle"), "product_id", F.col("quantity").cast("long").alias("quantity"),
            F.lit(0).cast("long").alias("order_rank"))
        candidates = candidates.unionByName(prior, allowMissingColumns=True)
    candidates = suppress_repeats(candidates, exempt_quantity)
    if previous_lines is not None:
        candidates = candidates.where(F.col("order_rank") > 0)
    lines = candidates.where("ordered").select(
        "purchase_order_id", F.col("line_id").alias("id"), "product_id", "quantity", "cost", "cycle")
    per_order = lines.groupBy("purchase_order_id").agg(F.count(F.lit(1)).alias("line_count"))
    epoch_ms = int(epoch.timestamp()) * 1000
    headers = orders.join(per_order, "purchase_order_id", "left").select(
        F.col("purchase_order_id").alias("id"), "cycle",
        (F.lit(epoch_ms) + F.col("cycle") * F.lit(poll_seconds * 1000)).cast("long").alias("order_date"),
        F.lit(supplier_id).cast("long").alias("supplier_id"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))
    return candidates, headers, lines


def unprocessed(inbox: DataFrame, processed_through_cycle: int) -> DataFrame:
    """The inbox after draining: distinct rows of cycles after the processed one."""
    return inbox.where(F.col("cycle") > processed_through_cycle).distinct()
