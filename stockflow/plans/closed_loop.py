"""Closed-loop replenishment: planned purchase orders re-enter the ledger,
raise stock and change the alerts that come after them.

The captured ledger is replayed in time steps, the way a streaming job with a
trigger of that length would see it. Each step applies its movements (the
captured ones and the purchases planned in earlier steps) to the alert state
of ``stockflow.streaming.alerts``, turns the step's alerts into inbox polls,
plans purchase orders from them (continuing ids and the repeat rule across
steps), and hands the planned lines to the next step as purchases recorded at
its start, which is when the next trigger would capture them. The loop runs
until the input is consumed. Every step is a set of distributed Spark jobs
over one step of data plus small state tables read back from storage, so
lineage never grows across steps.

Within a step, stock does not show the step's own orders yet. Each order
therefore asks only for the units that earlier orders of the step lack, so one
shortage is bought once, however many alerts report it.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import inventory as inv
from stockflow.operators import replenish as rp
from stockflow.operators.temporal import broadcast_fits
from stockflow.plans.enrichment import purchases_enriched_full, sales_enriched_full
from stockflow.session import new_work_dir, path_exists
from stockflow.sources.sinks import write_table
from stockflow.sources.tables import Tables
from stockflow.streaming import alerts as alert_job

STEP_SECONDS = 86400
MOVES = alert_job.MOVE_COLUMNS
LINES_SCHEMA = "purchase_order_id long, id long, product_id long, quantity long, cost decimal(10,2), cycle long"
CANDIDATES_SCHEMA = ("cycle long, product_id long, quantity long, cost decimal(10,2), purchase_order_id long, "
                     "line_id long, ordered boolean, units long")


def _micros(t: _dt.datetime) -> int:
    return int(t.timestamp() * 1_000_000)


def run_closed_loop(spark: SparkSession, data_dir: str, work: str, step_seconds: int = STEP_SECONDS,
                    supplier_id: int = 1, feedback: bool = True) -> dict[str, str]:
    """Run the loop; returns the folders of the planned lines and of the alerts.

    With ``feedback=False`` planned orders are not fed back, which gives the
    open-loop plan of the same steps.
    """
    t = Tables(spark, data_dir)
    ledger_path = os.path.join(work, "ledger")
    write_table(inv.supply_and_demand(sales_enriched_full(spark, data_dir), purchases_enriched_full(spark, data_dir))
                .select(MOVES), ledger_path)
    ledger = spark.read.parquet(ledger_path)
    span = ledger.agg(F.min("_rowtime").alias("lo"), F.max("_rowtime").alias("hi")).first()
    versions_path = os.path.join(work, "cost_versions")
    write_table(inv.dimension_versions(t.product_changes, ["cost"]), versions_path)
    versions = spark.read.parquet(versions_path)
    cost_strategy = "broadcast" if broadcast_fits(versions, "id", ["cost"]) else "bucketed"
    next_order = int(t.purchase_orders.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    next_line = int(t.purchase_order_details.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    state = alert_job.AlertState(spark, os.path.join(work, "state"))
    alerts_dir, lines_dir = os.path.join(work, "alerts"), os.path.join(work, "lines")
    if span["lo"] is None:
        return {"lines": lines_dir, "alerts": alerts_dir}
    step_us = step_seconds * 1_000_000
    start = _micros(span["lo"]) // step_us * step_us
    end = _micros(span["hi"])
    previous_lines = None
    carried = spark.createDataFrame([], alert_job.AlertState.PENDING)
    step = 0
    while start + step * step_us <= end:
        lo, hi = start + step * step_us, start + (step + 1) * step_us
        captured = ledger.where((F.unix_micros("_rowtime") >= lo) & (F.unix_micros("_rowtime") < hi))
        alert_job.apply_movements(captured.unionByName(carried), step, state, alerts_dir, 0,
                                  watermark_us=hi - 1)
        step_alerts = spark.read.parquet(os.path.join(alerts_dir, f"batch_id={step}"))
        inbox = step_alerts.select(*rp.INBOX_COLUMNS, rp.poll_cycle("_rowtime").alias("cycle"))
        candidates, _, _ = rp.plan_purchases(inbox, versions, F.lit(next_order).cast("long"),
                                             F.lit(next_line).cast("long"), supplier_id=supplier_id,
                                             previous_lines=previous_lines, cost_strategy=cost_strategy)
        # Candidates are planned once and stored; lines and the next ids are read from them.
        step_candidates = os.path.join(work, "candidates", f"step={step}")
        units = rp.units_beyond_orders() if feedback else F.col("quantity").cast("long")
        candidates.select("cycle", "product_id", "quantity", "cost", "purchase_order_id", "line_id",
                          "ordered", units.alias("units")).write.mode("overwrite").parquet(step_candidates)
        planned_all = spark.read.schema(CANDIDATES_SCHEMA).parquet(step_candidates)
        step_lines = os.path.join(lines_dir, f"step={step}")
        lines = planned_all.where("ordered and units > 0" if feedback else "ordered")
        lines.select("purchase_order_id", F.col("line_id").alias("id"), "product_id",
                     F.col("units").alias("quantity"), "cost", "cycle").write.mode(
            "overwrite").parquet(step_lines)
        planned = spark.read.schema(LINES_SCHEMA).parquet(step_lines)
        # Line ids are taken by every candidate, skipped ones included; order ids
        # follow poll cycles with alerts, so they advance even for orders without lines.
        ids = planned_all.agg(F.max("line_id").alias("l")).first()
        polls = inbox.agg(F.countDistinct("cycle").alias("n"), F.max("cycle").alias("last")).first()
        next_order += int(polls["n"] or 0)
        if ids["l"] is not None:
            next_line = max(next_line, int(ids["l"]))
        last_cycle = polls["last"]
        if last_cycle is not None:
            # The step's last order is the previous order of the next step (it may have no lines).
            # The repeat rule compares the quantities asked for.
            last_order = os.path.join(work, "last_order", f"step={step}")
            planned_all.where(F.col("ordered") & (F.col("cycle") == last_cycle)).select("product_id", "quantity").write.mode(
                "overwrite").parquet(last_order)
            previous_lines = spark.read.schema("product_id long, quantity long").parquet(last_order)
        if not feedback:
            step += 1
            continue
        # Planned lines are captured by the next trigger: purchases recorded at the next step's start.
        carried = planned.select(
            "product_id", F.col("quantity").cast("long").alias("quantity"), F.lit(inv.PURCHASE).alias("_kind"),
            F.col("id").alias("order_details_id"), F.timestamp_micros(F.lit(hi)).alias("_rowtime"),
            (F.col("id") + F.lit(1 << 40)).alias("_seq"))
        step += 1
    alert_job.apply_movements(carried, step, state, alerts_dir, 0, final=True)
    return {"lines": lines_dir, "alerts": alerts_dir}


def closed_loop_replenishment(spark: SparkSession, data_dir: str, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Per product: stock and alerts without and with the planned orders fed back,
    and the planned lines and units."""
    work = new_work_dir(spark, "closed-loop")
    out = run_closed_loop(spark, data_dir, work, step_seconds)
    ledger = spark.read.parquet(os.path.join(work, "ledger"))
    open_stock = inv.current_stock(ledger).withColumnRenamed("stock_level", "stock_without_replenishment")
    lines = (spark.read.schema(LINES_SCHEMA).parquet(out["lines"]) if path_exists(spark, out["lines"])
             else spark.createDataFrame([], LINES_SCHEMA))
    planned = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("planned_lines"),
                                              F.sum("quantity").cast("long").alias("planned_units"))
    closed_alerts = alert_job.read_alerts(spark, out["alerts"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("alerts_with_replenishment"))
    sales = ledger.where(F.col("_kind") == inv.SALE).select(
        "product_id", "order_details_id", (-F.col("quantity")).cast("int").alias("product_qty"), "_rowtime", "_seq")
    open_alerts = inv.out_of_stock_events(inv.demand_by_sale(sales), inv.stock_changelog(ledger)).groupBy(
        "product_id").agg(F.count(F.lit(1)).alias("alerts_without_replenishment"))
    result = (open_stock.join(planned, "product_id", "left").join(open_alerts, "product_id", "left")
              .join(closed_alerts, "product_id", "left"))
    zero = F.lit(0).cast("long")
    return result.select(
        "product_id", "stock_without_replenishment",
        (F.col("stock_without_replenishment") + F.coalesce("planned_units", zero)).alias("stock_with_replenishment"),
        F.coalesce("planned_lines", zero).alias("planned_lines"),
        F.coalesce("planned_units", zero).alias("planned_units"),
        F.coalesce("alerts_without_replenishment", zero).alias("alerts_without_replenishment"),
        F.coalesce("alerts_with_replenishment", zero).alias("alerts_with_replenishment"))
