"""The closed replenishment loop: without feedback it plans exactly the
open-loop purchase lines; with feedback each shortage is bought once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import spark_rows
from stockflow.operators import inventory as inv
from stockflow.plans import closed_loop
from stockflow.plans.replenishment import replenish_from_stock_alerts
from stockflow.session import new_work_dir


def test_without_feedback_the_loop_plans_the_open_loop_lines(spark, sf_small):
    work = new_work_dir(spark, "loop-test")
    out = closed_loop.run_closed_loop(spark, sf_small, work, feedback=False)
    lines = spark.read.schema(closed_loop.LINES_SCHEMA).parquet(out["lines"])
    got = spark_rows(lines.select(*[f.name for f in lines.schema.fields if f.name != "step"]))
    assert got == spark_rows(replenish_from_stock_alerts(spark, sf_small))


def test_feedback_buys_each_shortage_once(spark, sf_small, monkeypatch):
    work = new_work_dir(spark, "loop-test")
    monkeypatch.setattr(closed_loop, "new_work_dir", lambda *_: work)
    rows = {r["product_id"]: r for r in closed_loop.closed_loop_replenishment(spark, sf_small).collect()}

    # Stock at the end holds every captured movement and every planned line.
    moves = spark.read.parquet(os.path.join(work, "ledger")).select("product_id", "quantity")
    lines = spark.read.parquet(os.path.join(work, "lines"))
    stock = inv.current_stock(moves.unionByName(lines.select("product_id", "quantity"))).collect()
    assert {r["product_id"]: r["stock_level"] for r in stock} == {
        p: r["stock_with_replenishment"] for p, r in rows.items()}

    # The orders of one step add up to the largest quantity that one of them had to cover.
    bought = lines.groupBy("step", "product_id").agg(F.sum("quantity").alias("units"))
    asked = (spark.read.parquet(os.path.join(work, "candidates")).where("ordered and quantity > 0")
             .groupBy("step", "product_id").agg(F.max("quantity").alias("units")))
    assert spark_rows(bought) == spark_rows(asked)
    assert sum(r["alerts_with_replenishment"] for r in rows.values()) < sum(
        r["alerts_without_replenishment"] for r in rows.values())
