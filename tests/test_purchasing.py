"""Purchase book, file inbox and first-in-first-out costing against step-by-step models."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from stockflow.operators import costing
from stockflow.operators import inventory as inv
from stockflow.plans import replenishment
from stockflow.sources.tables import Tables
from stockflow.streaming.purchasing import PurchaseBook

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def test_a_stop_between_writes_plans_the_same_orders(spark, sf_small, monkeypatch):
    t = Tables(spark, sf_small)
    inbox, versions = t.dc_out_of_stock_events, inv.dimension_versions(t.product_changes, ["cost"])
    first_ids = tuple(df.agg(F.max("id")).first()[0] for df in (t.purchase_orders, t.purchase_order_details))
    cut = inbox.approxQuantile("cycle", [0.4], 0.0)[0]
    book = PurchaseBook(spark, tempfile.mkdtemp(prefix="book-"))
    book.plan(inbox.where(F.col("cycle") <= cut), 0, versions, first_ids)
    entered = book.orders().count()

    def stop(*_):
        raise RuntimeError("stopped before the record was written")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "range", stop)
        with pytest.raises(RuntimeError):
            book.plan(inbox.where(F.col("cycle") > cut), 1, versions, first_ids)
    assert book.orders().count() == entered
    assert book.waiting(inbox).agg(F.min("cycle")).first()[0] > cut
    book.plan(inbox.where(F.col("cycle") > cut), 1, versions, first_ids)
    want = replenishment.replenishment_order_lines(spark, sf_small)
    assert spark_rows(book.lines().select(want.columns)) == spark_rows(want)
    assert spark_rows(book.orders()) == spark_rows(replenishment.replenishment_orders(spark, sf_small).select(book.orders().columns))
    assert book.waiting(inbox).count() == 0


@pytest.mark.parametrize("bucket_units", [7, 5000])
def test_fifo_cost_equals_a_queue_of_units(spark, bucket_units):
    rng = random.Random(6)
    row = lambda i, most: (rng.choice([1, 1, 1, 2]), i, rng.choice([None, 0, -3, *range(1, most)]), T0 + dt.timedelta(seconds=rng.randint(0, 3000)), i)
    sales = [row(i, 9) for i in range(300)]
    purchases = [(*row(i, 60), rng.choice([None, 150, 275])) for i in range(30)]
    queues = collections.defaultdict(collections.deque)
    for product, _, units, _, _, cents in sorted(purchases, key=lambda r: (r[3], r[4])):
        queues[product].extend([cents] * max(0, units or 0))
    want = {}
    for product, line, units, _, _ in sorted(sales, key=lambda r: (r[3], r[4])):
        units = max(0, units or 0)
        used = [queues[product].popleft() for _ in range(min(units, len(queues[product])))]
        want[line] = (product, units, units - len(used), used.count(None), sum(c for c in used if c))
    schema = "product_id long, order_details_id long, product_qty int, _rowtime timestamp, _seq long"
    bought = spark.createDataFrame(purchases, f"{schema}, cents int").withColumn("product_cost", (F.col("cents") / 100).cast("decimal(10,2)"))
    got = costing.fifo_cost(spark.createDataFrame(sales, schema), bought, bucket_units)
    assert {r["order_details_id"]: (r["product_id"], r["units"], r["unfilled_units"], r["uncosted_units"], int(r["fifo_cost"] * 100))
            for r in got.collect()} == want
