"""The dimension store does not depend on when changes arrive."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from stockflow.plans import changes
from stockflow.streaming.dimensions import CHANGE, DimensionStore, captured_changes

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def test_an_insert_after_its_own_delete_stays_closed(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    feed = [("products", 1, 10, "c", at(0), '{"id":1,"name":"tea","price":1.50}'), ("products", 1, 11, "d", at(5), None),
            ("products", 2, 12, "r", at(1), '{"id":2,"name":" Ünder ","price":2.10}'), ("customers", 1, 10, "r", at(3), '{"id":1}')]
    results = []
    for order in ([0, 1, 2, 3], [1, 3, 0, 2], [3, 2, 1, 0]):
        store = DimensionStore(spark, tempfile.mkdtemp(prefix="dims-"), buckets=2)
        for batch_id, i in enumerate(order):
            store.merge(spark.createDataFrame([feed[i], feed[order[0]]], CHANGE), batch_id)  # one row comes again and again
        results.append(spark_rows(store.history()))
        assert [(r["id"], r["name"], str(r["price"])) for r in store.current("products").collect()] == [(2, " Ünder ", "2.10")]
    assert all(a == b for a, b in itertools.pairwise(results)) and len(results[0]) == 4


def test_history_merges_in_any_cut(spark, odd_dir):
    feed = spark.read.parquet(os.path.join(odd_dir, "customer_changes.parquet"))
    folder = tempfile.mkdtemp(prefix="dims-")
    store = DimensionStore(spark, folder)
    for batch_id, part in enumerate((F.col("_seq") % 3 == 1, F.col("_seq") % 3 == 0)):
        store.merge(captured_changes(feed.where(part), "customer_changes"), batch_id)
    con = duck(odd_dir)
    for batch_id in (2, 3):  # the second time, nothing is new
        assert_same(changes.customer_history(spark, odd_dir, folder, batch_id), con, changes.CUSTOMER_HISTORY_SQL)
