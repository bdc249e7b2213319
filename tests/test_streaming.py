"""Streaming jobs equal their batch counterparts, including across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from stockflow.operators import inventory as inv
from stockflow.plans import stock, streams
from stockflow.streaming import alerts as alert_job
from stockflow.streaming import push

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 9, 1, tzinfo=UTC)
MOVES = "product_id long, quantity long, _kind int, order_details_id long, _rowtime timestamp, _seq long"


def test_push_queries_equal_sql(spark, sf_small):
    con = duck(sf_small)
    assert_same(streams.first_n_sale_lines(spark, sf_small), con, streams.FIRST_N_SALE_LINES_SQL)
    assert_same(streams.watch_customer_orders(spark, sf_small), con, streams.WATCH_CUSTOMER_ORDERS_SQL)
    assert_same(streams.demand_changelog_events(spark, sf_small), con, streams.DEMAND_CHANGELOG_EVENTS_SQL)


def test_first_records_are_found_without_reading_the_whole_stream(spark, tmp_path):
    schema = "_seq long, note string"
    source = str(tmp_path / "stream")
    # 7 distinct records come first, then a file that repeats two of them, then the rest.
    for part in ([5, 900, 901, 902, 903, 904, 905], [901, 905, 906, 907], [907, 908, 909, 910, 10**9, 10**12]):
        spark.createDataFrame([(s, f"r{s}") for s in part + part[:1]], schema).coalesce(1).write.mode("append").parquet(source)
    stored = spark.read.parquet(source).schema
    assert push.offset_of_nth(spark, source, stored, 3, "_seq") < 10**5
    assert push.offset_of_nth(spark, source, stored, 99, "_seq") is None
    for files in (None, 1):
        got = push.first_n(spark, source, stored, 9, str(tmp_path / f"out{files}"), str(tmp_path / f"ckpt{files}"),
                           max_files_per_trigger=files)
        assert sorted(r["_seq"] for r in got.collect()) == [5, 900, 901, 902, 903, 904, 905, 906, 907]


def _random_ledger(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        kind = 0 if rng.random() < 0.2 else 1
        qty = rng.randint(1, 40) if kind == 0 else -rng.randint(1, 10)
        rows.append((rng.choice([1, 2, 3]), qty if rng.random() > 0.02 else None, kind, 1000 + seq,
                     T0 + dt.timedelta(seconds=rng.randint(0, 6 * 3600)), seq))
    return rows


def test_alert_state_machine_equals_batch_across_batches_and_restart(spark):
    rows = _random_ledger(1)
    ledger = spark.createDataFrame(rows, MOVES)
    sales = ledger.where(F.col("_kind") == 1).select(
        "product_id", "order_details_id", (-F.col("quantity")).cast("int").alias("product_qty"), "_rowtime", "_seq")
    want = spark_rows(inv.out_of_stock_events(inv.demand_changelog(sales), inv.stock_changelog(ledger))
                      .select(inv.OUT_OF_STOCK_COLUMNS))
    # Deliver in record-time order with a little disorder, in four micro-batches.
    arrival = sorted(rows, key=lambda r: r[4] + dt.timedelta(seconds=random.Random(r[5]).randint(0, 600)))
    work = tempfile.mkdtemp(prefix="alerts-")
    state = alert_job.AlertState(spark, os.path.join(work, "state"))
    out = os.path.join(work, "alerts")
    chunks = [arrival[k * 100:(k + 1) * 100] for k in range(4)]
    for batch_id, chunk in enumerate(chunks):
        alert_job.apply_movements(spark.createDataFrame(chunk, MOVES), batch_id, state, out, 3600)
    # A retried batch recomputes from the state before it and replaces its own output.
    alert_job.apply_movements(spark.createDataFrame(chunks[3], MOVES), 3, state, out, 3600)
    alert_job.flush_alerts(spark, out, os.path.join(work, "state"))
    got = spark_rows(alert_job.read_alerts(spark, out).select(inv.OUT_OF_STOCK_COLUMNS))
    assert got == want


def test_window_state_is_bounded_by_the_watermark(spark):
    rows = _random_ledger(2)
    work = tempfile.mkdtemp(prefix="alerts-")
    state = alert_job.AlertState(spark, os.path.join(work, "state"))
    ordered = sorted(rows, key=lambda r: r[4])
    alert_job.apply_movements(spark.createDataFrame(ordered, MOVES), 0, state, os.path.join(work, "a"), 3600)
    windows = state.read(0, "windows", alert_job.AlertState.WINDOWS)
    wm = state.watermark(0)
    assert windows.where(F.unix_micros("window_end") <= F.lit(wm)).count() == 0
    pending = state.read(0, "pending", alert_job.AlertState.PENDING)
    assert pending.where(F.unix_micros("_rowtime") <= F.lit(wm)).count() == 0


DAY = 86400
ORDERS = ("sales_orders", "sales_order_details", "purchase_orders", "purchase_order_details")
FEEDS = ("customer_changes", "supplier_changes", "product_changes")


def test_only_sales_in_open_windows_are_repeated_for_the_state(spark, monkeypatch):
    work, repeated, explode = tempfile.mkdtemp(prefix="alerts-"), [], alert_job.explode_windows
    monkeypatch.setattr(alert_job, "explode_windows", lambda rows, *args: repeated.append(rows.count()) or explode(rows, *args))
    rows = [(1, -1, 1, i, T0 + dt.timedelta(minutes=i), i) for i in range(10)]
    until = int((T0 + dt.timedelta(minutes=9, seconds=30)).timestamp() * 1_000_000)
    state = alert_job.AlertState(spark, os.path.join(work, "state"))
    alert_job.apply_movements(spark.createDataFrame(rows, MOVES), 0, state, os.path.join(work, "out"), 0, watermark_us=until)
    assert repeated == [3] and alert_job.read_alerts(spark, os.path.join(work, "out")).count() == 30


def test_late_movements_change_the_balance_of_the_alert_job(spark):
    work = tempfile.mkdtemp(prefix="alerts-")
    state, out = alert_job.AlertState(spark, os.path.join(work, "state")), os.path.join(work, "alerts")
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    batches = [[(1, -6, 1, 1, at(0), 1), (1, 0, 1, 2, at(8), 2)],
               [(1, 100, 0, 3, at(1), 3)],  # hours behind the watermark
               [(1, -5, 1, 4, at(9), 4)]]
    for batch_id, rows in enumerate(batches):
        alert_job.apply_movements(spark.createDataFrame(rows, MOVES), batch_id, state, out, 3600)
    alert_job.flush_alerts(spark, out, os.path.join(work, "state"))
    last = state.previous(1000)
    assert spark_rows(state.read(last, "balance", state.BALANCE).select("product_id", "balance")) == [(1, 89)]
    assert state.read(1, "late", state.PENDING).count() == 1
    # The sale after the late purchase finds enough stock.
    assert 4 not in {r["order_details_id"] for r in alert_job.read_alerts(spark, out).collect()}


def test_streamed_changelogs_equal_batch_changelogs(spark):
    rows = _random_ledger(3)
    ledger = spark.createDataFrame(rows, MOVES)
    sales = ledger.where(F.col("_kind") == 1).select(
        "product_id", "order_details_id", (-F.col("quantity")).cast("int").alias("product_qty"), "_rowtime", "_seq")
    work = tempfile.mkdtemp(prefix="changelogs-")
    state_dir, out, logs = (os.path.join(work, n) for n in ("state", "alerts", "logs"))
    state = alert_job.AlertState(spark, state_dir)
    arrival = sorted(rows, key=lambda r: r[4])
    for batch_id in range(4):
        chunk = spark.createDataFrame(arrival[batch_id * 100:(batch_id + 1) * 100], MOVES)
        alert_job.apply_movements(chunk, batch_id, state, out, 3600, changelog_dir=logs)
    alert_job.flush_alerts(spark, out, state_dir, changelog_dir=logs)
    stock_log = spark.read.parquet(os.path.join(logs, "stock")).drop("batch_id")
    want_stock = inv.stock_changelog(ledger).select(stock_log.columns)
    assert spark_rows(stock_log) == spark_rows(want_stock)
    demand_log = spark.read.parquet(os.path.join(logs, "demand")).drop("batch_id")
    want_demand = inv.demand_changelog(sales).select(demand_log.columns)
    assert spark_rows(demand_log) == spark_rows(want_demand)
