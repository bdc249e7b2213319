"""Operator edge cases on small rows built here, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.operators import cdc, replenish, temporal
from stockflow.operators import inventory as inv
from stockflow.operators.temporal import (
    hopping_sum,
    join_as_of,
    join_within,
    previous_max,
    previous_value,
    running_total,
    running_window_total,
)

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 9, 1, tzinfo=UTC)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("strategy", ["broadcast", "bucketed", "auto"])
def test_as_of_picks_version_current_at_event(spark, strategy):
    versions = spark.createDataFrame(
        [(1, ts(10), 1, False, "A"), (1, ts(20), 2, False, "B"), (2, ts(10), 3, False, "X"),
         (2, ts(15), 4, True, None), (3, ts(10), 5, False, "P"), (3, ts(10), 6, False, None)],
        "id long, _rowtime timestamp, _seq long, _deleted boolean, name string")
    facts = spark.createDataFrame(
        [(100, 1, ts(5)), (101, 1, ts(15)), (102, 1, ts(20)), (103, 2, ts(12)), (104, 2, ts(16)),
         (105, 3, ts(11)), (106, None, ts(11)), (107, 9, ts(11))],
        "fid long, key long, _rowtime timestamp")
    inner = join_as_of(facts, versions, fact_key="key", fields=["name"], out="v", strategy=strategy)
    got = {r.fid: r.v.name for r in inner.collect()}
    # Before the first version: dropped; deleted: dropped; later null update stays null.
    assert got == {101: "A", 102: "B", 103: "X", 105: None}
    left = join_as_of(facts, versions, fact_key="key", fields=["name"], out="v", how="left", strategy=strategy)
    rows = {r.fid: r.v for r in left.collect()}
    assert set(rows) == {100, 101, 102, 103, 104, 105, 106, 107}
    assert rows[100] is None and rows[104] is None and rows[106] is None and rows[107] is None
    assert rows[105] is not None and rows[105].name is None


@pytest.mark.parametrize("strategy", ["broadcast", "bucketed"])
def test_as_of_matches_brute_force_across_buckets(spark, strategy):
    rng = random.Random(7)
    vrows, frows = [], []
    for seq in range(300):
        key = rng.choice([1, 1, 1, 2, 3])
        vrows.append((key, ts(rng.randint(0, 20000)), seq, rng.random() < 0.1, f"v{seq}"))
    for fid in range(600):
        frows.append((fid, rng.choice([1, 1, 2, 3, 4]), ts(rng.randint(0, 22000))))
    versions = spark.createDataFrame(vrows, "id long, _rowtime timestamp, _seq long, _deleted boolean, name string")
    facts = spark.createDataFrame(frows, "fid long, key long, _rowtime timestamp")
    got = {r.fid: r.v.name for r in join_as_of(facts, versions, fact_key="key", fields=["name"], out="v",
                                               bucket_seconds=600, strategy=strategy).collect()}
    want = {}
    for fid, key, t in frows:
        cands = [v for v in vrows if v[0] == key and v[1] <= t]
        if cands:
            best = max(cands, key=lambda v: (v[1], v[2]))
            if not best[3]:
                want[fid] = best[4]
    assert got == want


def test_interval_join_bounds_are_inclusive_to_the_microsecond(spark):
    headers = spark.createDataFrame([(1, ts(100))], "h_id long, h_time timestamp")
    offsets = [-1.001, -1.0, 0.0, 1.0, 1.001, -1.000001]
    lines = spark.createDataFrame([(i, 1, ts(100 + o)) for i, o in enumerate(offsets)] + [(9, None, ts(100))],
                                  "id long, order_id long, l_time timestamp")
    got = sorted(r.id for r in join_within(lines, headers, "order_id", "h_id", 1.0, "l_time", "h_time").collect())
    assert got == [1, 2, 3]


def test_running_total_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2]), rng.choice([0, 1]), seq, ts(rng.randint(0, 30000)),
             rng.choice([None, -5, -1, 3, 100])) for seq in range(400)]
    df = spark.createDataFrame(rows, "product_id long, _kind int, _seq long, _rowtime timestamp, quantity long")
    out = running_total(df, "product_id", "quantity", ["_rowtime", "_kind", "_seq"], "stock",
                        bucket_seconds=900).collect()
    got = {(r.product_id, r._seq): r.stock for r in out}
    want = {}
    for p in (1, 2):
        total = 0
        for r in sorted([r for r in rows if r[0] == p], key=lambda r: (r[3], r[1], r[2])):
            total += r[4] or 0
            want[(p, r[2])] = total
    assert got == want


def test_previous_value_and_max_cross_buckets(spark):
    rng = random.Random(5)
    rows = [(1, seq, ts(rng.randint(0, 40000)), rng.randint(-50, 50)) for seq in range(200)]
    df = spark.createDataFrame(rows, "k long, _seq long, _rowtime timestamp, v long")
    prev = {r._seq: r.p for r in previous_value(df, "k", "v", ["_rowtime", "_seq"], "p",
                                                bucket_seconds=600).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[1]))
    want = {r[1]: (ordered[i - 1][3] if i else None) for i, r in enumerate(ordered)}
    assert prev == want
    pm = {r._seq: r.m for r in previous_max(df, ["k"], "_seq", "_rowtime", "m", order_bucket_width=16).collect()}
    by_seq = sorted(rows, key=lambda r: r[1])
    want_max = {r[1]: (max(x[2] for x in by_seq[:i]) if i else None) for i, r in enumerate(by_seq)}
    assert {k: v.astimezone(UTC) if v else None for k, v in pm.items()} == \
        {k: v.astimezone(UTC) if v else None for k, v in want_max.items()}


def test_demand_window_updates_follow_each_sale(spark):
    # Sales of one product, made up so every window update can be checked by hand; seq 0 stands for earlier sales.
    base = dt.datetime(2025, 9, 1, 13, 34, tzinfo=UTC)
    sales = [(0, 0, 9), (1, 61, 1), (2, 62, 1), (3, 123, 10), (4, 124, 5), (5, 185, 5), (6, 246, 8)]
    df = spark.createDataFrame([(15, s, base + dt.timedelta(seconds=o), q) for s, o, q in sales],
                               "product_id long, _seq long, _rowtime timestamp, product_qty int")
    out = running_window_total(df, "product_id", "product_qty", ["_rowtime", "_seq"], "total")
    got = sorted((r._seq, r.window_start.astimezone(UTC).strftime("%H:%M"), r.total) for r in out.collect()
                 if r._seq > 0)
    want = sorted([
        (1, "13:33", 10), (1, "13:34", 10), (1, "13:35", 1),
        (2, "13:33", 11), (2, "13:34", 11), (2, "13:35", 2),
        (3, "13:34", 21), (3, "13:35", 12), (3, "13:36", 10),
        (4, "13:34", 26), (4, "13:35", 17), (4, "13:36", 15),
        (5, "13:35", 22), (5, "13:36", 20), (5, "13:37", 5),
        (6, "13:36", 28), (6, "13:37", 13), (6, "13:38", 8)])
    assert got == want


def test_window_starts_at_midnight_and_labels(spark):
    midnight = dt.datetime(2025, 9, 2, tzinfo=UTC)
    df = spark.createDataFrame([(1, 1, midnight, 5)], "product_id long, _seq long, _rowtime timestamp, product_qty int")
    labelled = inv.with_window_labels(
        running_window_total(df, "product_id", "product_qty", ["_rowtime", "_seq"], "d"))
    got = sorted((r.window_start_time, r.window_end_time) for r in labelled.collect())
    assert got == [("00:00:00", "00:03:00"), ("23:58:00", "00:01:00"), ("23:59:00", "00:02:00")]


def test_out_of_stock_events_use_stock_after_the_sale(spark):
    # Stock 5, then a first sale of 5: three alerts at stock 0; a later purchase raises no alert.
    ledger = spark.createDataFrame(
        [(1, 5, 0, 10, ts(0), 1), (1, -5, 1, 20, ts(60), 2), (1, 3, 0, 11, ts(120), 3)],
        "product_id long, quantity long, _kind int, order_details_id long, _rowtime timestamp, _seq long")
    sales = spark.createDataFrame([(1, 20, 5, ts(60), 2)],
                                  "product_id long, order_details_id long, product_qty int, _rowtime timestamp, _seq long")
    alerts = inv.out_of_stock_events(inv.demand_changelog(sales), inv.stock_changelog(ledger)).collect()
    assert len(alerts) == 3
    assert {(a.stock_level, a.demand_last_3mins, a.quantity_to_purchase) for a in alerts} == {(0, 5, 5)}


def test_alerts_shuffle_a_sale_once_for_all_its_windows(spark):
    sales = spark.createDataFrame([(p, 10 * p + i, i, ts(50 * i), i) for p in (1, 2) for i in range(9)],
                                  "product_id long, order_details_id long, product_qty int, _rowtime timestamp, _seq long")
    stock = inv.stock_changelog(inv.as_movements(sales, -1, inv.SALE)).where("product_id = 1 or stock_level < -9")
    alerts = inv.out_of_stock_events(inv.demand_by_sale(sales), stock)
    want = inv.out_of_stock_events(inv.demand_changelog(sales), stock)
    assert sorted(alerts.collect()) == sorted(want.collect())
    assert alerts.count() == 3 * (9 + 5)
    plan = alerts._jdf.queryExecution().executedPlan().toString().splitlines()
    repeated = next(i for i, line in enumerate(plan) if "Generate posexplode" in line)
    joined = next(i for i, line in enumerate(plan) if "Join" in line)
    assert repeated < joined


def test_sales_that_hold_their_stock_alert_without_a_join(spark):
    sales = spark.createDataFrame([(p, 10 * p + i, i, ts(50 * i), i) for p in (1, 2) for i in range(9)],
                                  "product_id long, order_details_id long, product_qty int, _rowtime timestamp, _seq long")
    stock = inv.stock_changelog(inv.as_movements(sales, -1, inv.SALE)).withColumn("stock_level", F.col("stock_level") + 9)
    sold = stock.withColumn("product_qty", -F.col("quantity"))
    alerts = inv.out_of_stock_events(inv.demand_by_sale(sold.localCheckpoint(), keep=["stock_level"]))
    assert sorted(alerts.collect()) == sorted(inv.out_of_stock_events(inv.demand_changelog(sales), stock).collect())
    assert "Join" not in alerts._jdf.queryExecution().executedPlan().toString()


def test_hopping_sums_cross_buckets_and_shuffle_each_row_once(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, None]), ts(rng.randint(3300, 3900)), rng.choice([None, 1, 4])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k long, _rowtime timestamp, units int")
    for size, advance in ((180, 60), (150, 60)):
        out = hopping_sum(df, "k", "units", "total", size_seconds=size, advance_seconds=advance)
        want = {}
        for k, t, units in rows:
            now = int(t.timestamp())
            for start in range(now // advance * advance, now - size, -advance):
                want[k, start, start + size] = want.get((k, start, start + size), 0) + (units or 0)
        got = [(r.k, int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.total) for r in out.collect()]
        assert len(got) == len(want) and {g[:3]: g[3] for g in got} == want
        plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not [line for line in plan if "Exchange" in line and "window_start" in line]


def test_bucket_totals_are_fewer_than_rows(spark):
    # A slow seller: one movement an hour for two days.
    moves = spark.createDataFrame([(1, 1, ts(3600 * i), i) for i in range(48)],
                                  "product_id long, quantity long, _rowtime timestamp, _seq long")
    assert moves.groupBy("product_id", temporal._bucket(F.col("_rowtime"), temporal.BUCKET_SECONDS)).count().count() <= 10
    out = running_total(moves, "product_id", "quantity", ["_rowtime", "_seq"], "stock")
    assert {r._seq: r.stock for r in out.collect()} == {i: i + 1 for i in range(48)}


def test_repeat_suppression_alternates_within_runs(spark):
    rows = [(1, 1, 7), (2, 1, 7), (3, 1, 7), (1, 2, 100), (2, 2, 7), (3, 2, 7), (1, 3, 7), (3, 3, 7)]
    df = spark.createDataFrame(rows, "order_rank long, product_id long, quantity long")
    got = {(r.product_id, r.order_rank): r.ordered for r in replenish.suppress_repeats(df).collect()}
    assert [got[(1, k)] for k in (1, 2, 3)] == [True, False, True]
    assert [got[(2, k)] for k in (1, 2, 3)] == [True, True, False]
    assert [got[(3, k)] for k in (1, 3)] == [True, True]


def test_repeat_suppression_matches_sequential_rule(spark):
    rng = random.Random(11)
    rows = []
    for rank in range(1, 120):
        for p in range(1, 6):
            if rng.random() < 0.6:
                rows.append((rank, p, rng.choice([7, 7, 12, 100])))
    df = spark.createDataFrame(rows, "order_rank long, product_id long, quantity long")
    got = {(r.order_rank, r.product_id): r.ordered for r in replenish.suppress_repeats(df).collect()}
    ordered, prev = {}, {}
    for rank in range(1, 120):
        for r in [x for x in rows if x[0] == rank]:
            p = prev.get((rank - 1, r[1]))
            ordered[(rank, r[1])] = not (p is not None and p[0] and p[1] != 100)
            prev[(rank, r[1])] = (ordered[(rank, r[1])], r[2])
    assert got == ordered


def test_assign_ids_is_dense_and_ordered(spark):
    rng = random.Random(2)
    cycles = sorted(set(rng.randint(0, 100000) for _ in range(500)))
    df = spark.createDataFrame([(c,) for c in cycles], "cycle long")
    out = replenish.assign_ids(df, ["cycle"], F.lit(41).cast("long"), "id", F.floor(F.col("cycle") / 1000))
    got = sorted((r.cycle, r.id) for r in out.collect())
    assert got == [(c, 42 + i) for i, c in enumerate(cycles)]


def test_latest_by_key_and_history(spark):
    row = "struct<id:bigint,name:string,description:string,price:decimal(10,2),cost:decimal(10,2)>"
    schema = (f"key struct<id:bigint>, op string, before {row}, after {row}, _rowtime timestamp, _seq long")
    a = (1, "A", "d", Decimal("1.00"), Decimal("0.50"))
    b = (1, "B", None, Decimal("2.00"), None)
    changes = spark.createDataFrame([
        ((1,), "r", None, a, ts(0), 1), ((1,), "u", a, b, ts(10), 2), ((1,), "u", a, b, ts(10), 2),
        ((2,), "r", None, (2, "X", None, None, None), ts(0), 3), ((2,), "d", (2, "X", None, None, None), None, ts(5), 4),
        ((3,), "c", None, (3, "Y", None, None, None), ts(7), 6), ((3,), "u", None, (3, "Z", None, None, None), ts(6), 5),
    ], schema)
    cur = {r.rowkey: (r.name, r.description, r.cost) for r in cdc.latest_by_key(changes, inv.PRODUCT_FIELDS).collect()}
    # A field updated to null stays null; a deleted key has no row; order is by record time, not delivery.
    assert cur == {1: ("B", None, None), 3: ("Y", None, None)}
    hist = cdc.version_history(changes.dropDuplicates(["_seq"]), inv.PRODUCT_FIELDS).collect()
    got = sorted((r.id, r.version_seq, r.valid_to is None) for r in hist)
    assert got == [(1, 1, False), (1, 2, True), (2, 3, False), (3, 5, False), (3, 6, True)]
    marked = cdc.unwrap(changes, ["id", "name"], deletes="mark").where("_deleted").collect()
    assert [(r.id, r.name) for r in marked] == [(2, "X")]


def test_broadcast_check_counts_text_bytes(spark, monkeypatch):
    from stockflow.operators import temporal

    versions = spark.createDataFrame(
        [(1, ts(0), 1, False, "x" * 1000), (1, ts(5), 2, False, "y"), (2, ts(0), 3, False, None)],
        "id long, _rowtime timestamp, _seq long, _deleted boolean, name string")
    rows, widest, size = temporal.version_stats(versions, "id", ["name"])
    assert (rows, widest) == (3, 2) and size >= 1001
    assert temporal.broadcast_fits(versions, "id", ["name"])
    monkeypatch.setattr(temporal, "BROADCAST_MAX_BYTES", 500)
    assert not temporal.broadcast_fits(versions, "id", ["name"])
    facts = spark.createDataFrame([(10, 1, ts(3)), (11, 1, ts(6)), (12, 2, ts(1))],
                                  "fid long, key long, _rowtime timestamp")
    got = {r.fid: r.v.name for r in join_as_of(facts, versions, fact_key="key", fields=["name"], out="v").collect()}
    assert got == {10: "x" * 1000, 11: "y", 12: None}


def test_later_orders_ask_only_for_what_earlier_ones_lack(spark):
    rng = random.Random(5)
    rows = [(p, c, rng.randint(-2, 30), rng.random() < 0.6) for p in (1, 2, 3) for c in range(40)]
    df = spark.createDataFrame(rows, "product_id long, cycle long, quantity long, ordered boolean")
    got = {(r.product_id, r.cycle): r.units
           for r in df.withColumn("units", replenish.units_beyond_orders()).collect()}
    for p in (1, 2, 3):
        on_order = 0
        for _, cycle, quantity, ordered in (r for r in rows if r[0] == p):
            lacking = max(0, quantity - on_order)
            assert got[p, cycle] == lacking
            on_order += lacking if ordered else 0


def test_shuffled_as_of_join_reads_facts_once_and_searches_one_chunk(spark, monkeypatch, tmp_path):
    from stockflow.operators import temporal

    rng = random.Random(8)
    versions = spark.createDataFrame(
        [(rng.choice([1, 1, 1, 2]), ts(rng.randint(0, 5000)), seq, rng.random() < 0.2, f"n{seq}") for seq in range(200)],
        "id long, _rowtime timestamp, _seq long, _deleted boolean, name string")
    spark.createDataFrame([(i, rng.choice([1, 2, 3, None]), ts(rng.randint(0, 6000))) for i in range(500)],
                          "fid long, key long, _rowtime timestamp").write.parquet(str(tmp_path / "facts"))
    facts = spark.read.parquet(str(tmp_path / "facts"))
    monkeypatch.setattr(temporal, "VERSIONS_PER_CHUNK", 7, raising=False)
    join = lambda strategy: join_as_of(facts, versions, fact_key="key", fields=["name"], out="v", how="left", strategy=strategy)
    rows = lambda df: sorted((r.fid, r.v and r.v.name) for r in df.collect())
    shuffled = join("bucketed")
    assert rows(shuffled) == rows(join("broadcast"))
    assert shuffled._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_window_totals_cross_buckets_and_shuffle_each_sale_once(spark):
    rng = random.Random(9)
    rows = [(rng.choice([1, 2]), seq, ts(rng.randint(3400, 4000)), rng.choice([None, 1, 4])) for seq in range(200)]
    df = spark.createDataFrame(rows, "k long, _seq long, _rowtime timestamp, units int")
    for size, advance in ((180, 60), (150, 60)):
        out = running_window_total(df, "k", "units", ["_rowtime", "_seq"], "total", size_seconds=size, advance_seconds=advance)
        got = {(r._seq, int(r.window_start.timestamp())): r.total for r in out.collect()}
        want = {}
        for k, seq, t, _ in rows:
            now = t.timestamp()
            for start in range(int(now) // advance * advance, int(now) - size, -advance):
                want[seq, start] = sum(u or 0 for k2, s2, t2, u in rows
                                       if k2 == k and t2.timestamp() >= start and (t2, s2) <= (t, seq))
        assert got == want
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "window_start" in line]


def test_stockout_periods_need_two_passes_over_the_changelog(spark, tmp_path):
    # Product 1 begins out of stock, product 2 with a purchase, product 3 with an unknown quantity.
    moves = [(1, -2, 1), (1, 2, 0), (1, 1, 0), (1, -3, 1), (2, 5, 0), (2, -5, 1), (2, 9, 0), (3, None, 1), (3, 1, 0)]
    spark.createDataFrame([(p, q, kind, i, ts(700 * i), i) for i, (p, q, kind) in enumerate(moves)],
                          "product_id long, quantity long, _kind int, order_details_id long, _rowtime timestamp, _seq long"
                          ).write.parquet(str(tmp_path / "ledger"))
    inv.stock_changelog(spark.read.parquet(str(tmp_path / "ledger"))).write.parquet(str(tmp_path / "stock"))
    periods = inv.stockout_intervals(spark.read.parquet(str(tmp_path / "stock")))
    at = lambda t: t and round((t.astimezone(UTC) - ts(0)).total_seconds() / 700)
    got = sorted((r.product_id, at(r.start_time), at(r.end_time), r.min_stock, r.sales_during) for r in periods.collect())
    assert got == [(1, 0, 2, -2, 1), (1, 3, None, -2, 1), (2, 5, 6, 0, 1), (3, 7, 8, 0, 1)]
    assert periods._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2
