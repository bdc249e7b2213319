"""Approximate reports stay within their stated error bounds (checked
against exact counts computed here by brute force)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stockflow.plans import changes, reports
from stockflow.plans.enrichment import sales_enriched_full


def _rank_ok(values: list, q: float, got) -> bool:
    """``got`` is a value whose rank lies within 1% of n (at least one rank) of q x n."""
    values = sorted(values)
    n = len(values)
    tol = max(1, int(0.01 * n))
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol + 1 for r in ranks)


def test_quantiles_within_rank_error(spark, sf_medium):
    est = {r.product_id: r for r in reports.approx_line_quantity_quantiles(spark, sf_medium).collect()}
    exact = (sales_enriched_full(spark, sf_medium).where(F.col("product_qty").isNotNull())
             .groupBy("product_id").agg(F.collect_list("product_qty").alias("v")).collect())
    assert len(exact) == len(est)
    for row in exact:
        e = est[row.product_id]
        assert e.lines == len(row.v)
        for q, got in ((0.5, e.p50), (0.9, e.p90), (0.99, e.p99)):
            assert _rank_ok(row.v, q, got), (row.product_id, q, got)


def test_distinct_customers_within_relative_error(spark, sf_medium):
    est = {r.product_id: r for r in reports.approx_distinct_customers_per_product(spark, sf_medium).collect()}
    exact = sales_enriched_full(spark, sf_medium).groupBy("product_id").agg(
        F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("lines")).collect()
    for row in exact:
        e = est[row.product_id]
        assert e.lines == row.lines
        if row.n < 100:
            assert abs(e.approx_customers - row.n) <= 1
        else:
            assert abs(e.approx_customers - row.n) <= 0.05 * row.n


def test_heavy_hitters_cover_every_frequent_product(spark, odd_dir):
    got = {r.product_id: r.est_share for r in reports.heavy_hitter_products(spark, odd_dir).collect()}
    lines = spark.read.parquet(os.path.join(odd_dir, "sales_order_details.parquet")).dropDuplicates(["id"])
    total = lines.count()
    counts = {r.product_id: r["count"] for r in lines.where("product_id is not null").groupBy("product_id")
              .count().collect()}
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert pid in got and abs(got[pid] - c / total) <= 0.001
        if c < 0.009 * total:
            assert pid not in got


def test_capture_lag_percentiles_within_rank_error(spark, sf_small):
    est = {(r.table_name, r.day): r for r in changes.capture_lag_percentiles(spark, sf_small).collect()}
    rows = changes._all_changes(spark, sf_small).select(
        "table_name", F.to_date("_rowtime").alias("day"),
        (F.unix_millis("_rowtime") - F.col("ts_ms")).alias("lag")).groupBy("table_name", "day").agg(
        F.collect_list("lag").alias("v")).collect()
    for row in rows:
        e = est[(row.table_name, row.day)]
        assert e.changes == len(row.v) and e.max_ms == max(row.v)
        assert _rank_ok(row.v, 0.5, e.p50_ms) and _rank_ok(row.v, 0.99, e.p99_ms)


def test_demand_forecast_beats_the_naive_forecast_on_held_out_hours(spark, sf_medium):
    from stockflow.operators import forecast as fc
    from stockflow.plans.stock import demand_forecast

    series = fc.hourly_series(sales_enriched_full(spark, sf_medium))
    err = fc.holdout_errors(series, holdout_hours=24).first()
    assert err.hours > 0 and err.model_mae < err.naive_mae
    out = demand_forecast(spark, sf_medium)
    assert out.where("forecast_units < 0").count() == 0
    assert out.count() == out.select("product_id").distinct().count()


def test_forecast_fit_recovers_known_weights(spark):
    # Series built here so that units follow 0.5 x recent + 0.5 x seasonal exactly.
    import datetime as dt
    import random

    from stockflow.operators import forecast as fc

    rng = random.Random(4)
    t0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    units = [float(rng.randint(0, 20)) for _ in range(24 * 8)]
    for i in range(24 * 8, 24 * 20):
        recent = sum(units[i - 3:i]) / 3
        seasonal = sum(units[i - 24 * d] for d in range(1, 8)) / 7
        units.append(0.5 * recent + 0.5 * seasonal)
    rows = [(1, t0 + dt.timedelta(hours=i), u) for i, u in enumerate(units)]
    series = spark.createDataFrame(rows, "product_id long, hour_start timestamp, units double")
    feats = fc.with_features(series).where(F.col("hour_start") >= F.lit(rows[24 * 8][1]))
    model = fc.fit(feats, ridge=0.0).first()
    assert abs(model.weight_recent - 0.5) < 1e-6 and abs(model.weight_seasonal - 0.5) < 1e-6
