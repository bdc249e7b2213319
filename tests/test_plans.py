"""Plan shape: batch jobs stay in the JVM, never pair all rows, never funnel
fact rows through one task, and push filters and column pruning to the scan."""

from __future__ import annotations

import pytest

from stockflow.plans import changes, enrichment, replenishment, reports, stock

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

FACT_JOBS = [
    enrichment.sales_enriched, enrichment.purchases_enriched, enrichment.unjoined_sale_lines,
    stock.current_stock, stock.stock_changelog, stock.hopping_demand, stock.demand_changelog,
    stock.out_of_stock_events, stock.stockout_intervals, reports.late_rows_beyond_watermark,
    reports.revenue_by_country, replenishment.replenishment_order_lines, changes.current_products,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_python_cartesian_or_single_partition_over_facts(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in text, op
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only pre-aggregated rows (one per task) or per-bucket counts may meet in one task.
            below = lines[i + 1]
            assert "partial_" in below or "_id_n" in below or "_id_b" in below, below


def test_key_filter_and_pruning_reach_the_scan(spark, sf_small):
    text = plan_text(changes.price_lookup_many(spark, sf_small))
    assert "PushedFilters: [IsNotNull(source.db), EqualTo(source.db,inventory)" in text or \
        "EqualTo(source.db,inventory)" in text
    assert "key.id" in text and "In(key.id" in text
    text = plan_text(reports.filter_large_sale_lines(spark, sf_small))
    assert "GreaterThan(quantity,3)" in text
    assert "ReadSchema: struct<id:bigint,sales_order_id:bigint,product_id:bigint,quantity:int,_rowtime:timestamp>" \
        in text


@pytest.mark.parametrize("job", [stock.product_stock_lookup, stock.product_movements])
def test_single_product_jobs_read_only_its_lines(spark, sf_small, job):
    scans = [line for line in plan_text(job(spark, sf_small)).splitlines()
             if "FileScan" in line and "_order_details" in line]
    assert len(scans) == 2
    assert all("EqualTo(product_id,17)" in line for line in scans)


def test_hot_key_work_is_split_by_time_bucket(spark, sf_small):
    # Running totals partition by (product, time bucket), never by product alone over fact rows.
    text = plan_text(stock.stock_changelog(spark, sf_small))
    assert "hashpartitioning(product_id" in text and "_rt_b" in text
