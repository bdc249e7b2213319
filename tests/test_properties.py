"""Properties that tie the jobs together: the last changelog row equals the
table, every sale updates three windows, stock is purchases minus sales."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from stockflow.operators import inventory as inv
from stockflow.plans.enrichment import purchases_enriched_full, sales_enriched_full


def _inputs(spark, data_dir):
    sales = sales_enriched_full(spark, data_dir)
    purchases = purchases_enriched_full(spark, data_dir)
    return sales, purchases, inv.supply_and_demand(sales, purchases)


def test_last_stock_update_equals_current_stock(spark, odd_dir):
    _, _, ledger = _inputs(spark, odd_dir)
    w = Window.partitionBy("product_id").orderBy(*[F.col(c).desc() for c in inv.LEDGER_ORDER])
    last = (inv.stock_changelog(ledger).withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("product_id", "stock_level"))
    assert spark_rows(last) == spark_rows(inv.current_stock(ledger))


def test_stock_is_purchases_minus_sales(spark, sf_small):
    sales, purchases, ledger = _inputs(spark, sf_small)
    bought = purchases.groupBy("product_id").agg(F.sum("product_qty").alias("b"))
    sold = sales.groupBy("product_id").agg(F.sum("product_qty").alias("s"))
    both = bought.join(sold, "product_id", "full").select(
        "product_id", (F.coalesce("b", F.lit(0)) - F.coalesce("s", F.lit(0))).cast("long").alias("stock_level"))
    assert spark_rows(both) == spark_rows(inv.current_stock(ledger))


def test_every_sale_updates_three_windows_and_last_update_equals_window_total(spark, odd_dir):
    sales, _, _ = _inputs(spark, odd_dir)
    changelog = inv.demand_changelog(sales)
    per_sale = changelog.groupBy("order_details_id").count()
    assert per_sale.where("count <> 3").count() == 0
    assert per_sale.count() == sales.count()
    w = Window.partitionBy("product_id", "window_start").orderBy(F.col("_rowtime").desc(), F.col("_seq").desc())
    last = (changelog.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("product_id", "window_start", "demand_last_3mins"))
    totals = inv.hopping_demand(sales).select("product_id", "window_start", "demand_last_3mins")
    assert spark_rows(last) == spark_rows(totals)


def test_alert_quantity_is_demand_minus_stock_and_stock_never_positive(spark, sf_small):
    sales, _, ledger = _inputs(spark, sf_small)
    alerts = inv.out_of_stock_events(inv.demand_changelog(sales), inv.stock_changelog(ledger))
    assert alerts.where("stock_level > 0").count() == 0
    assert alerts.where("quantity_to_purchase <> demand_last_3mins - stock_level").count() == 0
