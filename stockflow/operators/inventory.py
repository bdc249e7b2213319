"""The inventory pipeline: enrich orders, build the supply-and-demand ledger,
keep stock and windowed demand, and detect out-of-stock events.

Every function takes and returns DataFrames, so each stage can run as a batch
job over stored tables or be composed into a streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.scalar import CLOCK_FORMAT, reorder_quantity
from stockflow.operators import cdc
from stockflow.operators.temporal import (
    BUCKET_SECONDS,
    explode_window_totals,
    join_as_of,
    join_within,
    running_total,
    running_window_totals,
    hopping_sum,
)

PRODUCT_FIELDS = ["name", "description", "price", "cost"]
CUSTOMER_FIELDS = ["first_name", "last_name", "email", "city", "country"]
SUPPLIER_FIELDS = ["name", "email", "city", "country"]

#: Ledger order within a product: record time, then purchases (0) before sales (1), then delivery.
LEDGER_ORDER = ["_rowtime", "_kind", "_seq"]
SALE = 1
PURCHASE = 0


def once_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Order streams deliver at least once; copies share the id and all values."""
    return df.dropDuplicates([key])


def dimension_versions(changes: DataFrame, fields, database: str = "inventory") -> DataFrame:
    """Version rows of one dimension from its change feed (system of record only).

    Re-delivered copies are harmless for version lookups (they carry equal
    values), so no deduplication shuffle is spent on them here.
    """
    return cdc.versions(changes.where(F.col("source.db") == database), fields)


def pair_lines_with_headers(lines: DataFrame, headers: DataFrame, order_key: str,
                            within_seconds: float = 1.0) -> DataFrame:
    """Interval join of lines to their order headers (times within ``within``).

    Both inputs may hold re-delivered copies. Headers are made unique by id,
    which also partitions them by the join key; line copies are removed after
    the join, where rows are already partitioned by the order key, so the
    line stream is shuffled once instead of twice.
    """
    h = once_per_id(headers).select(*[F.col(c).alias(f"h_{c}") for c in headers.columns])
    pairs = join_within(lines, h, order_key, "h_id", within_seconds, "_rowtime", "h__rowtime")
    pairs = pairs.dropDuplicates([order_key, "id"])
    return pairs.withColumn("_t", F.greatest(F.col("_rowtime"), F.col("h__rowtime")))


def enrich_sales(orders: DataFrame, details: DataFrame, customer_changes: DataFrame,
                 product_changes: DataFrame, within_seconds: float = 1.0,
                 bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sale lines joined to their header within one second, then to the customer
    and the product current at the later of the two record times.

    Returns the enriched columns plus ``_seq`` (the line's delivery offset) and
    ``_product_cost`` (catalog cost of the product version used).
    """
    headers = orders.select("id", "order_date", "customer_id", "_rowtime")
    lines = details.select("id", "sales_order_id", "product_id", "quantity", "price", "_rowtime", "_seq")
    pairs = pair_lines_with_headers(lines, headers, "sales_order_id", within_seconds)
    pairs = pairs.select(
        F.col("product_id"), F.col("h_id").alias("order_id"), F.col("id").alias("order_details_id"),
        F.col("h_order_date").alias("order_date"), F.col("price").alias("product_price"),
        F.col("quantity").alias("product_qty"), F.col("h_customer_id").alias("customer_id"),
        F.col("_t").alias("_rowtime"), F.col("_seq"),
    )
    with_customer = join_as_of(pairs, dimension_versions(customer_changes, CUSTOMER_FIELDS),
                               fact_key="customer_id", fields=CUSTOMER_FIELDS, out="c",
                               bucket_seconds=bucket_seconds)
    with_product = join_as_of(with_customer, dimension_versions(product_changes, PRODUCT_FIELDS),
                              fact_key="product_id", fields=PRODUCT_FIELDS, out="p",
                              bucket_seconds=bucket_seconds)
    return with_product.select(
        "product_id", "order_id", "order_details_id", "order_date",
        F.col("p.name").alias("product_name"), F.col("p.description").alias("product_desc"),
        "product_price", "product_qty", "customer_id",
        F.col("c.first_name").alias("customer_fname"), F.col("c.last_name").alias("customer_lname"),
        F.col("c.email").alias("customer_email"), F.col("c.city").alias("customer_city"),
        F.col("c.country").alias("customer_country"),
        "_rowtime", "_seq", F.col("p.cost").alias("_product_cost"),
    )


SALES_ENRICHED_COLUMNS = [
    "product_id", "order_id", "order_details_id", "order_date", "product_name", "product_desc",
    "product_price", "product_qty", "customer_id", "customer_fname", "customer_lname",
    "customer_email", "customer_city", "customer_country", "_rowtime",
]


def enrich_purchases(orders: DataFrame, details: DataFrame, supplier_changes: DataFrame,
                     product_changes: DataFrame, within_seconds: float = 1.0,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Purchase lines joined to their header within one second, then to the
    supplier and product current at that time. The cost is the line's own.

    Returns the enriched columns plus ``_seq`` (the line's delivery offset).
    """
    headers = orders.select("id", "order_date", "supplier_id", "_rowtime")
    lines = details.select("id", "purchase_order_id", "product_id", "quantity", "cost", "_rowtime", "_seq")
    pairs = pair_lines_with_headers(lines, headers, "purchase_order_id", within_seconds)
    pairs = pairs.select(
        F.col("product_id"), F.col("h_id").alias("order_id"), F.col("id").alias("order_details_id"),
        F.col("h_order_date").alias("order_date"), F.col("cost").alias("product_cost"),
        F.col("quantity").alias("product_qty"), F.col("h_supplier_id").alias("supplier_id"),
        F.col("_t").alias("_rowtime"), F.col("_seq"),
    )
    with_supplier = join_as_of(pairs, dimension_versions(supplier_changes, SUPPLIER_FIELDS),
                               fact_key="supplier_id", fields=SUPPLIER_FIELDS, out="s",
                               bucket_seconds=bucket_seconds)
    with_product = join_as_of(with_supplier, dimension_versions(product_changes, ["name", "description"]),
                              fact_key="product_id", fields=["name", "description"], out="p",
                              bucket_seconds=bucket_seconds)
    return with_product.select(
        "product_id", "order_id", "order_details_id", "order_date",
        F.col("p.name").alias("product_name"), F.col("p.description").alias("product_desc"),
        "product_cost", "product_qty", "supplier_id",
        F.col("s.name").alias("supplier_name"), F.col("s.email").alias("supplier_email"),
        F.col("s.city").alias("supplier_city"), F.col("s.country").alias("supplier_country"),
        "_rowtime", "_seq",
    )


PURCHASES_ENRICHED_COLUMNS = [
    "product_id", "order_id", "order_details_id", "order_date", "product_name", "product_desc",
    "product_cost", "product_qty", "supplier_id", "supplier_name", "supplier_email",
    "supplier_city", "supplier_country", "_rowtime",
]


def as_movements(enriched: DataFrame, sign: int, kind: int, keep=()) -> DataFrame:
    """Turn enriched lines into signed stock movements (64-bit quantities)."""
    return enriched.select(
        "product_id",
        (F.col("product_qty").cast("long") * F.lit(sign)).alias("quantity"),
        F.lit(kind).cast("int").alias("_kind"),
        "order_details_id", "_rowtime", "_seq", *keep,
    )


def supply_and_demand(sales_enriched: DataFrame, purchases_enriched: DataFrame) -> DataFrame:
    """The ledger: negated sales and positive purchases in one movement stream."""
    return as_movements(sales_enriched, -1, SALE).unionByName(as_movements(purchases_enriched, 1, PURCHASE))


def current_stock(ledger: DataFrame) -> DataFrame:
    """All-time sum of movements per product (may be negative)."""
    return ledger.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("stock_level"))


def stock_changelog(ledger: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The stock of a product after every single movement."""
    return running_total(ledger, "product_id", "quantity", LEDGER_ORDER, "stock_level",
                         bucket_seconds=bucket_seconds)


def with_window_labels(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start_time", F.date_format("window_start", CLOCK_FORMAT))
            .withColumn("window_end_time", F.date_format("window_end", CLOCK_FORMAT)))


def hopping_demand(sales_enriched: DataFrame, size_seconds: int = 180, advance_seconds: int = 60) -> DataFrame:
    """Units sold per product per hopping window, labelled by UTC clock time."""
    agg = hopping_sum(sales_enriched, "product_id", "product_qty", "demand_last_3mins",
                      size_seconds=size_seconds, advance_seconds=advance_seconds)
    return with_window_labels(agg).select(
        F.col("product_id").alias("rowkey"), "product_id", "window_start", "window_end",
        "window_start_time", "window_end_time", "demand_last_3mins")


def demand_by_sale(sales_enriched: DataFrame, size_seconds: int = 180, advance_seconds: int = 60, keep=()) -> DataFrame:
    """For each sale, the new totals of all windows holding it, in one array (plus any ``keep`` columns)."""
    return running_window_totals(
        sales_enriched.select("product_id", "order_details_id", "product_qty", "_rowtime", "_seq", *keep),
        "product_id", "product_qty", ["_rowtime", "_seq"], "demand_last_3mins",
        size_seconds=size_seconds, advance_seconds=advance_seconds).drop("product_qty")


def demand_by_window(demand: DataFrame, size_seconds: int = 180, advance_seconds: int = 60) -> DataFrame:
    """The rows of ``demand_by_sale`` with one row per window, labelled by UTC clock time."""
    return with_window_labels(explode_window_totals(demand, "demand_last_3mins", size_seconds=size_seconds,
                                                    advance_seconds=advance_seconds))


def demand_changelog(sales_enriched: DataFrame, size_seconds: int = 180, advance_seconds: int = 60) -> DataFrame:
    """For each sale and each window holding it, the window's new total."""
    rows = demand_by_window(demand_by_sale(sales_enriched, size_seconds, advance_seconds), size_seconds, advance_seconds)
    return rows.select(
        "product_id", "order_details_id", "window_start", "window_start_time", "window_end_time",
        "demand_last_3mins", "_rowtime", "_seq")


def out_of_stock_events(demand_updates: DataFrame, stock_updates: DataFrame | None = None, size_seconds: int = 180,
                        advance_seconds: int = 60) -> DataFrame:
    """Pair each demand update with the stock after the same sale; alert when
    stock is zero or below. The stock filter runs before the join, after the
    running totals, so only the sales that alert are shuffled.

    ``demand_updates`` come from ``demand_changelog``, or from ``demand_by_sale``
    with the given windows: then a sale is joined once and only those that
    alert are repeated for their windows. Without ``stock_updates``, the demand
    updates hold the ``stock_level`` after their sale themselves, and nothing is joined."""
    if stock_updates is None:
        joined = demand_updates.where(F.col("stock_level") <= 0)
    else:
        low = (stock_updates.where((F.col("_kind") == SALE) & (F.col("stock_level") <= 0))
               .select("product_id", "order_details_id", "stock_level"))
        joined = demand_updates.join(low, ["product_id", "order_details_id"], "inner")
    if joined.schema["demand_last_3mins"].dataType.typeName() == "array":
        joined = demand_by_window(joined, size_seconds, advance_seconds)
    return joined.select(
        F.col("product_id").alias("rowkey"), "product_id", "order_details_id", "window_start",
        "window_start_time", "window_end_time", "stock_level", "demand_last_3mins",
        reorder_quantity("stock_level", "demand_last_3mins").alias("quantity_to_purchase"),
        "_rowtime", "_seq",
    )


OUT_OF_STOCK_COLUMNS = [
    "rowkey", "product_id", "order_details_id", "window_start", "window_start_time",
    "window_end_time", "stock_level", "demand_last_3mins", "quantity_to_purchase",
]


def stock_as_of(ledger: DataFrame, as_of) -> DataFrame:
    """Each product's stock counting only movements recorded at or before ``as_of``."""
    return (ledger.where(F.col("_rowtime") <= F.lit(as_of).cast("timestamp"))
            .groupBy("product_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("stock_level"),
                 F.count(F.lit(1)).alias("movements")))


def movements(ledger: DataFrame, product_id: int, side: str = "supply") -> DataFrame:
    """One product's supply (quantity > 0) or demand (quantity < 0) movements."""
    if side not in ("supply", "demand"):
        raise ValueError("side must be 'supply' or 'demand'")
    cond = F.col("quantity") > 0 if side == "supply" else F.col("quantity") < 0
    return ledger.where((F.col("product_id") == product_id) & cond)


def stockout_intervals(changelog: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Periods during which a product's stock stayed at or below zero.

    ``changelog`` is the ledger with ``stock_level`` after each movement (as
    from ``stock_changelog``). A period starts at a row at or below zero whose
    previous row (in ledger order) was above zero, or that is the product's
    first row; it ends at the first later row above zero. The previous row's
    stock is this row's stock minus its own quantity, so no look-back pass is
    needed. Between two ends lies one period, so the bucketed running count of
    ends before a row numbers its period.
    """
    previous = F.col("stock_level") - F.coalesce(F.col("quantity"), F.lit(0))
    out = F.col("stock_level") <= 0
    flagged = changelog.withColumn("_end", ((~out) & (previous <= 0)).cast("long"))
    numbered = running_total(flagged, "product_id", "_end", LEDGER_ORDER, "_ends", bucket_seconds=bucket_seconds)
    periods = numbered.where(out | (F.col("_end") == 1)).groupBy(
        "product_id", (F.col("_ends") - F.col("_end")).alias("_period")).agg(
        F.min(F.when(out, F.col("_rowtime"))).alias("start_time"),
        F.min(F.when(F.col("_end") == 1, F.col("_rowtime"))).alias("end_time"),
        F.min(F.when(out, F.col("stock_level"))).alias("min_stock"),
        F.count(F.when(out & (F.col("_kind") == SALE), 1)).alias("sales_during"),
    )
    # A product whose first movement is a purchase begins with an end and no period.
    return periods.where(F.col("min_stock").isNotNull()).select(
        "product_id", "start_time", "end_time", "min_stock", "sales_during")


def days_of_cover(stock: DataFrame, sales_enriched: DataFrame, days: int = 7) -> DataFrame:
    """Days the current stock lasts at the average daily demand of the last
    ``days`` days before the latest sale. The latest sale time is a scalar
    subquery, evaluated once and broadcast as a literal."""
    t_end = sales_enriched.select(F.max("_rowtime")).scalar()
    recent = (sales_enriched
              .where((F.col("_rowtime") > t_end - F.make_dt_interval(days=F.lit(days)))
                     & (F.col("_rowtime") <= t_end))
              .groupBy("product_id").agg(F.coalesce(F.sum("product_qty"), F.lit(0)).alias("recent_units")))
    in_stock = stock.where(F.col("stock_level") > 0)
    joined = in_stock.join(recent, "product_id", "left")
    units = F.coalesce(F.col("recent_units"), F.lit(0)).cast("double")
    daily = units / F.lit(float(days))
    return joined.select(
        "product_id", "stock_level", daily.alias("daily_demand"),
        F.when(units > 0, F.col("stock_level") / daily).alias("days_of_cover"))


def ranked(df: DataFrame, partition: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows per partition; ``row_number() <= n`` plans as a partial
    per-task limit before the shuffle (WindowGroupLimit)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
