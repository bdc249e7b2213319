"""First-in-first-out matching of sold to purchased units.

Units of a product queue in the order they were purchased, and sales take them
in the order they were sold. Running totals turn every row into a range of unit
numbers; a sale uses the purchases whose ranges overlap its own. Ranges are cut
into buckets of units, so a hot product's overlaps are found in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.temporal import running_total

#: Units in one bucket of the overlap join.
BUCKET_UNITS = 2000


def with_units(rows: DataFrame) -> DataFrame:
    """Add the ``units`` a row holds: none if its quantity is null or negative."""
    return rows.withColumn("units", F.greatest(F.coalesce("product_qty", F.lit(0)), F.lit(0)).cast("long"))


def _numbered(rows: DataFrame, bucket_units: int, **columns: str) -> DataFrame:
    """Ranges ``[since, until)`` of unit numbers, once for each bucket that they touch."""
    ranges = running_total(with_units(rows), "product_id", "units", ["_rowtime", "_seq"], "until").where("units > 0")
    ranges = ranges.withColumn("since", F.col("until") - F.col("units"))
    buckets = F.sequence(F.floor(F.col("since") / bucket_units), F.floor((F.col("until") - 1) / bucket_units))
    return ranges.select("product_id", F.explode(buckets).alias("bucket"), "since", "until",
                         *[F.col(c).alias(name) for name, c in columns.items()])


def match_units(sales: DataFrame, purchases: DataFrame, bucket_units: int = BUCKET_UNITS) -> DataFrame:
    """Which purchased units each sale uses: ``product_id``, ``order_details_id`` of the sale, ``used``
    units, their ``unit_cost`` and ``purchased_at``.

    Both inputs have ``product_id``, ``product_qty``, ``_rowtime`` and ``_seq``;
    a sale may use units purchased after it. Units without a purchase are absent.
    """
    sold = _numbered(sales, bucket_units, order_details_id="order_details_id")
    bought = _numbered(purchases, bucket_units, unit_cost="product_cost", purchased_at="_rowtime").withColumnsRenamed(
        {"since": "from", "until": "to"})
    start, end = F.col("bucket") * bucket_units, (F.col("bucket") + 1) * bucket_units
    used = F.least("until", "to", end) - F.greatest("since", "from", start)
    return (sold.join(bought, ["product_id", "bucket"]).withColumn("used", used.cast("long")).where("used > 0")
            .select("product_id", "order_details_id", "used", "unit_cost", "purchased_at"))


def fifo_cost(sales: DataFrame, purchases: DataFrame, bucket_units: int = BUCKET_UNITS) -> DataFrame:
    """Per sale its ``units``, those never purchased, those of unknown cost, and the cost of the others."""
    own = with_units(sales).select("product_id", "order_details_id", "units", F.lit(0).cast("long").alias("used"),
                                   F.lit(None).cast("decimal(10,2)").alias("unit_cost"))
    matched = match_units(sales, purchases, bucket_units).select(
        "product_id", "order_details_id", F.lit(0).cast("long").alias("units"), "used", "unit_cost")
    cost = F.coalesce(F.sum(F.col("used") * F.col("unit_cost")), F.lit(0)).cast("decimal(38,2)")
    return own.unionByName(matched).groupBy("product_id", "order_details_id").agg(
        F.sum("units").alias("units"), (F.sum("units") - F.sum("used")).alias("unfilled_units"),
        F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("used"))), F.lit(0)).alias("uncosted_units"),
        cost.alias("fifo_cost"))


def served_lines(sales: DataFrame, purchases: DataFrame, bucket_units: int = BUCKET_UNITS) -> DataFrame:
    """Add ``served_at`` to each sale: when enough units had been purchased for it and all sales
    before it, at the earliest its own time; null while units are missing."""
    last = match_units(sales, purchases, bucket_units).groupBy("order_details_id").agg(
        F.sum("used").alias("_used"), F.max("purchased_at").alias("_purchased_at"))
    rows = with_units(sales).join(last, "order_details_id", "left")
    served = F.when(F.col("units") == 0, F.col("_rowtime")).when(
        F.col("_used") == F.col("units"), F.greatest("_rowtime", "_purchased_at"))
    return rows.withColumn("served_at", served).drop("units", "_used", "_purchased_at")
