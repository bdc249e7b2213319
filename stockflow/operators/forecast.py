"""Short-term demand forecasting per product, learned with grouped aggregates.

Each product's hourly sales form a dense series (hours without sales are 0).
Two features describe the hour about to come: the mean of the last
``recent_hours`` hours, and the mean of the same UTC hour of day over the last
``seasonal_days`` days. A per-product linear model ``y = a * recent + b *
seasonal`` is fitted by ridge-regularised least squares. The fit needs only
five sums per product, so it is one grouped aggregation; the features are
window functions over one product's series, which spans the fixed time range
of the data (hours), not its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_HOURS = 3
SEASONAL_DAYS = 7
RIDGE = 1.0


def hourly_series(sales: DataFrame, end_hour=None) -> DataFrame:
    """Dense hourly units per product from its first sale hour to ``end_hour``
    (default: the hour of the latest sale). Output: product_id, hour_start, units."""
    hourly = sales.groupBy("product_id", F.date_trunc("hour", "_rowtime").alias("hour_start")).agg(
        F.coalesce(F.sum("product_qty"), F.lit(0)).cast("double").alias("units"))
    last = F.lit(end_hour).cast("timestamp") if end_hour is not None else \
        hourly.select(F.max("hour_start")).scalar()
    spans = hourly.groupBy("product_id").agg(F.min("hour_start").alias("first_hour"))
    grid = spans.select("product_id", F.explode(F.sequence(
        "first_hour", last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(hourly, ["product_id", "hour_start"], "left").select(
        "product_id", "hour_start", F.coalesce("units", F.lit(0.0)).alias("units"))


def with_features(series: DataFrame, recent_hours: int = RECENT_HOURS,
                  seasonal_days: int = SEASONAL_DAYS) -> DataFrame:
    """Add the features known before each hour: ``recent`` and ``seasonal``."""
    by_time = Window.partitionBy("product_id").orderBy("hour_start")
    same_hour = Window.partitionBy("product_id", F.hour("hour_start")).orderBy("hour_start")
    return (series
            .withColumn("recent", F.avg("units").over(by_time.rowsBetween(-recent_hours, -1)))
            .withColumn("seasonal", F.avg("units").over(same_hour.rowsBetween(-seasonal_days, -1))))


def fit(features: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """Per-product weights ``a`` (recent) and ``b`` (seasonal) from ridge least squares."""
    rows = features.where(F.col("recent").isNotNull() & F.col("seasonal").isNotNull())
    sums = rows.groupBy("product_id").agg(
        F.sum(F.col("recent") * F.col("recent")).alias("s11"),
        F.sum(F.col("recent") * F.col("seasonal")).alias("s12"),
        F.sum(F.col("seasonal") * F.col("seasonal")).alias("s22"),
        F.sum(F.col("recent") * F.col("units")).alias("s1y"),
        F.sum(F.col("seasonal") * F.col("units")).alias("s2y"),
        F.count(F.lit(1)).alias("training_hours"))
    s11, s22 = F.col("s11") + ridge, F.col("s22") + ridge
    det = s11 * s22 - F.col("s12") * F.col("s12")
    return sums.select(
        "product_id", "training_hours",
        ((s22 * F.col("s1y") - F.col("s12") * F.col("s2y")) / det).alias("weight_recent"),
        ((s11 * F.col("s2y") - F.col("s12") * F.col("s1y")) / det).alias("weight_seasonal"))


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Forecast units for the rows of ``features`` (never negative). Products
    without a fitted model fall back to the recent mean."""
    joined = features.join(model, "product_id", "left")
    raw = F.col("weight_recent") * F.coalesce("recent", F.lit(0.0)) + \
        F.col("weight_seasonal") * F.coalesce("seasonal", F.lit(0.0))
    return joined.withColumn(
        "forecast_units", F.greatest(F.lit(0.0), F.coalesce(raw, F.col("recent"), F.lit(0.0))))


def next_hour(series: DataFrame, model: DataFrame, recent_hours: int = RECENT_HOURS,
              seasonal_days: int = SEASONAL_DAYS) -> DataFrame:
    """Features and forecast for the hour after each product's series ends."""
    nxt = series.groupBy("product_id").agg(F.max("hour_start").alias("last_hour")).select(
        "product_id", (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        F.lit(None).cast("double").alias("units"))
    extended = with_features(series.unionByName(nxt), recent_hours, seasonal_days)
    target = extended.join(nxt.select("product_id", "hour_start"), ["product_id", "hour_start"], "left_semi")
    return predict(target, model)


def holdout_errors(series: DataFrame, holdout_hours: int = 24, ridge: float = RIDGE) -> DataFrame:
    """Mean absolute error over the last ``holdout_hours`` hours (one step ahead),
    for the fitted model and for the naive forecast 'same as the last hour'.
    The model is fitted on the hours before the hold-out only."""
    end = series.select(F.max("hour_start")).scalar()
    cut = end - F.make_dt_interval(hours=F.lit(holdout_hours))
    feats = with_features(series).withColumn(
        "naive", F.lag("units").over(Window.partitionBy("product_id").orderBy("hour_start")))
    model = fit(feats.where(F.col("hour_start") <= cut), ridge)
    test = predict(feats.where(F.col("hour_start") > cut), model)
    return test.agg(F.avg(F.abs(F.col("forecast_units") - F.col("units"))).alias("model_mae"),
                    F.avg(F.abs(F.coalesce("naive", F.lit(0.0)) - F.col("units"))).alias("naive_mae"),
                    F.count(F.lit(1)).alias("hours"))
