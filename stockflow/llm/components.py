"""Connected components of a link table, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.scratch import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Per ``id`` that a link (``a``, ``b``) names: ``component``, the smallest id it reaches.

    Every round an id takes the smallest label among itself and its neighbours,
    then the label of that label, so that chains shorten by half. The rounds end
    when no label changes.
    """
    both = stored(spark, links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(spark, both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        nearest = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        further = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        labels = stored(spark, nearest.join(further, "label", "left").select(
            "id", F.least("label", "further").alias("component"), "old"), "labels")
        if labels.where("component <> old").isEmpty():
            return labels.select("id", "component")
