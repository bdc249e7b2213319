"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import checkpoint_root


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps read the files instead of recomputing the plan, and a lost
    executor costs no more than rereading them. The folder belongs to the
    cluster, which clears it when the application ends.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored_table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a stored table for broadcast only when it has at most ``max_rows`` rows;
    a larger one is joined by shuffling both sides."""
    if stored_table.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(stored_table)
    return stored_table
