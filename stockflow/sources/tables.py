"""Batch readers for the captured tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Tables are read with their declared schema, so Parquet column pruning and
filter pushdown apply to every downstream query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow import schemas
from stockflow.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one captured table with its declared schema."""
    ensure_utc(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_snapshot_jdbc(spark: SparkSession, url: str, table: str, *, column: str | None = None,
                       lower_bound: int | None = None, upper_bound: int | None = None,
                       num_partitions: int = 1, properties: dict | None = None) -> DataFrame:
    """Initial load of a relational table over JDBC, split on a numeric key range.

    With ``column`` and bounds, Spark issues ``num_partitions`` range queries in
    parallel instead of one full-table read through a single connection.
    """
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
