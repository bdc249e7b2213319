"""Customers, suppliers and products kept current from their change feeds, with full history.

Every change is stored once, deletes included, in a bucket of its key. A
micro-batch works out anew only the buckets that its changes fall into. The
order in which changes arrive therefore never matters: an insert that comes
after its own delete finds the delete in its place, and stays closed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow import schemas
from stockflow.sources.streams import read_stream
from stockflow.streaming.stages import _start
from stockflow.streaming.store import EventStore, key_part, read_parts, replace_parts, values_of

CHANGE = "table_name string, id long, version_seq long, op string, valid_from timestamp, content string"
HISTORY = f"{CHANGE}, valid_to timestamp, is_current boolean, part long"
#: Table names by change feed, and the fields of their rows.
FEEDS = {"customer_changes": "customers", "supplier_changes": "suppliers", "product_changes": "products"}
ROWS = {table: schemas.TABLES[feed]["after"].dataType for feed, table in FEEDS.items()}


def captured_changes(changes: DataFrame, feed: str, database: str = "inventory") -> DataFrame:
    """A feed's changes of the system of record in one common form, the row as JSON."""
    return changes.where((F.col("source.db") == database) & F.col("key.id").isNotNull()).select(
        F.lit(FEEDS[feed]).alias("table_name"), F.col("key.id").alias("id"), F.col("_seq").alias("version_seq"), "op",
        F.col("_rowtime").alias("valid_from"), F.to_json("after").alias("content"))


class DimensionStore:
    """Stored changes, versions and current rows of all dimensions, under one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.changes = EventStore(spark, f"{self.folder}/changes", CHANGE, ["table_name", "version_seq"], key_part("id", buckets))

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Take in changes (as from ``captured_changes``); those already known alter nothing."""
        parts = values_of(self.changes.add(changes, batch_id), F.col("part"))
        if not parts:
            return
        of_key = Window.partitionBy("table_name", "id").orderBy("valid_from", "version_seq")
        versions = self.changes.read(parts).drop("batch").withColumn("valid_to", F.lead("valid_from").over(of_key))
        versions = versions.withColumn("is_current", F.col("valid_to").isNull() & (F.col("op") != "d"))
        replace_parts(versions, f"{self.folder}/history")
        # Deleted keys keep a row that says so.
        replace_parts(self._read("history", parts).where("valid_to is null"), f"{self.folder}/current", ["table_name", "part"])

    def _read(self, name: str, parts: list[int] | None = None) -> DataFrame:
        return read_parts(self.spark, f"{self.folder}/{name}", self.spark.createDataFrame([], HISTORY).schema, parts)

    def history(self) -> DataFrame:
        """All changes of all tables with the time until which they held."""
        return self._read("history").drop("part")

    def versions(self, table: str) -> DataFrame:
        """The versions of one table's rows as columns, without deletes."""
        rows = self.history().where((F.col("table_name") == table) & (F.col("op") != "d"))
        fields = F.from_json("content", ROWS[table]).alias("row")
        fields = rows.select("id", "version_seq", "valid_from", "valid_to", fields)
        return fields.select("id", "version_seq", "valid_from", "valid_to", *[f"row.{f}" for f in ROWS[table].names if f != "id"])

    def current(self, table: str) -> DataFrame:
        """The current rows of one table; its other tables are not read."""
        rows = self._read("current").where((F.col("table_name") == table) & F.col("is_current"))
        return rows.select("id", F.from_json("content", ROWS[table]).alias("row")).select(
            "id", *[f"row.{f}" for f in ROWS[table].names if f != "id"])


def dimension_stream(spark: SparkSession, sources: Mapping[str, str], out_dir: str, checkpoint: str, *,
                     buckets: int = 16, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the dimension store under ``out_dir`` up to date from the three change feeds."""
    store = DimensionStore(spark, out_dir, buckets)
    feeds = [captured_changes(read_stream(spark, sources[feed], feed, max_files_per_trigger), feed) for feed in FEEDS]
    return _start(feeds[0].unionByName(feeds[1]).unionByName(feeds[2]), checkpoint, handler=store.merge, name="dimensions")
