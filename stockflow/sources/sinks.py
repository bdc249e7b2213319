"""Writers: tables, message-log records and topics, search-index documents, and
the inbox as a database table or as files.

Table writes replace their target, so a rerun leaves one copy. The inbox only
ever grows: a repeated delivery adds copies but loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.scalar import epoch_millis
from stockflow.session import new_work_dir

#: Insert batch size of the inbox sink.
JDBC_BATCH_SIZE = 3000


def write_table(df: DataFrame, target: str, *, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write a batch result as a Parquet table; ``sort_by`` clusters rows so
    that min/max statistics let point lookups skip files."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several steps read to a new folder under the checkpoint
    root, and read them back, so that the steps before them run once."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_records(df: DataFrame, key: str, value_columns: Sequence[str], *, key_type: str = "bigint",
               time_col: str = "_rowtime") -> DataFrame:
    """Shape rows into message-log records: typed ``key``, JSON ``value`` and ``timestamp``.

    The value keeps null fields as JSON nulls so that decoding it with the
    row schema gives back every value exactly.
    """
    return df.select(
        F.col(key).cast(key_type).alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in value_columns]), {"ignoreNullFields": "false"}).alias("value"),
        F.col(time_col).alias("timestamp"))


def topic_records(df: DataFrame, key: str, value_columns: Sequence[str], time_col: str = "_rowtime",
                  keep: Sequence[str] = ()) -> DataFrame:
    """A stream's records as printed when a topic is inspected: record time,
    JSON key and JSON value (plus any ``keep`` columns)."""
    return df.select(
        F.concat(F.date_format(F.col(time_col), "yyyy/MM/dd HH:mm:ss.SSS"), F.lit(" Z")).alias("rowtime"),
        F.to_json(F.struct(F.col(key).alias(key))).alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in value_columns]), {"ignoreNullFields": "false"}).alias("value"),
        *keep,
    )


def search_documents(df: DataFrame, fields: Sequence[str], time_col: str = "_rowtime",
                     field: str = "timestamp") -> DataFrame:
    """Stamp each event with its record time (Unix milliseconds) and render it
    as a JSON document for bulk loading into a search index."""
    stamped = df.withColumn(field, epoch_millis(time_col))
    return stamped.withColumn("document", F.to_json(F.struct(*[F.col(c) for c in [*fields, field]])))


def write_search_documents(docs: DataFrame, path: str) -> None:
    """Write documents as JSON-lines text files, one document per line."""
    docs.select("document").write.mode("overwrite").text(path)


def write_jdbc(df: DataFrame, url: str, table: str, *, batch_size: int = JDBC_BATCH_SIZE,
               properties: dict | None = None, create_column_types: str | None = None) -> None:
    """Plain inserts into a database table, creating it if absent (no upsert).

    Each task opens its own connection and inserts in batches of
    ``batch_size`` rows; delivery is at least once if a task is retried.
    """
    writer = df.write.mode("append").option("batchsize", batch_size)
    if create_column_types:
        writer = writer.option("createTableColumnTypes", create_column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


def jdbc_batch_writer(url: str, table: str, columns: Sequence[str], *,
                      batch_size: int = JDBC_BATCH_SIZE, properties: dict | None = None
                      ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that delivers each micro-batch to a database table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch.select(*columns), url, table, batch_size=batch_size, properties=properties)
    return handle


def write_inbox_files(df: DataFrame, path: str, columns: Sequence[str], *, batch_size: int = JDBC_BATCH_SIZE) -> None:
    """The database sink's rules for a table kept as files: create it if absent, then plain inserts.

    Each file is one insert of at most ``batch_size`` rows. Rows already there
    are never touched; a retried delivery adds copies but loses nothing.
    """
    df.select(*columns).write.mode("append").option("maxRecordsPerFile", batch_size).parquet(path)


#: Partitions of a topic; records of one key always share one.
TOPIC_PARTITIONS = 8


def by_topic_partition(df: DataFrame, key: str = "product_id", partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Rows dealt out by their partition of a topic, so that few tasks write to each; large partitions are split."""
    return df.withColumn("partition", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")).hint("rebalance", "partition")


def topic_batch(df: DataFrame, topic: str, columns: Sequence[str], key: str = "product_id", time_col: str = "_rowtime",
                partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Rows as records of a message log: ``topic``, ``partition``, text ``key``, JSON ``value`` and ``timestamp``.

    Times inside the value are epoch milliseconds.
    """
    times = {f.name for f in df.schema if f.dataType.typeName().startswith("timestamp")}
    value = [(F.floor(F.unix_micros(c) / 1000) if c in times else F.col(c)).alias(c) for c in columns]
    return df.select(F.lit(topic).alias("topic"), F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
                     F.col(key).cast("string").alias("key"), F.to_json(F.struct(*value)).alias("value"),
                     F.col(time_col).alias("timestamp"))
