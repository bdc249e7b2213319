"""Change-data operators: filter, unwrap, route and key captured row changes,
and turn them into keyed tables, version histories and snapshots.

A change row is an envelope ``topic, key{id}, op, ts_ms, source{db, table},
before, after, _rowtime, _seq``. ``op`` is ``r`` (snapshot read), ``c``, ``u``
or ``d``. Rows sharing a ``_seq`` are re-deliveries of one change.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.scalar import route_topic

ORDER = ("_rowtime", "_seq")


def select_tables(changes: DataFrame, databases: Iterable[str] = ("inventory",),
                  exclude: Iterable[str] = ()) -> DataFrame:
    """Keep changes of the listed databases, drop excluded ``db.table`` names and
    rows without an operation (schema-change events)."""
    databases = list(databases)
    exclude = list(exclude)
    cond = F.col("source.db").isin(databases) & F.col("op").isNotNull()
    if exclude:
        qualified = F.concat_ws(".", F.col("source.db"), F.col("source.table"))
        cond = cond & ~qualified.isin(exclude)
    return changes.where(cond)


def system_of_record(changes: DataFrame, database: str = "inventory") -> DataFrame:
    """Changes of one database, each delivery counted once (by ``_seq``)."""
    return changes.where(F.col("source.db") == database).dropDuplicates(["_seq"])


def extract_key(df: DataFrame, field: str = "id", key_col: str = "key", out: str = "id") -> DataFrame:
    """Replace the key struct with one of its fields."""
    return df.withColumn(out, F.col(key_col).getField(field))


def unwrap(changes: DataFrame, fields: Sequence[str], deletes: str = "drop",
           keep: Sequence[str] = ("_rowtime", "_seq")) -> DataFrame:
    """Flatten change envelopes to their row.

    ``deletes='drop'`` removes delete events; ``deletes='mark'`` emits the
    before image of a delete with ``_deleted = true`` (other rows get false).
    """
    if deletes not in ("drop", "mark"):
        raise ValueError("deletes must be 'drop' or 'mark'")
    is_delete = F.col("op") == "d"
    if deletes == "drop":
        rows = changes.where(~is_delete | F.col("op").isNull())
        return rows.select(*[F.col("after").getField(f).alias(f) for f in fields], *keep)
    image = F.when(is_delete, F.col("before")).otherwise(F.col("after"))
    return changes.select(
        *[image.getField(f).alias(f) for f in fields],
        F.coalesce(is_delete, F.lit(False)).alias("_deleted"),
        *keep,
    )


def transform_chain(changes: DataFrame, fields: Sequence[str], *, databases=("inventory",),
                    exclude=(), static_field=("sourcedc", "dc")) -> DataFrame:
    """The capture transform chain: filter tables, unwrap (dropping deletes),
    tag with a static field, route the topic and extract the key.

    Output: routed ``topic``, ``id`` (from the key), ``op``, the flattened row
    fields, the static field, ``_rowtime`` and ``_seq``.
    """
    kept = select_tables(changes, databases, exclude).where(F.col("op") != "d")
    name, value = static_field
    row_fields = [f for f in fields if f != "id"]
    return kept.select(
        route_topic("topic").alias("topic"),
        F.col("key.id").alias("id"),
        "op",
        *[F.col("after").getField(f).alias(f) for f in row_fields],
        F.lit(value).alias(name),
        "_rowtime",
        "_seq",
    )


def latest_by_key(changes: DataFrame, fields: Sequence[str], key: Column | str = "key.id",
                  order: Sequence[str] = ORDER) -> DataFrame:
    """Keyed table: the current row per key, deleted keys removed.

    The latest change per key is chosen by ``order`` with ``max_by``, which
    aggregates partially on each partition before the shuffle, so a hot key
    costs one small partial state per task rather than one huge group. The
    chosen image is taken whole, so a field updated to null stays null.
    """
    key = F.col(key) if isinstance(key, str) else key
    latest = (
        changes.groupBy(key.alias("_key"))
        .agg(F.max_by(F.struct(F.col("op").alias("op"), F.col("after").alias("after"),
                               F.col("_rowtime").alias("_rowtime")),
                      F.struct(*[F.col(c) for c in order])).alias("_latest"))
    )
    return latest.where(F.col("_latest.op") != "d").select(
        F.col("_key").alias("rowkey"),
        *[F.col("_latest.after").getField(f).alias(f) for f in fields],
        F.col("_latest._rowtime").alias("last_rowtime"),
    )


def live_key_count(changes: DataFrame, key: Column | str = "key.id", order: Sequence[str] = ORDER) -> DataFrame:
    """Number of keys whose latest change is not a delete (one row, ``rows``)."""
    key = F.col(key) if isinstance(key, str) else key
    latest = changes.groupBy(key.alias("_key")).agg(
        F.max_by(F.col("op"), F.struct(*[F.col(c) for c in order])).alias("_op"))
    return latest.agg(F.count(F.when(F.col("_op") != "d", 1)).alias("rows"))


def versions(changes: DataFrame, fields: Sequence[str], key: Column | str = "key.id") -> DataFrame:
    """Version rows for as-of lookups: ``id, _rowtime, _seq, _deleted`` and the
    after image fields (null for a delete)."""
    key = F.col(key) if isinstance(key, str) else key
    return changes.select(
        key.alias("id"),
        "_rowtime",
        "_seq",
        (F.col("op") == "d").alias("_deleted"),
        *[F.col("after").getField(f).alias(f) for f in fields],
    )


def version_history(changes: DataFrame, fields: Sequence[str], key: Column | str = "key.id") -> DataFrame:
    """Type-2 history: one row per non-delete change with its validity interval.

    ``valid_to`` is the record time of the key's next change (a delete
    included), null for the open version. The per-key window holds the
    changes of one key, which is dimension data, not fact data.
    """
    key = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy("id").orderBy("_rowtime", "_seq")
    rows = changes.select(key.alias("id"), "op", "_rowtime", "_seq",
                          *[F.col("after").getField(f).alias(f) for f in fields])
    return (
        rows.withColumn("valid_to", F.lead("_rowtime").over(w))
        .where(F.col("op") != "d")
        .select(
            "id",
            F.col("_seq").alias("version_seq"),
            F.col("_rowtime").alias("valid_from"),
            "valid_to",
            *fields,
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
