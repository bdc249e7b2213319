"""Column-level helpers. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Topic rename of the capture transform chain: 'server.db.table' -> 'server_table'.
TOPIC_ROUTE_PATTERN = r"^([^.]*)\.([^.]*)\.([^.]*)$"
TOPIC_ROUTE_REPLACEMENT = "$1_$3"

#: Clock label of a window bound.
CLOCK_FORMAT = "HH:mm:ss"
#: Windows of one instant that are written out one by one.
MAX_LISTED_WINDOWS = 16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_time(c, fmt: str = CLOCK_FORMAT) -> Column:
    """Format an instant (timestamp, or epoch milliseconds as long) in the session zone."""
    c = _col(c)
    return F.date_format(c, fmt)


def format_millis(c, fmt: str = CLOCK_FORMAT) -> Column:
    return F.date_format(F.timestamp_millis(_col(c)), fmt)


def epoch_millis(c) -> Column:
    """A timestamp (or timestamp without zone) as epoch milliseconds, truncated."""
    return F.unix_millis(_col(c).cast("timestamp"))


def reorder_quantity(stock, demand) -> Column:
    """Units to buy: the backlog (negative stock) plus the recent demand."""
    return _col(demand) - _col(stock)


def with_rowkey(df: DataFrame, key: str) -> DataFrame:
    """Expose the key column also as ``rowkey``, as keyed tables present it."""
    return df.withColumn("rowkey", F.col(key))


def route_topic(c, pattern: str = TOPIC_ROUTE_PATTERN,
                replacement: str = TOPIC_ROUTE_REPLACEMENT) -> Column:
    """Rename a topic by regular expression; names that do not match pass unchanged."""
    return F.regexp_replace(_col(c), pattern, replacement)


def with_static_field(df: DataFrame, name: str = "sourcedc", value: str = "dc") -> DataFrame:
    """Tag each record with a constant origin field."""
    return df.withColumn(name, F.lit(value))


def with_record_time(df: DataFrame, field: str = "timestamp", time_col: str = "_rowtime") -> DataFrame:
    """Copy the record time into a value field."""
    return df.withColumn(field, F.col(time_col))


def timestamp_to_unix(df: DataFrame, field: str = "timestamp") -> DataFrame:
    """Convert a timestamp field to Unix time in milliseconds."""
    return df.withColumn(field, epoch_millis(field))


def window_starts(t, size_seconds: int, advance_seconds: int) -> Column:
    """Array of the starts of every hopping window ``[start, start + size)`` holding ``t``.

    Windows start on multiples of ``advance`` since the epoch (UTC), so with a
    one-minute advance they start on whole minutes.
    """
    t = _col(t)
    micros = F.unix_micros(t)
    adv = advance_seconds * 1_000_000
    size = size_seconds * 1_000_000
    last_start = micros - F.pmod(micros, F.lit(adv))
    n = -(-size_seconds // advance_seconds)
    if size_seconds % advance_seconds == 0 and n <= MAX_LISTED_WINDOWS:
        # Every instant lies in exactly n windows. Spark compiles plain expressions, but not functions over arrays.
        starts = F.array(*[F.timestamp_micros(last_start - i * adv) for i in reversed(range(n))])
        return F.when(micros.isNotNull(), starts).otherwise(F.array().cast("array<timestamp>"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: last_start - i * adv)
    starts = F.filter(starts, lambda s: s + size > micros)
    return F.transform(F.reverse(starts), lambda s: F.timestamp_micros(s))
