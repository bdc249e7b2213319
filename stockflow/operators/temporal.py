"""Time-aware joins and running totals.

These are the operators Spark lacks as built-ins, composed from joins,
aggregations and window functions so that they stay inside the JVM and scale
out. Every per-key computation here is split by time bucket, so a key that
carries a third of all rows is spread over many tasks instead of one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.scalar import window_starts

#: Width of the time buckets that split one key's rows across tasks. Six hours
#: spread a key that holds a third of all rows over dozens of tasks in two
#: weeks, and still give most keys several rows a bucket, so that the table of
#: bucket totals stays well below the rows themselves.
BUCKET_SECONDS = 6 * 3600
#: Lengths of a hopping window in one bucket of its running totals.
BUCKET_WINDOWS = 20


def _bucket(t: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def join_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                within_seconds: float = 1.0, left_time: str = "_rowtime",
                right_time: str = "_rowtime") -> DataFrame:
    """Inner equi-join of two streams whose record times lie within a duration.

    Both bounds are inclusive and compared at microsecond precision; null keys
    never match. The equality on the key lets Spark plan a sort-merge (or, for
    a small measured side, broadcast) join with the time range as a residual
    filter; on streams, the same range bounds the join state by the watermarks.
    ``left`` and ``right`` must not share column names.
    """
    micros = int(round(within_seconds * 1_000_000))
    lt, rt = F.unix_micros(left[left_time]), F.unix_micros(right[right_time])
    if left.isStreaming or right.isStreaming:
        d = F.expr(f"INTERVAL {micros} MICROSECONDS")
        cond = ((left[left_key] == right[right_key])
                & (right[right_time] >= left[left_time] - d)
                & (right[right_time] <= left[left_time] + d))
    else:
        cond = (left[left_key] == right[right_key]) & (F.abs(rt - lt) <= micros)
    return left.join(right, cond, "inner")


#: Largest version table sent whole to every task by ``join_as_of``.
BROADCAST_MAX_VERSIONS = 200_000
#: Largest number of versions of one key for the broadcast plan (bounds the per-fact work).
BROADCAST_MAX_VERSIONS_PER_KEY = 512
#: Largest estimated size of the broadcast versions (text fields such as
#: descriptions can be long, so rows alone do not bound the size).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
#: Versions of one key that a fact is compared with in the shuffled plan.
VERSIONS_PER_CHUNK = 64
#: Fixed bytes per version row (key, times, flags) in the size estimate.
_ROW_OVERHEAD_BYTES = 48


def version_stats(versions: DataFrame, version_key: str = "id", fields: Sequence[str] = ()) -> tuple[int, int, int]:
    """Row count, the largest number of versions of one key, and the estimated
    bytes of ``fields`` over all rows (one small job over the dimension)."""
    def size(f: str) -> Column:
        dtype = versions.schema[f].dataType.simpleString()
        width = F.coalesce(F.octet_length(F.col(f)), F.lit(0)) if dtype == "string" else F.lit(16)
        return width.cast("long")
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES).cast("long")
    for f in fields:
        row_bytes = row_bytes + size(f)
    per_key = versions.groupBy(version_key).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b"))
    row = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                      F.coalesce(F.max("n"), F.lit(0)).alias("widest"),
                      F.coalesce(F.sum("b"), F.lit(0)).alias("bytes")).first()
    return int(row["rows"]), int(row["widest"]), int(row["bytes"])


def broadcast_fits(versions: DataFrame, version_key: str = "id", fields: Sequence[str] = ()) -> bool:
    """Whether a version table is small enough, in rows, depth per key and
    bytes, to be sent whole to every task."""
    rows, widest, size = version_stats(versions.where(F.col(version_key).isNotNull()), version_key, fields)
    return (rows <= BROADCAST_MAX_VERSIONS and widest <= BROADCAST_MAX_VERSIONS_PER_KEY
            and size <= BROADCAST_MAX_BYTES)


def join_as_of(facts: DataFrame, versions: DataFrame, *, fact_key: str, fact_time: str = "_rowtime",
               version_key: str = "id", version_time: str = "_rowtime", version_seq: str = "_seq",
               deleted: str | None = "_deleted", fields: Sequence[str] = (), out: str = "version",
               how: str = "inner", bucket_seconds: int = BUCKET_SECONDS, strategy: str = "auto") -> DataFrame:
    """Attach to each fact the version of its key current at the fact's time.

    The version of key ``k`` at time ``t`` is the version row of ``k`` with the
    largest ``(version_time, version_seq)`` among those with
    ``version_time <= t``. If none exists, or it is a deletion (``deleted`` is
    true), the fact gets no version: it is dropped for ``how='inner'`` and kept
    with a null ``out`` for ``how='left'``. ``out`` is a struct of ``fields``
    plus ``_rowtime`` (the version's time), so a field that a later version set
    to null is never filled from an older version.

    Plan: versions become validity intervals, which facts join on the key and,
    as a residual filter, on the time. A key with many versions is cut into
    chunks of ``VERSIONS_PER_CHUNK``; a fact looks up the chunk of its time in
    the small list of chunk starts, so it is compared with one chunk only.
    Facts are shuffled once and computed once, with only the columns that
    later steps read.

    ``strategy='auto'`` first measures the version table; when it holds at
    most ``BROADCAST_MAX_VERSIONS`` rows, no key has more than
    ``BROADCAST_MAX_VERSIONS_PER_KEY`` versions and the fields are estimated
    at most ``BROADCAST_MAX_BYTES``, the intervals are broadcast to every task,
    and facts join them where they lie, without any shuffle. Larger or deeper
    version tables use the shuffled, chunked plan. ``strategy`` may also be
    ``'broadcast'`` or ``'bucketed'``, the latter naming the chunked plan.
    ``bucket_seconds`` is accepted for existing callers; no plan depends on it.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if strategy not in ("auto", "broadcast", "bucketed"):
        raise ValueError("strategy must be 'auto', 'broadcast' or 'bucketed'")
    if strategy == "auto" and not facts.isStreaming:
        strategy = "broadcast" if broadcast_fits(versions, version_key, fields) else "bucketed"
    w = Window.partitionBy("_aj_k").orderBy("_aj_t", "_aj_s")
    named = {f: f"_aj_v_{f}" for f in fields}
    # Of versions sharing a time only the last by sequence stays, so a fact matches one interval at most.
    intervals = (versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).alias("_aj_k"), F.col(version_time).alias("_aj_t"),
        F.col(version_seq).cast("long").alias("_aj_s"),
        (F.coalesce(F.col(deleted), F.lit(False)) if deleted else F.lit(False)).alias("_aj_del"),
        *[F.col(f).alias(name) for f, name in named.items()])
        .withColumn("_aj_to", F.lead("_aj_t").over(w))
        .where(F.col("_aj_to").isNull() | (F.col("_aj_to") > F.col("_aj_t"))))
    # The key is joined under a name of its own: a hot key's partition can then
    # be split, as no later step relies on how the join dealt out the rows.
    keyed = facts.withColumn("_aj_fk", F.col(fact_key))
    cond = ((F.col("_aj_fk") == F.col("_aj_k")) & (F.col("_aj_t") <= F.col(fact_time))
            & (F.col("_aj_to").isNull() | (F.col(fact_time) < F.col("_aj_to"))))
    if strategy == "broadcast":
        intervals = F.broadcast(intervals.drop("_aj_s"))
    else:
        keyed, intervals = _in_chunks(keyed, intervals.drop("_aj_s"), fact_time)
        cond = cond & (F.col("_aj_fc") == F.col("_aj_c"))
    joined = keyed.join(intervals, cond, how)
    version = F.struct(*[F.col(name).alias(f) for f, name in named.items()], F.col("_aj_t").alias("_rowtime"))
    if how == "inner":
        joined = joined.where(~F.col("_aj_del"))
    else:
        version = F.when(~F.col("_aj_del"), version)
    return joined.select(*facts.columns, version.alias(out))


def _in_chunks(facts: DataFrame, intervals: DataFrame, fact_time: str) -> tuple[DataFrame, DataFrame]:
    """Number the chunks of each key's intervals (``_aj_c``) and find each fact's chunk (``_aj_fc``).

    Only keys with more than one chunk are listed, one start for every
    ``VERSIONS_PER_CHUNK`` versions, so the broadcast list stays small.
    """
    position = F.row_number().over(Window.partitionBy("_aj_k").orderBy("_aj_t")) - 1
    numbered = intervals.withColumn("_aj_n", position)
    starts = (numbered.where((F.col("_aj_n") > 0) & (F.col("_aj_n") % VERSIONS_PER_CHUNK == 0))
              .groupBy(F.col("_aj_k").alias("_aj_ck")).agg(F.collect_list("_aj_t").alias("_aj_starts")))
    passed = F.size(F.filter("_aj_starts", lambda start: start <= F.col(fact_time)))
    chunked = facts.join(F.broadcast(starts), F.col("_aj_fk") == F.col("_aj_ck"), "left").withColumn(
        "_aj_fc", F.when(F.col("_aj_starts").isNull(), 0).otherwise(passed)).drop("_aj_ck", "_aj_starts")
    chunk = F.floor(F.col("_aj_n") / VERSIONS_PER_CHUNK).cast("int")
    return chunked, numbered.withColumn("_aj_c", chunk).drop("_aj_n")


def running_total(df: DataFrame, key: str | Sequence[str], value: str, order: Sequence[str], out: str,
                  time_col: str = "_rowtime", bucket_seconds: int | None = BUCKET_SECONDS, out_type: str = "long") -> DataFrame:
    """Add ``out``: the sum of ``value`` (nulls skipped, 0 before any value)
    over the rows of the same ``key`` up to and including this one, in
    ``order``. ``order`` must start with ``time_col``. Amounts of money need a
    decimal ``out_type``.

    Plan: a local running sum per (key, time bucket), plus the total of all
    earlier buckets of that key, which comes from a small per-bucket aggregate.
    A hot key is spread over its buckets instead of running in one task.
    Where the ``key`` columns themselves hold a span of time, such as a day,
    ``bucket_seconds=None`` saves the second pass.
    """
    if not order or order[0] != time_col:
        raise ValueError("order must start with the time column")
    if bucket_seconds is None:
        w_key = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.coalesce(F.sum(value).over(w_key), F.lit(0)).cast(out_type))
    b = _bucket(F.col(time_col), bucket_seconds)
    rows = df.withColumn("_rt_b", b)
    w_local = (Window.partitionBy(key, "_rt_b").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_rt_local", F.coalesce(F.sum(value).over(w_local), F.lit(0)))
    totals = rows.groupBy(key, "_rt_b").agg(F.coalesce(F.sum(value), F.lit(0)).alias("_rt_tot"))
    w_prev = (Window.partitionBy(key).orderBy("_rt_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(key, "_rt_b",
                            F.coalesce(F.sum("_rt_tot").over(w_prev), F.lit(0)).alias("_rt_off"))
    return (local.join(offsets, [key, "_rt_b"], "inner")
            .withColumn(out, (F.col("_rt_local") + F.col("_rt_off")).cast(out_type))
            .drop("_rt_b", "_rt_local", "_rt_off"))


def explode_windows(df: DataFrame, time_col: str = "_rowtime", size_seconds: int = 180,
                    advance_seconds: int = 60) -> DataFrame:
    """One row per input row and hopping window ``[window_start, window_end)`` holding it."""
    return (df.withColumn("window_start", F.explode(window_starts(F.col(time_col), size_seconds,
                                                                  advance_seconds)))
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds))))


def running_window_totals(df: DataFrame, key: str, value: str, order: Sequence[str], out: str,
                          time_col: str = "_rowtime", size_seconds: int = 180,
                          advance_seconds: int = 60) -> DataFrame:
    """Add ``out``: for each hopping window holding the row, first to last, the
    new total of ``value`` in that key's window after this row (nulls skipped).

    Time is cut into panes, the longest spans that no window divides. A
    window's total is the running sum inside the row's pane plus the sums of
    the panes before it in that window. Rows are shuffled once, by key and time
    bucket; those that windows of the next bucket still hold are copied there.
    """
    pane_us = math.gcd(size_seconds, advance_seconds) * 1_000_000
    panes = size_seconds * 1_000_000 // pane_us
    per_bucket = BUCKET_WINDOWS * panes
    pane = F.floor(F.unix_micros(time_col) / F.lit(pane_us)).cast("long")
    own = F.floor(F.col("_rw_p") / per_bucket).cast("long")
    last = F.floor((F.col("_rw_p") + (panes - 1)) / per_bucket).cast("long")
    rows = df.withColumn("_rw_p", pane).withColumn("_rw_b", F.explode(F.sequence(own, last)))
    in_pane = (Window.partitionBy(key, "_rw_b", "_rw_p").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_pane = Window.partitionBy(key, "_rw_b").orderBy("_rw_p")
    earlier = [F.lit(0).cast("long")] + [
        F.coalesce(F.sum(value).over(by_pane.rangeBetween(-n, -1)), F.lit(0)).cast("long") for n in range(1, panes)]
    rows = rows.withColumn("_rw_own", F.coalesce(F.sum(value).over(in_pane), F.lit(0)).cast("long"))
    if size_seconds % advance_seconds == 0:
        # A row's windows begin one pane apart, the last of them with the row's own pane.
        totals = F.array(*[F.col("_rw_own") + before for before in reversed(earlier)])
        return rows.withColumn(out, totals).where(F.col("_rw_b") == own).drop("_rw_p", "_rw_b", "_rw_own")
    rows = rows.withColumn("_rw_earlier", F.array(*earlier)).where(F.col("_rw_b") == own)

    def total(start: Column) -> Column:
        before = (F.col("_rw_p") - F.floor(F.unix_micros(start) / F.lit(pane_us))).cast("int")
        return F.col("_rw_own") + F.get("_rw_earlier", before)

    starts = window_starts(F.col(time_col), size_seconds, advance_seconds)
    return rows.withColumn(out, F.transform(starts, total)).drop("_rw_p", "_rw_b", "_rw_own", "_rw_earlier")


def explode_window_totals(df: DataFrame, out: str, time_col: str = "_rowtime", size_seconds: int = 180,
                          advance_seconds: int = 60) -> DataFrame:
    """One row per window of the totals in ``out``, as ``running_window_totals`` adds them."""
    starts = window_starts(F.col(time_col), size_seconds, advance_seconds)
    return (df.select("*", F.posexplode(starts).alias("_rw_n", "window_start"))
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds)))
            .withColumn(out, F.get(out, F.col("_rw_n"))).drop("_rw_n"))


def running_window_total(df: DataFrame, key: str, value: str, order: Sequence[str], out: str,
                         time_col: str = "_rowtime", size_seconds: int = 180,
                         advance_seconds: int = 60) -> DataFrame:
    """For each row and each hopping window holding it, the new total of
    ``value`` in that key's window after this row (nulls skipped). Rows are
    repeated for their windows only after they have been shuffled."""
    totals = running_window_totals(df, key, value, order, out, time_col, size_seconds, advance_seconds)
    return explode_window_totals(totals, out, time_col, size_seconds, advance_seconds)


def hopping_sum(df: DataFrame, key: str, value: str, out: str, time_col: str = "_rowtime",
                size_seconds: int = 180, advance_seconds: int = 60) -> DataFrame:
    """Sum of ``value`` per key and hopping window.
    Output: key, ``window_start``, ``window_end``, ``out``.

    Rows are shuffled once, by key and the time bucket in which their windows
    start, and are repeated for their windows only after that. Rows whose
    windows start in two buckets are copied to both.
    """
    bucket = lambda micros: F.floor(micros / F.lit(BUCKET_WINDOWS * size_seconds * 1_000_000)).cast("long")
    first = F.unix_micros(time_col) - F.lit(size_seconds * 1_000_000 - 1)
    rows = df.select(F.col(key), F.col(value).alias("_hs_v"), F.col(time_col).alias("_hs_t"),
                     F.explode(F.sequence(bucket(first), bucket(F.unix_micros(time_col)))).alias("_hs_b"))
    starts = window_starts(F.col("_hs_t"), size_seconds, advance_seconds)
    rows = rows.repartition(key, "_hs_b").select(key, "_hs_v", "_hs_b", F.explode(starts).alias("window_start"))
    agg = rows.where(bucket(F.unix_micros("window_start")) == F.col("_hs_b")).groupBy(key, "_hs_b", "window_start").agg(
        F.coalesce(F.sum("_hs_v"), F.lit(0)).cast("long").alias(out))
    return agg.select(key, "window_start", (F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds))).alias("window_end"), out)


def previous_value(df: DataFrame, key: str, value: str, order: Sequence[str], out: str,
                   time_col: str = "_rowtime", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``
    (null for the key's first row). ``order`` must start with ``time_col``.

    Within a (key, time bucket) this is ``lag``; the first row of a bucket takes
    the last value of the key's previous non-empty bucket, from a small
    per-bucket aggregate.
    """
    if not order or order[0] != time_col:
        raise ValueError("order must start with the time column")
    rows = df.withColumn("_pv_b", _bucket(F.col(time_col), bucket_seconds))
    w_local = Window.partitionBy(key, "_pv_b").orderBy(*order)
    local = (rows.withColumn("_pv_lag", F.lag(value).over(w_local))
             .withColumn("_pv_rn", F.row_number().over(w_local)))
    last = rows.groupBy(key, "_pv_b").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_pv_last"))
    carry = last.select(key, "_pv_b", F.lag("_pv_last").over(
        Window.partitionBy(key).orderBy("_pv_b")).alias("_pv_carry"))
    return (local.join(carry, [key, "_pv_b"], "inner")
            .withColumn(out, F.when(F.col("_pv_rn") == 1, F.col("_pv_carry")).otherwise(F.col("_pv_lag")))
            .drop("_pv_b", "_pv_lag", "_pv_rn", "_pv_carry"))


def previous_max(df: DataFrame, partition: Sequence[str], order_col: str, value: str, out: str,
                 order_bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows (smaller
    ``order_col``) of the same partition, null for the first row.

    ``order_col`` is numeric (an arrival offset). Rows are split into ranges of
    ``order_bucket_width`` offsets: a running max inside each range plus the
    max of all earlier ranges from a small per-range aggregate, so a long
    stream is never sorted in a single task.
    """
    part = list(partition)
    rows = df.withColumn("_pm_b", F.floor(F.col(order_col) / F.lit(order_bucket_width)).cast("long"))
    w_local = (Window.partitionBy(*part, "_pm_b").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = rows.withColumn("_pm_local", F.max(value).over(w_local))
    per_bucket = rows.groupBy(*part, "_pm_b").agg(F.max(value).alias("_pm_bmax"))
    w_prev = Window.partitionBy(*part).orderBy("_pm_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*part, "_pm_b", F.max("_pm_bmax").over(w_prev).alias("_pm_carry"))
    return (local.join(carry, [*part, "_pm_b"], "inner")
            .withColumn(out, F.greatest("_pm_local", "_pm_carry"))
            .drop("_pm_b", "_pm_local", "_pm_carry"))
