"""Document fingerprints by winnowing.

A text becomes tokens (words, with long ones cut and ideographs taken singly);
every run of ``k`` tokens is hashed; of each window of ``2 ** window_bits``
hashes the smallest is kept, the rightmost when several are equal, with its
position. Two texts that share ``k + 2 ** window_bits - 1`` tokens in a row
always share a fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.scratch import stored

IDEOGRAPHS = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{AC00}-\x{D7AF}"
TOKEN = rf"[{IDEOGRAPHS}]|[^\s{IDEOGRAPHS}]{{1,16}}"


def tokens_of(text: Column) -> Column:
    """Tokens of a text. Only words that are long or not plain ASCII meet the slow pattern."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5), " ")
    plain = lambda word: (F.octet_length(word) <= 16) & (F.octet_length(word) == F.char_length(word))
    return F.flatten(F.transform(F.array_remove(words, ""), lambda word: F.when(plain(word), F.array(word)).otherwise(
        F.regexp_extract_all(word, F.lit(TOKEN), F.lit(0)))))


def winnow(docs: DataFrame, text: str = "text", output: str = "fingerprint", k: int = 4,
           window_bits: int = 2) -> DataFrame:
    """Add ``output``: an array of (``hash``, ``position``), in order of position.

    A text of fewer than ``k`` tokens is hashed as a whole, and one with fewer
    hashes than a window gives its smallest. A null or blank text has an empty
    fingerprint. An input column named ``output`` is replaced.
    """
    steps = docs.withColumn("_tokens", tokens_of(F.col(text)))
    # Hash and position share one number, so that the least one is the smallest hash farthest right.
    steps = steps.withColumn("_least", F.expr(f"""
        if(size(_tokens) = 0, cast(array() as array<bigint>),
           transform(sequence(1, greatest(1, size(_tokens) - {k - 1})),
                     i -> shiftleft(cast(hash(slice(_tokens, i, {k})) & 2147483647 as bigint), 32) + 4294967295L - i))"""))
    # Each step doubles the span over which every entry is the least.
    for step in range(window_bits):
        steps = steps.withColumn("_least", F.expr(
            f"zip_with(_least, slice(_least, {2 ** step + 1}, size(_least)), (a, b) -> least(a, b))"))
    chosen = F.array_distinct(F.slice("_least", F.lit(1), F.greatest(F.lit(1), F.size("_least") - (2 ** window_bits - 1))))
    entry = lambda m: F.struct(F.shiftright(m, 32).cast("int").alias("hash"),
                               (F.lit(4294967294) - m.bitwiseAND(F.lit(4294967295))).cast("int").alias("position"))
    return steps.withColumn("_least", chosen).withColumn(output, F.transform("_least", entry)).drop("_tokens", "_least")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common; two empty ones are alike."""
    hashes_a, hashes_b = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    common = F.size(F.array_intersect(hashes_a, hashes_b))
    total = F.size(hashes_a) + F.size(hashes_b) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def cyclic_neighbours(spark: SparkSession, keys: DataFrame, key: str) -> DataFrame:
    """Per distinct non-null ``key``: ``next_key`` in ascending order, the first following the last.

    ``keys`` is sorted in ranges. Neighbours within a range are found there, and
    only the first key of each range meets the others in one task.
    """
    ordered = stored(spark, keys.where(F.col(key).isNotNull()).select(key).distinct().orderBy(key)
                     .withColumn("place", F.monotonically_increasing_id()), "key-order")
    ordered = ordered.withColumn("range", F.shiftright("place", 33))
    firsts = ordered.groupBy("range").agg(F.min(key).alias("first"))
    everything = Window.partitionBy()
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(everything.orderBy("range")),
                                               F.min("first").over(everything)).alias("after"))
    inside = F.lead(key).over(Window.partitionBy("range").orderBy("place"))
    return (ordered.withColumn("inside", inside).join(firsts, "range")
            .select(key, F.coalesce("inside", "after").alias("next_key")))
