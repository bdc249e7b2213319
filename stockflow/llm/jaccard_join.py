"""Groups of near-duplicate texts by an exact Jaccard join on word n-grams.

A text is the set of its n-grams. Two sets above the threshold differ in few
elements, so when a hash deals the elements to more segments than that, at
least one segment is equal in both. Sets of similar size (a band) use the same
segments, and every segment gives one signature. In bands of small sets fewer
segments do, because each also gives the signatures of itself with one element
left out. Larger sets have more segments than needed, so linked sets share several
signatures, and each set can do without its most common ones: a passage that many
texts quote makes no pairs. Only sets that share one of the rest are compared.

Texts with equal sets are one class from the start. The rest is joined class by
class: first to the best connected text they share a signature with, then what
is still apart is compared pair by pair, so that large groups of copies never
turn into all of their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.scratch import broadcast_if_small, stored

#: Sizes in one band differ by this factor at most.
BAND_RATIO = 1.5
#: Segments beyond the needed number: so many, and one for every so many differing elements.
SPARE, SPARE_SHARE = 8, 3
#: Signatures of a set up to which leaving out single elements is worth their number.
MOST_WITH_DELETIONS = 48
#: Words of 64 bits in the parity sketch of a set.
SKETCH = 16

#: Sets above this size, for which a sketch says too little, also count their elements in so many buckets.
LARGE_SET = 1500
BUCKETS = 1024

#: Texts whose sets are in memory at once.
TEXTS_AT_ONCE = 200

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACES = np.random.default_rng(7).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``n`` words; a shorter text is one run.

    Words are cut at ASCII white space, A-Z count as a-z.
    """
    return _runs((text or "").encode(), n)


def _runs(text: bytes, n: int) -> np.ndarray:
    data = _LOWER[np.frombuffer(text, np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Each byte counts by its place in the word. Beyond the table, places repeat with another factor.
    began = np.zeros(len(data), np.int64)
    began[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(began)
    factor = _PLACES[place % len(_PLACES)] * (place // len(_PLACES) * 2 + 1).astype(np.uint64)
    values = np.where(inside[1:-1], (data.astype(np.uint64) + np.uint64(1)) * factor, np.uint64(0))
    words = _mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    length = min(n, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - length + 1 + i]
    return np.unique(_mixed(runs))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of a few rows at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.column(0)[i:i + TEXTS_AT_ONCE], batch.column(1)[i:i + TEXTS_AT_ONCE].to_pylist()


class Segments:
    """How sets are cut into segments for a threshold of ``percent`` / 100."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def most_different(self, size: int) -> int:
        """Elements in only one of two linked sets, at most, when the smaller has ``size``."""
        return (100 - self.percent) * (size + self.largest_partner(size)) // (100 + self.percent)

    def band(self, size: int) -> int:
        return int(np.log(size) / np.log(BAND_RATIO) + 1e-9)

    @lru_cache
    def top(self, band: int) -> int:
        """The largest size in a band."""
        top = int(BAND_RATIO ** (band + 1)) + 1
        while self.band(top) > band:
            top -= 1
        return top

    @lru_cache
    def with_deletions(self, band: int) -> bool:
        """Deletions are the more selective way, at one more signature per element."""
        top = self.top(band)
        return top + self.most_different(top) // 2 + 1 <= MOST_WITH_DELETIONS

    def spare(self, size: int) -> int:
        """Segments of a set of ``size`` beyond those that a linked larger set can spoil."""
        return SPARE + self.most_different(size) // SPARE_SHARE

    def needed(self, size: int, band: int) -> int:
        """Segments in use: with deletions, one of them differs by one element at most; otherwise ``spare`` + 1 are equal."""
        different = self.most_different(size)
        return different // 2 + 1 if self.with_deletions(band) else different + 1 + self.spare(size)

    def signatures(self, elements: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Signatures of a set in its own band, and in the next one if a partner may lie there.

        Even signatures are of an even band. Second, for even and odd ones: how
        many of the most common a set can do without.
        """
        size, spare = len(elements), [0, 0]
        if size == 0 or self.most_different(size) == 0:
            return np.empty(0, np.int64), spare
        found = []
        for band in sorted({self.band(size), self.band(self.largest_partner(size))}):
            keys, spare[band % 2] = self._in_band(elements, band)
            found.append(np.unique(keys & ~np.uint64(1) | np.uint64(band % 2)))
        return np.concatenate(found).view(np.int64), spare

    def _in_band(self, elements: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        segments = self.needed(self.top(band), band)
        used = self.needed(len(elements), band)  # never more than a larger partner uses
        spare = self.spare(len(elements) * self.percent // 100)  # what the smallest partner has
        segment = ((elements >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
        elements, segment = elements[segment < used], segment[segment < used]
        sums = np.zeros(used, np.uint64)
        parts = _mixed(elements + np.uint64(1))
        np.add.at(sums, segment, parts)
        salt = np.uint64(band * 1_000_003)
        keys = _mixed(sums + _mixed(np.arange(used, dtype=np.uint64) + salt))
        if self.with_deletions(band):
            left_out = _mixed(sums[segment] - parts + _mixed(segment.astype(np.uint64) + salt))
            return np.concatenate([keys, left_out]), 0
        # Empty segments are the most common ones.
        empty = np.flatnonzero(np.bincount(segment, minlength=used) == 0)[:spare]
        return np.delete(keys, empty), spare - len(empty)


def _sketch(elements: np.ndarray) -> np.ndarray:
    """Parity of the number of elements per bit: two sketches differ in no more bits than the sets in elements."""
    bits = np.bincount((elements & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _bucket_counts(elements: np.ndarray) -> np.ndarray:
    """Elements per bucket: the counts of two sets differ, in sum, by no more than the sets in elements."""
    if len(elements) <= LARGE_SET:
        return np.empty(0, np.int32)
    return np.bincount((elements >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS).astype(np.int32)


def _verified(pairs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the threshold, counted on the sets themselves."""
    counts = sets.select("id", "size", "counts")
    apart = F.expr("aggregate(zip_with(l.counts, r.counts, (x, y) -> coalesce(abs(x - y), 0)), 0, (sum, x) -> sum + x)")
    pairs = (pairs.join(counts.alias("l"), F.col("a") == F.col("l.id")).join(counts.alias("r"), F.col("b") == F.col("r.id"))
             .where(apart * (100 + percent) <= (100 - percent) * (F.col("l.size") + F.col("r.size"))).select("a", "b"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Many pairs in a row have a text in common.
        elements = lru_cache(maxsize=64)(lambda packed: _runs(zstandard.decompress(packed), n))
        for batch in batches:
            keep = []
            for left, right in zip(batch["of_a"], batch["of_b"]):
                one, other = elements(bytes(left)), elements(bytes(right))
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.loc[keep, ["a", "b"]]

    rows = (pairs.join(sets.select(F.col("id").alias("a"), F.col("packed").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("packed").alias("of_b")), "b"))
    return rows.mapInPandas(linked, "a long, b long")


def _sketches_allow(percent: int) -> Column:
    """Whether sets ``l`` and ``r`` can still reach the threshold, by their sizes and sketches."""
    sizes = F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * percent
    different = sum((F.bit_count(F.col(f"l.sketch{i}").bitwiseXOR(F.col(f"r.sketch{i}"))) for i in range(SKETCH)), F.lit(0))
    return sizes & (different * (100 + percent) <= (100 - percent) * (F.col("l.size") + F.col("r.size")))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5,
                          percent: int = 80) -> DataFrame:
    """Per row: its key, ``n_shingles`` and ``component_id``, the smallest key reachable over links.

    Two texts are linked when 100 * common n-grams >= ``percent`` * all n-grams
    of both. A null or wordless text has no n-grams and is linked with nothing.
    Rows that repeat a key count as texts of their own. An empty table gives an empty result.
    """
    segments = Segments(percent)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies in _pieces(batches):
            sets = [shingles(t, n) for t in bodies]
            signatures = [segments.signatures(s) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "id": ids, "size": pa.array([len(s) for s in sets], pa.int64()),
                "class": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "signatures": pa.array([s for s, _ in signatures], pa.list_(pa.int64())),
                "spare": pa.array([spare for _, spare in signatures], pa.list_(pa.int32()))})

    every = stored(spark, texts.mapInArrow(signed, "id long, size long, class binary, signatures array<long>, spare array<int>"), "jaccard-sets")
    classes = every.where("class is not null").groupBy("class").agg(F.min("id").alias("first"))
    firsts = every.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    # Signatures that several classes share; most belong to one text only.
    signed_by = firsts.select("id", "spare", F.explode("signatures").alias("signature"))
    holding = stored(spark, signed_by.groupBy("signature").agg(F.count(F.lit(1)).alias("holding")).where("holding > 1"), "jaccard-holding")
    common_first = Window.partitionBy("id", F.col("signature") % 2 == 0).orderBy(F.desc("holding"), "signature")
    shared = (signed_by.join(broadcast_if_small(holding), "signature").withColumn("place", F.row_number().over(common_first))
              .where(F.col("place") > F.when(F.col("signature") % 2 == 0, F.col("spare")[0]).otherwise(F.col("spare")[1]))
              .select("id", "signature", "holding"))
    shared = stored(spark, shared, "jaccard-shared")
    ids = stored(spark, shared.groupBy("id").agg(F.sum("holding").alias("known")), "jaccard-candidates")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies in _pieces(batches):
            sets = [shingles(t, n) for t in bodies]
            sketches = np.stack([_sketch(s) for s in sets])
            yield pa.RecordBatch.from_pydict({
                "id": ids, "size": pa.array([len(s) for s in sets], pa.int64()),
                "packed": pa.array([zstandard.compress((t or "").encode()) for t in bodies], pa.binary()),
                "counts": pa.array([_bucket_counts(s) for s in sets], pa.list_(pa.int32()))}
                | {f"sketch{i}": pa.array(sketches[:, i]) for i in range(SKETCH)})

    layout = "id long, size long, packed binary, counts array<int>, " + ", ".join(f"sketch{i} long" for i in range(SKETCH))
    chosen = texts.join(broadcast_if_small(ids.select("id")), "id").select("id", "text")
    sets = stored(spark, chosen.mapInArrow(compared, layout), "jaccard-compared")

    # The best connected text of each signature is likely near the middle of its group.
    centres = shared.join(ids, "id").groupBy("signature").agg(F.max_by("id", F.struct("known", -F.col("id"))).alias("centre"))
    tries = (shared.join(centres, "signature").where("id <> centre").groupBy("id", "centre").agg(F.count(F.lit(1)).alias("common"))
             .groupBy(F.col("id").alias("a")).agg(F.max_by("centre", F.struct("common", "centre")).alias("b")))
    facts = sets.drop("packed", "counts")
    tries = (tries.join(facts.alias("l"), F.col("a") == F.col("l.id")).join(facts.alias("r"), F.col("b") == F.col("r.id"))
             .where(_sketches_allow(percent)).select("a", "b"))
    links = stored(spark, _verified(tries, sets, n, percent), "jaccard-links")
    for last in (False, False, True):
        groups = connected_components(spark, links)
        labelled = (shared.select("id", "signature").join(groups, "id", "left")
                    .withColumn("component", F.coalesce("component", "id")))
        apart = (labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("signature"))
        open_rows = stored(spark, labelled.join(apart, "signature").join(facts, "id"), "jaccard-apart")
        pairs = (open_rows.alias("l").join(open_rows.alias("r"), "signature")
                 .where((F.col("l.component") > F.col("r.component")) & _sketches_allow(percent))
                 .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"), F.col("l.component").alias("of")))
        if last:
            pairs = pairs.select("a", "b").distinct()
        else:
            # One pair for each group still apart: the one with most signatures in common.
            pairs = (pairs.groupBy("of", "a", "b").agg(F.count(F.lit(1)).alias("common"))
                     .groupBy("of").agg(F.max_by(F.struct("a", "b"), F.struct("common", "a", "b")).alias("pair")).select("pair.*"))
        links = stored(spark, links.union(_verified(pairs, sets, n, percent)), "jaccard-links")

    groups = connected_components(spark, links)
    classes = (classes.join(groups.withColumnRenamed("id", "first"), "first", "left")
               .select("class", F.coalesce("component", "first").alias("component_id")))
    return (every.select("id", "size", "class").join(classes, "class", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
