"""Cut a corpus into shards of equal bytes by histogram sort.

Every row gets a place in one key order that keeps equal texts side by side.
The bytes below evenly spaced probes are counted exactly in all partitions at
once; around every shard boundary not yet near enough to its target, the next
round places finer probes. Once all boundaries are found, rows move once,
straight to their shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.scratch import stored

#: A key holds 30 bits of the text's hash above 32 bits of the row id's hash. Probes
#: of the first three rounds therefore never fall between equal texts.
TEXT_BITS, ID_BITS = 30, 32
#: Each round cuts an open stretch of the key order into 2 ** PROBE_BITS cells.
PROBE_BITS = 10


def row_bytes(text: Column, overhead: int = 8) -> Column:
    """UTF-8 bytes of a text (none for null) plus a fixed overhead per row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def order_key(text: Column, key: Column) -> Column:
    """Place of a row in the key order, a whole number of ``TEXT_BITS + ID_BITS`` bits."""
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - TEXT_BITS)
    return F.shiftleft(high, ID_BITS) + F.shiftrightunsigned(F.xxhash64(key), 64 - ID_BITS)


def find_boundaries(sizes: DataFrame, shards: int, tolerance: float = 0.002) -> list[int]:
    """The ``shards - 1`` keys at which a new shard begins, from (``place``, ``size``).

    A boundary is settled once the bytes below it miss their target by at most
    ``tolerance`` of a shard, or when no finer probe is left. The driver holds
    at most 2 ** PROBE_BITS counts for each open boundary.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Boundary number -> start of the cell that holds it, and the bytes below that cell.
    unsettled = {i: (0, 0) for i in range(1, shards)}
    settled: dict[int, int] = {}
    shift = TEXT_BITS + ID_BITS
    while unsettled:
        wide, shift = shift, max(0, shift - PROBE_BITS)
        inside = F.shiftright("place", wide).isin([start >> wide for start in {s for s, _ in unsettled.values()}])
        counts = sizes.where(inside).groupBy(F.shiftright("place", shift).alias("cell")).agg(F.sum("size").alias("size"))
        cells: dict[int, list[tuple[int, int]]] = {}
        for cell, size in sorted(tuple(row) for row in counts.collect()):
            cells.setdefault(cell << shift >> wide << wide, []).append((cell << shift, size))
        for i, (start, below) in list(unsettled.items()):
            target = total * i / shards
            nearest, into = (abs(below - target), start), (start, below)
            for cell, size in cells.get(start, []):
                if below <= target:
                    into = (cell, below)
                below += size
                nearest = min(nearest, (abs(below - target), cell + (1 << shift)))
            if shift == 0 or nearest[0] <= tolerance * total / shards:
                settled[i] = nearest[1]
                del unsettled[i]
            else:
                unsettled[i] = into
    return [settled[i] for i in range(1, shards)]


def _number_of(place: Column, boundaries: Sequence[int], first: int = 0) -> Column:
    """How many boundaries lie at or below a place, by halving."""
    if not boundaries:
        return F.lit(first)
    mid = len(boundaries) // 2
    return F.when(place < boundaries[mid], _number_of(place, boundaries[:mid], first)).otherwise(
        _number_of(place, boundaries[mid + 1:], first + mid + 1))


def deal_to_shards(spark: SparkSession, docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                   tolerance: float = 0.002, task_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards hold nearly equal bytes. Rows of equal text share a shard unless a
    boundary has to cut their group to stay within ``tolerance``, so a group
    that outweighs a shard spreads over several. A shard is dealt to as many
    tasks as its bytes need. Null texts count as empty, rows that repeat a key
    each have a slot, no rows give an empty result, and columns named ``shard``
    or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    own = docs.columns
    place, piece_hash = order_key(F.col(text), F.col(key)), F.xxhash64(F.lit(1), key, text)
    sizes = stored(spark, docs.select(place.alias("place"), row_bytes(F.col(text)).alias("size"),
                                      piece_hash.alias("piece")), "shard-sizes")
    boundaries = find_boundaries(sizes, shards, tolerance)
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    pieces = max(1, -(-total // (shards * task_bytes)))
    dealt = [_number_of(F.col("place"), boundaries).alias("shard"), F.pmod("piece", F.lit(pieces)).alias("piece")]
    counts = sizes.select(*dealt).groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    rows = docs.select(F.struct(*own).alias("row"), place.alias("place"), piece_hash.alias("piece"))
    rows = rows.select("row", "place", *dealt)
    within = Window.partitionBy("shard", "piece").orderBy("place", f"row.{key}")
    return (rows.withColumn("nth", F.row_number().over(within)).join(offsets, ["shard", "piece"])
            .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("before") + F.col("nth") - 1).alias("slot")))
