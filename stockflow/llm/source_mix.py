"""Mix document sources to target weights, split exactly among output shards.

Every source is cut into blocks of documents by a hash. Its target fixes how
often each block is drawn: whole passes over the source, then some blocks once
more. The numbers of draws per source are split down a binary tree of shards,
each split drawn from the multivariate hypergeometric distribution, so shards
differ as random deals do while totals stay exact. Each shard takes the next
draws of each source's permuted order, and is shuffled on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.scratch import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
#: One uniform number in [0, 1) per unit of a node, from its 52 hash bits.
UNIFORM = "(xxhash64({seed}L, node, unit.rest) & 4503599627370495L) / 4503599627370496D"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Per ``source``: ``source_size`` and ``target``, both in words.

    Sources in code-point order, null last, take ``weights`` in turn. They share
    the total size by weight; a target stops at ``max_repeats`` times its
    source, and the excess goes to the others by weight.
    """
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.get(cycle, place % len(weights)))
            .withColumn("cap", F.col("source_size") * float(max_repeats)))
    # In order of cap by weight, the sources that reach their cap come first.
    before = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("full", F.col("cap") * left_weight <= F.col("weight") * left_words)
    shared = (F.sum("source_size").over(everything)
              - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything))
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.col("weight") * shared / F.nullif(sharing, F.lit(0.0))
    return rows.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(share)).select(
        "source", "source_size", "target")


def _copies(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add to each block how often it is drawn: the whole passes, and once more for
    blocks that in permuted order still fit into what is left of the target."""
    targets = targets.withColumnRenamed("source", "_source")
    passes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rows = (blocks.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("passes", passes.cast("int")))
    ordered = F.sort_array(F.collect_list(F.struct(
        F.xxhash64(F.lit(seed), "source", "block").alias("place"), "block", "words")))
    sources = rows.groupBy("source", "source_size", "target", "passes").agg(ordered.alias("blocks"))
    fitting = F.expr("""aggregate(blocks,
        named_struct('room', target - passes * source_size, 'taken', cast(array() as array<int>)),
        (got, b) -> if(b.words > 0 and b.words <= got.room,
                       named_struct('room', got.room - b.words, 'taken', array_append(got.taken, b.block)), got)).taken""")
    extra = (sources.select(F.col("source").alias("_source"), F.explode(fitting).alias("_block"))
             .withColumn("extra", F.lit(1)))
    return (rows.join(extra, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
            .withColumn("copies", F.when(F.col("words") > 0, F.col("passes") + F.coalesce("extra", F.lit(0))).otherwise(0))
            .drop("_source", "_block", "extra", "passes"))


def split_quotas(quotas: DataFrame, levels: int, seed: int = 0) -> DataFrame:
    """Split each source's ``draws`` among ``2 ** levels`` shards: (``source``, ``shard``, ``first``, ``draws``).

    ``first`` is the place in the source's order at which the shard's draws
    begin. A node of the tree deals half of its draws to its left child without
    looking at their source: going through them one by one, each goes left with
    the chance (places left there / draws left to deal).
    """
    tree = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct(
        F.col("source").isNull().alias("last"), "source", F.col("draws").cast("long").alias("draws")))).alias("deal"))
    names = "transform(deal, d -> d.source) as sources"
    tree = tree.selectExpr("0L as node", names, "transform(deal, d -> d.draws) as draws")
    uniform = UNIFORM.format(seed=seed)
    left = f"""aggregate(draws,
        named_struct('rest', aggregate(draws, 0L, (a, d) -> a + d),
                     'free', aggregate(draws, 0L, (a, d) -> a + d) div 2L, 'dealt', cast(array() as array<bigint>)),
        (node_left, d) -> named_struct(
            'rest', node_left.rest - d,
            'free', aggregate(if(d > 0, sequence(1L, d), cast(array() as array<bigint>)),
                    named_struct('rest', node_left.rest, 'free', node_left.free),
                    (unit, i) -> named_struct('rest', unit.rest - 1L,
                        'free', unit.free - if({uniform} * unit.rest < unit.free, 1L, 0L))).free,
            'dealt', array_append(node_left.dealt, node_left.free)),
        done -> array_append(done.dealt, done.free))"""
    for _ in range(levels):
        # 'free' before and after each source: the difference is what the source sends left.
        tree = (tree.withColumn("free", F.expr(left))
                .withColumn("left", F.expr("transform(draws, (d, i) -> free[i] - free[i + 1])"))
                .selectExpr("node", "sources", "draws", "left")
                .selectExpr("sources", """explode(array(
                    named_struct('node', node * 2L, 'draws', left),
                    named_struct('node', node * 2L + 1L, 'draws', zip_with(draws, left, (d, l) -> d - l)))) as child""")
                .selectExpr("child.node as node", "sources", "child.draws as draws"))
    leaves = tree.selectExpr("cast(node as int) as shard", "posexplode(arrays_zip(sources, draws)) as (place, deal)")
    before = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return leaves.select(F.col("deal.sources").alias("source"), "shard",
                         F.coalesce(F.sum("deal.draws").over(before), F.lit(0)).alias("first"),
                         F.col("deal.draws").alias("draws"))


def mix_plan(spark: SparkSession, sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
             levels: int = 4, seed: int = 0) -> DataFrame:
    """Per (``source``, ``block``): ``source_size``, ``target``, ``copies`` and the ``shards`` that take them.

    ``sizes`` has ``source``, ``block`` and ``size``. The result has at most one
    row per source and block, however many documents there are.
    """
    targets = source_targets(sizes, weights, max_repeats)
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    blocks = stored(spark, _copies(blocks, targets, seed), "mix-blocks")
    turn = F.explode(F.expr("if(copies > 0, sequence(1, copies), cast(array() as array<int>))")).alias("turn")
    order = Window.partitionBy("source").orderBy("turn", F.xxhash64(F.lit(seed), "source", "block", "turn"))
    draws = (blocks.select("source", "block", turn)
             .withColumn("place", F.row_number().over(order).cast("long") - 1))
    quotas = stored(spark, split_quotas(draws.groupBy("source").agg(F.count(F.lit(1)).alias("draws")), levels, seed),
                    "mix-quotas")
    places = (quotas.where("draws > 0")
              .select(F.col("source").alias("_source"), "shard", F.expr("explode(sequence(first, first + draws - 1))").alias("_place")))
    dealt = (draws.join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("place") == F.col("_place")))
             .groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
             .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "shards"))
    return (blocks.join(dealt, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
            .select("source", "block", "source_size", "target", "copies",
                    F.coalesce("shards", F.expr("cast(array() as array<int>)")).alias("shards")))


def block_of(key: Column, blocks: int, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(blocks)).cast("int")


def plan_documents(spark: SparkSession, docs: DataFrame, key: str = "doc_id", source: str = "source",
                   text: str = "text", weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                   blocks: int = 1024, levels: int = 4, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (key, ``size``, ``source_size``, ``target``, ``copies``, ``shards``).

    One row per input row. A null text has size 0 and is never taken; a null
    source is a source of its own; rows that repeat a key share a block and so
    their number of copies. ``blocks`` per source bound the planning work, and
    a source's taken words miss its target by less than one of its blocks.
    """
    sizes = stored(spark, docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                      word_count(F.col(text)).alias("size"),
                                      block_of(F.col(key), blocks, seed).alias("block")), "mix-sizes")
    plan = mix_plan(spark, sizes, weights, max_repeats, levels, seed)
    plan = plan.withColumnsRenamed({"source": "_source", "block": "_block"})
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
            .withColumn("shards", F.when(F.col("size") > 0, F.col("shards")).otherwise(F.expr("cast(array() as array<int>)")))
            .select(F.col("key").alias(key), "size", "source_size", "target", F.size("shards").alias("copies"), "shards"))


def mix_documents(spark: SparkSession, docs: DataFrame, key: str = "doc_id", source: str = "source",
                  text: str = "text", weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                  blocks: int = 1024, levels: int = 4, seed: int = 0, task_words: int = 4_000_000) -> DataFrame:
    """The mixed corpus: each row as often as planned, dealt to shards and shuffled within each.

    Columns are those of the input. Each partition of the result holds rows of
    one shard; a shard has as many partitions as its words need, so their number
    grows with the corpus. Rows without words are never taken.
    """
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                        block_of(F.col(key), blocks, seed).alias("block"))
    sizes = stored(spark, sizes.groupBy("source", "block").agg(F.sum("size").alias("size")), "mix-sizes")
    plan = stored(spark, mix_plan(spark, sizes, weights, max_repeats, levels, seed), "mix-plan")
    plan = plan.where("copies > 0").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), F.col("shards").alias("_shards"))
    rows = docs.where(word_count(F.col(text)) > 0).withColumn("_of", block_of(F.col(key), blocks, seed)).join(
        broadcast_if_small(plan), F.col(source).eqNullSafe(F.col("_source")) & (F.col("_of") == F.col("_block")))
    rows = rows.select(*[docs[c] for c in docs.columns], F.posexplode("_shards").alias("_turn", "_shard"))
    shuffled = F.xxhash64(F.lit(seed), F.col(key), "_turn")
    words = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(1, -(-words // (task_words << levels)))
    part = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), "_turn"), F.lit(parts)).cast("int")
    return (rows.repartitionById(parts << levels, F.col("_shard") * parts + part).sortWithinPartitions(shuffled)
            .drop("_turn", "_shard"))
