"""Hard negatives for contrastive training, from score slots.

An anchor's positives each open a window of scores in which its hard negatives
lie. The windows overlap, but their upper limits cut all scores into disjoint
slots. Tasks keep only the best few rows of every slot; merging the slots in
descending order then answers all windows of an anchor at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.scratch import stored

#: Anchors scored at once inside a task.
ANCHORS_AT_ONCE = 128


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best_in_slot(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the k highest allowed scores of each row, ties to the lower column."""
    width = scores.shape[1]
    least = -1 << 62  # its negative is a whole number of 64 bits, too
    ranks = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), least)
    k = min(k, width)
    columns = np.argpartition(-ranks, k - 1, axis=1)[:, :k] if k < width else np.tile(np.arange(width), (len(ranks), 1))
    rows = np.repeat(np.arange(len(ranks)), k)
    real = ranks[rows, columns.ravel()] > least
    return rows[real], columns.ravel()[real]


def _cells(anchors: DataFrame, rows: DataFrame, anchors_per_task: int, rows_per_task: int) -> DataFrame:
    """Per label that has anchors: the numbers of groups into which its anchors and its rows are dealt."""
    def groups(table: DataFrame, name: str, most: int) -> DataFrame:
        return table.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))

    return groups(anchors, "anchor_groups", anchors_per_task).join(groups(rows, "row_groups", rows_per_task), "label")


def _grid(anchors: DataFrame, rows: DataFrame, keys: list[str]):
    """Every group of anchors beside every group of rows, each pair of groups in a task of its own.

    Both tables say in ``anchor_groups`` and ``row_groups`` how many groups there are.
    """
    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        # New names for all columns: both tables may stem from the same one.
        return table.select(*[F.col(c).alias(c) for c in table.columns], F.pmod(F.xxhash64("id"), F.col(f"{own}s")).alias(own),
                            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1).cast("array<bigint>")).alias(other))

    keys = [*keys, "anchor_group", "row_group"]
    return (dealt(anchors, "anchor_group", "row_group").groupBy(*keys)
            .cogroup(dealt(rows, "row_group", "anchor_group").groupBy(*keys)))


def _scored(asked: pd.DataFrame, there: pd.DataFrame):
    """Blocks of anchors with their scores against all rows of the task, ordered by id."""
    there = there.sort_values("id", kind="stable")
    vectors, ids = _matrix(there["vector"]).T, there["id"].to_numpy(np.int64)
    for begin in range(0, len(asked), ANCHORS_AT_ONCE):
        block = asked.iloc[begin:begin + ANCHORS_AT_ONCE]
        scores = (_matrix(block["vector"]) @ vectors).astype(np.int64)
        yield block, scores, there["label"].to_numpy(np.int64), ids


FOUND = "anchor_id long, slot int, id long, score long"


def _found(block: pd.DataFrame, slot: int, rows, columns, ids, scores) -> pd.DataFrame:
    return pd.DataFrame({"anchor_id": block["id"].to_numpy(np.int64)[rows], "slot": np.int32(slot),
                         "id": ids[columns], "score": scores[rows, columns]})


def _together(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts) if parts else pd.DataFrame({"anchor_id": [], "slot": [], "id": [], "score": []}).astype("int64")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each slot; every task first keeps its own k best."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k).drop("nth")


def mine(spark: SparkSession, vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
         label: str = "label", positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
         anchors_per_task: int = 4096, rows_per_task: int = 4096) -> DataFrame:
    """For every anchor and each of its best positives, the hardest negatives in the positive's window.

    ``vectors`` has ``key``, a whole-number ``label`` and an integer array
    ``vector`` of one common length; rows with a null in any of them take no
    part. Scores are inner products and must stay below 2 ** 49. An anchor's positives are the
    ``positives`` highest-scoring other rows of its label. A negative has
    another label and scores from ``low_percent`` to ``high_percent`` of the
    positive's score. Ties go to the smaller key. Of rows that repeat an
    anchor's key one is the anchor, and none of them are its positives or
    negatives; other repeated rows each count. An empty table gives an empty
    result.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anchors, rows = stored(spark, anchors, "hard-negative-anchors"), rows.drop("is_anchor")

    def alike(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(there):
            for block, scores, _, ids in _scored(asked, there):
                others = ids != block["id"].to_numpy()[:, None]
                parts.append(_found(block, 0, *best_in_slot(scores, others, positives), ids, scores))
        return _together(parts)

    cells = stored(spark, _cells(anchors, rows, anchors_per_task, rows_per_task), "hard-negative-cells")
    near = _grid(anchors.join(cells, "label"), rows.join(cells, "label"), ["label"]).applyInPandas(alike, FOUND)
    near = _best(near, positives)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("score", "id")), asc=False).alias("positives"))
    near = stored(spark, near, "hard-positives")
    # Highest score that each window lets in, in descending order: the slots' upper ends.
    limits = F.array_distinct(F.expr(
        f"transform(positives, p -> (p.score * {high_percent} - pmod(p.score * {high_percent}, 100)) div 100)"))
    lowest = F.expr(f"array_min(transform(positives, p -> p.score * {low_percent} div 100)) - 1")
    asked = anchors.join(near.select(F.col("anchor_id").alias("id"), limits.alias("limits"), lowest.alias("lowest")), "id")

    def unlike(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(there):
            for block, scores, labels, ids in _scored(asked, there):
                wanted = ((labels != block["label"].to_numpy()[:, None]) & (ids != block["id"].to_numpy()[:, None])
                          & (scores >= block["lowest"].to_numpy(np.int64)[:, None]))
                ends = np.full((len(block), positives + 1), np.iinfo(np.int64).min)
                for i, own in enumerate(block["limits"]):
                    ends[i, :len(own)] = own
                for slot in range(positives):
                    inside = wanted & (scores <= ends[:, slot, None]) & (scores > ends[:, slot + 1, None])
                    parts.append(_found(block, slot, *best_in_slot(scores, inside, negatives), ids, scores))
        return _together(parts)

    groups = {"anchor_groups": F.lit(-(-anchors.count() // anchors_per_task)), "row_groups": F.lit(-(-rows.count() // rows_per_task))}
    slots = _grid(asked.withColumns(groups), rows.withColumns(groups), []).applyInPandas(unlike, FOUND)
    slots = _best(slots, negatives)
    # All slots of an anchor in one descending list: a window starts at its own slot and runs on into the lower ones.
    merged = slots.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("found")).withColumn(
        "found", F.expr("array_sort(found, (a, b) -> case when a.score <> b.score then if(a.score > b.score, -1, 1) "
                        "when a.id < b.id then -1 when a.id > b.id then 1 else 0 end)"))
    window = F.expr(f"""slice(filter(found, n -> 100 * n.score <= {high_percent} * positive.score
                        and 100 * n.score >= {low_percent} * positive.score), 1, {negatives})""")
    return (near.join(merged, "anchor_id").withColumn("positive", F.explode("positives"))
            .select("anchor_id", "positive", F.posexplode(window).alias("nth", "negative"))
            .select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("nth") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.col("negative.score").alias("negative_score")))
