"""Toxicity of texts: a linear classifier over character n-grams, scaled by naive Bayes.

Every n-gram that a text holds is a feature whose value is the log ratio of its
frequency in toxic and in other labelled texts. Logistic regression weighs
these values. N-grams are counted by hash; only the most telling ones stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stockflow.llm.scratch import stored

LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 20


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hashes of all n-grams of a text in lower case, repeats included; white space counts as one space."""
    letters = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le"), np.uint32)
    found = []
    state = np.zeros(len(letters), np.uint32)
    for i in range(max(LENGTHS)):
        if i >= len(letters):
            break
        state = (state[:len(letters) - i] + letters[i:]) * np.uint32(0x9E3779B1)
        state ^= state >> np.uint32(15)
        if i + 1 in LENGTHS:
            found.append((state * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class Model:
    """``weights`` by n-gram bucket, most of them zero, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        buckets = ngram_buckets(text)
        held = np.unique(buckets[self.weights[buckets] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[held].sum(), -30, 30))))


def _fit(rows: list[np.ndarray], labels: np.ndarray, values: np.ndarray, rounds: int = 300, decay: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on rows of feature numbers, each feature having one value where it occurs."""
    columns = np.concatenate(rows).astype(np.int64)
    lines = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights, bias = np.ones(len(values)) * 0.1, float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    slope, square, step = np.zeros(len(values) + 1), np.zeros(len(values) + 1), 0.05
    for turn in range(1, rounds + 1):
        z = bias + np.bincount(lines, (weights * values)[columns], len(rows))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(rows)
        change = np.append(np.bincount(columns, error[lines], len(values)) * values + decay * weights / len(values), error.sum())
        slope, square = 0.9 * slope + 0.1 * change, 0.99 * square + 0.01 * change**2
        move = step * (slope / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights * values, bias


def sample_of_labels(spark: SparkSession, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
                     max_rows: int = 12_000) -> DataFrame:
    """At most ``max_rows`` labelled keys, chosen by their hash before any text is read: small enough to broadcast."""
    chosen = labels.where(F.col(label).isin(0, 1)).select(key, label).orderBy(F.xxhash64(key), key).limit(max_rows)
    return F.broadcast(stored(spark, chosen, "toxicity-labels"))


def train(spark: SparkSession, labelled: DataFrame, text: str = "text", label: str = "toxic",
          features: int = 3_000, min_texts: int = 4) -> Model:
    """Fit a model on all rows of ``labelled``, whose number the caller bounds.

    Rows without a label take no part. Without any row of either label every text scores 0.
    """
    sample = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sample = stored(spark, sample.repartition(8), "toxicity-sample")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    empty = Model(np.zeros(1 << BUCKET_BITS, np.float32), -30.0)
    if len(totals) < 2:
        return empty

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for body, toxic in zip(batch["text"], batch["label"], strict=True):
                held[toxic][np.unique(ngram_buckets(body))] += 1
        some = np.flatnonzero(held.sum(0))
        yield pd.DataFrame({"bucket": some, "other": held[0][some], "toxic": held[1][some]})

    held = (sample.mapInPandas(count, "bucket int, other int, toxic int").groupBy("bucket")
            .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(F.col("other") + F.col("toxic") >= min_texts))
    of_toxic, of_other = (F.col("toxic") + 1) / (totals[1] + 2), (F.col("other") + 1) / (totals[0] + 2)
    average = (F.col("toxic") + F.col("other") + 2) / (totals[0] + totals[1] + 4)
    telling = F.abs(of_toxic - of_other) / F.sqrt(average * (1 - average) + 1e-9)
    best = held.select("bucket", F.log(of_toxic / of_other).alias("ratio")).orderBy(telling.desc(), "bucket").limit(features).toPandas()
    if best.empty:
        return empty
    numbers = np.full(1 << BUCKET_BITS, -1, np.int32)
    numbers[best["bucket"]] = np.arange(len(best))

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(numbers[ngram_buckets(body)]) for body in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "features": [f[f >= 0] for f in found]})

    rows = sample.mapInPandas(chosen, "label int, features array<int>").toPandas()
    weights, bias = _fit(rows["features"].tolist(), rows["label"].to_numpy(float), best["ratio"].to_numpy(float))
    model = Model(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    model.weights[best["bucket"]] = weights
    return model


def score_texts(spark: SparkSession, docs: DataFrame, model: Model, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add ``output``, from 0 to 1, for the whole text of every row; a null text scores like an empty one."""
    shared = spark.sparkContext.broadcast(model)  # of a fixed size

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(body) for body in batch], dtype=float)

    return docs.withColumn(output, score(F.col(text)))
