"""Turn raw documents into a tokenized, mixed training corpus, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its result
is written and read again before the next stage, so a lost executor or a later
failure never costs an earlier stage. All stages but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import bpe_lexicon, jaccard_join, line_frequency, queries, source_mix, toxicity
from stockflow.llm.scratch import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones calls toxic."""
    model = queries.toxicity_model(spark, docs, data_dir)
    return toxicity.score_texts(spark, docs, model, output="_score").where("_score < 0.7").drop("_score")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that many of a source's documents repeat."""
    rows = line_frequency.drop_boilerplate(spark, docs)
    return rows.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near duplicates."""
    groups = jaccard_join.near_duplicate_groups(spark, docs)
    copies = stored(spark, groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights: documents may repeat, or be left out."""
    return source_mix.mix_documents(spark, docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = bpe_lexicon.round_trip(spark, docs.select("doc_id", "source", "text"), vocabulary)
    return rows.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
