"""Each operator applied to its whole table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    bpe_lexicon,
    html_text,
    identifiers,
    jaccard_join,
    line_frequency,
    sharding,
    source_mix,
    topk_search,
    toxicity,
    url_reputation,
    winnowing,
)

#: What editors decided about hosts and sections of them.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _hex_digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url: host rules first, host reputation elsewhere."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_reputation.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    The likeness of the copy shows how much of an edit the fingerprint survives,
    that of the next document how often unrelated texts look alike.
    """
    docs = _table(spark, data_dir, "documents").where("doc_id is not null").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    # Of the next document only as much moves as the edit takes.
    order = winnowing.cyclic_neighbours(spark, docs, "doc_id").join(docs.select("doc_id", half.alias("taken")), "doc_id")
    following = docs.join(order.select(F.col("next_key").alias("doc_id"), F.col("doc_id").alias("before"), "taken"), "doc_id")
    following = winnowing.winnow(following.withColumnRenamed("text", "next_text"), "next_text", "next_fingerprint").select(
        F.col("before").alias("doc_id"), F.left("next_text", "taken").alias("next_text"),
        F.array_distinct(F.col("next_fingerprint.hash")).alias("next_hashes"))
    edited = F.concat(F.left(F.col("text"), F.char_length("text") - half), F.col("next_text"))
    rows = winnowing.winnow(docs.join(following, "doc_id").withColumn("edited", edited).drop("next_text"))
    rows = winnowing.winnow(rows, "edited", "edited_fingerprint")
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["hash"], s["position"])), " ")
    following_print = F.transform("next_hashes", lambda h: F.struct(h.alias("hash")))
    return rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), _hex_digest(F.col("edited")).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"), as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        winnowing.likeness(F.col("fingerprint"), following_print).alias("near_next"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at target weights takes of every document."""
    rows = source_mix.plan_documents(spark, _table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "shards")


def personal_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of emails, IP addresses, card and phone numbers in every document."""
    rows = identifiers.find_identifiers(spark, _table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    in_order = F.concat(*[F.array_sort(of_kind(F.concat("known", "learnt"), kind)) for kind in identifiers.KINDS])
    counts = [F.size(of_kind("known", kind)).cast("long").alias(f"n_{kind}") for kind in identifiers.KINDS]
    return rows.select("doc_id", *counts, _hex_digest(joined(F.col("known"))).alias("base_sha256"),
                       joined(in_order).alias("spans"), F.size("learnt").cast("long").alias("n_learnt"))


def without_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many of its source's documents repeat."""
    docs = _table(spark, data_dir, "documents")
    return line_frequency.drop_boilerplate(spark, docs).select("doc_id", "source", "text", "lines_dropped")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"), output="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """A model learnt from a bounded sample of the labelled documents that are not held out."""
    labels = toxicity.sample_of_labels(spark, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.train(spark, docs.select("doc_id", "text").join(labels, "doc_id"))


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rows = toxicity.score_texts(spark, docs, toxicity_model(spark, docs, data_dir), output="score")
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word runs, directly or over others."""
    return jaccard_join.near_duplicate_groups(spark, _table(spark, data_dir, "documents"), n=4, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = _table(spark, data_dir, "embeddings").where(topk_search.usable(F.col("embedding"))).select(
        "vec_id", topk_search.quantized(F.col("embedding")).alias("embedding"))
    return topk_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again; by default with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = bpe_lexicon.round_trip(spark, _table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return rows.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       _hex_digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
                       _hex_digest(F.col("decoded")).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard of nearly equal bytes that every document goes to, and its place there."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", sharding.row_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.deal_to_shards(spark, docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
