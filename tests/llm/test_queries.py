"""The corpus queries and the pipeline over whole tables with odd rows, against plain versions of their columns."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", "source").collect()
    return sorted(((r["doc_id"], r["text"], r["source"]) for r in rows if r["doc_id"] is not None), key=lambda r: r[0])


def test_urls_are_taken_apart(spark, odd_dir):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).collect()}
    got = queries.judged_urls(spark, odd_dir).collect()
    assert len(got) == spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).count()
    for row in got:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row["page_id"]] or "")
        assert (row["host"], row["path"]) == ((parts[1].lower(), parts[2]) if parts else ("", ""))
        assert row["verdict"] in ("allow", "block")


def test_edited_copies(spark, odd_dir, texts):
    got = {r["doc_id"]: r for r in queries.fingerprint_likeness(spark, odd_dir).collect()}
    assert len(got) == len({t[0] for t in texts})
    if len(got) == len(texts):
        for (doc_id, text, _), (_, following, _) in zip(texts, [*texts[1:], texts[0]], strict=True):
            text, half = text or "", len(text or "") // 2
            assert got[doc_id]["n_chars"] == len(text)
            assert got[doc_id]["edited_sha256"] == sha(text[:len(text) - half] + (following or "")[:half])
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got.values())


def test_mix_sizes_and_shards(spark, odd_dir, texts):
    sizes = sorted((i, len(WORD.findall(t or ""))) for i, t, _ in texts)
    got = queries.mixed_sources(spark, odd_dir).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert sum(r["taken"] for r in got) == pytest.approx(sum(s for _, s in sizes), rel=0.05)
    got = queries.sharded_documents(spark, odd_dir).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == sorted(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in texts)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
}


def test_identifiers_have_their_places(spark, odd_dir, texts):
    got = {r["doc_id"]: r for r in queries.personal_identifiers(spark, odd_dir).collect()}
    for doc_id, text, _ in texts:
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in PLAIN.items()
                 for m in re.finditer(pattern, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert got[doc_id]["base_sha256"] == sha(",".join(spans)), doc_id
        assert set(spans) <= set(got[doc_id]["spans"].split(","))
        assert [got[doc_id][f"n_{kind}"] for kind in PLAIN] == [sum(s.startswith(kind) for s in spans) for kind in PLAIN]


def test_token_ids_and_toxicity(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    got = {r["doc_id"]: r for r in queries.encoded_documents(spark, odd_dir).collect()}
    for doc_id, text, _ in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (got[doc_id]["n_tokens"], got[doc_id]["ids_sha256"]) == (len(ids), sha(",".join(map(str, ids))))
        assert got[doc_id]["decoded_sha256"] == sha(tokenizer.decode(ids, skip_special_tokens=False))
    scores = queries.toxic_documents(spark, odd_dir).collect()
    assert len(scores) == len(texts)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1
               and r["predicted"] == int(r["score"] >= 0.7) for r in scores)


def test_pipeline_stages_take_effect(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, odd_dir).persist()
        assert result.columns == docs.columns, name
        assert result.count() > 0.5 * kept.count(), name
        if name == "near duplicates":
            assert result.select("text").where("text like '% % % % % %'").distinct().count() == result.where("text like '% % % % % %'").count()
        kept = result
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, odd_dir)
    assert tokens.count() == kept.count() and tokens.where("not round_trip").count() == 0
    empty = corpus_pipeline.STAGES[2][1](spark, docs.limit(0), odd_dir)
    assert empty.count() == 0 and empty.columns == docs.columns
