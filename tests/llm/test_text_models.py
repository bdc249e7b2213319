"""Page text, toxicity, Jaccard join, top-k search and BPE against plain versions."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockflow.llm import bpe_lexicon, components, html_text, jaccard_join, topk_search, toxicity


def test_main_text_of_a_marked_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <article><h1>Big &amp;  news</h1><p>First <b>bold</b>\n text.<div class="ad">Buy</div><p>No.</p><script>x("</p>")</script>
      <p>Caf&eacute; &lt;b&gt;</p><section id="comments"><p>Reader: no!</p></section></article><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page) == "Big & news\nFirst bold text.\nNo.\nCafé <b>"


def test_main_text_without_an_article():
    story = "".join(f"<p>{'words of the story ' * 8}{i}</p>" for i in range(5))
    menu = "".join(f'<div><a href="/{i}">Link {i}</a></div>' for i in range(8))
    text = html_text.main_text(f"<body>{menu}<div>{story}</div>{menu}<div>All rights reserved</div></body>")
    assert text.count("\n") == 4 and text.startswith("words of") and "Link" not in text and "rights" not in text


def test_last_paragraphs_of_a_long_page_after_an_aside():
    story = "".join(f"<p>{'words of the story ' * 8}{i}</p>" for i in range(200))
    aside = "<aside>" + "<p>Buy this now.</p>" * 6 + "</aside>"
    end = "<p>So they all went home.</p><p>The end</p>"
    text = html_text.main_text(f"<body><div>{story}{aside}{end}</div>{aside}<div>All rights reserved</div></body>")
    assert text.endswith("199\nSo they all went home.\nThe end") and text.count("\n") == 201 and "Buy" not in text


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- open", "<script>never closed", "<div class='x", "plain"])
def test_main_text_of_broken_pages(page):
    assert html_text.main_text(page) in ("", "plain", "<", "<p", "<div class='x")


def test_jaccard_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "  ", "one", "One", "one two", "a b c d e f"]
    for size in (6, 9, 14, 30, 80, 200):
        base = [rng.choice(words) + str(i) for i in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 12))):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size long, signatures string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           jaccard_join.near_duplicate_groups(spark, table, n=4, percent=85).collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(50, 50)], "a long, b long")
    got = dict(map(tuple, components.connected_components(spark, links).collect()))
    assert got == {i: 0 if i <= 20 else 21 for i in range(41)}


@pytest.mark.parametrize("block_rows", [4, 512])
def test_top_k_equals_brute_force(block_rows):
    rng = np.random.default_rng(3)
    ids, vectors = rng.permutation(300), rng.integers(-3, 4, (300, 6)).astype(float)
    scores, found = topk_search.search_blocks(ids[:40], vectors[:40], ids, vectors, 7, block_rows)
    for i in range(40):
        all_scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -all_scores)) if j != i][:7]
        assert found[i].tolist() == ids[best].tolist() and scores[i].tolist() == all_scores[best].tolist()


def test_top_k_on_a_grid_of_tasks(spark):
    rows = [(i, [i % 7, -i % 5]) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    one = topk_search.top_k(table, table.where("vec_id % 20 = 0"), k=3)
    many = topk_search.top_k(table, table.where("vec_id % 20 = 0"), k=3, rows_per_task=20)
    assert sorted(one.collect()) == sorted(many.collect()) and one.count() == 15
    assert topk_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_bpe_equals_the_library_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b \n\n c ", "I'll don't ½ 漢字 👍🏽", "<|endoftext|>x <|endoftext|>", "ab" * 3000, "\x1c \x85 q", " x" * 400]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = bpe_lexicon.decode_ids(spark, bpe_lexicon.encode_texts(spark, table, path), path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for row, text in zip(rows, texts, strict=True):
        assert row["token_ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == (text or "")


def test_bpe_round_trip_equals_its_two_steps(spark):
    texts = ["Plain words, again words.", "", None, "naïve 東京 \U0001f600\n\n  x", "<|endoftext|> tail " * 30]
    table = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    steps = bpe_lexicon.decode_ids(spark, bpe_lexicon.encode_texts(spark, table.drop("decoded"), path), path)
    both = bpe_lexicon.round_trip(spark, table, path)
    assert both.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(both.collect()) == sorted(steps.collect())
    assert [r["decoded"] for r in both.orderBy("doc_id").collect()] == [t or "" for t in texts]


def test_automaton_shares_suffixes_and_keeps_ids():
    words = {w.encode(): i * 3 for i, w in enumerate(["tap", "taps", "top", "tops", "s", "stop"])}
    lexicon = bpe_lexicon.compile_words(words)
    assert bpe_lexicon.look_up(lexicon, [*words, b"ta", b"x", b"tapss"]).tolist() == [*words.values(), -1, -1, -1]
    assert len(lexicon["ends"]) < 12


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for insults.
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.choice(["calm", "river", "stone", "green", "walks"]) for _ in range(30)) + (" grobnak!" if bad else "")
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("", None)]
    model = toxicity.train(spark, spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(text(True)) > 0.7 > 0.3 > model.score(text(False))
    assert 0 <= model.score(None) == model.score("") <= 1
    scored = toxicity.score_texts(spark, spark.createDataFrame(rows, "text string, toxic int"), model)
    assert scored.where("toxicity between 0 and 1").count() == len(rows)
    assert toxicity.train(spark, spark.createDataFrame([], "text string, toxic int")).score("x") < 0.01
