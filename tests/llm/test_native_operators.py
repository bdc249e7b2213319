"""URL reputation, fingerprints, source mix, identifiers and boilerplate lines on rows the tests build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockflow.llm import identifiers, line_frequency, source_mix, url_reputation, winnowing

DOCS = "doc_id long, text string, source string, holding long, lines string"


def docs(spark, rows):
    """Documents with two more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, source, 7, "x") for i, text, source in rows], DOCS)


def test_url_rules_and_host_reputation(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x", "http://a.example.net/de/1", "http://b.net", "https://notnet/x#y"]
    urls += [f"http://bad.net/{i}" for i in range(30)] + ["http://bad.net", "http://fine.org/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_reputation.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(6)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"),
        ("a.example.net", "/de/1", "net/"), ("b.net", "", None), ("notnet", "/x", None)]
    assert got[2]["verdict"] == "allow" and got[3]["verdict"] == "block"
    # No rule fits a url without a path, but the host's other pages are all blocked.
    assert got[36]["rule"] is None and got[36]["verdict"] == "block" and got[37]["verdict"] == "allow"
    assert url_reputation.judge_urls(pages.limit(0), rules).count() == 0


def test_hosts_full_of_spam_urls_are_blocked_without_a_rule(spark):
    urls = [f"http://free-bets.example.com/{i}" for i in range(20)]
    urls += [f"http://shop.example.com/{'cheap-pills' if i % 3 else 'about'}/{i}" for i in range(60)]
    urls += [f"http://news.example.com/{'sport/betting' if i == 0 else 'abettor/address'}/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_reputation.judge_urls(pages, {})
    verdicts = {(r["host"], r["verdict"]) for r in rows.select("host", "verdict").distinct().collect()}
    assert verdicts == {("free-bets.example.com", "block"), ("shop.example.com", "block"), ("news.example.com", "allow")}
    assert {r["verdict"] for r in url_reputation.judge_urls(pages, {}, bad_words=()).collect()} == {"allow"}


def test_shrinkage_follows_the_parent(spark):
    rows = [("a.x.com", 1)] * 40 + [("b.x.com", 1)] + [("c.y.com", 0)] * 40 + [("d.y.com", 1)] + [("e.y.com", None)]
    rates = {r["host"]: r["bad_rate"] for r in url_reputation.host_reputation(
        spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert rates["b.x.com"] > rates["d.y.com"] > rates["c.y.com"]
    assert rates["e.y.com"] < 0.5


def plain_winnow(tokens, k, w):
    grams = [tuple(tokens[i:i + k]) for i in range(max(1, len(tokens) - k + 1))] if tokens else []
    return grams, [range(i, min(i + w, len(grams))) for i in range(max(1, len(grams) - w + 1))] if grams else []


def test_tokens_are_those_of_the_pattern(spark):
    texts = ["a漢b  漢漢 " + "x" * 40 + "漢\t\n y z\r\f\x0b😀é", "", " ", None, "a" * 16, "a" * 17 + " b", "\u00a0 c"]
    rows = docs(spark, [(i, t, "s") for i, t in enumerate(texts)]).select(
        winnowing.tokens_of(F.col("text")).alias("got"),
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(winnowing.TOKEN), F.lit(0)).alias("want")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


def test_winnowing_keeps_one_position_per_window(spark):
    texts = ["", None, "one", "a b c d e f g h i j k l m n", "x " * 50, "漢字仮名交じり文の例です", "a b c d e"]
    rows = winnowing.winnow(docs(spark, [(i, t, "s") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [len(r["fingerprint"]) for r in rows[:3]] == [0, 0, 1]
    for row, text in list(zip(rows, texts, strict=True))[3:]:
        tokens = text.split() if text.isascii() else list(text)
        _, windows = plain_winnow(tokens, 4, 4)
        places = {s["position"] for s in row["fingerprint"]}
        assert all(places & set(window) for window in windows)
    repeated = [s["position"] for s in rows[4]["fingerprint"]]
    assert repeated == list(range(3, 47))  # of equal hashes, the last of every window


def test_likeness_and_neighbours(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    rows = winnowing.winnow(docs(spark, [(1, shared + " a b c d e f", "s"), (2, "z y x " + shared, "s")])).alias("l")
    pair = rows.join(rows.alias("r"), F.expr("l.doc_id < r.doc_id"))
    assert pair.select(winnowing.likeness(F.col("l.fingerprint"), F.col("r.fingerprint"))).first()[0] > 0.5
    keys = spark.createDataFrame([(i,) for i in (5, 1, None, 9, 5, 3)], "doc_id long").repartition(3)
    assert {tuple(r) for r in winnowing.cyclic_neighbours(spark, keys, "doc_id").collect()} == {(1, 3), (3, 5), (5, 9), (9, 1)}


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90), ("c", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5: "a" stops at 30 and "c" at 0; the rest goes 2 to 5.
    assert got["a"] == 30 and got["c"] == 0
    assert got["b"] == pytest.approx(170 * 2 / 7) and got[None] == pytest.approx(170 * 5 / 7)


def test_mix_meets_targets_and_repeats_rows(spark):
    rows = [(i, "w " * (1 + i * 37 % 50), ["a", "b", "b", None][i % 4]) for i in range(400)] + [(900, None, "a"), (901, "", "b")]
    table = docs(spark, rows)
    plan = source_mix.plan_documents(spark, table).collect()
    assert len(plan) == len(rows) and all(len(r["shards"]) == r["copies"] <= 3 for r in plan)
    taken = sum(r["copies"] * r["size"] for r in plan)
    assert taken == pytest.approx(sum(r["size"] for r in plan), rel=0.01)
    again = source_mix.plan_documents(spark, table.repartition(5)).collect()
    assert {r["doc_id"]: r["shards"] for r in plan} == {r["doc_id"]: r["shards"] for r in again}
    mixed = source_mix.mix_documents(spark, table)
    assert mixed.columns == table.columns
    assert mixed.count() == sum(r["copies"] for r in plan)
    assert source_mix.plan_documents(spark, table.limit(0)).count() == 0


def test_every_partition_of_a_mix_holds_one_shard(spark):
    table = docs(spark, [(i, f"{i} word " * (i % 9 + 1), "abc"[i % 3]) for i in range(3000)])
    shards = {r["doc_id"]: sorted(r["shards"]) for r in source_mix.plan_documents(spark, table).collect()}
    for task_words, partitions in ((10**9, 16), (600, None)):
        mixed = source_mix.mix_documents(spark, table, task_words=task_words)
        there = {}
        for r in mixed.select("doc_id", F.spark_partition_id().alias("part")).collect():
            there.setdefault(r["part"], []).append(r["doc_id"])
        assert len(there) == partitions or (partitions is None and len(there) > 32)
        # Some shard took every document of a partition.
        assert all(set.intersection(*(set(shards[i]) for i in ids)) for ids in there.values())


def test_accepted_values_teach_new_patterns(spark):
    # All addresses are made up for the test. "mail me" is learnt from known addresses, "write to" only from those it reveals.
    rows = [(i, f"mail me: user{i}@mail.example.com", "s") for i in range(9)]
    rows += [(20 + i, f"mail me: hidden{i} [at] mail.example.com", "s") for i in range(4)]
    rows += [(30 + i, f"write to: hidden{i} [at] mail.example.com", "s") for i in range(4)]
    rows += [(40, "write to: stranger [at] mail.example.com", "s"), (41, "mail me: 1234 5678 9012 3456", "s")]
    got = {r["doc_id"]: r["learnt"] for r in identifiers.find_identifiers(spark, docs(spark, rows)).collect()}
    assert [s["value"] for s in got[40]] == ["stranger [at] mail.example.com"]
    assert got[41] == []  # sixteen digits with a wrong check digit


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([("a", 101), ("b", 7), (None, 0)], "source string, draws long")
    rows = source_mix.split_quotas(quotas, levels=3).collect()
    assert sum(r["draws"] for r in rows if r["source"] == "a") == 101
    assert sum(r["draws"] for r in rows if r["source"] == "b") == 7
    by_shard = [sum(r["draws"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(by_shard) - min(by_shard) <= 1 and all(r["draws"] >= 0 for r in rows)


def test_identifiers_known_and_learnt(spark):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"é mail me: user{i}@mail.example.com or call +1 (555) 010-00{i:02d} now", "s") for i in range(10)]
    rows += [(20, "mail me: someone [at] mail.example.com today", "s"), (21, "999.1.1.1 1.2.3.4.5.6.7.8", "s"),
             (22, "4111 1111 1111 1111 and 4111 1111 1111 1112", "s"), (23, None, "s"), (24, "9" * 20_000 + "a" * 20_000, "s")]
    got = {r["doc_id"]: r for r in identifiers.find_identifiers(spark, docs(spark, rows)).collect()}
    spans = lambda i, column="known": [(s["kind"], rows_text(rows, i)[s["start"]:s["end"]]) for s in got[i][column]]
    assert spans(3) == [("email", "user3@mail.example.com"), ("phone", "+1 (555) 010-0003")]
    assert spans(20, "learnt") == [("email", "someone [at] mail.example.com")] and not got[20]["known"]
    assert spans(21) == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans(22) == [("card", "4111 1111 1111 1111")]  # the other fails its check digit
    assert got[23]["known"] == got[24]["known"] == []


def rows_text(rows, key):
    return next(text for i, text, _ in rows if i == key)


def test_boilerplate_lines_by_site(spark):
    rows = [(i, f"menu\nstory {i}\n\nend", "a") for i in range(20)] + [(50 + i, f"menu\ntale {i}", None) for i in range(3)]
    rows += [(70, None, "a"), (71, "", "a"), (72, "menu\nend", "a")]
    table = docs(spark, rows)
    got = {r["doc_id"]: r for r in line_frequency.drop_boilerplate(spark, table).collect()}
    assert len(got) == len(rows)
    assert got[3]["text"] == "story 3\n" and got[3]["lines_dropped"] == 2
    assert got[51]["text"] == "menu\ntale 1"  # too few pages to tell
    assert got[70]["text"] is None and got[71]["text"] == "" and got[72]["text"] == ""
    assert got[3]["holding"] == 7


def test_copies_of_a_text_are_not_boilerplate(spark):
    article = [f"line {i} of the article" for i in range(12)]
    rows = [(i, f"menu\nstory {i}", "a") for i in range(40)]
    rows += [(100 + i, "\n".join(article), "a") for i in range(20)]
    # Copies with one edited line each are different texts.
    edited = [[f"part {i} of the report" if i != j else f"edit {j}" for i in range(12)] for j in range(12)]
    rows += [(200 + j, "\n".join(lines), "a") for j, lines in enumerate(edited)]
    got = {r["doc_id"]: r["text"] for r in line_frequency.drop_boilerplate(spark, docs(spark, rows)).collect()}
    assert got[3] == "story 3"
    assert all(got[100 + i] == "\n".join(article) for i in range(20))
    left = [line for j in range(12) for line in got[200 + j].split("\n")]
    assert sorted(left) == sorted([f"part {i} of the report" for i in range(12)] + [f"edit {j}" for j in range(12)])


def test_long_passages_on_few_pages_stay_once(spark):
    passage = "This passage stands word for word in six of many stories."
    rows = [(i, f"Yes.\nstory {i}\nend {i}" if i % 20 else f"story {i} has its own words\nYes.\n{passage}\nend {i} has its own words, too", "a")
            for i in range(120)]
    rows += [(200 + i, f"tale {i}", "a") for i in range(1200)]
    got = {r["doc_id"]: r["text"] for r in line_frequency.drop_boilerplate(spark, docs(spark, rows)).collect()}
    assert sum(passage in text for text in got.values()) == 1
    assert sum("Yes." in text for text in got.values()) == 120
    assert all(f"story {i}" in got[i] and f"end {i}" in got[i] for i in range(120))
