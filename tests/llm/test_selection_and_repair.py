"""Shards, hard negatives and conversation repair against plain versions, on rows the tests build."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from stockflow.llm import conversation_repair as cr
from stockflow.llm import hard_negatives, sharding


def corpus(spark, texts):
    """Documents with two more columns, whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, place string, shard int")


def test_shards_are_equal_whole_and_gapless(spark):
    rng = random.Random(1)
    texts = ["w" * rng.randint(0, 200) + str(i) for i in range(3000)] + ["copy " * 20] * 1500 + ["pair " * 9] * 2 + [None, "", "é" * 5000]
    table = corpus(spark, texts)
    rows = sharding.deal_to_shards(spark, table, 7, task_bytes=20_000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts))) and rows[0]["place"] == "x"
    size = {i: len((t or "").encode()) + 8 for i, t in enumerate(texts)}
    shards = [[r for r in rows if r["shard"] == s] for s in range(7)]
    load = [sum(size[r["doc_id"]] for r in shard) for shard in shards]
    assert max(load) - min(load) <= 2 * max(size.values())
    assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in shards)
    # Equal texts part only where a shard's size demands it.
    assert len({r["shard"] for r in rows if texts[r["doc_id"]] == "pair " * 9}) == 1
    again = sharding.deal_to_shards(spark, table.repartition(5), 7, task_bytes=20_000).collect()
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in rows} == {r["doc_id"]: (r["shard"], r["slot"]) for r in again}


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = sharding.deal_to_shards(spark, corpus(spark, ["same text"] * 900 + [f"own {i:05d}" for i in range(300)]), 6)
    counts = [r["count"] for r in rows.groupBy("shard").count().collect()]
    assert len(counts) == 6 and max(counts) - min(counts) <= 20
    assert sharding.deal_to_shards(spark, corpus(spark, []), 6).count() == 0
    assert {(r["shard"], r["slot"]) for r in sharding.deal_to_shards(spark, corpus(spark, ["one"]), 1).collect()} == {(0, 0)}


def plain_hard_negatives(rows, anchors, positives=5, negatives=3):
    """Every anchor against every row."""
    out = set()
    for a, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, m) for i, m, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(-n, i) for n, i, m in scored if m != label and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, k + 1, i, -p, n) for k, (n, i) in enumerate(inside[:negatives])}
    return out


@pytest.mark.parametrize("per_task", [10_000, 40])
def test_hard_negatives_equal_a_plain_search(spark, per_task):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-6, 9) for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, 1, [0, 0, 0, 0]) for i in range(3)] + [(303, 7, [1, 1, 1, 1])] + [(304 + i, 2, [9, 9, 9, 9]) for i in range(9)]
    odd = [(400, None, [1, 1, 1, 1]), (410, 1, None), (420, 1, [1, None, 1, 1]), (None, 1, [5, 5, 5, 5])]
    table = spark.createDataFrame([(*r, 3) for r in rows + odd], "vec_id long, label int, embedding array<long>, score int")
    got = hard_negatives.mine(spark, table, F.col("vec_id") % 10 == 0, anchors_per_task=per_task // 4, rows_per_task=per_task)
    want = plain_hard_negatives(rows, [r for r in rows if r[0] % 10 == 0])
    assert want and sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert hard_negatives.mine(spark, table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def plain_repair(turns):
    """The cheapest and then least edits of a few turns, out of all combinations."""
    legal = lambda roles: (rest := roles[1:] if roles[:1] == "s" else roles) == "ua" * (len(rest) // 2) and roles != "s"
    best = None
    for edits in itertools.product(["D", "K", "Ru", "Ra"], repeat=len(turns)):
        kept = [(turn.lower() if e == "K" else e[-1], cr.CUT_OFF * turn.isupper() + cr.RELABEL * (e != "K"), i)
                for i, (turn, e) in enumerate(zip(turns, edits, strict=True)) if e != "D"]
        if any(turns[i] in cr.MUST_GO for _, _, i in kept):
            continue
        # At most two insertions in a row can ever help.
        for new in itertools.product(["", "u", "a", "ua", "au"], repeat=len(kept) + 1):
            roles = "".join(n + k[0] for n, k in zip(new, kept)) + new[-1]
            if legal(roles):
                cost = cr.DELETE * edits.count("D") + sum(k[1] for k in kept) + cr.INSERT * sum(map(len, new))
                before = {k[2]: n for n, k in zip(new, kept)}
                # Deletions come before insertions at the same place: the letter is less.
                audit = "".join("I" * len(before.get(i, "")) + e[0] for i, e in enumerate(edits)) + "I" * len(new[-1])
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_repair_is_the_cheapest_and_least():
    rng = random.Random(3)
    letters = cr.INITIALS + cr.INITIALS.upper() + "".join(cr.MUST_GO)
    for length in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3, 3, 4):
        turns = "".join(rng.choice(letters) for _ in range(length))
        edits, _, cost = cr.trace(turns, cr.END, cr.START, True)
        assert (cost, "".join(c for c in "".join(edits) if c.isupper())) == plain_repair(turns), turns


def test_guessed_costs_become_right():
    rng = random.Random(4)
    for _ in range(200):
        turns = "".join(rng.choice("suaoSUA1") for _ in range(rng.randint(0, 12)))
        guess, real = (0, 0, 0, 0), tuple(rng.randint(0, 10) for _ in range(4))
        assert cr.corrected(turns, guess, cr.costs_before(turns, guess), real) == cr.costs_before(turns, real)


def test_conversations_cut_anywhere_are_repaired_alike(spark):
    rng = random.Random(5)
    # Invented turns, many of them damaged on purpose.
    say = lambda: rng.choice(["Yes.", "No!", "And then", "", " \t", f"Number {rng.random()}.", f"Half {rng.random()}"])
    rows = [(1, t, rng.choice(["user", "assistant", "system", "tool"]), say(), "x") for t in range(400)]
    rows += [(c, rng.choice([None, t, t]), rng.choice(["user", "assistant", "system", None]), rng.choice([say(), None]), "x")
             for c in range(2, 40) for t in range(rng.randint(1, 9))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    results = []
    for parts in ("40", "1"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            report, turns = cr.repair(spark, table)
            results.append(({r["conv_id"]: r for r in report.collect()}, sorted(turns.orderBy("conv_id", "place").collect(),
                                                                              key=lambda r: r["conv_id"])))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0][0] == results[1][0] and set(results[0][0]) == {r[0] for r in rows}
    simple = lambda turns: [(r["conv_id"], r["role"], r["text"], r["edit"]) for r in turns]
    assert simple(results[0][1]) == simple(results[1][1])
    for conv, own in itertools.groupby(results[0][1], key=lambda r: r["conv_id"]):
        roles = "".join(r["role"][0] for r in own)
        rest = roles.removeprefix("s")
        assert rest and rest == "ua" * (len(rest) // 2), conv


def test_faults_are_counted_in_order(spark):
    # Invented turns with planted faults.
    rows = [(1, None, "user", "Hi."), (1, 2, "assistant", "Yes"), (1, 2, "assistant", "Yes"), (1, 5, "user", None), (1, 6, "user", "Hi."),
            (2, None, "user", "Hm?"), (3, 1, "user", "A?"), (3, 2, "assistant", "B!  ")]
    report, turns = cr.repair(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got[1] == (2, 1, 2, 1, 2, 10, "DDDDD")
    assert got[2] == (0, 0, 0, 0, 0, 2, "D") and got[3] == (0, 0, 0, 0, 0, 0, "KK")
    assert [(r["role"], r["text"]) for r in turns.where("conv_id = 3").orderBy("place").collect()] == [("user", "A?"), ("assistant", "B!  ")]
    empty, none = cr.repair(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.count() == 0 and none.count() == 0
