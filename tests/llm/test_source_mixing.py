"""Source mixing against a plain recursive budget and a plain walk through each leaf's order."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from verdant.llm.source_mixing import SHORT_BY, mix_sources, share_budget, word_count


def plain_budget(tokens, weights, total, epochs, caps={}):
    """Budget of each leaf path: fill shares, hand what is left to siblings, top down."""
    room = {p: caps.get(p, t * epochs) * all(weights.get("/".join(p[: i + 1]), 1.0) > 0 for i in range(len(p))) for p, t in tokens.items()}

    def split(prefix, budget, leaves):
        if len(prefix) == len(next(iter(leaves))):
            return {prefix: budget}
        groups = defaultdict(list)
        for p in leaves:
            groups[p[: len(prefix) + 1]].append(p)
        caps = {g: sum(room[p] for p in ps) for g, ps in groups.items()}
        w = {g: weights.get("/".join(g), 1.0) for g in groups}
        given, open_ = {g: 0.0 for g in groups}, {g for g in groups if caps[g] > 0}
        left = budget
        while open_ and left > 1e-9:
            unit = min(min((caps[g] - given[g]) / w[g] for g in open_), left / sum(w[g] for g in open_))
            for g in open_:
                given[g] += unit * w[g]
            left -= unit * sum(w[g] for g in open_)
            open_ = {g for g in open_ if caps[g] - given[g] > 1e-9}
        return {k: v for g, ps in groups.items() for k, v in split(g, given[g], ps).items()}

    return split((), min(total, sum(room.values())), list(tokens))


@pytest.mark.parametrize("total,epochs", [(500, 1), (2500, 1), (5000, 2), (10**6, 3), (0, 1)])
def test_budgets_match_recursion(spark, total, epochs):
    rnd = random.Random(total)
    tokens = {(a, b, c): rnd.choice([0, 10, 100, 400]) for a in "xyz" for b in "de" for c in "pqr" if rnd.random() < 0.8}
    weights = {"x": 3.0, "y": 0.5, "x/d": 2.0, "z/e": 0.0, "x/d/p": 5.0, "y/d/q": 0.1}
    leaves = spark.createDataFrame([(*p, t) for p, t in tokens.items()], "a string, b string, c string, tokens long")
    got = {(r.a, r.b, r.c): r.budget for r in share_budget(leaves, ["a", "b", "c"], weights, F.lit(total), epochs).collect()}
    want = plain_budget(tokens, weights, total, epochs)
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) <= 1 for p in want), (got, want)


ROWS = [(i, "w " * (i % 37), "ab"[i % 7 == 0], f"s{i % 3}", 1) for i in range(900)]
# Odd rows: NULLs, repeats, an empty and a very long text.
ROWS += [(None, "one two", None, None, 1), (None, None, "a", "s1", 1), (5, "w " * 5, "a", "s2", 1), (901, "", "b", "s0", 1), (902, "w " * 30000, "b", "s9", 1)]
SCHEMA = "doc_id long, text string, lang string, source string, tokens int"
LEVELS = {"lang": "lang", "source": "source"}


def plain_choice(spark, rows, weights, total, seed, epochs=1):
    """(doc_id, text) of the chosen readings, by a walk through each leaf's order."""
    cost = lambda r: len((r[1] or "").split())
    df = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(rows)], "i int, doc_id long, text string")
    identity = "CASE WHEN doc_id IS NULL THEN xxhash64(text) ELSE xxhash64(doc_id) END"
    order = [{r.i: r.o for r in df.selectExpr("i", f"xxhash64({seed}, {e}, {identity}) AS o").collect()} for e in range(epochs)]
    leaves = defaultdict(list)
    for i, r in enumerate(rows):
        leaves[r[2] or "", r[3] or ""].append(i)
    have = {leaf: sum(cost(rows[i]) for i in ids) for leaf, ids in leaves.items()}

    def walk(leaf, budget):
        whole = int(budget // have[leaf]) if have[leaf] else 0
        chosen, used = list(leaves[leaf]) * whole, whole * have[leaf]
        if used < budget:
            places = defaultdict(list)
            for i in leaves[leaf]:
                places[order[whole][i]].append(i)
            for _, ids in sorted(places.items()):
                size = sum(cost(rows[i]) for i in ids)
                if used + size > budget and used + size - budget >= budget - used:
                    break
                chosen += ids
                used += size
                if used > budget:
                    break
        return chosen, used

    budgets = {leaf: int(b + 1e-6) for leaf, b in plain_budget(have, weights, total, epochs).items()}
    caps = {leaf: used if used < b * (1 - SHORT_BY) else None for leaf, b in budgets.items() for used in [walk(leaf, b)[1]]}
    budgets = plain_budget(have, weights, total, epochs, {leaf: c for leaf, c in caps.items() if c is not None})
    return Counter((rows[i][0], rows[i][1]) for leaf, b in budgets.items() for i in walk(leaf, int(b + 1e-6))[0])


@pytest.mark.parametrize("weights,total,seed,epochs", [({"a": 1.0, "b": 1.0}, 9000, 3, 1), ({"a/s1": 4.0}, 5000, 4, 1), ({"b": 100.0}, 20000, 5, 2), ({}, 40, 6, 1)])
def test_a_plain_walk_chooses_the_same_documents(spark, weights, total, seed, epochs):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = mix_sources(df, LEVELS, weights, total_tokens=total, seed=seed, max_epochs=epochs)
    assert out.columns == [*df.columns, "_epoch"]
    assert Counter((r.doc_id, r.text) for r in out.collect()) == plain_choice(spark, ROWS, weights, total, seed, epochs)


def test_what_a_long_document_leaves_goes_to_other_sources(spark):
    rows = [(i, "w " * (3 if i % 2 else 5), "a", "s0", 1) for i in range(1000)] + [(5000, "w " * 30000, "a", "s1", 1)]
    out = mix_sources(spark.createDataFrame(rows, SCHEMA), LEVELS, {}, total_tokens=3000, seed=1).collect()
    assert {r.source for r in out} == {"s0"} and abs(sum(len(r.text.split()) for r in out) - 3000) <= 3


def test_clashing_names(spark):
    df = spark.createDataFrame([(i, "w " * 5, "a", i, 7) for i in range(20)], "doc_id long, text string, _mix0 string, _mix_whole long, _epoch int")
    out = mix_sources(df, {"lang": "_mix0"}, {}, share=0.5)
    assert out.columns == df.columns and out.where("_epoch = 0 AND _mix_whole = doc_id AND _mix0 = 'a'").count() == 10


def test_scarce_sources_are_read_again_and_all_can_be_taken(spark):
    df = spark.createDataFrame(ROWS[:900], SCHEMA)
    everything = mix_sources(df, LEVELS, {}, share=1.0, seed=1)
    assert Counter(map(tuple, everything.drop("_epoch").where("text != ''").collect())) == Counter(r for r in ROWS[:900] if r[1])
    twice = mix_sources(df, LEVELS, {"b": 100.0}, total_tokens=8000, seed=1, max_epochs=2).collect()
    epochs = Counter((r.lang, r._epoch) for r in twice)
    assert epochs["b", 1] > 0 and max(Counter((r.doc_id, r._epoch) for r in twice).values()) == 1
    assert {r._epoch for r in twice} <= {0, 1}


def test_empty_table(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).where("doc_id < 0")
    assert mix_sources(df, LEVELS, {"a": 2.0}, share=0.5).count() == 0


def test_word_count(spark):
    df = spark.createDataFrame([(" a  b\x0bc\n",), ("",), (None,), (" x",)], "text string")
    assert [r[0] for r in df.select(word_count(F.col("text"))).collect()] == [3, 0, 0, 1]
