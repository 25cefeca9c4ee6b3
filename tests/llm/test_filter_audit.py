"""The filter audit against plain filtering, document by document, in every order."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from verdant.llm.filter_audit import audit_orders, failure_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failing(docs):
    """The filters that each document fails, in plain Python."""
    out = {}
    for key, source, text in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if any((t or "") == text and k < key for k, _, t in docs):
            fails.add("E")
        out[key] = fails
    return out


def plain(docs, labels):
    fails = failing(docs)
    good = {k for k, q, _ in labels if q == 1}
    toxic = {k for k, _, t in labels if t == 1}
    parts = defaultdict(list)
    for key, source, _ in docs:
        parts[source or ""].append(key)
    rows, shapley = [], Counter()
    for part, keys in parts.items():
        for order in permutations("ABCDE"):
            left = set(keys)
            for step, f in enumerate(order, 1):
                bad = {k for k in keys if f in fails[k]}
                removed = left & bad
                shapley[part, f] += len(removed)
                rows.append((part, "".join(order), step, len(left - bad), len(removed), len(bad - left), sum(fails[k] == {f} for k in keys), len(removed & good), len(removed & toxic)))
                left -= bad
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


def audit(spark, docs, labels):
    docs = spark.createDataFrame(docs, "doc_id long, source string, text string").selectExpr("*", "1 AS words", "'x' AS body", "0 AS hash", "2 AS failed")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {tuple(r) for r in audit_orders(failure_counts(docs, labels), list("ABCDE")).collect()}


def test_every_order_matches_plain_filtering(spark):
    rnd = random.Random(2)
    texts = [None, "", " ", "A B", "a" * 50, "é " * 250, "x\x0by\x1cz"]
    for _ in range(60):
        n = rnd.choice([5, 150, 199, 200, 260])
        words = [f"{rnd.choice(['w', 'W', 'w', 'ü', '#', 'x|'])}{rnd.randint(0, rnd.choice([3, 90, 900]))}" for _ in range(n)]
        texts.append(rnd.choice([" ", "\n", " \t"]).join(w.replace("#", rnd.choice("#w")) for w in words))
    docs = [(k, rnd.choice(["a", "b", None, ""]), rnd.choice(texts)) for k in rnd.sample(range(-50, 500), 250)]
    labels = [(k, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for k in rnd.sample(range(-50, 500), 300)]
    assert audit(spark, docs, labels) == plain(docs, labels)


def test_one_text_in_most_documents(spark):
    docs = [(k, "s", "same text" if k % 3 else f"text {k}") for k in range(3000)]
    got = {r for r in audit(spark, docs, []) if r[1] == "EABCD" and r[2] == 1}
    assert [r[4] for r in got] == [1999]


def test_odd_tables(spark):
    assert audit(spark, [], [(1, 1, 1)]) == set()
    # Repeated rows are one document; rows without a key are documents of their own and no copies.
    docs = [(1, "s", "t"), (1, "s", "t"), (None, "s", "t"), (None, "s", "t")]
    first = [r for r in audit(spark, docs, [(1, 1, 0), (1, 1, 0), (None, 1, 1)]) if r[1] == "AEBCD" and r[2] == 1]
    assert [r[3:8] for r in first] == [(0, 3, 0, 3, 1)]
