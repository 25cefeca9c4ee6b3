"""Patterns against plain regular expressions, message passing against sums over all labelings, and
the learned field on made-up data that it has not seen.  All addresses and numbers are made up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from verdant.llm.personal_data import KINDS, add_text, added_spans, find_personal_data, learn, learn_from, lesson, passes_luhn, pattern_spans, report
from verdant.llm.skip_chain import Graph, SkipChainField

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and (sum(map(int, digits[::-2])) + sum(int(c) for d in digits[-2::-2] for c in str(2 * int(d)))) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if fits:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


@pytest.fixture(scope="module")
def field():
    rnd = random.Random(8)
    return learn([" ".join(rnd.choice(["one", "two", "Zwei", "trois,", "cuatro."]) for _ in range(60)) for _ in range(800)])


def test_patterns_match_plain_expressions():
    rnd = random.Random(1)
    for alphabet in ("ab@.-_ ", "0129. ", "+0123456789 ()-.", "a0@.+-١é"):
        for _ in range(6000):
            text = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40)))
            assert pattern_spans(text) == plain_spans(text), text
    assert sum(passes_luhn(f"411111111111111{d}") for d in range(10)) == 1


def test_patterns_take_long_texts():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "a@" * 1_000_000, "+1" * 1_000_000, "1." * 1_000_000):
        pattern_spans(text)


def test_message_passing_against_all_labelings():
    rnd = np.random.default_rng(3)
    model = SkipChainField({f"f{i}": i for i in range(5)}, rnd.normal(size=(5, 3)), rnd.normal(size=(3, 3)), np.diag([0.5, 1.0, 1.5]))
    for skip, tolerance in (([], 1e-6), ([(0, 4)], 0.03)):  # a chain is exact, a loop is close
        graph = Graph([[f"f{i}", "unknown"] for i in range(5)], [(i, i + 1) for i in range(4)], skip)
        want = np.zeros((5, 3))
        for labels in itertools.product(range(3), repeat=5):
            score = sum(model.weights[i, y] for i, y in enumerate(labels)) + sum(model.chain[labels[a], labels[b]] for a, b in graph.chain)
            weight = np.exp(score + sum(model.skip[labels[a], labels[b]] for a, b in skip))
            for i, y in enumerate(labels):
                want[i, y] += weight
        assert np.abs(model.probabilities(graph) - want / want.sum(1, keepdims=True)).max() < tolerance


def test_field_finds_what_patterns_miss(field):
    rnd, hits, missed, wrong = random.Random(99), 0, 0, 0
    for _ in range(400):
        text, truth = lesson("The quick brown fox jumps over the lazy dog near the old river bank today", rnd)
        known = pattern_spans(text)
        added = added_spans([text], [known], field)[0]
        for _, a, b in truth:
            if not any(x < b and a < y for _, x, y in known):
                found = any(x < b and a < y for _, x, y in added)
                hits, missed = hits + found, missed + (not found)
        wrong += sum(not any(x < b and a < y for _, x, y in truth) for _, a, b in added)
    assert hits / (hits + missed) > 0.8 and wrong / max(hits, 1) < 0.1, (hits, missed, wrong)


def test_a_short_mention_counts_only_beside_the_full_number(field):
    def added(text):
        return [(k, text[a:b]) for k, a, b in added_spans([text], [pattern_spans(text)], field)[0]]

    far = " and so on" * 300
    assert added(f"Ring +1 (788) 555-0037 today{far} or 555-0037 later") == [("phone", "555-0037")]
    assert added(f"Ring us today{far} or 555-0037 later") == []
    assert added("On 2024-05-17 at 12:30 it cost 1,250.00") == []


def test_report_and_odd_rows(spark, field):
    texts = [None, "", "no data", "é𝄞 a.b@c.de, 1.2.3.4 and +1 (788) 555-0037", "4111 1111 1111 1111", "x[at]example.com", "1 " * 5000]
    rows = list(enumerate(texts)) + [(None, texts[4]), (4, texts[4])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans", "2 AS key")
    out = report(find_personal_data(df, field)).collect()
    assert len(out) == len(rows)
    for r in out:
        text = next(t for k, t in rows if k == r.doc_id) or ""
        base = plain_spans(text)
        written = [f"{k}:{a}:{b}" for k, a, b in base]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in base) for k in KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(filter(None, r.spans.split(","))) >= set(written)
    assert next(r.spans for r in out if r.doc_id == 5) == "email:0:16"
    assert find_personal_data(df.limit(0), field).count() == 0


def test_learning_takes_each_text_once_and_empty_tables(spark):
    df = spark.createDataFrame([("same 12 text",)] * 40 + [("other",), (None,)], "text string")
    assert learn_from(df, max_texts=2).names and learn_from(df.limit(0)).names


def test_nodes_are_linked_within_a_text_only():
    graph = Graph()
    add_text(graph, "555-0037 x 555-0037 555-0037")
    add_text(graph, "555-0037")
    assert graph.skip == [(0, 1), (1, 2)] and graph.chain == [(1, 2)]
