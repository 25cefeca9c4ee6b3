"""The clause grammar on made-up sentences, and a learned model on held-out texts made for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from verdant.llm.toxicity import PATTERNS, TOXIC_FROM, ClauseReader, ToxicityModel, drop_toxic, fit_toxicity, matched_clauses, score_toxicity


def patterns(text):
    return {p: n for p, n in zip(PATTERNS, ClauseReader(("blork",)).counts(text)) if n}


def test_clauses():
    # Sentences made up for the test.
    assert patterns("You are an idiot") == {"aimed insult": 1}
    assert patterns("What a stupid, stupid film") == {"insult": 2}
    assert patterns("You are not an idiot. Blorkish!") == {"governed": 1, "insult": 1}
    assert patterns("She said he was a loser") == {"governed": 1}
    assert patterns("I will kill you") == {"threat": 1}
    assert patterns("I will kill the process; you wait") == {}
    assert patterns("You: a moron") == {"insult": 1}
    assert patterns("idiotic") == {"insult": 1} and patterns("xidiot") == {}
    assert patterns("") == patterns(None) == patterns("a calm day") == {}


def plain_clauses(symbols):
    """The same patterns by searches in each clause: g stands for a governed insult."""
    told = re.sub("(R[^EBQ]*Q)([^QB]*)", lambda m: m[1] + m[2].replace("I", "g").replace("T", ""), symbols[::-1])[::-1]
    found = Counter()
    for clause in re.split("[EB]", told):
        ruled = re.search("[NR]", clause)
        at = ruled.start() if ruled else len(clause)
        clause = re.sub("[NRQ]", "", clause[:at] + clause[at:].replace("I", "g").replace("T", ""))
        found["governed"] += clause.count("g")
        found["threat"] += len(re.findall("T[IgT]*Y", clause))
        for i, symbol in enumerate(clause):
            if symbol == "I":
                found["aimed insult" if re.search("(YJ*|T)$", re.sub("[Ig]", "", clause[:i])) else "insult"] += 1
    return +found


def test_grammar_matches_searches_in_clauses():
    rnd = random.Random(8)
    for _ in range(20000):
        symbols = "".join(rnd.choices("ITYNRJQEB", [5, 3, 4, 1, 1, 2, 2, 1, 1], k=rnd.randint(0, 14)))
        assert Counter(matched_clauses(list(symbols))) == plain_clauses(symbols), symbols


@pytest.mark.parametrize("text,toxic", [
    # Sentences made up for the test.
    ("The word idiot has a long history.", False),
    ("What a stupid film.", False),
    ("I will kill the process and call you.", False),
    ('"You are an idiot," she said.', False),
    ("“He is scum. You are a moron!” he wrote.", False),
    ('"You idiot!" That was all.', True),
    ("You are stupid and worthless.", True),
    ("I will kill you.", True),
])
def test_default_weights_judge_clauses(spark, text, toxic):
    score = score_toxicity(spark.createDataFrame([(text,)], "text string"), ToxicityModel()).first().score
    assert (score >= TOXIC_FROM) == toxic, score


def made_corpus():
    """Clean and toxic texts in an invented language, the latter with words of two invented stems."""
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice(["ba", "do", "ki", "lu", "me", "ra"]) for _ in range(rnd.randint(1, 4)))
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        words = [word() for _ in range(rnd.randint(5, 80))]
        for _ in range(rnd.randint(1, 5) if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(["zork", "quib"]) + word())
        rows.append((i, " ".join(words), "x", int(toxic)))
    return rows


def test_learned_stems_find_held_out_texts(spark):
    rows = made_corpus() + [(None, "zorkba", "x", 1), (5000, None, "x", 0), (5001, "", "x", 0), (5002, "zorkba " * 20000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id % 3 != 1 AND doc_id < 5000")
    model = fit_toxicity(docs.drop("toxic"), labels.union(labels))
    assert set(model.stems) == {"zork", "quib"}
    scored = score_toxicity(docs, model)
    wrong = scored.where((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count()
    assert wrong == 0 and scored.where("score BETWEEN 0 AND 1").count() == len(rows)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.toxic for r in kept.collect()} == {0}
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_stems_are_learned_under_a_shared_page_template(spark):
    # Texts made up for the test: pages of one site, and near copies of one toxic text.
    header, footer = "home news forum members search help contact " * 2, " imprint privacy terms cookies sitemap archive feedback" * 2
    rows = [(i, header + text + footer, toxic) for i, text, _, toxic in made_corpus()]
    rows += [(1000 + i, f"{i} " + "a quite harmless wombat met many other friendly animals near the old river " * 3 + f"zorkba {i}", 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).stems) == {"zork", "quib"}


def test_without_labels_the_seed_words_decide(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, "a fine day")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model == ToxicityModel()
    assert [r.doc_id for r in drop_toxic(docs, model).collect()] == [2]
