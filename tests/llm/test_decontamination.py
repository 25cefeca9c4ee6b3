"""Leaks planted in invented prose, verbatim and reworded, against clean texts; LCS against the table method."""

import random

from verdant.llm.decontamination import common_subsequence, drop_leaks, find_leaks, mark_leaks


def plain_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_subsequence():
    rnd = random.Random(1)
    for _ in range(200):
        a, b = ([rnd.choice("abcd") for _ in range(rnd.randint(0, 30))] for _ in range(2))
        places = {}
        for i, w in enumerate(a):
            places[w] = places.get(w, 0) | 1 << i
        assert common_subsequence(places, len(a), b) == plain_lcs(a, b)


def prose(rnd, n):
    """Invented words; short ones are frequent, long ones rare."""
    return ["".join(rnd.choice(["an", "be", "co", "di", "er", "fu", "go", "hi"]) for _ in range(rnd.choice([1, 1, 2, 3, 4, 5]))) for _ in range(n)]


def corpus():
    rnd = random.Random(12)
    items = [prose(rnd, rnd.randint(15, 60)) for _ in range(25)]
    docs, leaks = [], set()
    for i in range(600):
        text = prose(rnd, rnd.randint(20, 500))
        if i % 6 == 0:
            item = rnd.randrange(25)
            copy = list(items[item])
            if i % 12 == 0:  # reworded: some words dropped, some replaced
                for _ in range(len(copy) // 12):
                    copy[rnd.randrange(len(copy))] = "zu"
                    del copy[rnd.randrange(len(copy))]
            at = rnd.randint(0, len(text))
            text[at:at] = copy
            leaks.add((i, item))
        docs.append((i, ", ".join(text).capitalize(), "x"))
    return [(i, " ".join(t)) for i, t in enumerate(items)], docs, leaks


def test_planted_leaks_are_found_and_clean_texts_left_alone(spark):
    items, docs, leaks = corpus()
    odd = [(None, items[0][1], "x"), (1000, None, "x"), (1001, "", "x"), (1002, "one", "x"), (1003, "an be " * 40000 + items[3][1], "x"), (0, docs[0][1], "x")]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(items + [(90, None), (91, ""), (92, "."), (3, items[3][1])], "item_id long, text string")
    found = find_leaks(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks | {(None, 0), (1003, 3)}
    assert all(r.overlap >= 0.6 for r in found)
    dirty = {d for d, _ in leaks} | {None, 1003}
    kept = drop_leaks(df, benchmark)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, _, _ in docs + odd[1:4] if d not in dirty]
    assert find_leaks(df.limit(0), benchmark).count() == 0
    assert mark_leaks(df, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_answers_decide_about_paraphrases(spark):
    rnd = random.Random(3)
    item, answer = prose(rnd, 40), "forty two"
    reworded = [w if i % 10 < 7 else other for i, (w, other) in enumerate(zip(item, prose(rnd, 40)))]
    filler = lambda: " ".join(prose(rnd, 200))
    docs = spark.createDataFrame([(1, f"{filler()} {' '.join(reworded)} forty two"), (2, f"{filler()} {' '.join(reworded)}")] + [(i, filler()) for i in range(3, 60)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item), answer)], "item_id long, text string, answer string")
    assert [(r.doc_id, r.item_id, r.answer_found) for r in find_leaks(docs, benchmark, answer="answer").collect()] == [(1, 7, True)]


def test_documents_shorter_than_the_item(spark):
    rnd = random.Random(8)
    items = [prose(rnd, 45), prose(rnd, 90)]
    docs = [items[0][:40], items[0][5:], items[0][:20], items[1][8:82], prose(rnd, 40)] + [prose(rnd, rnd.randint(20, 300)) for _ in range(60)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    for some in (df, df.repartition(40, "doc_id")):
        assert {(r.doc_id, r.item_id, round(r.overlap, 2)) for r in find_leaks(some, benchmark).collect()} == {(0, 0, 0.89), (1, 0, 0.89), (3, 1, 0.82)}
