"""Runs of repeated words against a search of every stretch."""

import hashlib
import random
from fractions import Fraction

from verdant.llm.periodic_runs import collapse_runs, find_runs, run_report


def plain_runs(words):
    """Every maximal stretch with its smallest period, by trying all periods."""
    n, seen, runs = len(words), set(), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i > start:
                end = i + q
                if end - start >= max(6, 4 * q) and (start, end) not in seen:
                    seen.add((start, end))
                    runs.append((start, end - start, q))
            i += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def random_words(rnd):
    words = []
    while len(words) < rnd.choice([5, 40, 200]):
        unit = [rnd.choice("abcdefghij"[: rnd.choice([1, 2, 3, 10])]) for _ in range(rnd.randint(1, 9))]
        words += unit * rnd.choice([1, 1, 3, 4, 5, 9]) + unit[: rnd.randint(0, len(unit))]
    return [w.encode() for w in words]


def test_runs_match_a_search_of_all_periods():
    rnd = random.Random(3)
    for _ in range(4000):
        words = random_words(rnd)
        assert find_runs(words) == plain_runs(words), words


def test_long_texts():
    assert find_runs([b"the"] * 200_000) == [(0, 200_000, 1)]
    unit = [str(i).encode() for i in range(30_000)]
    assert find_runs(unit * 5) == [(0, 150_000, 30_000)]
    rnd = random.Random(4)
    assert len(find_runs([rnd.choice([b"a", b"b", b"c"]) for _ in range(60_000)])) > 100


def test_report_and_odd_rows(spark):
    rnd = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "x\x0ba\x0cb\r\n" * 4, "é\x1c  " * 7] + [" ".join(w.decode() for w in random_words(rnd)) for _ in range(80)]
    rows = list(enumerate(texts)) + [(None, "b " * 9), (7, texts[7])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS runs", "1 AS key", "2 AS collapsed")

    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()

    want = []
    for key, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        drop = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        want.append((
            key, len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4),
            sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(b" ".join(w for i, w in enumerate(words) if i not in drop).decode()),
        ))
    assert sorted(map(repr, map(tuple, run_report(df).collect()))) == sorted(map(repr, want))
    assert collapse_runs(df.limit(0)).count() == 0
