"""Removed text against a plain search for every string of every document."""

import random

import pytest

from verdant.llm import repeated_text as R


def plain(rows):
    """Kept bytes and stretches of each (key, text)."""
    texts = [(R.LAST_KEY if k is None else k, (t or "").encode()) for k, t in rows]
    least = {}
    for k, t in texts:
        for i in range(len(t) - 49):
            s = t[i : i + 50]
            least[s] = min(k, least.get(s, k))
    out = []
    for k, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if least[t[i : i + 50]] < k:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((None if k == R.LAST_KEY else k, len(t), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return sorted(out, key=str)


def corpus():
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdeé ") for _ in range(rnd.randint(2, 9)))
    shared = [" ".join(word() for _ in range(rnd.randint(8, 60))) for _ in range(12)]
    rows = [(1, None), (2, ""), (3, "x" * 49), (4, "x" * 50), (5, "x" * 51), (6, "ab" * 300), (7, "ba" * 40), (8, "\0" * 70), (9, "\0" * 60 + "a")]
    for k in range(10, 150):
        parts = [rnd.choice(shared) if rnd.random() < 0.4 else " ".join(word() for _ in range(rnd.randint(1, 40))) for _ in range(rnd.randint(1, 5))]
        text = rnd.choice(["", " ", "\n"]).join(parts)
        if rnd.random() < 0.3 and len(text) > 60:  # a near copy of an earlier text
            old = list(rows[rnd.randrange(9, len(rows))][1] if len(rows) > 10 else text)
            if old:
                old[rnd.randrange(len(old))] = "Z"
            text = "".join(old)
        rows.append((k, text))
    rows += [rows[20], rows[21], (None, shared[0] + "tail"), (None, shared[0]), (500, rows[30][1]), (400, "long " + "".join(rnd.choice("abcdefgh") for _ in range(9000)) + shared[1])]
    rows.append((-4, shared[2]))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_bytes", [R.BLOCK_BYTES, 3000])
def test_removed_text_matches_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(R, "BLOCK_BYTES", block_bytes)
    rows = corpus()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string")
    got = [tuple(r) for r in R.remove_repeated_text(df).collect()]
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == plain(rows)


def test_no_documents(spark):
    assert R.remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_copies_go_entirely_but_for_the_smallest_key(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(k, text) for k in range(300, 0, -1)] + [(1, text), (None, text), (0, "x" * 49), (-1, "x" * 49)]
    got = sorted(((*r[:4], bytes(r[4])) for r in R.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == plain(rows) and sum(r[4] == text.encode() for r in got) == 2
