"""Quality counts against plain Python, on random and odd texts."""

import random
import re
from collections import Counter

from verdant.llm.quality_rules import STOP_WORDS, apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        n < 20 or 100 * len(inside) > 30 * n,
    )


def test_counts_match_plain_python(spark):
    rnd = random.Random(1)
    texts = [None, "", " \n\t", "a", "the " * 8, "the " * 9, "x y " * 40, "\x0ba\x0cb\r\nc\n\nc\n c\n", "é𝄞 ü x | <b>", "a b c d e f g h " * 3000]
    for _ in range(300):
        words = [rnd.choice(["the", "of", "cat", "#1", "ünd", "a|b", "zz"][: rnd.randint(1, 7)]) for _ in range(rnd.randint(0, 90))]
        texts.append("".join(w + rnd.choice([" ", " ", " ", "\n", "  ", "\t"]) for w in words))
        block = [f"w{rnd.randint(0, 40)}" for _ in range(12)]
        texts.append(" ".join(block + [str(i) for i in range(rnd.randint(0, 30))] + block[rnd.randint(0, 4) :]))
    df = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    out = apply_rules(df).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in out}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert all(not r.kept for r in out if r.base_failed)


def test_each_rule_rejects_and_plain_prose_passes(spark):
    prose = " ".join(f"the word{chr(97 + i % 26)}{chr(97 + i // 26)} of it" for i in range(60))
    cases = {
        "kept": prose,
        "symbols_per_word": prose.replace("word", "#*word"),
        "stop_word_share": " ".join(f"{a}{b}xx" for a in "bcdfghjk" for b in "lmnpqrst"),
        "mean_word_length": " ".join(f"the {a}{b}{'long' * 8}" for a in "bcdfg" for b in "lmnpq"),
        "repeated_line_share": "\n".join(["a b c"] * 5 + [prose]),
    }
    df = spark.createDataFrame(list(cases.items()), "name string, text string")
    out = {r.name: r for r in apply_rules(df).collect()}
    assert out["kept"].kept and out["kept"].failed_rules == [] and out["kept"].n_stop_words == 180
    for name in list(cases)[1:]:
        assert out[name].failed_rules == [name] and not out[name].kept
    assert apply_rules(df.limit(0)).count() == 0
    assert len(set(STOP_WORDS)) == len(STOP_WORDS)


def test_clashing_names_stay(spark):
    df = spark.createDataFrame([("a b c", 1, "x", 2.0)], "text string, _words int, _lines string, _windows double")
    assert apply_rules(df).select("_words", "_lines", "_windows", "n_words").first() == (1, "x", 2.0, 3)
