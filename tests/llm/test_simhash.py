"""SimHash groups against comparing all pairs, and the components against a plain search."""

import random

import numpy as np
import xxhash

from verdant.llm import simhash as S


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(points, radius):
    """Smallest key reachable from each (key, fingerprint)."""
    left, out = set(range(len(points))), {}
    while left:
        todo, group = [left.pop()], []
        while todo:
            i = todo.pop()
            group.append(i)
            near = {j for j in left if (points[i][1] ^ points[j][1]).bit_count() <= radius}
            left -= near
            todo += near
        for i in group:
            out[i] = min((points[j][0] for j in group if points[j][0] is not None), default=None)
    return out


def texts():
    rnd = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "xyzéü"]
    out = ["", None, " \n", "One", "one", "one two", "ONE  two\t", "a b c", "É b c", "x " * 5000]
    for _ in range(25):
        base = [rnd.choice(words) for _ in range(rnd.randint(40, 300))]
        out.append(" ".join(base))
        for _ in range(rnd.randint(0, 9)):
            base = list(base)
            base[rnd.randrange(len(base))] = rnd.choice(words)
            out.append(" ".join(base))
    return out + out[20:30]


def test_groups_match_all_pairs(spark):
    rows = [(i * 3 % 1000, t, f"x{i}") for i, t in enumerate(texts())] + [(None, "one two", "x"), (None, "nothing like it at all", "x"), (7, "one", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    points = [(k, plain_fingerprint(t)) for k, t, _ in rows]
    want = plain_components(points, 2)
    got = S.near_duplicates(df).collect()
    unsigned = lambda v: v % (1 << 64)
    key = lambda r: (str(r[0]), r[1], str(r[2]))
    assert sorted(((r.doc_id, unsigned(r.fp), r.component) for r in got), key=key) == sorted(((k, fp, want[i]) for i, (k, fp) in enumerate(points)), key=key)
    assert len(set(want.values())) < len(set(p for _, p in points))

    kept = S.drop_near_duplicates(df)
    assert kept.columns == df.columns
    groups = {}
    for i, (k, _) in enumerate(points):
        groups.setdefault((want[i], points[i][1] if want[i] is None else 0), []).append(k)
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(g[0]) for g in groups)


def test_dense_tiles_stay_connected(spark, monkeypatch):
    """Many fingerprints within a few bits of each other, over several tiles."""
    monkeypatch.setattr(S, "TILE_ROWS", 40)
    rnd = random.Random(9)
    centre = rnd.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 3))) for _ in range(700)}
    values |= {rnd.getrandbits(64) for _ in range(50)}
    signed = [int(v) for v in np.array(sorted(values), np.uint64).view(np.int64)]
    df = spark.createDataFrame([(v,) for v in signed], "fp long")
    links = S.link_fingerprints(df, 2)
    roots = {r.node: r.root for r in S.connected_components(links).collect()}
    want = plain_components([(v, v % (1 << 64)) for v in signed], 2)
    assert {v: roots.get(v, v) for v in signed} == {v: want[i] for i, v in enumerate(signed)}


def test_long_chain_and_empty_input(spark):
    chain = spark.range(300).selectExpr("(id * 7) % 300 AS u", "((id + 1) * 7) % 300 AS v").where("u != 293 OR v != 0")
    assert {r.root for r in S.connected_components(chain).collect()} == {0}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicates(none).count() == 0 and S.drop_near_duplicates(none).count() == 0


def test_clashing_names_stay(spark):
    df = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y")], "doc_id long, text string, _row string")
    assert [tuple(r) for r in S.drop_near_duplicates(df).collect()] == [(1, "a b c", "x")]
