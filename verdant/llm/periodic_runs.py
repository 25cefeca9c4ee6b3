"""Stretches where a text repeats the same words over and over, found and collapsed.

A run is a stretch of consecutive words whose smallest period is q (words q apart are the same), at
least four periods and six words long, that cannot be extended.  Each of its words then occurs four
times or more, so rarer words cut a text into segments; within a segment fewer words are frequent,
which cuts it again, until nothing is left (most texts) or every word is frequent.  Only such
segments are scanned for words that come again at the same distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMES, SHORTEST = 4, 6  # a run's least number of periods and of words

_FREQUENT = re.compile(b"\x01{%d,}" % SHORTEST)


def frequent_segments(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) word of the segments in which every word occurs ``TIMES`` times or more."""
    todo = [(0, len(words))] if len(words) >= SHORTEST else []
    while todo:
        first, last = todo.pop()
        part = words[first:last]
        counts = Counter(part)
        if min(counts.values()) >= TIMES:
            yield first, last
            continue
        frequent = {w for w, n in counts.items() if n >= TIMES}
        flags = bytes(map(frequent.__contains__, part))
        todo += [(first + m.start(), first + m.end()) for m in _FREQUENT.finditer(flags)]


def _same_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` are the same."""
    n, at, size = min(len(a), len(b)), 0, 64
    while at < n:
        other = np.flatnonzero(a[at : min(n, at + size)] != b[at : min(n, at + size)])
        if len(other):
            return at + int(other[0])
        at, size = at + size, size * 2
    return n


def runs_in_segment(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs in a sequence of word ids.

    A run of period q holds four multiples of q in a row, with the same word at each; only where
    that is so are its neighbours compared.  Multiples of a run's period find the same run again,
    and are left out.
    """
    n, found, known = len(ids), set(), []
    runs = []
    for q in range(1, n // TIMES + 1):
        known = [r for r in known if r[1] - r[0] >= TIMES * q]
        marks = ids[::q]
        same = marks[1:] == marks[:-1]
        at = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * q
        for step in {1, q // 3, q // 2, q - 1} if len(at) else ():
            at = at[(ids[at + step % q] == ids[at + step % q + q]) & (ids[at + step % q] == ids[at + step % q + 2 * q])]
        for start, end, period in known:
            if q % period == 0:
                at = at[(at < start) | (at + 3 * q >= end)]
        reached = 0
        for a in at.tolist():
            if a + 3 * q < reached:
                continue  # inside the run found last
            start = a - _same_until(ids[:a][::-1], ids[q : a + q][::-1])
            end = a + q + _same_until(ids[a:], ids[a + q :])
            if end - start >= max(SHORTEST, TIMES * q) and (start, end) not in found:
                found.add((start, end))
                known.append((start, end, q))
                runs.append((start, end - start, q))
                reached = end
    return runs


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and period."""
    runs = []
    for first, last in frequent_segments(words):
        ids: dict[bytes, int] = {}
        numbered = np.array([ids.setdefault(w, len(ids)) for w in words[first:last]])
        runs += [(first + start, length, q) for start, length, q in runs_in_segment(numbered)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, one space apart, with the first period of each run only."""
    kept = bytearray(b"\x01") * len(words)
    for start, length, q in runs:
        kept[start + q : start + length] = bytes(length - q)
    return b" ".join(w for w, keep in zip(words, kept) if keep)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key, its ``runs`` (start, length and period in words,
    by start and period) and the ``collapsed`` text.

    Words are runs of anything but space, tab, newline, vertical tab, form feed and return.  NULL and
    empty texts have no runs and collapse to the empty string.  A text is read whole, however long;
    repeated rows are all kept.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for t in batch["text"]:
                words = (t or "").encode().split()
                found = find_runs(words)
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                collapsed.append((collapse(words, found) if found else b" ".join(words)).decode())
            yield pd.DataFrame({key: batch["key"], "runs": runs, "collapsed": collapsed})

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return slim.mapInPandas(scan, f"`{key}` {slim.schema['key'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of runs, its run of most periods (of equals the first, then the one of
    the smallest period; NULLs without a run), and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, key, text)
    most = F.expr("reduce(runs, CAST(NULL AS struct<start: long, length: long, period: long>), "
                  "(best, r) -> IF(best IS NULL OR r.length * best.period > best.length * r.period, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", most).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 DIV most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
