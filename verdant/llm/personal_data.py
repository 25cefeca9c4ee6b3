"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find what is written the usual way.  A skip-chain conditional random field adds what they
miss: numbers without a country code, addresses written with ``[at]`` or ``[.]``, and short mentions
of a number that the text gives in full elsewhere.  Its nodes are the tokens with a digit or an at
sign; all other tokens are nobody's data and only serve as context.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import read_table
from verdant.llm.skip_chain import Graph, SkipChainField, fit

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

TRAINING_TEXTS, TRAINING_CHARS = 1500, 20_000  # texts to learn from, and their greatest length
SURE = 0.9  # least probability of an added token

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_AT = re.compile(r"@|[\[(]at[\])]", re.I)
_DOT = re.compile(r"[\[(](?:\.|dot)[\])]", re.I)
_NODE = re.compile(r"[0-9@]|[\[(]at[\])]", re.I)
_RUNS = re.compile(r"[0-9]+|[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, by their at signs: what precedes one is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, first and last (exclusive) character of what the patterns find, by start and kind."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _is_possible(kind: str, written: str) -> bool:
    """Whether added text can be data of its kind at all."""
    digits = _NOT_DIGIT.sub("", written)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    plain = _AT.sub("@", _DOT.sub(".", written))
    return [s[0] for s in pattern_spans(plain)] == [kind]


# --- the field's graph -----------------------------------------------------------------------------


def _shape(token: str) -> str:
    """Digit runs as their lengths, letter runs as ``a``, other characters as they are."""
    return _RUNS.sub(lambda m: (str(len(m[0])) if len(m[0]) < 20 else "20") if m[0][0].isdecimal() else "a", token[:80])


def _features(token: str, before: str, after: str) -> list[str]:
    digits = _NOT_DIGIT.sub("", token)
    shape = _shape(token)
    coarse = re.sub("[0-9]+", "9", shape)
    out = [
        "every", f"shape {shape}", f"coarse {coarse}", f"digits {min(len(digits), 20)}", f"at {bool(_AT.search(token))}",
        f"before {_shape(before)}", f"after {_shape(after)}", f"around {re.sub('[0-9]+', '9', _shape(before))} {coarse}",
        f"word before {before.lower().strip('.,:;')[:20]}", f"word after {after.lower().strip('.,:;')[:20]}",
    ]
    if len(digits) >= 14:
        out.append(f"luhn {passes_luhn(digits[:40])}")
    if coarse.count("9") == 4:
        out.append(f"bytes {all(len(d) <= 3 and int(d) <= 255 for d in re.findall('[0-9]+', token))}")
    return out


def _alike(token: str) -> str | None:
    """Tokens of a text with the same value here are linked: equal addresses, or the same last seven digits."""
    if _AT.search(token):
        return _AT.sub("@", _DOT.sub(".", token)).lower().strip(".,:;!?()[]<>\"'")
    digits = _NOT_DIGIT.sub("", token)
    return digits[-7:] if len(digits) >= 7 else None


def add_text(graph: Graph, text: str) -> list[tuple[int, int, int]]:
    """Adds the text's nodes; returns token number, start and end of each."""
    tokens = list(_TOKEN.finditer(text))
    nodes, last = [], {}
    for i, m in enumerate(tokens):
        token = m[0]
        if not _NODE.search(token):
            continue
        node = len(graph.features)
        graph.features.append(_features(token, tokens[i - 1][0] if i else "", tokens[i + 1][0] if i + 1 < len(tokens) else ""))
        if nodes and nodes[-1][0] == i - 1:
            graph.chain.append((node - 1, node))
        alike = _alike(token)
        if alike in last:
            graph.skip.append((last[alike], node))  # each to the one before it, so links grow with the text
        if alike:
            last[alike] = node
        nodes.append((i, *m.span()))
    return nodes


# --- learning --------------------------------------------------------------------------------------

# Ways to write data, and numbers that are nobody's: # is a digit, x a small letter.
WAYS = {
    "phone": ("+1 (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####", "(###) ### ####", "0049 ### #######", "+## ### ### ####"),
    "email": ("xxxx@xxxxx.com", "xxx.xxxx[at]xxxxxx.com", "xxxx##(at)xxxx.org", "xxxx[at]xxxx[dot]com", "xx.##@xxxx.xxxxx.com"),
    "none": (
        "####-##-##", "##.##.####", "##/##/####", "##:##", "##:##:##", "#,###.##", "#.###.###", "v#.#.#", "#.#.#", "#.#", "####", "##", "#", "#####", "########",
        "##########", "###-####", "####-####", "978-#-###-#####-#", "####-####-####", "$###", "##%", "x#####", "################", "####.####.####.####", "#### ####",
    ),
}


def _written(way: str, rnd: random.Random) -> str:
    return "".join(rnd.choice("0123456789") if c == "#" else rnd.choice("abcdefghijklmnopqrstuvwxyz") if c == "x" and way[0] != "v" else c for c in way)


def _made_up(kind: str, rnd: random.Random) -> str:
    """One piece of made-up data."""
    if kind == "ip":
        return rnd.choice((".", "[.]", "(.)", "[dot]")).join(str(rnd.randint(1, 255)) for _ in range(4))
    if kind == "card":
        digits = "".join(rnd.choice("0123456789") for _ in range(15))
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return rnd.choice(("", ".", "/", "_", "-", "  ")).join(digits[i : i + 4] for i in range(0, 16, 4))
    return _written(rnd.choice(WAYS[kind]), rnd)


def lesson(text: str, rnd: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """A text with made-up data and ordinary numbers between its words, and where data of a kind stands."""
    pieces = []
    for kind in rnd.sample(KINDS, 2):
        pieces.append((kind, _made_up(kind, rnd)))
        if kind == "phone" and rnd.random() < 0.7:
            # The number comes again without its first part.
            digits = _NOT_DIGIT.sub("", pieces[-1][1])
            pieces.append((kind, f"{digits[-7:-4]}-{digits[-4:]}"))
    pieces += [("none", _written(rnd.choice(WAYS["none"]), rnd)) for _ in range(5)]
    rnd.shuffle(pieces)
    gaps = [m.end() for m in _TOKEN.finditer(text)] or [0]
    out, spans, done, length = [], [], 0, 0
    for at, (kind, piece) in zip(sorted(rnd.choices(gaps, k=len(pieces))), pieces):
        for part in (text[done:at], " ", piece, rnd.choice(("", "", ".", ",")), " "):
            if part is piece and kind != "none":
                spans.append((kind, length, length + len(piece)))
            out.append(part)
            length += len(part)
        done = at
    out.append(text[done:])
    return "".join(out), spans


def learn(texts: list[str], seed: int = 5) -> SkipChainField:
    """The field's weights from texts with made-up data between their words.

    What the patterns find in the texts themselves counts as labelled too.
    """
    graph, labels, rnd = Graph(), [], random.Random(seed)
    for text in texts:
        taught, spans = lesson(text, rnd)
        spans += pattern_spans(taught)
        for _, start, end in add_text(graph, taught):
            labels.append(next((LABELS.index(k) for k, a, b in spans if a < end and start < b), 0))
    return fit(graph, np.array(labels, np.int64), len(LABELS))


def learn_from(docs: DataFrame, text: str = "text", max_texts: int = TRAINING_TEXTS, max_chars: int = TRAINING_CHARS) -> SkipChainField:
    """The weights learned from at most ``max_texts`` different texts of at most ``max_chars``
    characters, those of the smallest hashes.  Where there are fewer, empty texts take their place."""
    short = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).where(F.length("text") <= max_chars)
    hashes = [r.hash for r in short.select("hash").distinct().orderBy("hash").limit(max_texts).collect()]
    chosen = short.where(F.col("hash") <= (hashes[-1] if hashes else 0)).groupBy("hash").agg(F.min("text").alias("text"))
    texts = sorted(r.text for r in chosen.collect())
    return learn(texts + [""] * max(0, 500 - len(texts)))


# --- the operator ----------------------------------------------------------------------------------


def added_spans(texts: list[str], known: list[list[tuple[str, int, int]]], field: SkipChainField) -> list[list[tuple[str, int, int]]]:
    """For each text, what the field finds beside the ``known`` spans."""
    graph, nodes = Graph(), []
    for text in texts:
        nodes.append(add_text(graph, text) if _NODE.search(text) else [])
    if not graph.features:
        return [[] for _ in texts]
    chances = field.probabilities(graph)
    best = np.where(chances.max(1) >= SURE, chances.argmax(1), 0)
    out, at = [], 0
    for text, own, spans in zip(texts, nodes, known):
        joined: list[list[int]] = []  # label, last token, start, end
        for (token, start, end), label in zip(own, best[at : at + len(own)].tolist()):
            if label and joined and joined[-1][:2] == [label, token - 1]:
                joined[-1][1], joined[-1][3] = token, end
            elif label:
                joined.append([label, token, start, end])
        at += len(own)
        found, behind = [], 0
        ends = sorted((a, b) for _, a, b in spans)
        for label, _, start, end in joined:
            written = text[start:end]
            start += len(written) - len(written.lstrip(".,:;!?\"'<"))
            end -= len(written) - len(written.rstrip(".,:;!?\"'>*#$%&"))
            while behind < len(ends) and ends[behind][1] <= start:
                behind += 1
            free = behind == len(ends) or ends[behind][0] >= end
            if free and _is_possible(LABELS[label], text[start:end]):
                found.append((LABELS[label], start, end))
        out.append(found)
    return out


def find_personal_data(docs: DataFrame, field: SkipChainField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key and ``spans`` (kind, start, end in characters, end
    exclusive, and whether a pattern found it), by start and kind.

    NULL and empty texts have none; texts are read whole, and repeated rows are all kept.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            known = [pattern_spans(t) for t in texts]
            spans = [
                sorted([(*s, True) for s in old] + [(*s, False) for s in new], key=lambda s: (s[1], KINDS.index(s[0])))
                for old, new in zip(known, added_spans(texts, known, field))
            ]
            yield pd.DataFrame({key: batch["key"], "spans": [[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in found] for found in spans]})

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return slim.mapInPandas(scan, f"`{key}` {slim.schema['key'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>")


def report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of each kind by pattern, a digest of those spans, and all spans as text."""

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    by_pattern = "filter(spans, s -> s.by_pattern)"
    return found.select(
        key,
        *(F.expr(f"CAST(size(filter(spans, s -> s.by_pattern AND s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(listed(by_pattern)), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"),
    )


def find_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    docs = read_table(spark, root, "documents")
    return report(find_personal_data(docs, learn_from(docs)))
