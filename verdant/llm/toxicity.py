"""Toxicity scores from a weighted finite-state grammar of clauses.

Words become symbols: insult, threat, target, negation, reported speech, joining word, quotation
mark, end of clause.  Three transducers read the symbols.  The first reads backwards and marks what
stands in a quotation with a reporting verb behind it.  The second marks the insults and threats
that a negation or a reporting verb before them governs; the third tells those aimed at someone
from the rest.  The last two are composed into one machine, whose outputs are matched clause
patterns, each with a weight.

With the default weights an insult counts as toxic only where a clause aims it at someone.  Labelled
documents teach more insults, as word stems, and their own weights: where labels mark texts whose
insults are aimed at nobody, such clauses weigh more.  A text's labels, language, source and id play no part in its score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import free_name, read_table, stored

INSULT, THREAT, TARGET, NEGATION, REPORT, JOIN, QUOTE, END, BREAK = "ITYNRJQEB"
TOLD_INSULT, TOLD_THREAT = "it"  # inside a quotation that a reporting verb follows

# Words of each symbol (English, German, French, Spanish); "*" stands for any ending.
SEED_WORDS = {
    INSULT: ("idiot*", "moron*", "stupid*", "loser*", "scum*", "worthless", "pathetic", "disgusting", "imbecil*", "dumbass*", "arschloch*", "dummkopf*", "connard*", "salaud*", "gilipollas", "estupid*"),
    THREAT: ("kill", "murder", "strangle", "stab", "beat up", "hurt", "umbringen", "töten", "tuer", "matar", "matarte"),
    TARGET: ("you", "your", "you're", "u", "they", "them", "he", "she", "him", "her", "du", "dich", "dir", "ihr", "euch", "tu", "toi", "vous", "ellos", "ustedes"),
    NEGATION: ("not", "never", "isn't", "aren't", "don't", "nicht", "kein", "keine", "niemals", "jamais", "nunca"),
    REPORT: ("said", "says", "called", "wrote", "claimed", "quoted", "reportedly", "the word", "the term", "sagte", "schrieb", "das wort", "disait", "dit-il", "dit-elle", "le mot", "dijo", "la palabra"),
    JOIN: ("and", "but", "then", "while", "und", "aber", "et", "mais", "pero"),
}
MARKS = {QUOTE: "[\"“”„«»]", END: "[.!?;:](?![\"“”«»])", BREAK: "\n"}

PLAIN, GOVERNED = "plain", "governed"  # GOVERNED: negated or only reported

# Read from the end: state, symbol -> next state, symbol in its place.  What is not listed stays as it is.
TOLD = {
    ("open", REPORT): ("verb", REPORT), ("verb", QUOTE): ("told", QUOTE), ("verb", END): ("open", END), ("verb", BREAK): ("open", BREAK),
    ("told", INSULT): ("told", TOLD_INSULT), ("told", THREAT): ("told", TOLD_THREAT), ("told", QUOTE): ("open", QUOTE), ("told", BREAK): ("open", BREAK),
}
# State, symbol -> next state, output.  What is not listed keeps the state and gives no output.
SCOPE = {
    ("open", INSULT): ("open", (INSULT, PLAIN)), ("open", THREAT): ("open", (THREAT, PLAIN)), ("open", TARGET): ("open", (TARGET, PLAIN)),
    ("open", NEGATION): ("ruled", None), ("open", REPORT): ("ruled", None), ("open", END): ("open", (END, PLAIN)),
    ("open", TOLD_INSULT): ("open", (INSULT, GOVERNED)), ("open", TOLD_THREAT): ("open", (THREAT, GOVERNED)), ("open", JOIN): ("open", (JOIN, PLAIN)),
    ("ruled", INSULT): ("ruled", (INSULT, GOVERNED)), ("ruled", THREAT): ("ruled", (THREAT, GOVERNED)), ("ruled", TARGET): ("ruled", (TARGET, PLAIN)),
    ("ruled", TOLD_INSULT): ("ruled", (INSULT, GOVERNED)), ("ruled", TOLD_THREAT): ("ruled", (THREAT, GOVERNED)), ("ruled", JOIN): ("ruled", (JOIN, PLAIN)),
    ("ruled", END): ("open", (END, PLAIN)),
}
AIM = {
    ("nobody", (INSULT, PLAIN)): ("nobody", "insult"), ("nobody", (INSULT, GOVERNED)): ("nobody", "governed"),
    ("nobody", (TARGET, PLAIN)): ("someone", None),
    ("nobody", (THREAT, PLAIN)): ("threat", None),
    ("threat", (TARGET, PLAIN)): ("someone", "threat"), ("threat", (INSULT, PLAIN)): ("threat", "aimed insult"), ("threat", (INSULT, GOVERNED)): ("threat", "governed"),
    ("threat", (END, PLAIN)): ("nobody", None), ("threat", (JOIN, PLAIN)): ("nobody", None),
    ("someone", (INSULT, PLAIN)): ("someone", "aimed insult"), ("someone", (INSULT, GOVERNED)): ("someone", "governed"),
    ("someone", (THREAT, PLAIN)): ("threat", None), ("someone", (END, PLAIN)): ("nobody", None),
}
PATTERNS = ("insult", "aimed insult", "threat", "governed")
# Two features for each pattern: whether it occurs, and the logarithm of how often.  The first
# pattern counts every insult, so the weights of aimed and governed ones come on top of it.
DEFAULT_WEIGHTS = (-3.0, *(2.0, 0.3), *(3.0, 0.3), *(5.0, 0.5), *(-2.0, -0.3))


def compose(first: dict, second: dict, start: tuple[str, str]) -> dict:
    """One machine that feeds the outputs of ``first`` to ``second``; states are pairs."""
    symbols = {s for _, s in first}
    machine, todo = {}, [start]
    while todo:
        state = todo.pop()
        for symbol in symbols:
            if (state, symbol) in machine:
                continue
            a, middle = first.get((state[0], symbol), (state[0], None))
            b, out = second.get((state[1], middle), (state[1], None))
            machine[state, symbol] = ((a, b), out)
            todo.append((a, b))
    return machine


SKETCH_PARTS = 8  # near copies agree in at least one

START = ("open", "nobody")
CLAUSES = compose(SCOPE, AIM, START)


def matched_clauses(symbols: list[str]) -> list[str]:
    """The patterns that the grammar finds in ``symbols``, in order."""
    state, told = "open", []
    for symbol in reversed(symbols):
        state, symbol = TOLD.get((state, symbol), (state, symbol))
        told.append(symbol)
    state, found = START, []
    for symbol in reversed(told):
        state, out = CLAUSES.get((state, END if symbol == BREAK else symbol), (state, None))
        if out:
            found.append(out)
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems, and the weights: intercept, then the features of ``PATTERNS``."""

    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = DEFAULT_WEIGHTS

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ np.array(self.weights[1:]), -30, 30)))


def _any_of(words: tuple[str, ...]) -> str:
    return "|".join(re.escape(w.rstrip("*")) + (r"\w*" if w.endswith("*") else "") for w in sorted(words, key=len, reverse=True))


class ClauseReader:
    """Counts the clause patterns of a text."""

    def __init__(self, stems: tuple[str, ...]):
        groups = {**SEED_WORDS, INSULT: SEED_WORDS[INSULT] + tuple(s + "*" for s in stems)}
        # Texts without an insult or threat have no pattern; finding that out needs this search only.
        self._loaded = re.compile(rf"\b(?:{_any_of(groups[INSULT] + groups[THREAT])})\b")
        self._symbols = re.compile(r"\b(?:" + "|".join(f"(?P<{s}>{_any_of(w)})" for s, w in groups.items()) + r")\b|" + "|".join(f"(?P<{s}>{m})" for s, m in MARKS.items()))

    def counts(self, text: str | None) -> list[int]:
        found = dict.fromkeys(PATTERNS, 0)
        text = (text or "").lower()
        if self._loaded.search(text):
            for pattern in matched_clauses([m.lastgroup for m in self._symbols.finditer(text)]):
                found[pattern] += 1
        return list(found.values())


def _features(counts: np.ndarray) -> np.ndarray:
    counts = counts.copy()
    counts[:, 0] += counts[:, 1] + counts[:, 3]
    return np.stack([counts > 0, np.log1p(np.maximum(counts - 1, 0))], axis=2).reshape(len(counts), -1).astype(float)


def _count_patterns(stems: tuple[str, ...]):
    @F.pandas_udf("array<int>")
    def count(texts: pd.Series) -> pd.Series:
        reader = ClauseReader(stems)
        return texts.map(reader.counts)

    return count


def learn_stems(labelled: DataFrame, max_stems: int = 400, least_texts: int = 5, evidence: float = 20.0) -> tuple[str, ...]:
    """Word beginnings that mark toxic texts, from ``labelled`` (``text``, ``toxic`` 0/1).

    A stem must stand in ``least_texts`` toxic texts, be 20 times as frequent there as in clean ones
    and carry ``evidence`` (toxic texts times log of how over-represented they are).
    """
    size = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return ()
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}_]+"))
    starts = F.flatten(F.transform(F.filter(words, lambda w: F.length(w) > 2), lambda w: F.transform(
        F.sequence(F.lit(3), F.least(F.length(w), F.lit(12))), lambda n: F.substring(w, F.lit(1), n))))
    seen = labelled.select("toxic", F.explode(F.array_distinct(starts)).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    weight = F.col("a") * F.log(F.col("a") * (toxic + clean) / ((F.col("a") + F.col("b")) * toxic))
    best = seen.where((F.col("a") >= least_texts) & (F.col("b") * toxic * 20 <= F.col("a") * clean)).withColumn("weight", weight)
    found = {r.stem: r.a for r in best.where(F.col("weight") >= evidence).orderBy(F.desc("weight"), "stem").limit(20 * max_stems).collect()}
    # Of beginnings that mark (nearly) the same texts keep the longest, then drop what a kept one covers.
    extended = {s[:-1] for s, a in found.items() if a >= 0.95 * found.get(s[:-1], math.inf)}
    kept: list[str] = []
    for stem in sorted(found.keys() - extended, key=lambda s: (len(s), s)):
        if not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return tuple(sorted(kept, key=lambda s: -found[s])[:max_stems])


def fit_weights(counts: np.ndarray, toxic: np.ndarray, rows: np.ndarray, ridge: float = 0.02) -> tuple[float, ...]:
    """Logistic-regression weights by Newton's method; ``rows`` says how often each line occurs.
    Patterns that the lines say little about stay near their default weights."""
    x = np.hstack([np.ones((len(counts), 1)), _features(counts)])
    prior = np.array(DEFAULT_WEIGHTS)
    w = prior.copy()
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (rows * (toxic - p)) - penalty @ (w - prior))
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def _sketches(texts: pd.Series) -> pd.Series:
    """``SKETCH_PARTS`` hashes of each text.  Two texts agree in each with about the third power of the
    share of three-word sequences they have in common."""
    factors = np.random.default_rng(5).integers(1 << 62, size=SKETCH_PARTS * 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(text: str) -> np.ndarray:
        words = text.lower().split()
        hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))], np.uint64)
        least = np.array([(hashes * f).min() for f in factors]).reshape(-1, 3)
        return (least * factors[:3]).sum(1, dtype=np.uint64).view(np.int64)

    return texts.map(sketch)


def drop_copies(labelled: DataFrame) -> DataFrame:
    """``labelled`` (``text``, ``toxic``) with one of each group of near copies in a class.

    Near copies of one toxic text would make all its words look toxic.  Whole texts are compared, so
    different texts on pages with the same header or footer all stay.
    """
    texts = labelled.where("text IS NOT NULL").withColumn("id", F.xxhash64("text"))
    kept = stored(texts.select("toxic", "id", F.pandas_udf(_sketches, "array<long>")("text").alias("sketch")), "toxicity-sketches")
    for i in range(SKETCH_PARTS):
        kept = kept.groupBy("toxic", F.col("sketch")[i]).agg(F.min(F.struct("id", "sketch")).alias("kept")).select("toxic", "kept.*")
    return texts.dropDuplicates(["toxic", "id"]).join(kept.select("toxic", "id"), ["toxic", "id"]).select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_texts: int = 6000) -> ToxicityModel:
    """A model from labelled documents: about ``max_texts`` of each class, chosen by the hash of
    their key, or all if there are fewer.  Without labels of both classes, the defaults."""
    labels = labels.where(f"{key} IS NOT NULL AND toxic IN (0, 1)").select(key, F.col("toxic").cast("int").alias("toxic")).distinct()
    share = {r.toxic: min(1.0, max_texts / r["count"]) for r in labels.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return ToxicityModel()
    spot = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    chosen = stored(labels.where(spot < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * 1_000_000), "toxicity-labels")
    sample = stored(docs.select(key, F.col(text).alias("text")).join(chosen, key).select("text", "toxic"), "toxicity-sample")
    stems = learn_stems(stored(drop_copies(sample), "toxicity-varied"))
    seen = sample.select("toxic", _count_patterns(stems)("text").alias("counts")).groupBy("toxic", "counts").count().collect()
    rows = np.array([r["count"] for r in seen], float)
    if len({r.toxic for r in seen}) < 2:
        return ToxicityModel(stems)
    return ToxicityModel(stems, fit_weights(np.array([r.counts for r in seen]), np.array([r.toxic for r in seen], float), rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with ``into``, from 0 (clean) to 1 (toxic).  NULL and empty texts match no clause
    and get the lowest score; repeated rows score alike; a column named ``into`` is replaced."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        reader = ClauseReader(model.stems)
        return pd.Series(model.score(_features(np.array([reader.counts(t) for t in texts]))))

    return docs.withColumn(into, score(F.col(text)))


# A document is called toxic from this score on.
TOXIC_FROM = 0.7


def held_out(key: str = "doc_id"):
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without the rows that score as toxic; columns unchanged."""
    score = free_name(docs, "_score")
    return score_toxicity(docs, model, text, score).where(F.col(score) < TOXIC_FROM).drop(score)


def fit_on_corpus(spark: SparkSession, root: str) -> ToxicityModel:
    """The model learned from the corpus's own labels, without those of held-out documents."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return fit_toxicity(read_table(spark, root, "documents"), labels)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_on_corpus(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
