"""Benchmark items that leaked into documents, found by latent semantic retrieval.

1. Words are hashed into ``BUCKETS`` terms; their document frequencies give TF-IDF weights.
2. A randomised SVD of the matrix of all passages by terms, whose products each task adds up over
   its own passages, gives a latent space of ``RANK`` dimensions.
3. Every window of every document is compared with every benchmark item by cosine there; a document
   shorter than the item's window is compared whole.
4. Windows that are close enough are checked word by word: the longest common subsequence with the
   item, and whether the item's answer is there.  Near-verbatim text passes by the first alone,
   paraphrases need both.

Benchmark items are the query set.  They are sent to the executors in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import free_name, read_table
from verdant.llm.wordhash import hash_words, slices, text_bytes

BUCKETS = 1 << 14
RANK = 128
EXTRA = 8  # dimensions drawn beyond the rank, as randomised SVD does for accuracy
PASSAGE_WORDS = 32
STEP_WORDS = 8  # documents' windows begin at every eighth word
COSINE = 0.6  # of what a verbatim item reaches in the worst-placed window
VERBATIM = 0.8  # share of the item's words in the common subsequence
PARAPHRASE = 0.6
ANSWER = 0.8  # share of the answer's words that a paraphrase must hold
ITEMS_AT_ONCE = 20_000
TASK_BYTES = 64 << 20
PARTS_AT_ONCE = 64
SEED = 7

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _documents(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of whole documents as hashed words: (first document, offsets, bytes, terms, document of each word, starts, ends)."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        own = offsets[first : last + 1]
        part = data[own[0] : own[-1]]
        hashes, of_text, starts, ends = hash_words(part, own - own[0])
        yield first, own - own[0], part, _terms(hashes), of_text, starts, ends


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int, int]:
    """In how many documents each term stands, the number of documents, and that of their bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n, size = np.zeros(BUCKETS, np.int64), 0, 0
        for batch in batches:
            n += len(batch)
            for _, offsets, _, terms, of_text, _, _ in _documents(batch.column(0)):
                size += int(offsets[-1])
                seen += np.bincount(np.unique(of_text * BUCKETS + terms) % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, BUCKETS)), pa.array(np.concatenate([[size, n], seen]))], ["term", "n"])

    rows = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(BUCKETS + 2, np.int64)
    table[rows["term"].to_numpy() + 2] = rows["n"]
    return table[2:], int(table[1]), int(table[0])


def _runs(of_text: np.ndarray, words: int) -> np.ndarray:
    """Where runs of ``words`` words begin; each text begins a new one."""
    first = np.flatnonzero(np.diff(of_text, prepend=-1))
    place = np.arange(len(of_text)) - np.repeat(first, np.diff(np.append(first, len(of_text))))
    return np.flatnonzero(place % words == 0)


def _run_sums(vectors: np.ndarray, terms: np.ndarray, begins: np.ndarray, words: int) -> np.ndarray:
    """Sum of the terms' vectors over each run of up to ``words`` words.  The last row of ``vectors``
    is zero and stands for the words that short runs lack."""
    lengths = np.diff(np.append(begins, len(terms)))
    sums = vectors[terms[begins]]
    for k in range(1, words):
        sums += vectors[np.where(k < lengths, terms[np.minimum(begins + k, len(terms) - 1)], len(vectors) - 1)]
    return sums


def latent_basis(docs: DataFrame, idf: np.ndarray, size: int, text: str = "text") -> np.ndarray:
    """Terms by dimensions: the leading right singular vectors of the passages' TF-IDF matrix A.

    Each task multiplies its passages' part of AᵀA by a random matrix; the sum over all tasks has
    the size terms by dimensions, whatever the corpus holds.  ``size`` is the corpus's number of bytes;
    each task reads enough of them for its product to be small in comparison.  The vectors come from that product by
    the one-pass method for symmetric matrices.
    """
    draws = np.random.default_rng(SEED).standard_normal((BUCKETS, RANK + EXTRA)).astype(np.float32)
    rows_at_once = 1 << 9

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        weighted = np.vstack([draws * idf[:, None], np.zeros((1, draws.shape[1]))]).astype(np.float32)
        total = np.zeros(draws.shape[::-1])
        for batch in batches:
            for _, _, _, terms, of_text, _, _ in _documents(batch.column(0)):
                if not len(terms):
                    continue
                begins = _runs(of_text, PASSAGE_WORDS)
                passages = _run_sums(weighted, terms, begins, PASSAGE_WORDS).T.copy()
                lengths = np.diff(np.append(begins, len(terms)))
                for column, values in zip(total, passages):
                    column += np.bincount(terms, np.repeat(values, lengths), BUCKETS)
        parts = (total.T * idf[:, None]).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(0, BUCKETS, rows_at_once)), pa.array([parts[i : i + rows_at_once].tobytes() for i in range(0, BUCKETS, rows_at_once)])], ["first", "part"]
        )

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32).astype(np.float64) for p in group["part"])
        return pd.DataFrame({"first": group["first"][:1], "part": [total.astype(np.float32).tobytes()]})

    schema = "first long, part binary"
    left = size // TASK_BYTES + 1
    parts = docs.select(text).coalesce(left).mapInArrow(multiply, schema)
    while left > 1:  # add up a few tasks' parts at a time, so that no group holds those of all
        left = -(-left // PARTS_AT_ONCE)
        parts = parts.groupBy("first", (F.spark_partition_id() % left).alias("some")).applyInPandas(add, schema)
    product = np.zeros((BUCKETS, RANK + EXTRA))
    for row in parts.toPandas().itertuples():
        product[row.first : row.first + rows_at_once] = np.frombuffer(row.part, np.float32).reshape(-1, RANK + EXTRA)
    # Nyström: AᵀA ≈ Y (ΩᵀY)⁻¹ Yᵀ with Y = AᵀA Ω.  A small shift keeps the inner matrix positive.
    shift = 1e-6 * np.linalg.norm(product) + 1e-12
    shifted = product + shift * draws
    inner = draws.T @ shifted
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    half = shifted @ (vectors / np.sqrt(np.maximum(values, 1e-9 * max(values[-1], 1e-30))))
    left, sizes, _ = np.linalg.svd(half, full_matrices=False)
    # Each direction divided by its singular value: else the few that tell languages and frequent
    # words apart would make all passages of a language look alike.
    return (left[:, :RANK] / np.maximum(sizes[:RANK], 1e-6 * max(sizes[0], 1e-30)) * sizes[0]).astype(np.float32)


def common_subsequence(item: dict[str, int], length: int, words: list[str]) -> int:
    """Length of the longest common subsequence of ``words`` with an item of ``length`` words, given
    as the bits of each word's places."""
    row = full = (1 << length) - 1
    for w in words:
        here = item.get(w, 0) & row
        row = ((row + here) | (row - here)) & full
    return length - row.bit_count()


class LeakSearch:
    """Compares documents with a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str, str | None]], idf: np.ndarray, basis: np.ndarray):
        self.weighted = np.vstack([basis * idf[:, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
        self.items = []
        by_width = defaultdict(list)
        for item_id, text, answer in items:
            words = _WORD.findall(text.lower())
            if not words:
                continue
            data, offsets = text_bytes(pa.array([text]))
            terms = _terms(hash_words(data, offsets)[0])
            vector = self.weighted[terms].sum(0)
            places = defaultdict(int)
            for i, w in enumerate(words):
                places[w] |= 1 << i
            if answer:
                wanted = set(_WORD.findall(answer.lower()))
            else:  # the rarest fifth of the words
                rarity = dict(zip(words, idf[terms])) if len(terms) == len(words) else dict.fromkeys(words, 1.0)
                wanted = set(sorted(rarity, key=lambda w: (-rarity[w], w))[: max(1, len(rarity) // 5)])
            width = max(1, round(len(words) / STEP_WORDS))
            # The nearest window begins at most half a step away, so it shares all but that with the item.
            shared = max(1, min(len(words), width * STEP_WORDS) - STEP_WORDS // 2)
            least = COSINE * shared / np.sqrt(len(words) * width * STEP_WORDS)
            by_width[width].append((len(self.items), vector / max(np.linalg.norm(vector), 1e-9), least, len(words)))
            self.items.append((item_id, len(words), dict(places), wanted, np.unique(terms)))
        self.by_width = {}
        for width, own in by_width.items():
            numbers, vectors, least, lengths = zip(*own)
            self.by_width[width] = np.array(numbers), np.array(vectors, np.float32).T, np.array(least, np.float32), np.array(lengths, np.float32)

    def _candidates(self, terms: np.ndarray, of_text: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], list[tuple[int, int, float]]]:
        """Document and item -> word ranges that may hold the item, with their cosine."""
        begins = _runs(of_text, STEP_WORDS)
        sums = np.zeros((len(begins) + 1, self.weighted.shape[1]), np.float32)
        np.cumsum(_run_sums(self.weighted, terms, begins, STEP_WORDS), axis=0, out=sums[1:])
        text_of, ends = of_text[begins], np.append(begins[1:], len(terms))
        first_run = np.searchsorted(begins, bounds)
        n_runs, n_words = np.diff(first_run), np.diff(bounds)
        found = defaultdict(list)
        for width, (items, vectors, least, lengths) in self.by_width.items():
            full = np.flatnonzero(text_of[: max(0, len(begins) - width + 1)] == text_of[width - 1 :])
            # Texts without a full window, if they have enough words for a paraphrase.  All their words
            # may come from the item, so the cosine to expect follows from their length.
            short = np.flatnonzero((n_runs < width) & (n_words >= PARAPHRASE * lengths.min()))
            least_short = np.outer(np.sqrt(n_words[short], dtype=np.float32), COSINE / np.sqrt(lengths))
            for first, stop, enough in ((full, full + width, least), (first_run[short], first_run[short + 1], least_short)):
                windows = sums[stop] - sums[first]
                cosine = (windows @ vectors) / np.maximum(np.linalg.norm(windows, axis=1), 1e-9)[:, None]
                near, of_item = np.nonzero(cosine >= enough)
                for i in np.unique(of_item):
                    _, length, _, _, own_terms = self.items[items[i]]
                    rows = near[of_item == i]
                    at = first[rows]
                    # The window and some words around it, within its text.
                    low = np.maximum(begins[at] - STEP_WORDS, bounds[text_of[at]])
                    high = np.minimum(ends[stop[rows] - 1] + STEP_WORDS, bounds[text_of[at] + 1])
                    words = low[:, None] + np.arange((width + 2) * STEP_WORDS)
                    own = np.zeros(BUCKETS, bool)
                    own[own_terms] = True
                    held = (own[terms[np.minimum(words, len(terms) - 1)]] & (words < high[:, None])).sum(1)
                    # With fewer of the item's words no common subsequence is long enough.
                    for k in np.flatnonzero(held >= PARAPHRASE * length):
                        found[int(text_of[at[k]]), int(items[i])].append((int(low[k]), int(high[k]), float(cosine[rows[k], i])))
        return found

    def search(self, column: pa.Array) -> list[list[dict]]:
        """For each text, the items it holds."""
        leaks: list[list[dict]] = [[] for _ in range(len(column))]
        for first_text, offsets, data, terms, of_text, starts, ends in _documents(column):
            if not len(terms):
                continue
            bounds = np.searchsorted(of_text, np.arange(len(offsets)))
            for (text, item), spots in self._candidates(terms, of_text, bounds).items():
                item_id, length, places, answer, _ = self.items[item]
                best = None
                for low, high, cosine in spots:
                    words = _WORD.findall(data[starts[low] : ends[high - 1]].tobytes().decode().lower())
                    shared = common_subsequence(places, length, words) / length
                    has_answer = len(answer.intersection(words)) >= ANSWER * len(answer)
                    if shared >= VERBATIM or shared >= PARAPHRASE and has_answer:
                        best = max(best or (0.0,), (shared, cosine, has_answer))
                if best:
                    leaks[first_text + text].append({"item_id": item_id, "overlap": best[0], "cosine": best[1], "answer_found": best[2]})
        return leaks


LEAK_TYPE = "array<struct<item_id: long, overlap: double, cosine: double, answer_found: boolean>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64()), ("cosine", pa.float64()), ("answer_found", pa.bool_())]))


def _search(sent):
    """Column function that searches texts for the items in the broadcast ``sent``."""

    @F.arrow_udf(LEAK_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakSearch(*sent.value)
        for column in batches:
            yield pa.array(finder.search(column), _LEAKS)

    return search


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", answer: str | None = None, into: str = "leaks") -> DataFrame:
    """``docs`` with ``into``: the benchmark items each text holds, with the share of the item's words
    found in order, the cosine, and whether the answer is there.

    ``answer`` names the benchmark's answer column, if it has one; else the rarest fifth of an item's
    words stands for the answer.  NULL and empty texts hold nothing; NULL or empty items and repeated
    items are ignored; without items nothing is found.  A column named ``into`` is replaced.
    """
    columns = [F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer")]
    items = [tuple(r) for r in benchmark.select(*columns).where("text IS NOT NULL").distinct().orderBy("id", "text").collect()]
    nothing = F.array().cast(LEAK_TYPE)
    if not items:
        return docs.withColumn(into, nothing)
    seen, n, size = document_frequencies(docs, text)
    idf = np.log((n + 1) / (seen + 1)).clip(0) + 0.01
    basis = latent_basis(docs, idf, size, text)
    send = docs.sparkSession.sparkContext.broadcast
    found = [_search(send((items[at : at + ITEMS_AT_ONCE], idf, basis)))(F.col(text)) for at in range(0, len(items), ITEMS_AT_ONCE)]
    return docs.withColumn(into, F.concat(*found) if len(found) > 1 else found[0])


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **columns) -> DataFrame:
    """One row for each document and benchmark item it holds: ``key``, item_id, overlap, cosine, answer_found."""
    marked = mark_leaks(docs.select(F.col(key), F.col(text).alias("text")), benchmark, **columns)
    return marked.select(key, F.inline("leaks"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns unchanged."""
    leaks = free_name(docs, "_leaks")
    return mark_leaks(docs, benchmark, text, into=leaks).where(F.size(leaks) == 0).drop(leaks)


def find_document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
