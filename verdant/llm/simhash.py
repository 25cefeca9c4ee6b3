"""Near-duplicate documents by SimHash fingerprints, compared exactly and tile by tile.

A fingerprint differs from another in at least as many bits as the population counts of their
four 16-bit quarters differ.  So fingerprints are kept in tiles of equal counts, and a pair of
tiles is compared (exclusive-or, then bit counts) only if their counts lie within the radius;
no pair within the radius is missed.  Exact copies share a fingerprint and are compared once.
Of the links a tile pair finds, it reports only as many as keep the linked rows connected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import free_name, read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
TILE_ROWS = 1024

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: each bit is that of most of its shingles' hashes (0 on a tie)."""
    words = _WORD.findall(text.translate(_LOWER)) if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [" ".join(words)]
    else:
        shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text, as the signed long with the same 64 bits; 0 for texts without words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _spanning_pairs(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of links that connect what ``close`` connects, without its cycles."""
    rows, cols = np.nonzero(close)
    if len(rows) <= sum(close.shape):
        return rows, cols
    none = close.shape[0]
    of_row, of_col = np.arange(none), np.full(close.shape[1], none)
    while True:  # the smallest row number spreads over each connected part
        of_col = np.minimum(of_col, np.where(close, of_row[:, None], none).min(0))
        better = np.minimum(of_row, np.where(close, of_col[None, :], none).min(1))
        if (better == of_row).all():
            break
        of_row = better
    # Link each column to a row beside it in its part, and each row likewise: via any one link of theirs.
    first_col = np.where(close.any(1), close.argmax(1), -1)
    hub = np.full(none + 1, -1)  # a column that the part's smallest row links to
    hub[:none] = first_col
    linked = np.flatnonzero(first_col >= 0)
    cols_in = np.flatnonzero(of_col < none)
    return np.concatenate([linked, of_col[cols_in]]), np.concatenate([hub[of_row[linked]], cols_in])


def _compare(radius: int):
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a_side, b_side = [], []
            for left, right in zip(batch["a"], batch["b"]):
                a, b = np.asarray(left, np.int64), np.asarray(right, np.int64)
                close = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius
                if close.any():
                    i, j = _spanning_pairs(close)
                    a_side.append(a[i])
                    b_side.append(b[j])
            if a_side:
                found = pd.DataFrame({"u": np.concatenate(a_side), "v": np.concatenate(b_side)})
                yield found[found.u != found.v].drop_duplicates()

    return pairs


def link_fingerprints(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (``u``, ``v``) that connect every two fingerprints of ``distinct`` (one column
    ``fp``, each value once) which are joined by steps of at most ``radius`` bits.  The links may
    join the two ends of several such steps directly."""
    quarters = [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(4)]
    keyed = distinct.withColumn("key", F.array(*quarters))
    # At most 17^4 rows, whatever the size of the corpus.
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    tiles = stored(
        keyed.join(sizes, "key")
        .groupBy("key", F.pmod(F.xxhash64("fp"), "tiles").alias("tile"))
        .agg(F.collect_list("fp").alias("fps")),
        "simhash-tiles",
    )
    # Of each two neighbouring count vectors, one looks for the other.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    step = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in steps)))
    left = tiles.select("key", F.col("tile").alias("tile_a"), F.col("fps").alias("a"), step.alias("step")).select(
        "tile_a", "a", F.zip_with("key", "step", lambda k, s: k + s).alias("key"), (F.array_max(F.transform("step", F.abs)) == 0).alias("same")
    )
    right = tiles.select("key", F.col("tile").alias("tile_b"), F.col("fps").alias("b"))
    near = left.join(right, "key").where("NOT same OR tile_a <= tile_b").select("a", "b")
    return near.mapInPandas(_compare(radius), "u long, v long")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``u``, ``v``); the root is the smallest node.

    Alternates two steps until every node points straight at its root: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).where("u != v").distinct()
        large = stored(large, "components")
        least = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).union(least.select("u", "root").toDF("u", "v"))
        edges = stored(small.where("u != v").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``row_hash`` (of key and text), ``fp`` and
    ``component``, the smallest key that is reachable over links of at most ``radius`` bits.

    NULL and empty texts have fingerprint 0 and are linked like any other.  NULL keys count only
    where a component has no other; it is NULL then.  Repeated rows are all returned.
    """
    marked = stored(
        docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row_hash"), fingerprint(F.col(text), shingle_words).alias("fp")),
        "simhash",
    )
    distinct = stored(marked.groupBy("fp").agg(F.min("key").alias("first")), "simhash-distinct")
    roots = connected_components(link_fingerprints(distinct.select("fp"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    classes = rooted.select("fp", "root").join(smallest, "root").select("fp", "root", "component")
    return marked.join(classes, "fp").select(F.col("key").alias(key), "row_hash", "fp", "root", "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest key (NULL last)."""
    groups = near_duplicates(docs, key, text, **settings)
    row = free_name(docs, "_row")
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("row_hash").alias(row))).alias("kept"))
    hashed = docs.withColumn(row, F.xxhash64(key, text))
    return hashed.join(kept.select(f"kept.{row}"), row, "left_semi").dropDuplicates([row]).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )
