"""Text that repeats across documents, found by sorting suffixes bucket by bucket.

A string of ``LENGTH`` bytes is removed where a document with a smaller key has it as well.  To find
such strings without sorting every suffix of the corpus, suffixes are compared through a cover: a
sample of positions such that equal strings hold a sampled position at the same offset.  (A
difference cover has this property for positions taken modulo its period; here the text itself
chooses the sample, which needs a third as many positions.)

1. Every string's sampled position is named by the bytes that follow it.  Names that occur in one
   document only end the matter for all strings that hold them.
2. The strings around each remaining position go to the bucket of its name, so equal strings meet.
3. Each bucket is sorted alone.  The samples are ranked first, once; a suffix that begins a few bytes
   before its sample is then placed by those few bytes and the sample's rank, however long the tie.
4. What was found is cut out of the documents.

Documents whose whole text a smaller key has too are told by their digests first: all of it goes, and
they need no search.  The others are handled in blocks of bounded size.  A text that many documents share counts once for
each block, so no task ever holds all its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from verdant.llm.shared import read_table, stored
from verdant.llm.wordhash import powers, slices, text_bytes

LENGTH = 50
NAME_BYTES = 22  # bytes that name a sampled position
OFFSETS = LENGTH - NAME_BYTES + 1  # where in a string its sample can stand
BLOCK_BYTES = 8 << 20
LAST_KEY = np.iinfo(np.int64).max  # stands for NULL, after all keys

_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(name: np.ndarray) -> np.ndarray:
    name = (name ^ (name >> np.uint64(32))) * _MIX
    return name ^ (name >> np.uint64(29))


def name_of(starts: np.ndarray) -> np.ndarray:
    """Names of samples, from a row each with the ``NAME_BYTES`` bytes that follow them."""
    return _mixed(((starts + np.uint64(1)) * powers(NAME_BYTES)).sum(1, dtype=np.uint64)).view(np.int64)


def _sampled(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the string at each place: its sample's name, and the sample's offset in it.

    The sample is the first of the positions with the smallest hash of the bytes that follow.
    """
    n = len(data) - NAME_BYTES + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(len(data)), out=sums[1:])
    name = _mixed((sums[NAME_BYTES:] - sums[:n]) * powers(n, inverse=True))
    offset = np.zeros(n, np.uint8)
    reach = 1
    while reach < OFFSETS:
        step = min(reach, OFFSETS - reach)
        later = name[step:] < name[:-step]
        offset = np.where(later, offset[step:] + np.uint8(step), offset[:-step])
        name = np.where(later, name[step:], name[:-step])
        reach += step
    return name.view(np.int64), offset


def _identity(text, offset: int) -> int:
    """Tells the texts around samples apart."""
    return xxhash.xxh64_intdigest(text, offset) - (1 << 63)


class _Block:
    """The documents of one block in a fixed order, less those listed as copies, and the runs of
    strings that share a sample."""

    def __init__(self, table: pa.Table, copies: pa.Table):
        if len(copies):
            table = table.filter(pa.array(~np.isin(table["row"].to_numpy(), copies["name"].to_numpy())))
        keys = table["key"].to_numpy(zero_copy_only=False)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.data, self.offsets = text_bytes(table["text"].combine_chunks().take(pa.array(order)) if len(table) else pa.array([], pa.string()))

    def runs(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Name, document, first and last string's place, and the sample's offset in the first."""
        for first, last in slices(self.offsets):
            begin, end = int(self.offsets[first]), int(self.offsets[last])
            # A very long text is read in parts that overlap by one string.
            for at in range(begin, end, 1 << 20):
                part = self.data[at : min(end, at + (1 << 20) + LENGTH - 1)]
                if len(part) < LENGTH:
                    continue
                name, offset = _sampled(part)
                place = np.arange(len(name)) + at
                text = np.searchsorted(self.offsets, place, "right") - 1
                inside = np.flatnonzero(place + LENGTH <= self.offsets[text + 1])
                if not len(inside):
                    continue
                sample = place[inside] + offset[inside]
                new = np.flatnonzero((np.diff(sample, prepend=-1) != 0) | (np.diff(text[inside], prepend=-1) != 0))
                stop = np.append(new[1:], len(inside)) - 1
                yield name[inside[new]], text[inside[new]], place[inside[new]], place[inside[stop]], offset[inside[new]].astype(np.int64)

    def spans(self, names: np.ndarray) -> Iterator[tuple[int, int, int, int, int, int]]:
        """The runs with one of ``names``: identity of their text, name, document, first, last, offset."""
        names = np.unique(names)
        if len(names):
            for name, text, first, last, offset in self.runs():
                at = np.minimum(np.searchsorted(names, name), len(names) - 1)
                for k in np.flatnonzero(names[at] == name).tolist():
                    f, l, o = int(first[k]), int(last[k]), int(offset[k])
                    yield _identity(self.data[f : l + LENGTH].data, o), int(name[k]), int(text[k]), f, l, o


def _apart(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """What was found for a block, and its copies."""
    copy = table["copy"].to_numpy(zero_copy_only=False)
    return table.filter(pa.array(~copy)), table.filter(pa.array(copy))


def _names(table: pa.Table, copies: pa.Table) -> pa.Table:
    """Each name of the block once, with 2 if several documents have it."""
    runs = list(_Block(table, copies).runs())
    name = np.concatenate([r[0] for r in runs]) if runs else np.zeros(0, np.int64)
    text = np.concatenate([r[1] for r in runs]) if runs else np.zeros(0, np.int64)
    order = np.argsort(name, kind="stable")  # documents stay in order within a name
    name, text = name[order], text[order]
    first = np.flatnonzero(np.append(True, name[1:] != name[:-1])) if len(name) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(name)) - 1
    times = np.where(text[first] != text[last], 2, 1) if len(name) else first
    block = table["block"][0].as_py()
    return pa.table({"name": name[first], "block": np.full(len(first), block, np.int32), "times": times.astype(np.int32)})


_SPAN_TYPE = "bucket int, block int, shared boolean, key long, offset int, text binary"


def _repeated_spans(buckets: int):
    def collect(table: pa.Table, repeated: pa.Table) -> pa.Table:
        """The text around each sample with a repeated name; equal ones once, with their smallest key."""
        repeated, copies = _apart(repeated)
        block, found = _Block(table, copies), {}
        if len(table) and len(repeated):
            for identity, name, text, first, last, offset in block.spans(repeated["name"].to_numpy()):
                key = int(block.keys[text])
                known = found.get(identity)
                if known is None:  # documents come in ascending order of keys
                    found[identity] = [name % buckets, key, False, offset, block.data[first : last + LENGTH].tobytes()]
                elif known[1] != key:
                    known[2] = True
        number = table["block"][0].as_py() if len(table) else 0
        rows = list(found.values())
        return pa.table({
            "bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([number] * len(rows), pa.int32()),
            "shared": pa.array([r[2] for r in rows], pa.bool_()), "key": pa.array([r[1] for r in rows], pa.int64()),
            "offset": pa.array([r[3] for r in rows], pa.int32()), "text": pa.array([r[4] for r in rows], pa.binary()),
        })

    return collect


def _ranked(texts: list[bytes], width: int):
    """Sorts ``texts``; returns a function that gives, for a depth, ranks that are equal exactly for
    texts with equal first ``depth`` bytes."""
    rows = np.frombuffer(b"".join(t[:width].ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
    words = np.zeros((len(texts), -(-width // 8) * 8), np.uint8)
    words[:, :width] = rows
    order = np.lexsort(words.view(">u8").astype(np.uint64).T[::-1])
    ordered = rows[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)

    def at(depth: int) -> np.ndarray:
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(common < depth)])
        return ranks

    return at


def sort_bucket(keys: np.ndarray, offsets: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each text around a sample, the strings that a smaller key has too: bit ``o`` stands for
    the string whose sample is at offset ``o``."""
    after = _ranked([t[o:] for t, o in zip(texts, offsets.tolist())], LENGTH)  # the samples' own suffixes
    before = _ranked([t[:o][::-1] for t, o in zip(texts, offsets.tolist())], OFFSETS - 1)
    least = offsets - (np.array([len(t) for t in texts]) - LENGTH)  # offset in the last string
    found = np.zeros(len(texts), np.int64)
    for o in range(OFFSETS):
        here = np.flatnonzero((least <= o) & (o <= offsets))
        if len(here) < 2:
            continue
        suffix = after(LENGTH - o)[here] * len(texts) + before(o)[here]
        order = np.argsort(suffix, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(suffix[order]) != 0))
        smallest = np.repeat(np.minimum.reduceat(keys[here][order], first), np.diff(np.append(first, len(here))))
        found[here[order[keys[here][order] > smallest]]] |= 1 << o
    return found


def _sort(table: pa.Table) -> pa.Table:
    texts, offsets = table["text"].to_pylist(), table["offset"].to_numpy()
    found = sort_bucket(table["key"].to_numpy(), offsets, texts)
    told = np.flatnonzero((found != 0) | table["shared"].to_numpy(zero_copy_only=False))
    texts, offsets = [texts[i] for i in told], offsets[told].tolist()
    starts = np.frombuffer(b"".join(t[o : o + NAME_BYTES] for t, o in zip(texts, offsets)), np.uint8).reshape(-1, NAME_BYTES)
    return pa.table({
        "block": table["block"].take(pa.array(told)), "name": pa.array(name_of(starts)),
        "identity": pa.array([_identity(t, o) for t, o in zip(texts, offsets)], pa.int64()), "found": pa.array(found[told]),
    })


CUT_TYPE = "key long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(keep_text: bool):
    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        found, copies = _apart(found)
        block = _Block(table, copies)
        strings = dict(zip(found["identity"].to_pylist(), found["found"].to_pylist())) if len(found) else {}
        owner: dict[int, int] = {}
        removed: dict[int, list[list[int]]] = {}
        for identity, _, text, first, last, offset in block.spans(found["name"].to_numpy()) if len(table) and len(found) else ():
            which = strings.get(identity)
            if which is None:
                continue
            if block.keys[text] > owner.setdefault(identity, block.keys[text]):
                which = -1  # a document of this block with a smaller key has the whole span
            spans = removed.setdefault(text, [])
            if which == -1:
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = last + LENGTH
                else:
                    spans.append([first, last + LENGTH])
                continue
            for place in range(first, last + 1):
                if which >> (offset - place + first) & 1:
                    if spans and place <= spans[-1][1]:
                        spans[-1][1] = place + LENGTH
                    else:
                        spans.append([place, place + LENGTH])
        rows = []
        for i, key in enumerate(block.keys.tolist()):
            begin, end = int(block.offsets[i]), int(block.offsets[i + 1])
            at, kept = begin, []
            for a, b in removed.get(i, ()):
                kept.append(block.data[at:a].tobytes())
                at = b
            text = b"".join([*kept, block.data[at:end].tobytes()])
            rows.append((key, end - begin, end - begin - len(text), len(removed.get(i, ())), text if keep_text else hashlib.sha256(text).digest()))
        whole = table.filter(pa.array(np.isin(table["row"].to_numpy(), copies["name"].to_numpy())))
        for key, text in zip(whole["key"].to_pylist(), whole["text"]):
            size = len(text.as_buffer())
            rows.append((key, size, size, 1, b"" if keep_text else hashlib.sha256(b"").digest()))
        columns = list(zip(*rows)) or [()] * 5
        return pa.table({n: pa.array(c, pa.binary() if n == "kept" else pa.int64()) for n, c in zip(("key", "n_bytes", "n_removed", "n_spans", "kept"), columns)})

    return cut


def _whole_copies(placed: DataFrame) -> DataFrame:
    """Rows whose whole text a smaller key has too, as block and ``name`` (the row's hash)."""
    digests = placed.where(F.octet_length("text") >= LENGTH).select("key", "row", "block", F.unhex(F.sha2("text", 256)).alias("digest"))
    # Written, so that Spark joins them by their measured size.
    least = stored(digests.groupBy("digest").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most"), "repeated-digests")
    later = digests.join(least, "digest").where("key > least")
    return stored(later.select("block", F.col("row").alias("name"), F.lit(True).alias("copy")), "whole-copies")


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept``, the UTF-8 bytes that remain, or their SHA-256 digest without ``keep_text``.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
    smaller key.  Strings are judged on the texts as given and never cross documents.  Rows with equal
    keys do not take from each other; NULL keys count as the largest.  NULL and empty texts stay empty.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    row = F.xxhash64(key, text)
    placed = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(int(LAST_KEY))).alias("key"), F.col(text).alias("text"), row.alias("row"),
        F.pmod(row, F.lit(blocks)).cast("int").alias("block"),
    )
    copies = _whole_copies(placed)
    by_block = placed.repartition("block").groupBy("block")

    names = by_block.cogroup(copies.groupBy("block")).applyInArrow(_names, "name long, block int, times int")
    repeated = names.withColumn("times", F.sum("times").over(Window.partitionBy("name"))).where("times > 1").select("block", "name", F.lit(False).alias("copy"))
    spans = by_block.cogroup(repeated.unionByName(copies).groupBy("block")).applyInArrow(_repeated_spans(blocks), _SPAN_TYPE)
    found = spans.groupBy("bucket").applyInArrow(_sort, "block int, name long, identity long, found long").withColumn("copy", F.lit(False))
    told = found.unionByName(copies, allowMissingColumns=True)
    cut = by_block.cogroup(told.groupBy("block")).applyInArrow(_cut(keep_text), CUT_TYPE)
    return cut.select(F.when(F.col("key") != int(LAST_KEY), F.col("key")).alias(key), "n_bytes", "n_removed", "n_spans", "kept")


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what remains."""
    cut = remove_repeated_text(read_table(spark, root, "documents"), keep_text=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))
