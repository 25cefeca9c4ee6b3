"""Token files for training: concatenated ids with Elias-Fano encoded document boundaries.

A file holds the documents of one range of keys, in ascending order: their token ids end to end
(16-bit where the vocabulary allows, else 32-bit, little-endian), then two rising sequences in
Elias-Fano form, the keys and the offsets at which documents end, then a JSON footer and its
length in the last 4 bytes.  Elias-Fano takes about 2 + log2(limit / count) bits a value and finds
any one of them through a small table of sampled positions, so a reader can seek to a document
without a table of 64-bit offsets.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from verdant.llm.shared import read_table, stored
from verdant.session import scratch_dir

END_ID = 2
FILE_BYTES = 48 << 20  # of text in a file
SAMPLE_EVERY = 256  # one sampled position for so many values
_TEXTS_AT_ONCE = 1_000_000  # characters encoded before the ids are written
_PIECES_KEPT = 600_000  # about 250 MB in each Python worker


class EliasFano:
    """A non-falling sequence of non-negative integers, each found in near-constant time."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", np.zeros(0, np.uint64))
        low_bits = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1)
        marks = (values >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        high = np.zeros(int(marks[-1]) + 1, np.uint8)
        high[marks.astype(np.int64)] = 1
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), marks[::SAMPLE_EVERY].copy())

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low parts of the values from ``first`` up to ``last``."""
        if not self.low_bits:
            return np.zeros(last - first, np.uint64)
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[a // 8 : (b + 7) // 8], bitorder="little")[a % 8 :][: b - a]
        return (bits.reshape(-1, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE_EVERY]), i % SAMPLE_EVERY
        high = np.frombuffer(self.high, np.uint8)
        byte, skip, width = at // 8, at % 8, 64
        while True:  # a wider look wherever the next marks lie far apart
            marks = np.flatnonzero(np.unpackbits(high[byte : byte + width], bitorder="little")[skip:])
            if len(marks) > left:
                return ((at + int(marks[left]) - i) << self.low_bits) + int(self._low(i, i + 1)[0])
            width *= 2

    def values(self) -> np.ndarray:
        marks = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")).astype(np.uint64)
        return ((marks - np.arange(self.count, dtype=np.uint64)) << np.uint64(self.low_bits)) + self._low(0, self.count)

    def parts(self) -> tuple[dict, bytes]:
        """Description and bytes, for a file."""
        samples = self.samples.astype("<u8").tobytes()
        return {"count": self.count, "low_bits": self.low_bits, "sizes": [len(self.low), len(self.high), len(samples)]}, self.low + self.high + samples

    @classmethod
    def from_parts(cls, about: dict, data: bytes) -> EliasFano:
        a, b, _ = np.cumsum(about["sizes"])
        return cls(about["count"], about["low_bits"], data[:a], data[a:b], np.frombuffer(data[b:], "<u8"))


class TextEncoder:
    """Token ids of whole texts, as bytes, with the ids of frequent pieces remembered.

    A byte-level tokenizer never joins what stands before a space to what stands behind it, unless
    there is more white space on both sides.  So texts are cut at spaces and each distinct piece is
    encoded once; texts with such runs of white space, and those of other kinds of tokenizers, are
    encoded whole.  It never joins letters or digits to marks either, so commas, full stops and line
    ends behind words are pieces of their own, unless other marks or white space stand beside them.
    """

    _RUNS = re.compile(r"\s (?:\s|\Z)")
    _JOINED = re.compile(r"[,.](?:(?<![^\W_][,.])[ \n]|\n\s)")
    # What stands for a mark in a cut text; \1 opens a piece that has no space before it.
    _MARKS = ((", ", " \2 ", ","), (".\n", " \4 \1", ".\n"), (". ", " \3 ", "."))

    def __init__(self, tokenizer_json: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._json, self._type = tokenizer_json, id_type
        about = json.loads(tokenizer_json)
        split = about.get("pre_tokenizer") or {}
        self._by_piece = (
            about.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(re.search(r"\s", t["content"]) or t["content"].isalpha() or t["lstrip"] or t["rstrip"] or t["single_word"] for t in about.get("added_tokens", []))
        )
        # The characters that stand for bytes in the vocabulary, learned from texts that hold every byte.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        samples = [chr(c) for c in (*range(0x800), *range(0x800, 0xD800, 0x400), 0xE000, *range(0x10000, 0x110000, 0x10000))]
        self._spelled = {byte: char for c in samples for byte, char in zip(c.encode(), spell(c)[0][0])}
        self._pieces = dict(zip("\2\4\3", self._encode([mark for _, _, mark in self._MARKS])))

    def __reduce__(self):
        return TextEncoder, (self._json, self._type)

    def _encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for at in range(0, len(texts), 500):  # few at a time: the library's results take much memory
            out += [np.array(e.ids, self._type).tobytes() for e in self._tokenizer.encode_batch_fast(texts[at : at + 500], add_special_tokens=False)]
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.  Those of letters alone are one word each for the tokenizer, so
        its model encodes them without the search for words, which takes most of the time."""
        words = [p for p in pieces if p.isalpha()]
        ids, ends, tokenize = [], [0], self._tokenizer.model.tokenize
        for word in words:
            spelled = (" " + word).encode().decode("latin-1").translate(self._spelled)
            ids += [token.id for token in tokenize(spelled)]
            ends.append(len(ids))
        data, width = np.array(ids, self._type).tobytes(), np.dtype(self._type).itemsize
        self._pieces.update((w, data[a * width : b * width]) for w, a, b in zip(words, ends, ends[1:]))
        others = [p for p in pieces if not p.isalpha()]
        self._pieces.update(zip(others, self._encode([p[1:] if p[:1] == "\1" else " " + p for p in others])))

    def _cut(self, text: str) -> list[str] | None:
        """The text's pieces, or None if it must be encoded whole."""
        if not self._by_piece or self._RUNS.search(text) or any(map(text.__contains__, "\1\2\3\4")):
            return None
        if not self._JOINED.search(text):
            for mark, cut, _ in self._MARKS:
                text = text.replace(mark, cut)
        return ("\1" + text).split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self._cut(t) for t in texts]
        new = list(set().union(*filter(None, cut)).difference(self._pieces))
        self._learn(new)
        ids_of = self._pieces.__getitem__
        whole = iter(self._encode([t for t, pieces in zip(texts, cut) if pieces is None]))
        ids = [next(whole) if pieces is None else b"".join(map(ids_of, pieces)) for pieces in cut]
        if len(self._pieces) > _PIECES_KEPT:  # what came first is the most frequent
            for piece in new:
                del self._pieces[piece]
        return ids


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder: a local path, or a URI that pyarrow knows (file, hdfs, s3, gs)."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def _writer(folder: str, sent, end_id: int, id_type: str):
    """Writes a partition to a file.  ``sent`` is a broadcast encoder: a Python worker unpacks it once
    and keeps it, with the pieces it has learned, for all its tasks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = sent.value, np.array([end_id], id_type).tobytes()
        store, base = _store(folder)
        # A task that runs again writes another file; only the files of finished tasks are listed.
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.bin"
        keys, sizes, unkeyed, out = [], [], 0, None

        def texts() -> Iterator[tuple[list, list[str]]]:
            ids, group, size = [], [], 0
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids.append(key)
                    group.append(text.as_py() or "")
                    size += len(group[-1])
                    if size > _TEXTS_AT_ONCE:
                        yield ids, group
                        ids, group, size = [], [], 0
            if ids:
                yield ids, group

        for ids, group in texts():
            out = out or store.open_output_stream(f"{base}/{name}")
            for key, data in zip(ids, encoder.encode(group)):
                out.write(data + end)
                unkeyed += key is None
                if key is not None:
                    keys.append(key)
                sizes.append(len(data) // len(end) + 1)
        if out:
            least = keys[0] if keys else 0
            about = {"type": id_type, "unkeyed": unkeyed, "least_key": least, "ids": int(sum(sizes))}
            about["keys"], key_bytes = EliasFano.of(np.array([k - least for k in keys], np.uint64)).parts()
            about["ends"], end_bytes = EliasFano.of(np.cumsum(sizes)).parts()
            footer = json.dumps(about).encode()
            out.write(key_bytes + end_bytes + footer + len(footer).to_bytes(4, "little"))
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name, "n_documents": len(sizes), "n_ids": about["ids"]}])

    return write


class TokenFile:
    """A token file, opened for reading."""

    def __init__(self, folder: str, name: str):
        store, base = _store(folder)
        self._file = store.open_input_file(f"{base}/{name}")
        size = self._file.size()
        self._file.seek(size - 4)
        length = int.from_bytes(self._file.read(4), "little")
        self._file.seek(size - 4 - length)
        self.about = json.loads(self._file.read(length))
        self._width = np.dtype(self.about["type"]).itemsize
        at = self.about["ids"] * self._width
        parts = []
        for which in ("keys", "ends"):
            self._file.seek(at)
            data = self._file.read(sum(self.about[which]["sizes"]))
            parts.append(EliasFano.from_parts(self.about[which], data))
            at += len(data)
        self._keys, self.ends = parts

    def __len__(self) -> int:
        return self.ends.count

    def keys(self) -> list[int | None]:
        """Keys of all documents in order; those without one stand first."""
        return [None] * self.about["unkeyed"] + [int(k) + self.about["least_key"] for k in self._keys.values()]

    def tokens(self, i: int) -> np.ndarray:
        """Ids of document ``i``, with the end id."""
        start = self.ends[i - 1] if i else 0
        return self.between(start, self.ends[i])

    def between(self, start: int, end: int) -> np.ndarray:
        self._file.seek(start * self._width)
        return np.frombuffer(self._file.read((end - start) * self._width), self.about["type"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write files into ``folder`` in ascending order of ``key``.

    Returns the files in order: ``part``, ``file``, ``n_documents``, ``n_ids`` and ``start``, the
    number of ids in all files before.  ``folder`` must be one that all executors reach.  NULL and
    empty texts are just the end id; NULL keys come first; rows with equal keys all stay, in the
    order of their texts' hashes; no rows give no files.  The tokenizer file is read here, so
    executors need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    id_type = "<u2" if max(vocabulary - 1, end_id) < 1 << 16 else "<u4"
    store, base = _store(folder)
    store.create_dir(base)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange(size // FILE_BYTES + 1, "key", F.xxhash64("text"))
        .sortWithinPartitions("key", F.xxhash64("text"))
    )
    sent = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_json, id_type))
    files = stored(
        ordered.mapInArrow(_writer(folder, sent, end_id, id_type), "part long, file string, n_documents long, n_ids long"), "token-files"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """What the files hold, one row a document: key, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, first in zip(batch["file"], batch["start"]):
                source = TokenFile(folder, name)
                ends, keys = source.ends.values().astype(np.int64), source.keys()
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(keys), 2000):
                    part = slice(at, at + 2000)
                    base = int(starts[at])
                    ids = source.between(base, int(ends[part][-1])).astype("<u4")
                    yield pd.DataFrame({
                        key: pd.array(keys[part], "Int64"), "start": starts[part] + first, "n_tokens": ends[part] - starts[part],
                        "ids_crc32": [zlib.crc32(ids[a - base : b - base]) for a, b in zip(starts[part], ends[part])],
                    })

    # Few rows, each a large file: one task for each.
    spread = files.select("file", "start").repartition("file")
    return spread.mapInPandas(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_and_read(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files into the shared scratch folder and return what they hold."""
    folder = scratch_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer_file()), folder)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document in the corpus's token files."""
    return write_and_read(read_table(spark, root, "documents").select("doc_id", "text"))
