"""Hashed words of many texts at once, with numpy on their UTF-8 bytes.

Words are runs of letters, digits and non-ASCII characters; A-Z count as lower case.  A word's
hash is a polynomial of its bytes, taken from one running sum over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

_BYTES = np.arange(256)
LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWERED >= 97) & (LOWERED <= 122)) | (_BYTES >= 128)

_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base (or of its inverse)."""
    if len(_powers[inverse]) < n:
        factors = np.full(max(n, 1 << 20), _UNBASE if inverse else _BASE, np.uint64)
        factors[0] = 1
        _powers[inverse] = np.multiply.accumulate(factors)
    return _powers[inverse][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (one more entry than texts).
    NULL texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) text of runs of about ``size`` bytes, so that the arrays made
    from one run stay in the processor's cache.  A longer text is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first and last (exclusive) byte of each word of the texts in ``data``."""
    inside = IN_WORD[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWERED[data] + np.uint64(1)) * powers(len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX, np.searchsorted(offsets, starts, "right") - 1, starts, ends
