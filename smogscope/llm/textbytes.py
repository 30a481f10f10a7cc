"""Word and n-gram views of Arrow text columns, vectorised over UTF-8 bytes.

Every non-ASCII character counts as part of a word, so word borders can be
found on bytes alone; lower-casing touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# Bytes of words: digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True
# Bytes of words split at white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

CHUNK_BYTES = 3_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


class Text(NamedTuple):
    """Bytes of several texts, and where each begins (one more entry ends the last)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words, and the number of words before each text (plus the total)."""

    start: np.ndarray
    end: np.ndarray
    before: np.ndarray


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Text]]:
    """Slices of the batches holding about ``limit`` bytes of text (one row at
    least), with the column's bytes; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
            yield (
                batch.slice(low, high - low),
                Text(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]),
            )
            low = high


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` that do not cross from one text to the next."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def _weighted_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of every byte's value times the power of its place, from 0."""
    global _powers, _inverses
    if len(_powers) <= len(data):
        _powers = np.full(len(data) + 1, _BASE)
        _inverses = np.full(len(data) + 1, _INVERSE)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers[: len(data)], out=sums[1:])
    return sums


def _long_sum(data: np.ndarray) -> np.uint64:
    """The last of the weighted sums of a very long range, part by part."""
    total = 0
    for low in range(0, len(data), CHUNK_BYTES):
        total += int(_weighted_sums(data[low : low + CHUNK_BYTES])[-1]) * pow(int(_BASE), low, 1 << 64)
    return np.uint64(total % (1 << 64))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte range, given in order of their
    starts. Memory depends on the number of ranges, not on the bytes."""
    h = np.zeros(len(start), dtype=np.uint64)
    for low, high in span_blocks(end - start):
        first, last = int(start[low]), int(end[low:high].max())
        if high == low + 1 and last - first > CHUNK_BYTES:
            h[low] = _long_sum(data[first:last])
            continue
        for i, j in _close_ranges(start, low, high):
            first, last = int(start[i]), int(end[i:j].max())
            sums, own = _weighted_sums(data[first:last]), start[i:j] - first
            h[i:j] = (sums[end[i:j] - first] - sums[own]) * _inverses[own]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _close_ranges(start: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Runs of ranges that start within ``CHUNK_BYTES`` of the first of them."""
    while low < high:
        end = min(high, int(np.searchsorted(start, start[low] + CHUNK_BYTES, side="right")))
        yield low, end
        low = end


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: each member's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return group, np.arange(len(group)) - first[group]


def span_blocks(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring spans that hold about ``limit`` bytes each."""
    total = np.cumsum(sizes)
    low = 0
    while low < len(sizes):
        before = total[low] - sizes[low]
        high = max(low + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield low, high
        low = high


class GramPresence:
    """Distinct hashed byte n-grams of each text.

    N-grams of the given sizes share ``1 << bits`` buckets. A text shorter
    than a size has no n-gram of it.
    """

    def __init__(self, sizes: tuple[int, ...], bits: int):
        self.sizes, self.bits = sizes, bits
        self._last = np.zeros(1 << bits, dtype=np.int64)

    def _codes(self, data: np.ndarray) -> list[np.ndarray]:
        """Bucket of the n-gram at every byte, per size."""
        data, codes = data.astype(np.uint64), []
        for size in self.sizes:
            code = np.full(max(0, len(data) - size + 1), size, dtype=np.uint64)
            for j in range(size):
                code = (code << np.uint64(8)) | data[j : len(data) - size + 1 + j]
            codes.append(((code * _BASE) >> np.uint64(64 - self.bits)).astype(np.int64))
        return codes

    def _of_long_text(self, data: np.ndarray) -> np.ndarray:
        """Bucket numbers of one text, slice by slice; slices overlap by an n-gram."""
        found = np.zeros(1 << self.bits, dtype=bool)
        for low in range(0, len(data), CHUNK_BYTES):
            for code in self._codes(data[low : low + CHUNK_BYTES + max(self.sizes) - 1]):
                found[code] = True
        return np.flatnonzero(found)

    def __call__(self, text: Text) -> Iterator[np.ndarray]:
        """Bucket numbers per text, each once."""
        if len(text.offsets) == 2 and len(text.data) > CHUNK_BYTES:
            yield self._of_long_text(text.data)
            return
        codes = self._codes(text.data)
        for low, high in zip(text.offsets[:-1], text.offsets[1:]):
            own = [c[low : max(low, high - size + 1)] for c, size in zip(codes, self.sizes)]
            grams = np.concatenate(own)
            order = np.arange(len(grams))
            self._last[grams] = order
            yield grams[self._last[grams] == order]
