"""Vectorised word splitting and sequence hashing over Arrow batches of texts.

Texts are read as one run of UTF-8 bytes. Word and window hashes come from prefix sums of a
polynomial hash modulo 2**64, so every word or window of a batch costs a few array operations
and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of text handled at once; a longer text is still handled whole, in about 50 times its size.
SLICE_BYTES = 1_000_000

#: Longest table of powers that a worker keeps; those for longer texts are made anew.
KEPT_POWERS = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, KEPT_POWERS), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) == KEPT_POWERS:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(x: np.ndarray, seed: int) -> np.ndarray:
    """An independent hash of 64-bit hashes for each seed."""
    return mix(x ^ np.uint64((seed + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))


class SequenceHash:
    """Hashes of any span of a sequence of 64-bit values, from one pass over it."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, n), out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per half-open span; equal spans have equal hashes wherever they stand."""
        shift = _power_table(_INVERSE, len(self._sums))[start]
        return mix((self._sums[end] - self._sums[start]) * shift)

    def windows(self, length: int) -> np.ndarray:
        """The hash of each span of a fixed length."""
        n = max(0, len(self._sums) - length)
        sums = self._sums
        return mix((sums[length : length + n] - sums[:n]) * _power_table(_INVERSE, len(sums))[:n])


#: A random value per byte, so that short byte strings hash well.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_classes(separators: bytes) -> np.ndarray:
    """A byte table that keeps every byte but the separators, which become 0."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # a NUL is an ordinary character of a word
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


#: Words split at ASCII white space only and are kept as they are.
PLAIN_WORDS = byte_classes(b" \t\n\x0b\x0c\r")


def _folded() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    for c in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[c] = c
    for c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[c] = c + 32
    table[128:] = np.arange(128, 256)
    return table


#: Words of letters and digits, ASCII letters in lower case, other ASCII characters as separators.
FOLDED_WORDS = _folded()


class Texts(NamedTuple):
    """Consecutive rows of a batch: the bytes of their texts and where each row begins and ends."""

    batch: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[Texts]:
    """Rows of the batches in slices of about SLICE_BYTES of text; a NULL text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(buffers[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
            last = min(len(texts), max(last, first + 1))
            here = offsets[first : last + 1]
            yield Texts(batch.slice(first, last - first), data[here[0] : here[-1]], here - here[0])
            first = last


class Words(NamedTuple):
    """Words of a slice of texts in order: row, byte span and hash of each; bounds[i]:bounds[i+1] are row i's."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def split_words(texts: Texts, table: np.ndarray) -> Words:
    """Words of the texts under a byte table: runs of bytes that the table does not map to 0."""
    mapped = table[texts.data]
    inside = mapped != 0
    n, rows = len(inside), len(texts.offsets) - 1
    begins, ends = inside.copy(), inside.copy()
    if n:
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = texts.offsets[1:-1]
        begins[edges[edges < n]] = inside[edges[edges < n]]
        ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(start, texts.offsets)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    return Words(row, start, end, SequenceHash(BYTE_VALUES[mapped]).spans(start, end), bounds)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed longs that Spark stores."""
    return pa.array(x.view(np.int64))


def within_rows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and first position of every window of a length that lies inside one row."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return row, np.arange(counts.sum()) - before[row] + bounds[:-1][row]
