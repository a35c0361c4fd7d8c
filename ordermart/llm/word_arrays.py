"""Words of many texts at once, as numpy arrays of positions and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 20
#: White space that parts words, and the same with all other ASCII marks that are not letters or digits.
SPACES = b"\t\n\x0b\x0c\r "
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
_ODD = 0x9E3779B97F4A7C15


def folding(separators: bytes) -> bytes:
    """A translation table that lower-cases A-Z and turns ``separators`` into spaces."""
    return bytes(32 if b in separators else b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class Words:
    """Words in text order: the row of their text, their byte range in ``data`` and their hash."""

    rows: range
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def first(self) -> np.ndarray:
        """The index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.rows.start, self.rows.stop + 1))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and the index of each run's first word."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = (total ^ self.hash[k : k + n]) * np.uint64(_ODD)
            total ^= total >> np.uint64(31)
        inside = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return total[inside], inside


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``n`` of each."""
    global _POWERS
    if len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _POWERS = tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
            for base in (_ODD, pow(_ODD, -1, 1 << 64))
        )
    return _POWERS


_POWERS: tuple[np.ndarray, ...] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums over ``data`` from which :func:`range_hashes` reads the hash of any byte range."""
    weights, _ = powers(len(data))
    return np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights[: len(data)], dtype=np.uint64)]


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal ranges have equal hashes wherever they stand."""
    _, inverse = powers(len(sums))
    value = (sums[end] - sums[start]) * inverse[start]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def text_chunks(texts: pa.Array) -> Iterator[tuple[range, bytes, np.ndarray]]:
    """Runs of whole texts of about ``CHUNK_BYTES``: their rows, UTF-8 bytes and where each text starts.

    Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        low, high = int(offsets[at]), int(offsets[to])
        yield range(at, to), data[low:high].to_pybytes() if high > low else b"", offsets[at : to + 1] - low
        at = to


def words_of(texts: pa.Array, table: bytes) -> Iterator[Words]:
    """The words of each chunk of texts, parted by the bytes that ``table`` turns into spaces."""
    for rows, raw, bounds in text_chunks(texts):
        yield find_words(rows, raw, bounds, table)


def find_words(rows: range, raw: bytes, bounds: np.ndarray, table: bytes) -> Words:
    """The words of texts that stand one after another in ``raw``."""
    data = np.frombuffer(raw.translate(table), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 32
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    text = np.searchsorted(bounds, start, "right") - 1 + rows.start
    sums = prefix_sums(data)
    return Words(rows, text, start, end, range_hashes(sums, start, end), data, bounds, sums)
