"""Hashes of words and of runs of successive words, for whole columns of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLANK_BYTES = b" \t\n\v\f\r"
TEXT_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
# 0 for blanks, which end words; bytes of several-byte characters are never blanks.
BYTE_VALUES = np.array([0 if b in BLANK_BYTES else b + 1 for b in range(256)], np.uint64)


@cache
def _powers(size: int, base: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``size``."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` bytes of text; a longer text is a slice of its own."""
    offsets = _offsets(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1, start + 1)
        yield batch.slice(start, end - start)
        start = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and where each text's words start in that list.

    Words are what blanks separate, unchanged; a null text has none.  The second array has one more entry
    than there are texts.
    """
    offsets = _offsets(texts)
    first, end = offsets[0], offsets[-1]
    if first == end:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:end]
    offsets = offsets - first
    values = BYTE_VALUES[data]
    inside = values > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    size = 1 << max(int(len(data) - 1).bit_length(), 16)
    values *= _powers(size, BASE)[: len(data)]
    # The powers count from the start of the data; dividing by the word's first one makes its hash its own.
    hashes = np.add.reduceat(values, starts) * _powers(size, pow(BASE, -1, 1 << 64))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """The hash of each run of ``length`` successive words; runs may cross from one text into the next."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(base) + words[i : i + len(runs)]
    return mix(runs)
