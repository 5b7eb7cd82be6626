"""Word hashes for whole Arrow batches of texts, computed on their UTF-8 bytes with numpy.

A word is a run of bytes that a 256-entry table marks as word bytes. UTF-8 never
uses ASCII bytes inside a longer character, so splitting bytes at ASCII white space
splits the text at the same places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so that arrays of 8 bytes a character stay small.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that white space separates.
NOT_SPACE = ~SPACE
#: Bytes of words of letters and digits; every non-ASCII character counts as a letter.
LETTERS = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    LETTERS[_low:_high] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finisher)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, _BASE)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps = np.full(size, _BASE_INVERSE)
            steps[0] = 1
            cls.down = np.multiply.accumulate(steps)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray) -> Iterator[slice]:
    """Row ranges of about SLICE_BYTES each; a longer text has one of its own."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield slice(at, to)
        at = to


def words_of(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """Words of each text with 64-bit hashes; A-Z count as a-z. Covers all texts, slice by slice."""
    data, offsets = utf8(texts)
    value = np.where(word_bytes, LOWER.astype(np.uint64) + np.uint64(1), np.uint64(0))
    for rows in slices(offsets):
        own = offsets[rows.start : rows.stop + 1]
        part, own = data[own[0] : own[-1]], own - own[0]
        inside = word_bytes[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = own[:-1][np.diff(own) > 0]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        if len(starts):
            up, down = _Powers.of(len(part))
            hashes = mix(np.add.reduceat(value[part] * up[: len(part)], starts) * down[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(rows, part, own, starts, np.searchsorted(starts, own), hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    counts = words.counts()
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = (runs + padded[k : k + n]) * _BASE
    runs = mix(runs)
    keep = np.arange(n) + size <= np.repeat(words.first[1:], counts)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        total = np.uint64(counts[i])
        for h in words.hashes[words.first[i] : words.first[i + 1]]:
            total = np.uint64((int(total) + int(h)) * int(_BASE) & 0xFFFFFFFFFFFFFFFF)
        runs[words.first[i]] = mix(np.array([total], np.uint64))[0]
        keep[words.first[i]] = True
    held = np.concatenate([[0], np.cumsum(keep)])
    return runs[keep], held[words.first]
