"""Words of many texts at once, as flat numpy arrays over an Arrow column's bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. The Python tasks of this package split and hash whole batches here, so that no
Python code runs per word. `WORD_PATTERN` is the same rule for Spark's SQL functions.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Small enough that freed arrays of 8 bytes for each byte of text are used again, not returned to the system.
SLICE_BYTES = 3_000_000

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64 bits; the same input always gives the same output."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    """base to the powers 0 to size - 1, modulo 2^64; kept for the next call."""
    if len(_powers[base]) < size:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:size]


class Words(NamedTuple):
    """Word i is data[start[i]:end[i]]; text t has the words bounds[t] to bounds[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, equal on every machine. The words must be in the order of the text."""
        size = len(self.data)
        if size > 2 * SLICE_BYTES and len(self.start) > 1:  # in parts, as the sums take 8 bytes for each byte of text
            half = min(len(self.start) - 1, max(1, int(np.searchsorted(self.start, self.start[0] + (self.end[-1] - self.start[0]) // 2))))
            return np.concatenate([self._between(0, half).hashes(), self._between(half, len(self.start)).hashes()])
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(_BASE, size), out=sums[1:])
        own = (sums[self.end] - sums[self.start]) * _power(_BASE_INVERSE, size + 1)[self.start]
        return mix(own + (self.end - self.start).astype(np.uint64))

    def _between(self, first: int, last: int) -> Words:
        low, high = self.start[first], self.end[last - 1]
        return Words(self.data[low:high], self.start[first:last] - low, self.end[first:last] - low, self.bounds)

    def text_index(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def pick(self, index: np.ndarray) -> Words:
        """The words at these positions, as one text."""
        return Words(self.data, self.start[index], self.end[index], np.array([0, len(index)]))


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True) -> Words:
    """Words of all texts; a null text has none. lower: turn A-Z into a-z."""
    offsets, data = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = _IN_WORD[data]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[heads] = inside[heads]
    tails = heads[1:] - 1
    last[tails] = inside[tails]
    start = np.flatnonzero(first)
    return Words(data, start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a column of texts or binaries; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, places, values = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice have about limit bytes; a longer text stays whole, alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)
    release()


def release() -> None:
    """Give freed memory back to the system: the Python process outlives its task, and the next stage needs room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory
    if trim:
        trim(0)


def run_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes laid end to end: each element's run, and its position in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of size words within a text, and give its text; a shorter text with words has one run, of all."""
    counts = np.diff(words.bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text, place = run_lengths(runs)
    first = words.bounds[:-1][text] + place
    length = np.minimum(counts, size)[text]
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        here = k < length
        own = hashes[np.where(here, first + k, 0)] if len(hashes) else np.zeros(0, np.uint64)
        total = np.where(here, mix(total + own + np.uint64(k)), total)
    return total, text


def spell(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words, each between two spaces: byte, its word, its place in that."""
    word, place = run_lengths(words.end - words.start + 2)
    edge = (place == 0) | (place == (words.end - words.start + 1)[word])
    byte = np.full(len(word), 0x20, np.uint64)
    byte[~edge] = words.data[(words.start[word] + place - 1)[~edge]]
    return byte, word, place


def grams(byte: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of size (7 at most) bytes within a word, which hold the bytes as they are, and where each ends."""
    ends = np.flatnonzero(place >= size - 1)
    key = np.full(len(ends), size, np.uint64)
    for k in range(size - 1, -1, -1):
        key = key << np.uint64(8) | byte[ends - k]
    return key, ends
