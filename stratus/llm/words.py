"""Whole-column text handling in numpy: split the UTF-8 bytes of many texts at once, hash words, cut batches.

Python tasks receive texts as Arrow columns. These helpers work on the column's byte buffer, so a
word costs some tens of nanoseconds and no Python string is made for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled at a time, in bytes. Bounds a task's memory; a longer single text is handled alone.
SLICE_BYTES = 2 << 20
#: The same where nothing is gained by handling many texts at once: arrays then fit the processor's cache.
SMALL_SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: 0 for white space, 1 for letters, digits and everything beyond ASCII, 2 for punctuation.
_KIND = np.array([0 if _SPACE[b] else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C1B
_MASK = (1 << 64) - 1

_codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES = _codes.copy()
_codes[_SPACE] = 0
_FOLDED = _codes.copy()
_FOLDED[65:91] = _codes[97:123]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions below n."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(18, (n - 1).bit_length())
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, np.uint64(b))], dtype=np.uint64)
                        for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of a batch whose texts hold about limit bytes at most; every row comes once, in order."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text starts (with the end as last entry).

    Null texts are empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word (a run without ASCII white space inside one text) and the number of words per text."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = texts[:-1][texts[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.diff(np.searchsorted(starts, texts))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z taken as a-z. Equal words have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(data))
    sums = np.add.reduceat(_FOLDED[data] * powers[:len(data)], starts)
    return mix(sums * inverse[starts])


def substring_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes data[start:end] for arrays of starts and ends; equal substrings have equal hashes."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * powers[:len(data)], dtype=np.uint64)]
    return lambda start, end: mix((sums[end] - sums[start]) * inverse[start])


def first_letters(data: np.ndarray, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for the first two bytes of each word, with A-Z taken as a-z."""
    folded = np.arange(256)
    folded[65:91] += 32
    following = np.minimum(starts + 1, max(len(data) - 1, 0))
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    alone = (starts + 1 >= len(data)) | _SPACE[data[following]] | edge[following]
    return (folded[data[starts]] * 257 + np.where(alone, 0, folded[data[following]])) * 40503 >> 7


def text_tokens(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and runs of punctuation, case kept, and their number per text."""
    kind = _KIND[data]
    first = kind > 0
    first[1:] &= kind[1:] != kind[:-1]
    edges = texts[:-1][texts[:-1] < len(data)]
    first[edges] = kind[edges] > 0
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) - 1, np.int64)
    powers, inverse = _power_tables(len(data))
    sums = np.add.reduceat(_codes[data] * powers[:len(data)], starts)
    return mix(sums * inverse[starts]), np.diff(np.searchsorted(starts, texts))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of width words and their number per text, repeats included.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    ends = np.cumsum(counts)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(ends - counts, made) + (np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made))
    last = np.repeat(ends, made)
    total = np.zeros(len(first), np.uint64)
    padded = np.r_[words, np.zeros(width, np.uint64)]
    for k in range(width):
        at = first + k
        total = total * np.uint64(_BASE) + np.where(at < last, padded[at] | np.uint64(1), np.uint64(0))
        total ^= total >> np.uint64(29)
    return mix(total), made


def _cut(data: np.ndarray, texts: np.ndarray, cut: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    cut[texts[:-1][texts[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    offsets = np.r_[starts, len(data)].astype(np.int64)
    chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return chunks, np.diff(np.searchsorted(starts, texts))


def blank_led_chunks(data: np.ndarray, texts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut every text before each run of blanks; returns the chunks and their number per text."""
    cut = data == 32
    cut[1:] &= data[:-1] != 32
    return _cut(data, texts, cut)


def space_led_chunks(data: np.ndarray, texts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut every text before each run of white space; returns the chunks and their number per text.

    Pre-tokenizers that never join a visible character with white space after it give the same
    tokens for a text as for its chunks one by one. No cut is made after white space beyond ASCII.
    """
    space = _SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    at = at[at >= 3]
    wide = (data[at - 2] == 0xC2) & (data[at - 1] >= 0x80) | np.isin(data[at - 3], (0xE1, 0xE2, 0xE3)) & (data[at - 1] >= 0x80)
    cut[at[wide]] = False
    return _cut(data, texts, cut)
