"""Vectorised word and shingle hashes over Arrow text columns.

Words are hashed for a whole Arrow batch at once: a polynomial hash over the
UTF-8 bytes, taken from running sums, so no Python object is made per word.
Work arrays cover at most ``SLAB`` bytes of text (more only for a single word
longer than that), whatever the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLAB = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: every ASCII character that is neither a letter nor a digit
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(BASE, SLAB + 1)
_INVERSES = _powers(INVERSE, SLAB + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the first word of each row.

    ``first`` has one entry more than there are rows: row ``i`` holds the
    words ``first[i]:first[i + 1]``.
    """
    is_separator = np.zeros(256, dtype=bool)
    is_separator[list(separators)] = True
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(data):
        stop = min(at + SLAB, len(data))
        if stop < len(data):
            stop = _cut(data, edges, is_separator, at, stop)
        part = data[at:stop]
        word = ~is_separator[part]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1] | edges[at + 1:stop]
        ends[:-1] &= ~word[1:] | edges[at + 1:stop]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        powers, inverses = _POWERS, _INVERSES
        if len(part) > SLAB:
            powers, inverses = _powers(BASE, len(part)), _powers(INVERSE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * powers[:len(part)], out=sums[1:])
        starts.append(begin + at)
        hashes.append(mixed((sums[end] - sums[begin]) * inverses[begin]))
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _cut(data, edges, is_separator, at: int, stop: int) -> int:
    """The last place in ``(at, stop]`` where no word is cut, else the next one."""
    free = np.flatnonzero(is_separator[data[at + 1:stop]] | edges[at + 1:stop])
    if len(free):
        return at + 1 + int(free[-1])
    while stop < len(data):
        free = np.flatnonzero(is_separator[data[stop:stop + SLAB]] | edges[stop:stop + SLAB][:len(data) - stop])
        if len(free):
            return stop + int(free[0])
        stop = min(stop + SLAB, len(data))
    return stop


def runs_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words, by the position of its first word."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, dtype=np.uint64)
    for j in range(n):
        total += hashes[j:j + count] * np.uint64(pow(INVERSE, 2 * j + 3, 1 << 64))
    return mixed(total)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer than ``n`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    hashes, first = word_hashes(*text_bytes(column))
    runs = runs_hash(hashes, n)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= n:
            yield np.unique(runs[begin:end - n + 1])
        else:
            yield runs_hash(hashes[begin:end], end - begin) if end > begin else runs[:0]
