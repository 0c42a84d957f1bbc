"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of characters other than ASCII white space; A-Z count as a-z.
A text's set holds the 64-bit hashes of its distinct five-word shingles.  A text
of fewer words has one shingle, its whole word sequence; a text without words
(or NULL) has none.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_CHUNK_BYTES = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@functools.cache
def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of UTF-8 texts stored end to end, and the byte after its last.

    ``offsets`` bound the texts in ``data``; no word crosses them.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    ends[edges] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of UTF-8 texts stored end to end, and each text's bounds in them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    start, end = word_spans(data, offsets)
    power, inverse = _powers(max(_CHUNK_BYTES, 1 << (len(data) - 1).bit_length()))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * power[:len(data)], out=prefix[1:])
    words = mix((prefix[end] - prefix[start]) * inverse[start])
    return words, np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the shingle that begins at each word, and bounds per text; repeats stay."""
    n = len(words)
    if not n:
        return words, bounds
    lengths = np.diff(bounds)
    text_end = np.repeat(bounds[1:], lengths)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(SHINGLE_WORDS):
        factor = np.uint64(pow(_MULTIPLIER, j + 3, 1 << 64) | 1)
        there = at + j < text_end
        total += np.where(there, words[np.minimum(at + j, n - 1)], np.uint64(j + 1)) * factor
    first = np.zeros(n, dtype=bool)
    first[bounds[:-1][lengths > 0]] = True
    keep = (at + SHINGLE_WORDS <= text_end) | (first & (np.repeat(lengths, lengths) < SHINGLE_WORDS))
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), kept_before[bounds]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column of about two megabytes: first row, bytes, offsets.

    NULL counts as an empty text.  One longer text is a slice of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending, in row order."""
    for _, data, offsets in text_chunks(column):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])
