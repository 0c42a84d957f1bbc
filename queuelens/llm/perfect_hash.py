"""Minimal perfect hash over 64-bit keys, built and read with numpy.

Each level is a bit array twice as long as the keys left; a key that is alone
at its position sets the bit, the others go to the next level.  A key's index is
the number of bits before its own.  The structure takes about four bits a key.
"""

from __future__ import annotations

import numpy as np

from queuelens.llm.shingles import mix


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit words of all levels, and each level's length in words; ``keys`` are distinct."""
    words, sizes = [], []
    left = keys.astype(np.uint64)
    while len(left):
        size = 64 * (-(-2 * len(left) // 64))
        at = _positions(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size // 64)
        left = left[~alone[at]]
    return np.concatenate(words) if words else np.empty(0, np.uint64), np.array(sizes, np.int64)


def lookup(words: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key, or -1 where no level has a bit for it.

    A key that was not built in may get any index; compare a fingerprint.
    """
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    found = np.full(len(keys), -1, np.int64)
    left, start = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = _positions(keys[left], level, 64 * int(size))
        word, bit = start + (at >> 6), (at & 63).astype(np.uint64)
        here = (words[word] >> bit) & np.uint64(1) == 1
        below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        found[left[here]] = (before[word] + np.bitwise_count(below))[here]
        left, start = left[~here], start + int(size)
    return found
