"""Hashed word shingles of texts."""

from __future__ import annotations

import numpy as np

WORD_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
WORD_BASE_INVERSE = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
# ASCII white space ends a word; the first byte of a text follows one.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    """The first n powers of an odd number modulo 2^64, kept for later texts."""
    if len(known.get(base, ())) < n:
        known[base] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 1 << 17), base)]), dtype=np.uint64)
    return known[base][:n]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Differences of a running polynomial over all bytes give every word's hash
    at once."""
    raw = np.frombuffer(text.encode().lower(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    space = IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[raw] * powers(WORD_BASE, len(raw)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(WORD_BASE_INVERSE, len(raw))[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of so many words; a shorter text
    is one shingle, a text without words has none."""
    w = word_hashes(text or "")
    n = min(words, len(w))
    if not n:
        return w
    h = np.zeros(len(w) - n + 1, np.uint64)
    for i in range(n):
        h = mixed(h + w[i:len(w) - n + 1 + i] + np.uint64(i + 1))
    return np.unique(h)
