"""Hashed word shingles of texts, worked out for many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WORDS = 5
BYTES_AT_ONCE = 1 << 20

_rng = np.random.default_rng(97)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLACES = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the SplitMix64 finaliser)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def first_powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    steps = [np.full(n, base, dtype=np.uint64) for base in (_BASE, _INVERSE)]
    for row in steps:
        row[0] = 1
        np.multiply.accumulate(row, out=row)
    return steps


_usual_powers = lru_cache(maxsize=1)(first_powers)


def powers(n: int) -> list[np.ndarray]:
    """At least the first ``n`` powers; those for a longer text than usual are not kept."""
    return _usual_powers(BYTES_AT_ONCE + 1) if n <= BYTES_AT_ONCE + 1 else first_powers(n)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z as a-z, and the number of words before each text and after the last."""
    space = _IS_SPACE[data]
    begins = np.ones(len(data) + 1, dtype=bool)
    begins[1:-1] = space[:-1]
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1] & ~space)
    breaks = np.flatnonzero(np.concatenate([space, [True]]) | begins)
    ends = breaks[np.searchsorted(breaks, starts, "right")]
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """For each text of an Arrow array, its distinct shingles as sorted 64-bit hashes.

    A text of one to four words has one shingle, all of it; null and blank ones have none.
    """
    import pyarrow as pa

    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first]:offsets[last]]
        if not len(part):
            yield from (np.zeros(0, dtype=np.uint64) for _ in range(first, last))
            first = last
            continue
        words, at = word_hashes(part, offsets[first:last + 1] - offsets[first])
        padded = np.concatenate([words, np.zeros(WORDS, dtype=np.uint64)])
        windows = mix(sum(padded[i:len(words) + i] * _PLACES[i] for i in range(WORDS)))
        for low, high in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if high - low >= WORDS:
                yield np.unique(windows[low:high - WORDS + 1])
            elif high > low:
                short = (words[low:high] * _PLACES[:high - low]).sum(dtype=np.uint64, keepdims=True)
                yield mix(short, seed=high - low)
            else:
                yield np.zeros(0, dtype=np.uint64)
        first = last
