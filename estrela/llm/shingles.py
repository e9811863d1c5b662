"""Word shingle sets of whole texts, hashed in bulk inside Spark tasks.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
A text's set holds one 64-bit hash per distinct run of five words; a text with
fewer words has its whole word sequence as its one shingle, a text without
words an empty set. Hashes depend on the words only, so sets of different
tasks and runs can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

# Texts are hashed together in slices of about this many bytes; a longer text
# forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LANES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers: dict[str, np.ndarray] = {}


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers.get("n", 0) < n:
        n = max(n, 2 * SLICE_BYTES)
        _powers.update(n=n, up=np.cumprod(np.full(n, _BASE)), down=np.cumprod(np.full(n, _BASE_INVERSE)))
    return _powers["up"], _powers["down"]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a byte array, and the position where it starts."""
    edges = np.diff(_IS_WORD[data].astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _power_table(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    raw = (sums[end] - sums[start]) * down[start]
    return scrambled(raw + (end - start).astype(np.uint64)), start


def _sets_of_slice(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    words, at = word_hashes(data)
    bounds = np.searchsorted(at, offsets)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for lane in range(SHINGLE_WORDS):
        runs += words[lane:lane + len(runs)] * _LANES[lane]
    runs = scrambled(runs)
    for first, last in zip(bounds[:-1], bounds[1:]):
        n = last - first
        if n >= SHINGLE_WORDS:
            yield np.unique(runs[first:last - SHINGLE_WORDS + 1])
        elif n:
            yield scrambled((words[first:last] * _LANES[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text, in order; a null text has an empty set."""
    pending: list[bytes] = []
    size = 0
    for text in texts:
        # The line break keeps the words of neighbouring texts apart.
        pending.append((text or "").encode() + b"\n")
        size += len(pending[-1])
        if size >= SLICE_BYTES:
            yield from _flush(pending)
            pending, size = [], 0
    if pending:
        yield from _flush(pending)


def _flush(pending: list[bytes]) -> Iterator[np.ndarray]:
    offsets = np.cumsum([0, *map(len, pending)])
    return _sets_of_slice(np.frombuffer(b"".join(pending), dtype=np.uint8), offsets)


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b| for two sorted sets, neither empty."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
