"""Compression-like document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest run of characters that is not
yet in the text's own dictionary (LZ78). Texts that compress well together
share many phrases, so the overlap of two phrase sets measures their likeness.
The fingerprint keeps, for each of 128 ranges of hash values, eight bits of the
smallest phrase hash; the share of equal positions estimates the overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.shingles import scrambled
from estrela.llm.tables import in_order

POSITIONS = 128

_NONE = np.uint64((1 << 64) - 1)
_RANGES = np.arange(POSITIONS, dtype=np.uint64) << np.uint64(57)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}

_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def parsed(text: str, seen: set[str] | None = None, start: int = 0) -> tuple[set[str], list[int]]:
    """The dictionary after the text and the end of each phrase from `start` on.

    An unfinished last phrase is already in the dictionary and adds nothing.
    """
    seen = set() if seen is None else seen
    ends: list[int] = []
    n, end = len(text), start + 1
    while end <= n:
        phrase = text[start:end]
        if phrase in seen:
            end += 1
            continue
        seen.add(phrase)
        ends.append(end)
        start = end
        # Every prefix of a phrase is a phrase, so a known start is skipped whole.
        end = start + (4 if start + 3 <= n and text[start:start + 3] in seen else 1)
    return seen, ends


def _phrase_hashes(text: str, start: int, ends: list[int]) -> np.ndarray:
    """Position-independent hashes of the phrases that end at `ends`, the first starting at `start`."""
    if not ends:
        return np.empty(0, dtype=np.uint64)
    codes = np.frombuffer(text[start:ends[-1]].encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    if len(_powers["up"]) < len(codes):
        _powers.update(up=np.cumprod(np.full(2 * len(codes), _BASE, dtype=np.uint64)),
                       down=np.cumprod(np.full(2 * len(codes), pow(_BASE, -1, 1 << 64), dtype=np.uint64)))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * _powers["up"][:len(codes)])])
    last = np.array(ends) - start
    first = np.concatenate([[0], last[:-1]])
    # Undoing the power of the phrase's first position makes the sum depend on the phrase alone.
    return scrambled((sums[last] - sums[first]) * _powers["down"][first] + (last - first).astype(np.uint64))


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each of 128 equal ranges; the largest number where a range has none."""
    ordered = np.append(np.sort(hashes), _NONE)
    first = np.searchsorted(ordered[:-1], _RANGES)
    return np.where(first < np.append(first[1:], len(hashes)), ordered[first], _NONE)


def _signature(least: np.ndarray) -> np.ndarray:
    """One byte for each range; an empty range borrows from the next one that has a hash."""
    filled = np.flatnonzero(least != _NONE)
    if not len(filled):
        return np.zeros(POSITIONS, dtype=np.uint8)
    lender = filled[np.searchsorted(filled, np.arange(POSITIONS)) % len(filled)]
    distance = (lender - np.arange(POSITIONS)) % POSITIONS
    return (scrambled(least[lender] + distance.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def fingerprint(text: str) -> np.ndarray:
    """The 128 bytes of a text; all texts without characters share one."""
    return _signature(_smallest(_phrase_hashes(text, 0, parsed(text)[1])))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, 0 to 1; equal bytes of unequal hashes are discounted."""
    equal = float((a == b).mean())
    return max(0.0, (equal - 1 / 256) / (1 - 1 / 256))


def with_edit(text: str, other: str) -> tuple[np.ndarray, str, np.ndarray]:
    """Fingerprint of text, the text with its last half replaced by other's start, and that one's fingerprint.

    The unchanged first half is parsed once.
    """
    half = len(text) // 2
    keep = len(text) - half
    edited = text[:keep] + other[:half]
    seen, head = parsed(text[:keep])
    start = head[-1] if head else 0
    least = _smallest(_phrase_hashes(text, 0, head))

    def rest(whole: str) -> np.ndarray:
        ends = parsed(whole, set(seen), start)[1]
        return _signature(np.minimum(least, _smallest(_phrase_hashes(whole, start, ends))))

    own = rest(text)
    return own, edited, own if edited == text else rest(edited)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the one after it, which a slice's last document finds in a row marked `ahead`."""
    waiting = None  # the document whose next text is still to come
    done: list = []  # finished but for the likeness to the next fingerprint
    for batch in batches:
        rows = []

        def close(following: np.ndarray) -> None:
            for doc_id, length, digest, own, changed in done:
                rows.append((doc_id, length, digest, own.tobytes().hex(), changed.tobytes().hex(),
                             likeness(own, changed), likeness(own, following)))
            done.clear()

        for doc_id, text, ahead in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "ahead"))):
            text = text or ""
            if waiting is not None:
                own, edited, changed = with_edit(waiting[1], text)
                close(own)
                done.append((waiting[0], len(waiting[1]), hashlib.sha256(edited.encode()).hexdigest(), own, changed))
            if ahead and done:
                close(fingerprint(text))
            waiting = None if ahead else (doc_id, text)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_RESULT), _RESULT)], schema=_RESULT)


def phrase_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness.

    The edited copy ends in the start of the next document by doc_id (after
    the last comes the first) instead of its own last half. One row per
    document: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts count as empty; rows without a
    doc_id come first. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = in_order(texts, "doc_id", followed=True)
    return ordered.select("doc_id", "text", "ahead").mapInArrow(
        _compared, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double")
