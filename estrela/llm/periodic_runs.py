"""Runs of repeating words, found with a suffix automaton whose links are kept in a link-cut forest.

A run is a stretch of words that repeats with some period and reaches at least
twice over it, such as a phrase said again and again. Words are appended to a
suffix automaton one by one. The path of suffix links from the newest state to
the root holds all its suffixes; the forest splits that path into segments
whose suffixes ended last at the same place. Appending a word recolours the
path with its own place. Where the distance between a segment's former end and
the new one is no longer than the segment's longest suffix, a square ends
here, and the length of that suffix tells how far to the left its period
reaches. It is a run's right end if the next word breaks the period.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.tables import small

SHORTEST_RUN = 12

# In a run of the shortest length or more, each word lies in a repeat of at least this many words.
REPEAT = SHORTEST_RUN // 2

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Occurrences:
    """A suffix automaton that knows where each suffix of the words so far ended before.

    State 0 stands for none and state 1 is the root. up, near and far are the
    splay trees of the forest: one tree for each segment, ordered by distance
    from the root. ended holds the last end of a segment at its tree's top.
    """

    def __init__(self, n: int):
        size = 2 * n + 3
        self.longest, self.link, self.steps = [0] * size, [0] * size, [{} for _ in range(2)]
        self.up, self.near, self.far, self.ended = [0] * size, [0] * size, [0] * size, [-1] * size
        self.last, self.n = 1, 0

    def _rise(self, x: int) -> None:
        """Makes x the top of its tree."""
        up, near, far, ended = self.up, self.near, self.far, self.ended
        while True:
            y = up[x]
            if not y or (near[y] != x and far[y] != x):
                return
            z = up[y]
            inner = z and (near[z] == y or far[z] == y)
            for node, parent in ((y, z), (x, y)) if inner and (near[y] == x) == (near[z] == y) else ((x, y), (x, z)) if inner else ((x, y),):
                over = up[parent]
                if near[parent] == node:
                    child = near[parent] = far[node]
                    far[node] = parent
                else:
                    child = far[parent] = near[node]
                    near[node] = parent
                if child:
                    up[child] = parent
                up[node], up[parent] = over, node
                if over:
                    if near[over] == parent:
                        near[over] = node
                    elif far[over] == parent:
                        far[over] = node
                ended[node] = ended[parent]

    def append(self, word: int) -> Iterator[tuple[int, int]]:
        """Adds a word; gives the former last end and the longest suffix of each segment on its path."""
        longest, link, steps, up, near, far, ended = self.longest, self.link, self.steps, self.up, self.near, self.far, self.ended
        new = len(steps)
        steps.append({})
        longest[new] = longest[self.last] + 1
        state, self.last = self.last, new
        while state and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        parent = steps[state][word] if state else 1
        if state and longest[parent] != longest[state] + 1:
            whole, parent = parent, len(steps)
            steps.append(steps[whole].copy())
            longest[parent], link[parent], link[whole] = longest[state] + 1, link[whole], parent
            while state and steps[state].get(word) == whole:
                steps[state][word] = parent
                state = link[state]
            # Both halves of the split state ended at the same places so far.
            self._rise(whole)
            near[parent], up[parent], near[whole] = near[whole], whole, parent
            if near[parent]:
                up[near[parent]] = parent
        link[new] = up[new] = parent
        below, state = new, parent
        while state:
            self._rise(state)
            yield ended[state], longest[state]
            if far[state]:
                ended[far[state]] = ended[state]
            far[state] = below
            below, state = state, up[state]
        ended[below] = self.n
        self.n += 1


def _stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches that hold all runs: every word in them lies in a repeat within the same stretch."""
    pending = [(0, len(words))]
    while pending:
        first, end = pending.pop()
        if end - first < SHORTEST_RUN:
            continue
        at = np.zeros(end - first - REPEAT + 1, dtype=np.uint64)
        for lane in range(REPEAT):
            at = (at ^ words[first + lane:first + lane + len(at)]) * _MULTIPLY
            at ^= at >> np.uint64(29)
        order = np.argsort(at, kind="stable")
        same = at[order[1:]] == at[order[:-1]]
        repeated = np.zeros(len(at), dtype=np.int64)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = 1
        edges = np.zeros(end - first + 1, dtype=np.int64)
        edges[:len(at)] += repeated
        edges[REPEAT:] -= repeated
        covered = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
        starts, ends = np.flatnonzero(covered == 1) + first, np.flatnonzero(covered == -1) + first
        if len(starts) == 1 and ends[0] - starts[0] == end - first:
            yield first, end
        else:
            pending.extend(zip(starts.tolist(), ends.tolist()))


def periodic_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period.

    A run keeps its smallest period, is as long as it can be with it, and has
    at least SHORTEST_RUN words and two periods.
    """
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.uint64)
    found = []
    for first, end in _stretches(ids):
        part = ids[first:end].tolist()
        seen = _Occurrences(len(part))
        for at, word in enumerate(part):
            for before, longest in seen.append(word):
                period = at - before
                if before >= 0 and period <= longest and longest + period >= SHORTEST_RUN and (
                        at + 1 == len(part) or part[at + 1] != part[at + 1 - period]):
                    found.append((first + at + 1 - longest - period, longest + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, with only the first period of each run left."""
    if not runs:
        return " ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed, one row per document.

    Words are what stands between white space, numbered from 0, and are told
    apart by case. runs lists start, length and period of every run in order;
    collapsed is the text with only the first period of each run left. A null
    or blank text has no runs and collapses to an empty one, a very long text
    is searched whole, repeated rows give repeated results and an empty table
    gives none. Other columns are ignored.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small(batches):
            runs, collapsed = [], []
            for text in part["text"].to_pylist():
                words = _WORDS.findall(text or "")
                runs.append(periodic_runs(words))
                collapsed.append(without_repeats(words, runs[-1]))
            listed = pa.array([[dict(zip(("start", "length", "period"), run)) for run in of_text] for of_text in runs], pa.list_(_RUN))
            yield pa.RecordBatch.from_arrays([part["doc_id"], listed, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        found, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """doc_id, n_runs, the longest run, and hashes of all runs and of the collapsed text.

    Of equally long runs the first is described, then the one with the smaller
    period; without runs, start, length, period and exponent_milli (a
    thousandth of a period) are null. Runs are hashed as lines of
    `start,length,period`.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias(
        "runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
