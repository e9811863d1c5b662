"""Near-duplicate embeddings by a dual traversal of cover trees.

Vectors are scaled to unit length, where a cosine is a distance. They are dealt
to the nearest of a bounded number of pivots and each pivot's vectors to
blocks. A block gets a cover tree: nested levels of centres with halving
radii. Every pair of blocks walks down both trees at once and drops two nodes
as soon as their centres lie further apart than both covering radii and the
threshold together, so the links found are exact and complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.operators.graph import connected_components
from estrela.sources.tables import saved

SIMILAR = 0.9
RADII = (1.0, 0.5, 0.25, 0.125)
BLOCK = 10_000
# A node with this many rows or fewer is compared without going further down.
LEAF_ROWS = 8

# Nodes compared with all others at a time; few enough for the results to stay in the processor's cache.
NODES = 64
MOST_PIVOTS = 1024

# Bounds are widened by this much, so that rounding never drops a pair; nodes are compared in single precision.
SLACK = 1e-9
SINGLE_SLACK = 1e-5

_TREE = "vec_id bigint, unit binary, dims int, pivot int, part int, place int, top int"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes of doubles; null where a vector has no direction."""
    for batch in batches:
        units, dims = [], []
        for values in batch["embedding"].to_pylist():
            vector = np.array(values if values and None not in values else [0.0], dtype=np.float64)
            with np.errstate(over="ignore", invalid="ignore"):
                vector = vector / np.abs(vector).max() if np.isfinite(vector).all() and vector.any() else np.zeros(1)
            length = np.sqrt(vector @ vector)
            units.append((vector / length).tobytes() if length else None)
            dims.append(len(vector) if length else 0)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(units, pa.binary()), pa.array(dims, pa.int32())], ["vec_id", "unit", "dims"])


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, dims)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def cover_tree(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in tree order, and the coarsest level at which each row is a centre.

    A centre comes right before the rows that it covers and is a centre of
    all finer levels too; rows that are never one get len(RADII).
    """
    order: list[int] = []
    top = np.full(len(units), len(RADII))
    top[:1] = 0
    single = units.astype(np.float32)

    def split(members: np.ndarray, level: int) -> None:
        if level == len(RADII) or len(members) == 1:
            order.extend(members.tolist())
            return
        least = 1 - RADII[level] ** 2 / 2
        while len(members):
            near = single[members[:NODES]] @ single[members].T >= least
            free = np.ones(len(members), dtype=bool)
            alone = near.sum(axis=1) <= 1
            for i, centre in enumerate(members[:NODES].tolist()):
                if free[i]:
                    top[centre] = min(top[centre], level)
                    free[i] = False
                    if alone[i]:
                        order.append(centre)
                        continue
                    covered = near[i] & free
                    free[covered] = False
                    split(np.append(centre, members[covered]), level + 1)
            members = members[free]

    split(np.arange(len(units)), 0)
    at = np.array(order, dtype=np.int64)
    return at, top[at]


def dual_links(a: np.ndarray, top_a: np.ndarray, b: np.ndarray, top_b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the rows of two trees: per row of a its number, and the links themselves as edges (i, j).

    Each node of a goes down with all nodes of b that may still hold links
    with its rows. With `same`, both are one tree and a row doesn't link to
    itself.
    """
    reach = float(np.sqrt(2.0 - 2.0 * SIMILAR))
    counts, left, right = np.zeros(len(a), dtype=np.int64), [], []
    levels = [(_nodes(a, top_a, level), _nodes(b, top_b, level)) for level in range(len(RADII))]
    single_a, single_b = a.astype(np.float32), b.astype(np.float32)
    stack = [(0, 0, len(a), np.arange(len(levels[0][1][0])))]
    while stack:
        level, first, end, nodes_b = stack.pop()
        (starts_a, node_a, radius_a), (starts_b, node_b, radius_b) = levels[level]
        nodes_a = np.arange(node_a[first], node_a[end - 1] + 1)
        ends_a = np.append(starts_a[1:], len(a))
        centres_b = single_b[starts_b[nodes_b]]
        for at in range(0, len(nodes_a), NODES):
            part = nodes_a[at:at + NODES]
            bound = np.add.outer(radius_a[part].astype(np.float32), radius_b[nodes_b].astype(np.float32) + np.float32(reach + SLACK))
            # Unit vectors lie within a distance d if their product is at least 1 - d * d / 2.
            np.square(bound, out=bound)
            bound *= 0.5
            bound += single_a[starts_a[part]] @ centres_b.T
            near = bound >= 1 - SINGLE_SLACK
            sizes = ends_a[part] - starts_a[part]
            deeper = (sizes > LEAF_ROWS) & near.any(axis=1) & (level + 1 < len(RADII))
            for i, kept in zip(part[deeper], near[deeper]):
                held = np.zeros(len(starts_b), dtype=bool)
                held[nodes_b[kept]] = True
                stack.append((level + 1, starts_a[i], ends_a[i], np.flatnonzero(held[node_b[levels[level + 1][1][0]]])))
            # The rows of small nodes are compared together with all rows that any of them may link with.
            leaves = ~deeper & near.any(axis=1)
            held = np.zeros(len(starts_b), dtype=bool)
            held[nodes_b[near[leaves].any(axis=0)]] = True
            own, rows = np.flatnonzero(np.repeat(leaves, sizes)) + starts_a[part[0]], np.flatnonzero(held[node_b])
            linked = a[own] @ b[rows].T >= SIMILAR
            if same:
                linked[own[:, None] == rows] = False
            counts[own] += linked.sum(axis=1)
            x, y = np.nonzero(linked)
            left.append(own[x])
            right.append(rows[y])
    return counts, np.concatenate(left or [np.empty(0, int)]), np.concatenate(right or [np.empty(0, int)])


def _nodes(units: np.ndarray, top: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of a level: first row of each, node of each row, and covering radius of each."""
    starts = np.flatnonzero(top <= level)
    node = np.searchsorted(starts, np.arange(len(units)), side="right") - 1
    offset = units - units[starts[node]]
    return starts, node, np.maximum.reduceat(np.sqrt((offset * offset).sum(axis=1)), starts)


def _smallest_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n rows joined by edges (i, j), the smallest row of each one's component."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[i], labels[j])
        before = labels.copy()
        np.minimum.at(labels, i, low)
        np.minimum.at(labels, j, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def embedding_links(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors with a cosine of 0.9 or more are linked. component_id is the
    smallest vec_id that links reach and kept marks that vector. Vectors that
    are null or zero, or that hold null or non-finite components, link with
    nothing, and vectors of different lengths never do. vec_id must be unique
    for counts to be per row. Other columns, labels included, are ignored.
    """
    spark = vectors.sparkSession
    units = saved(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                  .mapInArrow(_units, "vec_id bigint, unit binary, dims int"), "units")
    usable = units.where("dims > 0 and vec_id is not null")
    n = usable.count()
    # Pivots only steer which vectors share a block; results don't depend on them.
    found = usable.orderBy(F.xxhash64("vec_id")).limit(min(MOST_PIVOTS, -(-n // BLOCK) or 1)).select("dims", "unit").collect()
    pivots: dict[int, np.ndarray] = {}
    for dims in {r["dims"] for r in found}:
        pivots[dims] = np.stack([np.frombuffer(r["unit"], dtype=np.float64) for r in found if r["dims"] == dims])
    first_of, total = {}, 0
    for dims in sorted(pivots):
        first_of[dims], total = total, total + len(pivots[dims])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = [], []
            for dims, unit in zip(batch["dims"].to_pylist(), batch["unit"].to_pylist()):
                if dims in pivots:
                    away = _distance(np.frombuffer(unit, dtype=np.float64)[None, :], pivots[dims])[0]
                    pivot.append(first_of[dims] + int(away.argmin()))
                    distance.append(float(away.min()))
                else:  # a length without a pivot gets a cell of its own
                    pivot.append(total + dims)
                    distance.append(2.0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "unit", "dims")), pa.array(pivot, pa.int32()), pa.array(distance)],
                                             ["vec_id", "unit", "dims", "pivot", "distance"])

    placed = saved(usable.mapInArrow(dealt, "vec_id bigint, unit binary, dims int, pivot int, distance double"), "placed")
    cells = {r["pivot"]: r for r in placed.groupBy("pivot", "dims").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    parts = {p: -(-r["n"] // BLOCK) for p, r in cells.items()}
    reach = float(np.sqrt(2.0 - 2.0 * SIMILAR)) + SLACK

    def close(p: int, q: int) -> bool:
        if cells[p]["dims"] != cells[q]["dims"]:
            return False
        dims = cells[p]["dims"]
        if dims not in pivots:
            return p == q
        a, b = (pivots[dims][x - first_of[dims]][None, :] for x in (p, q))
        return float(_distance(a, b)[0, 0]) <= cells[p]["radius"] + cells[q]["radius"] + reach

    partners = {p: [(q, t) for q in sorted(cells) if close(p, q) for t in range(parts[q])] for p in cells}

    def treed(table: pa.Table) -> pa.Table:
        order, top = cover_tree(_matrix(table["unit"], table["dims"][0].as_py()))
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)), pa.int32())).append_column(
            "top", pa.array(top, pa.int32()))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for every pair of blocks that its block takes part in."""
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows, pairs = [], []
                for i, own in enumerate(zip(part["pivot"].to_pylist(), part["part"].to_pylist())):
                    for other in partners[own[0]]:
                        rows.append(i)
                        pairs.append("{}-{}-{}-{}".format(*min(own, other), *max(own, other)))
                taken = pa.Table.from_batches([part]).take(pa.array(rows, pa.int64())).append_column("pair", pa.array(pairs, pa.string()))
                yield from taken.combine_chunks().to_batches()

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pivot", "ascending"), ("part", "ascending"), ("place", "ascending")])
        units, top = _matrix(table["unit"], table["dims"][0].as_py()), table["top"].to_numpy()
        ids = table["vec_id"].to_numpy()
        second = np.flatnonzero(table["place"].to_numpy() == 0)[1:]
        own, other = pc.unique(table["pair"])[0].as_py().split("-")[:2], table["pair"][0].as_py().split("-")[2:]
        if own == other:
            counts, i, j = dual_links(units, top, units, top, True)
        elif not len(second):
            counts, i, j = np.zeros(len(ids), dtype=np.int64), np.empty(0, int), np.empty(0, int)
        else:
            cut = int(second[0])
            counts, i, j = dual_links(units[:cut], top[:cut], units[cut:], top[cut:], False)
            j = j + cut
            counts = np.append(counts, np.bincount(j - cut, minlength=len(ids) - cut))
        linked = np.flatnonzero(counts)
        by_id = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), dtype=np.int64)
        rank[by_id] = np.arange(len(ids))
        root = ids[by_id][_smallest_labels(len(ids), rank[i], rank[j])[rank]]
        return pa.table({"vec_id": ids[linked], "n": counts[linked], "root": root[linked]})

    blocks = placed.drop("distance").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.element_at(
        F.create_map(*[F.lit(x).cast("int") for item in (parts or {0: 1}).items() for x in item]), F.col("pivot"))).cast("int"))
    trees = blocks.groupBy("pivot", "part").applyInArrow(treed, _TREE)
    pairs = trees.mapInArrow(paired, _TREE + ", pair string")
    links = saved(pairs.groupBy("pair").applyInArrow(compared, "vec_id bigint, n bigint, root bigint"), "links")
    counts = links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n").alias("n"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "vec_id")
    return units.select("vec_id").join(counts.join(components, "node", "left"), F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
