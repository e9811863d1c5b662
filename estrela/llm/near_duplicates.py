"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Every document gets a signature of 64 symbols, each the low bits of the
smallest hash of its word shingles under one hash function. Two documents
differ in a symbol with a probability of one minus their Jaccard similarity.
To find every pair of signatures that differ in at most 31 symbols, the
signature is split into 16 chunks of 4: by the pigeonhole principle, such a
pair differs in at most one symbol of some chunk. Each chunk is therefore
indexed four times, each time without one of its symbols, and signatures that
meet under a key are compared in full. A pair of similarity 0.75 stays within
31 differing symbols with a probability above 0.9999. The sizes of the sets and
another 128 symbols, which are compared but not indexed, rule out most other
pairs. Those left are confirmed on the whole shingle sets.

Equal sets are reduced to one representative first. Large groups of near
copies are joined to their most central members first, and only documents
that this leaves apart are compared pair by pair.

A passage that many documents share brings them together under common keys
without making them similar enough. The members of such a crowded key are
therefore told apart by their rarest shingles: two sets of similarity 0.75
always share one among the rarest quarter of each, since they have no room to
differ in all of those. Most pairs that meet there fall just short of a link, so
they are confirmed on the spot, and only links leave the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.llm.shingles import jaccard_at_least, scrambled, shingle_sets
from estrela.llm.tables import small
from estrela.operators.graph import connected_components
from estrela.sources.tables import saved

SIMILAR_PERCENT = 75
SYMBOLS = 64
CHUNK = 4
MOST_DIFFERENT = 2 * SYMBOLS // CHUNK - 1

# Symbols that are compared but not indexed.
MORE_SYMBOLS = 128
# Of all symbols, a pair of similarity 0.75 differs in more with a probability below one in a million.
MOST_IN_ALL = 78

# A key of more members is crowded: they meet under their rarest shingles instead.
CROWDED = 64

# Their signatures are often nearly close enough, so another 512 symbols of one byte are compared.
FINE_SYMBOLS = 512
# A pair of similarity 0.75 differs in more of them with a probability below one in a million.
MOST_FINE = 178

# Sets of up to so many shingles travel whole with the members of crowded keys, which confirms pairs where they meet.
WHOLE_SET = 512

# So many of the most frequent shingles are told from rare ones; the others count as equally rare.
COMMON = 1 << 18

# Shingles of a row that are looked at to leave out pairs that met before; those left are made distinct.
EARLIER = 16

# Members of one key that are compared with each other in one piece of work.
BLOCK = 1000

_RANDOM = np.random.RandomState(20)
_ALL = SYMBOLS + MORE_SYMBOLS + FINE_SYMBOLS
_MULTIPLY = _RANDOM.randint(0, 1 << 63, _ALL, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _RANDOM.randint(0, 1 << 63, _ALL, dtype=np.int64).astype(np.uint64)


def signature(shingles: np.ndarray, which: slice = slice(SYMBOLS + MORE_SYMBOLS)) -> np.ndarray:
    """The 16-bit symbols of a non-empty shingle set, the 64 indexed ones first."""
    flip, multiply = _FLIP[which], _MULTIPLY[which]
    least = np.full(len(flip), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, ((shingles[at:at + 2048, None] ^ flip) * multiply).min(axis=0))
    return (scrambled(least) >> np.uint64(48)).astype(np.uint16)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        counts, sums, mixes, signatures = [], [], [], []
        for found in shingle_sets(batch["text"].to_pylist()):
            counts.append(len(found))
            sums.append(int(found.sum().astype(np.int64)))
            mixes.append(int(np.bitwise_xor.reduce(scrambled(found + np.uint64(1))).astype(np.int64)) if len(found) else 0)
            signatures.append(signature(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()),
             pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_sum", "set_mix", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature's 64 keys: every chunk without one of its symbols."""
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            part = batch.slice(at, 5000)
            symbols = _matrix(part["signature"]).astype(np.uint64)
            keys = np.empty((len(symbols), SYMBOLS), dtype=np.uint64)
            for i in range(SYMBOLS):
                start = i - i % CHUNK
                rest = [j for j in range(start, start + CHUNK) if j != i]
                packed = symbols[:, rest[0]] << np.uint64(32) | symbols[:, rest[1]] << np.uint64(16) | symbols[:, rest[2]]
                keys[:, i] = packed | np.uint64(i) << np.uint64(48)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().astype(np.int64)),
                 pa.array(np.repeat(part["rep"].to_numpy(zero_copy_only=False), SYMBOLS))], ["key", "rep"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS + MORE_SYMBOLS)


def _may_link(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Which pairs of signatures and set sizes are close enough to be confirmed."""
    may = 100 * np.minimum(size_a, size_b) >= SIMILAR_PERCENT * np.maximum(size_a, size_b)
    left = np.flatnonzero(may)
    may[left] = (a[left] != b[left]).sum(axis=1) <= MOST_IN_ALL
    return may


def _common_keys(equal: np.ndarray) -> np.ndarray:
    """For rows of equal symbols, which of the keys both signatures share."""
    chunks = equal.reshape(len(equal), SYMBOLS // CHUNK, CHUNK)
    others = chunks.sum(axis=2, keepdims=True) - chunks
    return (others == CHUNK - 1).reshape(len(equal), SYMBOLS)


def _close_pairs(rows: dict[str, np.ndarray], symbols: np.ndarray, fine: list[bytes | None], whole: list[bytes | None],
                 before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of one cell, parts apart, whose signatures are close, and whether they are sure to be links.

    Under a signature's key, a pair is given for its first common key only.
    Under a shingle, both sets must have it early enough among their rarest,
    the fine symbols are compared too, and a pair that met under one of the
    shingles before is left out. Where both whole sets are there, they decide.
    """
    key, cell, block, rep, part, size, indexed, place = (
        rows[c] for c in ("key", "cell", "block", "rep", "part", "n_shingles", "indexed", "place"))
    n = len(key)
    detail = np.frombuffer(b"".join(f or bytes(FINE_SYMBOLS) for f in fine), dtype=np.uint8).reshape(-1, FINE_SYMBOLS)
    at, step = np.arange(n), 1
    while True:
        at = at[at + step < n]
        at = at[(key[at] == key[at + step]) & (cell[at] == cell[at + step])]
        if not len(at):
            return
        # A cell of two blocks compares across them, a cell of one block within it.
        across = (block[at] != block[at + step]) | (cell[at] // (1 << 20) == cell[at] % (1 << 20))
        left = at[across & (part[at] != part[at + step])]
        # Similar sets share this many shingles, so one of them comes before either set runs out of others.
        shared = -(-3 * (size[left] + size[left + step]) // 7)
        left = left[indexed[left] | (place[left] <= size[left] - shared) & (place[left + step] <= size[left + step] - shared)]
        for start in range(0, len(left), 50_000):
            i = left[start:start + 50_000]
            i = i[_may_link(symbols[i], size[i], symbols[i + step], size[i + step])]
            i = i[(detail[i] != detail[i + step]).sum(axis=1) <= MOST_FINE]
            common = _common_keys(symbols[i, :SYMBOLS] == symbols[i + step, :SYMBOLS])
            i = i[np.where(indexed[i], common.argmax(axis=1) == (key[i] >> 48), common.any(axis=1))]
            i = i[~(before[i][:, :, None] == before[i + step][:, None, :]).any(axis=(1, 2))]
            sure = np.array([whole[k] is not None and whole[k + step] is not None for k in i], dtype=bool)
            linked = [not known or jaccard_at_least(np.frombuffer(whole[k], np.uint64), np.frombuffer(whole[k + step], np.uint64), SIMILAR_PERCENT)
                      for k, known in zip(i, sure)]
            i, sure = i[np.array(linked, dtype=bool)], sure[np.array(linked, dtype=bool)]
            if len(i):
                yield rep[i], rep[i + step], sure
        step += 1


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close pairs of rows sorted by key and cell; the last cell of a batch waits for the next batch."""
    rest: pa.Table | None = None

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = {c: table[c].to_numpy() for c in table.column_names if c not in ("signature", "fine", "whole", "before")}
        # Small negative numbers fill the lists up; each stands once, so none is common.
        before = -1 - np.arange(table.num_rows * EARLIER).reshape(-1, EARLIER)
        for i, keys in enumerate(table["before"].to_pylist()):
            before[i, :len(keys or ())] = keys or ()
        for a, b, sure in _close_pairs(rows, _matrix(table["signature"]), table["fine"].to_pylist(), table["whole"].to_pylist(), before):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(sure)], ["a", "b", "sure"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        key, cell = table["key"].to_numpy(), table["cell"].to_numpy()
        done = int(np.argmax((key == key[-1]) & (cell == cell[-1]))) if len(key) else 0
        yield from pairs(table.slice(0, done))
        rest = table.slice(done)
    if rest is not None:
        yield from pairs(rest)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that several of a few hundred texts share, with the number of those texts."""
    for batch in small(batches):
        keys, n = np.unique(np.concatenate([*shingle_sets(batch["text"].to_pylist())]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys[n > 1].astype(np.int64)), pa.array(n[n > 1])], ["key", "n"])


def _details(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The one-byte symbols of each text, and its whole shingle set unless that is large."""
    for batch in small(batches):
        sets = list(shingle_sets(batch["text"].to_pylist()))
        fine = [signature(found, slice(SYMBOLS + MORE_SYMBOLS, _ALL)).astype(np.uint8).tobytes() for found in sets]
        whole = [found.tobytes() if len(found) <= WHOLE_SET else None for found in sets]
        yield pa.RecordBatch.from_arrays([batch["rep"], pa.array(fine, pa.binary()), pa.array(whole, pa.binary())], ["rep", "fine", "whole"])


def _common_shingles(crowd: DataFrame) -> Broadcast:
    """The most frequent shingles in ascending order, and how frequent each is."""
    counts = crowd.select("text").mapInArrow(_repeated, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    # The length of this list is bounded, however many texts there are.
    most = counts.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    keys = most["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return crowd.sparkSession.sparkContext.broadcast((keys[order], most["n"].to_numpy()[order]))


def _rarest_shingles(crowd: DataFrame) -> DataFrame:
    """The rarest quarter of each text's shingles as keys, with their place from 0.

    Any order of all shingles would find every pair, as long as it is the same
    for all texts; with rare ones first, few texts meet under a key.
    """
    common = _common_shingles(crowd)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = common.value
        for batch in small(batches):
            taken = []
            for found in shingle_sets(batch["text"].to_pylist()):
                at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                often = np.where(keys[at] == found, n[at], 0) if len(keys) else np.zeros(len(found))
                taken.append(found[np.argsort(often, kind="stable")][:len(found) // 4 + 1])
            sizes = [len(found) for found in taken]
            texts = pa.array(np.repeat(np.arange(len(taken)), sizes))
            place = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(taken).astype(np.int64)), batch["rep"].take(texts), batch["part"].take(texts),
                                              pa.array(place)], ["key", "rep", "part", "place"])

    return crowd.select("rep", "part", "text").mapInArrow(rarest, "key bigint, rep bigint, part bigint, place int").withColumn("indexed", F.lit(False))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        right = shingle_sets(batch["text_b"].to_pylist())
        keep = [jaccard_at_least(x, y, SIMILAR_PERCENT) for x, y in zip(shingle_sets(batch["text_a"].to_pylist()), right)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    both = pairs.join(texts.select(F.col("rep").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("rep").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents whose five-word shingle sets have a Jaccard similarity of 0.75
    or more are linked; component_id is the smallest doc_id that links reach
    and kept marks that document. Texts that are null or hold no words have no
    shingles and link with nothing. doc_id is an integer key; rows without one
    are returned unlinked, and repeated rows link as copies do. Other columns
    are ignored.
    """
    described = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                      .mapInArrow(_described, "doc_id bigint, n_shingles bigint, set_sum bigint, set_mix bigint, signature binary"),
                      "signatures")
    same_set = ["n_shingles", "set_sum", "set_mix"]
    worded = described.where("n_shingles > 0 and doc_id is not null")
    classes = saved(worded.groupBy(*same_set).agg(F.min_by("signature", "doc_id").alias("signature"),
                                                  F.min("doc_id").alias("rep")), "classes")

    keys = classes.select("rep", "signature").mapInArrow(_keys, "key bigint, rep bigint")
    shared = keys.withColumn("n", F.expr("count(*) over (partition by key)")).where("n > 1")
    shared = saved(shared, "shared-keys")
    central = saved(shared.groupBy("rep").agg(F.sum("n").alias("weight")), "central")
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string").alias("text"))
                  .join(central.select("rep"), "rep", "left_semi").dropDuplicates(["rep"]), "texts")

    members = shared.join(central, "rep")
    pivots = members.groupBy("key").agg(F.max(F.struct("weight", F.col("rep").alias("pivot"))).alias("central"))
    # One partner each keeps this step linear; pairs it leaves out are compared below.
    partners = shared.join(pivots, "key").groupBy("rep").agg(F.max("central")["pivot"].alias("pivot"))
    stars = partners.where("rep <> pivot").select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b")).distinct()
    links = saved(_linked(_near(stars, classes), texts), "star-links")
    parts = connected_components(links).select(F.col("node").alias("rep"), F.col("component").alias("part"))

    apart = saved(_across(shared, parts, classes, texts), "pairs")
    links = links.union(apart.where("sure").select("a", "b")).union(_linked(apart.where("not sure").select("a", "b"), texts))
    joined = connected_components(links).select(F.col("node").alias("rep"), F.col("component").alias("component_id"))
    of_class = classes.select(*same_set, "rep").join(joined, "rep", "left").select(
        *same_set, F.coalesce("component_id", "rep").alias("component_id"))
    result = described.select("doc_id", *same_set).join(of_class, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _near(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose signatures are close."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _may_link(_matrix(batch["sa"]), batch["na"].to_numpy(), _matrix(batch["sb"]), batch["nb"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(near))

    both = pairs.join(classes.select(F.col("rep").alias("a"), F.col("signature").alias("sa"), F.col("n_shingles").alias("na")), "a").join(
        classes.select(F.col("rep").alias("b"), F.col("signature").alias("sb"), F.col("n_shingles").alias("nb")), "b")
    return both.select("a", "b", "sa", "na", "sb", "nb").mapInArrow(close, "a bigint, b bigint")


def _mixed(placed: DataFrame) -> DataFrame:
    """The rows with the number n of their key's members, where those belong to more than one part."""
    keys = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    return placed.join(keys.select("key", "n"), "key")


def _across(shared: DataFrame, parts: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Close pairs (a, b) under a common key whose documents are not yet in one part, and whether they are sure to be links.

    Members of crowded keys meet under their rarest shingles. If many share
    even those, they are dealt into blocks and every pair of blocks is compared
    on its own, so that no task holds a whole key.
    """
    placed = shared.select("key", "rep").join(parts, "rep", "left").withColumn("part", F.coalesce("part", "rep"))
    placed = saved(_mixed(placed), "mixed-keys")
    few = placed.where(F.col("n") <= CROWDED).select("key", "rep", "part", F.lit(True).alias("indexed"), F.lit(0).alias("place"), "n")
    crowd = saved(placed.where(F.col("n") > CROWDED).select("rep", "part").distinct().join(texts, "rep"), "crowd")
    rare = _mixed(saved(_rarest_shingles(crowd), "rarest-shingles")).join(
        crowd.select("rep", "text").mapInArrow(_details, "rep bigint, fine binary, whole binary"), "rep")
    earlier = Window.partitionBy("rep").orderBy("place").rowsBetween(-EARLIER, -1)
    rare = rare.withColumn("before", F.collect_list("key").over(earlier))
    met = few.unionByName(rare, True).join(classes.select("rep", "signature", "n_shingles"), "rep")
    dealt = met.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "cell", F.least("block", "other") * (1 << 20) + F.greatest("block", "other"))
    return cells.select("key", "cell", "block", "rep", "part", "n_shingles", "indexed", "place", "signature", "fine", "whole", "before").repartition(
        "key", "cell").sortWithinPartitions("key", "cell").mapInArrow(_compared, "a bigint, b bigint, sure boolean").distinct()


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest doc_id.

    Rows that repeat a doc_id count as one document; rows without a doc_id all stay.
    """
    gone = near_duplicates(docs.select("doc_id", "text")).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    left = docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return left.withColumn("_alone", alone).dropDuplicates(["doc_id", "_alone"]).select(*docs.columns)
