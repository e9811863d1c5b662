"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source is dealt into shards and every shard into blocks of about equal
word counts. Blocks are given to sources, and then to each source's shards, by
highest quotient (words aimed at / 1, / 3, / 5, ...), which yields whole block
quotas that stay closest to proportional. A shard takes its quota in full
rounds over all its blocks, and what is left as a run of blocks from a seeded
starting point in a seeded order of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.sources.tables import saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_ROUNDS = 2

BLOCK_WORDS = 16
SHARD_WORDS = 100_000
MOST_SHARDS = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than space and 0x09-0x0D; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE,
            most_rounds: int = MOST_ROUNDS) -> list[float]:
    """Words to take per source: `share` of all words split by weight, none above most_rounds of its size.

    What a source can't take is shared by weight among the others.
    """
    aims, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most_rounds * sizes[i]}
        for i in full or open_:
            aims[i] = float(most_rounds * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(aims[i] for i in full)
        open_ -= full
    return aims


def apportion(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Sainte-Lague seats per party, none above its `most`."""
    total, n = sum(votes), len(votes)
    # Below this divisor's quota no party ends, so only the last seats need the queue.
    per_seat = total / (seats - n / 2) if seats > n / 2 else None
    given = [min(m, int(v / per_seat + 0.5)) if per_seat else 0 for v, m in zip(votes, most)]
    queue = [(-v / (2 * g + 1), i) for i, (v, g, m) in enumerate(zip(votes, given, most)) if v > 0 and g < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * given[i] + 1), i))
    return given


def _blocks(words: int) -> int:
    return max(1, round(words / BLOCK_WORDS)) if words else 0


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """Blocks and quota of each shard of one source; a source has at most MOST_SHARDS shards."""
    shards = shards.sort_values("_shard")
    blocks = [_blocks(int(w)) for w in shards["_shard_words"]]
    quota = apportion([float(w) for w in shards["_shard_words"]], int(shards["_seats"].iloc[0]),
                      [MOST_ROUNDS * b for b in blocks])
    return shards[["_of", "_shard", "_shard_words"]].assign(_blocks=blocks, _quota=quota)


def mix_sources(sized: DataFrame, order: str = "doc_id", seed: int = 0, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The rows of `sized` (source, size and any more) with source_size, target and taken.

    Sources by code point, null last, weigh as `weights` says, repeating.
    taken counts the words of the row that the mix takes, repeats included:
    at most MOST_ROUNDS times its size. `order` names a column that tells rows
    apart. The driver holds one line per source, nothing per document. An
    empty table gives an empty result; rows without words take none.
    """
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(found))])
    seats = apportion(aims, round(sum(aims) / BLOCK_WORDS), [MOST_ROUNDS * _blocks(s) for s in sizes])
    plan = spark.createDataFrame(
        [(r["source"], s, a, q, min(MOST_SHARDS, -(-s // SHARD_WORDS) or 1)) for r, s, a, q in zip(found, sizes, aims, seats)],
        "_of string, source_size bigint, target double, _seats bigint, _shards bigint")

    clash = [c for c in sized.columns if c in ("source_size", "target", "taken")]
    dealt = sized.drop(*clash).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_of"))).withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed), order), F.col("_shards")))
    quotas = saved(dealt.groupBy("_of", "_shard", "_seats").agg(F.sum("size").alias("_shard_words")).groupBy("_of").applyInPandas(
        _shard_quotas, "_of string, _shard bigint, _shard_words bigint, _blocks bigint, _quota bigint"), "quotas")
    quotas = quotas.select(F.col("_of").alias("_q_of"), F.col("_shard").alias("_q_shard"), "_shard_words", "_blocks", "_quota")

    before = Window.partitionBy("_of", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), order), order).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(
        quotas, F.col("_of").eqNullSafe(F.col("_q_of")) & (F.col("_shard") == F.col("_q_shard")))
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "_of", "_shard"), F.col("_blocks"))
    last = first + F.col("_quota") % F.col("_blocks")

    def edge(block: Column) -> Column:
        return F.floor(block * F.col("_shard_words") / F.col("_blocks"))

    def shared(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("_start") + F.col("size"), high) - F.greatest(F.col("_start"), low))

    run = shared(edge(first), edge(F.least(last, F.col("_blocks")))) + shared(F.lit(0), edge(last - F.col("_blocks")))
    taken = F.when(F.col("_blocks") > 0, F.floor(F.col("_quota") / F.col("_blocks")) * F.col("size") + run).otherwise(F.lit(0))
    kept = [c for c in sized.columns if c not in clash]
    return placed.select(*kept, "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as many times as the mix takes it, rounded to whole documents.

    Only documents at the ends of a run of blocks are taken in part, so each
    source stays near its target. Documents without words are left out.
    """
    sized = docs.withColumns({"size": word_count("text")})
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    mixed = mix_sources(sized, seed=seed).where("taken > 0").withColumn("_times", times).where("_times > 0")
    return mixed.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)
