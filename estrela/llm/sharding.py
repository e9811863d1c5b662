"""Document sharding by balanced label propagation.

Documents of equal text are linked. All documents start spread evenly over the
shards; in each round a Spark job lets linked documents move to the shard that
holds most of their neighbours, as far as quotas allow: two shards exchange
equal numbers, and beyond that a shard takes what it has room for. Documents
without links then fill the shards up, so that their row counts differ by one
at most. A group that doesn't fit into one shard spreads over as few as it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.tables import running_total
from estrela.sources.tables import saved

SHARDS = 40

# Moves end after this many rounds in a row that bring no group's documents into fewer shards.
IDLE_ROUNDS = 2

# Counted in every document's size for its key and length fields.
ROW_BYTES = 16


def _quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, int]]:
    """(from, to, documents) that may move: equal exchanges first, then shares of the free room."""
    quotas, rest = {}, {}
    for (a, b), n in wanted.items():
        quotas[a, b] = min(n, wanted.get((b, a), 0))
        rest[a, b] = n - quotas[a, b]
    for to, free in enumerate(room):
        asking = {a: n for (a, b), n in rest.items() if b == to and n}
        asked = sum(asking.values())
        for a, n in asking.items():
            # Cumulative rounding: the shares add up to the whole room.
            share = min(n, -(-n * free // asked)) if asked else 0
            quotas[a, to] += share
            free, asked = free - share, asked - n
    return [(a, b, n) for (a, b), n in quotas.items() if n]


def _propagated(cells: DataFrame, capacity: list[int], groups: int) -> DataFrame:
    """Cells (linked, copies, shard, n): how many documents of a group stand in a shard, after the rounds of moves.

    Rounds go on for as long as they gather groups in fewer shards.
    """
    spark = cells.sparkSession
    fewest, idle = cells.count(), 0
    while idle < IDLE_ROUNDS:
        load = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [c - load.get(s, 0) for s, c in enumerate(capacity)]
        # Groups that fit into a shard gather where there is room. Larger ones fill one shard after another and stay in full ones.
        open_ = F.array(*[F.lit(r > 0) for r in room])[F.col("shard")]
        fits = F.col("copies") <= max(capacity)
        own = F.struct((fits & open_).alias("room"), "n", F.pmod(F.xxhash64("linked", "shard"), F.lit(1 << 20)).alias("tie"), "shard")
        best = cells.groupBy("linked").agg(F.max(F.when(fits | open_, own)).alias("best"))
        moves = cells.withColumn("own", own).join(best, "linked").where("own < best").select(
            "linked", "copies", "shard", "n", F.col("best.shard").alias("to"))
        moves = saved(moves, "moves")
        wanted = {(r["shard"], r["to"]): r["n"] for r in moves.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        quotas = _quotas(wanted, room)
        if not quotas:
            break
        allowed = spark.createDataFrame(quotas, "shard int, to int, quota bigint")
        queued = running_total(moves, ["shard", "to"], F.col("n"), ["linked"], "ahead", groups)
        gone = queued.join(F.broadcast(allowed), ["shard", "to"]).withColumn(
            "n", F.least("n", F.col("quota") - F.col("ahead"))).where("n > 0")
        gone = saved(gone.select("linked", "copies", "shard", "to", "n"), "gone")
        cells = saved(cells.select("linked", "copies", "shard", "n").union(gone.select("linked", "copies", "shard", -F.col("n"))).union(
            gone.select("linked", "copies", "to", "n")).groupBy("linked", "copies", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "cells")
        left = cells.count()
        fewest, idle = min(fewest, left), 0 if left < fewest else idle + 1
    return cells


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    size is the text's UTF-8 bytes plus 16. The law is `rows`: shards' row
    counts differ by one at most. slot numbers a shard's rows from 0 without
    gaps. Null texts have no bytes and no links; empty texts are equal texts.
    grown_shard is null, since this law doesn't foresee added shards.
    """
    text = F.col("text").cast("string")
    base = saved(docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("linked")), "sizes")
    groups = saved(base.where("linked is not null").groupBy("linked").agg(F.count("*").alias("copies")).where("copies > 1"), "groups")
    n_rows, n_groups = base.count(), groups.count()
    capacity = [n_rows // shards + (s < n_rows % shards) for s in range(shards)]

    flagged = base.join(groups.withColumnRenamed("linked", "group"), F.col("linked") == F.col("group"), "left").select(
        *base.columns, "copies", F.col("copies").isNotNull().alias("in_group"))
    flagged = saved(running_total(flagged, ["in_group"], F.lit(1), ["doc_id"], "at", n_rows), "numbered")
    linked, single = flagged.where("in_group"), flagged.where("not in_group")

    start = linked.groupBy("linked", "copies", (F.col("at") % shards).cast("int").alias("shard")).agg(F.count("*").alias("n"))
    cells = _propagated(saved(start, "cells"), capacity, n_groups)
    load = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}

    # Each group's documents, numbered, are dealt to its cells in order; a group has at most one cell per shard.
    spans = cells.groupBy("linked").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"))
    upto = F.aggregate("cells", F.struct(F.lit(0).cast("long").alias("end"), F.lit(-1).alias("shard")), lambda done, cell: F.struct(
        (done["end"] + cell["n"]).alias("end"),
        F.when(done["end"] <= F.col("member"), cell["shard"]).otherwise(done["shard"]).alias("shard")))["shard"]
    members = running_total(linked, ["linked"], F.lit(1), ["doc_id"], "member", n_rows)
    grouped = members.join(spans, "linked").withColumn("shard", upto)

    ends, filled = [], 0
    for s, most in enumerate(capacity):
        filled += most - load.get(s, 0)
        ends.append(filled)
    free = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda end: end <= F.col("at")))
    alone = single.withColumn("shard", free)

    columns = ["doc_id", "size", "text_crc32", "shard"]
    placed = saved(grouped.select(*columns).union(alone.select(*columns)), "placed")
    slotted = running_total(placed, ["shard"], F.lit(1), ["doc_id"], "slot", n_rows)
    return slotted.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
