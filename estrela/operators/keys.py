"""Dense, repeatable surrogate keys (1..n in a stated order), and rows dealt by a key in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.sources.tables import saved

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


# Rows of a feed whose keys one task works out together.
ROWS_PER_TASK = 200_000


def dealt_by(df: DataFrame, key: str, rows: int, rows_per_task: int) -> DataFrame:
    """The rows dealt by ``key`` into more tasks the more ``rows`` there are, so that no task grows with the input.

    Later groupings and windows that include the key use the rows as dealt.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // rows_per_task)), key)


def with_dense_key(df: DataFrame, order_by: list[str | Column], name: str, key_type: str = "int") -> DataFrame:
    """Number rows 1..n in ``order_by`` order without funnelling them through one task.

    The rows are range-partitioned and sorted (a distributed sort), tagged with
    their position inside the partition, and saved so that the counting pass and
    the numbering pass see exactly the same positions. One row per
    partition then gives each partition its starting offset; that table is as
    small as the partition count, so broadcasting it is safe at any scale.
    Rows that tie on every ``order_by`` column are interchangeable copies.
    """
    tagged = saved(df.orderBy(*order_by).withColumn("_row_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_row_id"), _PARTITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    key = (F.col("_offset") + (F.col("_row_id") - F.col("_first")) + 1).cast(key_type)
    return numbered.select(key.alias(name), *[F.col(c) for c in df.columns])


def with_small_dense_key(df: DataFrame, order_by: list[str | Column], name: str) -> DataFrame:
    """Number rows 1..n with one global window.

    Only for dimensions bounded by fixed reference data (cities, stores,
    sellers, carriers, calendar days): a global window runs in one task.
    """
    w = Window.orderBy(*order_by)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)
