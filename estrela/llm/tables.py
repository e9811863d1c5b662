"""Helpers shared by the corpus operators: small batches, running totals and slices in key order."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one slice of a distributed running total holds on average.
ROWS_PER_SLICE = 20_000
LEAST_SLICES = 256


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that a worker holds few texts as Python strings at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def running_total(df: DataFrame, by: list[str], value: Column, order: list[str], name: str,
                  rows: int) -> DataFrame:
    """df with `name`: the sum of value over the rows before this one within `by`.

    Rows stand in a pseudo-random but repeatable order of the `order` columns,
    which should tell rows apart. A group is summed in many slices whose
    offsets are added afterwards, so no task holds a whole group. `rows` is
    the approximate row count that sets the number of slices. Null keys form
    groups of their own.
    """
    slices = max(LEAST_SLICES, rows // ROWS_PER_SLICE)
    sliced = df.withColumn("_value", value).withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    totals = sliced.groupBy(*by, "_slice").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_slice").alias("_of"),
                            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_slice").orderBy(F.xxhash64(F.lit(1), *order), *order).rowsBetween(
        Window.unboundedPreceding, -1)
    same = F.col("_slice") == F.col("_of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    placed = sliced.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0))).join(offsets, same)
    return placed.select(*df.columns, (F.col("_offset") + F.col("_within")).alias(name))


def in_order(docs: DataFrame, key: str, followed: bool = False, keys: DataFrame | None = None) -> DataFrame:
    """The rows in slices of ascending integer key, each slice whole and sorted inside one task.

    Adds `slice` (numbered in key order) and `ahead`. With `followed`, every
    slice ends with a copy of the first row of the next slice, the last slice
    with the very first row; such copies have ahead = true. Rows without a key
    come first. The driver holds one number per slice. `keys` may give the
    key column from a cheaper source than `docs`.
    """
    from pyspark.ml.feature import Bucketizer  # large, and of no use to the workers that import this module

    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    keys = (docs if keys is None else keys).select(at.alias("_at"))
    starts = keys.repartitionByRange(n, "_at").groupBy(F.spark_partition_id()).agg(F.min("_at").alias("first")).collect()
    splits = sorted({float(r["first"]) for r in starts})[1:]
    if splits:
        cut = Bucketizer(splits=[-float("inf"), *splits, float("inf")], inputCol="_double", outputCol="_bucket")

        def sliced(df: DataFrame) -> DataFrame:
            return cut.transform(df.withColumn("_double", F.col("_at").cast("double"))).withColumn(
                "slice", F.col("_bucket").cast("int")).drop("_double", "_bucket")
    else:
        def sliced(df: DataFrame) -> DataFrame:
            return df.withColumn("slice", F.lit(0))

    placed = sliced(docs.withColumn("_at", at))
    copies = F.array(F.struct("slice", F.lit(False).alias("ahead")))
    if followed:
        firsts = sorted((r["slice"], r["first"]) for r in sliced(keys).groupBy("slice").agg(F.min("_at").alias("first")).collect())
        before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
        placed = placed.join(F.broadcast(spark.createDataFrame(before, "_first bigint, _before int")), F.col("_at") == F.col("_first"), "left")
        copies = F.array_compact(F.array(F.struct("slice", F.lit(False).alias("ahead")), F.when(
            F.col("_before").isNotNull(), F.struct(F.col("_before").alias("slice"), F.lit(True).alias("ahead")))))
    rows = placed.withColumn("_place", F.explode(copies))
    return rows.select(*docs.columns, "_at", "_place.slice", "_place.ahead").repartition("slice").sortWithinPartitions(
        "slice", "ahead", "_at").drop("_at")
