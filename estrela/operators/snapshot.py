"""Current rows of re-sent feeds: per natural key, the row of the latest batch wins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_int, row_text
from estrela.sources.feeds import FEED_COLUMNS, RESENT_FEEDS


def current_rows(df: DataFrame, key: Column) -> DataFrame:
    """Keep, per non-NULL ``key``, the row with the highest ``batch_id``.

    A single grouped aggregate (map-side partial aggregation, then one shuffle
    on the key) takes the maximum of (batch_id, row) per key, so exact repeats
    collapse and two different rows in the latest batch resolve to the same
    winner on every run. Returns the input columns.
    """
    cols = [c for c in df.columns if c != "batch_id"]
    best = (
        df.withColumn("_key", key)
        .filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max(F.struct("batch_id", *cols)).alias("_best"))
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in df.columns])


def current_by_int_key(df: DataFrame, key_column: str) -> DataFrame:
    """Current rows keyed by a text id read as an integer ('007' and ' 7 ' are key 7)."""
    return current_rows(df, parse_int(key_column))


def current_by_text_key(df: DataFrame, key_column: str) -> DataFrame:
    """Current rows keyed by the raw id text ('01' and '1' stay different keys)."""
    return current_rows(df, F.col(key_column))


def current_master_snapshot(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per re-sent feed and integer key: feed, id, winning batch_id, raw row text."""
    parts = []
    for feed in RESENT_FEEDS:
        cols = FEED_COLUMNS[feed]
        cur = current_by_int_key(feeds[feed], cols[0])
        parts.append(
            cur.select(
                F.lit(feed).alias("feed"),
                parse_int(cols[0]).alias("id"),
                F.col("batch_id"),
                row_text(cols).alias("row_text"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
