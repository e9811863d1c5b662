"""Reading the chain's ';'-separated feed files into all-text staging rows.

Files are UTF-8, may start with a byte-order mark, carry one header line and
end lines with CRLF or LF. Fields are bound by position, never by header name;
there is no quoting (a quote is an ordinary character), no trimming, and an
empty field is NULL. A line with the wrong number of fields is kept and
flagged as corrupt instead of being dropped silently.

Line numbers are exact and distributed: each file split is read by one task in
order, so a row's line is the number of lines in earlier splits of its file
(a table with one row per split) plus its position inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.sources.feeds import FEED_COLUMNS, feed_schema



def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the files under ``path`` with its file and 0-based line number."""
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    blocks = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return raw.join(F.broadcast(offsets), ["file", "block"]).select(
        "file", (F.col("_offset") + F.col("_pos") - F.col("_first")).alias("line"), "value")


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Staging rows of one feed: the declared all-text columns, file, line_no and a corrupt flag.

    ``line_no`` counts data lines from 1 after the header, continuing across
    files in path order.
    """
    columns = FEED_COLUMNS[feed]
    lines = read_feed_lines(spark, path)
    data = lines.filter(F.col("line") > 0)
    per_file = data.groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = per_file.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_file_offset"))
    # A byte-order mark stands before the header only, so data lines are kept as they are.
    fields = F.split(F.col("value"), ";", -1)
    schema = feed_schema(feed, with_load_columns=False)
    typed = [
        F.when(F.try_element_at(fields, F.lit(i + 1)) != "", F.try_element_at(fields, F.lit(i + 1)))
        .cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return data.join(F.broadcast(file_offsets), "file").select(
        (F.col("_file_offset") + F.col("line")).alias("line_no"),
        *typed,
        (F.size(fields) != len(columns)).alias("_corrupt"),
        F.col("value").alias("_raw_line"),
    )


def staged_row_text(staged: DataFrame, feed: str) -> DataFrame:
    """feed, line_no and the staged fields joined by ';' (NULL as empty); corrupt lines keep their raw text."""
    cols = FEED_COLUMNS[feed]
    rebuilt = F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return staged.select(
        F.lit(feed).alias("feed"), F.col("line_no").cast("bigint").alias("line_no"),
        F.when(F.col("_corrupt"), F.col("_raw_line")).otherwise(rebuilt).alias("row_text"),
    )
