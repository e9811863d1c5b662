"""Keyed state of the streams, kept as a log of what each micro-batch added to it.

``foreachBatch`` sums a micro-batch up per key and writes the result into the
partition ``epoch=<id>`` of a log table by dynamic partition overwrite, so a
micro-batch replayed after a failure rewrites its own partition instead of adding
rows twice. Readers combine the parts of each key. All aggregates used are
order-insensitive (the latest batch_id wins, sets and lists add up), so the state
does not depend on how batches are grouped into micro-batches or on restarts from
the checkpoint. A micro-batch costs what its own rows cost: keys and rows that
arrived earlier are neither held in memory nor written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.sources.feeds import feed_schema
from estrela.sources.tables import read_table


def feed_stream(spark: SparkSession, landing_dir: str, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of Parquet files of one feed, read as a stream with its declared schema.

    A micro-batch takes one file for each core unless told otherwise, since a
    small file is read by one task.
    """
    return (spark.readStream.schema(feed_schema(feed))
            .option("maxFilesPerTrigger", files_per_trigger or spark.sparkContext.defaultParallelism).parquet(landing_dir))


def run_to_log(stream: DataFrame, log_dir: str, checkpoint_dir: str,
               summary: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Take in everything available, adding the summary of each micro-batch to the log."""
    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        (summary(batch).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(log_dir))

    query = (stream.writeStream.foreachBatch(write_epoch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def logged(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """What all micro-batches added to the log; no rows before the first."""
    log = read_table(spark, log_dir)
    return spark.createDataFrame([], schema) if log is None else log.drop("epoch")
