"""Writing warehouse tables: full refresh, append, month partitions and versioned snapshots.

Parquet folders have no MERGE, UPDATE or transactions, so tables that are
updated in place are published as immutable numbered snapshots: a new version
is written to its own folder and only then recorded in a small commit log, so
readers never see a half-written version and a failed run leaves the previous
version current.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.session import job_dir


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh: replace the table's contents with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to a table without deduplication."""
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    several readers share one computation.
    """
    spark: SparkSession = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_record(spark: SparkSession, record: dict, folder: str, name: str) -> None:
    """Add one small JSON record to a log folder on the cluster's file system.

    Meant for logs with many single-row entries, where a Spark job per row would
    cost more than the work it records. The record is written under a name that
    readers skip and then renamed, so it appears whole or not at all.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    hidden, final = path(folder, f"_{name}"), path(folder, f"{name}.json")
    fs = hidden.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(hidden, True)
    try:
        out.write(bytearray(json.dumps(record).encode()))
    finally:
        out.close()
    if not fs.rename(hidden, final):
        raise OSError(f"could not record {name} in {folder}")


def replace_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Replace only the partitions present in ``df``; the others stay byte-for-byte as they were."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))


class SnapshotTable:
    """A table published as numbered snapshots under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def version_path(self, version: int) -> str:
        return f"{self.root}/version-{version:06d}"

    def current_version(self) -> int | None:
        log = read_table(self.spark, self.log_path)
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame | None:
        version = self.current_version()
        return None if version is None else self.spark.read.parquet(self.version_path(version))

    def stage(self, df: DataFrame) -> int:
        """Write ``df`` as the next version without making it current; returns the version number."""
        version = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        return version

    def commit(self, version: int) -> None:
        """Make a staged version current by recording it in the commit log."""
        committed = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc))], "version int, committed_at timestamp")
        committed.coalesce(1).write.mode("append").parquet(self.log_path)

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then commit it; returns the version number."""
        version = self.stage(df)
        self.commit(version)
        return version


class TableSet:
    """Tables published together: one row in the release log makes one version of all of them current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_releases"

    def current_version(self) -> int | None:
        log = read_table(self.spark, self.log_path)
        return None if log is None else log.agg(F.max("version")).first()[0]

    def stage(self, tables: dict[str, DataFrame]) -> tuple[int, dict[str, DataFrame]]:
        """Write the tables as the next version without making it current; returns it as stored."""
        version = self.next_version()
        return version, {name: self.stage_table(name, df, version) for name, df in tables.items()}

    def next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def stage_table(self, name: str, df: DataFrame, version: int) -> DataFrame:
        """Write one table of a version that is not yet current; returns it as stored."""
        df.write.mode("overwrite").parquet(self._path(name, version))
        return self.spark.read.parquet(self._path(name, version))

    def commit(self, version: int) -> None:
        released = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc))], "version int, released_at timestamp")
        released.coalesce(1).write.mode("append").parquet(self.log_path)

    def read(self, name: str) -> DataFrame | None:
        """A table of the current version, or None before the first release."""
        version = self.current_version()
        return None if version is None else self.spark.read.parquet(self._path(name, version))

    def read_all(self, name: str) -> DataFrame | None:
        """The rows of a table in every released version, for logs to which each release adds its own."""
        versions = range(1, (self.current_version() or 0) + 1)
        return self.spark.read.parquet(*[self._path(name, v) for v in versions]) if versions else None

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version-{version:06d}"


def replace_partition_values(df: DataFrame, path: str, column: str, values: list[str]) -> None:
    """Make the partitions ``values`` of the table at ``path`` hold exactly the rows of ``df``.

    Partitions with rows are swapped in by a dynamic partition overwrite;
    partitions left without rows are emptied through Spark SQL's static
    partition overwrite on a temporary external table over the same folder.
    Partitions outside ``values`` are not touched.
    """
    spark = df.sparkSession
    if read_table(spark, path) is None:
        replace_partitions(df, path, column)
        return
    present = {r[0] for r in df.select(column).distinct().collect()}
    if present:
        replace_partitions(df, path, column)
    emptied = [v for v in values if v not in present]
    if not emptied:
        return
    import uuid

    name = f"estrela_partitions_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                              for f in df.schema.fields if f.name != column)
        for value in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = '{value}') "
                      f"SELECT {data_cols} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
