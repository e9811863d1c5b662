"""Opt-in emptying of raw landing tables once a load has been committed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from estrela.sources.tables import overwrite_table


def staging_truncate(spark: SparkSession, tables: dict[str, str], enabled: bool = False,
                     after_load: Callable[[], bool] | None = None) -> DataFrame:
    """Empty each named landing table (name -> Parquet path) when ``enabled``.

    ``after_load`` runs first: the load that must have committed its tables.
    Only if it returns True are the tables emptied, and without it nothing
    can be. An emptied table keeps its schema and holds zero rows. Returns
    rows_before and rows_after per table; with ``enabled`` false nothing
    changes.
    """
    if enabled and (after_load is None or after_load() is not True):
        raise ValueError("landing tables are only emptied after a committed load")
    if not enabled and after_load is not None:
        after_load()
    before = {name: spark.read.parquet(path).count() for name, path in tables.items()}
    if enabled:
        for path in tables.values():
            df = spark.read.parquet(path)
            overwrite_table(spark.createDataFrame([], df.schema), path)
    rows = [(name, before[name], spark.read.parquet(path).count()) for name, path in tables.items()]
    return spark.createDataFrame(rows, "tabela string, rows_before bigint, rows_after bigint")
