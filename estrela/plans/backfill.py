"""The sales fact stored by order month, with month-range backfills.

The natural-key fact is stored partitioned by ``mes_pedido`` ('yyyy-MM' of the
order date). A backfill recomputes the fact of the orders dated inside a month
range and swaps exactly those month partitions in; other months are never
rewritten, and a rerun is idempotent. Lines and deliveries are cut down to the
chosen orders before any window or dimension join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.operators import facts
from estrela.plans.warehouse import Warehouse
from estrela.sources.tables import overwrite_table, replace_partition_values

MONTH = "mes_pedido"


def order_month(c: str | Column = "data_pedido") -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def months_between_inclusive(first: str, last: str) -> list[str]:
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def with_month(fact_natural: DataFrame) -> DataFrame:
    return fact_natural.withColumn(MONTH, order_month())


def store_fact(fact_natural: DataFrame, path: str) -> None:
    """Write the whole natural-key fact partitioned by order month."""
    overwrite_table(with_month(fact_natural), path, [MONTH])


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*facts.NATURAL_FACT_COLUMNS)


def backfill_months(wh: Warehouse, path: str, first_month: str, last_month: str) -> list[str]:
    """Recompute the fact for order months ``first_month``..``last_month`` and swap them in."""
    months = months_between_inclusive(first_month, last_month)
    orders = wh.orders.filter(order_month().isin(months))
    chosen = orders.select("id_pedido").hint("merge")
    rows = facts.fact_rows(wh.items.join(chosen, "id_pedido", "left_semi"), orders,
                           wh.deliveries.join(chosen, "id_pedido", "left_semi"), wh.dim_customer, wh.dim_product,
                           wh.dim_seller, wh.dim_store, wh.dim_carrier, wh.dim_date, wh.load_ts)
    rebuilt = with_month(facts.natural_fact(rows))
    replace_partition_values(rebuilt, path, MONTH, months)
    return months
