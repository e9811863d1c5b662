"""Small hand-built raw feeds for unit tests (all text, as the landing feeds arrive).

The rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estrela.sources.feeds import FEED_COLUMNS, feed_schema

LOADED = dt.datetime(2024, 3, 11, 3, 0, tzinfo=dt.timezone.utc)


def feed(spark: SparkSession, name: str, rows: list[tuple], batch: int = 1) -> DataFrame:
    full = [tuple(r[:len(FEED_COLUMNS[name])]) + ((r[len(FEED_COLUMNS[name])] if len(r) > len(FEED_COLUMNS[name]) else batch), LOADED)
            for r in rows]
    return spark.createDataFrame(full, feed_schema(name))


def worked_example(spark: SparkSession) -> dict[str, DataFrame]:
    """Customer 1 and products 1-3 exist; product 99 and customer 77 do not; all orders dated 10/03/2024."""
    return {
        "clientes": feed(spark, "clientes", [("1", "ana", "01/07/2000", "F", "1")]),
        "cidades": feed(spark, "cidades", [("1", "São Paulo", "sp")]),
        "produtos": feed(spark, "produtos", [("1", "A", "c", "m", "10,00"), ("2", "B", "c", "m", "1"),
                                             ("3", "C", "c", "m", "5")]),
        "lojas": feed(spark, "lojas", [("01", "Web", "1", "G1")]),
        "vendedores": feed(spark, "vendedores", [("1", "online", "1")]),
        "gerentes": feed(spark, "gerentes", [("G1", "Gerente")]),
        "pedidos": feed(spark, "pedidos", [(str(o), c, "1", "10/03/2024", "0") for o, c in
                                           [(1, "1"), (2, "1"), (3, "1"), (4, "1"), (5, "77")]]),
        "itens_pedidos": feed(spark, "itens_pedidos", [
            ("1", "1", "1", "10,00", "0,1"), ("1", "2", "1", "0,10", "0,05"), ("1", "3", "1", "5", None),
            ("2", "1", "2", "20", "0"), ("2", "99", "2", "20", "0"), ("3", "1", "1", "7", "0"),
            ("4", "2", "1", "3", "0"), ("5", "1", "1", "9", "0"),
        ]),
        "entregas": feed(spark, "entregas", [
            ("1", "1", "13/03/2024", "rapido", "10,00"), ("2", "2", "15/03/2024", " ", "8"),
            ("3", "4", "11/03/2024", "rapido", "1"), ("4", "4", "12/03/2024", "rapido", "2"),
        ]),
    }
