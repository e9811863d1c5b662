"""Histories of customers, products and sellers, and sales tied to the versions in force on their day.

The star keeps one row per customer, product and seller, so a customer who
moves takes all earlier sales along to the new city. The histories keep every
version with the days it was in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_date, parse_decimal, parse_int, sentence_case, trim_spaces, utc_load_date
from estrela.operators.facts import line_amount_columns
from estrela.plans.warehouse import Warehouse
from estrela.sources.tables import TableSet


def versions(feed: DataFrame, key: str, attributes: list[Column]) -> DataFrame:
    """One row per integer `key` and version: the attributes, valido_desde and valido_ate.

    A version starts on the day of the load that changed an attribute and lasts
    to the day before the next one; a row sent again with equal attributes
    starts none. The first version has no valido_desde, since it also stands for
    the days before its load, and the last has no valido_ate. Of different rows
    in one batch, the one that the current snapshot would take counts.
    """
    rest = [c for c in feed.columns if c != "batch_id"]
    sent = feed.withColumn("_key", parse_int(key)).filter(F.col("_key").isNotNull()).groupBy("_key", "batch_id").agg(
        F.max(F.struct(*rest)).alias("_row"))
    typed = sent.select("_key", "batch_id", "_row.*").select(
        "_key", "batch_id", utc_load_date("loaded_at").alias("_day"), F.struct(*attributes).alias("_is"))
    in_order = Window.partitionBy("_key").orderBy("batch_id")
    changed = typed.withColumn("_was", F.lag("_is").over(in_order)).filter(~F.col("_is").eqNullSafe(F.col("_was")))
    return changed.select(
        F.col("_key").alias(key), "_is.*",
        F.when(F.row_number().over(in_order) > 1, F.col("_day")).alias("valido_desde"),
        F.date_sub(F.lead("_day").over(in_order), 1).alias("valido_ate"))


def customer_versions(clientes: DataFrame) -> DataFrame:
    sexo = F.upper(trim_spaces("sexo"))
    return versions(clientes, "id_cliente", [
        F.upper(trim_spaces("nome")).alias("nome_cliente"), F.when(sexo.isin("M", "F"), sexo).alias("sexo"),
        parse_date("data_nascimento").alias("data_nascimento"), parse_int("id_cidade").alias("id_cidade")])


def product_versions(produtos: DataFrame) -> DataFrame:
    return versions(produtos, "id_produto", [
        trim_spaces("nome").alias("nome_produto"), trim_spaces("categoria").alias("categoria"),
        F.upper(trim_spaces("marca")).alias("marca"), parse_decimal("preco_unitario", 18, 2).alias("preco_lista")])


def seller_versions(vendedores: DataFrame) -> DataFrame:
    return versions(vendedores, "id_vendedor", [sentence_case("nome").alias("nome_vendedor"), parse_int("id_loja").alias("id_loja")])


def in_force(rows: DataFrame, history: DataFrame, key: str, day: str, taken: list[Column], how: str = "inner") -> DataFrame:
    """The rows joined to the version of `key` that was in force on `day`, at most one each."""
    found = history.select(F.col(key).alias("_key"), F.col("valido_desde").alias("_from"), F.col("valido_ate").alias("_to"), *taken)
    held = (F.col(key) == F.col("_key")) & (F.col("_from").isNull() | (F.col(day) >= F.col("_from"))) & (
        F.col("_to").isNull() | (F.col(day) <= F.col("_to")))
    return rows.join(found, held, how).drop("_key", "_from", "_to")


def sales_as_then(wh: Warehouse, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every row of the sales fact with the customer's city, list price and seller's store of its order date."""
    sold = wh.order_line_base.filter(F.col("data_pedido").isNotNull()).select(
        F.col("id_pedido").alias("numero_pedido"), "id_cliente", "id_produto", "id_vendedor", "data_pedido", "quantidade", line_amount_columns()[2])
    # Customers and products of the fact are those with any version; sellers may be unknown.
    sold = in_force(sold, customers, "id_cliente", "data_pedido", [F.col("id_cidade").alias("id_cidade_cliente")])
    sold = in_force(sold, products, "id_produto", "data_pedido", [F.col("preco_lista")])
    return in_force(sold, sellers, "id_vendedor", "data_pedido", [F.col("id_loja")], "left")


def load_history(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Publish the three history tables together under `out_dir` and return the sales tied to them."""
    tables = TableSet(spark, out_dir)
    version, stored = tables.stage({
        "hist_cliente": customer_versions(wh.feeds["clientes"]),
        "hist_produto": product_versions(wh.feeds["produtos"]),
        "hist_vendedor": seller_versions(wh.feeds["vendedores"]),
    })
    tables.commit(version)
    return sales_as_then(wh, stored["hist_cliente"], stored["hist_produto"], stored["hist_vendedor"])
