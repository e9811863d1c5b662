"""Cleansing and typing of the transaction and customer feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_int,
    parse_quantity,
    trim_spaces,
)


def typed_orders(pedidos: DataFrame) -> DataFrame:
    """Order headers typed; rows whose order id is not an integer are dropped."""
    return pedidos.select(
        parse_int("id_pedido").alias("id_pedido"),
        parse_int("id_cliente").alias("id_cliente"),
        parse_int("id_vendedor").alias("id_vendedor"),
        parse_date("data_pedido").alias("data_pedido"),
        parse_decimal("valor_total", 18, 2).alias("valor_total"),
        F.col("batch_id"),
    ).filter(F.col("id_pedido").isNotNull())


def typed_items(itens: DataFrame) -> DataFrame:
    """Order lines typed; lines whose order or product id is not an integer are dropped.

    Quantities go through the decimal comma replacement before the integer
    rule, so '2,0' is NULL; the discount is a rate at four decimals.
    """
    return itens.select(
        parse_int("id_pedido").alias("id_pedido"),
        parse_int("id_produto").alias("id_produto"),
        parse_quantity("quantidade").alias("quantidade"),
        parse_decimal("preco_unitario", 18, 2).alias("preco_unitario"),
        parse_decimal("desconto", 10, 4).alias("desconto"),
        F.col("batch_id"),
    ).filter(F.col("id_pedido").isNotNull() & F.col("id_produto").isNotNull())


def normalised_carrier(c: str = "transportadora"):
    """Carrier name trimmed of spaces and upper-cased ('  101 rapido ' -> '101 RAPIDO')."""
    return F.upper(trim_spaces(c))


def typed_deliveries(entregas: DataFrame) -> DataFrame:
    """Deliveries typed; rows whose order id is not an integer are dropped (a bad delivery id is kept)."""
    return entregas.select(
        parse_int("id_entrega").alias("id_entrega"),
        parse_int("id_pedido").alias("id_pedido"),
        parse_date("data_entrega").alias("data_entrega"),
        normalised_carrier().alias("transportadora"),
        parse_decimal("custo_frete", 18, 2).alias("custo_frete"),
        F.col("batch_id"),
    ).filter(F.col("id_pedido").isNotNull())


def typed_customers(clientes: DataFrame) -> DataFrame:
    """Customers typed: upper-cased trimmed name, parsed birth date, sex only 'M' or 'F'."""
    sexo = F.upper(trim_spaces("sexo"))
    return clientes.select(
        parse_int("id_cliente").alias("id_cliente"),
        F.upper(trim_spaces("nome")).alias("nome"),
        parse_date("data_nascimento").alias("data_nascimento"),
        F.when(sexo.isin("M", "F"), sexo).alias("sexo"),
        parse_int("id_cidade").alias("id_cidade"),
        F.col("batch_id"),
    ).filter(F.col("id_cliente").isNotNull())
