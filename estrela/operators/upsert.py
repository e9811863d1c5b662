"""Type 1 upserts and the natural-key presentation layer.

The presentation layer keeps the raw text of the feeds (no trimming or case
folding) and keys every dimension by the natural id; a re-sent row overwrites
the stored one, new keys are inserted and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.calendar import AGE_GROUPS, MONTH_NAMES_EN, age_group_key, name_lookup
from estrela.functions.parsing import parse_date, parse_int, trim_spaces
from estrela.operators.snapshot import current_by_int_key, current_by_text_key
from estrela.operators.typing import typed_items


def scd1_upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``source`` into ``target`` by Type 1 rules.

    A key present in the source takes every source attribute, NULLs included;
    a key only in the target keeps its row; nothing is deleted. Expressed as
    an anti join plus a union, so both sides are shuffled once on the key and
    no row is rewritten attribute by attribute. ``source`` must be unique on
    ``keys`` (check with ``quality.assert_unique`` first).
    """
    source = source.select(*(target.columns if target is not None else source.columns))
    if target is None:
        return source
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source)


class RawTables:
    """Current raw rows of the feeds, typed only where the presentation layer needs numbers or dates."""

    def __init__(self, feeds: dict[str, DataFrame]):
        self.feeds = feeds

    def customers(self) -> DataFrame:
        cur = current_by_int_key(self.feeds["clientes"], "id_cliente")
        return cur.select(
            parse_int("id_cliente").alias("id_cliente"), "nome", "sexo",
            F.col("id_cidade"), parse_date("data_nascimento").alias("data_nascimento"),
        )

    def cities(self) -> DataFrame:
        return current_by_text_key(self.feeds["cidades"], "id_cidade").select("id_cidade", "nome_cidade", "uf")

    def managers(self) -> DataFrame:
        return current_by_text_key(self.feeds["gerentes"], "id_gerente").select("id_gerente", "nome_gerente")

    def stores(self) -> DataFrame:
        cur = current_by_int_key(self.feeds["lojas"], "id_loja")
        return cur.select(parse_int("id_loja").alias("id_loja"), "nome", "id_cidade", "gerente")

    def sellers(self) -> DataFrame:
        cur = current_by_int_key(self.feeds["vendedores"], "id_vendedor")
        return cur.select(parse_int("id_vendedor").alias("id_vendedor"), "nome",
                          parse_int("id_loja").alias("id_loja"))

    def products(self) -> DataFrame:
        cur = current_by_int_key(self.feeds["produtos"], "id_produto")
        return cur.select(parse_int("id_produto").alias("id_produto"), "nome", "marca", "categoria")

    def orders(self) -> DataFrame:
        cur = current_by_int_key(self.feeds["pedidos"], "id_pedido")
        return cur.select(
            parse_int("id_pedido").alias("id_pedido"), parse_int("id_cliente").alias("id_cliente"),
            parse_int("id_vendedor").alias("id_vendedor"), parse_date("data_pedido").alias("data_pedido"),
        )

    def deliveries(self) -> DataFrame:
        return self.feeds["entregas"].select(
            parse_int("id_pedido").alias("id_pedido"), parse_date("data_entrega").alias("data_entrega"),
            "transportadora",
        ).filter(F.col("id_pedido").isNotNull())

    def items(self) -> DataFrame:
        return typed_items(self.feeds["itens_pedidos"])


# dimension sources -------------------------------------------------------------

def customer_source(raw: RawTables) -> DataFrame:
    return raw.customers().select("id_cliente", "nome", "sexo", F.col("id_cidade").alias("id_cidade_cli"))


def city_source(raw: RawTables) -> DataFrame:
    return raw.cities()


def manager_source(raw: RawTables) -> DataFrame:
    return raw.managers()


def store_source(raw: RawTables) -> DataFrame:
    return raw.stores().select("id_loja", F.col("nome").alias("nome_loja"), "id_cidade")


def seller_source(raw: RawTables) -> DataFrame:
    """Sellers with the raw manager text recorded on their current store (NULL if the store is unknown)."""
    stores = raw.stores().select(F.col("id_loja").alias("_store"), F.col("gerente").alias("id_gerente"))
    sellers = raw.sellers()
    return sellers.join(stores, sellers["id_loja"] == stores["_store"], "left").select(
        "id_vendedor", F.col("nome").alias("nome_vendedor"), "id_gerente")


def product_source(raw: RawTables) -> DataFrame:
    return raw.products().select("id_produto", F.col("nome").alias("nome_produto"), "marca", "categoria")


def carrier_keys(entregas: DataFrame) -> DataFrame:
    """Every distinct raw carrier name with the number in its first three characters and a status.

    status is 'not_numeric' when those characters (trimmed) are not an
    integer, 'duplicate_key' when another name shares the key, else 'ok'.
    """
    names = entregas.select(F.col("transportadora").alias("nome_transportadora")).filter(
        F.col("nome_transportadora").isNotNull()).distinct()
    keyed = names.withColumn("id_transportadora", parse_int(trim_spaces(F.substring("nome_transportadora", 1, 3))))
    per_key = keyed.filter(F.col("id_transportadora").isNotNull()).groupBy(
        F.col("id_transportadora").alias("_k")).agg(F.count(F.lit(1)).alias("_names"))
    joined = keyed.join(per_key, keyed["id_transportadora"] == per_key["_k"], "left")
    status = (F.when(F.col("id_transportadora").isNull(), "not_numeric")
              .when(F.col("_names") > 1, "duplicate_key").otherwise("ok"))
    return joined.select("nome_transportadora", "id_transportadora", status.alias("status"))


def carrier_source(carriers: DataFrame) -> DataFrame:
    return carriers.filter(F.col("status") == "ok").select("id_transportadora", "nome_transportadora")


def date_source(raw: RawTables) -> DataFrame:
    """Observed dates: current order dates and every delivery date, with presentation calendar columns."""
    dates = (
        raw.orders().select(F.col("data_pedido").alias("id_data"))
        .union(raw.feeds["entregas"].select(parse_date("data_entrega").alias("id_data")))
        .filter(F.col("id_data").isNotNull()).distinct()
    )
    d = F.col("id_data")
    return dates.select(
        "id_data",
        F.year(d).cast("smallint").alias("ano"),
        F.month(d).cast("tinyint").alias("mes"),
        F.dayofmonth(d).cast("tinyint").alias("dia"),
        F.quarter(d).cast("tinyint").alias("trimestre"),
        name_lookup(F.month(d), MONTH_NAMES_EN).alias("mes_nome"),
        F.dayofweek(d).cast("tinyint").alias("dia_semana"),
    )


def dim_age_group(spark: SparkSession) -> DataFrame:
    """The five presentation age groups (0 is unknown)."""
    return spark.createDataFrame(AGE_GROUPS, "id_fx_etaria int, faixa string")


def age_group_bucket(raw: RawTables, today: dt.date) -> DataFrame:
    """Presentation age group of every current customer from the calendar-year difference to ``today``."""
    return raw.customers().select(
        "id_cliente", "data_nascimento", age_group_key("data_nascimento", today).alias("id_fx_etaria"))


def fact_sales_natural(raw: RawTables, carriers: DataFrame, today: dt.date) -> DataFrame:
    """Presentation sales fact on natural keys, one row per line of a current order and delivery.

    Customer, delivery, seller and store are optional (left joins); the
    carrier key is kept only for carrier names whose key is unambiguous.
    Money is decimal(14,2); the discount column holds the line's rate rounded
    to two places and freight stays NULL.
    """
    money = "decimal(14,2)"
    items = raw.items().select("id_pedido", "id_produto", "quantidade", "preco_unitario", "desconto")
    orders = raw.orders()
    customers = raw.customers().select(
        F.col("id_cliente").alias("_cust"), F.col("id_cidade").alias("id_cidade_cli"),
        age_group_key("data_nascimento", today).alias("_fx"))
    deliveries = raw.deliveries().withColumnRenamed("id_pedido", "_del_order")
    sellers = raw.sellers().select(F.col("id_vendedor").alias("_seller"), F.col("id_loja").alias("_seller_store"))
    stores = raw.stores().select("id_loja", F.col("id_cidade").alias("id_cidade_loja"),
                                 F.col("gerente").alias("id_gerente"))
    ok_carriers = carriers.filter(F.col("status") == "ok").select(
        F.col("nome_transportadora").alias("_carrier"), F.col("id_transportadora").alias("id_transporte"))

    # Lookups are made once for each order or delivery, so that only narrow lines are shuffled.
    # Sellers, stores and carriers are bounded by reference data and broadcast.
    heads = (
        orders.join(F.broadcast(sellers), F.col("id_vendedor") == F.col("_seller"), "left")
        .join(F.broadcast(stores), F.col("_seller_store") == F.col("id_loja"), "left")
        .join(customers.hint("merge"), F.col("id_cliente") == F.col("_cust"), "left")
    )
    sent = deliveries.join(F.broadcast(ok_carriers), F.col("transportadora") == F.col("_carrier"), "left")
    rows = items.join(heads.hint("merge"), "id_pedido", "inner").join(
        sent.hint("merge"), F.col("id_pedido") == F.col("_del_order"), "left")
    return rows.select(
        F.col("data_pedido").alias("dt_venda"),
        F.col("data_entrega").alias("dt_envio"),
        F.col("data_entrega").alias("dt_entrega"),
        "id_cliente",
        F.coalesce(F.col("_fx"), F.lit(0)).cast("int").alias("id_fx_etaria"),
        "id_cidade_cli", "id_produto", "id_vendedor", "id_loja", "id_cidade_loja", "id_gerente",
        F.col("id_transporte").cast("int").alias("id_transporte"),
        "quantidade",
        (F.col("quantidade") * F.col("preco_unitario")).try_cast(money).alias("valor_total"),
        F.lit(None).cast(money).alias("valor_frete"),
        F.col("desconto").try_cast(money).alias("valor_desconto"),
    )
