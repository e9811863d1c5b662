"""Surrogate-key dimensions of the warehouse star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.calendar import (
    AGE_BANDS,
    MONTH_NAMES_PT,
    WEEKDAY_NAMES_PT,
    age_band_key,
    completed_age,
    name_lookup,
    week_of_year_sunday,
)
from estrela.functions.parsing import parse_date, parse_decimal, parse_int, sentence_case, trim_spaces
from estrela.operators.keys import with_dense_key, with_small_dense_key
from estrela.operators.typing import normalised_carrier, typed_customers

UNKNOWN_CARRIER = "NÃO INFORMADO"
UNKNOWN_REGION = "Não informado"

# Brazilian states of each region.
REGION_STATES = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}


def region_of(uf):
    """Region of a (cleansed) state code; anything else, NULL included, is 'Não informado'."""
    expr = None
    for region, states in REGION_STATES.items():
        cond = uf.isin(*states)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(UNKNOWN_REGION)


def dim_age_band(spark: SparkSession) -> DataFrame:
    """The seven fixed age bands; the top band has no upper limit."""
    return spark.createDataFrame(
        AGE_BANDS, "sk_faixa_etaria int, descricao string, idade_min int, idade_max int"
    )


def dim_city(current_cidades: DataFrame) -> DataFrame:
    """City dimension from current city rows: upper-cased name and state, region, keys by id."""
    uf = F.upper(trim_spaces("uf"))
    rows = current_cidades.select(
        parse_int("id_cidade").alias("id_cidade"),
        F.upper(trim_spaces("nome_cidade")).alias("nome_cidade"),
        uf.alias("uf"),
        region_of(uf).alias("regiao"),
    )
    return with_small_dense_key(rows, ["id_cidade"], "sk_cidade")


def dim_carrier(entregas: DataFrame) -> DataFrame:
    """Carrier dimension: distinct normalised names of every delivery row plus the unknown member.

    The unknown member is pinned to key 1; the other names take 2..n in code
    point order.
    """
    return dim_carrier_from_names(entregas.select(normalised_carrier().alias("nome_transportadora")))


def dim_carrier_from_names(names: DataFrame) -> DataFrame:
    """Carrier dimension from already normalised names (column ``nome_transportadora``)."""
    spark = names.sparkSession
    names = (
        names.filter(F.col("nome_transportadora").isNotNull() & (F.col("nome_transportadora") != ""))
        .filter(F.col("nome_transportadora") != UNKNOWN_CARRIER)
        .distinct()
    )
    known = with_small_dense_key(names, ["nome_transportadora"], "sk_transporte").select(
        (F.col("sk_transporte") + 1).cast("int").alias("sk_transporte"), "nome_transportadora"
    )
    unknown = spark.createDataFrame([(1, UNKNOWN_CARRIER)], "sk_transporte int, nome_transportadora string")
    return unknown.unionByName(known)


def natural_key_as_surrogate(df: DataFrame, natural: str, name: str) -> DataFrame:
    """Stand-in keys equal to the natural id, for loads that only need dimension membership."""
    return df.select(F.col(natural).cast("int").alias(name), *df.columns)


def dim_product(current_produtos: DataFrame, dense: bool = True) -> DataFrame:
    """Product dimension: trimmed name and category, upper-cased brand, parsed list price.

    With ``dense`` false the key is the product id itself, which saves the
    numbering pass when only natural keys are published.
    """
    rows = current_produtos.select(
        parse_int("id_produto").alias("id_produto"),
        trim_spaces("nome").alias("nome_produto"),
        trim_spaces("categoria").alias("categoria"),
        F.upper(trim_spaces("marca")).alias("marca"),
        parse_decimal("preco_unitario", 18, 2).alias("preco_lista"),
    )
    if not dense:
        return natural_key_as_surrogate(rows, "id_produto", "sk_produto")
    return with_dense_key(rows, ["id_produto"], "sk_produto")


def dim_store(current_lojas: DataFrame, cities: DataFrame) -> DataFrame:
    """Store dimension: stores of unknown or missing cities are dropped."""
    rows = current_lojas.select(
        parse_int("id_loja").alias("id_loja"),
        trim_spaces("nome").alias("nome_loja"),
        parse_int("id_cidade").alias("id_cidade"),
        trim_spaces("gerente").alias("gerente"),
    ).join(cities.select("id_cidade", "sk_cidade"), "id_cidade", "inner")
    keyed = with_small_dense_key(rows, ["id_loja"], "sk_loja")
    return keyed.select("sk_loja", "id_loja", "nome_loja", "sk_cidade", "gerente")


def dim_seller(current_vendedores: DataFrame, stores: DataFrame) -> DataFrame:
    """Seller dimension: sentence-case names; sellers of unknown stores are dropped."""
    rows = current_vendedores.select(
        parse_int("id_vendedor").alias("id_vendedor"),
        sentence_case("nome").alias("nome_vendedor"),
        parse_int("id_loja").alias("id_loja"),
    ).join(stores.select("id_loja", "sk_loja"), "id_loja", "inner")
    keyed = with_small_dense_key(rows, ["id_vendedor"], "sk_vendedor")
    return keyed.select("sk_vendedor", "id_vendedor", "nome_vendedor", "sk_loja")


def customer_age(current_clientes: DataFrame, as_of: dt.date) -> DataFrame:
    """Completed age at ``as_of`` and its age band for every current customer."""
    typed = typed_customers(current_clientes)
    idade = completed_age("data_nascimento", as_of)
    return typed.select(
        "id_cliente",
        "data_nascimento",
        idade.alias("idade"),
        age_band_key(idade).alias("sk_faixa_etaria"),
    )


def dim_customer(current_clientes: DataFrame, cities: DataFrame, as_of: dt.date, dense: bool = True) -> DataFrame:
    """Customer dimension: cleansed attributes, age and band at ``as_of``, city key (NULL if unknown)."""
    typed = typed_customers(current_clientes)
    idade = completed_age("data_nascimento", as_of)
    rows = typed.select(
        "id_cliente",
        F.col("nome").alias("nome_cliente"),
        "sexo",
        "data_nascimento",
        idade.alias("idade"),
        age_band_key(idade).alias("sk_faixa_etaria"),
        "id_cidade",
    ).join(cities.select("id_cidade", "sk_cidade"), "id_cidade", "left")
    if dense:
        keyed = with_dense_key(rows, ["id_cliente"], "sk_cliente")
    else:
        keyed = natural_key_as_surrogate(rows, "id_cliente", "sk_cliente")
    return keyed.select(
        "sk_cliente", "id_cliente", "nome_cliente", "sexo", "data_nascimento",
        "idade", "sk_faixa_etaria", "sk_cidade",
    )


def calendar_attributes(d) -> list:
    """Warehouse calendar columns of a date column ``d``."""
    weekday = F.dayofweek(d)
    month = F.month(d)
    return [
        F.year(d).alias("ano"),
        F.when(month <= 6, 1).otherwise(2).alias("semestre"),
        F.quarter(d).alias("trimestre"),
        month.alias("mes"),
        name_lookup(month, MONTH_NAMES_PT).alias("nome_mes"),
        F.dayofmonth(d).alias("dia"),
        weekday.alias("dia_semana"),
        name_lookup(weekday, WEEKDAY_NAMES_PT).alias("nome_dia"),
        week_of_year_sunday(d).alias("semana_ano"),
        weekday.isin(1, 7).alias("fim_de_semana"),
    ]


def observed_dates(pedidos: DataFrame, entregas: DataFrame) -> DataFrame:
    """Distinct parsable order and delivery dates of every feed row."""
    return (
        pedidos.select(parse_date("data_pedido").alias("data"))
        .union(entregas.select(parse_date("data_entrega").alias("data")))
        .filter(F.col("data").isNotNull())
        .distinct()
    )


def dim_date(pedidos: DataFrame, entregas: DataFrame) -> DataFrame:
    """Calendar dimension over every observed date, keys in date order, Portuguese names."""
    return dim_date_from_dates(observed_dates(pedidos, entregas))


def dim_date_from_dates(dates: DataFrame) -> DataFrame:
    """Calendar dimension over a set of distinct non-NULL dates (column ``data``)."""
    keyed = with_small_dense_key(dates, ["data"], "sk_data")
    return keyed.select("sk_data", "data", *calendar_attributes(F.col("data")))
