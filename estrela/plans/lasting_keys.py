"""Loads of the star that never renumber: every dimension member keeps the surrogate key it first got.

A full rebuild numbers its dimensions anew, so one new customer shifts the keys
of all later ones and facts stored before point at the wrong rows. Here keys
come from a register that is stored beside the tables and only ever grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_date, parse_int
from estrela.operators.dimensions import UNKNOWN_CARRIER
from estrela.operators.facts import FACT_COLUMNS
from estrela.operators.keys import with_dense_key
from estrela.operators.typing import normalised_carrier
from estrela.plans.warehouse import Warehouse
from estrela.sources.tables import TableSet

REGISTER = "registro_chaves"
REGISTER_COLUMNS = ["tabela", "chave", "sk", "primeiro_lote"]

# Each keyed dimension after those that it looks rows up in: its property of the warehouse, surrogate and natural key.
KEYED = {
    "dim_cidade": ("dim_city", "sk_cidade", "id_cidade"),
    "dim_transporte": ("dim_carrier", "sk_transporte", "nome_transportadora"),
    "dim_tempo": ("dim_date", "sk_data", "data"),
    "dim_produto": ("dim_product", "sk_produto", "id_produto"),
    "dim_loja": ("dim_store", "sk_loja", "id_loja"),
    "dim_vendedor": ("dim_seller", "sk_vendedor", "id_vendedor"),
    "dim_cliente": ("dim_customer", "sk_cliente", "id_cliente"),
}


def dimension_members(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every member that the feeds name: tabela, chave, its number where it is one, and its first batch.

    Ids count as soon as they parse, even if their dimension drops the row, since
    a later batch may complete it. The unknown carrier has no first batch.
    """
    def named(table: str, feed: str, member: Column) -> DataFrame:
        return feeds[feed].select(F.lit(table).alias("tabela"), member.cast("string").alias("chave"), "batch_id")

    carrier = normalised_carrier()
    seen = reduce(DataFrame.union, [
        named("dim_cliente", "clientes", parse_int("id_cliente")),
        named("dim_cidade", "cidades", parse_int("id_cidade")),
        named("dim_produto", "produtos", parse_int("id_produto")),
        named("dim_loja", "lojas", parse_int("id_loja")),
        named("dim_vendedor", "vendedores", parse_int("id_vendedor")),
        named("dim_transporte", "entregas", F.when(~carrier.isin("", UNKNOWN_CARRIER), carrier)),
        named("dim_tempo", "pedidos", parse_date("data_pedido")),
        named("dim_tempo", "entregas", parse_date("data_entrega")),
    ])
    members = seen.filter(F.col("chave").isNotNull()).groupBy("tabela", "chave").agg(F.min("batch_id").alias("primeiro_lote"))
    unknown = seen.sparkSession.range(1).select(
        F.lit("dim_transporte").alias("tabela"), F.lit(UNKNOWN_CARRIER).alias("chave"), F.lit(None).cast("bigint").alias("primeiro_lote"))
    by_name = F.col("tabela").isin("dim_transporte", "dim_tempo")
    return members.union(unknown).withColumn("numero", F.when(~by_name, F.col("chave")).try_cast("int"))


def extend_register(register: DataFrame | None, members: DataFrame) -> DataFrame:
    """The register with a key for every member that it lacked.

    New members follow the highest key of their dimension, by first batch and
    then by id, date or name. Registered rows stay as they are. All dimensions
    are numbered by one distributed sort; only one row per dimension is
    broadcast.
    """
    new = members if register is None else members.join(register, ["tabela", "chave"], "left_anti")
    numbered = with_dense_key(new, ["tabela", "primeiro_lote", "numero", "chave"], "posicao", "bigint")
    before = numbered.groupBy("tabela").agg((F.min("posicao") - 1).alias("antes"))
    if register is None:
        before = before.withColumn("ultima", F.lit(0))
    else:
        last = register.groupBy("tabela").agg(F.max("sk").alias("ultima"))
        before = before.join(last, "tabela", "left").fillna(0, ["ultima"])
    added = numbered.join(F.broadcast(before), "tabela").select(
        "tabela", "chave", (F.col("posicao") - F.col("antes") + F.col("ultima")).cast("int").alias("sk"), "primeiro_lote")
    return added if register is None else register.select(*REGISTER_COLUMNS).union(added)


def with_registered_keys(dimension: DataFrame, register: DataFrame, table: str, surrogate: str, natural: str) -> DataFrame:
    """The dimension with the surrogate keys of the register in place of its own."""
    keys = register.filter(F.col("tabela") == table).select(F.col("chave").alias("_member"), F.col("sk").alias("_sk"))
    return dimension.join(keys, F.col(natural).cast("string") == F.col("_member")).select(
        *[F.col("_sk").alias(surrogate) if c == surrogate else F.col(c) for c in dimension.columns])


def load_with_lasting_keys(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Load the star under `out_dir` with lasting keys; returns the register: tabela, chave, sk and primeiro_lote.

    Call it again with the feeds as they have grown. The register, the eight
    dimensions and the fact become current together, so a load that stops
    midway has given no keys, and its repetition gives each member one. The fact
    has no `sk_venda`: numbers of its rows wouldn't last.
    """
    release = TableSet(spark, out_dir)
    version = release.next_version()
    register = release.stage_table(REGISTER, extend_register(release.read(REGISTER), dimension_members(wh.feeds)), version)
    keyed = Warehouse(spark, wh.feeds, as_of=wh.as_of, load_ts=wh.load_ts, dense_keys=False)
    for table, (source, surrogate, natural) in KEYED.items():
        rows = with_registered_keys(getattr(keyed, source), register, table, surrogate, natural)
        # Later tables look keys up in the stored table.
        setattr(keyed, source, release.stage_table(table, rows, version))
    release.stage_table("dim_faixa_etaria", keyed.dim_age_band, version)
    release.stage_table("fato_vendas", keyed.fact_wide.select(*[c for c in FACT_COLUMNS if c != "sk_venda"]), version)
    release.commit(version)
    return register
