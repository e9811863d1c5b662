"""The chain's raw landing feeds and their declared all-text schemas.

Every business column arrives as nullable text; ``batch_id`` (the daily load
that brought the row) and ``loaded_at`` (its UTC load time) close each row.
Schemas are declared, never inferred, so a feed with a drifted layout fails
fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Business columns of each feed, in delivery order.
FEED_COLUMNS: dict[str, list[str]] = {
    "clientes": ["id_cliente", "nome", "data_nascimento", "sexo", "id_cidade"],
    "cidades": ["id_cidade", "nome_cidade", "uf"],
    "produtos": ["id_produto", "nome", "categoria", "marca", "preco_unitario"],
    "lojas": ["id_loja", "nome", "id_cidade", "gerente"],
    "vendedores": ["id_vendedor", "nome", "id_loja"],
    "gerentes": ["id_gerente", "nome_gerente"],
    "pedidos": ["id_pedido", "id_cliente", "id_vendedor", "data_pedido", "valor_total"],
    "itens_pedidos": ["id_pedido", "id_produto", "quantidade", "preco_unitario", "desconto"],
    "entregas": ["id_entrega", "id_pedido", "data_entrega", "transportadora", "custo_frete"],
}

# Feeds of the surrogate-key warehouse (managers only feed the presentation layer).
WAREHOUSE_FEEDS = [
    "clientes", "cidades", "produtos", "lojas", "vendedores",
    "pedidos", "itens_pedidos", "entregas",
]
# Master and order feeds that are re-sent; the latest batch holds the current row.
RESENT_FEEDS = ["clientes", "cidades", "produtos", "lojas", "vendedores", "pedidos"]
LOAD_COLUMNS = ["batch_id", "loaded_at"]


def feed_schema(feed: str, with_load_columns: bool = True) -> T.StructType:
    """All-text schema of a feed, optionally followed by the two load columns."""
    fields = [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[feed]]
    if with_load_columns:
        fields += [
            T.StructField("batch_id", T.LongType(), False),
            T.StructField("loaded_at", T.TimestampType(), False),
        ]
    return T.StructType(fields)


def feed_path(base_dir: str, feed: str) -> str:
    return f"{base_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Read one landing feed (Parquet) with its declared schema."""
    return spark.read.schema(feed_schema(feed)).parquet(feed_path(base_dir, feed))


def read_feeds(spark: SparkSession, base_dir: str, feeds: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several landing feeds; all nine by default."""
    return {f: read_feed(spark, base_dir, f) for f in (feeds or list(FEED_COLUMNS))}
