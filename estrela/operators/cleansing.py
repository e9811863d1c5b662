"""Staging cleansing: the per-feed trims, case folding and decimal-comma fixes.

Each step rewrites some text columns of a staging feed and keeps everything
else, so it is a single projection that fuses into the scan stage. The typed
feeds (``estrela.operators.typing``) apply the same rules while parsing, so
typing a cleansed feed gives the same rows as typing the raw one; the cleansed
text is what a staging table holds for loads that keep text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions.parsing import comma_to_point, trim_spaces


def _rewrite(df: DataFrame, trimmed: list[str] = (), upper: list[str] = (), comma: list[str] = ()) -> DataFrame:
    changes = {c: trim_spaces(c) for c in trimmed}
    changes.update({c: F.upper(trim_spaces(c)) for c in upper})
    changes.update({c: comma_to_point(c) for c in comma})
    return df.withColumns(changes)


def clean_customers(df: DataFrame) -> DataFrame:
    """Trim name, birth date and city id; trim and upper-case sex."""
    return _rewrite(df, trimmed=["nome", "data_nascimento", "id_cidade"], upper=["sexo"])


def clean_cities(df: DataFrame) -> DataFrame:
    """Trim the city name; trim and upper-case the state."""
    return _rewrite(df, trimmed=["nome_cidade"], upper=["uf"])


def clean_products(df: DataFrame) -> DataFrame:
    """Trim name, category and brand; decimal comma to point in the price."""
    return _rewrite(df, trimmed=["nome", "categoria", "marca"], comma=["preco_unitario"])


def clean_stores(df: DataFrame) -> DataFrame:
    """Trim name, city id and manager."""
    return _rewrite(df, trimmed=["nome", "id_cidade", "gerente"])


def clean_sellers(df: DataFrame) -> DataFrame:
    """Trim name and store id."""
    return _rewrite(df, trimmed=["nome", "id_loja"])


def clean_orders(df: DataFrame) -> DataFrame:
    """Trim customer id, seller id and order date; decimal comma to point in the total."""
    return _rewrite(df, trimmed=["id_cliente", "id_vendedor", "data_pedido"], comma=["valor_total"])


def clean_items(df: DataFrame) -> DataFrame:
    """Trim the product id; decimal comma to point in quantity, price and discount."""
    return _rewrite(df, trimmed=["id_produto"], comma=["quantidade", "preco_unitario", "desconto"])


def clean_deliveries(df: DataFrame) -> DataFrame:
    """Trim and upper-case the carrier; decimal comma to point in freight; trim the delivery date."""
    return _rewrite(df, trimmed=["data_entrega"], upper=["transportadora"], comma=["custo_frete"])


CLEANSERS = {
    "clientes": clean_customers,
    "cidades": clean_cities,
    "produtos": clean_products,
    "lojas": clean_stores,
    "vendedores": clean_sellers,
    "pedidos": clean_orders,
    "itens_pedidos": clean_items,
    "entregas": clean_deliveries,
}


def cleanse(feed: str, df: DataFrame) -> DataFrame:
    """Apply the feed's cleansing step (managers have none)."""
    step = CLEANSERS.get(feed)
    return df if step is None else step(df)
