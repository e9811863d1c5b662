"""The surrogate-key warehouse star built from the raw landing feeds.

``Warehouse`` declares every table of the star as a lazy DataFrame over the
feeds; nothing runs until a table is written or a report is collected. Tables
that need dense keys over large inputs (customers, products, the fact) are
checkpointed once per instance so each later use reads the numbered rows.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.calendar import WAREHOUSE_AS_OF
from estrela.operators import dimensions as dims
from estrela.operators import facts
from estrela.operators.snapshot import current_by_int_key
from estrela.operators.typing import typed_customers, typed_deliveries, typed_items, typed_orders
from estrela.sources.feeds import FEED_COLUMNS, read_feeds


def utc_now_seconds() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class Warehouse:
    """Lazy tables of the warehouse star over a set of raw feeds."""

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame],
                 as_of: dt.date = WAREHOUSE_AS_OF, load_ts: dt.datetime | None = None,
                 dense_keys: bool = True):
        self.spark = spark
        self.feeds = feeds
        self.as_of = as_of
        self.load_ts = load_ts or utc_now_seconds()
        # Without dense keys, customers and products are keyed by their natural
        # ids: enough for the natural-key fact, and it skips two numbering passes.
        self.dense_keys = dense_keys

    @classmethod
    def from_dir(cls, spark: SparkSession, feed_dir: str, **kwargs) -> "Warehouse":
        return cls(spark, read_feeds(spark, feed_dir), **kwargs)

    # current rows of re-sent feeds
    def current(self, feed: str) -> DataFrame:
        return current_by_int_key(self.feeds[feed], FEED_COLUMNS[feed][0])

    # typed feeds
    @cached_property
    def orders(self) -> DataFrame:
        """Current orders, typed."""
        return typed_orders(self.current("pedidos"))

    @cached_property
    def items(self) -> DataFrame:
        return typed_items(self.feeds["itens_pedidos"])

    @cached_property
    def deliveries(self) -> DataFrame:
        return typed_deliveries(self.feeds["entregas"])

    @cached_property
    def customers_typed(self) -> DataFrame:
        """Current customers, typed."""
        return typed_customers(self.current("clientes"))

    # dimensions
    @cached_property
    def dim_age_band(self) -> DataFrame:
        return dims.dim_age_band(self.spark)

    @cached_property
    def dim_city(self) -> DataFrame:
        return dims.dim_city(self.current("cidades"))

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return dims.dim_carrier(self.feeds["entregas"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.current("produtos"), self.dense_keys)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.current("lojas"), self.dim_city)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dims.dim_seller(self.current("vendedores"), self.dim_store)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.current("clientes"), self.dim_city, self.as_of, self.dense_keys)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.feeds["pedidos"], self.feeds["entregas"])

    def dimensions(self) -> dict[str, DataFrame]:
        """The eight dimensions under their warehouse table names."""
        return {
            "dim_cliente": self.dim_customer,
            "dim_produto": self.dim_product,
            "dim_loja": self.dim_store,
            "dim_vendedor": self.dim_seller,
            "dim_cidade": self.dim_city,
            "dim_transporte": self.dim_carrier,
            "dim_faixa_etaria": self.dim_age_band,
            "dim_tempo": self.dim_date,
        }

    # fact
    @cached_property
    def order_line_base(self) -> DataFrame:
        return facts.order_line_base(self.items, self.orders, self.deliveries)

    @cached_property
    def fact_wide(self) -> DataFrame:
        """Fact rows with surrogate and natural keys (no ``sk_venda``)."""
        return facts.fact_rows(
            self.items, self.orders, self.deliveries, self.dim_customer, self.dim_product, self.dim_seller,
            self.dim_store, self.dim_carrier, self.dim_date, self.load_ts,
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return facts.number_fact(self.fact_wide)

    @cached_property
    def fact_natural(self) -> DataFrame:
        return facts.natural_fact(self.fact_wide)

    def tables(self) -> dict[str, DataFrame]:
        """All nine warehouse tables under their table names."""
        return {**self.dimensions(), "fato_vendas": self.fact_sales}

    # fact joined to the dimensions used by most reports
    def fact_with(self, *, customer: bool = False, order_date: bool = False, city: bool = False,
                  product: bool = False, store: bool = False, seller: bool = False,
                  fact: DataFrame | None = None) -> DataFrame:
        f = fact if fact is not None else self.fact_sales
        if customer:
            f = f.join(self.dim_customer.select("sk_cliente", "id_cliente", "sexo",
                                                F.col("sk_faixa_etaria").alias("_band")), "sk_cliente", "left")
        if city:
            f = f.join(self.dim_city.select(F.col("sk_cidade").alias("sk_cidade_cliente"), "id_cidade", "regiao"),
                       "sk_cidade_cliente", "left")
        if order_date:
            f = f.join(self.dim_date.select(
                F.col("sk_data").alias("sk_data_pedido"), F.col("data").alias("data_pedido"),
                "ano", "mes", "dia_semana", "nome_dia", "fim_de_semana"), "sk_data_pedido", "left")
        if product:
            f = f.join(self.dim_product.select("sk_produto", "id_produto", "categoria"), "sk_produto", "left")
        if store:
            f = f.join(self.dim_store.select("sk_loja", "id_loja"), "sk_loja", "left")
        if seller:
            f = f.join(self.dim_seller.select("sk_vendedor", "id_vendedor"), "sk_vendedor", "left")
        return f
