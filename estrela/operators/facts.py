"""Order-line sales fact: amounts, freight shares, lead times and dimension lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.operators.dimensions import UNKNOWN_CARRIER
from estrela.operators.keys import with_dense_key

MONEY = "decimal(18,2)"


def order_quantity(items: DataFrame) -> DataFrame:
    """Total quantity per order over all its typed lines (NULL quantities skipped)."""
    return items.groupBy("id_pedido").agg(F.sum("quantidade").cast("bigint").alias("qtde_total"))


def _money(c: Column) -> Column:
    # Exact decimal product, rounded half away from zero to cents once.
    return c.try_cast(MONEY)


def line_amount_columns(q: str = "quantidade", p: str = "preco_unitario", r: str = "desconto") -> list[Column]:
    """Gross, discount and net of a line, each rounded to cents on its own (NULL rate is 0)."""
    rate = F.coalesce(F.col(r), F.lit(0).cast("decimal(10,4)"))
    gross = F.col(q) * F.col(p)
    return [
        _money(gross).alias("valor_bruto"),
        _money(gross * rate).alias("valor_desconto"),
        _money(gross * (F.lit(1) - rate)).alias("valor_liquido"),
    ]


def line_amounts(items: DataFrame) -> DataFrame:
    """Every typed line with its gross, discount and net amounts."""
    return items.select(
        "id_pedido", "id_produto", "quantidade", "preco_unitario", "desconto", "batch_id",
        *line_amount_columns(),
    )


def order_line_base(items: DataFrame, orders: DataFrame, deliveries: DataFrame,
                    order_key: list[str] | None = None, line_columns: list[str] | None = None,
                    order_columns: list[str] | None = None) -> DataFrame:
    """Each typed line of a current order, once per delivery row of that order.

    ``items`` are typed lines, ``orders`` current typed orders (one per id),
    ``deliveries`` typed delivery rows. The order's total quantity comes from a
    window over the lines partitioned by order, so the lines are shuffled once
    by order id and that partitioning also serves both joins; neither orders nor
    deliveries are ever broadcast, however small their compressed files look.
    ``order_key`` names the columns that tell orders apart when the inputs hold
    several states of one. ``line_columns`` and ``order_columns`` are further
    columns of lines and orders to keep.
    """
    key, of_line, of_order = order_key or ["id_pedido"], line_columns or [], order_columns or []
    per_order = Window.partitionBy(*key)
    lines = items.select(
        *key, "id_produto", "quantidade", "preco_unitario",
        F.coalesce(F.col("desconto"), F.lit(0).cast("decimal(10,4)")).alias("desconto"),
        F.sum("quantidade").over(per_order).cast("bigint").alias("qtde_total"), *of_line,
    )
    heads = orders.select(*key, "id_cliente", "id_vendedor", "data_pedido", "valor_total", *of_order)
    dels = deliveries.select(*key, "id_entrega", "data_entrega", "transportadora", "custo_frete")
    joined = lines.join(heads.hint("merge"), key, "inner").join(dels.hint("merge"), key, "left")
    return joined.select(
        *key, "id_produto", "quantidade", "preco_unitario", "desconto",
        "id_cliente", "id_vendedor", "data_pedido", "valor_total",
        "id_entrega", "data_entrega", "transportadora", "custo_frete", "qtde_total", *of_line, *of_order,
    )


def freight_share() -> Column:
    """Freight of the line's delivery times its share of the order quantity, rounded to cents.

    0 when the order total is NULL or 0 or the freight is NULL; no remainder
    step, so shares need not add up to the freight.
    """
    share = F.round(F.col("custo_frete") * F.col("quantidade") / F.col("qtde_total"), 2)
    return (
        F.when(F.col("qtde_total").isNull() | (F.col("qtde_total") == 0) | F.col("custo_frete").isNull(),
               F.lit(0).cast(MONEY))
        .otherwise(share.try_cast(MONEY))
    )


def freight_allocation(base: DataFrame) -> DataFrame:
    return base.select(
        "id_pedido", "id_produto", "id_entrega", "quantidade", "custo_frete", "qtde_total",
        freight_share().alias("valor_frete"),
    )


def lead_time_days() -> Column:
    """Days from order date to delivery date; negative when delivered early, NULL if either is missing."""
    return F.datediff(F.col("data_entrega"), F.col("data_pedido")).cast("int")


def delivery_lead_time(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every delivery row of a current order with its lead time in days."""
    return deliveries.join(orders.select("id_pedido", "data_pedido"), "id_pedido", "inner").select(
        "id_pedido", "id_entrega", "data_pedido", "data_entrega", lead_time_days().alias("prazo_entrega_dias")
    )


def carrier_key(carriers: DataFrame, name: str = "transportadora") -> tuple[DataFrame, Column]:
    """Lookup side and join condition resolving a carrier name to its key.

    A NULL name looks up the unknown member; a blank name matches nothing and
    falls back to key 1 through ``coalesce`` at the caller.
    """
    side = carriers.select(F.col("nome_transportadora").alias("_carrier_name"),
                           F.col("sk_transporte").alias("_carrier_key"))
    cond = F.coalesce(F.col(name), F.lit(UNKNOWN_CARRIER)) == F.col("_carrier_name")
    return side, cond


def carrier_lookup(deliveries: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every delivery row with its carrier key; missing and blank names get the unknown member (1)."""
    side, cond = carrier_key(carriers)
    return deliveries.join(side, cond, "left").select(
        "id_entrega", "id_pedido", "transportadora",
        F.coalesce(F.col("_carrier_key"), F.lit(1)).cast("int").alias("sk_transporte"),
    )


FACT_COLUMNS = [
    "sk_venda", "sk_cliente", "sk_produto", "sk_loja", "sk_vendedor", "sk_cidade_cliente",
    "sk_cidade_loja", "sk_transporte", "sk_faixa_etaria", "sk_data_pedido", "sk_data_entrega",
    "numero_pedido", "quantidade", "valor_bruto", "valor_desconto", "valor_liquido", "valor_frete",
    "prazo_entrega_dias", "valor_total_pedido", "criado_em",
]

# Natural-key view of the fact, as loaded incrementally or backfilled by month.
NATURAL_FACT_COLUMNS = [
    "numero_pedido", "id_cliente", "id_produto", "id_vendedor", "data_pedido", "data_entrega",
    "nome_transportadora", "quantidade", "valor_bruto", "valor_desconto", "valor_liquido",
    "valor_frete", "prazo_entrega_dias",
]


def fact_rows(items: DataFrame, orders: DataFrame, deliveries: DataFrame, customers: DataFrame, products: DataFrame,
              sellers: DataFrame, stores: DataFrame, carriers: DataFrame, dates: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Resolve every dimension key of the order lines; wide rows without ``sk_venda``.

    Customer, order date, seller and store are looked up once for each order and
    the product on the narrow typed line, before lines, orders and deliveries
    meet. So the wide rows are never shuffled for a lookup. Calendar, sellers,
    stores and carriers are bounded by reference data and broadcast. Lines of
    unknown products still count in their order's quantity.

    The wide rows keep the natural keys and the delivery id next to the surrogate
    keys, so reconciliation reports and the natural-key view can be derived from
    the same rows.
    """
    cust = customers.select(
        "id_cliente", "sk_cliente", "sk_faixa_etaria", F.col("sk_cidade").alias("sk_cidade_cliente")
    )
    prod = products.select("id_produto", "sk_produto")
    order_day = dates.select(F.col("data").alias("data_pedido"), F.col("sk_data").alias("sk_data_pedido"))
    delivery_day = dates.select(F.col("data").alias("data_entrega"), F.col("sk_data").alias("sk_data_entrega"))
    seller = sellers.select(F.col("id_vendedor").alias("_seller_id"), "sk_vendedor", "sk_loja")
    store = stores.select(F.col("sk_loja").alias("_store_key"), F.col("id_loja").alias("id_loja"),
                          F.col("sk_cidade").alias("sk_cidade_loja"))
    carrier_side, carrier_cond = carrier_key(carriers)
    carrier_names = carriers.select(F.col("sk_transporte").alias("_sk_t"),
                                    F.col("nome_transportadora").alias("nome_transportadora"))

    heads = (
        orders.join(F.broadcast(order_day), "data_pedido", "inner")
        .join(F.broadcast(seller), F.col("id_vendedor") == F.col("_seller_id"), "left")
        .join(F.broadcast(store), F.col("sk_loja") == F.col("_store_key"), "left")
        .join(cust.hint("merge"), "id_cliente", "inner")
    )
    lines = items.join(prod.withColumn("_listed", F.lit(True)), "id_produto", "left")
    base = order_line_base(lines, heads, deliveries, line_columns=["sk_produto", "_listed"], order_columns=[
        "sk_cliente", "sk_faixa_etaria", "sk_cidade_cliente", "sk_data_pedido", "sk_vendedor", "sk_loja", "id_loja", "sk_cidade_loja"])
    rows = (
        base.filter("_listed")
        .withColumn("valor_frete", freight_share())
        .withColumn("prazo_entrega_dias", lead_time_days())
        .join(F.broadcast(carrier_side), carrier_cond, "left")
        .withColumn("sk_transporte", F.coalesce(F.col("_carrier_key"), F.lit(1)).cast("int"))
        .join(F.broadcast(carrier_names), F.col("sk_transporte") == F.col("_sk_t"), "left")
        .join(F.broadcast(delivery_day), "data_entrega", "left")
    )
    return rows.select(
        "sk_cliente", "sk_produto", "sk_loja", "sk_vendedor", "sk_cidade_cliente", "sk_cidade_loja",
        "sk_transporte", "sk_faixa_etaria", "sk_data_pedido", "sk_data_entrega",
        F.col("id_pedido").alias("numero_pedido"),
        "quantidade", *line_amount_columns(),
        "valor_frete", "prazo_entrega_dias",
        F.col("valor_total").alias("valor_total_pedido"),
        F.lit(load_ts).cast("timestamp").alias("criado_em"),
        # natural keys and delivery identity, not part of the published fact
        "id_cliente", "id_produto", F.when(F.col("sk_vendedor").isNotNull(), F.col("id_vendedor"))
        .alias("id_vendedor_dim"), "id_loja", "data_pedido", "data_entrega", "nome_transportadora",
        "id_entrega", "custo_frete",
    )


def number_fact(wide: DataFrame) -> DataFrame:
    """Assign ``sk_venda`` 1..n by order number, then every other fact column (NULLs first)."""
    published = [c for c in FACT_COLUMNS if c != "sk_venda"]
    order = ["numero_pedido"] + [c for c in published if c != "numero_pedido"]
    return with_dense_key(wide.select(*published), order, "sk_venda", "bigint").select(*FACT_COLUMNS)


def natural_fact(wide: DataFrame) -> DataFrame:
    """The fact on natural keys (seller NULL when it is not in the seller dimension)."""
    return wide.select(
        "numero_pedido", "id_cliente", "id_produto", F.col("id_vendedor_dim").alias("id_vendedor"),
        "data_pedido", "data_entrega", "nome_transportadora", "quantidade", "valor_bruto",
        "valor_desconto", "valor_liquido", "valor_frete", "prazo_entrega_dias",
    )
