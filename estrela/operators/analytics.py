"""Sales analytics over typed lines, deliveries and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.operators.dimensions import UNKNOWN_CARRIER
from estrela.operators.keys import dealt_by

# Baskets whose pairs one task forms and counts.
BASKETS_PER_TASK = 50_000


def carrier_name() -> F.Column:
    """Normalised carrier name with NULL and blank grouped as the unknown carrier."""
    c = F.col("transportadora")
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_CARRIER)).otherwise(c)


def lead_times_by_carrier(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Non-NULL lead times of deliveries of current orders, with the delivery's carrier name."""
    return (
        deliveries.join(orders.select("id_pedido", "data_pedido"), "id_pedido", "inner")
        .select(carrier_name().alias("nome_transportadora"),
                F.datediff("data_entrega", "data_pedido").cast("int").alias("prazo"))
        .filter(F.col("prazo").isNotNull())
    )


def carrier_lead_time_stats(lead: DataFrame) -> DataFrame:
    """Volume, mean, extremes, exact median and early deliveries per carrier.

    Lead times are first counted per (carrier, days) with map-side
    aggregation, so a carrier with most deliveries never sends its rows to one
    task; the median is found by a running count over the distinct day values.
    """
    per_value = lead.groupBy("nome_transportadora", "prazo").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("nome_transportadora").orderBy("prazo").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("nome_transportadora")
    running = per_value.select(
        "nome_transportadora", "prazo", "c",
        F.sum("c").over(w).alias("cum"), F.sum("c").over(total).alias("n"),
    )
    return running.groupBy("nome_transportadora").agg(
        F.first("n").alias("n"),
        (F.sum(F.col("prazo").cast("double") * F.col("c")) / F.first("n")).alias("mean"),
        F.min("prazo").alias("min"),
        F.max("prazo").alias("max"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("prazo"))).alias("median"),
        F.sum(F.when(F.col("prazo") < 0, F.col("c")).otherwise(0)).cast("bigint").alias("n_negative"),
    )


def price_deviation_from_list(items: DataFrame, products: DataFrame) -> DataFrame:
    """Charged line prices against each product's list price.

    Lines are pre-aggregated per (product, price) before the join, so the hot
    product's lines collapse to one row per distinct price on the map side.
    """
    per_price = items.filter(F.col("preco_unitario").isNotNull()).groupBy("id_produto", "preco_unitario").agg(
        F.count(F.lit(1)).alias("n"))
    listed = products.filter(F.col("preco_lista").isNotNull()).select("id_produto", "preco_lista")
    joined = per_price.join(listed, "id_produto", "inner")
    return joined.groupBy("id_produto", "preco_lista").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        (F.sum(F.col("preco_unitario") * F.col("n")).cast("double") / F.sum("n")).alias("avg_price"),
        F.sum(F.when(F.col("preco_unitario") < F.col("preco_lista"), F.col("n")).otherwise(0)).cast("bigint")
        .alias("n_below"),
        F.sum(F.when(F.col("preco_unitario") > F.col("preco_lista"), F.col("n")).otherwise(0)).cast("bigint")
        .alias("n_above"),
    )


def basket_pair_counts(items: DataFrame, orders: DataFrame, products: DataFrame, min_orders: int = 20) -> DataFrame:
    """Orders holding each pair of different products, for pairs in at least ``min_orders`` orders.

    Baskets are the distinct products of a current order's lines that exist
    in the product dimension. A pair can only reach ``min_orders`` if both of
    its products do (the a-priori property), so baskets are first reduced to
    such frequent products; this prunes exactly, with no cap. Pairs are then
    formed within each order, whose size is bounded by its lines, and counted
    with map-side aggregation.
    """
    baskets = (
        items.select("id_pedido", "id_produto")
        .join(orders.select("id_pedido"), "id_pedido", "left_semi")
        .join(products.select("id_produto"), "id_produto", "left_semi")
        .distinct()
    )
    n_baskets = baskets.select("id_pedido").distinct().count()
    frequent = baskets.groupBy("id_produto").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("id_produto"), "id_produto", "left_semi")
    kept = dealt_by(kept, "id_pedido", n_baskets, BASKETS_PER_TASK)
    a = kept.select("id_pedido", F.col("id_produto").alias("product_a"))
    b = kept.select("id_pedido", F.col("id_produto").alias("product_b"))
    pairs = a.join(b, "id_pedido").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    return counted.filter(F.col("n_orders") >= min_orders).select(
        "product_a", "product_b", "n_orders",
        (F.col("n_orders") / F.lit(float(max(n_baskets, 1)))).alias("support"),
    )
