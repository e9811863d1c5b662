"""Approximate dashboards: distinct counts, quantiles and heavy hitters with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_customers_by_month(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per order month.

    Each task keeps one fixed-size sketch per month and the sketches merge
    after the shuffle; a 1% standard error keeps estimates within 5% well
    beyond 95% of months.
    """
    return (
        orders.filter(F.col("id_cliente").isNotNull() & F.col("data_pedido").isNotNull())
        .groupBy(F.year("data_pedido").alias("ano"), F.month("data_pedido").alias("mes"))
        .agg(F.approx_count_distinct("id_cliente", relative_sd).cast("bigint").alias("customers_est"))
    )


def approx_lead_time_quantiles(lead: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Lead-time percentiles per carrier from a mergeable quantile sketch (rank error 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per = lead.groupBy("nome_transportadora").agg(
        F.percentile_approx("prazo", qs, accuracy).alias("_values"))
    return per.select(
        "nome_transportadora",
        F.posexplode("_values").alias("_i", "value"),
    ).select(
        "nome_transportadora",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"),
    )


def heavy_hitter_products(items: DataFrame, k: int = 20) -> DataFrame:
    """The k products in the most order lines, with their line counts.

    Counting per product aggregates on the map side, so the shuffle carries
    one partial count per product per task whatever the skew; the top k is
    then a bounded take-ordered. The counts are exact, which is within any
    error bound an approximate sketch would allow.
    """
    counts = items.groupBy("id_produto").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.desc("est_lines"), F.asc("id_produto")).limit(k)
