"""An account of every raw order line: which reached the sales fact, which were lost, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_decimal, parse_int, parse_quantity
from estrela.operators.facts import line_amount_columns
from estrela.plans.warehouse import Warehouse
from estrela.sources.feeds import FEED_COLUMNS
from estrela.sources.tables import overwrite_table


def line_outcomes(wh: Warehouse) -> DataFrame:
    """Every raw order line with batch_id, outcome, n_fact_rows and valor_liquido.

    The outcome is the first that holds: bad_id (no integer order or product
    id), no_order, no_customer, no_product, no_date, incomplete (in the fact
    without quantity or price) or loaded. n_fact_rows counts the fact rows of
    the line, one for each delivery of its order. Lines that aren't loaded keep
    their raw fields.
    """
    orders = wh.orders.select("id_pedido", "id_cliente", "data_pedido").join(
        wh.dim_customer.select("id_cliente", F.lit(True).alias("_customer")), "id_cliente", "left").join(
        wh.deliveries.groupBy("id_pedido").agg(F.count("*").alias("_deliveries")), "id_pedido", "left").select(
        F.col("id_pedido").alias("_order"), "_customer", "data_pedido", "_deliveries")
    products = wh.dim_product.select(F.col("id_produto").alias("_product"))

    raw = FEED_COLUMNS["itens_pedidos"]
    order, product = parse_int("id_pedido"), parse_int("id_produto")
    lines = wh.feeds["itens_pedidos"].select(
        "batch_id", F.struct(*raw).alias("_raw"), F.when(product.isNotNull(), order).alias("_line_order"),
        F.when(order.isNotNull(), product).alias("_line_product"), parse_quantity("quantidade").alias("quantidade"),
        parse_decimal("preco_unitario", 18, 2).alias("preco_unitario"), parse_decimal("desconto", 10, 4).alias("desconto"))
    found = lines.join(orders, F.col("_line_order") == F.col("_order"), "left").join(
        products, F.col("_line_product") == F.col("_product"), "left")
    outcome = (F.when(F.col("_line_order").isNull(), "bad_id").when(F.col("_order").isNull(), "no_order")
               .when(F.col("_customer").isNull(), "no_customer").when(F.col("_product").isNull(), "no_product")
               .when(F.col("data_pedido").isNull(), "no_date")
               .when(F.col("quantidade").isNull() | F.col("preco_unitario").isNull(), "incomplete").otherwise("loaded"))
    told = found.select("batch_id", "_raw", "_deliveries", outcome.alias("outcome"), line_amount_columns()[2])
    return told.select(
        "batch_id", "outcome",
        F.when(F.col("outcome").isin("incomplete", "loaded"), F.greatest(F.coalesce("_deliveries", F.lit(1)), F.lit(1))).otherwise(0).alias("n_fact_rows"),
        "valor_liquido", *[F.when(F.col("outcome") != "loaded", F.col(f"_raw.{c}")).alias(c) for c in raw])


def reconcile_lines(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write every line with its outcome to `out_dir`, one partition per outcome, and count them by load and outcome.

    n_lines adds up to the raw lines and n_fact_rows to the rows of the sales
    fact; valor_liquido sums each line once.
    """
    lines = line_outcomes(wh)
    overwrite_table(lines, out_dir, ["outcome"])
    stored = wh.spark.read.schema(lines.schema).parquet(out_dir)
    return stored.groupBy("batch_id", "outcome").agg(
        F.count("*").alias("n_lines"), F.sum("n_fact_rows").alias("n_fact_rows"), F.sum("valor_liquido").cast("decimal(28,2)").alias("valor_liquido"))
