"""Streaming jobs over landing folders of the order, order-line and delivery feeds.

Each job keeps per-order state in a log (see ``estrela.streaming.state``) and
derives its result from that state; state is never expired, so rows arriving late by any number of batches still count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_int
from estrela.operators import facts
from estrela.operators.typing import typed_deliveries, typed_items, typed_orders
from estrela.plans.warehouse import Warehouse
from estrela.sources.feeds import FEED_COLUMNS
from estrela.streaming.state import feed_stream, logged, run_to_log

ORDER_COLUMNS = FEED_COLUMNS["pedidos"]
ORDER_STATE = f"id_pedido_key int, seen array<bigint>, best struct<batch_id:bigint,{','.join(f'{c}:string' for c in ORDER_COLUMNS)}>"
LINES = "id_pedido int, id_produto int, quantidade int, preco_unitario decimal(18,2), desconto decimal(10,4), batch_id bigint"
DELIVERIES = "id_entrega int, id_pedido int, data_entrega date, transportadora string, custo_frete decimal(18,2), batch_id bigint"


def _dirs(state_dir: str, name: str) -> tuple[str, str]:
    return f"{state_dir}/{name}/log", f"{state_dir}/{name}/checkpoint"


# order versions --------------------------------------------------------------

def maintain_order_versions(spark: SparkSession, pedidos_dir: str, state_dir: str) -> None:
    """Per order id: the raw row of its highest batch and which distinct rows were seen."""
    stream = feed_stream(spark, pedidos_dir, "pedidos")
    keyed = (stream.withColumn("id_pedido_key", parse_int("id_pedido"))
             .filter(F.col("id_pedido_key").isNotNull())
             .withColumn("_row", F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in ORDER_COLUMNS])))
    # Repeated rows stay in: a re-send of earlier content is current again if its batch is the highest.
    run_to_log(keyed, *_dirs(state_dir, "orders"), lambda rows: rows.groupBy("id_pedido_key").agg(
        F.collect_set("_row").alias("seen"), F.max(F.struct("batch_id", *ORDER_COLUMNS)).alias("best")))


def current_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current raw order rows from the order state, with their version counts."""
    state = logged(spark, _dirs(state_dir, "orders")[0], ORDER_STATE).groupBy("id_pedido_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).cast("bigint").alias("versions"), F.max("best").alias("best"))
    return state.select(*[F.col(f"best.{c}").alias(c) for c in ORDER_COLUMNS],
                        F.col("best.batch_id").alias("batch_id"), "versions")


def order_state(spark: SparkSession, pedidos_dir: str, state_dir: str) -> DataFrame:
    """Current typed version of every order, its batch and how many distinct versions arrived."""
    maintain_order_versions(spark, pedidos_dir, state_dir)
    current = current_orders(spark, state_dir)
    return typed_orders(current).join(
        current.select(parse_int("id_pedido").alias("id_pedido"), "versions").hint("merge"), "id_pedido")


# lines and deliveries per order -------------------------------------------------

def maintain_order_lines(spark: SparkSession, itens_dir: str, state_dir: str) -> None:
    """Every typed line that arrived (repeats kept)."""
    run_to_log(typed_items(feed_stream(spark, itens_dir, "itens_pedidos")), *_dirs(state_dir, "lines"))


def maintain_order_deliveries(spark: SparkSession, entregas_dir: str, state_dir: str) -> None:
    """Every typed delivery row that arrived (repeats kept)."""
    run_to_log(typed_deliveries(feed_stream(spark, entregas_dir, "entregas")), *_dirs(state_dir, "deliveries"))


def lines_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return logged(spark, _dirs(state_dir, "lines")[0], LINES)


def deliveries_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return logged(spark, _dirs(state_dir, "deliveries")[0], DELIVERIES)


# jobs ------------------------------------------------------------------------

def daily_sales(spark: SparkSession, pedidos_dir: str, itens_dir: str, state_dir: str) -> DataFrame:
    """Net sales and lines per order date of current orders, from the order and line streams.

    A re-sent order replaces its earlier version, so its lines move with its date.
    """
    maintain_order_versions(spark, pedidos_dir, state_dir)
    maintain_order_lines(spark, itens_dir, state_dir)
    orders = typed_orders(current_orders(spark, state_dir)).filter(F.col("data_pedido").isNotNull())
    amounts = facts.line_amounts(lines_from_state(spark, state_dir))
    per_order = amounts.groupBy("id_pedido").agg(
        F.sum("valor_liquido").alias("net"), F.count(F.lit(1)).alias("n"))
    return (orders.select("id_pedido", "data_pedido").join(per_order.hint("merge"), "id_pedido")
            .groupBy("data_pedido").agg(F.sum("net").cast("decimal(28,2)").alias("valor_liquido"),
                                        F.sum("n").cast("bigint").alias("n_linhas")))


def undelivered_orders(spark: SparkSession, pedidos_dir: str, entregas_dir: str, state_dir: str,
                       max_days: int = 20) -> DataFrame:
    """Current orders with no delivery dated up to max_days days after the order date.

    A delivery dated before the order counts: the order has been delivered.
    """
    maintain_order_versions(spark, pedidos_dir, state_dir)
    maintain_order_deliveries(spark, entregas_dir, state_dir)
    orders = typed_orders(current_orders(spark, state_dir)).filter(F.col("data_pedido").isNotNull())
    per_order = deliveries_from_state(spark, state_dir).groupBy("id_pedido").agg(
        F.min("data_entrega").alias("first_delivery"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.collect_list("data_entrega").alias("_dates"))
    joined = orders.select("id_pedido", "data_pedido").join(per_order.hint("merge"), "id_pedido", "left")
    in_time = F.exists(F.coalesce(F.col("_dates"), F.array().cast("array<date>")),
                       lambda d: F.datediff(d, F.col("data_pedido")) <= max_days)
    return joined.filter(~in_time).select(
        "id_pedido", "data_pedido", "first_delivery",
        F.coalesce(F.col("n_deliveries"), F.lit(0)).cast("bigint").alias("n_deliveries"))


def fact_ingest(spark: SparkSession, landing: dict[str, str], masters: dict[str, DataFrame], state_dir: str,
                as_of: dt.date, load_ts: dt.datetime) -> DataFrame:
    """The natural-key sales fact kept current from the order, line and delivery streams.

    The three transaction feeds feed per-order state; the master feeds are
    re-read when the fact is derived, so masters that arrive late are applied.
    """
    maintain_order_versions(spark, landing["pedidos"], state_dir)
    maintain_order_lines(spark, landing["itens_pedidos"], state_dir)
    maintain_order_deliveries(spark, landing["entregas"], state_dir)
    from estrela.operators.dimensions import dim_carrier_from_names, dim_date_from_dates

    wh = Warehouse(spark, masters, as_of=as_of, load_ts=load_ts, dense_keys=False)
    orders = typed_orders(current_orders(spark, state_dir))
    deliveries = deliveries_from_state(spark, state_dir)
    # Calendar and carrier members only need to cover the dates and names the
    # fact itself carries, so they come from the streamed state.
    dates = (orders.select(F.col("data_pedido").alias("data"))
             .union(deliveries.select(F.col("data_entrega").alias("data")))
             .filter(F.col("data").isNotNull()).distinct())
    carriers = dim_carrier_from_names(deliveries.select(F.col("transportadora").alias("nome_transportadora")))
    wide = facts.fact_rows(lines_from_state(spark, state_dir), orders, deliveries, wh.dim_customer, wh.dim_product,
                           wh.dim_seller, wh.dim_store, carriers, dim_date_from_dates(dates), load_ts)
    return facts.natural_fact(wide)
