"""Alerts for orders whose delivery deadline passes, raised and withdrawn as orders and deliveries stream in.

The streams keep, per order, what was known of its date from which day on and
the day its first delivery became known. Alerts follow from that state and the
latest day of the streams, so one is raised when its day comes even though no row
of that order arrives, and none depends on how rows fell into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_date, parse_int, utc_load_date
from estrela.streaming.state import feed_stream, logged, run_to_log

# Keys are structs, which are equal when both ids are NULL: rows without a readable
# order id are kept, since they still tell how far the streams have come.
ORDER_DAY = "chave struct<id_pedido:int,dia:date>, cabecalho struct<batch_id:bigint,data_pedido:date>"
DELIVERY = "chave struct<id_pedido:int>, entregue date, ultimo date"


def maintain_deadlines(spark: SparkSession, pedidos_dir: str, entregas_dir: str, state_dir: str) -> None:
    """Take in everything that has arrived in both landing folders since the last call."""
    day = utc_load_date("loaded_at")
    orders = feed_stream(spark, pedidos_dir, "pedidos").select(
        F.struct(parse_int("id_pedido").alias("id_pedido"), day.alias("dia")).alias("chave"), "batch_id", parse_date("data_pedido").alias("data_pedido"))
    run_to_log(orders, f"{state_dir}/orders/log", f"{state_dir}/orders/checkpoint",
               lambda rows: rows.groupBy("chave").agg(F.max(F.struct("batch_id", "data_pedido")).alias("cabecalho")))
    deliveries = feed_stream(spark, entregas_dir, "entregas").select(
        F.struct(parse_int("id_pedido").alias("id_pedido")).alias("chave"), day.alias("dia"), parse_date("data_entrega").isNotNull().alias("datada"))
    run_to_log(deliveries, f"{state_dir}/deliveries/log", f"{state_dir}/deliveries/checkpoint", lambda rows: rows.groupBy("chave").agg(
        F.min(F.when(F.col("datada"), F.col("dia"))).alias("entregue"), F.max("dia").alias("ultimo")))


def deadline_alerts(spark: SparkSession, state_dir: str, max_days: int = 20) -> DataFrame:
    """One row per order and unbroken run of days on which it was overdue.

    An order is overdue on a day more than `max_days` after its date, as then
    known, while no dated delivery is known. `alerta_em` is the first such day
    and `retirado_em` the day after the last, NULL while the alert stands. An
    order sent again with another date can end an alert or start a new one.
    """
    orders = logged(spark, f"{state_dir}/orders/log", ORDER_DAY).groupBy("chave").agg(F.max("cabecalho").alias("cabecalho"))
    deliveries = logged(spark, f"{state_dir}/deliveries/log", DELIVERY).groupBy("chave").agg(
        F.min("entregue").alias("entregue"), F.max("ultimo").alias("ultimo"))
    clock = orders.select(F.col("chave.dia").alias("dia")).union(deliveries.select("ultimo")).agg(F.max("dia").alias("hoje"))

    in_order = Window.partitionBy("id_pedido").orderBy("dia")
    known = orders.select("chave.*", "cabecalho").filter(F.col("id_pedido").isNotNull()).select(
        "id_pedido", "dia", F.max("cabecalho").over(in_order.rowsBetween(Window.unboundedPreceding, 0))["data_pedido"].alias("data_pedido"),
        F.lead("dia").over(in_order).alias("ate"))
    # The clock is a single row.
    spans = known.filter("data_pedido is not null").join(
        deliveries.select("chave.id_pedido", "entregue").hint("merge"), "id_pedido", "left").join(F.broadcast(clock)).select(
        "id_pedido", "hoje", F.greatest("dia", F.date_add("data_pedido", max_days + 1)).alias("de"),
        F.least("ate", "entregue", F.date_add("hoje", 1)).alias("ate")).filter("de < ate")

    runs = Window.partitionBy("id_pedido").orderBy("de")
    starts = F.coalesce(F.lag("ate").over(runs) < F.col("de"), F.lit(True)).cast("int")
    return spans.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(runs)).groupBy("id_pedido", "_run", "hoje").agg(
        F.min("de").alias("alerta_em"), F.max("ate").alias("_end")).select(
        "id_pedido", "alerta_em", F.when(F.col("_end") <= F.col("hoje"), F.col("_end")).alias("retirado_em"))
