"""The fact at order level, and the order tables stored by order id that it is joined from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.operators.facts import line_amount_columns


def store_by_order(rows: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write `rows` as the catalog table `table` under `path`, bucketed and sorted by id_pedido.

    Tables with equally many buckets join and group by order without a shuffle,
    however often they are read. Rows are dealt by the same hash before they are
    written, so each bucket is one file. `buckets` is the session's number of
    shuffle partitions unless given; size it so that a bucket fits a task.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(buckets, "id_pedido").write.bucketBy(buckets, "id_pedido").sortBy("id_pedido").option(
        "path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def order_fact(orders: DataFrame, items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each current order once, with the sums of its lines and of its deliveries.

    Lines and deliveries are summed up apart from each other before they meet, so
    neither repeats the other's figures. An order without lines or deliveries has
    a count of 0 and no sums.
    """
    lines = items.select("id_pedido", "quantidade", line_amount_columns()[2]).groupBy("id_pedido").agg(
        F.count("*").alias("n_linhas"), F.sum("quantidade").alias("quantidade"), F.sum("valor_liquido").alias("valor_liquido"))
    sent = deliveries.groupBy("id_pedido").agg(
        F.count("*").alias("n_entregas"), F.sum("custo_frete").alias("custo_frete"),
        F.min("data_entrega").alias("primeira_entrega"), F.max("data_entrega").alias("ultima_entrega"))
    return orders.join(lines, "id_pedido", "left").join(sent, "id_pedido", "left").select(
        "id_pedido", "id_cliente", "id_vendedor", "data_pedido", "valor_total",
        F.coalesce("n_linhas", F.lit(0)).alias("n_linhas"), "quantidade", F.col("valor_liquido").cast("decimal(28,2)").alias("valor_liquido"),
        F.coalesce("n_entregas", F.lit(0)).alias("n_entregas"), F.col("custo_frete").cast("decimal(28,2)").alias("custo_frete"),
        "primeira_entrega", "ultima_entrega")
