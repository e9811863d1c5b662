"""What each order month's sales stood at on every month-end closing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_date, parse_decimal, parse_int, parse_quantity, utc_load_date
from estrela.operators.facts import line_amount_columns
from estrela.operators.keys import ROWS_PER_TASK, dealt_by
from estrela.sources.feeds import WAREHOUSE_FEEDS

MONEY = "decimal(28,2)"


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def _first_month(feed: DataFrame, key: str) -> DataFrame:
    """The month in which each id of a master feed first arrived."""
    return feed.select(parse_int(key).alias(key), _month(utc_load_date("loaded_at")).alias("conhecido")).filter(
        F.col(key).isNotNull()).groupBy(key).agg(F.min("conhecido").alias("conhecido"))


def _order_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """What each month brought to an order: its latest header, and the lines and deliveries that became known."""
    orders = feeds["pedidos"].withColumns({"_id": parse_int("id_pedido"), "mes": _month(utc_load_date("loaded_at"))})
    rest = [c for c in feeds["pedidos"].columns if c != "batch_id"]
    heads = orders.filter(F.col("_id").isNotNull()).groupBy("_id", "mes").agg(F.max(F.struct("batch_id", *rest)).alias("_row")).select(
        F.col("_id").alias("id_pedido"), "mes", F.col("_row.batch_id").alias("batch_id"), parse_int(F.col("_row.id_cliente")).alias("id_cliente"),
        parse_date(F.col("_row.data_pedido")).alias("data_pedido"))
    heads = heads.join(_first_month(feeds["clientes"], "id_cliente"), "id_cliente", "left").select(
        "id_pedido", "mes", F.struct("batch_id", _month(F.col("data_pedido")).alias("mes_pedido"), "conhecido").alias("cabecalho"))
    # An order whose customer arrives in a later month starts to count then.
    awaited = heads.filter(F.col("cabecalho.conhecido") > F.col("mes")).select("id_pedido", F.col("cabecalho.conhecido").alias("mes"))

    lines = feeds["itens_pedidos"].select(
        parse_int("id_pedido").alias("id_pedido"), parse_int("id_produto").alias("id_produto"), parse_quantity("quantidade").alias("quantidade"),
        parse_decimal("preco_unitario", 18, 2).alias("preco_unitario"), parse_decimal("desconto", 10, 4).alias("desconto"),
        _month(utc_load_date("loaded_at")).alias("mes"))
    lines = lines.filter("id_pedido is not null").join(_first_month(feeds["produtos"], "id_produto"), "id_produto").select(
        "id_pedido", F.greatest("mes", "conhecido").alias("mes"), line_amount_columns()[2])
    lines = lines.groupBy("id_pedido", "mes").agg(F.sum("valor_liquido").cast(MONEY).alias("liquido"), F.count("*").alias("linhas"))
    deliveries = feeds["entregas"].select(parse_int("id_pedido").alias("id_pedido"), _month(utc_load_date("loaded_at")).alias("mes")).filter(
        F.col("id_pedido").isNotNull()).groupBy("id_pedido", "mes").agg(F.count("*").alias("entregas"))

    changes = heads.unionByName(awaited, True).unionByName(lines, True).unionByName(deliveries, True)
    return dealt_by(changes, "id_pedido", feeds["itens_pedidos"].count(), ROWS_PER_TASK).groupBy("id_pedido", "mes").agg(
        F.max("cabecalho").alias("cabecalho"), F.sum("liquido").alias("liquido"), F.sum("linhas").alias("linhas"), F.sum("entregas").alias("entregas"))


def _monthly_changes(orders: DataFrame) -> DataFrame:
    """By how much each closing changed each order month: mes, mes_pedido, valor and pedidos."""
    so_far = Window.partitionBy("id_pedido").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy("id_pedido").orderBy("mes")
    stood = orders.select(
        "id_pedido", "mes", F.max("cabecalho").over(so_far).alias("cabecalho"), F.sum("linhas").over(so_far).alias("linhas"),
        F.coalesce(F.sum("liquido").over(so_far), F.lit(0)).alias("liquido"), F.coalesce(F.sum("entregas").over(so_far), F.lit(0)).alias("entregas"))
    sold = (F.col("linhas") > 0) & (F.col("cabecalho.conhecido") <= F.col("mes")) & F.col("cabecalho.mes_pedido").isNotNull()
    # The fact repeats a line for each delivery of its order.
    value = (F.col("liquido") * F.greatest("entregas", F.lit(1))).cast(MONEY)
    states = stood.select("id_pedido", "mes", F.when(sold, F.struct("cabecalho.mes_pedido", value.alias("valor"))).alias("agora"))
    states = states.withColumn("antes", F.lag("agora").over(in_order)).filter(~F.col("agora").eqNullSafe(F.col("antes")))
    signed = F.array(F.struct(F.col("agora.mes_pedido"), F.col("agora.valor").alias("valor"), F.lit(1).alias("pedidos")),
                     F.struct(F.col("antes.mes_pedido"), (-F.col("antes.valor")).cast(MONEY).alias("valor"), F.lit(-1).alias("pedidos")))
    return states.select("mes", F.inline(signed)).filter("mes_pedido is not null").groupBy("mes", "mes_pedido").agg(
        F.sum("valor").cast(MONEY).alias("valor"), F.sum("pedidos").alias("pedidos"))


def closing_months(feeds: dict[str, DataFrame]) -> tuple[dt.date, dt.date] | None:
    """The first and last month in which any feed was loaded; None without any row."""
    spans = None
    for feed in WAREHOUSE_FEEDS:
        days = feeds[feed].agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        spans = days if spans is None else spans.union(days)
    first, last = spans.agg(_month(utc_load_date(F.min("first"))), _month(utc_load_date(F.max("last")))).first()
    return None if first is None else (first, last)


def sales_restatements(feeds: dict[str, DataFrame]) -> DataFrame:
    """Net sales and orders of each order month as known at each month-end, and the change since the last one.

    A closing knows the rows loaded before the month's end (UTC) and gives what
    the sales fact would give on those alone. The fact isn't built again for
    each closing: every order adds what it changed in a month, and the changes
    are summed up over time. Closings run from the first to the last month with
    a load.
    """
    changes = _monthly_changes(_order_changes(feeds))
    months = closing_months(feeds)
    closings = F.sequence(*[F.lit(m).cast("date") for m in months or (None, None)], F.expr("interval 1 month"))
    grid = changes.select("mes_pedido").distinct().select("mes_pedido", F.explode(closings).alias("mes"))
    in_order = Window.partitionBy("mes_pedido").orderBy("mes")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    stood = grid.join(changes, ["mes_pedido", "mes"], "left").select(
        "mes", "mes_pedido", F.sum("valor").over(so_far).cast(MONEY).alias("valor_liquido"), F.sum("pedidos").over(so_far).alias("n_pedidos"))
    before = F.when(F.lag("n_pedidos").over(in_order) > 0, F.lag("valor_liquido").over(in_order))
    return stood.withColumn("variacao", (F.col("valor_liquido") - before).cast(MONEY)).filter("n_pedidos > 0").select(
        F.last_day("mes").alias("fechamento"), "mes_pedido", "valor_liquido", "n_pedidos", "variacao")
