"""Keeps the monthly sales report current from what each batch changes, with a log of every changed figure.

Every order counts in one row of the report: the month of its date and the
region of its customer. A batch that brings lines, deliveries or a new header,
or moves the customer, changes what the order adds there, or moves it to another
row. These signed changes, summed up per batch, correct the stored report;
orders that no new batch touches are not computed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_date, parse_int, trim_spaces
from estrela.operators.dimensions import region_of
from estrela.operators.facts import line_amount_columns
from estrela.operators.keys import ROWS_PER_TASK, dealt_by
from estrela.operators.typing import typed_items
from estrela.plans.incremental import STILL_VALID, first_batches
from estrela.sources.tables import TableSet

MONEY = "decimal(28,2)"
ROW = ["ano", "mes", "regiao"]
FIGURES = {"valor_bruto": MONEY, "valor_liquido": MONEY, "n_linhas": "bigint", "n_pedidos": "bigint"}


def batch_spans(feed: DataFrame, key: str, attributes: list[Column], name: str) -> DataFrame:
    """Per integer `key`, its attributes and from which batch until before which other one they held."""
    rest = [c for c in feed.columns if c != "batch_id"]
    sent = feed.withColumn("_key", parse_int(key)).filter(F.col("_key").isNotNull()).groupBy("_key", "batch_id").agg(
        F.max(F.struct(*rest)).alias("_row")).select("_key", "batch_id", "_row.*").select("_key", "batch_id", F.struct(*attributes).alias("_is"))
    in_order = Window.partitionBy("_key").orderBy("batch_id")
    changed = sent.withColumn("_was", F.lag("_is").over(in_order)).filter(~F.col("_is").eqNullSafe(F.col("_was")))
    return changed.select(F.col("_key").alias(key), "_is.*", F.col("batch_id").alias(f"{name}_since"),
                          F.lead("batch_id", 1, STILL_VALID).over(in_order).alias(f"{name}_until"))


def customer_regions(clientes: DataFrame, cidades: DataFrame) -> DataFrame:
    """Spans of batches in which a customer belonged to a region; NULL while their city is unknown."""
    cities = batch_spans(cidades, "id_cidade", [region_of(F.upper(trim_spaces("uf"))).alias("regiao")], "city")
    unknown = cities.groupBy("id_cidade").agg(F.min("city_since").alias("city_until")).select(
        "id_cidade", F.lit(None).cast("string").alias("regiao"), F.lit(-STILL_VALID).alias("city_since"), "city_until")
    cities = cities.union(unknown).withColumnRenamed("id_cidade", "_city")
    customers = batch_spans(clientes, "id_cliente", [parse_int("id_cidade").alias("id_cidade")], "lived")
    together = (F.col("id_cidade") == F.col("_city")) & (F.col("city_since") < F.col("lived_until")) & (F.col("lived_since") < F.col("city_until"))
    # greatest and least skip the NULLs of customers without a known city.
    return customers.join(cities, together, "left").select(
        "id_cliente", "regiao", F.greatest("lived_since", "city_since").alias("region_since"), F.least("lived_until", "city_until").alias("region_until"))


def order_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """What each batch brought to an order: its place in the report, lines and deliveries."""
    heads = batch_spans(feeds["pedidos"], "id_pedido", [parse_int("id_cliente").alias("id_cliente"), parse_date("data_pedido").alias("data_pedido")], "head")
    regions = customer_regions(feeds["clientes"], feeds["cidades"]).withColumnRenamed("id_cliente", "_customer")
    together = (F.col("id_cliente") == F.col("_customer")) & (F.col("region_since") < F.col("head_until")) & (F.col("head_since") < F.col("region_until"))

    def placed(since: Column, counts: Column, region: Column) -> list[Column]:
        place = F.struct(since.alias("desde"), counts.alias("conta"), F.year("data_pedido").alias("ano"), F.month("data_pedido").alias("mes"), region.alias("regiao"))
        return ["id_pedido", since.alias("batch_id"), place.alias("lugar")]

    # An order counts nowhere until its customer is known.
    awaiting = heads.select(*placed(F.col("head_since"), F.lit(False), F.lit(None).cast("string")))
    counted = heads.join(regions, together).select(
        *placed(F.greatest("head_since", "region_since"), F.col("data_pedido").isNotNull(), F.col("regiao")))

    products = first_batches(feeds["produtos"], "id_produto")
    lines = typed_items(feeds["itens_pedidos"]).join(products, "id_produto").select(
        "id_pedido", F.greatest("batch_id", "since").alias("batch_id"), *line_amount_columns()).groupBy("id_pedido", "batch_id").agg(
        F.sum("valor_bruto").cast(MONEY).alias("bruto"), F.sum("valor_liquido").cast(MONEY).alias("liquido"), F.count("*").alias("linhas"))
    deliveries = feeds["entregas"].select(parse_int("id_pedido").alias("id_pedido"), "batch_id").filter(
        F.col("id_pedido").isNotNull()).groupBy("id_pedido", "batch_id").agg(F.count("*").alias("entregas"))

    parts = [awaiting, counted, lines, deliveries]
    changes = reduce(lambda a, b: a.unionByName(b, True), parts)
    return dealt_by(changes, "id_pedido", feeds["itens_pedidos"].count(), ROWS_PER_TASK).groupBy("id_pedido", "batch_id").agg(
        F.max("lugar").alias("lugar"), *[F.sum(c).alias(c) for c in ("bruto", "liquido", "linhas", "entregas")])


def report_changes(changes: DataFrame, done: int) -> DataFrame:
    """By how much each batch after `done` changes each row of the report."""
    in_order = Window.partitionBy("id_pedido").orderBy("batch_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    stood = changes.select("id_pedido", "batch_id", F.max("lugar").over(so_far).alias("lugar"), *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("bruto", "liquido", "linhas", "entregas")])
    # The fact repeats a line for each delivery of its order.
    times = F.greatest("entregas", F.lit(1))
    adds = {"valor_bruto": F.col("bruto") * times, "valor_liquido": F.col("liquido") * times, "n_linhas": F.col("linhas") * times, "n_pedidos": F.lit(1)}
    now = F.struct(*[F.col(f"lugar.{c}") for c in ROW], *[value.cast(FIGURES[c]).alias(c) for c, value in adds.items()])
    states = stood.select("id_pedido", "batch_id", F.when(F.col("lugar.conta") & (F.col("linhas") > 0), now).alias("agora"))
    states = states.withColumn("antes", F.lag("agora").over(in_order)).filter(
        (F.col("batch_id") > done) & ~F.col("agora").eqNullSafe(F.col("antes")))
    gone = F.struct(*[F.col(f"antes.{c}") for c in ROW], *[(-F.col(f"antes.{c}")).cast(t).alias(c) for c, t in FIGURES.items()])
    entered = F.struct(*[F.col(f"agora.{c}") for c in [*ROW, *FIGURES]])
    return states.select("batch_id", F.inline(F.array(entered, gone))).filter("ano is not null").groupBy("batch_id", *ROW).agg(
        *[F.sum(c).cast(t).alias(c) for c, t in FIGURES.items()]).filter(" or ".join(f"{c} <> 0" for c in FIGURES))


def refresh_report(spark: SparkSession, feeds: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Bring the report under `out_dir` up to date with the feeds; returns the log of all figures ever changed.

    The log has one row per batch and row of the report that the batch changed,
    with the figures after it, all 0 if the row has gone. Report and log become
    current together, so a run that stops midway is repeated from the last
    finished batch and none is applied twice. Call it again as the feeds grow;
    later rows must come in higher batches.
    """
    release = TableSet(spark, out_dir)
    log, report = release.read_all("alteracoes"), release.read("relatorio")
    # Batches after the last logged one changed nothing, so looking at them again does no harm.
    done = -STILL_VALID if log is None else log.agg(F.max("batch_id")).first()[0]
    done = -STILL_VALID if done is None else done
    changes = order_changes(feeds)
    if report is not None:
        changes = changes.join(changes.filter(F.col("batch_id") > done).select("id_pedido").distinct(), "id_pedido", "left_semi")
    changed = report_changes(changes, done)
    if report is not None:
        changed = changed.unionByName(report.withColumn("batch_id", F.lit(done)))
    so_far = Window.partitionBy(*ROW).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    after = changed.select("batch_id", *ROW, *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in FIGURES.items()])

    version = release.next_version()
    added = release.stage_table("alteracoes", after.filter(F.col("batch_id") > done), version)
    known = added if report is None else added.unionByName(report.withColumn("batch_id", F.lit(done)))
    latest = known.groupBy(*ROW).agg(F.max(F.struct("batch_id", *FIGURES)).alias("_last")).select(*ROW, *[f"_last.{c}" for c in FIGURES])
    release.stage_table("relatorio", latest.filter("n_linhas > 0"), version)
    release.commit(version)
    return release.read_all("alteracoes")
