"""Models over the star: delivery lead time, customer segments and weekly demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.sources.tables import saved

# Candidate feature sets of the lead-time model, from coarse to fine; the
# carrier alone is the baseline every other candidate must beat.
LEAD_TIME_GROUPINGS = [
    ["sk_transporte"],
    ["sk_transporte", "regiao"],
    ["sk_transporte", "weekday"],
    ["sk_transporte", "month"],
    ["sk_transporte", "regiao", "weekday"],
    ["sk_transporte", "regiao", "month"],
]


def _cell_medians(train: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    return (train.groupBy(*keys)
            .agg(F.percentile("actual", 0.5, F.col("n")).alias("pred"), F.sum("n").alias("_rows"))
            .filter(F.col("_rows") >= min_rows).drop("_rows"))


def _predict(train: DataFrame, rows: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """Median of the row's training cell, falling back to the carrier's median, then the global one.

    There are at most as many cells as carriers times regions times months, so they are broadcast.
    """
    cell = _cell_medians(train, keys, min_rows)
    carrier = _cell_medians(train, ["sk_transporte"], 1).withColumnRenamed("pred", "_carrier_pred")
    overall = train.agg(F.percentile("actual", 0.5, F.col("n"))).first()[0]
    return (rows.join(F.broadcast(cell), keys, "left").join(F.broadcast(carrier), "sk_transporte", "left")
            .withColumn("predicted", F.coalesce("pred", "_carrier_pred", F.lit(overall)).cast("double"))
            .drop("pred", "_carrier_pred"))


def _mae(scored: DataFrame) -> float:
    return scored.agg(F.sum(F.abs(F.col("predicted") - F.col("actual")) * F.col("n")) / F.sum("n")).first()[0] or 0.0


def lead_time_model(examples: DataFrame, split: dt.date = dt.date(2024, 10, 1),
                    validation_days: int = 90, min_rows: int = 30) -> DataFrame:
    """Predict lead time from carrier, customer region, order month and weekday.

    The model is a conditional median: for the chosen feature set it predicts
    the median training lead time of the example's cell (medians minimise
    absolute error), backing off to the carrier's median in sparse cells. The
    feature set is picked on the last ``validation_days`` before ``split``,
    with the carrier-only baseline among the candidates, then refitted on all
    training rows. The examples are computed once and stored; all candidates
    are fitted and compared on how many training rows share their features and
    lead time, which gives the same medians and errors.
    """
    examples = saved(examples, "lead-time-examples")
    score = examples.filter(F.col("data_pedido") >= F.lit(split))
    cut = split - dt.timedelta(days=validation_days)
    train = saved(examples.filter(F.col("data_pedido") < F.lit(split)).groupBy(
        "sk_transporte", "regiao", "month", "weekday", "actual", (F.col("data_pedido") >= F.lit(cut)).alias("held")).agg(
        F.count("*").alias("n")), "lead-time-counts")
    fit, held = train.filter("not held"), train.filter("held")
    best, best_mae = LEAD_TIME_GROUPINGS[0], None
    for keys in LEAD_TIME_GROUPINGS:
        mae = _mae(_predict(fit, held, keys, min_rows))
        if best_mae is None or mae < best_mae - 1e-9:
            best, best_mae = keys, mae
    scored = _predict(train, score, best, min_rows)
    return scored.select("id_pedido", "id_entrega", "actual", "predicted")


def lead_time_examples(lead: DataFrame, carriers: DataFrame, customer_regions: DataFrame) -> DataFrame:
    """Training rows: lead time with carrier key, customer region, order month and weekday."""
    from estrela.operators.facts import carrier_key

    side, cond = carrier_key(carriers)
    return (
        lead.join(F.broadcast(side), cond, "left")
        .join(customer_regions.hint("merge"), "id_cliente", "left")
        .select(
            "id_pedido", "id_entrega", "data_pedido",
            F.coalesce(F.col("_carrier_key"), F.lit(1)).alias("sk_transporte"),
            F.coalesce(F.col("regiao"), F.lit("Não informado")).alias("regiao"),
            F.month("data_pedido").alias("month"),
            F.dayofweek("data_pedido").alias("weekday"),
            F.col("prazo_entrega_dias").alias("actual"),
        )
        .filter(F.col("actual").isNotNull())
    )


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of customers on standardised log recency, frequency and monetary value."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling and clustering read their input many times, so it is computed once and stored.
    features = saved(rfm.select(
        "id_cliente", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("m"),
    ), "customer-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "id_cliente", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment"))


def weekly_units(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product and order week (weeks start on Monday).

    A last week whose Sunday has no orders yet is left out: its few days
    would pass for a fall in demand. Orders are merged with the lines, never
    broadcast: their compressed files look smaller than they are in memory.
    """
    last_day = orders.agg(F.max("data_pedido")).first()[0]
    complete = F.date_trunc("week", "data_pedido").cast("date") <= F.date_sub(F.lit(last_day), 6)
    lines = (items.select("id_pedido", "id_produto", "quantidade")
             .join(orders.select("id_pedido", "data_pedido").filter(F.col("data_pedido").isNotNull() & complete).hint("merge"), "id_pedido")
             .join(products.select("id_produto"), "id_produto", "left_semi"))
    return lines.groupBy("id_produto", F.date_trunc("week", "data_pedido").cast("date").alias("week")).agg(
        F.coalesce(F.sum("quantidade"), F.lit(0)).cast("bigint").alias("units"))


def weekly_demand_forecast(weekly: DataFrame, horizon: int = 4, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed weekly units per product, projected flat over ``horizon`` weeks.

    With missing weeks counted as zero, simple exponential smoothing's level
    is sum(units * alpha * (1 - alpha) ** age) over a product's weeks, age
    being weeks before the last observed week; that is one grouped aggregate,
    so no product-by-week grid is ever built.
    """
    last_week = weekly.agg(F.max("week")).first()[0]
    age = (F.datediff(F.lit(last_week), F.col("week")) / 7).cast("int")
    level = weekly.groupBy("id_produto").agg(
        F.sum(F.col("units") * F.lit(alpha) * F.pow(F.lit(1 - alpha), age)).alias("level"))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return level.select(
        "id_produto", F.explode(steps).alias("h"), "level",
    ).select(
        "id_produto",
        F.date_add(F.lit(last_week), F.col("h") * 7).alias("week"),
        "h",
        F.round(F.coalesce(F.col("level"), F.lit(0.0)), 3).alias("forecast_units"),
    )
