"""Analytics, sketches and models checked against brute force, exact answers or held-out error."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from estrela.operators import analytics, approx, learning
from estrela.plans.warehouse import Warehouse
from estrela.sources.feeds import read_feeds

AS_OF = dt.date(2024, 12, 31)
LOAD_TS = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse(spark, read_feeds(spark, os.path.join(data_root, "sf0.01")), as_of=AS_OF, load_ts=LOAD_TS)


def lead_rows(wh):
    lead = analytics.lead_times_by_carrier(wh.orders, wh.deliveries)
    by = defaultdict(list)
    for name, days in lead.collect():
        by[name].append(days)
    return lead, by


def test_carrier_stats_match_brute_force(wh):
    lead, by = lead_rows(wh)
    got = {r["nome_transportadora"]: r for r in analytics.carrier_lead_time_stats(lead).collect()}
    assert set(got) == set(by)
    for name, values in by.items():
        values = sorted(values)
        n = len(values)
        median = next(v for v in values if 2 * sum(1 for x in values if x <= v) >= n)
        r = got[name]
        assert (r["n"], r["min"], r["max"], r["median"], r["n_negative"]) == (
            n, values[0], values[-1], median, sum(1 for v in values if v < 0))
        assert abs(r["mean"] - sum(values) / n) < 1e-9


def test_quantile_ranks_within_bound(wh):
    lead, by = lead_rows(wh)
    for r in approx.approx_lead_time_quantiles(lead).collect():
        values = by[r["nome_transportadora"]]
        n = len(values)
        below = sum(1 for v in values if v < r["value"]) / n
        at_most = sum(1 for v in values if v <= r["value"]) / n
        assert below - 0.01 <= r["q"] <= at_most + 0.01


def test_distinct_customer_estimates_within_error(wh):
    exact = {(r[0], r[1]): r[2] for r in wh.orders.filter(F.col("id_cliente").isNotNull() & F.col("data_pedido").isNotNull())
             .groupBy(F.year("data_pedido"), F.month("data_pedido")).agg(F.countDistinct("id_cliente")).collect()}
    est = {(r["ano"], r["mes"]): r["customers_est"] for r in approx.approx_distinct_customers_by_month(wh.orders).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_are_the_exact_top(wh):
    counts = Counter(r[0] for r in wh.items.select("id_produto").collect())
    got = [(r["id_produto"], r["est_lines"]) for r in approx.heavy_hitter_products(wh.items, 5).collect()]
    assert got == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]


def test_basket_pairs_match_brute_force(wh):
    products = {r[0] for r in wh.dim_product.select("id_produto").collect()}
    orders = {r[0] for r in wh.orders.select("id_pedido").collect()}
    baskets = defaultdict(set)
    for o, p in wh.items.select("id_pedido", "id_produto").collect():
        if o in orders and p in products:
            baskets[o].add(p)
    pairs = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    want = {k: v for k, v in pairs.items() if v >= 5}
    got = {(r["product_a"], r["product_b"]): (r["n_orders"], r["support"])
           for r in analytics.basket_pair_counts(wh.items, wh.orders, wh.dim_product, 5).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(abs(v[1] - v[0] / len(baskets)) < 1e-12 for v in got.values())


def test_price_deviation_matches_brute_force(wh):
    listed = {r[0]: r[1] for r in wh.dim_product.select("id_produto", "preco_lista").collect() if r[1] is not None}
    lines = [(p, price) for p, price in wh.items.select("id_produto", "preco_unitario").collect()
             if price is not None and p in listed]
    got = {r["id_produto"]: r for r in analytics.price_deviation_from_list(wh.items, wh.dim_product).collect()}
    by = defaultdict(list)
    for p, price in lines:
        by[p].append(price)
    assert set(got) == set(by)
    for p, prices in by.items():
        r = got[p]
        assert r["n_lines"] == len(prices)
        assert r["n_below"] == sum(1 for x in prices if x < listed[p])
        assert r["n_above"] == sum(1 for x in prices if x > listed[p])
        assert abs(r["avg_price"] - float(sum(prices)) / len(prices)) < 1e-6


def test_lead_time_model_beats_carrier_median(wh):
    lead = wh.deliveries.join(wh.orders.select("id_pedido", "id_cliente", "data_pedido"), "id_pedido").withColumn(
        "prazo_entrega_dias", F.datediff("data_entrega", "data_pedido"))
    regions = wh.customers_typed.select("id_cliente", "id_cidade").join(
        wh.dim_city.select("id_cidade", "regiao"), "id_cidade", "left").drop("id_cidade")
    examples = learning.lead_time_examples(lead, wh.dim_carrier, regions)
    scored = learning.lead_time_model(examples).collect()
    train = examples.filter(F.col("data_pedido") < F.lit(dt.date(2024, 10, 1)))
    medians = {r[0]: r[1] for r in train.groupBy("sk_transporte").agg(F.median("actual")).collect()}
    carrier = {(r["id_pedido"], r["id_entrega"]): r["sk_transporte"] for r in
               examples.filter(F.col("data_pedido") >= F.lit(dt.date(2024, 10, 1))).collect()}
    assert scored
    model_mae = sum(abs(r["predicted"] - r["actual"]) for r in scored) / len(scored)
    base_mae = sum(abs(medians[carrier[(r["id_pedido"], r["id_entrega"])]] - r["actual"]) for r in scored) / len(scored)
    assert model_mae <= base_mae + 1e-9


def test_weekly_forecast_beats_zero_on_held_out_weeks(wh):
    weekly = learning.weekly_units(wh.items, wh.orders, wh.dim_product)
    cut = dt.date(2024, 11, 4)
    forecast = learning.weekly_demand_forecast(weekly.filter(F.col("week") < F.lit(cut)), horizon=4)
    actual = {(r[0], r[1]): r[2] for r in weekly.filter(F.col("week") >= F.lit(cut)).collect()}
    rows = forecast.collect()
    assert rows
    err = sum(abs(r["forecast_units"] - actual.get((r["id_produto"], r["week"]), 0)) for r in rows)
    zero = sum(actual.get((r["id_produto"], r["week"]), 0) for r in rows)
    assert err < zero


def test_segments_compute_their_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(frequency):
        computed.add(1)
        return frequency

    rfm = spark.range(60).select(F.col("id").alias("id_cliente"), (F.col("id") % 7).alias("recency_days"),
                                 counted("id").alias("frequency"), (F.col("id") * 10).alias("monetary"))
    assert learning.customer_segments(rfm, k=3).count() == 60
    assert computed.value == 60


def test_weekly_units_never_broadcast_the_orders(wh):
    plan = learning.weekly_units(wh.items, wh.orders, wh.dim_product)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [id_pedido" in plan


def test_lead_time_examples_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(days):
        computed.add(1)
        return days

    day = F.date_add(F.lit(dt.date(2024, 5, 1)), (F.col("id") % 200).cast("int"))
    examples = spark.range(400).select(
        F.col("id").cast("int").alias("id_pedido"), F.col("id").cast("int").alias("id_entrega"), day.alias("data_pedido"),
        F.lit(1).alias("sk_transporte"), F.lit("Sul").alias("regiao"), F.month(day).alias("month"), F.dayofweek(day).alias("weekday"),
        counted((F.col("id") % 3).cast("int")).alias("actual"))
    found = learning.lead_time_model(examples).collect()
    assert len(found) == 94 and {r["predicted"] for r in found} == {1.0}
    assert computed.value == 400
