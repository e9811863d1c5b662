"""The warehouse star on the worked example and on odd rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estrela import jobs
from estrela.operators import facts
from estrela.operators.dimensions import dim_carrier, dim_city
from estrela.operators.keys import with_dense_key
from estrela.plans.warehouse import Warehouse
from tests.feeds import feed, worked_example

LOAD_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def build(spark):
    return Warehouse(spark, worked_example(spark), as_of=dt.date(2024, 12, 31), load_ts=LOAD_TS)


def test_worked_fact_rows(spark):
    w = build(spark)
    rows = w.fact_wide.select(
        "numero_pedido", "id_produto", "valor_bruto", "valor_desconto", "valor_liquido", "valor_frete",
        "prazo_entrega_dias", "sk_transporte").collect()
    got = sorted((r[0], r[1], str(r[2]), str(r[3]), str(r[4]), str(r[5]), r[6], r[7]) for r in rows)
    assert got == sorted([
        (1, 1, "10.00", "1.00", "9.00", "3.33", 3, 2),
        (1, 2, "0.10", "0.01", "0.10", "3.33", 3, 2),
        (1, 3, "5.00", "0.00", "5.00", "3.33", 3, 2),
        (2, 1, "40.00", "0.00", "40.00", "4.00", 5, 1),
        (3, 1, "7.00", "0.00", "7.00", "0.00", None, 1),
        (4, 2, "3.00", "0.00", "3.00", "1.00", 1, 2),
        (4, 2, "3.00", "0.00", "3.00", "2.00", 2, 2),
    ])


def test_fact_keys_are_dense_and_ordered(spark):
    fact = build(spark).fact_sales.orderBy("sk_venda").collect()
    assert [r["sk_venda"] for r in fact] == list(range(1, len(fact) + 1))
    assert [r["numero_pedido"] for r in fact] == sorted(r["numero_pedido"] for r in fact)


def test_numbered_rows_are_read_back_by_column(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    plan = with_dense_key(df, ["k"], "sk").select("sk")._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "v:string" not in plan


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("v"))
    a = with_dense_key(df.repartition(1), ["k", "v"], "sk").orderBy("sk").collect()
    b = with_dense_key(df.repartition(13), ["k", "v"], "sk").orderBy("sk").collect()
    assert [r["sk"] for r in a] == list(range(1, 5001))
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_city_regions_and_unknown_state(spark):
    cities = feed(spark, "cidades", [("2", " x ", "sp"), ("1", "y", "ZZ"), ("3", "z", None), ("3", "z", None)])
    from estrela.operators.snapshot import current_by_int_key
    rows = {r["id_cidade"]: r for r in dim_city(current_by_int_key(cities, "id_cidade")).collect()}
    assert rows[2]["uf"] == "SP" and rows[2]["regiao"] == "Sudeste" and rows[2]["nome_cidade"] == "X"
    assert rows[1]["regiao"] == "Não informado" and rows[3]["regiao"] == "Não informado"
    assert [rows[i]["sk_cidade"] for i in (1, 2, 3)] == [1, 2, 3]


def test_carrier_dimension_pins_unknown_member(spark):
    dels = feed(spark, "entregas", [("1", "1", None, " b ", None), ("2", "1", None, "a", None),
                                    ("3", "1", None, "NÃO INFORMADO", None), ("4", "1", None, " ", None),
                                    ("5", "1", None, None, None)])
    assert sorted(tuple(r) for r in dim_carrier(dels).collect()) == [(1, "NÃO INFORMADO"), (2, "A"), (3, "B")]


def test_latest_batch_wins_and_sellers_need_known_stores(spark):
    feeds = worked_example(spark)
    feeds["vendedores"] = feed(spark, "vendedores", [("1", "online", "1", 1), ("001", "ONLINE", "9", 2),
                                                     ("2", "bia", "01", 1)])
    w = Warehouse(spark, feeds, as_of=dt.date(2024, 12, 31), load_ts=LOAD_TS)
    sellers = {r["id_vendedor"]: r for r in w.dim_seller.collect()}
    assert 1 not in sellers  # re-sent into unknown store 9
    assert sellers[2]["nome_vendedor"] == "Bia"
    fact = w.fact_wide.collect()
    assert all(r["sk_vendedor"] is None for r in fact)


def test_freight_share_rounds_half_away_from_zero(spark):
    base = spark.createDataFrame(
        [(1, 1, Decimal("0.25"), 2), (1, 1, Decimal("0.25"), 2), (2, -1, Decimal("0.25"), 2), (3, 1, None, 2),
         (4, 1, Decimal("5.00"), 0), (5, None, Decimal("5.00"), 3)],
        "id_pedido int, quantidade int, custo_frete decimal(18,2), qtde_total bigint")
    got = [r[0] for r in base.select(facts.freight_share()).collect()]
    assert got == [Decimal("0.13"), Decimal("0.13"), Decimal("-0.13"), Decimal("0.00"), Decimal("0.00"), None]


def test_seeded_age_tables(spark):
    from estrela.operators.dimensions import dim_age_band
    from estrela.operators.upsert import dim_age_group

    bands = [tuple(r) for r in dim_age_band(spark).orderBy("sk_faixa_etaria").collect()]
    assert [b[0] for b in bands] == list(range(1, 8))
    assert bands[0][2:] == (0, 17) and bands[-1][2:] == (65, None)
    assert all(bands[i][3] + 1 == bands[i + 1][2] for i in range(len(bands) - 1))
    groups = [tuple(r) for r in dim_age_group(spark).orderBy("id_fx_etaria").collect()]
    assert [g[0] for g in groups] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("report", [jobs.sales_by_month_region, jobs.top_customers_by_city, jobs.customer_rfm])
def test_reports_look_customers_up_once(spark, data_root, report):
    plan = report(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Relations list their columns; only those of the customer feed start with the customer's id.
    assert plan.count("Relation [id_cliente") == 1
