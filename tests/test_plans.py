"""Plan checks: JVM-only expressions, no cartesian products, pruned scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from estrela.operators import analytics, restatements
from estrela.plans import report_refresh
from estrela.plans.warehouse import Warehouse
from estrela.sources.feeds import read_feeds
from tests.test_sales_accounts import invented_feeds


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm(spark, data_root):
    wh = Warehouse(spark, read_feeds(spark, os.path.join(data_root, "sf0.001")), as_of=dt.date(2024, 12, 31))
    text = plan_text(wh.fact_wide)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_carrier_dimension_reads_one_column(spark, data_root):
    wh = Warehouse(spark, read_feeds(spark, os.path.join(data_root, "sf0.001")))
    text = plan_text(wh.dim_carrier)
    assert "ReadSchema: struct<transportadora:string>" in text


def test_wide_fact_rows_are_not_shuffled_for_lookups(spark, data_root):
    wh = Warehouse(spark, read_feeds(spark, os.path.join(data_root, "sf0.001")), as_of=dt.date(2024, 12, 31), dense_keys=False)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        text = plan_text(wh.fact_wide)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for column in ("data_pedido", "data_entrega", "sk_loja", "sk_transporte", "id_vendedor"):
        assert f"hashpartitioning({column}#" not in text


@pytest.mark.parametrize("module, changes", [(restatements, restatements._order_changes), (report_refresh, report_refresh.order_changes)])
def test_order_changes_take_more_tasks_for_more_lines(spark, monkeypatch, module, changes):
    feeds = invented_feeds(spark)
    monkeypatch.setattr(module, "ROWS_PER_TASK", 10)
    tasks = -(-feeds["itens_pedidos"].count() // 10)
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan_text(changes(feeds))


def test_product_pairs_take_more_tasks_for_more_baskets(spark, monkeypatch):
    wh = Warehouse(spark, invented_feeds(spark), dense_keys=False)
    monkeypatch.setattr(analytics, "BASKETS_PER_TASK", 1)
    baskets = wh.items.join(wh.orders, "id_pedido", "left_semi").join(wh.dim_product, "id_produto", "left_semi").select("id_pedido").distinct().count()
    assert baskets > 8 and f", {baskets}), REPARTITION_BY_NUM" in plan_text(analytics.basket_pair_counts(wh.items, wh.orders, wh.dim_product))
