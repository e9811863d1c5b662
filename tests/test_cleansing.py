"""Staging cleansing: the rewritten text, and typing that does not depend on it."""

from __future__ import annotations

import os

import pytest

from estrela.operators import cleansing
from estrela.operators.typing import typed_customers, typed_deliveries, typed_items, typed_orders
from estrela.sources.feeds import read_feed
from tests.feeds import feed


def test_cleansing_rewrites_only_its_columns(spark):
    items = feed(spark, "itens_pedidos", [(" 1 ", " 2 ", " 2,0 ", "1.234,56", "0,1\t")])
    row = cleansing.clean_items(items).first()
    assert (row["id_pedido"], row["id_produto"], row["quantidade"], row["preco_unitario"], row["desconto"]) == (
        " 1 ", "2", "2.0", "1.234.56", "0.1\t")
    d = cleansing.clean_deliveries(feed(spark, "entregas", [("1", "1", " 1/2/2024 ", " 101 rápido ", "8,5")])).first()
    assert (d["data_entrega"], d["transportadora"], d["custo_frete"]) == ("1/2/2024", "101 RÁPIDO", "8.5")
    c = cleansing.clean_customers(feed(spark, "clientes", [("1", " ana ", None, " f ", " 7 ")])).first()
    assert (c["nome"], c["sexo"], c["id_cidade"]) == ("ana", "F", "7")


@pytest.mark.parametrize("name,typed", [("pedidos", typed_orders), ("itens_pedidos", typed_items),
                                        ("entregas", typed_deliveries), ("clientes", typed_customers)])
def test_typing_a_cleansed_feed_gives_the_same_rows(spark, data_root, name, typed):
    raw = read_feed(spark, os.path.join(data_root, "sf0.001"), name)
    a, b = typed(raw), typed(cleansing.cleanse(name, raw))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
