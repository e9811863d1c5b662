"""Keys that last over loads and facts at order level, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from estrela.operators.order_fact import order_fact, store_by_order
from estrela.plans.lasting_keys import load_with_lasting_keys
from estrela.plans.warehouse import Warehouse
from tests.plain_sales import current, net_amount, rows_of
from tests.test_parsing_brute_force import python_date, python_decimal, python_int
from tests.test_sales_accounts import invented_feeds

UNKNOWN = "NÃO INFORMADO"


@pytest.fixture(scope="module")
def feeds(spark):
    return {name: df.persist() for name, df in invented_feeds(spark).items()}


def expected_register(raw):
    first = defaultdict(dict)

    def see(table, member, batch):
        if member is not None:
            first[table][member] = min(batch, first[table].get(member, batch))

    for table, feed, key in (("dim_cliente", "clientes", "id_cliente"), ("dim_cidade", "cidades", "id_cidade"), ("dim_produto", "produtos", "id_produto"),
                             ("dim_loja", "lojas", "id_loja"), ("dim_vendedor", "vendedores", "id_vendedor")):
        for row in raw[feed]:
            see(table, python_int(row[key]), row["batch_id"])
    for row in raw["pedidos"]:
        see("dim_tempo", python_date(row["data_pedido"]), row["batch_id"])
    for row in raw["entregas"]:
        see("dim_tempo", python_date(row["data_entrega"]), row["batch_id"])
        see("dim_transporte", (row["transportadora"] or "").strip(" ").upper() or None, row["batch_id"])
    first["dim_transporte"].pop(UNKNOWN, None)
    found = {("dim_transporte", UNKNOWN): (1, None)}
    for table, members in first.items():
        start = 2 if table == "dim_transporte" else 1
        for sk, (batch, member) in enumerate(sorted((b, m) for m, b in members.items()), start):
            found[table, str(member)] = (sk, batch)
    return found


def register_of(df):
    rows = df.collect()
    found = {(r.tabela, r.chave): (r.sk, r.primeiro_lote) for r in rows}
    assert len(found) == len(rows)
    return found


def test_keys_last_over_loads(spark, feeds, scratch_dir):
    expected = expected_register(rows_of(feeds))
    fact = None
    for last in (40, 41, 120):
        loaded = Warehouse(spark, {name: df.filter(F.col("batch_id") <= last) for name, df in feeds.items()})
        found = register_of(load_with_lasting_keys(spark, loaded, scratch_dir))
        assert found == {k: v for k, v in expected.items() if v[1] is None or v[1] <= last}
        fact = loaded
    assert len(found) == len(expected)

    # The stored fact leads to the same members as the natural keys do.
    def stored(table):
        return spark.read.parquet(f"{scratch_dir}/{table}/version-000003")

    by_key = stored("fato_vendas").join(stored("dim_cliente").select("sk_cliente", "id_cliente"), "sk_cliente").join(
        stored("dim_produto").select("sk_produto", "id_produto"), "sk_produto").join(
        stored("dim_vendedor").select("sk_vendedor", "id_vendedor"), "sk_vendedor", "left").join(
        stored("dim_tempo").select(F.col("sk_data").alias("sk_data_pedido"), F.col("data").alias("data_pedido")), "sk_data_pedido").join(
        stored("dim_transporte").select("sk_transporte", "nome_transportadora"), "sk_transporte")
    columns = ["numero_pedido", "id_cliente", "id_produto", "id_vendedor", "data_pedido", "nome_transportadora", "valor_liquido"]
    plain = Warehouse(spark, fact.feeds, dense_keys=False).fact_natural.select(*columns)
    assert by_key.count() == plain.count() > 0
    assert by_key.select(*columns).exceptAll(plain).isEmpty()


def test_a_stopped_load_gives_no_keys(spark, feeds, scratch_dir, monkeypatch):
    from estrela.sources.tables import TableSet

    early = Warehouse(spark, {name: df.filter("batch_id <= 60") for name, df in feeds.items()})
    with monkeypatch.context() as patched:
        patched.setattr(TableSet, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            load_with_lasting_keys(spark, early, scratch_dir)
    found = register_of(load_with_lasting_keys(spark, early, scratch_dir))
    assert found == {k: v for k, v in expected_register(rows_of(feeds)).items() if v[1] is None or v[1] <= 60}


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_order_fact_counts_lines_and_deliveries_once(spark, feeds, scratch_dir):
    wh, raw = Warehouse(spark, feeds, dense_keys=False), rows_of(feeds)
    tables = [store_by_order(rows, f"{name}_{scratch_dir.rsplit('-', 1)[1]}", f"{scratch_dir}/{name}", 4)
              for name, rows in (("orders", wh.orders), ("order_lines", wh.items), ("order_deliveries", wh.deliveries))]
    lines, sent = defaultdict(list), defaultdict(list)
    for row in raw["itens_pedidos"]:
        if python_int(row["id_produto"]) is not None:
            lines[python_int(row["id_pedido"])].append(row)
    for row in raw["entregas"]:
        sent[python_int(row["id_pedido"])].append(row)
    expected = {}
    for order, head in current(raw["pedidos"], "id_pedido").items():
        days = [d for d in (python_date(r["data_entrega"]) for r in sent[order]) if d]
        expected[order] = (
            python_int(head["id_cliente"]), python_int(head["id_vendedor"]), python_date(head["data_pedido"]), python_decimal(head["valor_total"]),
            len(lines[order]), total(python_int((r["quantidade"] or "").replace(",", ".")) for r in lines[order]), total(map(net_amount, lines[order])),
            len(sent[order]), total(python_decimal(r["custo_frete"]) for r in sent[order]), min(days, default=None), max(days, default=None))
    found = order_fact(*tables)
    rows = found.collect()
    assert {r.id_pedido: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    assert sum(r.n_linhas * max(r.n_entregas, 1) for r in rows) == wh.order_line_base.count()

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = order_fact(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" in plan and "Exchange" not in plan
