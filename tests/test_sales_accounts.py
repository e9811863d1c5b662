"""Histories, closings, line accounts and double customers against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from estrela.operators.identity import duplicate_customers, letters_and_digits
from estrela.operators.restatements import sales_restatements
from estrela.plans.history import customer_versions, load_history
from estrela.plans.reconciliation import reconcile_lines
from estrela.plans.warehouse import Warehouse
from estrela.sources.feeds import WAREHOUSE_FEEDS, feed_schema, read_feeds
from tests.plain_sales import by_closing, current, line_outcomes, net_amount, rows_of
from tests.test_parsing_brute_force import python_date, python_decimal, python_int

UTC = dt.timezone.utc


def loaded(day):
    return dt.datetime.combine(day, dt.time(3), UTC)


def invented_feeds(spark):
    """Made-up feeds in which every order line problem occurs and rows are sent again over five months."""
    random.seed(8)
    start = dt.date(2024, 1, 20)

    def some(*values):
        return random.choice(values)

    def rows(name, n, make):
        out = []
        for _ in range(n):
            batch = random.randint(1, 120)
            row = (*make(batch), batch, loaded(start + dt.timedelta(days=batch)))
            out += [row] * some(1, 1, 1, 2)
        return spark.createDataFrame(out, feed_schema(name))

    def number(highest):
        return some(str(random.randint(1, highest)), f"0{random.randint(1, highest)}", f" {random.randint(1, highest)} ", some(None, "x1", "7.0"))

    def day(batch):
        return some((start + dt.timedelta(days=batch - random.randint(-3, 60))).strftime("%d/%m/%Y"), None if random.random() < 0.2 else "5/3/2024")

    return {
        "clientes": rows("clientes", 60, lambda b: (number(12), some("Ana", " ana", "Rui"), "1/2/2000", "F", number(5))),
        "cidades": rows("cidades", 9, lambda b: (number(4), "Lugar", "SP")),
        "produtos": rows("produtos", 60, lambda b: (number(9), "Coisa", "c", "m", some("1,50", "2", "R$ 3", None))),
        "lojas": rows("lojas", 9, lambda b: (number(4), "Loja", number(4), "G")),
        "vendedores": rows("vendedores", 30, lambda b: (number(6), "Vera", number(5))),
        "pedidos": rows("pedidos", 200, lambda b: (number(60), number(14), number(8), day(b), "1")),
        "itens_pedidos": rows("itens_pedidos", 500, lambda b: (number(66), number(11), some("1", "2", "3", "2,0", None), some("4,99", "10", "x"), some("0,1", None))),
        "entregas": rows("entregas", 90, lambda b: ("1", number(60), day(b), "101 x", "3")),
    }


@pytest.fixture(scope="module", params=["invented", "delivered"])
def feeds(request, spark, data_root):
    made = invented_feeds(spark) if request.param == "invented" else read_feeds(spark, os.path.join(data_root, "sf0.001"), WAREHOUSE_FEEDS)
    return made, rows_of(made)


def _in_force(rows, key, number, day):
    sent = [r for r in rows if number is not None and python_int(r[key]) == number]
    known = [r for r in sent if r["day"] <= day]
    batch = max(r["batch_id"] for r in known) if known else min((r["batch_id"] for r in sent), default=None)
    return [r for r in sent if r["batch_id"] == batch] or [None]


def test_sales_keep_the_versions_of_their_day(spark, feeds, scratch_dir):
    lazy, raw = feeds
    expected = Counter()
    by_id = {feed: defaultdict(list) for feed in ("clientes", "produtos", "vendedores")}
    for feed, key in (("clientes", "id_cliente"), ("produtos", "id_produto"), ("vendedores", "id_vendedor")):
        for row in raw[feed]:
            by_id[feed][python_int(row[key])].append(row)

    def versions(feed, key, number, day, column, parse):
        return {None if r is None else parse(r[column]) for r in _in_force(by_id[feed][number], key, number, day)}

    choices = {}
    for line, _, head, n in line_outcomes(raw):
        if n:
            day, client, seller = python_date(head["data_pedido"]), python_int(head["id_cliente"]), python_int(head["id_vendedor"])
            product = python_int(line["id_produto"])
            row = (python_int(head["id_pedido"]), client, product, seller, day, python_int((line["quantidade"] or "").replace(",", ".")), net_amount(line))
            expected[row] += n
            choices[row] = (versions("clientes", "id_cliente", client, day, "id_cidade", python_int),
                            versions("produtos", "id_produto", product, day, "preco_unitario", python_decimal),
                            versions("vendedores", "id_vendedor", seller, day, "id_loja", python_int))
    found = [tuple(r) for r in load_history(spark, Warehouse(spark, lazy, dense_keys=False), scratch_dir).collect()]
    assert Counter(r[:7] for r in found) == expected
    # Two different rows of one id in one batch leave the choice open.
    assert all(value in allowed for r in found for value, allowed in zip(r[7:], choices[r[:7]]))
    for table in ("hist_cliente", "hist_produto", "hist_vendedor"):
        assert spark.read.parquet(f"{scratch_dir}/{table}/version-000001").count() > 0


def test_rows_sent_again_unchanged_start_no_version(spark):
    days = [dt.date(2024, 1, d) for d in (1, 5, 9, 12)]
    sent = [("7", "ana", "1/2/2000", "F", "1"), ("07", " ANA ", "01/02/2000", "f", "01"), ("7", "ana", "1/2/2000", "F", "2"), ("7", "ana", "1/2/2000", "F", "1")]
    rows = [(*row, i, loaded(day)) for i, (row, day) in enumerate(zip(sent, days))]
    found = customer_versions(spark.createDataFrame(rows, feed_schema("clientes"))).orderBy(F.col("valido_desde").asc_nulls_first()).collect()
    assert [(r.id_cidade, r.valido_desde, r.valido_ate) for r in found] == [
        (1, None, dt.date(2024, 1, 8)), (2, dt.date(2024, 1, 9), dt.date(2024, 1, 11)), (1, dt.date(2024, 1, 12), None)]


def test_closings_equal_the_fact_built_anew_for_each(feeds):
    lazy, raw = feeds
    found = {(r.fechamento, r.mes_pedido): r for r in sales_restatements(lazy).collect()}
    expected = by_closing(raw)
    assert {k: (r.valor_liquido, r.n_pedidos) for k, r in found.items()} == expected
    for (closing, month), r in found.items():
        before = expected.get((closing.replace(day=1) - dt.timedelta(days=1), month))
        assert r.variacao == (None if before is None else r.valor_liquido - before[0])


def test_every_line_is_accounted_for(spark, feeds, scratch_dir):
    lazy, raw = feeds
    lines, facts, nets = Counter(), Counter(), {}
    for line, outcome, _, n in line_outcomes(raw):
        key = (line["batch_id"], outcome)
        lines[key] += 1
        facts[key] += n
        net = net_amount(line)
        nets[key] = nets.get(key) if net is None else (nets.get(key) or 0) + net
    warehouse = Warehouse(spark, lazy, dense_keys=False)
    found = reconcile_lines(warehouse, f"{scratch_dir}/lines").collect()
    assert {(r.batch_id, r.outcome): (r.n_lines, r.n_fact_rows, r.valor_liquido) for r in found} == {k: (lines[k], facts[k], nets[k]) for k in lines}
    assert sum(r.n_lines for r in found) == len(raw["itens_pedidos"]) and sum(r.n_fact_rows for r in found) == warehouse.fact_wide.count()
    lost = spark.read.parquet(f"{scratch_dir}/lines").where("outcome = 'bad_id'").select("id_pedido", "id_produto").collect()
    assert Counter(map(tuple, lost)) == Counter(
        (line["id_pedido"], line["id_produto"]) for line, outcome, *_ in line_outcomes(raw) if outcome == "bad_id")


def _one_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_double_customers_equal_all_pairs(spark):
    random.seed(6)
    names = ["".join(random.choice("ABÁç -1") for _ in range(random.randint(0, 7))) for _ in range(500)] + ["JOÃO D''ÁVILA ", "joao davila", None, "x" * 2500, "x" * 2501]
    # Two thirds of these made-up customers share one birth date.
    born = [dt.date(1990, 1, 1) if i % 3 else random.choice([None, dt.date(1991, 1, 1), dt.date(1992, 2, 2)]) for i in range(len(names))]
    born[500:] = [dt.date(1980, 5, 5)] * 5
    rows = [(i, n, b) for i, (n, b) in enumerate(zip(names, born))]
    plain = {i: letters_and_digits(n) for i, n, b in rows if n and b and letters_and_digits(n)}
    group = {i: i for i in plain}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in plain:
        for j in plain:
            if i < j and born[i] == born[j] and _one_apart(plain[i], plain[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    sizes = Counter(root(i) for i in plain)
    found = duplicate_customers(spark.createDataFrame(rows, "id_cliente int, nome string, data_nascimento date")).collect()
    assert {r.id_cliente: (r.id_pessoa, r.n_ids) for r in found} == {i: (root(i), sizes[root(i)]) for i in plain if sizes[root(i)] > 1}
    assert 5 < len({r.id_pessoa for r in found}) and any(r.id_pessoa == 500 for r in found)
