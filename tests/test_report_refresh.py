"""The refreshed monthly report against one built anew after every batch."""

from __future__ import annotations

from collections import defaultdict

from estrela.operators.dimensions import REGION_STATES, UNKNOWN_REGION
from estrela.plans.report_refresh import refresh_report
from tests.plain_sales import current, line_outcomes, net_amount
from tests.test_parsing_brute_force import python_date, python_int
from tests.test_sales_accounts import invented_feeds

REGION = {uf: region for region, states in REGION_STATES.items() for uf in states}


def plain_report(raw):
    customers, cities = current(raw["clientes"], "id_cliente"), current(raw["cidades"], "id_cidade")
    figures, orders = defaultdict(lambda: [0, 0, 0]), defaultdict(set)
    for line, _, head, n in line_outcomes(raw):
        if n:
            day, city = python_date(head["data_pedido"]), cities.get(python_int(customers[python_int(head["id_cliente"])]["id_cidade"]))
            row = (day.year, day.month, None if city is None else REGION.get(city["uf"].strip(" ").upper(), UNKNOWN_REGION))
            gross = net_amount({**line, "desconto": None})
            for i, value in enumerate((gross, net_amount(line), 1)):
                figures[row][i] += n * (value or 0)
            orders[row].add(python_int(head["id_pedido"]))
    return {row: (*f, len(orders[row])) for row, f in figures.items()}


def test_empty_feeds_give_an_empty_report(spark, scratch_dir):
    feeds = {name: df.limit(0) for name, df in invented_feeds(spark).items()}
    assert refresh_report(spark, feeds, scratch_dir).count() == refresh_report(spark, feeds, scratch_dir).count() == 0
