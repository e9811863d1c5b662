"""The sales fact in plain Python, row by row, to compare the Spark plans with."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.test_parsing_brute_force import python_date, python_decimal, python_int


def rows_of(feeds):
    """The rows of each feed as dictionaries, with `day`, their load date."""
    return {name: [{**r.asDict(), "day": r["loaded_at"].date()} for r in df.collect()] for name, df in feeds.items()}


def _order(row):
    return (row["batch_id"], *[(v is not None, v) for k, v in row.items() if k not in ("batch_id", "day")])


def current(rows, key):
    """The latest row of each integer id."""
    found = {}
    for row in rows:
        k = python_int(row[key])
        if k is not None and (k not in found or _order(row) > _order(found[k])):
            found[k] = row
    return found


def net_amount(line):
    quantity = python_int((line["quantidade"] or "").replace(",", "."))
    price, rate = python_decimal(line["preco_unitario"]), python_decimal(line["desconto"], 10, 4) or Decimal(0)
    if quantity is None or price is None:
        return None
    return (quantity * price * (1 - rate)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def line_outcomes(raw):
    """(line, outcome, its current order, fact rows) of every raw order line."""
    orders, customers, products = current(raw["pedidos"], "id_pedido"), current(raw["clientes"], "id_cliente"), current(raw["produtos"], "id_produto")
    deliveries = Counter(python_int(r["id_pedido"]) for r in raw["entregas"])
    for line in raw["itens_pedidos"]:
        order, product = python_int(line["id_pedido"]), python_int(line["id_produto"])
        head = orders.get(order)
        if order is None or product is None:
            outcome = "bad_id"
        elif head is None:
            outcome = "no_order"
        elif python_int(head["id_cliente"]) not in customers:
            outcome = "no_customer"
        elif product not in products:
            outcome = "no_product"
        elif python_date(head["data_pedido"]) is None:
            outcome = "no_date"
        else:
            outcome = "incomplete" if net_amount(line) is None else "loaded"
        yield line, outcome, head, max(deliveries[order], 1) if outcome in ("incomplete", "loaded") else 0


def month_end(day):
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


def by_closing(raw):
    """{(closing, order month): (net sales, orders)}, the fact built anew for each month-end."""
    days = sorted(row["day"] for rows in raw.values() for row in rows)
    closing, found = month_end(days[0]), {}
    while closing <= month_end(days[-1]):
        known = {name: [row for row in rows if row["day"] <= closing] for name, rows in raw.items()}
        sums, orders = defaultdict(Decimal), defaultdict(set)
        for line, _, head, n in line_outcomes(known):
            if n:
                month = python_date(head["data_pedido"]).replace(day=1)
                sums[month] += n * (net_amount(line) or 0)
                orders[month].add(python_int(head["id_pedido"]))
        found |= {(closing, month): (sums[month], len(orders[month])) for month in orders}
        closing = month_end(closing + dt.timedelta(days=1))
    return found
