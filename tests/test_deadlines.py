"""Deadline alerts from streams against a day-by-day count in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from estrela.sources.feeds import feed_schema
from estrela.streaming.deadlines import deadline_alerts, maintain_deadlines
from tests.plain_sales import rows_of
from tests.test_parsing_brute_force import python_date, python_int
from tests.test_sales_accounts import invented_feeds, loaded

DAY = dt.timedelta(days=1)


def expected_alerts(raw, max_days):
    last = max(r["day"] for rows in raw.values() for r in rows)
    heads, delivered = defaultdict(list), {}
    for r in raw["pedidos"]:
        heads[python_int(r["id_pedido"])].append(r)
    for r in raw["entregas"]:
        if python_date(r["data_entrega"]):
            order = python_int(r["id_pedido"])
            delivered[order] = min(r["day"], delivered.get(order, r["day"]))
    heads.pop(None, None)
    found = set()
    for order, rows in heads.items():
        day, since = min(r["day"] for r in rows), None
        while day <= last:
            known = max((r for r in rows if r["day"] <= day), key=lambda r: r["batch_id"])
            date = python_date(known["data_pedido"])
            overdue = date is not None and (day - date).days > max_days and delivered.get(order, last + DAY) > day
            if overdue and since is None:
                since = day
            if not overdue and since is not None:
                found.add((order, since, day))
                since = None
            day += DAY
        if since is not None:
            found.add((order, since, None))
    return found


def alerts(spark, feeds, root, spans, max_days=20):
    for first, last in spans:
        for name, df in feeds.items():
            df.filter(F.col("batch_id").between(first, last)).repartitionByRange(2, "batch_id").write.mode("append").parquet(f"{root}/{name}")
        maintain_deadlines(spark, f"{root}/pedidos", f"{root}/entregas", f"{root}/state")
    rows = deadline_alerts(spark, f"{root}/state", max_days).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def test_alerts_equal_a_daily_count_after_restarts(spark, scratch_dir):
    made = invented_feeds(spark)
    # Of two different rows of an order in one batch either may count, so the test keeps one.
    feeds = {"pedidos": made["pedidos"].dropDuplicates(["batch_id"]).persist(), "entregas": made["entregas"].persist()}
    expected = expected_alerts(rows_of(feeds), 20)
    assert {e[2] is None for e in expected} == {True, False}
    assert alerts(spark, feeds, f"{scratch_dir}/restarted", [(0, 50), (51, 120)]) == expected


def test_a_late_delivery_withdraws_and_the_clock_raises(spark, scratch_dir):
    def rows(name, *made):
        return spark.createDataFrame([(*row, i, loaded(day)) for i, (row, day) in enumerate(made)], feed_schema(name))

    def march(day):
        return dt.date(2024, 3, day)

    # Made up: order 1 is delivered late, order 2 never; a delivery without an order id moves the clock on.
    feeds = {"pedidos": rows("pedidos", (("1", "1", "1", "01/03/2024", "5"), march(1)), (("2", "1", "1", "09/03/2024", "5"), march(9))),
             "entregas": rows("entregas", (("1", "1", "24/03/2024", "x", "1"), march(25)), (("2", None, None, "x", "1"), march(30)))}
    assert alerts(spark, feeds, scratch_dir, [(0, 9)]) == {(1, march(22), march(25)), (2, march(30), None)}
