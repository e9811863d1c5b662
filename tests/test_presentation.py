"""Type 1 upserts and the natural-key presentation layer."""

from __future__ import annotations

import datetime as dt

import pytest

from estrela.operators import upsert as up
from estrela.operators.quality import PublishBlocked, assert_unique
from tests.feeds import feed, worked_example


def rows(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_scd1_example(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    merged = up.scd1_upsert(target, source, ["k"])
    assert rows(merged, "k") == {1: (1, "a"), 2: (2, None), 3: (3, "c")}
    assert rows(up.scd1_upsert(merged, source, ["k"]), "k") == rows(merged, "k")
    assert rows(up.scd1_upsert(None, source, ["k"]), "k") == rows(source, "k")


def test_duplicate_source_keys_are_refused(spark):
    source = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(PublishBlocked):
        assert_unique(source, ["k"], "source")


def test_carrier_keys_and_status(spark):
    dels = feed(spark, "entregas", [("1", "1", None, "101 Rapido", None), ("2", "1", None, "Rapido", None),
                                    ("3", "1", None, "102 A", None), ("4", "1", None, "102 B", None),
                                    ("5", "1", None, " 101 x", None), ("6", "1", None, None, None)])
    got = {r["nome_transportadora"]: (r["id_transportadora"], r["status"]) for r in up.carrier_keys(dels).collect()}
    assert got == {"101 Rapido": (101, "ok"), "Rapido": (None, "not_numeric"), "102 A": (102, "duplicate_key"),
                   "102 B": (102, "duplicate_key"), " 101 x": (10, "ok")}


def test_calendar_keeps_dates_of_deliveries_with_a_bad_order_id(spark):
    from estrela.operators.upsert import RawTables, date_source
    from tests.feeds import feed, worked_example

    feeds = worked_example(spark)
    feeds["entregas"] = feed(spark, "entregas", [("1", "x7", "31/08/2022", "rapido", "1")])
    assert sorted(str(r[0]) for r in date_source(RawTables(feeds)).select("id_data").collect()) == ["2022-08-31", "2024-03-10"]
