"""Parsing, calendar and age rules on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estrela.functions import calendar as cal
from estrela.functions import parsing as p


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("007", 7), (" 7 ", 7), ("+7", 7), ("-3", -3), ("7\t", None), ("x7", None), ("7.0", None),
    ("", None), ("   ", None), (None, None), ("2147483648", None), ("7\n", None),
])
def test_integer_rule(spark, text, expected):
    assert one(spark, p.parse_int("s"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2", 2), (" 3 ", 3), ("2,0", None), ("-1", -1), ("0", 0), ("2.5", None), (None, None),
])
def test_quantity_rule(spark, text, expected):
    assert one(spark, p.parse_quantity("s"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1234,56", Decimal("1234.56")), ("1,005", Decimal("1.01")), ("1.234,56", None), ("R$ 12,00", None),
    (" 12 ", Decimal("12.00")), ("1e2", Decimal("100.00")), ("-0,005", Decimal("-0.01")), ("", None),
    ("5.", Decimal("5.00")), (".5", Decimal("0.50")), ("1 234", None),
])
def test_decimal_rule(spark, text, expected):
    assert one(spark, p.parse_decimal("s", 18, 2), text) == expected


def test_rate_keeps_four_places(spark):
    assert one(spark, p.parse_decimal("s", 10, 4), "0,075") == Decimal("0.0750")
    assert one(spark, p.parse_decimal("s", 10, 4), "10%") is None


@pytest.mark.parametrize("text,expected", [
    ("01/02/2024", dt.date(2024, 2, 1)), ("1/2/2024", dt.date(2024, 2, 1)), (" 9/12/2023 ", dt.date(2023, 12, 9)),
    ("31/02/2024", None), ("2024-02-01", None), ("01/02/24", None), ("29/02/2023", None),
    ("29/02/2024", dt.date(2024, 2, 29)), ("", None), (None, None),
])
def test_date_rule(spark, text, expected):
    assert one(spark, p.parse_date("s"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("ana MARIA", "Ana maria"), ("online", "Online"), ("  joão  ", "João"), (None, ""), ("   ", ""),
])
def test_sentence_case(spark, text, expected):
    assert one(spark, p.sentence_case("s"), text) == expected


def test_row_text_writes_null_as_empty(spark):
    df = spark.createDataFrame([("1", None, "x;y")], "a string, b string, c string")
    assert df.select(p.row_text(["a", "b", "c"])).first()[0] == "1;;x;y"


@pytest.mark.parametrize("day,week", [
    (dt.date(2022, 1, 1), 1), (dt.date(2022, 1, 2), 2), (dt.date(2024, 12, 31), 53), (dt.date(2000, 12, 31), 54),
])
def test_week_starts_on_sunday(spark, day, week):
    assert one(spark, cal.week_of_year_sunday("d"), day, "d date") == week


def test_week_rule_against_brute_force(spark):
    days = [dt.date(1990, 1, 1) + dt.timedelta(days=i) for i in range(0, 365 * 12, 5)]
    rows = spark.createDataFrame([(d,) for d in days], "d date").select("d", cal.week_of_year_sunday("d")).collect()
    for d, week in rows:
        jan1 = dt.date(d.year, 1, 1)
        # brute force: one more week for every Sunday after 1 January up to d
        starts = sum(1 for i in range(1, (d - jan1).days + 1) if (jan1 + dt.timedelta(days=i)).weekday() == 6)
        expected = 1 + starts
        assert week == expected, d


@pytest.mark.parametrize("birth,as_of,age", [
    (dt.date(2000, 7, 1), dt.date(2024, 6, 30), 23), (dt.date(2000, 7, 1), dt.date(2024, 7, 1), 24),
    (dt.date(2000, 2, 29), dt.date(2023, 2, 28), 23), (dt.date(2030, 1, 1), dt.date(2024, 12, 31), -6),
    (None, dt.date(2024, 12, 31), None),
])
def test_completed_age(spark, birth, as_of, age):
    assert one(spark, cal.completed_age("b", as_of), birth, "b date") == age


@pytest.mark.parametrize("age,band", [(17, 1), (18, 2), (24, 2), (64, 6), (65, 7), (120, 7), (-1, None), (None, None)])
def test_age_band(spark, age, band):
    assert one(spark, cal.age_band_key("a"), age, "a int") == band


@pytest.mark.parametrize("years,group", [(18, 1), (19, 2), (30, 2), (31, 3), (50, 3), (51, 4), (-1, 1)])
def test_age_group_by_year_difference(spark, years, group):
    today = dt.date(2025, 6, 15)
    birth = dt.date(2025 - years, 12, 31)
    assert one(spark, cal.age_group_key("b", today), birth, "b date") == group
    assert one(spark, cal.age_group_key("b", today), None, "b date") == 0


def test_utc_load_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert df.select(p.utc_load_date("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.select(F.lit(1)).count() == 1
