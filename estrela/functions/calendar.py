"""Calendar attributes and age rules used by the warehouse dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from estrela.functions.parsing import col_of

# Portuguese month names, January to December.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]
# Portuguese weekday names, Sunday (1) to Saturday (7).
WEEKDAY_NAMES_PT = [
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira",
    "Quinta-feira", "Sexta-feira", "Sábado",
]
# English month names for the presentation calendar, January to December.
MONTH_NAMES_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Warehouse age bands: (key, description, lowest age, highest age or None).
AGE_BANDS = [
    (1, "Até 17 anos", 0, 17),
    (2, "18 a 24 anos", 18, 24),
    (3, "25 a 34 anos", 25, 34),
    (4, "35 a 44 anos", 35, 44),
    (5, "45 a 54 anos", 45, 54),
    (6, "55 a 64 anos", 55, 64),
    (7, "65 anos ou mais", 65, None),
]
# Presentation age groups: (key, description).
AGE_GROUPS = [
    (0, "não informada"),
    (1, "até 18 anos"),
    (2, "de 19 a 30 anos"),
    (3, "de 31 a 50 anos"),
    (4, "acima de 50 anos"),
]

WAREHOUSE_AS_OF = dt.date(2024, 12, 31)


def name_lookup(index: Column, names: list[str]) -> Column:
    """Map a 1-based index to a literal name list (NULL when out of range)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def week_of_year_sunday(d: str | Column) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday.

    2022-01-01 (a Saturday) is week 1, 2022-01-02 week 2, 2024-12-31 week 53.
    """
    d = col_of(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def completed_age(birth: str | Column, as_of: dt.date | Column) -> Column:
    """Completed years at ``as_of``: calendar-year difference, less one before the birthday.

    The birthday in ``as_of``'s year comes from ``add_months``, so 29 February
    counts as 28 February in other years. Future births give negative ages.
    """
    birth = col_of(birth)
    as_of = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    years = F.year(as_of) - F.year(birth)
    return (years - F.when(F.add_months(birth, years * 12) > as_of, 1).otherwise(0)).cast("int")


def age_band_key(age: str | Column) -> Column:
    """Key of the warehouse age band holding ``age``; NULL for NULL or negative ages."""
    age = col_of(age)
    expr = None
    for key, _, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, key) if expr is None else expr.when(cond, key)
    return expr.cast("int")


def age_group_key(birth: str | Column, today: dt.date | Column) -> Column:
    """Presentation age group from the calendar-year difference to ``today``.

    NULL birth date gives 0; a difference up to 18 (future births included) 1;
    19-30 gives 2; 31-50 gives 3; above 50 gives 4.
    """
    birth = col_of(birth)
    today = F.lit(today) if isinstance(today, dt.date) else today
    d = F.year(today) - F.year(birth)
    return (
        F.when(birth.isNull(), 0)
        .when(d <= 18, 1)
        .when(d <= 30, 2)
        .when(d <= 50, 3)
        .otherwise(4)
        .cast("int")
    )
