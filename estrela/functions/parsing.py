"""Lenient parsing of the feeds' dirty text into typed values.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they run inside whole-stage code generation on the executors.

Rules shared by every job:

* trim removes leading and trailing spaces (U+0020) only; tabs stay;
* integer: optional sign and ASCII digits, within ``int`` range, else NULL;
* decimal: trim, every ``,`` becomes ``.``, then a plain number (optional sign,
  digits with at most one ``.``, optional exponent) rounded half away from zero
  to the target scale, else NULL; a literal whose digits and positive
  exponent span more than 38 places (``0E701325``) is NULL as well, while a
  large negative exponent just rounds to zero;
* date: day-first ``d/M/yyyy`` with a four-digit year and a real calendar day,
  else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that numbers may not hold. Casts check how the others are put together,
# but also take whitespace, other scripts' digits and, for integers, fractions.
NOT_INTEGER = r"[^0-9+-]"
NOT_DECIMAL = r"[^0-9.eE+-]"
# \z anchors at the very end so a trailing line break does not slip through as it would with $.
DAY_FIRST_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_DATE_FORMAT = "d/M/yyyy"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces (Spark's ``trim`` keeps tabs)."""
    return F.trim(col_of(c))


def comma_to_point(c: str | Column) -> Column:
    """Trim, then turn every decimal comma into a point."""
    return F.replace(trim_spaces(c), F.lit(","), F.lit("."))


def parse_int(c: str | Column) -> Column:
    """Integer rule: '007' and ' 7 ' give 7; '7.0', 'x7', blank and overflow give NULL."""
    t = trim_spaces(c)
    return F.when(~t.rlike(NOT_INTEGER), t.try_cast("int"))


def parse_quantity(c: str | Column) -> Column:
    """Quantities pass the decimal comma replacement, then the integer rule ('2,0' is NULL)."""
    t = comma_to_point(c)
    return F.when(~t.rlike(NOT_INTEGER), t.try_cast("int"))


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal rule: '1234,56' gives 1234.56, '1,005' gives 1.01, '1.234,56' and 'R$ 5' give NULL."""
    t = comma_to_point(c)
    return F.when(~t.rlike(NOT_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: str | Column) -> Column:
    """Day-first date rule: '1/2/2024' is 2024-02-01; ISO text, 'dd/MM/yy' and 31/02 are NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(DAY_FIRST_DATE_TEXT), F.try_to_date(t, DAY_FIRST_DATE_FORMAT))


def is_present(c: str | Column) -> Column:
    """True when a value is neither NULL nor blank after trimming spaces."""
    return col_of(c).isNotNull() & (trim_spaces(c) != "")


def row_text(columns: list[str]) -> Column:
    """The raw fields joined by ';' in column order, NULL written as an empty field."""
    return F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def sentence_case(c: str | Column) -> Column:
    """Trim, upper-case the first character and lower-case the rest; NULL or blank give ''."""
    t = trim_spaces(c)
    cased = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    return F.coalesce(cased, F.lit(""))


def utc_load_date(c: str | Column) -> Column:
    """Calendar date (UTC) of a load timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / 86400).cast("int"))
