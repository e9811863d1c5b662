"""The parsing rules against a plain-Python statement of the same rules on random text."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from estrela.functions import parsing as p

ALPHABET = "0123456789 +-.,eE/\tx"


def python_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def python_decimal(s, precision=18, scale=2):
    if s is None:
        return None
    t = s.strip(" ").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    literal = Decimal(t)
    digits, exponent = len(literal.as_tuple().digits), literal.as_tuple().exponent
    if exponent > 0 and digits + exponent > 38:
        return None
    try:
        v = literal.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (precision - scale) else None


def python_date(s):
    if s is None:
        return None
    t = s.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def random_texts(n, seed):
    rng = random.Random(seed)
    out = [None, "", " "]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 9))))
        out.append(f"{rng.randint(0, 35)}/{rng.randint(0, 14)}/{rng.choice(['2024', '1999', '24', '0001'])}")
        out.append(f"{rng.choice(['', '-', '+'])}{rng.randint(0, 10**rng.randint(0, 12))}{rng.choice(['', ',5', '.05', ',005', 'e2'])}")
    return out


def test_parse_rules_match_plain_python(spark):
    texts = random_texts(1500, 11)
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", p.parse_int("s").alias("i"), p.parse_decimal("s", 18, 2).alias("d"), p.parse_date("s").alias("dt"))
    mismatches = []
    for row in df.collect():
        want = (python_int(row["s"]), python_decimal(row["s"]), python_date(row["s"]))
        got = (row["i"], row["d"], row["dt"])
        if got != want:
            mismatches.append((row["s"], got, want))
    assert not mismatches, mismatches[:5]
