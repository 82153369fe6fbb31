"""Randomised checks of the parsers against a plain-Python statement of the rules.

All inputs are generated for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from spendwise.functions import text

WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"
NUMBER = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")


def python_decimal(s):
    if s is None:
        return None
    body = s.strip(WHITE_SPACE)
    if not NUMBER.fullmatch(body):
        return None
    value = float(body)
    return value if math.isfinite(value) else None


def python_timestamp(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S" if " " in s else "%Y-%m-%d")
    except ValueError:
        return None


def _random_numbers(rng, n):
    pieces = ["0", "1", "9", "12", "1299", ".", ",", "-", "+", "e", "E", "5", " ", "\xa0", "\t", " ", "a", "NaN", "inf"]
    out = []
    for _ in range(n):
        s = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))
        out.append(s)
    out += ["1e400", "-1e400", "1e-400", "00012", "+0.50", " 7 ", None]
    return out


def _random_dates(rng, n):
    out = []
    for _ in range(n):
        y, m, d = rng.randint(0, 2100), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        shape = rng.randint(0, 4)
        if shape == 0:
            out.append(f"{y:04d}-{m:02d}-{d:02d}")
        elif shape == 1:
            out.append(f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}")
        elif shape == 2:
            out.append(f"{d:02d}/{m:02d}/{y:04d} {h:02d}:{mi:02d}")
        elif shape == 3:
            out.append(f"{y}-{m}-{d}")
        else:
            out.append(f" {y:04d}-{m:02d}-{d:02d}")
    return out + ["2016-02-29 23:59:59", "2015-02-29", "0000-00-00 00:00:00", None]


def test_parse_decimal_matches_rules(spark):
    values = _random_numbers(random.Random(11), 600)
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", text.parse_decimal("v").alias("p")).collect()
    for r in rows:
        assert r.p == python_decimal(r.v), repr(r.v)


def test_parse_timestamp_matches_rules(spark):
    values = _random_dates(random.Random(5), 600)
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", text.parse_timestamp("v").alias("p")).collect()
    for r in rows:
        assert r.p == python_timestamp(r.v), repr(r.v)


def test_blank_to_null_matches_rules(spark):
    rng = random.Random(2)
    values = ["".join(rng.choice(WHITE_SPACE + "ab") for _ in range(rng.randint(0, 4))) for _ in range(400)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", text.blank_to_null("v").alias("p")).collect()
    for r in rows:
        expected = None if r.v.strip(WHITE_SPACE) == "" else r.v
        assert r.p == expected, repr(r.v)


def test_normal_form_matches_rules(spark):
    rng = random.Random(4)
    values = ["".join(rng.choice(WHITE_SPACE[:8] + "AbÉé x") for _ in range(rng.randint(0, 6))) for _ in range(400)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", text.normal_form(F.col("v")).alias("p")).collect()
    for r in rows:
        assert r.p == r.v.strip(WHITE_SPACE).lower(), repr(r.v)
