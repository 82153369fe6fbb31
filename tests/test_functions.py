"""Text parsing and calendar expressions on made-up odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendwise.functions import calendar as cal
from spendwise.functions import text


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_to_null_unicode_white_space(spark):
    values = ["", " ", "\t", " ", " 　", "COD ", "HomeAudio ", "x", None]
    assert _eval(spark, values, text.blank_to_null) == [None, None, None, None, None, "COD ", "HomeAudio ", "x", None]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1299", 1299.0), ("1299.0", 1299.0), ("1299.00", 1299.0), ("1299.5", 1299.5), (" 12 ", 12.0),
        (" 12 ", 12.0), ("-5.5", -5.5), ("+3", 3.0), ("1e3", 1000.0), ("0", 0.0),
        ("1,299", None), (".5", None), ("5.", None), ("NaN", None), ("Infinity", None), ("-inf", None), ("1e999", None), ("n/a", None),
        ("\\N", None), ("", None), (" ", None), ("oops", None), ("-", None), (None, None),
    ],
)
def test_parse_decimal(spark, raw, expected):
    assert _eval(spark, [raw], text.parse_decimal) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2016-01-15 10:00:00", dt.datetime(2016, 1, 15, 10, 0, 0)),
        ("2016-01-15", dt.datetime(2016, 1, 15)),
        ("2016-02-29 23:59:59", dt.datetime(2016, 2, 29, 23, 59, 59)),
        ("2016-02-30", None), ("2015-02-29 10:00:00", None), ("0000-00-00 00:00:00", None), ("2016-13-01", None),
        ("31/12/2015 10:00", None), ("2016-01-01 24:00:00", None), ("2016-1-5", None), (" 2016-01-15", None),
        ("2016-01-15T10:00:00", None), ("0000-05-10", None), ("\\N", None), ("", None), ("not-a-date", None), (None, None),
    ],
)
def test_parse_timestamp(spark, raw, expected):
    assert _eval(spark, [raw], text.parse_timestamp) == [expected]


def test_days_in_month_and_payday(spark):
    days = [dt.date(2016, 2, 10), dt.date(2015, 2, 10), dt.date(2015, 12, 1), dt.date(2016, 6, 15), None]
    assert _eval(spark, days, cal.days_in_month, "date") == [29, 28, 31, 30, None]
    assert _eval(spark, days, cal.is_payday, "date") == [0, 0, 1, 1, None]


def test_normal_form(spark):
    values = [" SpeakerDock ", "speakerdock", "Speaker Dock"]
    assert _eval(spark, values, text.normal_form) == ["speakerdock", "speakerdock", "speaker dock"]
