"""The effect of spend in the next month: a known one is found again, and what months don't tell is null."""

from __future__ import annotations

import datetime as dt

import pytest

from spendwise.operators import carryover
from spendwise.sources import tables
from tests.builders import SPEND

CLEAN = "order_ts timestamp_ntz, gmv double, product_analytic_sub_category string"


def effects(spark, gmv, spend=SPEND):
    """Made-up lines with a month's GMV given by ``gmv`` from its spend and the one before, on two lines."""
    lines = [
        (dt.datetime(year, month, day), gmv(now, before) / 2, "HomeAudio")
        for (_, _, before), (year, month, now) in zip(spend, spend[1:]) for day in (3, 20)
    ]
    table = spark.createDataFrame(spend, tables.MONTHLY_SPEND_SCHEMA)
    months = carryover.monthly_gmv_and_spend(spark.createDataFrame(lines, CLEAN), table)
    return {r[0]: tuple(r)[1:] for r in carryover.spend_carryover(months).collect()}


def test_a_known_effect_is_found(spark):
    found = effects(spark, lambda now, before: 500 + 3 * now + 8 * before)
    assert found["HomeAudio"][:5] == pytest.approx((11, 500, 3, 8, 0), abs=1e-6) and found["HomeAudio"][5] > 100
    assert found["GamingAccessory"] == found["CameraAccessory"] == pytest.approx((11, 0, 0, 0, 0, 0))


def test_scales(spark):
    """Doubling GMV doubles everything; doubling spend halves what a crore brings."""
    gmv = lambda now, before: 500 + 3 * now + 8 * before + now**2 % 97
    plain = effects(spark, gmv)["HomeAudio"]
    assert effects(spark, lambda now, before: 2 * gmv(now, before))["HomeAudio"][1:] == pytest.approx([2 * v for v in plain[1:]])
    twice = [(y, m, 2 * s) for y, m, s in SPEND]
    halved = effects(spark, lambda now, before: gmv(now / 2, before / 2), twice)["HomeAudio"]
    assert halved == pytest.approx((*plain[:2], plain[2] / 2, plain[3] / 2, *plain[4:]))


def test_what_months_do_not_determine(spark):
    equal = [(y, m, 50.0) for y, m, _ in SPEND]
    assert effects(spark, lambda now, before: 700.0, equal)["HomeAudio"] == (11, None, None, None, pytest.approx(0, abs=1e-6), 0)
    assert effects(spark, lambda now, before: 700.0, SPEND[:2])["HomeAudio"] == (1, None, None, None, None, None)
    assert effects(spark, lambda now, before: 700.0, SPEND[:4])["HomeAudio"][0] == 3
