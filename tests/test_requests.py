"""Request validation, request features and the approximate reports.

Requests below are made up for the test; one breaks each rule.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendwise.plans import allocation, cleaning, requests
from tests.builders import write_tables

GOOD = ("r-good", dt.datetime(2016, 7, 1, 10), dt.date(2016, 1, 15), 1, 3, 2000.0, 7, 1, "Prepaid",
        "CameraTripod", "CameraAccessory", 100.0)


def _req(**changes):
    names = ["request_id", "received_at", "order_date", "Month", "sla", "product_mrp", "product_procurement_sla",
             "Special_day_holiday", "order_payment_type", "product_analytic_vertical",
             "product_analytic_sub_category", "Marketing_spend_in_CR"]
    row = dict(zip(names, GOOD))
    row.update(changes)
    return tuple(row[n] for n in names)


REQUESTS = [
    GOOD,
    _req(request_id="r-date", order_date=dt.date(2017, 1, 1)),
    _req(request_id="r-month", Month=13),
    _req(request_id="r-sla", sla=0),
    _req(request_id="r-mrp", product_mrp=-1.0),
    _req(request_id="r-proc", product_procurement_sla=-1),
    _req(request_id="r-special", Special_day_holiday=2),
    _req(request_id="r-pay", order_payment_type="Card"),
    _req(request_id="r-sub", product_analytic_sub_category=" HomeAudio"),
    _req(request_id="r-spend", Marketing_spend_in_CR=None),
    _req(request_id="r-many", order_date=None, Month=None, order_payment_type="prepaid"),
]


@pytest.fixture()
def request_dir(spark, tables_dir):
    lines = [
        {"product_analytic_vertical": "CameraTripod"},
        {"product_analytic_vertical": "CameraTripod", "gmv": "200"},
        {"product_analytic_vertical": "Speaker", "product_analytic_sub_category": "HomeAudio", "gmv": "300"},
        {"product_analytic_vertical": None, "gmv": "400"},
        {"product_analytic_vertical": "GamePad", "order_payment_type": "COD", "gmv": "500",
         "product_analytic_sub_category": "GamingAccessory"},
    ]
    return write_tables(spark, tables_dir, lines, requests=REQUESTS)


def test_validation_rules(spark, request_dir):
    got = {r.request_id: (r.violations, r.is_valid) for r in requests.validate_requests(spark, request_dir).collect()}
    assert got["r-good"] == ([], True)
    expected_single = {
        "r-date": "order_date", "r-month": "Month", "r-sla": "sla", "r-mrp": "product_mrp",
        "r-proc": "product_procurement_sla", "r-special": "Special_day_holiday", "r-pay": "payment_type",
        "r-sub": "product_analytic_sub_category", "r-spend": "Marketing_spend_in_CR",
    }
    for rid, rule in expected_single.items():
        assert got[rid] == ([rule], False)
    assert got["r-many"] == (["order_date", "Month", "payment_type"], False)


def test_request_features_of_the_example(spark, request_dir):
    feats = {r.request_id: r for r in requests.prepare_request_features(spark, request_dir).collect()}
    good = feats["r-good"]
    assert (good.Month, good.sla, good.product_mrp, good.product_procurement_sla, good.Special_day_holiday) == (
        1, 3, 2000.0, 7, 1)
    assert good.daily_proportional_investment_in_CR == pytest.approx(100 / 31)
    assert (good.Prepaid, good.GamingAccessory, good.HomeAudio) == (1, 0, 0)
    assert good.product_analytic_vertical_encoded == pytest.approx(2 / 4)
    assert feats["r-pay"].Prepaid == 0 and feats["r-many"].Prepaid == 0
    assert feats["r-many"].daily_proportional_investment_in_CR is None
    assert feats["r-sub"].HomeAudio == 0 and feats["r-sub"].GamingAccessory == 0


def test_unseen_levels(spark, request_dir):
    got = {(r.field, r.value): r.requests for r in requests.unseen_request_levels(spark, request_dir).collect()}
    assert got == {
        ("payment_type", "Card"): 1,
        ("payment_type", "prepaid"): 1,
        ("product_analytic_sub_category", " HomeAudio"): 1,
    }


def test_vertical_frequency_drift_sums(spark, sf001):
    rows = requests.vertical_frequency_drift(spark, sf001).collect()
    assert sum(r.train_frequency for r in rows) == pytest.approx(1.0)
    assert sum(r.request_frequency for r in rows) == pytest.approx(1.0)


def test_gmv_quantiles_within_rank_error(spark, sf001):
    clean = cleaning.clean_order_lines(spark, sf001)
    values = {}
    for r in clean.select("product_analytic_sub_category", "gmv").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in allocation.gmv_quantiles(spark, sf001).collect():
        v = values[r.product_analytic_sub_category]
        n = len(v)
        assert r.lines == n
        assert r.gmv_quantile in v
        smaller = sum(1 for x in v if x < r.gmv_quantile)
        not_larger = sum(1 for x in v if x <= r.gmv_quantile)
        assert smaller <= (r.q + 0.01) * n and not_larger >= (r.q - 0.01) * n


def test_approx_customers_within_five_percent(spark, sf001):
    from spendwise.functions import text
    from spendwise.operators import cleaning as ops
    from spendwise.sources import tables

    raw = tables.read_order_lines(spark, sf001).where(ops.passes_row_checks())
    ts = text.parse_timestamp("order_date")
    exact = {
        (r[0], r[1], r[2]): (r[3], r[4])
        for r in raw.groupBy(F.year(ts), F.month(ts), "product_analytic_sub_category")
        .agg(F.count(F.lit(1)), F.countDistinct("cust_id"))
        .collect()
    }
    for r in allocation.approx_monthly_customers(spark, sf001).collect():
        lines, customers = exact[(r.Year, r.Month, r.product_analytic_sub_category)]
        assert r.lines == lines
        assert abs(r.customers_approx - customers) <= 0.05 * customers


def test_spend_table_rules(spark, tables_dir):
    """Made-up spend rows: a duplicate month, a null month, month 13, NaN, infinite and negative spend."""
    spend = [
        (2015, 7, 17.1), (2015, 8, 5.1), (2015, 8, 6.0), (2015, None, 1.0), (2015, 13, 2.0),
        (2016, 1, float("nan")), (2016, 2, float("inf")), (2016, 3, -1.0), (2016, 4, None), (2016, 5, 0.0),
    ]
    folder = write_tables(spark, tables_dir, [{}], spend=spend)
    got = sorted(
        ((r.Year, r.Month, r.problems, r.is_valid) for r in allocation.validate_spend_table(spark, folder).collect()),
        key=lambda x: (x[0], x[1] or 0, str(x[2])),
    )
    assert got == [
        (2015, None, ["year_month"], False),
        (2015, 7, [], True),
        (2015, 8, ["duplicate"], False),
        (2015, 8, ["duplicate"], False),
        (2015, 13, ["year_month"], False),
        (2016, 1, ["spend"], False),
        (2016, 2, ["spend"], False),
        (2016, 3, ["spend"], False),
        (2016, 4, ["spend"], False),
        (2016, 5, [], True),
    ]
