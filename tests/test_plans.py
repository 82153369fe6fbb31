"""Physical-plan checks: built-in expressions only, broadcasts where bounded, pushdown."""

from __future__ import annotations

import pytest

from spendwise.plans import allocation, cleaning, model, requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    cleaning.clean_order_lines, cleaning.quarantine_order_lines, cleaning.flag_special_days,
    cleaning.order_line_quality_report, allocation.allocate_spend, allocation.attach_daily_spend,
    allocation.top_verticals_by_gmv, allocation.daily_gmv_series, requests.prepare_request_features,
    requests.validate_requests, requests.request_spend_consistency, model.prepare_training_features,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize(
    "job",
    [allocation.allocate_spend, allocation.attach_daily_spend, cleaning.flag_special_days,
     requests.request_spend_consistency, model.prepare_training_features],
    ids=lambda j: j.__name__,
)
def test_lookups_are_broadcast(spark, sf001, job):
    assert "BroadcastHashJoin" in _plan(job(spark, sf001))


def test_subcategory_filter_reaches_the_scan(spark, sf001):
    plan = cleaning.clean_order_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(product_analytic_sub_category" in plan
    assert "fsn_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_one_dedup_shuffle_in_attach_daily_spend(spark, sf001):
    """The cleaned lines are written once, so the de-duplication exchange appears in no later plan."""
    plan = _plan(allocation.attach_daily_spend(spark, sf001))
    assert "product_analytic_vertical" not in " ".join(
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    )
