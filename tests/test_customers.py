"""Customers' order history against a loop over lines, and counts over runs of months against exact ones."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from spendwise.operators import customers
from spendwise.plans import customers as jobs

LINES = "order_item_id long, order_id long, cust_id long, order_ts timestamp_ntz, gmv double"


def test_history_equals_a_loop_over_lines(spark):
    """Made-up lines: customer 1 has most of them, orders are spread over time, and many times are equal."""
    pick = random.Random(8)
    start = dt.datetime(2015, 7, 1)
    rows = [
        (n, pick.randrange(40), pick.choice([1, 1, 1, 2, 3, None]), start + dt.timedelta(hours=6 * pick.randrange(60)),
         pick.choice([0.0, 0.1, 99.5, 1e3]))
        for n in range(500)
    ]
    rows += [(900, 900, 9, start, 1e300), (901, 901, 9, start + dt.timedelta(1), 5.0), (902, 902, 9, start + dt.timedelta(2), 5.0)]
    found = customers.with_order_history(spark.createDataFrame(rows, LINES).repartition(7)).collect()
    assert len(found) == len(rows)
    for r in found:
        got = (r.earlier_orders, r.earlier_gmv, r.days_since_last_order)
        if r.cust_id is None:
            assert got == (None, None, None)
            continue
        earlier = [x for x in rows if x[2] == r.cust_id and x[1] != r.order_id and x[3] < r.order_ts]
        last = max((x[3] for x in earlier), default=None)
        days = (r.order_ts - last).total_seconds() / 86400 if last else None
        # Amounts add up exactly, without rounding errors.
        assert got == (len({x[1] for x in earlier}), float(sum(Decimal(str(x[4])) for x in earlier)), days)


def test_no_lines(spark):
    assert customers.with_order_history(spark.createDataFrame([], LINES)).count() == 0
    assert customers.customers_between(customers.monthly_summaries(spark.createDataFrame([], LINES))).count() == 0


def test_customers_of_every_run_of_months(spark, sf001):
    found = {(r.from_month, r.to_month): r for r in jobs.customers_between_months(spark, sf001).collect()}
    lines = jobs.checked_lines(spark, sf001).where("cust_id IS NOT NULL")
    exact = {}
    for r in lines.select(F.trunc("order_ts", "month").alias("month"), "cust_id").distinct().collect():
        exact.setdefault(r.month, set()).add(r.cust_id)
    assert set(found) == {(a, b) for a in exact for b in exact if a <= b} and len(exact) > 10
    for (first, last), r in found.items():
        earlier = set().union(*(c for month, c in exact.items() if first <= month < last))
        total = len(earlier | exact[last])
        assert abs(r.customers_approx - total) <= 0.05 * total
        assert abs(r.returning_approx - len(earlier & exact[last])) <= 0.05 * total
        if first == last:
            assert r.returning_approx == 0
