"""Every job that has reference SQL must return what the SQL returns.

The SQL runs in DuckDB over the same Parquet files; results are compared
as multisets, with doubles compared to nine significant digits.
"""

from __future__ import annotations

import os

import pytest

from spendwise.plans import allocation, cleaning, customers, model, requests
from tests import compare

MODULES = (cleaning, allocation, requests, model, customers)


def _pairs():
    for module in MODULES:
        for name in sorted(dir(module)):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            fn = getattr(module, name)
            if isinstance(sql, str) and callable(fn) and not name.startswith("_"):
                yield name, fn, sql


PAIRS = list(_pairs())


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("name, fn, sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    assert compare.differences(fn(spark, sf001), sf001, sql) == []


@pytest.mark.parametrize("name, fn, sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql_on_odd_tables(spark, data_dir, name, fn, sql):
    odd = f"{data_dir}/odd"
    if not os.path.exists(f"{odd}/order_lines.parquet"):
        pytest.skip("no odd tables")
    assert compare.differences(fn(spark, odd), odd, sql) == []
