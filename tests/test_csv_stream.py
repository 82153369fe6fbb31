"""CSV exports that arrive one after another, through stops, copies, failures and replays.  All lines are made up."""

from __future__ import annotations

import os

import pytest

from spendwise.__main__ import run
from spendwise.streaming import common

COLUMNS = [
    "fsn_id", "order_date", "order_id", "order_item_id", "gmv", "units", "deliverybdays", "deliverycdays",
    "s1_fact.order_payment_type", "sla", "cust_id", "pincode", "product_analytic_super_category", "product_analytic_category",
    "product_analytic_sub_category", "product_analytic_vertical", "product_mrp", "product_procurement_sla",
]


def write_export(folder, name, prices, columns=COLUMNS):
    os.makedirs(folder, exist_ok=True)
    line = dict.fromkeys(COLUMNS, "1") | {
        "order_date": '"2016-01-15"', "product_analytic_sub_category": '"HomeAudio"', "product_analytic_vertical": '"two\nlines"',
    }
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(",".join(columns) + "\n")
        for price in prices:
            f.write(",".join((line | {"gmv": f'"{price}"'})[c] for c in columns) + "\n")


def test_a_repeated_batch_adds_nothing(spark, tables_dir):
    rejected = spark.createDataFrame([("x", "gmv")], "gmv string, reason string")
    for _ in range(2):
        common.append_once(spark, tables_dir, 7, rejected)
    common.append_once(spark, tables_dir, 8, rejected)
    # What a run leaves that breaks off before it names its part.
    rejected.write.parquet(f"{tables_dir}/rows/part=broken")
    assert common.read_appended(spark, tables_dir).count() == 2
