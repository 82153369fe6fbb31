"""Helpers that write small hand-made tables in the input layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from spendwise.sources import tables

ORDER_LINE_DEFAULTS = {
    "fsn_id": "P000000000000001",
    "order_date": "2016-01-15 10:00:00",
    "order_id": 1,
    "order_item_id": 1,
    "gmv": "100",
    "units": 1,
    "deliverybdays": "\\N",
    "deliverycdays": "\\N",
    "order_payment_type": "Prepaid",
    "sla": 3,
    "cust_id": 11,
    "pincode": "560001",
    "product_analytic_super_category": "Electronics",
    "product_analytic_category": "CameraAndOptics",
    "product_analytic_sub_category": "CameraAccessory",
    "product_analytic_vertical": "CameraTripod",
    "product_mrp": 2000.0,
    "product_procurement_sla": 7,
}

# A year of monthly marketing spend, July 2015 to June 2016, in crore.
SPEND = [
    (2015, 7, 17.1), (2015, 8, 5.1), (2015, 9, 96.3), (2015, 10, 170.2), (2015, 11, 51.2), (2015, 12, 106.7),
    (2016, 1, 74.2), (2016, 2, 48.1), (2016, 3, 100.0), (2016, 4, 56.8), (2016, 5, 78.1), (2016, 6, 42.8),
]

# A small sale calendar: two overlapping ranges and one across New Year.
CALENDAR = [
    ("Festival", dt.date(2015, 11, 5), dt.date(2015, 11, 11)),
    ("Festival Extension", dt.date(2015, 11, 10), dt.date(2015, 11, 12)),
    ("Year End", dt.date(2015, 12, 26), dt.date(2016, 1, 2)),
    ("Republic Week", dt.date(2016, 1, 20), dt.date(2016, 1, 22)),
    ("Backwards", dt.date(2016, 3, 9), dt.date(2016, 3, 7)),
]


def order_lines(rows: list[dict]) -> list[tuple]:
    out = []
    for i, r in enumerate(rows):
        full = {**ORDER_LINE_DEFAULTS, "order_id": 1000 + i, "order_item_id": 5000 + i, **r}
        out.append(tuple(full[f.name] for f in tables.ORDER_LINES_SCHEMA.fields))
    return out


def write_tables(
    spark: SparkSession,
    folder: str,
    lines: list[dict],
    spend=SPEND,
    calendar=CALENDAR,
    requests: list[tuple] | None = None,
) -> str:
    spark.createDataFrame(order_lines(lines), tables.ORDER_LINES_SCHEMA).write.parquet(
        tables.table_path(folder, "order_lines")
    )
    spark.createDataFrame(spend, tables.MONTHLY_SPEND_SCHEMA).write.parquet(tables.table_path(folder, "monthly_spend"))
    spark.createDataFrame(calendar, tables.SPECIAL_DAYS_SCHEMA).write.parquet(tables.table_path(folder, "special_days"))
    spark.createDataFrame(requests or [], tables.SCORE_REQUESTS_SCHEMA).write.parquet(
        tables.table_path(folder, "score_requests")
    )
    return folder
