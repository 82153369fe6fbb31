"""Hand-worked edge cases of cleaning, calendar flags and allocation.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendwise.plans import allocation, cleaning
from tests.builders import write_tables

EDGE_LINES = [
    {"order_date": "2016-01-15 10:00:00", "gmv": "100"},
    {"order_date": "2016-01-15 10:00:00", "gmv": "100", "fsn_id": "OTHERPRODUCTID01", "cust_id": 99},
    {"order_date": "2016-01-15 10:00:00", "gmv": "100.0"},
    {"order_date": "2016-01-22 00:00:00", "gmv": "300", "order_payment_type": "COD",
     "product_analytic_sub_category": "GamingAccessory", "product_analytic_vertical": "GamePad"},
    {"order_date": "2016-01-22 09:00:00", "gmv": "500", "order_payment_type": "COD",
     "product_analytic_sub_category": "HomeAudio", "product_analytic_vertical": "Speaker"},
    {"order_date": "2016-02-29 12:00:00", "gmv": "50", "order_payment_type": "COD",
     "product_analytic_sub_category": "HomeAudio", "product_analytic_vertical": " "},
    {"order_date": "2015-06-30 08:00:00", "gmv": "10", "order_payment_type": "COD",
     "product_analytic_sub_category": "HomeAudio", "product_analytic_vertical": "Speaker"},
    {"order_date": "2016-06-30 08:00:00", "gmv": "10", "order_payment_type": "COD",
     "product_analytic_sub_category": "HomeAudio", "product_analytic_vertical": "Speaker"},
    {"order_date": "2016-03-10 08:00:00", "gmv": " ", "product_analytic_sub_category": "HomeAudio"},
    {"order_date": "2016-03-10 08:00:00", "gmv": "oops", "product_analytic_sub_category": "HomeAudio"},
    {"order_date": "not-a-date", "gmv": "10", "product_analytic_sub_category": "HomeAudio"},
    {"order_date": "2016-03-10 08:00:00", "gmv": "10", "product_analytic_sub_category": "Other"},
    {"order_date": "2016-04-10 08:00:00", "gmv": "0", "order_payment_type": "COD"},
    {"order_date": "2015-06-30 00:00:00", "gmv": "10", "product_analytic_sub_category": "HomeAudio"},
    {"order_date": "2016-06-30 00:00:00", "gmv": "10", "product_analytic_sub_category": "GamingAccessory"},
    {"order_date": "2016-03-10 08:00:00", "gmv": "10", "product_analytic_sub_category": " HomeAudio"},
]


@pytest.fixture()
def edge_dir(spark, tables_dir):
    return write_tables(spark, tables_dir, EDGE_LINES)


def test_clean_order_lines_keeps_expected_rows(spark, edge_dir):
    rows = cleaning.clean_order_lines(spark, edge_dir).orderBy("order_ts", "gmv").collect()
    got = [(r.order_ts, r.gmv, r.product_analytic_sub_category, r.product_analytic_vertical) for r in rows]
    assert got == [
        (dt.datetime(2015, 6, 30, 8), 10.0, "HomeAudio", "Speaker"),
        (dt.datetime(2016, 1, 15, 10), 100.0, "CameraAccessory", "CameraTripod"),
        (dt.datetime(2016, 1, 15, 10), 100.0, "CameraAccessory", "CameraTripod"),
        (dt.datetime(2016, 1, 22, 0), 300.0, "GamingAccessory", "GamePad"),
        (dt.datetime(2016, 1, 22, 9), 500.0, "HomeAudio", "Speaker"),
        (dt.datetime(2016, 2, 29, 12), 50.0, "HomeAudio", None),
        (dt.datetime(2016, 4, 10, 8), 0.0, "CameraAccessory", "CameraTripod"),
        (dt.datetime(2016, 6, 30, 0), 10.0, "GamingAccessory", "CameraTripod"),
    ]


def test_quarantine_reasons(spark, edge_dir):
    rows = cleaning.quarantine_order_lines(spark, edge_dir).select("order_date", "gmv", "reason").collect()
    reasons = sorted((r.order_date, r.gmv, r.reason) for r in rows)
    assert reasons == sorted([
        ("2016-06-30 08:00:00", "10", "period"),
        ("2016-03-10 08:00:00", " ", "gmv"),
        ("2016-03-10 08:00:00", "oops", "gmv"),
        ("not-a-date", "10", "order_date"),
        ("2016-03-10 08:00:00", "10", "subcategory"),
        ("2015-06-30 00:00:00", "10", "period"),
        ("2016-03-10 08:00:00", "10", "subcategory"),
    ])


def test_allocation_of_edge_rows(spark, edge_dir):
    rows = {
        (r.Year, r.Month, r.product_analytic_sub_category): r
        for r in allocation.allocate_spend(spark, edge_dir).collect()
    }
    jan_camera = rows[(2016, 1, "CameraAccessory")]
    assert jan_camera.gmv == 200.0 and jan_camera.month_gmv == 1000.0
    assert jan_camera.gmv_share == pytest.approx(0.2)
    assert jan_camera.allocated_spend_cr == pytest.approx(14.84)
    assert jan_camera.daily_spend_cr == pytest.approx(14.84 / 31)
    assert rows[(2016, 2, "HomeAudio")].days_in_month == 29
    assert rows[(2016, 2, "HomeAudio")].daily_spend_cr == pytest.approx(48.1 / 29)
    june_2015 = rows[(2015, 6, "HomeAudio")]
    assert june_2015.gmv_share == 1.0 and june_2015.Total_Investment_in_CR is None and june_2015.daily_spend_cr is None
    zero_month = rows[(2016, 4, "CameraAccessory")]
    assert zero_month.gmv_share is None and zero_month.allocated_spend_cr is None


def test_special_day_flags_midnight_bound(spark, edge_dir):
    flags = {r.order_ts: (r.Special_day_holiday, r.special_whole_day)
             for r in cleaning.flag_special_days(spark, edge_dir).collect()}
    assert flags[dt.datetime(2016, 1, 22, 0)] == (1, 1)
    assert flags[dt.datetime(2016, 1, 22, 9)] == (0, 1)
    assert flags[dt.datetime(2016, 1, 15, 10)] == (0, 0)


def test_flags_never_multiply_rows_with_overlapping_ranges(spark, tables_dir):
    lines = [{"order_date": f"2015-11-{d:02d} 12:00:00"} for d in range(4, 14)]
    folder = write_tables(spark, tables_dir, lines)
    flagged = cleaning.flag_special_days(spark, folder).collect()
    assert len(flagged) == len(lines)
    by_day = {r.order_ts.day: r.Special_day_holiday for r in flagged}
    assert by_day == {4: 0, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 1, 11: 1, 12: 0, 13: 0}


def test_expand_and_overlap_calendar(spark, tables_dir):
    folder = write_tables(spark, tables_dir, [{}])
    days = {r.day: r.occasions for r in allocation.expand_special_days(spark, folder).collect()}
    assert days[dt.date(2015, 11, 10)] == ["Festival", "Festival Extension"]
    assert days[dt.date(2016, 1, 1)] == ["Year End"]
    assert dt.date(2016, 3, 8) not in days
    assert len(days) == 7 + 1 + 8 + 3
    overlaps = [tuple(r) for r in allocation.validate_special_days(spark, folder).collect()]
    assert overlaps == [("Festival", "Festival Extension", dt.date(2015, 11, 10), dt.date(2015, 11, 11))]


def test_whole_days_period(spark, edge_dir):
    rows = cleaning.clean_lines(spark, edge_dir, whole_days=True).select("order_ts").collect()
    stamps = {r.order_ts for r in rows}
    assert dt.datetime(2015, 6, 30, 8) not in stamps
    assert dt.datetime(2016, 6, 30, 8) in stamps and dt.datetime(2016, 6, 30, 0) in stamps


def test_quality_report_counts(spark, edge_dir):
    counts = {r.stage: r.row_count for r in cleaning.order_line_quality_report(spark, edge_dir).collect()}
    assert counts["raw"] == 16
    assert counts["subcategory"] == 14
    assert counts["distinct"] == 13
    assert counts["in_period"] == 8
    assert counts["null_vertical"] == 1
    assert counts["null_spend"] == 1


def test_near_miss_subcategories(spark, edge_dir):
    rows = [tuple(r) for r in cleaning.near_miss_subcategories(spark, edge_dir).collect()]
    assert rows == [(" HomeAudio", "HomeAudio", 1)]


def test_allocation_laws_on_real_tables(spark, sf001):
    alloc = allocation.allocate_spend(spark, sf001)
    per_month = alloc.groupBy("Year", "Month").agg(
        F.sum("gmv_share").alias("share"), F.sum("allocated_spend_cr").alias("allocated"),
        F.first("Total_Investment_in_CR").alias("spend"), F.first("month_gmv").alias("month_gmv"),
    ).collect()
    for r in per_month:
        if r.spend is not None and r.month_gmv:
            assert r.share == pytest.approx(1.0)
            assert r.allocated == pytest.approx(r.spend)
    attached = allocation.attach_daily_spend(spark, sf001)
    assert attached.count() == cleaning.clean_order_lines(spark, sf001).count()


def test_overlapping_ranges_match_brute_force(spark):
    """Random made-up calendars, including empty ranges and equal starts."""
    import itertools
    import random

    from spendwise.operators.calendar import overlapping_ranges

    rng = random.Random(3)
    for _ in range(4):
        rows = []
        for i in range(25):
            start = dt.date(2015, 7, 1) + dt.timedelta(days=rng.randint(0, 60))
            rows.append((f"occ{i:02d}", start, start + dt.timedelta(days=rng.randint(-2, 9))))
        df = spark.createDataFrame(rows, "occasion string, start_date date, end_date date")
        got = sorted(tuple(r) for r in overlapping_ranges(df).collect())
        want = []
        for a, b in itertools.combinations(sorted(rows), 2):
            if a[2] < a[1] or b[2] < b[1]:
                continue
            lo, hi = max(a[1], b[1]), min(a[2], b[2])
            if lo <= hi:
                want.append((a[0], b[0], lo, hi))
        assert got == sorted(want)


def test_shuffle_join_fallback_gives_same_results(spark, sf001, monkeypatch):
    """Lookup tables over the broadcast limit are joined with a shuffle instead."""
    from spendwise.operators import allocation as alloc_ops
    from spendwise.operators import calendar as cal_ops

    broadcast_alloc = sorted(map(tuple, allocation.allocate_spend(spark, sf001).collect()))
    broadcast_flags = cleaning.flag_special_days(spark, sf001)
    monkeypatch.setattr(alloc_ops, "MAX_BROADCAST_SPEND_ROWS", 0)
    monkeypatch.setattr(cal_ops, "MAX_BROADCAST_DAYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_flags = cleaning.flag_special_days(spark, sf001)
        assert sorted(map(tuple, allocation.allocate_spend(spark, sf001).collect())) == broadcast_alloc
        assert shuffled_flags.exceptAll(broadcast_flags).count() == 0
        assert broadcast_flags.exceptAll(shuffled_flags).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_stored_clean_lines_are_written_once(spark, tables_dir):
    folder = write_tables(spark, tables_dir, EDGE_LINES)
    first = cleaning.stored_clean_lines(spark, folder)
    again = cleaning.stored_clean_lines(spark, folder)
    assert first.inputFiles() == again.inputFiles()
    lines = first.drop("row_key").collect()
    assert sorted(map(tuple, lines)) == sorted(map(tuple, cleaning.clean_order_lines(spark, folder).collect()))
    extra = spark.read.parquet(f"{folder}/order_lines.parquet").limit(1)
    extra.write.mode("append").parquet(f"{folder}/order_lines.parquet")
    assert cleaning.stored_clean_lines(spark, folder).inputFiles() != first.inputFiles()


def test_whole_day_flags_in_training_features(spark, edge_dir):
    from spendwise.operators import features
    from spendwise.sources import tables

    clean = cleaning.clean_lines(spark, edge_dir)
    spend, special = tables.read_monthly_spend(spark, edge_dir), tables.read_special_days(spark, edge_dir)
    midnight = features.training_features(clean, spend, special)
    whole = features.training_features(clean, spend, special, whole_day_flags=True)
    assert midnight.agg(F.sum("Special_day_holiday")).first()[0] == 1
    assert whole.agg(F.sum("Special_day_holiday")).first()[0] == 2
    assert whole.count() == midnight.count() == clean.count()
