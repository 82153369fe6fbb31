"""Results that must not depend on the session, on file names or on the order of rows."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from spendwise import session
from spendwise.plans import allocation, cleaning, model
from spendwise.sources import tables
from spendwise.streaming.requests import start_of_hour
from tests.builders import write_tables

ZONES = ("UTC", "Asia/Kolkata", "America/New_York")


@pytest.fixture(params=ZONES)
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_period_bounds_are_local_times(spark, tables_dir, zone):
    times = ["2015-06-30 00:00:00", "2015-06-30 00:00:01", "2015-06-30 03:00:00", "2016-06-30 00:00:00", "2016-06-30 03:00:00"]
    folder = write_tables(spark, tables_dir, [{"order_date": t} for t in times])
    want = [dt.datetime.fromisoformat(t) for t in times[1:4]]
    assert sorted(r.order_ts for r in cleaning.filter_period(spark, folder).collect()) == want
    assert sorted(r.order_ts for r in cleaning.clean_order_lines(spark, folder).collect()) == want
    assert [r.order_ts for r in cleaning.clean_next_year_lines(spark, folder).collect()] == [dt.datetime(2016, 6, 30, 3)]


def test_hours_around_a_clock_change(spark, zone):
    times = spark.sql("SELECT TIMESTAMP_NTZ '2016-03-13 02:15:00' AS t")
    assert times.select(start_of_hour("t").alias("hour")).first().hour == dt.datetime(2016, 3, 13, 2)


def test_next_year_keeps_lines_of_different_orders(spark, tables_dir):
    line = {"order_date": "2016-08-01 10:00:00"}
    folder = write_tables(spark, tables_dir, [line | {"order_id": 1}, line | {"order_id": 1}, line | {"order_id": 2}])
    assert sorted(r.order_id for r in cleaning.clean_next_year_lines(spark, folder).collect()) == [1, 2]


def test_a_line_break_after_a_date_is_not_a_date(spark, tables_dir):
    folder = write_tables(spark, tables_dir, [{"order_date": "2016-01-15\n"}])
    assert cleaning.parse_order_date(spark, folder).first().order_ts is None


def test_missing_column_raises_and_the_other_payment_name_is_read(spark, tables_dir):
    folder = write_tables(spark, tables_dir, [{}])
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    lines.withColumnRenamed("order_payment_type", "s1_fact.order_payment_type").write.parquet(f"{tables_dir}/a/order_lines.parquet")
    assert tables.read_order_lines(spark, f"{tables_dir}/a").first().payment_type == "Prepaid"
    lines.drop("sla").write.parquet(f"{tables_dir}/b/order_lines.parquet")
    with pytest.raises(ValueError, match="sla"):
        tables.read_order_lines(spark, f"{tables_dir}/b")


def test_lines_with_equal_features_are_split_like_others(spark, tables_dir):
    start = dt.datetime(2016, 1, 15)
    lines = [{"order_date": str(start + dt.timedelta(seconds=n))} for n in range(400)]
    split = model.train_test_split(spark, write_tables(spark, tables_dir, lines))
    assert abs(split.where("held_out").count() / 400 - 0.2) <= 0.09


def test_indicators_do_not_need_the_other_levels(spark, tables_dir):
    folder = write_tables(spark, tables_dir, [{"product_analytic_sub_category": "GamingAccessory"}])
    row = model.prepare_training_features(spark, folder).first()
    assert (row.Prepaid, row.GamingAccessory, row.HomeAudio) == (1, 1, 0)


def test_equal_totals_are_ranked_by_text(spark, tables_dir):
    amounts = ["0.1", "0.2", "0.3", "1000000.7"]
    lines = [
        {"gmv": a, "product_analytic_vertical": v, "order_date": f"2016-01-15 10:00:{n:02}"}
        for k, v in enumerate("EDCBA")
        for n, a in enumerate(amounts[k % 4 :] + amounts[: k % 4])
    ]
    top = allocation.top_verticals_by_gmv(spark, write_tables(spark, tables_dir, lines)).orderBy("rank").collect()
    assert [r.product_analytic_vertical for r in top] == list("ABCDE")


def test_weeks_follow_iso_8601(spark, tables_dir):
    folder = write_tables(spark, tables_dir, [{"order_date": "2016-01-03"}, {"order_date": "2016-01-04"}])
    weeks = allocation.weekly_gmv_by_subcategory(spark, folder).orderBy("week_start").collect()
    assert [(r.iso_year, r.iso_week, r.week_start) for r in weeks] == [
        (2015, 53, dt.date(2015, 12, 28)), (2016, 1, dt.date(2016, 1, 4)),
    ]


def test_monthly_frequencies_add_up(spark, tables_dir):
    lines = [{"product_analytic_vertical": v, "order_date": f"2016-0{m}-02"} for v, m in ("A1", "B1", "A2")]
    found = allocation.vertical_frequency_by_month(spark, write_tables(spark, tables_dir, lines)).collect()
    assert {(r.Month, r.product_analytic_vertical): round(r.frequency, 3) for r in found} == {(1, "A"): 0.5, (1, "B"): 0.5, (2, "A"): 1.0}
    assert {r.product_analytic_vertical: round(r.year_frequency, 3) for r in found} == {"A": 0.667, "B": 0.333}


def test_fingerprint_sees_files_without_a_suffix(spark, tables_dir):
    folder = write_tables(spark, tables_dir, [{}])
    path = f"{folder}/order_lines.parquet"
    before = session.file_fingerprint(spark, [path])
    with open(f"{path}/part-extra", "wb") as out:
        out.write(b"x")
    assert session.file_fingerprint(spark, [path]) != before


def test_sources_are_read_from_a_zip_file(tables_dir):
    with zipfile.ZipFile(f"{tables_dir}/package.zip", "w") as out:
        out.writestr("p/a.py", "1")
        out.writestr("p/q/b.py", "2")
    found = session.source_files(zipfile.Path(f"{tables_dir}/package.zip", "p/"))
    assert sorted(found) == [("a.py", b"1"), ("q/b.py", b"2")]
