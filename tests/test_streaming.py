"""Streams must end equal to their batch counterparts, across a restart.

Each test cuts a table into chunk files that land in two waves; the
stream runs after the first wave, stops, and restarts from its
checkpoint after the second.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from spendwise.operators.model import ForestParams
from spendwise.plans import allocation, cleaning, model
from spendwise.streaming import order_lines, requests
from spendwise.streaming.common import StreamOptions

OPTIONS = StreamOptions(max_files_per_trigger=1, available_now=True)
CHUNKS = 4


def _land(spark, table_path, source, first, last):
    df = spark.read.parquet(table_path).withColumn("_chunk", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in spark.read.parquet(table_path).columns]), F.lit(CHUNKS)))
    for i in range(first, last):
        df.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{source}/chunk-{i}")


def _two_waves(spark, table_path, start_queries):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for first, last in ((0, CHUNKS // 2), (CHUNKS // 2, CHUNKS)):
        _land(spark, table_path, f"{run}/source", first, last)
        for q in start_queries(f"{run}/source/*", run):
            q.awaitTermination()
    return run


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_clean_stream_equals_batch(spark, sf001):
    run = _two_waves(
        spark, f"{sf001}/order_lines.parquet",
        lambda src, run: order_lines.clean_order_lines_stream(
            spark, src, f"{run}/clean", f"{run}/quarantine", f"{run}/checkpoint", OPTIONS),
    )
    assert _same(spark.read.parquet(f"{run}/clean"), cleaning.clean_order_lines(spark, sf001))
    assert _same(spark.read.parquet(f"{run}/quarantine"), cleaning.quarantine_order_lines(spark, sf001))


def test_monthly_stream_equals_batch(spark, sf001):
    run = _two_waves(
        spark, f"{sf001}/order_lines.parquet",
        lambda src, run: [order_lines.monthly_gmv_stream(spark, src, f"{run}/monthly", f"{run}/checkpoint", OPTIONS)],
    )
    streamed = order_lines.read_monthly_gmv(spark, f"{run}/monthly")
    batch = allocation.monthly_gmv(spark, sf001)
    got = {(r.Year, r.Month, r.product_analytic_sub_category): (r.lines, r.gmv) for r in streamed.collect()}
    want = {(r.Year, r.Month, r.product_analytic_sub_category): (r.lines, r.gmv) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, (lines, gmv) in want.items():
        assert got[k][0] == lines and got[k][1] == pytest.approx(gmv)


def test_request_monitoring_equals_brute_force(spark, sf001):
    run = _two_waves(
        spark, f"{sf001}/score_requests.parquet",
        lambda src, run: requests.request_monitoring_stream(
            spark, src, f"{run}/counts", f"{run}/distinct", f"{run}/checkpoint", OPTIONS),
    )
    streamed = requests.read_request_monitoring(spark, f"{run}/counts", f"{run}/distinct")
    from spendwise.plans.requests import validate_requests

    checked = validate_requests(spark, sf001).withColumn("hour", F.date_trunc("hour", "received_at"))
    brute = checked.groupBy("hour").agg(
        F.count(F.lit(1)).alias("received"), F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"), F.countDistinct("request_id").alias("distinct_requests"),
    ).withColumn("repeats", F.col("received") - F.col("distinct_requests")).withColumn(
        "hour", F.col("hour").cast("timestamp_ntz"))
    assert _same(streamed, brute)


def test_score_stream_equals_batch_on_valid_rows(spark, sf001, scratch):
    params = ForestParams(num_trees=10, max_depth=5)
    gmv = model.ensure_model(spark, sf001, params)
    run = _two_waves(
        spark, f"{sf001}/score_requests.parquet",
        lambda src, run: requests.score_requests_stream(
            spark, gmv, src, f"{run}/predictions", f"{run}/quarantine", f"{run}/checkpoint", OPTIONS),
    )
    from spendwise.operators import validation
    from spendwise.sources import tables

    reqs = validation.validate_requests(tables.read_score_requests(spark, sf001))
    batch = model.score_requests(gmv, reqs.where("is_valid"))
    assert _same(spark.read.parquet(f"{run}/predictions"), batch)
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert quarantined.count() == reqs.where(~F.col("is_valid")).count()
    assert quarantined.where(F.size("violations") == 0).count() == 0


def test_restart_mid_stream_loses_and_doubles_nothing(spark, sf001):
    """Stop a running query between micro-batches and restart it twice."""
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    table = f"{sf001}/order_lines.parquet"
    continuous = StreamOptions(max_files_per_trigger=1, available_now=False, interval="0 seconds")
    for first, last in ((0, 1), (1, 3), (3, CHUNKS)):
        _land(spark, table, f"{run}/source", first, last)
        queries = order_lines.clean_order_lines_stream(
            spark, f"{run}/source/*", f"{run}/clean", f"{run}/quarantine", f"{run}/checkpoint", continuous)
        for q in queries:
            q.processAllAvailable()
            q.stop()
    assert _same(spark.read.parquet(f"{run}/clean"), cleaning.clean_order_lines(spark, sf001))


@pytest.mark.parametrize("salts", [1, 16])
def test_hot_group_of_copies(spark, tables_dir, salts):
    """A third of the made-up stream is copies of one line; the result still equals the batch."""
    from tests.builders import write_tables

    hot = {"order_date": "2015-12-31 23:59:59", "gmv": "999", "product_analytic_vertical": "HotItem"}
    others = [{"order_date": f"2016-03-{1 + i % 28:02d} 10:{i % 60:02d}:00", "gmv": str(100 + i)} for i in range(400)]
    lines = [hot] * 200 + others
    folder = write_tables(spark, tables_dir, lines)
    run = _two_waves(
        spark, f"{folder}/order_lines.parquet",
        lambda src, run: order_lines.clean_order_lines_stream(
            spark, src, f"{run}/clean", f"{run}/quarantine", f"{run}/checkpoint",
            StreamOptions(max_files_per_trigger=1, available_now=True, dedup_salts=salts)),
    )
    streamed = spark.read.parquet(f"{run}/clean")
    assert _same(streamed, cleaning.clean_order_lines(spark, folder))
    assert streamed.where(F.col("product_analytic_vertical") == "HotItem").count() == 1


def test_stream_compares_columns(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    lines.withColumnRenamed("order_payment_type", "s1_fact.order_payment_type").write.parquet(f"{run}/other-name/part")
    for q in order_lines.clean_order_lines_stream(
        spark, f"{run}/other-name/*", f"{run}/clean", f"{run}/quarantine", f"{run}/checkpoint", OPTIONS
    ):
        q.awaitTermination()
    assert _same(spark.read.parquet(f"{run}/clean"), cleaning.clean_order_lines(spark, sf0001))

    lines.drop("sla").write.parquet(f"{run}/lacking/part")
    with pytest.raises(ValueError, match="sla"):
        order_lines.clean_order_lines_stream(
            spark, f"{run}/lacking/*", f"{run}/clean-2", f"{run}/quarantine-2", f"{run}/checkpoint-2", OPTIONS
        )
