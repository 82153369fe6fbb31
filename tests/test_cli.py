"""The command-line entry runs the batch and stream jobs end to end."""

from __future__ import annotations

from spendwise.__main__ import run
from spendwise.plans import allocation, cleaning
from tests.builders import write_tables


def test_clean_and_allocate(spark, sf0001, tables_dir):
    run(spark, ["clean", "--input", sf0001, "--output", f"{tables_dir}/clean"])
    run(spark, ["allocate", "--input", sf0001, "--output", f"{tables_dir}/allocation"])
    assert spark.read.parquet(f"{tables_dir}/clean").count() == cleaning.clean_order_lines(spark, sf0001).count()
    assert spark.read.parquet(f"{tables_dir}/allocation").count() == allocation.allocate_spend(spark, sf0001).count()


def test_clean_another_period(spark, tables_dir):
    dates = ["2016-06-30 00:00:00", "2016-07-01 08:00:00", "2016-08-01 00:00:00", "2016-08-01 00:00:01"]
    folder = write_tables(spark, tables_dir, [{"order_date": d} for d in dates])
    run(spark, ["clean", "--input", folder, "--output", f"{folder}/clean", "--after", "2016-06-30", "--until", "2016-08-01"])
    found = spark.read.parquet(f"{folder}/clean").selectExpr("cast(order_ts as string)").collect()
    assert sorted(r[0] for r in found) == dates[1:3]


def test_stream_clean(spark, sf0001, tables_dir):
    spark.read.parquet(f"{sf0001}/order_lines.parquet").write.parquet(f"{tables_dir}/landing/part-1")
    run(spark, ["stream-clean", "--source", f"{tables_dir}/landing/*", "--output", f"{tables_dir}/stream"])
    streamed = spark.read.parquet(f"{tables_dir}/stream/clean")
    batch = cleaning.clean_order_lines(spark, sf0001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_train_and_score(spark, sf0001, tables_dir, capsys):
    run(spark, ["train", "--input", sf0001])
    assert "rmse_held_out" in capsys.readouterr().out
    run(spark, ["score", "--input", sf0001, "--output", f"{tables_dir}/predictions"])
    scored = spark.read.parquet(f"{tables_dir}/predictions")
    assert scored.count() == spark.read.parquet(f"{sf0001}/score_requests.parquet").count()
    assert scored.columns == ["request_id", "received_at", "prediction", "prediction_text"]
