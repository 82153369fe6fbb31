"""Split, forest, evaluation and scoring checks.

The forest cannot be compared number for number with any other library,
so these tests check its laws: held-out error beats the mean, predictions
lie in the training range, a reloaded model scores identically, and the
split is repeatable whatever the partitioning.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spendwise import config
from spendwise.operators import model as forests
from spendwise.operators.model import ForestParams
from spendwise.plans import model
from spendwise.sources import artifacts

SMALL = ForestParams(num_trees=20, max_depth=6)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return model.ensure_model(spark, sf001, SMALL)


def test_split_is_repeatable_and_partition_independent(spark, sf001):
    rows = model.train_test_split(spark, sf001)
    a = rows.repartition(3)
    b = rows.repartition(11).orderBy(F.rand(1))
    key = [*config.FEATURES, config.LABEL, "held_out"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    n = rows.count()
    held = rows.where("held_out").count()
    assert abs(held / n - 0.2) <= 0.01 + 1.6 / math.sqrt(n)
    for sub in ("GamingAccessory", "HomeAudio"):
        part = rows.where(F.col(sub) == 1)
        m = part.count()
        assert abs(part.where("held_out").count() / m - 0.2) <= 0.01 + 1.6 / math.sqrt(m)


def test_training_summary_laws(spark, sf001, trained):
    s = artifacts.read_summary(spark, trained.path).first()
    assert s.train_rows + s.held_out_rows == s.lines_used <= s.lines_total
    assert s.rmse_held_out < s.rmse_baseline


def test_evaluation_laws(spark, sf001, trained):
    rows = {r.product_analytic_sub_category: r for r in model.evaluate_holdout(spark, sf001, SMALL).collect()}
    total = rows.pop("ALL")
    assert sum(r.held_out_rows for r in rows.values()) == total.held_out_rows
    assert total.rmse < total.rmse_baseline and total.r2 > 0
    for r in [total, *rows.values()]:
        assert r.mae <= r.rmse + 1e-9


def test_held_out_predictions_in_training_range(spark, sf001, trained):
    s = artifacts.read_summary(spark, trained.path).first()
    scored = model.score_held_out_lines(spark, sf001, SMALL)
    assert scored.count() == s.held_out_rows
    lo, hi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert s.train_min_gmv <= lo and hi <= s.train_max_gmv


def test_feature_importances_sum_to_one(spark, sf001, trained):
    rows = model.forest_feature_importance(spark, sf001, SMALL).collect()
    assert [r.feature for r in rows] == list(config.FEATURES)
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_batch_scoring_rules(spark, sf001, trained, scratch):
    out = model.score_requests_batch(spark, sf001, output=f"{scratch}/predictions-batch", params=SMALL)
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    assert out.count() == requests.count()
    s = artifacts.read_summary(spark, trained.path).first()
    lo, hi = out.agg(F.min("prediction"), F.max("prediction")).first()
    assert s.train_min_gmv <= lo and hi <= s.train_max_gmv
    bad_text = out.where(
        F.col("prediction").isNotNull() & ~F.col("prediction_text").rlike(r"^-?\d+\.\d{2}$")
    ).count()
    assert bad_text == 0
    assert out.where(F.col("prediction").isNull() != F.col("prediction_text").isNull()).count() == 0


def test_batch_equals_single_rows(spark, sf001, trained):
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet").withColumnRenamed(
        "order_payment_type", "payment_type"
    )
    batch = {(r.request_id, r.received_at): r.prediction for r in model.score_requests(trained, requests).collect()}
    sample = requests.orderBy("request_id").limit(5).collect()
    for row in sample:
        alone = spark.createDataFrame([row], requests.schema)
        got = model.score_requests(trained, alone).first()
        assert got.prediction == batch[(row.request_id, row.received_at)]


def test_reload_scores_identically(spark, sf001, trained, scratch):
    rows = model.save_and_reload_model(spark, sf001, folder=f"{scratch}/saved-model", params=SMALL)
    assert rows.where(~F.col("prediction_before").eqNullSafe(F.col("prediction_after"))).count() == 0
    assert rows.count() == spark.read.parquet(f"{sf001}/score_requests.parquet").count()


def test_spend_response_curve_laws(spark, sf001, trained):
    rows = model.spend_response_curve(spark, sf001, SMALL).collect()
    s = artifacts.read_summary(spark, trained.path).first()
    per_sub = {}
    for r in rows:
        per_sub.setdefault(r.product_analytic_sub_category, set()).add(r.rows)
        assert s.train_min_gmv <= r.mean_prediction <= s.train_max_gmv
    assert all(len(v) == 1 for v in per_sub.values())
    assert sum(next(iter(v)) for v in per_sub.values()) == s.lines_used


def test_predicted_vs_actual_rows_add_up(spark, sf001, trained):
    s = artifacts.read_summary(spark, trained.path).first()
    rows = model.predicted_vs_actual_monthly(spark, sf001, SMALL).collect()
    assert sum(r.rows for r in rows) == s.held_out_rows


def test_model_key_follows_input_files(spark, tables_dir):
    """A registered model is only reused while the training files are unchanged."""
    from tests.builders import write_tables

    folder = write_tables(spark, tables_dir, [{}, {"gmv": "200"}])
    first = model.model_key(spark, folder)
    assert model.model_key(spark, folder) == first
    extra = spark.read.parquet(f"{folder}/order_lines.parquet")
    extra.write.mode("append").parquet(f"{folder}/order_lines.parquet")
    assert model.model_key(spark, folder) != first


def test_response_curve_scores_equal_lines_once(spark, sf001, trained, monkeypatch):
    scored, predict = [], model.model.predict
    monkeypatch.setattr(model.model, "predict", lambda forest, rows: scored.append(rows.count()) or predict(forest, rows))
    model.spend_response_curve(spark, sf001, SMALL)
    rows = artifacts.read_training_rows(spark, trained.path)
    different = rows.select(*config.FEATURES).distinct().count()
    assert different < rows.count()
    assert scored == [different * len(model.MULTIPLIERS)]


def test_values_go_to_their_nearest_level(spark):
    rows = spark.createDataFrame([(float(v),) for v in (0, 10, 15, 16, 29, 30, 31, 99)], "product_mrp double")
    found = forests.at_levels(rows, {"product_mrp": [10.0, 20.0, 40.0]}).collect()
    assert [r.product_mrp for r in found] == [10, 10, 10, 20, 20, 20, 40, 40]


def test_fit_joins_lines_alike_in_all_levels_and_uses_few_partitions(spark, monkeypatch):
    """20,000 made-up lines with as many prices, of which the forest tells 16 levels apart."""
    constant = [F.lit(0).alias(c) for c in config.FEATURES if c != "product_mrp"]
    price = F.col("id").cast("double")
    lines = spark.range(20_000).select(price.alias("product_mrp"), *constant, (price * 2).alias(config.LABEL))
    fitted, pipeline = [], forests.forest_pipeline

    class Watched:
        def __init__(self, *args):
            self.stages = pipeline(*args)

        def fit(self, rows):
            fitted.append((rows.select("product_mrp").distinct().count(), rows.rdd.getNumPartitions()))
            return self.stages.fit(rows)

    monkeypatch.setattr(forests, "forest_pipeline", Watched)
    forest = forests.fit_forest(lines, ForestParams(num_trees=5, max_depth=5, max_bins=16))
    assert fitted == [(16, 2)]
    errors = forests.predict(forest, lines).select(F.max(F.abs(F.col("prediction") - F.col(config.LABEL))))
    # No line is further from its level than half a level's width, 625 prices.
    assert errors.first()[0] < 2 * 20_000 / 16


def test_partitions_to_fit_in_grow_with_rows_only():
    assert [forests.fit_partitions(n) for n in (0, 4_000, 50_000, 1_000_000, 12_000_000)] == [1, 1, 10, 24, 48]
