"""Requests are scored by the model of their own time, through new models, restarts and repeated batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendwise.operators.model import ForestParams
from spendwise.operators.validation import validate_requests
from spendwise.plans import model
from spendwise.sources import tables
from spendwise.streaming import common, versions
from spendwise.streaming.common import StreamOptions

SWITCH = dt.datetime(2016, 8, 15)


@pytest.fixture(scope="module")
def models(spark, sf0001):
    return [model.ensure_model(spark, sf0001, ForestParams(num_trees=5, max_depth=4, seed=seed)) for seed in (1, 2)]


def test_new_model_without_restart(spark, sf0001, tables_dir, models):
    requests = spark.read.parquet(tables.table_path(sf0001, "score_requests"))
    late = F.col("received_at") >= F.lit(str(SWITCH)).cast("timestamp_ntz")
    source, registry = f"{tables_dir}/landing", f"{tables_dir}/versions"
    places = [f"{tables_dir}/{name}" for name in ("predictions", "quarantine", "checkpoint")]
    options = StreamOptions(available_now=False, interval="0 seconds")
    versions.register_version(spark, registry, 1, models[0].path)
    requests.where(~late).write.parquet(f"{source}/1")
    query = versions.score_with_updates_stream(spark, registry, f"{source}/*", *places, options)
    query.processAllAvailable()
    versions.register_version(spark, registry, 2, models[1].path, SWITCH)
    # Some requests of the first model's time arrive only now.
    requests.where(late).unionAll(requests.where(~late).limit(5)).write.parquet(f"{source}/2")
    query.processAllAvailable()
    query.stop()

    found = common.read_appended(spark, places[0])
    arrived = tables.read_score_requests(spark, sf0001)
    arrived = validate_requests(arrived.unionAll(arrived.where(~late).limit(5)))
    want = None
    for gmv, own, version in ((models[0], ~late, 1), (models[1], late, 2)):
        scored = model.score_requests(gmv, arrived.where("is_valid").where(own)).drop("prediction_text")
        scored = scored.select("request_id", "received_at", F.lit(version).alias("model_version"), "prediction")
        want = want.unionAll(scored) if want else scored
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    assert {r[0] for r in found.select("model_version").distinct().collect()} == {1, 2}
    assert common.read_appended(spark, places[1]).count() == arrived.where("NOT is_valid").count()


def test_repeated_batch_keeps_its_model(spark, sf0001, tables_dir, models):
    requests = tables.read_score_requests(spark, sf0001).limit(20)
    registry, predictions = f"{tables_dir}/versions", f"{tables_dir}/predictions"
    with pytest.raises(ValueError, match="no model"):
        versions.score_by_version(spark, registry, requests)
    for number, gmv in enumerate(models):
        versions.register_version(spark, registry, number + 1, gmv.path)
        common.append_once(spark, predictions, 0, versions.score_by_version(spark, registry, requests))
    found = common.read_appended(spark, predictions)
    assert [tuple(r) for r in found.groupBy("model_version").count().collect()] == [(1, 20)]
