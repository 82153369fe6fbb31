"""Scoring a request stream with models that are registered while it runs.

A table lists the versions of the model, each with the time from which it is
valid.  Every micro-batch reads it again, so a new version needs no restart.
A request is scored by the latest version valid when it was received, however
late it arrives.  Register a version before requests of its time arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendwise.operators import features, model, validation
from spendwise.session import read_log
from spendwise.sources.artifacts import load_model
from spendwise.sources.tables import SCORE_REQUESTS_SCHEMA
from spendwise.streaming import common
from spendwise.streaming.common import StreamOptions

VERSIONS = "version int, valid_from timestamp_ntz, path string"


def register_version(spark: SparkSession, versions: str, version: int, path: str, valid_from: dt.datetime | None = None) -> None:
    """Add the saved model at ``path`` to the table ``versions``; without ``valid_from`` it is valid from the start."""
    spark.createDataFrame([(version, valid_from, path)], VERSIONS).coalesce(1).write.mode("append").parquet(versions)


def score_by_version(spark: SparkSession, versions: str, requests: DataFrame) -> DataFrame:
    """``model_version`` and ``prediction`` of every request, by the latest version valid at ``received_at``."""
    known = read_log(spark, versions, VERSIONS).orderBy("version").collect()
    if not known:
        raise ValueError(f"no model is registered at {versions}")
    valid = [
        F.when(F.lit(True) if v.valid_from is None else F.col("received_at") >= F.lit(v.valid_from.isoformat(" ")).cast("timestamp_ntz"), v.version)
        for v in known
    ]
    requests = requests.withColumn("model_version", F.array_max(F.array(*valid)))
    scored = None
    for v in known:
        gmv = load_model(spark, v.path)
        own = requests.where(F.col("model_version") == v.version)
        feats = features.request_features(own, gmv.frequency_lookup(), keep=("request_id", "received_at", "model_version"))
        part = model.predict(gmv.forest, feats).select("request_id", "received_at", "model_version", "prediction")
        scored = scored.unionAll(part) if scored else part
    return scored


def score_with_updates_stream(
    spark: SparkSession,
    versions: str,
    source: str,
    predictions: str,
    quarantine: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start scoring requests that arrive as Parquet files at ``source`` by the models in the table ``versions``.

    Valid requests go to ``predictions``, invalid ones with their violations
    to ``quarantine``; read both with :func:`spendwise.streaming.common.read_appended`.
    """

    def score(batch: DataFrame, number: int) -> None:
        checked = validation.validate_requests(batch)
        valid = checked.where("is_valid").drop("violations", "is_valid")
        common.append_once(spark, predictions, number, score_by_version(spark, versions, valid))
        common.append_once(spark, quarantine, number, checked.where("NOT is_valid").drop("is_valid"))

    raw = common.read_stream(spark, source, SCORE_REQUESTS_SCHEMA, options).drop(common.ROW_TAG)
    return common.start(raw.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint), options)
