"""Streaming scoring and monitoring of scoring requests.

Scoring is stateless: each request is validated and either scored with
the saved model (a stream-static join with the saved frequency table) or
quarantined with its violations.  Monitoring keeps hourly counts; the
distinct-request count de-duplicates (hour, request_id) pairs in state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendwise.operators import features, model, validation
from spendwise.sources.artifacts import GmvModel
from spendwise.sources.tables import SCORE_REQUESTS_SCHEMA
from spendwise.streaming import common
from spendwise.streaming.common import StreamOptions


def start_of_hour(c: str) -> Column:
    """The local time ``c`` without minutes and seconds; truncating it would go through the session's time zone."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))


def score_requests_stream(
    spark: SparkSession,
    gmv: GmvModel,
    source: str,
    predictions_path: str,
    quarantine_path: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> list[StreamingQuery]:
    """Start scoring requests arriving as Parquet files at ``source``.

    Valid requests get ``prediction`` and ``prediction_text`` appended to
    ``predictions_path``; invalid ones go, with their violations, to
    ``quarantine_path``.  Repeated requests are scored again.
    """
    raw = common.read_stream(spark, source, SCORE_REQUESTS_SCHEMA, options)
    checked = validation.validate_requests(raw.drop(common.ROW_TAG))
    valid = checked.where(F.col("is_valid")).drop("violations", "is_valid")
    feats = features.request_features(valid, gmv.frequency_lookup())
    scored = model.predict(gmv.forest, feats).select(
        "request_id", "received_at", "prediction", model.prediction_text().alias("prediction_text")
    )
    score_query = common.parquet_sink(scored, predictions_path, f"{checkpoint}/scored", options)
    invalid = checked.where(~F.col("is_valid")).drop("is_valid")
    quarantine_query = common.parquet_sink(invalid, quarantine_path, f"{checkpoint}/quarantine", options)
    return [score_query, quarantine_query]


def request_monitoring_stream(
    spark: SparkSession,
    source: str,
    counts_path: str,
    distinct_path: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> list[StreamingQuery]:
    """Start hourly request monitoring.

    One query keeps received, valid and invalid counts per hour; another
    de-duplicates (hour, request_id) and counts distinct requests per
    hour.  Neither uses a watermark, so a row stamped earlier than rows
    already seen still counts in its own hour.
    """
    common.use_rocksdb_state(spark)
    raw = common.read_stream(spark, source, SCORE_REQUESTS_SCHEMA, options)
    hourly = validation.validate_requests(raw).withColumn("hour", start_of_hour("received_at"))
    counts = hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
    )
    pairs = hourly.select("hour", "request_id", common.ROW_TAG)
    distinct_requests = common.distinct_stream(pairs, ["hour", "request_id"], options.dedup_salts).groupBy("hour").agg(
        F.count(F.lit(1)).alias("distinct_requests")
    )
    return [
        common.versioned_sink(counts, counts_path, f"{checkpoint}/counts", options),
        common.versioned_sink(distinct_requests, distinct_path, f"{checkpoint}/distinct", options),
    ]


def read_request_monitoring(spark: SparkSession, counts_path: str, distinct_path: str) -> DataFrame:
    """Current hourly monitoring rows kept by :func:`request_monitoring_stream`."""
    counts = common.latest_versions(spark, counts_path, ["hour"])
    distinct_requests = common.latest_versions(spark, distinct_path, ["hour"])
    joined = counts.join(distinct_requests, "hour", "left")
    return joined.select(
        F.col("hour").cast("timestamp_ntz").alias("hour"),
        "received",
        "valid",
        "invalid",
        "distinct_requests",
        (F.col("received") - F.col("distinct_requests")).alias("repeats"),
    )
