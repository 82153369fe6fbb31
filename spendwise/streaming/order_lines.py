"""Streaming cleaning of order-line exports and streaming monthly GMV.

A repeated line is recognised however late it arrives: the stream keeps
every distinct line's eleven raw values in its de-duplication state, with
no watermark, so nothing is ever dropped for lateness.  The row checks
run before the state lookup, so only lines that can be kept enter the
state, and a salted first level spreads heavily copied lines over many
tasks (see :func:`spendwise.streaming.common.distinct_stream`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendwise import config
from spendwise.operators import allocation, cleaning
from spendwise.functions import text
from spendwise.sources.tables import ORDER_LINES_SCHEMA
from spendwise.streaming import common
from spendwise.streaming.common import StreamOptions

MONTHLY_KEYS = ["Year", "Month", "product_analytic_sub_category"]


def cleaned(raw: DataFrame, salts: int = StreamOptions().dedup_salts) -> DataFrame:
    """Stream of cleaned lines: checks, de-duplication over all history, parsing."""
    kept = raw.where(cleaning.passes_row_checks()).select(*config.DEDUP_COLUMNS, common.ROW_TAG)
    distinct_lines = common.distinct_stream(kept, list(config.DEDUP_COLUMNS), salts).select(*config.DEDUP_COLUMNS)
    blanked = cleaning.blank_text_to_null(distinct_lines)
    return blanked.select(
        text.parse_timestamp("order_date").alias("order_ts"),
        text.parse_decimal("gmv").alias("gmv"),
        *[c for c in cleaning.CLEAN_COLUMNS if c not in ("order_ts", "gmv")],
    )


def clean_order_lines_stream(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> list[StreamingQuery]:
    """Start the cleaning stream and its quarantine stream over Parquet exports at ``source``.

    Cleaned lines are appended to ``clean_path``; rejected raw lines, with
    the first failing check, to ``quarantine_path``.  Both queries keep
    their progress below ``checkpoint``.
    """
    common.use_rocksdb_state(spark)
    raw = common.read_stream(spark, source, ORDER_LINES_SCHEMA, options)
    clean_query = common.parquet_sink(cleaned(raw, options.dedup_salts), clean_path, f"{checkpoint}/clean", options)
    rejected = cleaning.quarantine_order_lines(raw.drop(common.ROW_TAG))
    quarantine_query = common.parquet_sink(rejected, quarantine_path, f"{checkpoint}/quarantine", options)
    return [clean_query, quarantine_query]


def monthly_gmv_stream(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start the stream that keeps monthly GMV per sub-category current.

    The aggregate state holds one entry per month and sub-category; lines
    arriving weeks late still update their month.
    """
    common.use_rocksdb_state(spark)
    raw = common.read_stream(spark, source, ORDER_LINES_SCHEMA, options)
    monthly = allocation.with_year_month(cleaned(raw, options.dedup_salts)).groupBy(*MONTHLY_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gmv").alias("gmv")
    )
    return common.versioned_sink(monthly, result_path, checkpoint, options)


def read_monthly_gmv(spark: SparkSession, result_path: str) -> DataFrame:
    """Current monthly GMV kept by :func:`monthly_gmv_stream`."""
    return common.latest_versions(spark, result_path, MONTHLY_KEYS).select(*MONTHLY_KEYS, "lines", "gmv")
