"""Cleaning of raw order lines.

The cleaned table keeps lines of the modelled sub-categories (exact
match), drops identifier columns, removes repeated lines by their eleven
remaining raw values, turns blank text into null, parses GMV and order
time and keeps the training period.

Every row check here depends only on that row's raw values, so exact
repeats pass or fail together.  The filters therefore run *before* the
de-duplication shuffle, which then carries only surviving rows; the
result is the same as filtering afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendwise import config
from spendwise.functions import text

CLEAN_COLUMNS: tuple[str, ...] = (
    "order_ts",
    "gmv",
    "units",
    "payment_type",
    "sla",
    "product_analytic_super_category",
    "product_analytic_category",
    "product_analytic_sub_category",
    "product_analytic_vertical",
    "product_mrp",
    "product_procurement_sla",
)

# Hash of a cleaned line's raw values: tells lines apart whose features are equal.
ROW_KEY = "row_key"


def in_subcategories(subcategories: Sequence[str] = config.MODELLED_SUBCATEGORIES) -> Column:
    """Exact match on the sub-category; case, padding and null all fail."""
    return F.col("product_analytic_sub_category").isin(*subcategories)


def in_period(
    ts: str | Column = "order_ts",
    after: dt.datetime = config.PERIOD_AFTER,
    until: dt.datetime = config.PERIOD_UNTIL,
) -> Column:
    """Order time after ``after`` and not after ``until``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    # Bounds are given as text: a Python datetime would pass through the session's time zone.
    lo = F.lit(after.isoformat(" ")).cast("timestamp_ntz")
    hi = F.lit(until.isoformat(" ")).cast("timestamp_ntz")
    return (col > lo) & (col <= hi)


def in_whole_days(
    ts: str | Column = "order_ts",
    first_day: dt.date = config.YEAR_FIRST_DAY,
    last_day: dt.date = config.YEAR_LAST_DAY,
) -> Column:
    """Calendar date of the order time between two dates, both included."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col).between(F.lit(first_day), F.lit(last_day))


def filter_subcategories(
    raw: DataFrame, subcategories: Sequence[str] = config.MODELLED_SUBCATEGORIES
) -> DataFrame:
    """Keep lines of the modelled sub-categories; the filter reaches the Parquet scan."""
    return raw.where(in_subcategories(subcategories))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, failing on an unknown name (Spark would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*names)


def deduplicate(raw: DataFrame, identifiers: Sequence[str] = config.IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop identifier columns and keep each distinct remaining row once.

    Nulls compare equal and text compares as stored, so ``100`` and
    ``100.0`` stay apart.  Spark aggregates partially on the map side, so
    repeats are removed before the shuffle as far as possible.
    """
    return drop_columns(raw, identifiers).distinct()


def blank_text_to_null(df: DataFrame) -> DataFrame:
    """Turn empty and all-white-space cells of every text column into null."""
    return df.select(
        *[
            text.blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def with_parsed_values(df: DataFrame) -> DataFrame:
    """Add ``gmv_value`` and ``order_ts`` parsed from the raw text columns."""
    return df.withColumn("gmv_value", text.parse_decimal("gmv")).withColumn(
        "order_ts", text.parse_timestamp("order_date")
    )


def clean_order_lines(
    raw: DataFrame,
    subcategories: Sequence[str] = config.MODELLED_SUBCATEGORIES,
    whole_days: bool = False,
    after: dt.datetime = config.PERIOD_AFTER,
    until: dt.datetime = config.PERIOD_UNTIL,
    identifiers: Sequence[str] = config.IDENTIFIER_COLUMNS,
    row_key: bool = False,
) -> DataFrame:
    """Typed, de-duplicated lines of the modelled sub-categories in the period.

    The period is order time after ``after`` and not after ``until``.  With
    ``whole_days`` it is judged by calendar date instead, July to June
    inclusive.  Columns named in ``identifiers`` are dropped before
    de-duplication; other identifier columns take part in it and stay.
    With ``row_key``, each line also gets a hash of its raw values, which
    differ from line to line.
    """
    ts = text.parse_timestamp("order_date")
    period = in_whole_days(ts) if whole_days else in_period(ts, after, until)
    stay = [c for c in config.IDENTIFIER_COLUMNS if c not in identifiers]
    raw_columns = [*stay, *config.DEDUP_COLUMNS]
    kept = raw.where(
        in_subcategories(subcategories) & text.parse_decimal("gmv").isNotNull() & ts.isNotNull() & period
    )
    distinct_raw = kept.select(*raw_columns).distinct()
    if row_key:
        distinct_raw = distinct_raw.withColumn(ROW_KEY, F.xxhash64(*raw_columns))
    return typed_lines(distinct_raw, stay, [ROW_KEY] if row_key else [])


def typed_lines(distinct_raw: DataFrame, stay: Sequence[str] = (), keys: Sequence[str] = ()) -> DataFrame:
    """Cleaned lines from raw ones that passed every check: typed, with blank texts as null.

    Columns in ``keys`` come first; ``stay`` names identifiers that stay.
    """
    return blank_text_to_null(distinct_raw).select(
        *keys,
        text.parse_timestamp("order_date").alias("order_ts"),
        *stay,
        text.parse_decimal("gmv").alias("gmv"),
        *[c for c in CLEAN_COLUMNS if c not in ("order_ts", "gmv")],
    )


def rejection_reason(
    subcategories: Sequence[str] = config.MODELLED_SUBCATEGORIES,
    after: dt.datetime = config.PERIOD_AFTER,
    until: dt.datetime = config.PERIOD_UNTIL,
) -> Column:
    """The first check a raw line fails, or null when it passes them all."""
    ts = text.parse_timestamp("order_date")
    return (
        F.when(~F.coalesce(in_subcategories(subcategories), F.lit(False)), F.lit("subcategory"))
        .when(text.parse_decimal("gmv").isNull(), F.lit("gmv"))
        .when(ts.isNull(), F.lit("order_date"))
        .when(~in_period(ts, after, until), F.lit("period"))
    )


def quarantine_order_lines(
    raw: DataFrame, after: dt.datetime = config.PERIOD_AFTER, until: dt.datetime = config.PERIOD_UNTIL
) -> DataFrame:
    """Raw lines that cleaning rejects, all columns kept, with the first reason."""
    return raw.withColumn("reason", rejection_reason(after=after, until=until)).where(F.col("reason").isNotNull())


def passes_row_checks(
    subcategories: Sequence[str] = config.MODELLED_SUBCATEGORIES,
    after: dt.datetime = config.PERIOD_AFTER,
    until: dt.datetime = config.PERIOD_UNTIL,
) -> Column:
    """True when a raw line passes the sub-category, GMV, date and period checks."""
    ts = text.parse_timestamp("order_date")
    return F.coalesce(
        in_subcategories(subcategories)
        & text.parse_decimal("gmv").isNotNull()
        & ts.isNotNull()
        & in_period(ts, after, until),
        F.lit(False),
    )
