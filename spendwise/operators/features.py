"""The ten model features, for training lines and for scoring requests.

Training and scoring share the same indicator and frequency
expressions; only the spend feature differs (see
:func:`request_features`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise import config
from spendwise.functions import calendar as cal
from spendwise.operators import allocation, calendar, encoding

SPEND_FEATURE = "daily_proportional_investment_in_CR"


def training_features(
    clean: DataFrame,
    spend: DataFrame,
    special_days: DataFrame,
    frequency: DataFrame | None = None,
    whole_day_flags: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Ten features and the GMV label for every cleaned line, nulls kept.

    The allocation and the frequency table are aggregates of ``clean``
    itself.  ``Special_day_holiday`` follows the midnight bound of a
    sale's last day; with ``whole_day_flags`` every moment of a sale day
    counts.  Columns of ``clean`` named in ``keep`` stay as they are.
    """
    alloc = allocation.allocate_spend(clean, spend)
    if frequency is None:
        frequency = encoding.vertical_frequency(clean)
    lines = allocation.attach_daily_spend(clean, alloc, SPEND_FEATURE)
    lines = calendar.flag_special_days(lines, special_days, whole_day_flag="_whole_day")
    if whole_day_flags:
        lines = lines.withColumn("Special_day_holiday", F.col("_whole_day"))
    lines = encoding.apply_vertical_frequency(lines, frequency)
    return feature_columns(lines, keep)


def feature_columns(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns in ``keep``, the ten features in model order and the label."""
    return lines.select(
        *keep,
        F.col("Month"),
        "sla",
        "product_mrp",
        "product_procurement_sla",
        "Special_day_holiday",
        SPEND_FEATURE,
        *[encoding.indicator("payment_type", lvl).alias(lvl) for lvl in config.PAYMENT_INDICATORS],
        encoding.ENCODED_VERTICAL,
        *[
            encoding.indicator("product_analytic_sub_category", lvl).alias(lvl)
            for lvl in config.SUBCATEGORY_INDICATORS
        ],
        F.col("gmv"),
    )


def request_features(
    requests: DataFrame,
    frequency: DataFrame,
    keep: Sequence[str] = ("request_id", "received_at"),
    daily_spend: Column | None = None,
) -> DataFrame:
    """The same ten features for scoring requests, each row on its own.

    Month and the sale-day flag are taken as supplied.  The spend feature
    is the supplied spend divided by the length of the order date's
    month, with no share applied: callers should supply the spend
    allocated to the sub-category for that month.  ``daily_spend`` replaces
    that feature.
    """
    if daily_spend is None:
        daily_spend = F.col("Marketing_spend_in_CR") / cal.days_in_month("order_date")
    with_freq = encoding.apply_vertical_frequency(requests, frequency)
    return with_freq.select(
        *keep,
        "Month",
        "sla",
        "product_mrp",
        "product_procurement_sla",
        "Special_day_holiday",
        daily_spend.alias(SPEND_FEATURE),
        *[encoding.indicator("payment_type", lvl).alias(lvl) for lvl in config.PAYMENT_INDICATORS],
        encoding.ENCODED_VERTICAL,
        *[
            encoding.indicator("product_analytic_sub_category", lvl).alias(lvl)
            for lvl in config.SUBCATEGORY_INDICATORS
        ],
    )


def model_ready(features: DataFrame) -> DataFrame:
    """Rows the model uses: a missing vertical frequency counts as 0, other nulls exclude the row."""
    filled = features.withColumn(
        encoding.ENCODED_VERTICAL, F.coalesce(F.col(encoding.ENCODED_VERTICAL), F.lit(0.0))
    )
    complete = None
    for c in config.FEATURES:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return filled.where(complete)
