"""Monthly GMV and the proportional allocation of marketing spend.

Order lines are first aggregated to one row per (Year, Month,
sub-category).  Everything after that works on this small table: the
month total is a window over at most a few dozen rows, never over order
lines, and the result is broadcast back to the lines when needed.  Its
size is bounded by construction: the months of the period times the
modelled sub-categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from spendwise.functions import calendar as cal
from spendwise.session import broadcast_if_small

MONTH_KEYS = ("Year", "Month")
GROUP_KEYS = ("Year", "Month", "product_analytic_sub_category")

# A spend table with more rows than this is joined with a shuffle.
MAX_BROADCAST_SPEND_ROWS = 100_000


def with_year_month(df: DataFrame, ts: str = "order_ts") -> DataFrame:
    return df.withColumn("Year", cal.year_of(ts)).withColumn("Month", cal.month_of(ts))


def exact_sum(c: str, over: WindowSpec | None = None) -> Column:
    """The sum of a number column, the same whatever the order of the rows.

    Amounts are added as decimals with eight places, so equal amounts give
    equal sums and amounts that cancel give 0.  Amounts of 1e20 or more do
    not fit and are added as floating-point numbers.
    """
    parts = F.sum(F.col(c).try_cast("decimal(28,8)")), F.sum(c), F.max(F.abs(c))
    exact, rough, largest = (part.over(over) for part in parts) if over else parts
    return F.when(largest < 1e20, exact.cast("double")).otherwise(rough)


def monthly_gmv(clean: DataFrame) -> DataFrame:
    """Line count and GMV per (Year, Month, sub-category) with at least one line."""
    return (
        with_year_month(clean)
        .groupBy(*GROUP_KEYS)
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum("gmv").alias("gmv"))
    )


def spend_lookup(spend: DataFrame) -> DataFrame:
    """One spend row per month, broadcast after a size check."""
    one_per_month = spend.select(*MONTH_KEYS, "Total_Investment_in_CR").dropDuplicates(list(MONTH_KEYS))
    return broadcast_if_small(one_per_month, MAX_BROADCAST_SPEND_ROWS)


def allocate_spend(clean: DataFrame, spend: DataFrame) -> DataFrame:
    """Share each month's spend among sub-categories in proportion to GMV.

    ``gmv_share`` is null when the month's GMV is 0, and a month without a
    spend row gets null spend; nulls propagate to the daily amount.
    """
    return share_spend(with_year_month(clean).groupBy(*GROUP_KEYS).agg(exact_sum("gmv").alias("gmv")), spend)


def share_spend(monthly: DataFrame, spend: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """:func:`allocate_spend` from GMV sums for each month and sub-category.

    With columns named in ``per``, each of their values is allocated on its own.
    """
    month = Window.partitionBy(*per, *MONTH_KEYS)
    shares = monthly.withColumn("month_gmv", exact_sum("gmv", month)).withColumn(
        "gmv_share", F.try_divide(F.col("gmv"), F.col("month_gmv"))
    )
    joined = shares.join(spend_lookup(spend), list(MONTH_KEYS), "left")
    first_of_month = F.make_date("Year", "Month", F.lit(1))
    return joined.select(
        *per,
        "Year",
        "Month",
        "product_analytic_sub_category",
        "gmv",
        "month_gmv",
        "gmv_share",
        "Total_Investment_in_CR",
        (F.col("gmv_share") * F.col("Total_Investment_in_CR")).alias("allocated_spend_cr"),
        cal.days_in_month(first_of_month).alias("days_in_month"),
    ).withColumn("daily_spend_cr", F.col("allocated_spend_cr") / F.col("days_in_month"))


def attach_daily_spend(
    clean: DataFrame, allocation: DataFrame, name: str = "daily_proportional_investment_in_CR"
) -> DataFrame:
    """Put the daily spend of each line's (Year, Month, sub-category) on the line.

    The allocation has at most one row per month of the period and
    sub-category, so it is broadcast.  The row count never changes.
    """
    lookup = F.broadcast(allocation.select(*GROUP_KEYS, F.col("daily_spend_cr").alias(name)))
    return with_year_month(clean).join(lookup, list(GROUP_KEYS), "left")


def spend_reconciliation(spend: DataFrame, allocation: DataFrame) -> DataFrame:
    """Per spend month: budget, GMV, spend allocated back and sub-categories allocated."""
    per_month = allocation.groupBy(*MONTH_KEYS).agg(
        F.sum("gmv").alias("month_gmv"),
        F.sum("allocated_spend_cr").alias("allocated_cr"),
        F.count(F.lit(1)).alias("subcategories"),
    )
    return spend.join(F.broadcast(per_month), list(MONTH_KEYS), "left").select(
        "Year",
        "Month",
        F.col("Total_Investment_in_CR").alias("spend"),
        "month_gmv",
        "allocated_cr",
        F.coalesce(F.col("subcategories"), F.lit(0)).cast("bigint").alias("subcategories"),
    )


def monthly_gmv_per_spend(spend: DataFrame, clean: DataFrame) -> DataFrame:
    """GMV per crore of spend for each spend month; months without lines have GMV 0."""
    per_month = with_year_month(clean).groupBy(*MONTH_KEYS).agg(F.sum("gmv").alias("month_gmv"))
    joined = spend.join(per_month, list(MONTH_KEYS), "left")
    month_gmv = F.coalesce(F.col("month_gmv"), F.lit(0.0))
    return joined.select(
        "Year",
        "Month",
        F.col("Total_Investment_in_CR").alias("spend"),
        month_gmv.alias("month_gmv"),
        F.try_divide(month_gmv, F.col("Total_Investment_in_CR")).alias("gmv_per_cr"),
    )
