"""Row checks for scoring requests and the monthly spend table.

Each check yields the list of rule names a row breaks, in a fixed order,
as an array column; an empty list means the row is sound.  Checks are
plain expressions, so they run inside code-generated stages and need no
shuffle, except the duplicate-month check of the spend table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise import config


def _rule(name: str, ok: Column) -> Column:
    """The rule name when ``ok`` is false or null."""
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))


def _finite_at_least(c: str, lower: float) -> Column:
    col = F.col(c)
    return (col >= F.lit(lower)) & ~F.isnan(col) & (col < F.lit(float("inf")))


def _at_least(c: str, lower: float) -> Column:
    """Spark counts NaN as larger than any number, so it is ruled out by name."""
    return (F.col(c) >= F.lit(lower)) & ~F.isnan(c)


def request_violations(period: config.Period = config.TRAINING_YEAR) -> Column:
    """Names of the scoring-form rules a request breaks, in rule order.

    The order date must lie in ``period``.
    """
    rules = [
        _rule("order_date", F.col("order_date").between(F.lit(period.first_day), F.lit(period.last_day))),
        _rule("Month", F.col("Month").between(1, 12)),
        _rule("sla", F.col("sla") >= 1),
        _rule("product_mrp", _at_least("product_mrp", 0.0)),
        _rule("product_procurement_sla", F.col("product_procurement_sla") >= 0),
        _rule("Special_day_holiday", F.col("Special_day_holiday").isin(0, 1)),
        _rule("payment_type", F.col("payment_type").isin(*config.PAYMENT_TYPES)),
        _rule("product_analytic_sub_category", F.col("product_analytic_sub_category").isin(*config.MODELLED_SUBCATEGORIES)),
        _rule("Marketing_spend_in_CR", _at_least("Marketing_spend_in_CR", 0.0)),
    ]
    return F.array_compact(F.array(*rules))


def validate_requests(requests: DataFrame, period: config.Period = config.TRAINING_YEAR) -> DataFrame:
    """Add ``violations`` and ``is_valid`` to every request."""
    return requests.withColumn("violations", request_violations(period)).withColumn(
        "is_valid", F.size("violations") == 0
    )


def validate_spend_table(spend: DataFrame) -> DataFrame:
    """Add ``problems`` and ``is_valid`` to every monthly spend row.

    The duplicate check counts rows per (Year, Month) with a window; the
    spend table has one row per month, so each window is tiny.
    """
    per_month = Window.partitionBy("Year", "Month")
    spend_value = F.col("Total_Investment_in_CR")
    checked = spend.withColumn("_rows_in_month", F.count(F.lit(1)).over(per_month))
    problems = F.array_compact(
        F.array(
            _rule("year_month", F.col("Year").isNotNull() & F.col("Month").between(1, 12)),
            _rule("duplicate", F.col("_rows_in_month") == 1),
            _rule("spend", _finite_at_least("Total_Investment_in_CR", 0.0) & spend_value.isNotNull()),
        )
    )
    return checked.select(
        "Year", "Month", "Total_Investment_in_CR", problems.alias("problems")
    ).withColumn("is_valid", F.size("problems") == 0)
