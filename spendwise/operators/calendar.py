"""Sale-day calendar operators.

A calendar row covers whole days from ``start_date`` to ``end_date``.
Rather than testing every order line against every range (a nested-loop
range join), the calendar is expanded once into one row per covered day.
Lines then find their day with an equi-join on the calendar date, which
never multiplies rows because the day table has one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.session import broadcast_if_small

# A calendar of a century of days is still tiny; above this the day table
# is joined with a shuffle instead of a broadcast.
MAX_BROADCAST_DAYS = 1_000_000


def covered_days(special_days: DataFrame) -> DataFrame:
    """One row per (day, occasion) covered by a range; empty ranges cover nothing.

    ``inner`` is true when the day is not the last day of that range.
    """
    valid = special_days.where(F.col("end_date") >= F.col("start_date"))
    return valid.select(
        "occasion",
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
        "end_date",
    ).select("day", "occasion", (F.col("day") < F.col("end_date")).alias("inner"))


def special_day_table(special_days: DataFrame) -> DataFrame:
    """One row per covered day.

    ``covered`` days lie in some range; ``inner`` days lie in some range
    that does not end on that day, so every moment of the day up to and
    including the next midnight is inside that range.
    """
    return covered_days(special_days).groupBy("day").agg(
        F.array_sort(F.collect_set("occasion")).alias("occasions"),
        F.max(F.col("inner")).alias("inner"),
    )


def expand_special_days(special_days: DataFrame) -> DataFrame:
    """Every covered calendar day with the sorted names of the occasions covering it."""
    return special_day_table(special_days).select("day", "occasions")


def _day_lookup(special_days: DataFrame) -> DataFrame:
    days = special_day_table(special_days).select(
        F.col("day").alias("_sd_day"), F.col("inner").alias("_sd_inner")
    )
    return broadcast_if_small(days, MAX_BROADCAST_DAYS)


def flag_special_days(
    df: DataFrame,
    special_days: DataFrame,
    ts: str = "order_ts",
    flag: str = "Special_day_holiday",
    whole_day_flag: str | None = "special_whole_day",
) -> DataFrame:
    """Add sale-day flags for a timestamp column.

    ``flag`` is 1 when the time lies between a range's first day at 00:00
    and its last day at 00:00, both included, so an order later on the last
    day is not flagged.  ``whole_day_flag`` is 1 when the calendar date lies
    in a range.  The row count never changes.
    """
    days = _day_lookup(special_days)
    day = F.to_date(F.col(ts))
    joined = df.join(days, day == F.col("_sd_day"), "left")
    matched = F.col("_sd_day").isNotNull()
    at_midnight = F.col(ts) == F.col("_sd_day").cast("timestamp_ntz")
    out = joined.withColumn(
        flag, F.when(matched & (F.col("_sd_inner") | at_midnight), 1).otherwise(0)
    )
    if whole_day_flag:
        out = out.withColumn(whole_day_flag, matched.cast("int"))
    return out.drop("_sd_day", "_sd_inner")


def flag_special_dates(df: DataFrame, special_days: DataFrame, date_col: str, flag: str) -> DataFrame:
    """Add ``flag``: 1 when a date lies in some range, both ends included; null dates give 0."""
    days = _day_lookup(special_days).select("_sd_day")
    joined = df.join(days, F.col(date_col) == F.col("_sd_day"), "left")
    return joined.withColumn(flag, F.col("_sd_day").isNotNull().cast("int")).drop("_sd_day")


def overlapping_ranges(special_days: DataFrame) -> DataFrame:
    """Pairs of ranges that share at least one day, with the shared span.

    Two ranges overlap exactly when the one that starts later (or either,
    on a tie) starts on a day the other covers.  Each range's days are
    therefore equi-joined with the other ranges' start days: every
    overlapping pair is found once, on the later start day, so the work
    grows with the number of pairs, not with pairs times shared days.
    """
    valid = special_days.where(F.col("end_date") >= F.col("start_date"))
    covering = valid.select(
        F.col("occasion").alias("cover"),
        F.col("start_date").alias("cover_start"),
        F.col("end_date").alias("cover_end"),
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
    )
    starting = valid.select(
        F.col("occasion").alias("starter"), F.col("start_date").alias("day"), F.col("end_date").alias("starter_end")
    )
    pairs = covering.join(starting, "day").where(
        (F.col("cover") != F.col("starter"))
        & ((F.col("day") > F.col("cover_start")) | (F.col("cover") < F.col("starter")))
    )
    return pairs.select(
        F.least("cover", "starter").alias("occasion_a"),
        F.greatest("cover", "starter").alias("occasion_b"),
        F.col("day").alias("overlap_start"),
        F.least("cover_end", "starter_end").alias("overlap_end"),
    )


def count_days_in(special_days: DataFrame, first_day, last_day) -> Column:
    """Scalar subquery: number of covered days between two dates, both included."""
    table = special_day_table(special_days).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return table.select(F.count(F.lit(1))).scalar()
