"""Calendar expressions: year and month, month length and paydays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendwise import config


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c: str | Column) -> Column:
    return F.year(_col(c)).cast("int")


def month_of(c: str | Column) -> Column:
    return F.month(_col(c)).cast("int")


def days_in_month(c: str | Column) -> Column:
    """Number of days in the month of a date or timestamp (29 for February 2016)."""
    return F.dayofmonth(F.last_day(_col(c))).cast("int")


def is_payday(c: str | Column, paydays: Sequence[int] = config.PAYDAYS) -> Column:
    """1 when the day of month is a payday, else 0; null for a null date."""
    return F.dayofmonth(_col(c)).isin(*paydays).cast("int")


def calendar_date(c: str | Column) -> Column:
    """The calendar date of a local timestamp."""
    return F.to_date(_col(c))
