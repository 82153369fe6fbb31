"""Text cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions in Unicode mode, so that \s also matches the
# no-break space, em space and the other Unicode white-space characters.
BLANK_PATTERN = r"(?U)^\s*$"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Thousands separators, NaN and infinity do not match.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"

# An ISO date-time or a bare ISO date; unlike $, \z also rejects a line break at the end.
TIMESTAMP_SHAPE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for an empty or all-white-space text, null for null."""
    return _col(c).rlike(BLANK_PATTERN)


def blank_to_null(c: str | Column) -> Column:
    """Empty or all-white-space text becomes null; anything else is kept as is."""
    col = _col(c)
    return F.when(~col.rlike(BLANK_PATTERN), col)


def strip_unicode(c: str | Column) -> Column:
    """Remove Unicode white space from both ends of a text."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def normal_form(c: str | Column) -> Column:
    """Text without surrounding Unicode white space, lower-cased."""
    return F.lower(strip_unicode(c))


def parse_decimal(c: str | Column) -> Column:
    """Parse a plain decimal text into a double; anything else gives null.

    Surrounding white space is ignored.  ``NaN``, infinity (also by
    overflow, as in ``1e999``), thousands separators and other text give
    null, so the result is always a finite number or null.
    """
    stripped = strip_unicode(c)
    value = stripped.try_cast("double")
    return F.when(
        stripped.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def parse_timestamp(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` into a local timestamp.

    Each value is judged on its own; impossible dates or times (year 0000
    included, which the common-era calendar lacks) and every other shape
    give null.  No time zone is applied.
    """
    col = _col(c)
    return F.when(col.rlike(TIMESTAMP_SHAPE_PATTERN) & ~col.startswith("0000"), col.try_cast("timestamp_ntz"))
