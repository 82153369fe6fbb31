"""Categorical encodings fitted on cleaned order lines.

* Frequency encoding of the product vertical: each exact vertical text's
  share of the lines that have a vertical.
* Indicator levels of payment type and sub-category: the sorted distinct
  values, the first of which is the baseline and gets no indicator.

The fitted tables are small aggregates.  They are saved with the model,
so scoring needs no training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERTICAL = "product_analytic_vertical"
ENCODED_VERTICAL = "product_analytic_vertical_encoded"


def share_of_total(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add each row's share of the column total.

    The total is a one-row aggregate of ``counts`` itself, broadcast and
    joined to every row inside the same plan, so Spark computes ``counts``
    once and reuses it for the total.
    """
    total = counts.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.withColumn(share_col, F.col(count_col) / F.col("_total")).drop("_one", "_total")


def vertical_frequency(clean: DataFrame) -> DataFrame:
    """Lines and frequency per exact vertical text; frequencies sum to 1."""
    counts = clean.where(F.col(VERTICAL).isNotNull()).groupBy(VERTICAL).agg(F.count(F.lit(1)).alias("lines"))
    return share_of_total(counts, "lines", "frequency")


def encoding_levels(clean: DataFrame, columns: Sequence[str] = ("payment_type", "product_analytic_sub_category")) -> DataFrame:
    """Indicator levels per column: sorted distinct non-null values, first one dropped.

    Strings sort by code point.  The distinct values of each column are
    few, so the ranking window holds only those values.
    """
    distinct_values = None
    for c in columns:
        part = clean.select(F.lit(c).alias("column"), F.col(c).alias("level")).where(F.col("level").isNotNull()).distinct()
        distinct_values = part if distinct_values is None else distinct_values.unionByName(part)
    ranked = distinct_values.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column").orderBy("level"))
    )
    return ranked.where(F.col("rank") > 1).select(
        "column", (F.col("rank") - 1).cast("int").alias("position"), "level"
    )


def indicator(c: str, level: str) -> Column:
    """1 when ``c`` equals ``level`` exactly, else 0 (null included)."""
    return F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0))


def apply_vertical_frequency(df: DataFrame, frequency: DataFrame) -> DataFrame:
    """Add the vertical's fitted frequency; null for a null or unseen vertical."""
    lookup = frequency.select(F.col(VERTICAL).alias("_fv_vertical"), F.col("frequency").alias(ENCODED_VERTICAL))
    return df.join(lookup, F.col(VERTICAL) == F.col("_fv_vertical"), "left").drop("_fv_vertical")
