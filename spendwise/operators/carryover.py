"""How much GMV marketing spend brings in its own month and in the next.

Order lines are first added up to one row for each month and sub-category.
Spend counts in full, not by share: shares follow from GMV.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise import config
from spendwise.operators import allocation

SUB_CATEGORY = "product_analytic_sub_category"
VALUES = ("base_gmv", "same_month_gmv_per_cr", "next_month_gmv_per_cr", "rmse_held_out", "rmse_baseline")
# Differences below this share of the values count as rounding errors.
TOLERANCE = 1e-9


def monthly_gmv_and_spend(
    clean: DataFrame, spend: DataFrame, subcategories: tuple[str, ...] = config.MODELLED_SUBCATEGORIES
) -> DataFrame:
    """``gmv``, ``spend`` and ``spend_before`` of each sub-category in every month that has both spends."""
    month = F.make_date("Year", "Month", F.lit(1))
    # One row for each month.
    spends = spend.groupBy(month.alias("month")).agg(F.max("Total_Investment_in_CR").alias("spend"))
    before = spends.select(F.add_months("month", 1).alias("month"), F.col("spend").alias("spend_before"))
    names = F.explode(F.array(*[F.lit(name) for name in subcategories])).alias(SUB_CATEGORY)
    months = spends.join(before, "month").where("spend IS NOT NULL AND spend_before IS NOT NULL").select("*", names)
    gmv = allocation.monthly_gmv(clean).select(month.alias("month"), SUB_CATEGORY, "gmv")
    return months.join(gmv, ["month", SUB_CATEGORY], "left").fillna(0.0, ["gmv"])


def fit(rows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares coefficients, and the directions of ``rows`` that determine them."""
    left, sizes, directions = np.linalg.svd(rows, full_matrices=False)
    known = sizes > TOLERANCE * sizes.max(initial=0.0)
    directions = directions[known]
    return directions.T @ ((left.T @ target)[known] / sizes[known]), directions


def determined(directions: np.ndarray, row: np.ndarray) -> bool:
    """Whether every least-squares fit gives ``row`` the same value."""
    return bool(np.linalg.norm(row - directions.T @ (directions @ row)) <= 1e-6 * np.linalg.norm(row))


def effect_of_spend(months: pd.DataFrame) -> pd.DataFrame:
    """The fit over the months of one sub-category, and its error in months left out of it."""
    months = months.sort_values("month")
    gmv = months["gmv"].to_numpy()
    rows = np.column_stack([np.ones(len(months)), months["spend"], months["spend_before"]])
    size = np.abs(rows).max(axis=0)
    size[size == 0] = 1.0
    rows = rows / size
    coefficients, directions = fit(rows, gmv)
    found = [c if determined(directions, axis) else None for c, axis in zip(coefficients / size, np.eye(3), strict=True)]
    errors, baseline = [], []
    for n in range(len(months)):
        others = np.arange(len(months)) != n
        coefficients, directions = fit(rows[others], gmv[others])
        errors.append(rows[n] @ coefficients - gmv[n] if determined(directions, rows[n]) else np.nan)
        baseline.append(gmv[others].mean() - gmv[n] if others.any() else np.nan)
    found += [None if np.isnan(e).any() else float(np.sqrt(np.mean(np.square(e)))) for e in (errors, baseline)]
    return pd.DataFrame([[months[SUB_CATEGORY].iloc[0], len(months), *found]], columns=[SUB_CATEGORY, "months", *VALUES]).astype(
        dict.fromkeys(VALUES, float)
    )


def spend_carryover(months: DataFrame, subcategories: tuple[str, ...] = config.MODELLED_SUBCATEGORIES) -> DataFrame:
    """For each sub-category: GMV without spend, and GMV for a crore of spend in the same and in the next month.

    ``rmse_held_out`` is the error when each month is predicted from the
    others, ``rmse_baseline`` when their mean GMV is the prediction.  What the
    months don't determine is null.
    """
    values = ", ".join(f"{name} double" for name in VALUES)
    # A group holds one row for each month.
    found = months.groupBy(SUB_CATEGORY).applyInPandas(effect_of_spend, f"{SUB_CATEGORY} string, months long, {values}")
    names = months.sparkSession.createDataFrame([(name,) for name in subcategories], f"{SUB_CATEGORY} string")
    nullable = [F.when(~F.isnan(name), F.col(name)).alias(name) for name in VALUES]
    return names.join(found, SUB_CATEGORY, "left").fillna(0, ["months"]).select(SUB_CATEGORY, "months", *nullable)
