"""Hashed terms of a text as features, all computed by Spark's own expressions and MLlib."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_SIZE = 1 << 18


def words(text: Column) -> Column:
    """Lower-cased runs of letters."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}]+")


def stems(words: Column, letters: int = 4) -> Column:
    """The first letters of each word, marked so that they differ from whole words."""
    return F.transform(words, lambda w: F.concat(F.lit("^"), F.substring(w, 1, letters)))


def marks(text: Column) -> Column:
    """Runs of characters that are neither letters, digits nor spaces."""
    return F.split(F.coalesce(text, F.lit("")), "[\\p{L}\\p{N}\\s]+")


def hashed(df: DataFrame, terms_column: str = "terms") -> DataFrame:
    """``df`` with ``hashed``: which of the hashed terms occur."""
    return HashingTF(numFeatures=HASH_SIZE, binary=True, inputCol=terms_column, outputCol="hashed").transform(df)


def telling_terms(labelled: DataFrame, at_least: int = 50) -> VectorSlicer:
    """Keeps the hashed terms whose occurrence depends on ``label`` beyond chance, by a chi-squared test.

    Chance is judged over all terms together.  If fewer than ``at_least``
    pass, the ``at_least`` most dependent are kept.
    """
    summary = Summarizer.metrics("count", "numNonZeros").summary(F.col("hashed")).alias("seen")
    seen = [r["seen"] for r in labelled.groupBy("label").agg(summary).collect()]
    rows = np.array([[s["count"]] for s in seen], float)
    found = np.array([s["numNonZeros"].toArray() for s in seen])
    share = found.sum(axis=0) / rows.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        dependence = np.nan_to_num((found - rows * share) ** 2 / (rows * share * (1 - share))).sum(axis=0)
    # The value that chance exceeds once in 5 million (5% over all terms), by the Wilson-Hilferty approximation.
    free = max(1, len(seen) - 1)
    least = free * (1 - 2 / (9 * free) + 5.1 * (2 / (9 * free)) ** 0.5) ** 3
    chosen = np.flatnonzero(dependence > least)
    if len(chosen) < at_least:
        chosen = np.argsort(-dependence, kind="stable")[:at_least]
    return VectorSlicer(inputCol="hashed", outputCol="features", indices=sorted(chosen.tolist()))
