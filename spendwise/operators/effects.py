"""How much each feature raised or lowered a prediction: Shapley values of the forest.

With some features known, a tree's value follows the splits on known
features and averages both branches of the others, weighted by the rows that
the tree was fitted on.  A leaf then counts in full if the row meets its
conditions on known features, times the share of rows that went the leaf's
way at the other splits.  So a leaf's part in the effects depends only on
which of its features' conditions the row meets, and is tabulated for each
combination of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise import config

EFFECTS = tuple(f"{name}_effect" for name in config.FEATURES)
# Neighbouring leaves whose effects are read together.
TOGETHER = 16
# Rows that a task explains at once.
AT_ONCE = 100_000


def forest_leaves(nodes: DataFrame) -> DataFrame:
    """Each leaf of a forest's ``nodes`` (as MLlib saves them): its value, and for each feature its limits and share.

    A leaf takes rows above ``lower`` and up to ``upper``.  ``share`` is the
    part of training rows that went its way at the splits on that feature.
    """
    limits = "lower array<double>, upper array<double>, share array<double>"
    rows = nodes.select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        F.col("nodeData.prediction").alias("value"),
        F.element_at("nodeData.impurityStats", 1).alias("rows"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
    )
    return rows.groupBy("tree").applyInPandas(tree_leaves, f"tree int, value double, {limits}")


def tree_leaves(nodes: pd.DataFrame) -> pd.DataFrame:
    """The leaves of one tree, whose nodes are numbered from the root down."""
    nodes = nodes.sort_values("id", ignore_index=True)
    size = (len(nodes), len(config.FEATURES))
    lower, upper, share = np.full(size, -np.inf), np.full(size, np.inf), np.ones(size)
    for node in nodes.itertuples():
        if node.left < 0:
            continue
        for child, limit in ((node.left, upper), (node.right, lower)):
            for table in (lower, upper, share):
                table[child] = table[node.id]
            limit[child, node.feature] = node.threshold
            share[child, node.feature] *= nodes["rows"][child] / node.rows
    leaf = nodes["left"] < 0
    found = {c: list(table[leaf]) for c, table in (("lower", lower), ("upper", upper), ("share", share))}
    return pd.DataFrame({"tree": nodes["tree"][leaf], "value": nodes["value"][leaf]} | found)


def effects_by_combination(value: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Effects (leaf, combination, feature) of leaves with ``share`` (leaf, feature).

    Bit i of a combination says that the row meets the condition on feature
    i.  The mean over all orders of features is the integral, over the chance
    that a feature is known, of the change when one more becomes known.  That
    is a polynomial, which a few points integrate exactly.
    """
    width = share.shape[1]
    met = np.arange(1 << width)[:, None] >> np.arange(width) & 1
    share = share[:, None, :]
    points, weights = np.polynomial.legendre.leggauss((width + 1) // 2)
    total = 0.0
    for chance, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factor = chance * met + (1 - chance) * share
        total = total + weight * (met - share) * factor.prod(axis=2, keepdims=True) / factor
    return total * value[:, None, None]


@dataclass
class LeafEffects:
    """A table from which the effects of some leaves are read.

    Neighbouring leaves share most conditions, so they tell few combinations
    of values apart.  Each combination is worked out once for all its rows.
    """

    effects: np.ndarray  # (leaf and combination of met conditions, feature)
    first: np.ndarray  # where each leaf starts in them
    # For each feature in a condition: its number, what each range of its values adds to the number of a
    # row's combination, and for each of these what it adds to every leaf's place in ``effects``.
    conditions: list[tuple[int, np.ndarray, np.ndarray]]

    def add_to(self, total: np.ndarray, ranges: np.ndarray) -> None:
        """Add the effects to the ``total`` (row, feature) of rows whose values lie in ``ranges`` (feature, row)."""
        rows = np.zeros(len(total), dtype=int)
        for n, adds, _ in self.conditions:
            rows += adds.take(ranges[n])
        found = np.bincount(rows) > 0
        total += self.of_combinations(np.flatnonzero(found)).take((np.cumsum(found) - 1).take(rows), axis=0)

    def of_combinations(self, numbers: np.ndarray) -> np.ndarray:
        """The effects (combination, feature) of the combinations with these ``numbers``."""
        places = np.repeat(self.first[None], len(numbers), axis=0)
        for _, _, met in self.conditions:
            numbers, kind = np.divmod(numbers, len(met))
            places += met[kind]
        return sum(self.effects.take(leaf, axis=0) for leaf in places.T)


def tree_effects(leaves: pd.DataFrame, limits: list[np.ndarray]) -> Iterator[LeafEffects]:
    """Tables for the leaves of a tree, for values in the ranges between ``limits`` of each feature."""
    lower, upper, share = (np.stack(leaves[c]) for c in ("lower", "upper", "share"))
    used = np.isfinite(lower) | np.isfinite(upper)
    widths = used.sum(axis=1)
    first = np.cumsum(1 << widths) - (1 << widths)
    effects = np.zeros((np.sum(1 << widths), used.shape[1]))
    for width in set(widths) - {0}:
        here = np.flatnonzero(widths == width)
        features = np.nonzero(used[here])[1].reshape(-1, width)
        places = first[here, None] + np.arange(1 << width)
        own = effects_by_combination(leaves["value"].to_numpy()[here], np.take_along_axis(share[here], features, axis=1))
        effects[places[:, :, None], features[:, None, :]] = own
    bits = np.where(used, 1 << np.maximum(used.cumsum(axis=1) - 1, 0), 0)
    met = []
    for n, known in enumerate(limits):
        highest = np.append(known, np.inf)[:, None]  # value of each range
        met.append((highest > lower[:, n]) & (highest <= upper[:, n]))
    # Leaves come from left to right.
    for start in range(0, len(leaves), TOGETHER):
        some = slice(start, start + TOGETHER)
        conditions, combinations = [], 1
        for n in np.flatnonzero(used[some].any(axis=0)):
            own = met[n][:, some]
            # Ranges that all these leaves treat alike count as one.
            _, sample, kind = np.unique(own @ (1 << np.arange(own.shape[1])), return_index=True, return_inverse=True)
            conditions.append((n, kind * combinations, own[sample] * bits[some, n]))
            combinations *= len(sample)
        yield LeafEffects(effects, first[some], conditions)


def forest_limits(leaves: pd.DataFrame) -> list[np.ndarray]:
    """For each feature the limits between values that the forest tells apart."""
    both = np.concatenate([np.stack(leaves[c]) for c in ("lower", "upper")])
    return [np.unique(c[np.isfinite(c)]) for c in both.T]


def effects_of_rows(trees: list[pd.DataFrame], limits: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The effect (row, feature) of every feature on the mean of the trees' values."""
    ranges = np.stack([np.searchsorted(known, column) for known, column in zip(limits, rows.T, strict=True)])
    total = np.zeros(rows.shape)
    for tree in trees:
        for table in tree_effects(tree, limits):
            table.add_to(total, ranges)
    return total / len(trees)


def many_rows(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[np.ndarray]:
    """The rows of ``batches``, about :data:`AT_ONCE` at a time, since tables are made anew each time."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in batch]))
        if sum(map(len, held)) >= AT_ONCE:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def with_effects(scored: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add ``expected_prediction`` and the effect of each feature, which add up to ``prediction``.

    Effects are null where the prediction is.
    """
    # The leaves are as small as the forest itself, which every task holds too.
    table = leaves.toPandas()
    trees = [tree for _, tree in table.groupby("tree")]
    expected = np.mean([tree["value"] @ np.stack(tree["share"]).prod(axis=1) for tree in trees])
    shared = scored.sparkSession.sparkContext.broadcast((trees, forest_limits(table)))

    @F.pandas_udf(", ".join(f"{name} double" for name in EFFECTS))
    def effects(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for rows in many_rows(columns):
            yield pd.DataFrame(effects_of_rows(*shared.value, rows), columns=list(EFFECTS))

    found = scored.withColumn("_effects", effects(*config.FEATURES))
    known = F.col("prediction").isNotNull()
    return found.withColumns(
        {"expected_prediction": F.lit(float(expected))} | {e: F.when(known, F.col(f"_effects.{e}")) for e in EFFECTS}
    ).drop("_effects")
