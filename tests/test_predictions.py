"""Ranges and feature effects of a small forest, against loops over training lines and over all subsets of features."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendwise import config
from spendwise.operators import effects, model
from spendwise.operators.model import ForestParams
from spendwise.sources import artifacts

SMALL = ForestParams(num_trees=20, max_depth=6)
ROWS = (
    "row_key long, Month int, sla int, product_mrp double, product_procurement_sla int, Special_day_holiday int,"
    "daily_proportional_investment_in_CR double, Prepaid int, product_analytic_vertical_encoded double,"
    "GamingAccessory int, HomeAudio int, gmv double"
)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up training rows whose GMV depends on some features and their interplay."""
    pick = random.Random(5)
    made = []
    for n in range(600):
        month, sla, price, special, spend = pick.randrange(1, 13), pick.randrange(5), pick.uniform(10, 900), pick.randrange(2), pick.random()
        gmv = price * (0.9 - 0.3 * special * (sla > 2)) + 40 * spend * month + pick.choice([0, 0, 30])
        made.append((n, month, sla, price, 3, special, spend, pick.randrange(2), pick.random(), 0, pick.randrange(2), gmv))
    return spark.createDataFrame(made, ROWS).cache()


@pytest.fixture(scope="module")
def forest(rows):
    return model.fit_forest(rows, ForestParams(num_trees=3, max_depth=5, min_instances_per_node=10))


def test_effects_equal_the_mean_over_all_orders(spark, rows, forest, tables_dir):
    forest.write().save(f"{tables_dir}/forest")
    nodes = artifacts.read_forest_nodes(spark, tables_dir)
    trees = {}
    for r in nodes.collect():
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData

    def value(tree, row, known, at=0):
        node = tree[at]
        if node.leftChild < 0:
            return node.prediction
        sides = node.leftChild, node.rightChild
        if node.split.featureIndex in known:
            return value(tree, row, known, sides[row[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0]])
        return sum(value(tree, row, known, s) * tree[s].impurityStats[0] for s in sides) / node.impurityStats[0]

    incomplete = rows.limit(1).withColumn("sla", F.lit(None).cast("int")).withColumn("row_key", F.lit(-1))
    some = rows.where("row_key < 4").unionAll(incomplete)
    found = {r.row_key: r for r in effects.with_effects(model.predict(forest, some), effects.forest_leaves(nodes)).collect()}
    missing = found.pop(-1)
    assert missing.prediction is None and all(missing[e] is None for e in effects.EFFECTS)
    count = len(config.FEATURES)
    for row in found.values():
        features = [row[c] for c in config.FEATURES]
        mean = {
            known: sum(value(t, features, known) for t in trees.values()) / len(trees)
            for size in range(count + 1) for known in combinations(range(count), size)
        }
        assert row.expected_prediction == pytest.approx(mean[()]) == pytest.approx(missing.expected_prediction)
        assert row.prediction == pytest.approx(row.expected_prediction + sum(row[e] for e in effects.EFFECTS))
        for i, effect in enumerate(effects.EFFECTS):
            want = sum(
                (mean[tuple(sorted((*known, i)))] - mean[known])
                * math.factorial(len(known)) * math.factorial(count - 1 - len(known)) / math.factorial(count)
                for known in mean if i not in known
            )
            assert row[effect] == pytest.approx(want, abs=1e-6)
        assert row.product_procurement_sla_effect == row.GamingAccessory_effect == 0


def test_rows_that_leaves_treat_alike_are_explained_once(spark, rows, forest, tables_dir, monkeypatch):
    """Rows with other prices between the same limits add no work, and get equal effects in any batch."""
    forest.write().save(f"{tables_dir}/forest")
    leaves = effects.forest_leaves(artifacts.read_forest_nodes(spark, tables_dir)).toPandas()
    trees, limits = [tree for _, tree in leaves.groupby("tree")], effects.forest_limits(leaves)
    price = config.FEATURES.index("product_mrp")
    few = np.tile(np.array(rows.select(*config.FEATURES).first(), dtype=float), (len(limits[price]) + 1, 1))
    few[:, price] = [*limits[price], limits[price][-1] + 1]
    explained, of_combinations = [], effects.LeafEffects.of_combinations
    monkeypatch.setattr(
        effects.LeafEffects, "of_combinations", lambda table, numbers: explained.append(len(numbers)) or of_combinations(table, numbers)
    )
    once = effects.effects_of_rows(trees, limits, few)
    expected, explained[:] = list(explained), []
    many = np.repeat(few, 50, axis=0)
    many[:, price] -= np.tile(np.linspace(0, 1e-6, 50), len(few))
    assert np.array_equal(effects.effects_of_rows(trees, limits, many), np.repeat(once, 50, axis=0))
    assert explained == expected


def test_lines_with_equal_features_are_fitted_together(spark, rows):
    same = rows.limit(1).drop("gmv").crossJoin(spark.range(20).select(F.col("id").cast("double").alias("gmv")))
    found = model.lines_by_features(same, most=8).collect()
    assert [(r.gmv, round(r.lines, 9)) for r in found] == [(9.5, round(20 / 3, 9))] * 3


def test_leaf_size_counts_lines(spark, rows):
    """Two combinations of features with 60 and 40 lines: only the first may have a leaf of 50 lines."""
    first = rows.limit(1).drop("sla", "gmv")
    lines = spark.range(100).select((F.col("id") < 60).cast("int").alias("sla"), (F.col("id") < 60).cast("double").alias("gmv"))
    weighted = model.lines_by_features(first.crossJoin(lines), most=100)
    assert weighted.count() == 2

    def nodes(least):
        pipeline = model.forest_pipeline(ForestParams(num_trees=1, min_instances_per_node=least), 100)
        pipeline.getStages()[-1].setBootstrap(False)
        return pipeline.fit(weighted).stages[-1].totalNumNodes

    assert (nodes(40), nodes(50)) == (3, 1)
