"""Held-out split, random-forest fitting and prediction with MLlib.

The split hashes each line's row key with the seed, so it is repeatable and
independent of partitioning and row order, and lines with equal features are
divided like any others.  Before fitting, rows are
hash-partitioned and sorted within partitions; MLlib's bootstrap draws
per partition, so this makes the fitted forest independent of how the
input happened to be partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.param import Param
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise import config
from spendwise.operators.allocation import exact_sum
from spendwise.operators.cleaning import ROW_KEY
from spendwise.session import checkpoint_root

HASH_BUCKETS = 1_000_000
# Every partition sends the statistics of all nodes, however few rows it has, so rows are dealt over few partitions.
ROWS_PER_PARTITION = 250_000
USUAL_PARTITIONS = 24
LEAST_ROWS_PER_PARTITION = 5_000
# Number of training lines that a row stands for.
LINES = "lines"
MOST_LINES = 8
LEAST_ROWS = 10_000
MANY_ROWS = 1_000_000
# Features with many values come first: splits on them part the rows most.
MANY_VALUES = ("product_mrp", "product_analytic_vertical_encoded", "daily_proportional_investment_in_CR")
FIT_ORDER = (*MANY_VALUES, *[c for c in config.FEATURES if c not in MANY_VALUES])


@dataclass(frozen=True)
class ForestParams:
    """Settings of the GMV forest.

    Every feature is considered at every split, as in an unrestricted
    regression forest; 64 bins resolve the few dozen distinct daily spend
    values.  A leaf needs at least 50 training rows: single-row leaves
    chase the rare very large lines and predict held-out rows worse.  The
    forest lives on the driver, so depth and leaf size bound its size.
    """

    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 64
    min_instances_per_node: int = 50
    seed: int = config.SEED
    fit_partitions: int | None = None
    # Memory for split statistics per pass; more lets one pass over the
    # data grow more nodes.  Cached node ids, checkpointed to the shared
    # folder, save recomputing each row's node on every pass.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True

    def key(self) -> str:
        return f"t{self.num_trees}-d{self.max_depth}-b{self.max_bins}-m{self.min_instances_per_node}-s{self.seed}"


def row_hash(seed: int = config.SEED) -> Column:
    return F.xxhash64(F.lit(seed), F.col(ROW_KEY))


def with_held_out(rows: DataFrame, fraction: float = config.HELD_OUT_FRACTION, seed: int = config.SEED) -> DataFrame:
    """Add ``held_out``: true for about ``fraction`` of rows, chosen by the hash of their row key."""
    bucket = F.pmod(row_hash(seed), F.lit(HASH_BUCKETS))
    return rows.withColumn("held_out", bucket < F.lit(int(round(fraction * HASH_BUCKETS))))


def forest_pipeline(params: ForestParams, lines: int) -> Pipeline:
    """The stages that fit a forest on ``lines`` training lines, each row standing for as many as :data:`LINES` says."""
    # Null features become NaN so that rows can still pass through; the
    # caller masks predictions of rows with missing features.
    assembler = VectorAssembler(inputCols=list(config.FEATURES), outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=config.LABEL,
        weightCol=LINES,
        predictionCol="prediction",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        # A leaf's size is counted in lines, not rows.  Half a line less keeps rounding from excluding the smallest leaf.
        minWeightFractionPerNode=min((params.min_instances_per_node - 0.5) / max(lines, 1), 0.499),
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        seed=params.seed,
        maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, forest])


def lines_by_features(rows: DataFrame, most: int = 1) -> DataFrame:
    """Lines with equal features put together in rows of up to ``most`` lines, each with their mean label.

    No split can part lines with equal features, so a tree finds the same
    splits and values on these rows as on the lines themselves.
    """
    total = F.count(F.lit(1))
    found = rows.groupBy(*config.FEATURES).agg(
        total.alias("_total"), (exact_sum(config.LABEL) / total).alias(config.LABEL)
    )
    pieces = F.ceil(F.col("_total") / most).cast("int")
    each = F.array_repeat(F.col("_total") / pieces, pieces)
    return found.select(*config.FEATURES, config.LABEL, F.posexplode(each).alias("piece", LINES))


def feature_levels(rows: DataFrame, most: int) -> dict[str, list[float]]:
    """Up to ``most`` levels for each feature that has more values than that: its quantiles."""
    places = [(n + 0.5) / most for n in range(most)]
    found = rows.agg(
        *[F.count_distinct(c).alias(f"{c}_values") for c in MANY_VALUES],
        *[F.percentile(c, places).alias(c) for c in MANY_VALUES],
    ).first()
    return {c: sorted(set(found[c])) for c in MANY_VALUES if found[f"{c}_values"] > most}


def at_levels(rows: DataFrame, levels: dict[str, list[float]]) -> DataFrame:
    """``rows`` with each feature in ``levels`` at its nearest level, the lower of two equally near ones.

    A forest splits halfway between levels, so it treats a value like its level.
    """
    for c, known in levels.items():
        if len(known) == 1:
            rows = rows.withColumn(c, F.lit(known[0]))
            continue
        halfway = (np.array(known[1:]) + known[:-1]) / 2
        # A bucket starts with its lower limit, but a value halfway belongs to the level below.
        limits = [-math.inf, *np.nextafter(halfway, math.inf).tolist(), math.inf]
        level = F.get(F.array(*map(F.lit, known)), F.col("_bucket").cast("int"))
        bucketed = Bucketizer(splits=limits, inputCol=c, outputCol="_bucket").transform(rows)
        rows = bucketed.withColumn(c, level).drop("_bucket")
    return rows


def fit_partitions(rows: int) -> int:
    """How many partitions to fit ``rows`` rows in, whatever the session's number of shuffle partitions."""
    return max(min(USUAL_PARTITIONS, math.ceil(rows / LEAST_ROWS_PER_PARTITION)), math.ceil(rows / ROWS_PER_PARTITION), 1)


def fit_forest(train: DataFrame, params: ForestParams) -> PipelineModel:
    """Fit the forest on complete training rows, in a partitioning and order fixed by their features.

    A tree tells at most ``max_bins`` levels of a feature apart, so lines that
    agree in all levels are fitted together.  The more lines there are, the
    more of them do.  Neighbours in a partition are alike and mostly reach the
    same nodes, whose statistics then stay in the processor's cache.
    """
    checkpoint_root(train.sparkSession)
    lines = train.count()
    # Trees draw rows at random, so there must be many, also where few features differ.
    most = max(1, min(MOST_LINES, lines // LEAST_ROWS), lines // MANY_ROWS)
    if most > 1:
        train = at_levels(train, feature_levels(train, params.max_bins))
    rows = lines_by_features(train, most).persist()
    try:
        n = params.fit_partitions or fit_partitions(rows.count())
        ordered = rows.repartition(n, F.xxhash64(F.lit(params.seed), *config.FEATURES, "piece"))
        return forest_pipeline(params, lines).fit(ordered.sortWithinPartitions(*FIT_ORDER, "piece"))
    finally:
        rows.unpersist()


def complete_features() -> Column:
    cond = F.lit(True)
    for c in config.FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def predict(model: PipelineModel, features: DataFrame, params: dict[Param, object] | None = None) -> DataFrame:
    """Add ``prediction``, the mean of the trees' predictions.

    A missing vertical frequency counts as 0; a row missing any other
    feature gets a null prediction.  ``params`` sets parameters of the
    model's stages for this call.
    """
    from spendwise.operators.encoding import ENCODED_VERTICAL

    filled = features.withColumn(ENCODED_VERTICAL, F.coalesce(F.col(ENCODED_VERTICAL), F.lit(0.0)))
    scored = model.transform(filled, params or {})
    return scored.withColumn("prediction", F.when(complete_features(), F.col("prediction"))).drop("features")


def split_limits(nodes: DataFrame, feature: str) -> list[float]:
    """The limits between values of ``feature`` that a forest with these ``nodes`` tells apart, ascending."""
    split = F.col("nodeData.split")
    own = nodes.where((F.col("nodeData.leftChild") >= 0) & (split["featureIndex"] == config.FEATURES.index(feature)))
    found = own.select(F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("limit")).distinct()
    # The forest was fitted with a few dozen bins.
    return sorted(r["limit"] for r in found.collect())


def prediction_text(c: str = "prediction") -> Column:
    """The prediction to two decimals as text with a dot and no grouping, e.g. ``1234.50``."""
    return F.when(F.col(c).isNotNull(), F.format_string("%.2f", c))


def subcategory_from_indicators() -> Column:
    return (
        F.when(F.col("GamingAccessory") == 1, F.lit("GamingAccessory"))
        .when(F.col("HomeAudio") == 1, F.lit("HomeAudio"))
        .otherwise(F.lit("CameraAccessory"))
    )


def feature_importances(model: PipelineModel) -> list[tuple[int, str, float]]:
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    return [(i + 1, name, float(values[i])) for i, name in enumerate(config.FEATURES)]
