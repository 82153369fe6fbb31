"""Saving and loading the trained model with its encodings.

An artifact folder holds, all written with Spark so it can live on any
shared file system:

* ``forest``: the fitted MLlib ``PipelineModel``;
* ``vertical_frequency``: the frequency encoding of product verticals;
* ``levels``: the indicator levels of payment type and sub-category;
* ``training_rows``: the rows used to fit and evaluate, with ``held_out``;
* ``summary``: counts and errors of the fit, written last, so its
  presence marks a complete folder.

Loading needs no training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from spendwise.session import broadcast_if_small

# Vertical frequency tables above this many rows are joined with a shuffle.
MAX_BROADCAST_VERTICALS = 2_000_000


@dataclass
class GmvModel:
    """A fitted forest with the encodings that scoring needs."""

    forest: PipelineModel
    frequency: DataFrame
    levels: DataFrame
    path: str | None = None

    def frequency_lookup(self) -> DataFrame:
        return broadcast_if_small(self.frequency, MAX_BROADCAST_VERTICALS)


def save_model(model: GmvModel, path: str) -> None:
    model.forest.write().save(f"{path}/forest")
    model.frequency.write.mode("errorifexists").parquet(f"{path}/vertical_frequency")
    model.levels.write.mode("errorifexists").parquet(f"{path}/levels")


def write_summary(summary: DataFrame, path: str) -> None:
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{path}/summary")


# Models loaded in this process, by Spark application and folder.  A
# registered folder is written once and never changed, so a loaded model
# stays valid for the life of the application.
_LOADED: dict[tuple[str, str], GmvModel] = {}


def load_model(spark: SparkSession, path: str, reuse: bool = True) -> GmvModel:
    """Load a model folder; with ``reuse``, a folder already loaded by this application is not read again."""
    key = (spark.sparkContext.applicationId, path)
    if reuse and key in _LOADED:
        return _LOADED[key]
    forest = PipelineModel.load(f"{path}/forest")
    frequency = spark.read.parquet(f"{path}/vertical_frequency")
    levels = spark.read.parquet(f"{path}/levels")
    loaded = GmvModel(forest, frequency, levels, path)
    _LOADED[key] = loaded
    return loaded


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/summary")


def read_training_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/training_rows")


def read_forest_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The nodes of all trees of a saved forest; the last stage of its pipeline holds them."""
    return spark.read.parquet(f"{path}/forest/stages/*_RandomForestRegressor_*/data")


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Append predictions to a Parquet table."""
    predictions.write.mode("append").parquet(path)


