"""Prepare a corpus for training: identify languages, remove duplicates and leaks, and weigh what stays.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that
it keeps, with their columns.  The last adds how often to use each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwise.llm import decontamination, exact_dedup, language, near_duplicates
from spendwise.llm.jobs import language_model, weigh_documents
from spendwise.llm.shared import read_table, stored


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are in some language; null texts and texts without letters go."""
    return language.drop_unidentified(docs, language_model(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def weigh_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their domain, tokens, and the rate at which domains reach their target weights.

    Documents without an id get no rate.
    """
    rates = weigh_documents(spark, sf_dir, docs)
    own = [c for c in docs.columns if c == "doc_id" or c not in rates.columns]
    return docs.select(own).join(rates.dropDuplicates(["doc_id"]), "doc_id", "left")


STAGES = [
    ("language identification", keep_identified),
    ("exact de-duplication", keep_distinct),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("domain mixing", weigh_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``, each written to the checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
