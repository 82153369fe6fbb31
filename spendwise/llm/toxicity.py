"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns one for each pair of
terms, so an insult counts for more next to the mention of a group than
either does alone.  Terms are words and their first letters, which an insult
keeps when it is inflected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.shared import labelled_texts
from spendwise.llm.terms import hashed, stems, telling_terms, words

ROWS_PER_LABEL = 5000  # labelled texts of each kind that the machine is fitted on


@dataclass
class ToxicityModel:
    """``machine`` is None if only one kind of label was seen; every text then scores ``share``."""

    share: float
    slicer: VectorSlicer | None = None
    machine: FMClassificationModel | None = None


def with_terms(docs: DataFrame) -> DataFrame:
    found = words(F.col("text"))
    return hashed(docs.withColumn("terms", found).withColumn("terms", F.concat("terms", stems(F.col("terms")))))


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit on about ``rows_per_label`` toxic and as many other documents, as ``labels`` (doc_id, toxic) has them."""
    labels = labels.select("doc_id", F.col("toxic").cast("double").alias("label"))
    rows = with_terms(labelled_texts(docs, labels, "label", rows_per_label)).select("label", "hashed").repartition(4).cache()
    try:
        kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        share = kinds.get(1.0, 0) / sum(kinds.values()) if kinds else 0.0
        if set(kinds) != {0.0, 1.0}:
            return ToxicityModel(share)
        slicer = telling_terms(rows)
        machine = FMClassifier(factorSize=4, stepSize=0.15, maxIter=50, regParam=1e-4, seed=42, initStd=0.05)
        return ToxicityModel(share, slicer, machine.fit(slicer.transform(rows)))
    finally:
        rows.unpersist()


def held_out() -> Column:
    """Whether a document is kept from training: a fixed fifth, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for each document, from its whole text.

    Null and empty texts score as a text without any telling term.  Repeated
    rows repeat in the result.
    """
    docs = docs.select("doc_id", "text")
    if model.machine is None:
        scored = docs.withColumn("score", F.lit(model.share))
    else:
        scored = model.machine.transform(model.slicer.transform(with_terms(docs)))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
