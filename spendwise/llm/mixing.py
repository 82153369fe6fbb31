"""Document rates that bring a corpus to target weights of its domains.

A document belongs to each domain to a degree: a classifier fitted on a
labelled table predicts these shares.  Projected gradient descent then finds
a rate for each document, zero or more, so that the expected tokens of each
domain come to its target.  Everything runs in Spark's own expressions and
MLlib; the driver only ever sees one number for each domain.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.shared import labelled_texts, stored
from spendwise.llm.terms import hashed, marks, telling_terms, words

ROWS_PER_DOMAIN = 2000  # labelled texts of each domain that the classifier is fitted on
REGULARISATION = 0.001
TOLERANCE = 1e-3  # of the token total
LEAST_GAIN = 0.01  # part of the distance that a step must make good; else it is halved
LEAST_STEP = 1 / 64

log = logging.getLogger(__name__)


def with_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with its hashed words and marks, and its number of words as ``tokens``."""
    docs = docs.withColumn("words", words(F.col("text")))
    tokens = F.size("words") - F.when(F.element_at("words", 1) == "", 1).otherwise(0)
    tokens -= F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    docs = docs.withColumn("tokens", tokens.cast("double")).withColumn("terms", F.concat("words", marks(F.col("text"))))
    return hashed(docs).drop("words", "terms")


def domain_shares(docs: DataFrame, labelled: DataFrame, domains: list[str], frequency: dict[str, float]) -> DataFrame:
    """``doc_id``, ``tokens`` and one column ``share_<n>`` for each domain: its posterior probability.

    ``labelled`` may hold some domains more fully than others.  ``frequency``
    says how many labelled texts each has in truth, and rows count accordingly.
    """
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain"))
    rows = with_terms(labelled).select((label - 1).cast("double").alias("label"), "hashed").repartition(4).cache()
    try:
        counts = {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}
        docs = with_terms(docs.select("doc_id", "text"))
        if len(counts) > 1:
            slicer = telling_terms(rows)
            weights = [F.lit(frequency[name] / counts[n]) if n in counts else F.lit(0.0) for n, name in enumerate(domains)]
            weighted = slicer.transform(rows).withColumn("weight", F.get(F.array(*weights), F.col("label").cast("int")))
            classifier = LogisticRegression(family="multinomial", regParam=REGULARISATION, maxIter=50, weightCol="weight").fit(weighted)
            docs = classifier.transform(slicer.transform(docs)).withColumn("shares", vector_to_array("probability"))
            # The classifier knows labels up to the highest that it has met.
            share = [F.get("shares", F.lit(n)) if n <= max(counts) else F.lit(0.0) for n in range(len(domains))]
        else:
            share = [F.lit(float(n in counts) if counts else 1 / len(domains)) for n in range(len(domains))]
        return stored(docs.select("doc_id", "tokens", *[s.alias(f"share_{n}") for n, s in enumerate(share)]), "domain-shares")
    finally:
        rows.unpersist()


def dot(shares: list[Column], weights: np.ndarray) -> Column:
    return sum((s * F.lit(float(w)) for s, w in zip(shares, weights, strict=True)), F.lit(0.0))


def mixing_rates(
    docs: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    targets: dict[str, float],
    epochs: float = 1.0,
    rows_per_domain: int = ROWS_PER_DOMAIN,
) -> DataFrame:
    """How often each document should be used so that domains reach their target weights.

    ``texts`` (doc_id, text) and ``labels`` (doc_id, domain) teach the
    classifier.  ``targets`` gives each domain's weight; they are scaled to
    sum to 1.  The tokens drawn
    come to ``epochs`` times those of the corpus.

    Returns ``doc_id``, ``rate`` (0 or more; 1.5 means once, and once more
    for every other such document), ``tokens`` and ``domain`` (the likeliest).
    Targets that no rates can reach are approached, and a warning says how closely.
    Texts without words get the rate of their shares but change nothing.
    Without labelled rows all domains are equally likely.  Repeated rows
    count each time; an empty table gives no rows.
    """
    domains = sorted(targets)
    weights = np.array([targets[d] for d in domains], float)
    aim = epochs * weights / weights.sum()
    labels = labels.where(F.col("domain").isin(domains))
    frequency = {r["domain"]: float(r["count"]) for r in labels.groupBy("domain").count().collect()}
    rows = domain_shares(docs, labelled_texts(texts, labels, "domain", rows_per_domain), domains, frequency)
    shares = [F.col(f"share_{n}") for n in range(len(domains))]

    total = rows.agg(F.sum("tokens")).first()[0] or 1.0
    part = F.col("tokens") / F.lit(float(total))
    upper = np.triu_indices(len(domains))

    def rates(turn: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(float(epochs)) - dot(shares, turn))

    # Gradient steps add up before the projection, so a rate is always one short expression.
    turn, best, size, step = np.zeros(len(domains)), np.inf, 1.0, np.zeros(len(domains))
    while size >= LEAST_STEP:
        rate = rates(turn + size * step)
        used = F.when(rate > 0, part).otherwise(0.0)
        sums = [F.sum(part * rate * s) for s in shares] + [F.sum(used * shares[i] * shares[j]) for i, j in zip(*upper, strict=True)]
        found = np.array([x or 0.0 for x in rows.agg(*sums).first()])
        drawn = found[: len(domains)]
        missing = np.abs(drawn - aim).max()
        if missing > (1 - LEAST_GAIN) * best:
            size /= 2
            continue
        turn, best, size, reached = turn + size * step, missing, 1.0, drawn
        if missing < TOLERANCE:
            break
        # Steps are scaled by the inverse of the moments of documents in use.  The gradient then has a Lipschitz constant of 1.
        moments = np.zeros((len(domains), len(domains)))
        moments[upper] = found[len(domains) :]
        moments += np.triu(moments, 1).T
        step = np.linalg.pinv(moments, rcond=1e-6, hermitian=True) @ (drawn - aim)
    else:
        closest = ", ".join(f"{d}: {x:.3f} of {a:.3f}" for d, x, a in zip(domains, reached, aim, strict=True))
        log.warning("no rates reach the target weights; closest are %s", closest)
    rate = rates(turn)
    likeliest = F.array_position(F.array(*shares), F.greatest(*shares)) if len(shares) > 1 else F.lit(1)
    return rows.select(
        "doc_id", rate.alias("rate"), F.col("tokens").cast("long").alias("tokens"),
        F.element_at(F.array(*map(F.lit, domains)), likeliest.cast("int")).alias("domain"),
    )
