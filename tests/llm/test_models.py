"""Language, toxicity and mixing: held-out accuracy on supplied documents, and odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from spendwise.llm import jobs, language, mixing, toxicity
from spendwise.llm.shared import labelled_texts, read_table

ODD = [(1, None), (2, ""), (3, "12 !!"), (4, "é"), (5, "the " * 100_000), (5, "the " * 100_000), (None, "und der")]


def test_languages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = jobs.language_model(spark, sf001)
    found = language.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(language.held_out())
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()

    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    answers = language.identify(odd, model).collect()
    assert [r.lang_pred == "und" for r in answers] == [True, True, True, False, False, False, False]
    assert all(0 <= r.score <= 1 for r in answers)
    assert language.drop_unidentified(odd, model).count() == 4
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_toxicity(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    found = toxicity.score(docs, model).join(labels, "doc_id").where(toxicity.held_out())
    assert found.where("predicted = toxic").count() > 0.85 * found.count()
    odd = toxicity.score(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    one_kind = toxicity.fit(docs, labels.where("toxic = 0"))
    assert toxicity.score(docs, one_kind).where("score = 0 AND predicted = 0").count() == docs.count()


def test_mixing_reaches_its_targets(spark):
    # Made-up documents: three quarters speak of cats, one quarter of dogs.
    rows = [(n, ("dog bark bone " if n % 4 == 0 else "cat purr milk ") * (1 + n % 7)) for n in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 100").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "dogs").otherwise("cats").alias("domain"))
    rates = mixing.mixing_rates(docs, docs, labels, {"dogs": 0.6, "cats": 0.4}).cache()
    assert rates.count() == 202 and rates.where("rate < 0").count() == 0
    drawn = {r.domain: r.n for r in rates.groupBy("domain").agg(F.sum(F.col("rate") * F.col("tokens")).alias("n")).collect()}
    assert abs(drawn["dogs"] / sum(drawn.values()) - 0.6) < 0.03
    assert mixing.mixing_rates(docs.limit(0), docs, labels, {"dogs": 1.0}).count() == 0
    assert mixing.mixing_rates(docs, docs, labels.limit(0), {"dogs": 1.0, "cats": 1.0}).count() == 202


def test_rare_domain_keeps_its_share(spark):
    """Made-up documents, of which 1.5% speak of snakes; the classifier sees up to 60 of each kind."""
    pick = random.Random(2)
    words = lambda own: " ".join(pick.choice(own if pick.random() < 0.15 else ["the", "of", "animal", "runs", "sleeps", "eats"]) for _ in range(30))
    rows = [(n, words(["snake", "hiss"] if n % 67 == 0 else ["cat", "purr"] if n % 2 else ["dog", "bark"])) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kind = F.when(F.col("doc_id") % 67 == 0, "snakes").when(F.col("doc_id") % 2 == 1, "cats").otherwise("dogs")
    labels = docs.where("doc_id < 2000").select("doc_id", kind.alias("domain"))
    domains = ["cats", "dogs", "snakes"]
    frequency = {r["domain"]: float(r["count"]) for r in labels.groupBy("domain").count().collect()}
    shares = mixing.domain_shares(docs, labelled_texts(docs, labels, "domain", 60), domains, frequency)
    true = sum(n % 67 == 0 for n, _ in rows) / len(rows)
    assert abs(shares.agg(F.avg("share_2")).first()[0] - true) < true / 5


def test_rates_equal_a_direct_solution(spark):
    """Few made-up documents: the rates are the point nearest to equal rates that reaches the targets."""
    rows = [(n, ("dog bark " if n % 3 == 0 else "cat purr ") * 5) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, "dogs").otherwise("cats").alias("domain"))
    found = {r.doc_id: r.rate for r in mixing.mixing_rates(docs, docs, labels, {"dogs": 0.5, "cats": 0.5}).collect()}
    frequency = {"cats": 40.0, "dogs": 20.0}
    shares = mixing.domain_shares(docs, labelled_texts(docs, labels, "domain", 100), ["cats", "dogs"], frequency).orderBy("doc_id")
    share = np.array([[r.share_0, r.share_1] for r in shares.collect()]) / len(rows)
    want = 1 + np.linalg.pinv(share.T) @ (np.array([0.5, 0.5]) - share.sum(axis=0))
    assert max(abs(found[n] - want[n]) for n in found) < 0.02 and min(want) > 0


def test_pipeline_gives_back_whole_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(80).withColumn("tokens", F.lit("clashes"))
    weighed = corpus_pipeline.weigh_domains(spark, docs, sf0001)
    assert weighed.select("doc_id", "text", "lang", "source").exceptAll(docs.select("doc_id", "text", "lang", "source")).count() == 0
    assert weighed.count() == 80 and weighed.where("rate >= 0 AND tokens >= 0").count() == 80


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns and 0.7 * docs.count() < left.count() <= docs.count(), name
