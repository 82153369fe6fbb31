"""Jobs over a table folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm import (
    decontamination,
    exact_dedup,
    fill_middle,
    language,
    lexical_search,
    license_scan,
    line_dedup,
    mixing,
    near_duplicates,
    secrets_scan,
    simhash,
    toxicity,
    warc,
)
from spendwise.llm.shared import read_table

# Share of training tokens that each kind of text should have.
DOMAIN_TARGETS = {"good": 0.9, "poor": 0.09, "toxic": 0.01}


def mark_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal text stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    return warc.archive_round_trip(spark, read_table(spark, folder, "pages"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """A language model fitted on the labelled documents that are not held out."""
    return language.fit(read_table(spark, folder, "documents").where(~language.held_out()))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from training."""
    found = language.identify(read_table(spark, folder, "documents"), language_model(spark, folder))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out()).select("doc_id", "toxic")
    found = toxicity.score(docs, toxicity.fit(docs, labels))
    return found.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document, and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def weigh_documents(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """How often to use each of ``docs`` so that good, poor and toxic text reach their target weights."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))
    return mixing.mixing_rates(docs, read_table(spark, folder, "documents"), labels, DOMAIN_TARGETS)


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`weigh_documents` for all documents."""
    return weigh_documents(spark, folder, read_table(spark, folder, "documents"))


def drop_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each page without lines that its site repeats."""
    return line_dedup.drop_boilerplate(read_table(spark, folder, "pages"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document; their places are also given as a digest."""
    found = secrets_scan.find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_copied", "spread"
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in documents."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, and the smallest document that similar ones lead to."""
    found = simhash.similar_documents(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, as digests of the example and of the text restored from it."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    text = fill_middle.restored(F.col("form"), F.col("output"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"),
    )
