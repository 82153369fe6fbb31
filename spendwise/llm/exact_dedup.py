"""Exact de-duplication of documents by their whole text.

Equal texts are combined in three steps: within each task, then by digest
and salt, then by digest.  A text that a large share of the rows repeats is
salted over many tasks.  Every step groups by the whole text, not just by
its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.llm.shared import hot_values, join_salted, salt, salt_count, stored


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII whitespace as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row: its group of equal texts, and whether it is the one that stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id of the group),
    ``group_size`` (rows in the group), ``kept`` and ``text_sha256``.

    Null and empty texts are equal.  Of rows that repeat both id and text
    exactly one is kept.  Rows without an id count in ``group_size`` but are
    kept only if no row of the group has an id.  An empty table gives no
    rows, and other columns of ``docs`` are not looked at.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    digests = stored(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")), "text-digests")
    hot = hot_values(digests, "text_sha256")

    is_hot = F.col("text_sha256").isin(hot)
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content")).withColumn(
        "text_sha256", F.sha2("content", 256)
    )
    by_salt = (
        texts.withColumn("_salt", salt(is_hot, F.col("doc_id"), salt_count(docs.sparkSession)))
        .groupBy("text_sha256", "_salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    # Only hot texts have several salts.  The others are complete, so their text need not travel again.
    combined = by_salt.groupBy(
        "text_sha256", F.when(is_hot, F.col("content")).alias("content"), F.when(~is_hot, F.col("keep_id")).alias("alone")
    ).agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = combined.groupBy("text_sha256").agg(
        F.when(F.count("*") > 1, F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long"))
        .otherwise(F.min("keep_id"))
        .alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id")
    return (
        join_salted(digests, groups, "text_sha256", "doc_id", hot)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see :func:`duplicate_groups`."""
    kept = duplicate_groups(docs, id_column, text_column).where("kept").select("doc_id", "text_sha256")
    # Packed, so that no column of the documents can clash with those used here.
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(id_column).alias("id"),
        F.sha2(normalised(F.col(text_column)), 256).alias("sha256"),
    )
    match = (F.col("sha256") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("doc_id"))
    repeats = Window.partitionBy("sha256", "id").orderBy("sha256")
    rows = rows.join(kept, match).withColumn("copy", F.row_number().over(repeats)).where("copy = 1")
    return rows.select("document.*")
