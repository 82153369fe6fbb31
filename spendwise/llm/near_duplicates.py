"""Near-duplicate documents: a similarity join on the Jaccard index of five-word runs.

Each document gets MinHash signatures in several prefix tries (an LSH
forest).  Documents that share a long enough prefix in any trie become
candidates.  All candidates of a group are then compared exactly, in blocks
that are dealt over tasks, so the signatures only decide who is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.components import connected_components
from spendwise.llm.shared import hot_values, join_salted, map_texts, stored
from spendwise.llm.words import WordHashes, ngrams

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TRIES = 16
DEPTH = 8  # hashes in a signature of one trie
BLOCK_DOCS = 256
BLOCK_WORDS = 1 << 20
MOST_BLOCKS = 32  # a chain of shared prefixes over more blocks is taken apart again


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Shorten the shared prefix from the full depth until pairs at ``similarity`` are found with ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TRIES < recall:
        length -= 1
    return length


def signature(shingles: np.ndarray, seeds: np.ndarray) -> bytes:
    """Smallest hash of the set under each seed, trie by trie, as bytes that sort like the trie."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    factors, terms = seeds[:, :1], seeds[:, 1:]
    parts = [(factors * high[i : i + 4096] + terms).min(axis=1) for i in range(0, len(high), 4096)]
    return np.min(parts, axis=0).astype(">u4").tobytes()


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, digest of the set of five-word runs, its size and signature; null for texts without words."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes = WordHashes()
        # Odd factors, so that no two hashes of 32 bits fall together.
        seeds = np.random.default_rng(7).integers(0, 1 << 32, (TRIES * DEPTH, 2), np.uint32)
        seeds[:, 0] |= 1
        for doc_id, text in rows:
            shingles = np.unique(ngrams(hashes.of(text), SHINGLE_WORDS))
            if doc_id is None or not len(shingles):
                yield doc_id, None, 0, None
            else:
                digest = blake2b(shingles.tobytes(), digest_size=16).digest()
                yield doc_id, digest, len(shingles), signature(shingles, seeds)

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long,digest binary,shingles long,signature binary")


def in_blocks(groups: DataFrame) -> DataFrame:
    """``groups`` (``doc_id``, ``shingles``, ``group``) with the number of blocks that each group is cut into."""
    size = groups.groupBy("group").agg(F.count("*").alias("n"), F.sum("shingles").alias("words"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("words") / BLOCK_WORDS)).cast("int")
    size = size.select("group", blocks.alias("blocks"))
    return join_salted(groups, size, "group", "doc_id", hot_values(groups, "group"), "inner")


def candidate_groups(texts: DataFrame, length: int) -> DataFrame:
    """Groups of texts such that any two that share a prefix of ``length`` hashes in a trie are in one.

    Texts that chains of shared prefixes connect form one group, so that near
    copies are compared once and not in every trie.  In a large corpus a
    chain can run on through unrelated texts.  One that fills more than
    ``MOST_BLOCKS`` blocks is therefore replaced by the texts of each prefix,
    where prefixes with the same texts are one group.

    Returns ``doc_id``, ``digest``, ``group``, ``blocks`` and ``groups`` (all
    groups of the text).
    """
    start = F.col("trie") * (4 * DEPTH) + 1
    leaves = texts.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TRIES - 1))).alias("trie")).select(
        "doc_id", F.xxhash64("trie", F.col("signature").substr(start, F.lit(4 * length))).alias("prefix")
    )
    leaves = stored(leaves, "trie-leaves")
    members = F.bit_xor(F.xxhash64("doc_id"))
    shared = leaves.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), members.alias("members"))
    linked = join_salted(leaves, shared.where("n > 1").drop("n"), "prefix", "doc_id", hot_values(leaves, "prefix"), "inner")

    chains = connected_components(linked.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    chains = chains.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    texts = texts.select("doc_id", "digest", "shingles")
    chains = in_blocks(stored(texts.join(chains, "doc_id"), "candidates"))
    columns = ["doc_id", "digest", "group", "blocks", "groups"]
    whole = chains.where(F.col("blocks") <= MOST_BLOCKS).withColumn("groups", F.array("group")).select(columns)
    long = chains.where(F.col("blocks") > MOST_BLOCKS).select("doc_id", "digest", "shingles")
    if long.isEmpty():
        return whole
    by_prefix = linked.select("doc_id", F.col("members").alias("group")).distinct()
    lists = by_prefix.groupBy("doc_id").agg(F.collect_list("group").alias("groups"))
    parts = stored(long.join(lists, "doc_id").withColumn("group", F.explode("groups")), "prefix-candidates")
    return whole.unionAll(in_blocks(parts).select(columns))


def compare(
    sets: list[np.ndarray], groups: np.ndarray, left: np.ndarray, right: np.ndarray, group: int, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set, and the smallest set it is connected with, over the pairs of ``left`` and ``right``.

    Row ``n`` of ``groups`` names the groups of set ``n``.  Two sets that
    share several are linked in the first of them only.
    """
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def find(n: int) -> int:
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    within = left is right
    sizes = np.array([len(sets[n]) for n in right])
    every = np.concatenate([sets[n] for n in right])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], np.repeat(np.arange(len(right)), sizes)[order]
    for place, n in enumerate(left):
        begin, end = np.searchsorted(every, sets[n], "left"), np.searchsorted(every, sets[n], "right")
        counts = end - begin
        at = np.repeat(begin - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        common = np.bincount(owner[at], minlength=len(right))
        similar = common >= similarity * (len(sets[n]) + sizes - common)
        if within:
            similar[: place + 1] = False
        found = right[similar]
        theirs = groups[found]
        first = np.where(np.isin(theirs, groups[n]), theirs, np.iinfo(np.int64).max).min(axis=1)
        found = found[first == group]
        links[n] += len(found)
        links[found] += 1
        for other in found.tolist():
            a, b = find(n), find(other)
            root[max(a, b)] = min(a, b)
    return links, np.array([find(n) for n in range(len(sets))])


def verified_links(docs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """For each text and block: its exact links there, and a text that it is connected with.

    ``groups`` comes from :func:`candidate_groups`.  A large group is cut into
    blocks, and each pair of blocks is one piece of work, so no task holds a
    whole group.
    """
    groups = groups.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    texts = groups.join(docs.select("doc_id", "text"), "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pieces = texts.select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "doc_id", "digest", "groups", "text",
    )

    def work(piece: pd.DataFrame) -> pd.DataFrame:
        hashes, ids, blocks, sets, groups = WordHashes(), [], [], [], []
        width = piece["groups"].map(len).max()
        rows = piece[["doc_id", "digest", "block", "groups", "text"]].sort_values("doc_id")
        for doc_id, digest, block, own, text in rows.itertuples(index=False):
            shingles = np.unique(ngrams(hashes.of(text), SHINGLE_WORDS))
            # An id that stands for several texts belongs to the one with this digest.
            if (not ids or ids[-1] != doc_id) and blake2b(shingles.tobytes(), digest_size=16).digest() == digest:
                ids.append(doc_id)
                blocks.append(block)
                sets.append(shingles)
                groups.append(np.resize(own, width))  # a shorter list is repeated
        ids, blocks = np.array(ids, np.int64), np.array(blocks)
        low, high = piece["low"].iloc[0], piece["high"].iloc[0]
        left = np.flatnonzero(blocks == low)
        right = left if low == high else np.flatnonzero(blocks == high)
        if not len(left) or not len(right):
            return pd.DataFrame({"doc_id": ids[:0], "links": ids[:0], "connected": ids[:0]})
        links, root = compare(sets, np.array(groups), left, right, piece["group"].iloc[0], similarity)
        return pd.DataFrame({"doc_id": ids, "links": links, "connected": ids[root]})[links > 0]

    return pieces.groupBy("group", "low", "high").applyInPandas(work, "doc_id long, links long, connected long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """For each document: its class of near duplicates and how many other texts it is linked with.

    Returns ``doc_id``, ``class_id`` (smallest id that links lead to),
    ``same_as`` (smallest id of a document with the same five-word runs) and
    ``links`` (texts with other runs and a Jaccard index of at least
    ``similarity``).  Copies share their links and are not linked one by one.

    A text of one to four words is one run.  Texts that are null or have no
    words, and rows without an id, are alone in their class.  Rows that
    repeat an id and a text repeat in the result.  An empty table gives no
    rows; other columns are not looked at.
    """
    docs = docs.select("doc_id", "text")
    known = stored(sketches(docs), "sketches")
    texts = stored(
        known.where("digest IS NOT NULL").groupBy("digest", "shingles", "signature").agg(F.min("doc_id").alias("doc_id")), "distinct-sketches"
    )
    groups = candidate_groups(texts, prefix_length(similarity, recall))
    found = stored(verified_links(docs, groups, similarity), "verified-links")

    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("connected").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    texts = (
        texts.select("digest", "doc_id")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(links, "doc_id", "left")
        .select("digest", F.col("doc_id").alias("same_as"), F.coalesce("component", "doc_id").alias("class_id"), "links")
    )
    with_class = join_salted(known.select("doc_id", "digest"), texts, "digest", "doc_id", hot_values(known, "digest"))
    return with_class.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("same_as", "doc_id").alias("same_as"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that head their class of near duplicates, with all their columns.

    Of rows that repeat both id and text one stays.  Rows without an id stay.
    """
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    others = near_duplicates(docs, similarity).where("class_id != doc_id")
    others = others.select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(others, docs["doc_id"] == others["_dropped"], "left_anti")
