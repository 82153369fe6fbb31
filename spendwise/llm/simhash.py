"""Near-duplicate documents by 64-bit SimHash fingerprints, joined with vantage-point trees.

Fingerprints that differ in at most three bits differ in at most one bit of
their upper or of their lower half.  So there are two trees, one for each
half, and each searches within one bit only.

The upper levels of a tree, built from a bounded sample, deal the
fingerprints over shards.  A node divides them by their distance to its
vantage point.  By the triangle inequality, two fingerprints within reach of
each other have distances that differ no more than that, so only those just
beyond the border are sent to both sides.  Each shard is then searched in a task by a tree
of its own, where whole fingerprints are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendwise.llm.components import connected_components
from spendwise.llm.shared import hot_values, join_salted, map_texts, stored

MOST_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
PIECE_BYTES = 1 << 20
SAMPLE = 1 << 16  # fingerprints that the upper levels of a tree are built from
SHARD_POINTS = 1 << 12
LEAF_POINTS = 256
SPACE = re.compile(rb"[\x20\x09-\x0D]")

Tree = int | tuple[int, int, "Tree", "Tree"]  # a shard, or vantage point, border, inner and outer side


def words_in_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, a megabyte at a time, so that a very long text is never split as a whole."""
    start = 0
    while start < len(text):
        border = SPACE.search(text, start + PIECE_BYTES)
        end = border.start() if border else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: bytes) -> int:
    """Bits that more than half of the hashes of all three-word runs have set, as a signed number."""
    ones, count, before = np.zeros(64, np.int64), 0, []
    for words in words_in_pieces(text.lower()):
        words = before + words
        runs = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))
        hashes = np.array([xxh64_intdigest(run, SEED) for run in runs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        count += len(hashes)
        before = words[1 - SHINGLE_WORDS :]
    if not count and before:
        return int(np.array(xxh64_intdigest(b" ".join(before), SEED), np.uint64).view(np.int64))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each text; 0 for texts without words."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, fingerprint(text or b"")

    return map_texts(docs.select("doc_id", F.col("text").cast("binary")), work, "doc_id long,fingerprint long")


def half(points: np.ndarray, which: int) -> np.ndarray:
    """The upper (1) or lower (0) 32 bits of each fingerprint."""
    return (points.view(np.uint64) >> np.uint64(32 * which)).astype(np.uint32)


def divide(values: np.ndarray, reach: int) -> tuple[int, int] | None:
    """The vantage point and border that leave the least to compare, or None if no border saves a fifth."""
    best, least = None, 0.8 * len(values) ** 2
    for vantage in values[np.linspace(0, len(values) - 1, 8).astype(int)].tolist():
        upto = np.cumsum(np.bincount(np.bitwise_count(values ^ np.uint32(vantage)), minlength=33)).astype(float)
        inner, outer = upto[np.minimum(np.arange(33) + reach, 32)], len(values) - upto
        work = inner**2 + outer**2
        if work.min() < least:
            best, least = (vantage, int(work.argmin())), work.min()
    return best


def sides(values: np.ndarray, vantage: int, border: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values the inner and the outer side hold; those within ``reach`` of the border are in both."""
    distance = np.bitwise_count(values ^ np.uint32(vantage))
    return distance <= border + reach, distance > border


def grow(sample: np.ndarray, reach: int, most: float) -> Tree:
    """A tree whose shards hold about ``most`` of the ``sample`` each."""
    shards = iter(range(len(sample) + 1))

    def node(values: np.ndarray) -> Tree:
        found = divide(values, reach) if len(values) > max(most, 16) else None
        if not found:
            return next(shards)
        inner, outer = sides(values, *found, reach)
        return (*found, node(values[inner]), node(values[outer]))

    return node(sample)


def deal(values: np.ndarray, tree: Tree, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of the ``values`` that belong there."""
    waiting = [(tree, np.arange(len(values)))]
    while waiting:
        node, places = waiting.pop()
        if isinstance(node, int):
            yield node, places
        elif len(places):
            vantage, border, near, far = node
            inner, outer = sides(values[places], vantage, border, reach)
            waiting += [(near, places[inner]), (far, places[outer])]


def connect(points: np.ndarray, most_bits: int) -> np.ndarray:
    """For each point the first of those that links of at most ``most_bits`` differing bits lead to."""
    first, waiting = np.arange(len(points)), np.arange(len(points))
    while len(waiting):
        start, front, waiting = waiting[0], waiting[:1], waiting[1:]
        while len(front) and len(waiting):
            near = np.zeros(len(waiting), bool)
            for at in range(0, len(front), 64):
                differ = np.bitwise_count(points[front[at : at + 64], None] ^ points[waiting])
                near |= (differ <= most_bits).any(axis=0)
            front, waiting = waiting[near], waiting[~near]
            first[front] = start
    return first


def search(points: np.ndarray, which: int, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the points of a shard, found with a vantage-point tree over one half."""
    waiting, reach = [points], most_bits // 2
    while waiting:
        points = waiting.pop()
        values = half(points, which)
        found = divide(values, reach) if len(points) > LEAF_POINTS else None
        if found:
            waiting += [points[side] for side in sides(values, *found, reach)]
        else:
            first = connect(points.view(np.uint64), most_bits)
            linked = first != np.arange(len(points))
            yield points[linked], points[first[linked]]


def links(points: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``most_bits`` of each other.

    A pair need not have a link of its own where others already connect it.
    """
    reach = most_bits // 2
    total = points.count()
    share = min(1.0, SAMPLE / max(1, total))
    draw = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = np.array([r[0] for r in points.where(draw).select("fingerprint").collect()], np.int64)
    trees = [grow(np.sort(half(sample, which)), reach, SHARD_POINTS * share) for which in (0, 1)]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for which, tree in enumerate(trees):
                for shard, places in deal(half(values, which), tree, reach):
                    columns = [np.full(len(places), which), np.full(len(places), shard), values[places]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["half", "shard", "fingerprint"])

    def within(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(search(np.sort(shard["fingerprint"].to_numpy()), int(shard["half"].iloc[0]), most_bits))
        return pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})

    dealt = points.select("fingerprint").mapInArrow(shards, "half long, shard long, fingerprint long")
    return dealt.groupBy("half", "shard").applyInPandas(within, "a long, b long")


def similar_documents(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """For each document its ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits.  Words end at ASCII whitespace and differ in more than the case of
    ASCII letters.  A text of one or two words is one run; texts that are
    null or have no words have the fingerprint 0, which links like any other.

    Rows without an id link others, but their own id is never a component's;
    a component without any id has null.  Repeated rows repeat in the result,
    an empty table gives no rows, and other columns are not looked at.
    """
    known = stored(fingerprints(docs), "fingerprints")
    points = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(links(points, most_bits))
    points = stored(
        points.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
        ),
        "fingerprint-components",
    )
    smallest = points.groupBy("component").agg(F.min("first").alias("component_id"))
    points = join_salted(points, smallest, "component", "fingerprint", hot_values(points, "component"))
    return join_salted(
        known, points.select("fingerprint", "component_id"), "fingerprint", "doc_id", hot_values(known, "fingerprint")
    ).select("doc_id", "fingerprint", "component_id")
