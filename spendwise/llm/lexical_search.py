"""Ranked search for the documents that share the most telling terms with each query text.

Each task keeps the impacts of terms in its documents as a grid of terms and
documents, in a quadtree (a K2-treap).  Only cells that hold something are
stored, each with its largest impact.  The sum of these maxima over the terms
of a query bounds the score of every document in a range, so ranges are
opened best first and most are never opened at all.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwise.llm.shared import map_texts, stored

TOP = 10
SPREAD, LEAST_LENGTH = 90, 10  # percent of a length that grows with the text, and percent that is fixed
QUERY_BYTES = 8 << 20  # query texts that are searched for in one pass
PIECE_BYTES = 1 << 20

FANOUT = 16
LEVELS = 4
BLOCK_DOCS = FANOUT**LEVELS
BLOCK_IMPACTS = 2_000_000
WIDE_LEVELS = 2  # cells are this many levels wider than high, as there are far more documents than terms

# Bytes that belong to a term stay, upper-case ASCII letters as lower-case ones; all others become spaces.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms_in_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, a megabyte at a time, so that a very long text is never split as a whole."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = end if end >= 0 else len(text)
        yield text[start:end].split()
        start = end


class ImpactGrid:
    """Impacts of terms in documents, and the largest impact of each quadtree cell.

    ``terms`` and ``docs`` are row and column numbers.  A level holds the
    numbers of its non-empty cells in order, and their maxima.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.levels = []
        for level in range(LEVELS + 1):
            cells = terms * FANOUT ** (LEVELS - level) + docs
            order = np.argsort(cells, kind="stable")
            starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
            impacts = np.maximum.reduceat(impacts[order], starts) if len(starts) else impacts
            at = order[starts]
            terms, docs = terms[at], docs[at]
            self.levels.append((cells[at], impacts))
            docs = docs // FANOUT
            terms = terms // FANOUT if level >= WIDE_LEVELS else terms

    def bounds(self, level: int, terms: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """For each document range of ``level`` a score that no document in it exceeds; exact for level 0."""
        cells, most = self.levels[level]
        rows = terms // FANOUT ** max(0, level - WIDE_LEVELS)
        wanted = rows[:, None] * FANOUT ** (LEVELS - level) + ranges
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        return np.where(cells[at] == wanted, most[at], 0).sum(axis=0)

    def best(self, terms: np.ndarray, top: int, least: int) -> list[tuple[int, int]]:
        """Score and column of the ``top`` documents that score at least ``least``; equal scores by column."""
        found: list[tuple[int, int]] = []
        ranges = [(0, 0, LEVELS)]
        while ranges and len(found) < top:
            bound, first, level = heapq.heappop(ranges)
            if level == 0:
                found.append((-bound, first))
                continue
            inner = first // FANOUT ** (level - 1) + np.arange(FANOUT)
            bounds = self.bounds(level - 1, terms, inner)
            for i in np.flatnonzero(bounds >= max(1, least)).tolist():
                heapq.heappush(ranges, (-int(bounds[i]), int(inner[i]) * FANOUT ** (level - 1), level - 1))
        return found


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms ``n``, and how often it holds those listed in ``numbers``."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            n, counts = 0, Counter()
            for terms in terms_in_pieces(text or b""):
                n += len(terms)
                counts.update(filter(numbers.__contains__, terms))
            yield doc_id, n, [numbers[t] for t in counts], list(counts.values())

    return map_texts(
        docs.select("doc_id", F.col("text").cast("binary")), work, "doc_id long,n long,terms array<long>,counts array<long>"
    )


def impacts(weight: np.ndarray, tf: np.ndarray, n: np.ndarray, docs: int, length: int) -> np.ndarray:
    """What occurrences add to a score, in whole numbers: less for each repeat, and less in long texts."""
    relative = LEAST_LENGTH + (SPREAD * n * docs) // length
    return weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * relative))


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term is a run of ASCII letters, ASCII digits and characters beyond
    ASCII; the case of ASCII letters does not matter.  Rare terms weigh more.
    Only documents that share a weighing term with the query are returned;
    equal scores are ranked by id.

    Query rows that share an ``item_id`` are one query with the terms of all
    of them.  Queries and documents without text or terms find nothing.
    Documents without an id count for the weights but are not returned, and
    repeated ones are returned each time.  Empty tables give no rows; other
    columns are not looked at.

    Queries of up to 8 MB of text are searched for in one pass over the
    documents, larger sets in several.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    found = None
    for part in range(parts):
        chosen = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        ranked = search_part(docs, chosen.select("item_id", F.col("text").cast("binary")).collect(), top)
        found = found.unionAll(ranked) if found else ranked
    return found


def search_part(docs: DataFrame, queries: list[tuple], top: int) -> DataFrame:
    """:func:`search` for queries whose terms fit into each task."""
    wanted: dict[int | None, set[bytes]] = {}
    for item_id, text in queries:
        wanted.setdefault(item_id, set()).update(t for terms in terms_in_pieces(bytes(text or b"")) for t in terms)
    numbers = {term: n for n, term in enumerate(sorted(set().union(*wanted.values())))}

    known = stored(count_terms(docs, numbers), "term-counts")
    total, length = known.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in known.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
    # Neighbouring rows of the grid have similar weights, so that their common maximum says something about each.
    row = np.empty(len(numbers), np.int64)
    row[np.argsort(weights, kind="stable")] = np.arange(len(numbers))
    items = [(item_id, row[[numbers[t] for t in sorted(terms)]]) for item_id, terms in wanted.items() if terms]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ImpactGrid]]:
        """Ids, in order, and grid of so many documents at a time."""
        waiting, held, size = [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                piece = batch.slice(start, 1024)
                more = len(piece.column(2).flatten())
                if waiting and (held + piece.num_rows > BLOCK_DOCS or size + more > BLOCK_IMPACTS):
                    yield grid(waiting)
                    waiting, held, size = [], 0, 0
                waiting.append(piece)
                held, size = held + piece.num_rows, size + more
        if waiting:
            yield grid(waiting)

    def grid(pieces: list[pa.RecordBatch]) -> tuple[np.ndarray, ImpactGrid]:
        rows = pa.Table.from_batches(pieces).sort_by("doc_id").combine_chunks()
        ids, n = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
        sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
        place = np.repeat(np.arange(len(ids)), sizes)
        terms = rows["terms"].combine_chunks().flatten().to_numpy()
        counts = rows["counts"].combine_chunks().flatten().to_numpy()
        return ids, ImpactGrid(row[terms], place, impacts(weights[terms], counts, n[place], total, length))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for ids, block in blocks(batches):
            for i, (_, terms) in enumerate(items):
                least = -best[i][-1][0] if len(best[i]) == top else 0
                found = [(-score, int(ids[at])) for score, at in block.best(terms, top, least)]
                best[i] = sorted(best[i] + found)[:top]
        rows = [(items[i][0], doc_id, -score) for i, found in enumerate(best) for score, doc_id in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    holding = known.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        holding.mapInArrow(work, "item_id long, doc_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )
