"""Find benchmark items that leaked into training documents.

The benchmark is turned into a BM25 inverted index whose terms are runs of
three words.  Every passage of every document queries it; block-max WAND
finds all items above the score threshold without scoring the others.  A hit
counts only if both the question and the answer of the item are found in the
passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.shared import keep_rows, map_texts
from spendwise.llm.words import WordHashes, ngrams

TERM_WORDS = 3
THRESHOLD = 0.5  # least BM25 score, as a share of what the item itself would score
OVERLAP = 0.6  # least share of the question's terms, and of the answer's, that the passage holds
SHARD_CHARS = 32 << 20  # benchmark text indexed and broadcast at once
BLOCK = 32  # postings that share one upper bound
K1, B = 1.2, 0.75

MATCHES = "doc_id long,item_id long,score double,question_overlap double,answer_overlap double,first_word int"
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item after its last question mark, or else before its last sentence.

    An item that cannot be split is both its question and its answer.
    """
    head, mark, tail = text.rpartition("?")
    if not mark or not tail.strip():
        parts = SENTENCE_END.split(text.strip())
        head, tail = " ".join(parts[:-1]), parts[-1]
    return (head, tail) if head.strip() and tail.strip() else (text, text)


class ItemIndex:
    """BM25 postings of a set of items.  Scores are shares of each item's score for its own text."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes = WordHashes()
        words = [(i, text, hashes.of(text)) for i, text in items if text]
        words = [x for x in words if len(x[2])]
        self.ids = [i for i, _, _ in words]
        self.parts = [self.split(text, w, hashes) for _, text, w in words]
        self.longest = max((len(w) for _, _, w in words), default=0)
        counts = [Counter(ngrams(w, TERM_WORDS).tolist()) for _, _, w in words]
        found_in = Counter(term for c in counts for term in c)
        mean = sum(sum(c.values()) for c in counts) / max(1, len(counts))
        postings: dict[int, list[tuple[int, float]]] = {}
        for at, c in enumerate(counts):
            length = K1 * (1 - B + B * sum(c.values()) / mean)
            weight = {
                t: math.log(1 + (len(counts) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (K1 + 1) / (n + length)
                for t, n in c.items()
            }
            own = sum(weight.values())
            for t, w in weight.items():
                postings.setdefault(t, []).append((at, w / own))
        self.terms = np.array(sorted(postings), np.uint64)
        self.postings = [postings[t] for t in self.terms.tolist()]
        self.block_best = [[max(w for _, w in p[b : b + BLOCK]) for b in range(0, len(p), BLOCK)] for p in self.postings]
        self.best = np.array([max(b) for b in self.block_best])
        # Most n-grams of a text are in no item; the low bits of a hash tell so with one lookup.
        self.known = np.zeros(1 << 20, bool)
        self.known[(self.terms & np.uint64(0xFFFFF)).astype(np.int64)] = True

    @staticmethod
    def split(text: str, words: np.ndarray, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
        """Terms that begin in the question, and terms that end in the answer."""
        question, answer = (len(hashes.of(part)) for part in question_and_answer(text))
        terms = ngrams(words, TERM_WORDS)
        return terms[: max(1, question)], terms[max(0, min(len(words) - answer - TERM_WORDS + 1, len(terms) - 1)) :]

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` that hold an indexed term, and the numbers of those terms."""
        at = np.flatnonzero(self.known[(grams & np.uint64(0xFFFFF)).view(np.int64)])
        if not len(at):
            return at, at
        term = np.searchsorted(self.terms, grams[at]).clip(max=len(self.terms) - 1)
        exact = self.terms[term] == grams[at]
        return at[exact], term[exact]

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Every item that scores at least ``threshold`` for distinct ``terms``, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # item, place in the postings, term
        hits = []

        def advance(cursor: list, item: int) -> None:
            postings, place = self.postings[cursor[2]], cursor[1]
            while place < len(postings) and postings[place][0] < item:
                over = (place // BLOCK + 1) * BLOCK
                place = over if over < len(postings) and postings[over][0] <= item else place + 1
            cursor[0], cursor[1] = (postings[place][0] if place < len(postings) else -1), place

        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for n, c in enumerate(cursors):
                bound += self.best[c[2]]
                if bound >= threshold:
                    pivot = c[0]
                    break
            if pivot is None:
                break
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            upto = cursors[: n + 1]
            # Bounds of the blocks in which the pivot would stand, and the first item after any of them.
            bound, after = 0.0, cursors[n + 1][0] if n + 1 < len(cursors) else math.inf
            for c in upto:
                postings, block = self.postings[c[2]], c[1] // BLOCK
                while (block + 1) * BLOCK < len(postings) and postings[(block + 1) * BLOCK][0] <= pivot:
                    block += 1
                bound += self.block_best[c[2]][block]
                if (block + 1) * BLOCK < len(postings):
                    after = min(after, postings[(block + 1) * BLOCK][0])
            if bound < threshold:
                for c in upto:
                    advance(c, after)
            elif cursors[0][0] == pivot:
                score = sum(self.postings[c[2]][c[1]][1] for c in upto)
                if score >= threshold:
                    hits.append((pivot, score))
                for c in upto:
                    advance(c, pivot + 1)
            else:
                for c in upto:
                    advance(c, pivot)
            cursors = [c for c in cursors if c[0] >= 0]
        return hits

    def matches(self, words: np.ndarray, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> list[tuple]:
        """Items found in a document: (item id, score, question and answer overlap, first word of the passage).

        Passages are twice as long as the longest item and start every half
        passage, so each occurrence of an item lies whole in one of them.
        """
        if not len(self.terms) or not len(words):
            return []
        grams = ngrams(words, TERM_WORDS)
        at, terms = self.find(grams)
        if not len(at):
            return []
        step = max(self.longest, TERM_WORDS)
        passage = at // step  # a term stands in the passage that starts here and in the one before
        bounds = np.bincount(passage, self.best[terms], minlength=passage[-1] + 2)
        bounds[:-1] += bounds[1:]
        best: dict[int, tuple] = {}
        for p in np.flatnonzero(bounds >= threshold).tolist():
            inside = slice(*np.searchsorted(at, (p * step, (p + 2) * step)))
            for item, score in self.search(np.unique(terms[inside]).tolist(), threshold):
                text = grams[p * step : (p + 2) * step]
                question, answer = (float(np.isin(part, text).mean()) for part in self.parts[item])
                if question >= overlap and answer >= overlap and score > best.get(item, (0, 0))[1]:
                    best[item] = (self.ids[item], float(score), question, answer, p * step)
        return list(best.values())


def item_indexes(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[ItemIndex]:
    """Indexes that together hold the whole benchmark, each over a bounded part of its text.

    Parts are chosen by a hash of the id, so that word frequencies in each
    are those of the whole.  Items without words are in no index.
    """
    items = benchmark.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = math.ceil(chars / SHARD_CHARS)
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard)
        yield ItemIndex([(r["item_id"], r["text"]) for r in part.toLocalIterator()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each benchmark item found in each document, with its scores and where the passage starts.

    Documents without a match are not in the result.  Null and empty texts
    match nothing, nor does an empty benchmark; repeated rows give repeated
    matches.  Columns other than ids and texts are not looked at.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(rows: Iterator[tuple], shared=shared) -> Iterator[tuple]:
            hashes = WordHashes()
            for doc_id, text in rows:
                for match in shared.value.matches(hashes.of(text), threshold):
                    yield (doc_id, *match)

        found = found.unionAll(map_texts(docs, work, MATCHES))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def decide(shared=shared) -> Callable[[str | None], bool]:
            hashes = WordHashes()
            return lambda text: not shared.value.matches(hashes.of(text), threshold)

        docs = keep_rows(docs, "text", decide)
    return docs
