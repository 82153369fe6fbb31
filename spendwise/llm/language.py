"""Language identification in two steps: the family first, then the language within it.

Texts are counted as hashed runs of one to three bytes.  Linear support
vector machines, one for each pair, vote first on the language family and then
on the closely related languages within it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.shared import keep_rows, map_texts, sampled

FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNKNOWN = "und"
SIZE = 2048  # hashed features
ROWS_PER_LANGUAGE = 1000  # labelled texts that the classifiers are fitted on
CHUNK = 1 << 20  # bytes counted at once


def family_of(language: str) -> str:
    """The family of ``language``; one that is in no list is a family of its own."""
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str | None) -> np.ndarray | None:
    """Root frequencies of hashed byte runs of the lower-cased text, as a unit vector; None if it has no letters."""
    if not text or not any(map(str.isalpha, text)):
        return None
    raw = np.frombuffer(text.lower().encode("utf-8"), np.uint8)
    counts = np.zeros(SIZE)
    for start in range(0, len(raw), CHUNK):
        part = raw[max(0, start - 2) : start + CHUNK].astype(np.uint32)
        letters = ((part >= 97) & (part <= 122)) | (part >= 128)
        part = np.where(letters, part, 32)  # digits, marks and spaces all end a word
        pairs = part[:-1] * np.uint32(257) + part[1:]
        triples = pairs[:-1] * np.uint32(8191) + part[2:]
        for runs in (part, pairs, triples):
            counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(21), minlength=SIZE)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


@dataclass
class LanguageModel:
    """A linear classifier for each pair of families and for each pair of languages of one family."""

    members: dict[str, list[str]] = field(default_factory=dict)  # languages of each family
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)  # weights and intercept; positive: the second

    def choose(self, names: list[str], x: np.ndarray) -> tuple[str, float]:
        """The name that wins most of its pairs, and its mean confidence in them."""
        votes, trust = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0)
        for a, b in combinations(names, 2):
            weights = self.pairs[a, b]
            for_b = float(1 / (1 + np.exp(-3 * (weights[:-1] @ x + weights[-1]))))
            votes[b if for_b > 0.5 else a] += 1
            trust[a] += 1 - for_b
            trust[b] += for_b
        best = max(names, key=lambda name: (votes[name], trust[name], name))
        return best, trust[best] / (len(names) - 1) if len(names) > 1 else 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence from 0 to 1; a model fitted on nothing answers ``und``."""
        x = features(text)
        if x is None or not self.members:
            return UNKNOWN, 0.0
        family, certain = self.choose(sorted(self.members), x)
        language, trust = self.choose(self.members[family], x)
        return language, certain * trust


def support_vector_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and intercept of a linear machine with squared hinge loss, by accelerated gradient descent.

    Both classes count the same, however many rows each has.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        slope = penalty * ahead - 2 * ((share * sign * short) @ x)
        after = ahead - slope / (4 + penalty)  # rows have length sqrt(2), which bounds the curvature by 4
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``rows_per_language`` rows of each ``lang`` of ``labelled`` (doc_id, text, lang).

    Rows without a language or without letters teach nothing.  Each pair is
    fitted in a task of its own.
    """
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect() if r["lang"] is not None)
    members = {f: [x for x in languages if family_of(x) == f] for f in sorted({family_of(x) for x in languages})}
    groups = [[(f, members[f]) for f in members], *[[(x, [x]) for x in own] for own in members.values()]]
    pairs = [pair for group in groups for pair in combinations(group, 2)]

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for language, text in rows:
            if (x := features(text)) is None:
                continue
            packed = x.astype(np.float32).tobytes()
            for n, ((_, first), (_, second)) in enumerate(pairs):
                if language in first or language in second:
                    yield n, language in second, packed

    def fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
        positive = rows["positive"].to_numpy(bool)
        x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), SIZE)
        one_sided = positive.all() or not positive.any()
        weights = np.full(SIZE + 1, 0, np.float32) if one_sided else support_vector_machine(x, positive)
        return pd.DataFrame({"pair": [int(rows["pair"].iloc[0])], "weights": [weights.tobytes()]})

    sample = sampled(labelled, "lang", rows_per_language).select("lang", "text")
    rows = map_texts(sample, count, "pair int,positive boolean,x binary", batch_rows=500)
    fitted = rows.groupBy("pair").applyInPandas(fit_pair, "pair int, weights binary").collect()
    weights = {r["pair"]: np.frombuffer(r["weights"], np.float32) for r in fitted}
    nothing = np.zeros(SIZE + 1, np.float32)
    return LanguageModel(members, {(a, b): weights.get(n, nothing) for n, ((a, _), (b, _)) in enumerate(pairs)})


def held_out() -> Column:
    """Whether a document is kept from training: a fixed quarter, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each document, from its whole text alone.

    Null texts and texts without letters are ``und`` with score 0, as is
    every text if the model was fitted on nothing.  Repeated rows repeat in
    the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *shared.value.predict(text)

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long,lang_pred string,score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` that have a language, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide() -> Callable[[str | None], bool]:
        return lambda text: shared.value.predict(text)[0] != UNKNOWN

    return keep_rows(docs, "text", decide)
