"""Find licence texts and notices in documents.

Winnowed fingerprints of the templates are kept in an inverted index.  Where
a document shares some with a template, a banded alignment of the two word
sequences tells how much of the template is there, and from where to where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from spendwise.llm.license_templates import TEMPLATES
from spendwise.llm.shared import map_texts
from spendwise.llm.words import WORD, WordHashes, ngrams

GRAM_WORDS = 3
WINDOW = 2  # any 4 words in a row that a document shares with a template share a fingerprint
COVERAGE = 0.8
FOUND = "doc_id long,license string,coverage double,start long,end long"


def winnow(grams: np.ndarray, window: int = WINDOW) -> list[int]:
    """Places of the smallest hash in each window, the last one of equals."""
    chosen = set()
    for start in range(max(1, len(grams) - window + 1)):
        part = grams[start : start + window]
        chosen.add(start + len(part) - 1 - int(np.argmin(part[::-1])))
    return sorted(chosen)


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Words of ``template`` found in order in ``text``, and the first and last place where.

    Word ``i`` is looked for at most ``band`` places from ``shift + i``.
    """
    width = 2 * band + 1
    # Best (matches, -first place, last place) with the template read so far and the text up to each place in the band.
    row: list[tuple[int, int, int]] = [(0, 0, -1)] * width
    for i, word in enumerate(template.tolist()):
        new: list[tuple[int, int, int]] = []
        for k in range(width):
            at = shift + i + k - band
            best = row[k + 1] if k + 1 < width else (0, 0, -1)
            if k and new[k - 1] > best:
                best = new[k - 1]
            if 0 <= at < len(text) and text[at] == word:
                count, first, _ = row[k]
                best = max(best, (count + 1, first if count else -at, at))
            new.append(best)
        row = new
    count, first, last = max(row)
    return count, -first, last


class TemplateIndex:
    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES):
        hashes = WordHashes()
        self.names = [name for name, _ in templates]
        self.words = [hashes.of(text) for _, text in templates]
        places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.marks = []
        for n, words in enumerate(self.words):
            grams = ngrams(words, GRAM_WORDS)
            chosen = winnow(grams)
            self.marks.append(len(chosen))
            for at in chosen:
                places[int(grams[at])].append((n, at))
        self.places = dict(places)
        self.prints = np.array(sorted(places), np.uint64)
        self.known = np.zeros(1 << 16, bool)
        self.known[(self.prints & np.uint64(0xFFFF)).astype(np.int64)] = True

    def scan(self, words: np.ndarray, coverage: float = COVERAGE) -> list[tuple[int, float, int, int]]:
        """Template, coverage, first and last word of each occurrence.

        Of overlapping ones the longest is kept, and of equally long ones the most complete.
        """
        grams = ngrams(words, GRAM_WORDS)
        at = np.flatnonzero(self.known[(grams & np.uint64(0xFFFF)).view(np.int64)])
        at = at[np.isin(grams[at], self.prints)]
        shifts: dict[int, list[int]] = defaultdict(list)
        for place in at.tolist():
            for template, inside in self.places[int(grams[place])]:
                shifts[template].append(place - inside)
        found = []
        for template, starts in shifts.items():
            own = self.words[template]
            band = max(2, len(own) // 10)
            starts.sort()
            begin = 0
            for n in range(1, len(starts) + 1):
                if n < len(starts) and starts[n] - starts[n - 1] <= band:
                    continue
                # Fingerprints that agree on where the template starts.
                shift, count, begin = starts[(begin + n) // 2], n - begin, n
                if count < 0.25 * self.marks[template]:
                    continue
                matched, first, last = align(own, words, shift, band)
                if matched >= coverage * len(own):
                    found.append((matched, matched / len(own), template, first, last))
        kept: list[tuple[int, float, int, int]] = []
        for _, share, template, first, last in sorted(found, reverse=True):
            if all(last < a or first > b for _, _, a, b in kept):
                kept.append((template, share, first, last))
        return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Each licence text in each document: its SPDX name, the share of the template found, and its span.

    ``start`` and ``end`` count characters, the end exclusive.  Of templates
    that overlap in a text the one with most words found counts, and of
    equals the one found most completely.  Documents
    without a licence, null and empty ones are not in the result; repeated
    rows repeat in it.  Columns other than ids and texts are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes, index = WordHashes(), shared.value
        for doc_id, text in rows:
            if found := index.scan(hashes.of(text)):
                # Lower-casing can change the length of a text, so places are taken from the text as it is.
                spans = [m.span() for m in WORD.finditer(text)]
                for template, coverage, first, last in found:
                    yield doc_id, index.names[template], coverage, spans[first][0], spans[last][1]

    return map_texts(docs.select("doc_id", "text"), work, FOUND)
