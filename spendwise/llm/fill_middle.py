"""Fill-in-the-middle: move the middle of a text behind its end, so that a model learns to fill gaps.

Cuts are made in UTF-8 bytes.  Sizes are reported in code points, which
:class:`CodePoints` derives from the few characters that take several bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.shared import map_texts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class CodePoints:
    """Converts byte offsets of a UTF-8 text into code points and back.

    Only characters of several bytes are recorded, each with the bytes that
    it and those before it have beyond one.  Between them an offset differs
    by a constant, so a text in ASCII needs no entry at all.
    """

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.points = self.starts - self.excess[:-1]

    def from_bytes(self, offset: int) -> int:
        return int(offset - self.excess[np.searchsorted(self.starts, offset)])

    def to_bytes(self, point: int) -> int:
        return int(point + self.excess[np.searchsorted(self.points, point)])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where units begin: a run of ASCII letters is one unit, and so is any other character."""
    letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    inside = (data & 0xC0) == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def draws(doc_id: int, epoch: int) -> list[int]:
    """Four numbers of 32 bits that depend on the document and the epoch only."""
    digest = sha256(f"{epoch}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, epoch: int = 1, characters: bool = False) -> DataFrame:
    """Each text of ``docs`` as a fill-in-the-middle example.

    Two cuts between units divide a text into prefix, middle and suffix.  A
    unit is a run of ASCII letters or one other character; with ``characters``
    each code point is one.  Another ``epoch`` cuts the texts elsewhere.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points) and ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, a fifth of the examples
    * ``plain``: the text itself, without sizes.  These are a tenth of the
      texts, those that are empty or hold a marker, and rows without an id.

    A null text counts as empty.  Repeated rows give equal rows, an empty
    table gives none, and other columns are not looked at.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            text = text or b""
            data = np.frombuffer(text, np.uint8)
            places = CodePoints(data)
            starts = None if characters else unit_starts(data)
            n = places.from_bytes(len(text)) if characters else len(starts)
            h = draws(doc_id, epoch) if doc_id is not None else None
            marked = PREFIX in text or SUFFIX in text or MIDDLE in text
            if h is None or not text or marked or h[2] % 100 >= 100 - PLAIN_PERCENT:
                yield doc_id, n, "plain", None, None, text
                continue
            cuts = sorted((h[0] % (n + 1), h[1] % (n + 1)))
            if characters:
                a, b = map(places.to_bytes, cuts)
            else:
                a, b = (int(starts[cut]) if cut < n else len(text) for cut in cuts)
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            before = places.from_bytes(a)
            sizes = before, places.from_bytes(b) - before
            if h[3] % 100 < SUFFIX_FIRST_PERCENT:
                yield doc_id, n, "spm", *sizes, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
            else:
                yield doc_id, n, "psm", *sizes, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    return map_texts(
        docs.select("doc_id", F.col("text").cast("binary")),
        work,
        "doc_id long,n long,form string,prefix_chars long,middle_chars long,output string",
        batch_rows=64,
    )


def restored(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    return (
        F.when(form == "psm", F.regexp_replace(output, "(?s)^<P>(.*)<S>(.*)<M>(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, "(?s)^<S>(.*)<P>(.*)<M>(.*)$", "$2$3$1"))
        .otherwise(output)
    )
