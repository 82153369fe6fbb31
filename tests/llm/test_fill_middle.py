"""Fill-in-the-middle examples against a version over single characters, and their exact round trip."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendwise.llm import fill_middle

TEXTS = [
    None, "", "a", "é", "plain ascii words, and 12 numbers", "naïve Zürich — 東京 😀 done", "has a <S> marker", "x" * 200_000,
    "😀" * 3000, "a\nb\r\n\tc d", "<P", "S> <M", "$1 \\ $",
]


def expected(doc_id, text, epoch, characters):
    text = text or ""
    units = list(text) if characters else re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = sha256(f"{epoch}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if doc_id is None or not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize(("epoch", "characters"), [(1, False), (7, True)])
def test_examples_and_round_trip(spark, epoch, characters):
    rows = [(n, TEXTS[n % len(TEXTS)]) for n in range(10 * len(TEXTS))] + [(3, TEXTS[3]), (None, "without an id")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, form string, n int")
    found = fill_middle.fill_in_middle(docs, epoch, characters)
    found = found.withColumn("restored", fill_middle.restored(F.col("form"), F.col("output"))).collect()
    want = [expected(i, t, epoch, characters) for i, t in rows]
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(want, key=str)
    texts = {i: t or "" for i, t in rows}
    assert all(r.restored == texts[r.doc_id] for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.text())
def test_offsets_convert_both_ways(text):
    places = fill_middle.CodePoints(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
    text = text.encode("utf-8", "replace").decode()
    for point in range(len(text) + 1):
        offset = len(text[:point].encode())
        assert (places.to_bytes(point), places.from_bytes(offset)) == (offset, point)
