"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re

import pytest

from spendwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top=10):
    held = [(i, terms(t)) for i, t in docs]
    total, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in queries.items():
        scores = []
        for doc_id, own in held:
            score = 0
            for term in wanted & set(own):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in t for _, t in held) + 1)))
                m = 100 - 90 + (90 * len(own) * total) // length
                score += weight * ((1_000_000_000 * own.count(term)) // (1000 * own.count(term) + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts over few words, so that many scores are equal, with odd rows."""
    pick = random.Random(2)
    words = [f"w{n}" for n in range(40)] + ["Über", "naïve", "x_y", "東京"]
    weights = [1 / (n + 1) for n in range(len(words))]
    texts = [" ".join(pick.choices(words, weights, k=pick.randrange(1, 30))) for _ in range(400)]
    texts += [None, "", " .,- ", "W3 w3 W3", "w39 " * 300_000, texts[0], texts[0]]
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    return [*zip(ids, texts, strict=True), (None, "w1 w2 w39")]


ITEMS = [(1, "W3, w5; w39!"), (2, "naïve über Über"), (3, None), (4, ""), (5, "unknown"), (6, "w0 w1 w2 w3 w4"), (6, "w7"), (None, "w8 東京"), (9, "x")]


@pytest.mark.parametrize("block", [65_536, 50])
def test_ranking(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_IMPACTS", block)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, score string")
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, rank int")
    found = lexical_search.search(table.repartition(3), items).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs, ITEMS)


def test_queries_in_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = lexical_search.search(table, spark.createDataFrame(ITEMS, "item_id long, text string"), top=3).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs, ITEMS, 3)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(empty, items.limit(0)).count() == 0
    assert lexical_search.search(spark.createDataFrame([(1, "w3")], empty.schema), items.limit(0)).count() == 0
