"""Exact and near duplicates against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from spendwise.llm import exact_dedup, near_duplicates, shared
from spendwise.llm.components import connected_components

DOCS = "doc_id long, text string, digest string, _salt int, kept string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 5, "y") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, nulls, blanks, repeated rows and a long text."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(60)) for _ in range(12)]
    for n in range(60):
        near = texts[n % 3].split()
        near[pick.randrange(60)] = word()
        texts.append(" ".join(near))
    texts += [texts[0].replace(" ", "\n\t"), texts[0].upper(), None, "", " \n ", "one", "One!", "a b", "a b", "z " * 50_000]
    rows = list(enumerate(texts)) + [(500 + n, "the same text") for n in range(300)]
    return [*rows, rows[5], rows[5], (None, "the same text"), (None, None), (None, "no id")]


def test_exact_groups(spark, rows):
    found = exact_dedup.duplicate_groups(documents(spark, rows)).collect()
    clean = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in clean:
        groups.setdefault(hashlib.sha256(t.encode()).hexdigest(), []).append(i)
    ids = {k: min((i for i in g if i is not None), default=None) for k, g in groups.items()}
    want = sorted(((i, ids[k], len(g), k) for k, g in groups.items() for i in g), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == want
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(groups)

    kept = exact_dedup.drop_duplicates(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "digest", "_salt", "kept"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, ids.values()))


def test_near_duplicates(spark, rows):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, rows)).collect() if r.doc_id is not None}
    sets = {}
    for i, t in rows:
        words = re.findall(r"\w+", (t or "").lower())
        sets[i] = frozenset(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))) if words else frozenset()
    sets.pop(None)
    similar = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    for i, own in sets.items():
        linked = {j for j, other in sets.items() if j == i or similar(own, other)}
        assert {found[j].class_id for j in linked} == {found[i].class_id}
        assert found[i].links == len({sets[j] for j in linked} - {own})
    assert len({r.class_id for r in found.values()}) == len({i for i in sets if found[i].class_id == i})
    left = near_duplicates.keep_one_of_each(documents(spark, rows))
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({r.class_id for r in found.values()})


def test_blocks_of_a_large_group_give_the_same_links(spark, rows, monkeypatch):
    whole = {(r.doc_id, r.class_id, r.links) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    assert {(r.doc_id, r.class_id, r.links) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()} == whole


def test_long_chains_taken_apart_give_the_same_links(spark, rows, monkeypatch):
    whole = {(r.doc_id, r.class_id, r.links) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    monkeypatch.setattr(near_duplicates, "MOST_BLOCKS", 2)
    assert {(r.doc_id, r.class_id, r.links) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()} == whole


def test_components_of_chains_and_loops(spark):
    links = [(n, n + 1) for n in range(40)] + [(101, 100), (100, 101), (7, 7), (103, 100), (103, 102)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(n, 0) for n in range(41)} | {(n, 100) for n in range(100, 104)}


def test_empty_tables(spark):
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_salted_join_keeps_every_row(spark):
    left = spark.createDataFrame([(n, "hot" if n % 2 else None) for n in range(50)] + [(99, "cold")], "n long, key string")
    right = spark.createDataFrame([("hot", 1), ("cold", 2)], "key string, value int")
    found = shared.join_salted(left, right, "key", "n", shared.hot_values(left, "key")).collect()
    assert sorted((r.n, r.value) for r in found) == sorted([(n, 1 if n % 2 else None) for n in range(50)] + [(99, 2)], key=lambda x: x[0])
