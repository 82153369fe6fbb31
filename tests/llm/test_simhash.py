"""Fingerprint links against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spendwise.llm import simhash


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, most):
    """Smallest member of each component, by comparing all pairs."""
    found = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(found[b] for b in prints if (a ^ b).bit_count() <= most)
            changed, found[a] = changed or low < found[a], min(low, found[a])
    return found


def test_components_of_documents(spark):
    """Made-up texts: near copies, copies, odd rows and a text of several pieces."""
    pick = random.Random(5)
    texts = []
    for _ in range(6):
        words = ["".join(pick.choices("abcdeé", k=5)) for _ in range(300)]
        texts += [" ".join(words[: 300 - n] + ["other"] * (n % 3)) for n in range(8)]
    texts += [None, "", " \n", "one", "ONE", "two words", "É é", "É É", "w x y z", "long text " * 150_000, texts[0].upper(), texts[0]]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, texts[9]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, fingerprint int, first string")
    found = sorted(((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.similar_documents(docs).collect()), key=str)

    prints = {(i, t): expected_fingerprint(t) for i, t in rows}
    parts, smallest = components(set(prints.values()), 3), {}
    for (i, _), p in prints.items():
        if i is not None:
            smallest[parts[p]] = min(i, smallest.get(parts[p], i))
    assert found == sorted(((i, prints[i, t], smallest.get(parts[prints[i, t]])) for i, t in rows), key=str)
    assert len(smallest) < len(set(prints.values()))


@pytest.mark.parametrize("shard", [60, 10_000])
def test_trees_lose_no_link(spark, monkeypatch, shard):
    """Made-up fingerprints: scattered ones, chains, and a dense group around one value."""
    monkeypatch.setattr(simhash, "SHARD_POINTS", shard)
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 64, 700, np.uint64).tolist()
    flip = lambda value, bits: value ^ sum(1 << int(b) for b in draw.choice(64, bits, replace=False))
    values += [flip(v, 3) for v in values[:60]] + [flip(v, 4) for v in values[60:120]]
    values += [flip(values[0], int(draw.integers(1, 9))) for _ in range(500)]
    values = sorted(set(values) | {0, 1})
    table = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    found = {v: v for v in values}

    def top(v):
        while found[v] != v:
            v = found[v]
        return v

    for a, b in simhash.links(table).collect():
        a, b = a & (1 << 64) - 1, b & (1 << 64) - 1
        a, b = sorted((top(a), top(b)))
        found[b] = a
    assert {v: top(v) for v in values} == components(values, 3)


def test_no_rows(spark):
    assert simhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
