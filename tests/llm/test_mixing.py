"""Mixes hold their weights, stop at three repeats and come out the same again."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rowtrail.llm.mixing import mix, source_targets

DOCS = "doc_id long, text string, source string, size string, key string, bucket string"


def shared(sizes: dict) -> dict:
    """Targets by sharing again and again what is above a source's stop."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        given = {s: target[s] + left * weight[s] / total for s in free}
        left = sum(max(0.0, given[s] - 3 * sizes[s]) for s in free)
        target |= {s: min(given[s], 3.0 * sizes[s]) for s in free}
        free = {s for s in free if given[s] < 3 * sizes[s]}
    return target


def test_targets(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 40):
        sizes = {rng.choice(["", "b", "É", "z"]) + str(i): rng.choice([0, 1, 50, 7000, 10**9]) for i in range(n)} | {None: 12}
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in source_targets(rows).collect()}
        assert found == pytest.approx(shared(sizes), rel=1e-9, abs=1e-6)


def test_mix(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join("w" * rng.randint(1, 80)) if i % 9 else None, rng.choice(["hot"] * 6 + ["a", "b", None, ""]), "x", None, "1")
        for i in range(900)
    ]
    rows += rows[:5] + [(None, "one two", "a", None, None, None), (5000, "long " * 50_000, "b", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix(docs).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    targets, taken = shared(sizes), Counter()
    for r in found:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    again = mix(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in again) == Counter((r.doc_id, r.size, r.taken) for r in found)


def test_tables_without_words(spark):
    assert mix(spark.createDataFrame([], DOCS)).count() == 0
    found = mix(spark.createDataFrame([(1, None, "a", None, None, None), (2, " ", None, None, None, None)], DOCS)).collect()
    assert [(r.size, r.target, r.taken) for r in found] == [(0, 0.0, 0)] * 2
