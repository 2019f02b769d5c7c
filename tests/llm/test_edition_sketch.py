"""Differences found by fingerprints against a plain comparison of paragraphs."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from rowtrail.llm import edition_sketch
from rowtrail.llm.edition_sketch import changed_paragraphs, digests, differences, fingerprint, likeness, paragraphs


def plain_likeness(a, b):
    one, two = Counter(paragraphs(a)), Counter(paragraphs(b))
    every = sum(len(p) * n for p, n in (one + two).items())
    apart = sum(len(p) * n for p, n in ((one - two) + (two - one)).items())
    return 1 - apart / every if every else 1.0


def made_up_pairs():
    rng = random.Random(3)
    pairs = [(None, None), (None, ""), ("", "a"), ("a", "a"), ("a\na\na", "a"), (" \n\n", "\n"), ("x" * 50_000, "x" * 50_001)]
    for n in (1, 5, 40, 400, 3000):
        lines = ["".join(rng.choices("abcde é", k=rng.randint(1, 9))) for _ in range(n)]
        edited = lines[: 3 * n // 4] + ["new " + line for line in lines[3 * n // 4 :]]
        other = [str(rng.random()) for _ in range(n)]
        pairs += [("\n".join(lines), "\n".join(edited)), (". ".join(lines), "\n".join(other)), ("\n".join(lines), "\n".join(lines[::-1]))]
    return pairs


def test_all_differences_are_recovered_at_every_size():
    pairs = made_up_pairs()
    left, right = digests(a for a, _ in pairs), digests(b for _, b in pairs)
    found, sign = differences(left, right, len(pairs))
    for i in range(len(pairs)):
        one, two = set(left.digest[left.text == i].tolist()), set(right.digest[right.text == i].tolist())
        here = found.text == i
        assert sorted(found.digest[here & (sign == 1)].tolist()) == sorted(one - two)
        assert sorted(found.digest[here & (sign == -1)].tolist()) == sorted(two - one)


def test_columns_follow_the_paragraphs(spark):
    pairs = made_up_pairs()
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    changed = changed_paragraphs("a", "b").alias("changed")
    rows = table.select("i", fingerprint("a").alias("fa"), fingerprint("b").alias("fb"), likeness("a", "b").alias("near"), changed)
    for row in rows.collect():
        a, b = pairs[row.i]
        one, two = Counter(paragraphs(a)), Counter(paragraphs(b))
        assert row.near == pytest.approx(plain_likeness(a, b))
        assert (row.fa == row.fb) == (one == two)
        assert len(row.changed.removed) == (one - two).total() and len(row.changed.added) == (two - one).total()


def test_fingerprints_do_not_depend_on_the_other_texts_of_a_batch():
    texts = pd.Series([a for pair in made_up_pairs() for a in pair], dtype=object)
    whole = edition_sketch.sketches(digests(texts), len(texts)).digest.reshape(len(texts), -1)
    for i, text in enumerate(texts):
        assert (edition_sketch.sketches(digests([text]), 1).digest == whole[i]).all()


def test_empty_table(spark):
    assert spark.createDataFrame([], "a string, b string").select(likeness("a", "b"), fingerprint("a")).count() == 0
