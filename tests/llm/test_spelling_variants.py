"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from rowtrail.llm.spelling_variants import near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def made_up_words(count):
    rng = random.Random(8)
    words = {"".join(rng.choices("aé", k=rng.randint(6, 9))) for _ in range(count)}
    return sorted(words | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "ÿÿÿÿÿÿ", "ÿÿÿ÷ÿÿÿ"})


def test_near_words_are_all_pairs_one_edit_apart(spark):
    words = made_up_words(400)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    want = {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    for crowd in (10_000, 3):
        found = [r for r in near_words(table, crowd).collect()]
        assert len(found) == len(want) and {frozenset((r.a, r.b)) for r in found} == want
        assert all(words[r.a_n] == r.a and words[r.b_n] == r.b for r in found)


def test_forms_and_roots(spark):
    rng = random.Random(4)
    uses = {"colour": 700, "color_": 0, "colours": 130, "colouurs": 25, "coloouurs": 5, "colourz": 130, "Éclairs": 40, "éclairs": 5}
    uses |= {w: rng.choice([4, 5, 6, 30, 160]) for w in made_up_words(120)}
    runs = [w.upper() if i % 3 == 0 and w.isascii() else w for w, n in uses.items() for i in range(n)]
    rng.shuffle(runs)
    texts = [" ".join(runs[i : i + 40]) + "7short,\tco-lour" for i in range(0, len(runs), 40)] + [None, "", "12 _"]
    counts = Counter()
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", lower))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((o for o in counts if one_edit(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] for w, o in near.items() if o and counts[o[0]] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert root("coloouurs") == "colour"
    assert {tuple(r) for r in found.collect()} == {
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()
    }


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
