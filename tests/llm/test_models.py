"""Learned operators judge texts they have not seen; odd rows have defined results."""

from __future__ import annotations

import math
import random
from collections import Counter

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from rowtrail.llm import language, lm_scoring, quality, samples, toxicity

ODD = [None, "", " \n\t", "123 !!", "word " * 60_000]
SYLLABLES = {"aa": "ka ti ro mu sel", "bb": "ßen lich ung tzer äu"}


def texts(syllables: str, n: int, seed: int) -> list[str]:
    """Made-up prose: words put together from syllables."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1.0) for i, t in enumerate(rows)], "doc_id long, text string, lang string, score double")


def test_language(spark):
    rows = [(t, k) for k, s in SYLLABLES.items() for t in texts(s, 60, 1)]
    model = language.train(pd.DataFrame(rows, columns=["text", "label"]).sample(frac=1, random_state=1))
    new = [(t, k) for k, s in SYLLABLES.items() for t in texts(s, 30, 2)]
    docs = frame(spark, [t for t, _ in new] + ODD)
    found = [r.f for r in docs.select(language.predict(model, "text").alias("f")).collect()]
    assert [f.lang for f in found[: len(new)]] == [k for _, k in new]
    assert all(0 <= f.score <= 1 for f in found) and [f.lang for f in found[-5:-1]] == ["und"] * 4
    assert language.train(pd.DataFrame({"text": [], "label": []})).languages == ["und"]


def test_quality_orders_three_grades(spark):
    good = texts(SYLLABLES["aa"], 150, 3)
    rng = random.Random(4)
    spoil = lambda t, share: " ".join(w + "$$#" if rng.random() < share else w for w in t.split())
    rows = [(spoil(t, (0.9, 0.4, 0.0)[i % 3]), i % 3) for i, t in enumerate(good)]
    model = quality.train(pd.DataFrame(rows, columns=["text", "label"]))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    t = texts(SYLLABLES["aa"], 1, 9)[0]
    docs = frame(spark, [spoil(t, 1.0), spoil(t, 0.4), t, *ODD])
    bad, middle, best, *odd = [r.f for r in docs.select(quality.grade(model, "text").alias("f")).collect()]
    assert bad.expected_grade < middle.expected_grade < best.expected_grade and best.kept and not bad.kept
    assert [f.expected_grade for f in odd[:3]] == [0.0] * 3 and not any(f.kept for f in odd[:3])


def test_toxicity_finds_changed_insults(spark):
    rng = random.Random(5)

    def insulted(t, words):
        parts = t.split()
        for _ in range(4):
            parts.insert(rng.randrange(len(parts)), rng.choice(words))
        return " ".join(parts)

    insults = ["blockhead", "nitwitted", "dunderpate"]  # mild words that stand in for insults
    clean = texts(SYLLABLES["aa"], 400, 6)
    rows = [(insulted(t, insults) if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(clean)]
    model = toxicity.train(pd.DataFrame(rows, columns=["text", "label"]).sample(frac=1, random_state=2))
    fresh = texts(SYLLABLES["aa"], 40, 7)
    changed = ["block-head", "blockheads", "n.i.t.witted", "dunderpates"]
    docs = frame(spark, [insulted(t, changed) for t in fresh] + fresh + ODD)
    found = [r.s for r in docs.select(toxicity.score(model, "text").alias("s")).collect()]
    assert sum(s >= 0.5 for s in found[:40]) >= 36 and sum(s >= 0.5 for s in found[40:80]) <= 2
    assert all(0 <= s <= 1 for s in found)


def likeness(spark, corpus, fresh):
    """Scores of ``fresh`` texts by the counts of ``corpus`` (text, is_target)."""
    rows = [(i, t, None) for i, t in enumerate(fresh)] + [(-1 - i, *row) for i, row in enumerate(corpus)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    return lm_scoring.likeness(docs, docs).where("doc_id >= 0").orderBy("doc_id").collect()


def test_likeness_prefers_the_target(spark):
    a, b = (texts(SYLLABLES[k], 200, 8) for k in ("aa", "bb"))
    corpus = [(t, i < 100) for i, t in enumerate(a + b)] + [(None, False)]
    found = likeness(spark, corpus, texts(SYLLABLES["aa"], 20, 9) + texts(SYLLABLES["bb"], 20, 9) + ODD)
    assert min(f.score for f in found[:20]) > max(f.score for f in found[20:40])
    assert [(f.n_tokens, f.score) for f in found[40:43]] == [(0, 0.0)] * 3
    assert likeness(spark, [], []) == []
    assert {f.score for f in likeness(spark, [(t, False) for t, _ in corpus], a[:5] + ODD)} == {0.0}


def test_likeness_does_not_grow_with_the_background(spark):
    # One document in eight is a target, and all are of one kind: none is less like the target.
    rows = [(t, i % 8 == 0) for i, t in enumerate(texts(SYLLABLES["aa"], 1600, 10))]
    found = likeness(spark, rows, texts(SYLLABLES["aa"], 40, 11))
    assert abs(sum(f.score for f in found) / len(found)) < 0.1


def test_likeness_tells_apart_a_large_vocabulary(spark):
    # Every phrase is in the target equally often, so none may gain by the counts of another.
    phrases = [f"x{i} y{i} z{i}" for i in range(60_000)]
    found = likeness(spark, [("first " + " ".join(phrases) + f" end{k}", True) for k in range(4)], phrases[:200])
    assert len({round(f.target_loss, 6) for f in found}) <= 2  # one for each half of the texts


def test_likeness_counts_all_of_a_large_background(spark):
    # Every phrase is in the background equally often, so each is as likely as the others there.
    phrases = [f"x{i} y{i} z{i}" for i in range(60)]
    corpus = [("first " + " ".join(phrases) + f" end{k}", False) for k in range(40)] + [(f"some other words {k}", True) for k in range(40)]
    found = likeness(spark, corpus, phrases)
    assert len({round(f.background_loss, 6) for f in found}) <= 2  # one for each half of the texts


def test_sample_leaves_out_the_held_out(spark):
    docs = frame(spark, [str(i) for i in range(500)])
    labels = docs.selectExpr("doc_id", "IF(doc_id % 10 = 0, NULL, doc_id % 2) AS label")
    out = {r.doc_id for r in docs.where(samples.held_out()).collect()}
    found = samples.labelled_sample(labels, docs, 50)
    assert 60 < len(found) < 140 and not out & set(found["text"].astype(int)) and set(found["label"]) == {0, 1}
    assert len(samples.labelled_sample(labels.where("false"), docs, 5)) == 0


@pytest.mark.parametrize("empty", [pd.DataFrame({"text": [], "label": []}), pd.DataFrame({"text": ["a b"], "label": [1]})])
def test_models_without_a_choice(empty):
    assert quality.train(empty).chances(["some words", None])[:, -1].round(3).tolist() == [1.0, 0.0]
    assert len(toxicity.train(empty).scores(["a", None])) == 2


@pytest.mark.parametrize("toxic", ["", None, "you blockhead"])
def test_toxicity_from_one_text_of_each_kind(toxic):
    model = toxicity.train(pd.DataFrame([(toxic, 1), ("nice day", 0), (None, 0)], columns=["text", "label"]))
    found = model.scores(["you blockhead", "nice day", "", None])
    assert (found[0] >= 0.5) == (toxic == "you blockhead") and max(found[1:]) < 0.5


def test_likeness_of_odd_rows(spark):
    # Rows that share an id or have none are scored each for itself; ids may be texts.
    rows = [("a", "ka ti ro"), ("a", "ka ti"), (None, "ro ka"), (None, None), ("b", "ka ti ro ka")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("block", F.lit("clash"))
    corpora = spark.createDataFrame([("a", True), ("a", None), ("b", False), (None, True), ("gone", True)], "doc_id string, is_target boolean")
    found = lm_scoring.likeness(docs, corpora).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in found) == [("None", 0), ("None", 2), ("a", 2), ("a", 3), ("b", 4)]


def test_likeness_does_not_depend_on_the_blocks(spark, monkeypatch):
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(texts(SYLLABLES["aa"], 300, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    whole = lm_scoring.likeness(docs, docs).orderBy("doc_id").collect()
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 5_000)
    unknown = spark.range(1000, 1200).selectExpr("id AS doc_id", "true AS is_target")
    parts = lm_scoring.likeness(docs, docs.select("doc_id", "is_target").union(unknown)).orderBy("doc_id").collect()
    assert [r.score for r in parts] == pytest.approx([r.score for r in whole], abs=1e-9)
    # Plain counts of one text's words give the same target loss.
    half = lambda t: xxhash.xxh64_intdigest(t, 42) & 1
    text = rows[1][1]
    words, other = text.lower().split(), [(t.lower().split(), good) for _, t, good in rows if half(t) != half(text)]
    every = [w for t, _ in other for w in t]
    aimed = [w for t, good in other if good for w in t]
    pairs = Counter(p for t, good in other if good for p in zip([None, *t], t))
    before = Counter(w for t, good in other if good for w in [None, *t])
    loss = 0.0
    for a, b in zip([None, *words], words):
        common = (every.count(b) + 0.5) / (len(every) + 1)
        single = (aimed.count(b) + lm_scoring.PRIOR * common) / (len(aimed) + lm_scoring.PRIOR)
        chance = pairs[a, b] + lm_scoring.BACKOFF * single
        loss += math.log(before[a] + lm_scoring.BACKOFF) - math.log(chance)
    assert whole[1].target_loss == pytest.approx(loss / len(words), abs=1e-9)
