"""Quality of whole texts by ordinal regression on graded ratings.

One weight for each hashed character n-gram, shared by all grades, gives a text a place
on a line; ordered thresholds cut the line into grades (a cumulative-link model). That
gives the chance that a text deserves at least a certain grade, which selects documents,
and the grade to expect of it, which ranks them. Two grades are enough, more are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtrail.llm.words import WordTable, chunks, mean_subwords, per_text, subwords, words_of

LENGTHS = (1, 2, 3)
BUCKETS = 1 << 15
#: Shares of n-grams are small numbers; this brings them near one.
SCALE = 30.0
REPEAT_SCALE = 10.0
#: Labelled texts to learn from, for each grade.
PER_GRADE = 700
#: A document is kept if it deserves the grade asked for with at least this chance.
LEAST_CHANCE = 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _repeats(words: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Share of each text's words that equal the word before them, times REPEAT_SCALE."""
    same = np.fromiter((a == b for a, b in zip(words, words[1:])), np.float64, max(0, len(words) - 1))
    same = np.concatenate([[0.0], same]) if words else same
    starts = np.cumsum(sizes)[:-1]
    same[starts[starts < len(same)]] = 0
    return REPEAT_SCALE * per_text(np.add, same, sizes) / np.maximum(sizes, 1)


@dataclass
class QualityModel:
    grades: list[float]
    weights: np.ndarray
    repeat_weight: float
    thresholds: np.ndarray

    def describe(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its n-grams' weights and their number."""
        owner, bucket = subwords(words, LENGTHS, len(self.weights))
        n = len(words)
        return np.stack([np.bincount(owner, self.weights[bucket], n), np.bincount(owner, minlength=n)], 1)

    def chances(self, texts: list[str | None], table: WordTable | None = None) -> np.ndarray:
        """Chance of each text to deserve more than each grade but the last; 0 without a word."""
        table = table or WordTable(self.describe)
        found = []
        for words, sizes in chunks(texts):
            total = per_text(np.add, table.rows(words), sizes)
            place = SCALE * total[:, 0] / np.maximum(total[:, 1], 1) + self.repeat_weight * _repeats(words, sizes)
            found.append(_sigmoid(place[:, None] - self.thresholds) * (sizes > 0)[:, None])
        return np.concatenate(found) if found else np.zeros((0, len(self.thresholds)))


def train(sample: pd.DataFrame, steps: int = 150, rate: float = 0.05, hold: float = 1e-4) -> QualityModel:
    """Learn from rows of (text, label), label being a number that grows with quality.

    With fewer than two grades to tell apart, every text with a word is accepted.
    """
    grades = sorted(float(g) for g in sample["label"].unique())
    if len(grades) < 2:
        return QualityModel((grades or [0.0]) * 2, np.zeros(BUCKETS), 0.0, np.array([-40.0]))
    goal = np.searchsorted(grades, sample["label"].to_numpy(float))
    rows = mean_subwords(sample["text"], LENGTHS, BUCKETS)
    size = np.array([len(b) for b, _ in rows])
    bucket, share = np.concatenate([b for b, _ in rows]), SCALE * np.concatenate([s for _, s in rows])
    owner = np.repeat(np.arange(len(rows)), size)
    repeats = np.array([_repeats(w, np.array([len(w)]))[0] for w in map(words_of, sample["text"])])

    # Weights, then the weight of repeats, the first threshold, and the steps to the others.
    cuts = len(grades) - 1
    now = np.concatenate([np.zeros(BUCKETS + 1), [0.0], np.zeros(cuts - 1)])
    mean, square = np.zeros_like(now), np.zeros_like(now)
    for step in range(1, steps + 1):
        gaps = np.exp(now[BUCKETS + 2 :])
        thresholds = now[BUCKETS + 1] + np.concatenate([[0.0], np.cumsum(gaps)])
        place = np.bincount(owner, now[bucket] * share, len(rows)) + now[BUCKETS] * repeats
        below = np.hstack([np.zeros((len(rows), 1)), _sigmoid(thresholds - place[:, None]), np.ones((len(rows), 1))])
        high, low = below[np.arange(len(rows)), goal + 1], below[np.arange(len(rows)), goal]
        by_place = (1 - high - low) / len(rows)
        chance = np.maximum(high - low, 1e-9)
        by_cut = np.zeros((len(rows), cuts + 2))
        by_cut[np.arange(len(rows)), goal + 1] -= high * (1 - high) / chance
        by_cut[np.arange(len(rows)), goal] += low * (1 - low) / chance
        by_cut = by_cut[:, 1:-1].mean(0)
        slope = np.concatenate([
            np.bincount(bucket, share * by_place[owner], BUCKETS), [by_place @ repeats], [by_cut.sum()],
            gaps * np.cumsum(by_cut[::-1])[::-1][1:],
        ])
        slope[: BUCKETS + 1] += hold * now[: BUCKETS + 1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        now = now - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(now[BUCKETS + 2 :])
    thresholds = now[BUCKETS + 1] + np.concatenate([[0.0], np.cumsum(gaps)])
    return QualityModel(grades, now[:BUCKETS], float(now[BUCKETS]), thresholds)


def grade(model: QualityModel, text: Column | str, at_least: float | None = None) -> Column:
    """A struct of expected_grade, tail_probability and kept for each whole text.

    ``tail_probability`` is the chance that the text deserves the grade ``at_least`` (the
    highest, unless given). A text that is null or has no word gets the lowest grade.
    """
    grades = np.array(model.grades)
    cut = len(grades) - 2 if at_least is None else max(0, int(np.searchsorted(grades, at_least)) - 1)

    @F.pandas_udf("expected_grade double, tail_probability double, kept boolean")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.describe)
        for texts in batches:
            chances = model.chances(list(texts), table)
            tail = chances[:, cut]
            expected = grades[0] + chances @ np.diff(grades)
            yield pd.DataFrame({"expected_grade": expected, "tail_probability": tail, "kept": tail >= LEAST_CHANCE})

    return graded(text)
