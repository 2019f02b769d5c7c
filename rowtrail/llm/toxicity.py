"""Toxicity of whole texts by a string-kernel support vector machine.

Two words are alike when they share gapped subsequences of three letters, each counting
less the wider its gaps. Insults that are inflected, misspelt, or written with inserted
characters stay close to the words learned from. Characters other than letters are left
out of a word, and letters standing alone in a row are read as one word.

The machine works on the kernel between a word and a set of landmark words (the Nyström
method). Labels mark whole texts, so training alternates: pick from each toxic text the
words that the machine finds worst, train on those against words of clean texts, and add
the clean words that it still objects to. The
kernel is a sum over hashed subsequences, so a trained machine folds into one weight for
each of them, and each distinct word is judged once.

A text's score comes from its worst word and from how many words the machine objects to,
by a logistic curve fitted on texts that the machine has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtrail.llm.words import WordTable, chunks, per_text

BUCKETS = 1 << 16
#: Distances of a subsequence's second and third letter from its first.
GAPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
#: What each skipped letter multiplies a subsequence's weight by.
DECAY = 0.5
LANDMARKS = 192
#: Labelled texts to learn from, for each label.
PER_LABEL = 1500

_ALONE = re.compile(r"(?<!\S)\w(?:\s\w){2,}(?!\S)")
_OTHER = re.compile(r"[\W\d_]+")


def joined(text: str | None) -> str:
    """The text with letters that stand alone in a row put together."""
    return _ALONE.sub(lambda m: "".join(m[0].split()), text or "")


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, bucket and weight of every gapped three-letter subsequence.

    The weights of a word are scaled to length one.
    """
    letters = [_OTHER.sub("", w.decode()) for w in words]
    chars = np.frombuffer("".join(f"<{w}>" for w in letters).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.fromiter((len(w) + 2 for w in letters), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), size)
    owners, buckets, weights = [], [], []
    for second, third in GAPS:
        n = len(chars) - third
        if n <= 0:
            continue
        inside = owner[:n] == owner[third:]
        h = chars[:n] * np.uint64(0x9E3779B97F4A7C15) ^ chars[second : second + n] * np.uint64(0xC2B2AE3D27D4EB4F)
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) ^ chars[third:] * np.uint64(0x165667B19E3779F9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
        owners.append(owner[:n][inside])
        buckets.append((h[inside] >> np.uint64(48)).astype(np.int64))
        weights.append(np.full(len(owners[-1]), DECAY ** (third - 2)))
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    owner, bucket, weight = map(np.concatenate, (owners, buckets, weights))
    length = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, bucket, weight / length[owner]


def _kernel(words: list[bytes], landmarks: np.ndarray) -> np.ndarray:
    """Kernel between words and landmarks, given as (buckets, landmarks)."""
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    for at in range(0, len(words), 2000):
        owner, bucket, weight = subsequences(words[at : at + 2000])
        order = np.argsort(owner, kind="stable")
        owner, terms = owner[order], landmarks[bucket[order]] * weight[order, None].astype(np.float32)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(first):
            out[at + owner[first]] = np.add.reduceat(terms, first)
    return out


def _machine(x: np.ndarray, y: np.ndarray, balance: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    step = 1 / (2 * np.linalg.norm((x * balance[:, None]).T @ x, 2) + 1e-3)
    now = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (1e-3 * ahead - 2 * x.T @ (balance * y * slack))
        now, ahead = new, new + k / (k + 3) * (new - now)
    return now[:-1], float(now[-1])


@dataclass
class ToxicityModel:
    #: What each subsequence adds to a word, and what every word starts from.
    weights: np.ndarray
    bias: float
    #: Logistic curve over a text's features.
    curve: np.ndarray

    def judge(self, words: list[bytes]) -> np.ndarray:
        """One number for each word, above zero if the machine objects to it."""
        owner, bucket, weight = subsequences(words)
        return (np.bincount(owner, self.weights[bucket] * weight, len(words)) + self.bias).astype(np.float32)

    def features(self, texts: list[str | None], table: WordTable | None = None) -> np.ndarray:
        """Of each text: 1, its worst word, number and share of words objected to."""
        table = table or WordTable(self.judge)
        found = []
        for words, sizes in chunks(map(joined, texts), lower=True):
            judged = table.rows(words)
            bad = per_text(np.add, (judged > 0).astype(np.float64), sizes)
            worst = np.clip(per_text(np.maximum, judged, sizes, empty=-1.0), -1.5, 1.5)
            found.append(np.stack([np.ones(len(sizes)), worst, np.log1p(bad), 10 * bad / np.maximum(sizes, 1)], 1))
        return np.concatenate(found) if found else np.zeros((0, 4))

    def scores(self, texts: list[str | None], table: WordTable | None = None) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts, table) @ self.curve, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, lightly held to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.05 * w)
    return w


def train(sample: pd.DataFrame, rounds: int = 4, seed: int = 11) -> ToxicityModel:
    """Learn from rows of (text, label), label 1 for toxic; every third row of each fits the curve.

    Without toxic and clean texts that have words to tell apart, all texts score alike.
    """
    toxic = sample["label"].to_numpy(int) == 1
    worded = sample["text"].map(lambda t: bool(t and t.split())).to_numpy(bool)
    if not (toxic & worded).any() or not (~toxic & worded).any():
        level = 4.0 if len(toxic) and toxic.all() else -4.0
        return ToxicityModel(np.zeros(BUCKETS), -1.0, np.array([level, 0, 0, 0]))
    sample, toxic = sample[worded], toxic[worded]
    fits = (sample.groupby(toxic).cumcount() % 3 == 2).to_numpy()
    bags = [sorted(set(joined(t).lower().encode().split())) for t in sample["text"]]
    seen: dict[bytes, list[int]] = {}
    for bag, bad, other in zip(bags, toxic, fits):
        if not other:
            for w in bag:
                seen.setdefault(w, [0, 0])[int(bad)] += 1
    words = sorted(seen)
    place = {w: i for i, w in enumerate(words)}
    clean, bad = np.array([seen[w] for w in words], float).reshape(-1, 2).T
    share_bad, share_clean = (bad + 0.1) / (1 + (toxic & ~fits).sum()), (clean + 0.1) / (1 + (~toxic & ~fits).sum())
    # How strongly a word tells toxic texts from clean ones: what it says, times how often.
    # A word that is less than e times as common in toxic texts says nothing.
    evidence = bad * (np.log(share_bad / share_clean) - 1)
    rng = np.random.default_rng(seed)
    chosen = list(np.argsort(-evidence, kind="stable")[: LANDMARKS // 2])
    common = np.argsort(-clean, kind="stable")[: 20 * LANDMARKS]
    chosen += list(rng.choice(common, min(len(common), LANDMARKS // 2), replace=False))
    chosen = sorted(set(chosen))
    landmarks = np.zeros((BUCKETS, len(chosen)), np.float32)
    owner, bucket, weight = subsequences([words[i] for i in chosen])
    np.add.at(landmarks, (bucket, owner), weight)
    values, vectors = np.linalg.eigh(landmarks.T.astype(float) @ landmarks)
    keep = values > 1e-6 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])

    texts = [np.array([place[w] for w in bag]) for bag, t, o in zip(bags, toxic, fits) if t and not o]
    harmless = np.flatnonzero(clean > 0)
    harmless = harmless[np.argsort(-clean[harmless], kind="stable")]
    against = np.unique(np.concatenate([harmless[:4000], rng.permutation(harmless)[:4000]]))
    known: dict[int, np.ndarray] = {}

    def mapped(chosen: np.ndarray) -> np.ndarray:
        """What the machine sees of the chosen words, each worked out once."""
        new = [i for i in chosen.tolist() if i not in known]
        known.update(zip(new, _kernel([words[i] for i in new], landmarks) @ whiten))
        return np.array([known[i] for i in chosen.tolist()])

    value = evidence
    for _ in range(rounds):
        # The worst two words of each toxic text stand for it, against words of clean texts.
        witness, texts_of = np.unique(
            np.concatenate([t[np.argsort(-value[t], kind="stable")[:2]] for t in texts]), return_counts=True
        )
        rows = np.concatenate([witness, against])
        y = np.repeat([1.0, -1.0], [len(witness), len(against)])
        often = np.sqrt(clean[against])
        balance = np.concatenate([np.sqrt(texts_of), often * (3 * np.sqrt(texts_of).sum() / often.sum())])
        vector, bias = _machine(mapped(rows).astype(float), y, balance)
        model = ToxicityModel(landmarks @ (whiten @ vector), bias, np.zeros(4))
        value = np.concatenate([model.judge(words[at : at + 10_000]) for at in range(0, len(words), 10_000)])
        # Clean words that this machine takes for bad ones are learned from in the next round.
        wrong = harmless[value[harmless] > -0.5]
        wrong = wrong[np.argsort(-value[wrong] * np.sqrt(clean[wrong]), kind="stable")[:4000]]
        against = np.union1d(against, wrong)
    if not (toxic & fits).any() or not (~toxic & fits).any():
        fits[:] = True
    model.curve = _logistic(model.features(list(sample["text"][fits])), toxic[fits].astype(float))
    return model


def score(model: ToxicityModel, text: Column | str) -> Column:
    """Score of each whole text, from 0 to 1; a null or empty text is scored like one without words."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model.judge)
        for texts in batches:
            yield pd.Series(model.scores(list(texts), table))

    return scored(text)
