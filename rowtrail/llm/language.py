"""Language of whole texts from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its words' character n-grams, and a linear
softmax over that mean gives a probability for each language. Embeddings and softmax
are trained together by stochastic gradient descent. As everything after the lookup is
linear, embedding and softmax fold into one small table of per-bucket language scores,
and each distinct word is scored once.

On texts kept back from training, the scores are sharpened or softened until they say
how often the answer is right, and the least score is found at which accepted answers
are right often enough; less certain answers are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtrail.llm.words import WordTable, chunks, mean_subwords, per_text, subwords

UNKNOWN = "und"
LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 15
WIDTH = 16
#: Labelled texts to learn from, for each language.
PER_LANGUAGE = 250
#: Share of accepted answers that are to be right.
PRECISION = 0.99


@dataclass
class LanguageModel:
    languages: list[str]
    #: For each bucket, the score it adds to each language.
    scores: np.ndarray
    bias: np.ndarray
    #: Scores are multiplied by this before the softmax.
    sharpness: float = 1.0
    least_score: float = 0.0

    def describe(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its subwords' scores and their number."""
        owner, bucket = subwords(words, LENGTHS, len(self.scores))
        columns = [np.bincount(owner, self.scores[bucket, k], len(words)) for k in range(self.scores.shape[1])]
        return np.stack([*columns, np.bincount(owner, minlength=len(words))], 1).astype(np.float32)

    def probabilities(self, texts: list[str | None], table: WordTable | None = None) -> np.ndarray:
        table = table or WordTable(self.describe)
        sums = [per_text(np.add, table.rows(words), sizes) for words, sizes in chunks(texts, lower=True)]
        total = np.concatenate(sums) if sums else np.zeros((0, len(self.languages) + 1))
        logits = self.sharpness * (total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias)
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(sample: pd.DataFrame, epochs: int = 12, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Learn from rows of (text, label); every fifth row calibrates and is not trained on."""
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1))
    goal = np.array([languages.index(x) for x in sample["label"]])
    back = np.arange(len(sample)) % 5 == 4
    learn = np.flatnonzero(~back)
    rows = mean_subwords(sample["text"], LENGTHS, BUCKETS, lower=True)

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1 / WIDTH, (BUCKETS, WIDTH))
    softmax, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            bucket, share = rows[i]
            mean = share @ embedding[bucket]
            miss = _softmax(mean @ softmax + bias)
            miss[goal[i]] -= 1
            back_to_mean = softmax @ miss
            softmax -= 0.1 * step * np.outer(mean, miss)
            bias -= 0.01 * step * miss
            embedding[bucket] -= 10 * step * np.outer(share, back_to_mean)
    model = LanguageModel(languages, embedding @ softmax, bias)
    if back.any():
        _calibrate(model, list(sample["text"][back]), goal[back])
    return model


def _calibrate(model: LanguageModel, texts: list[str | None], goal: np.ndarray) -> None:
    """Set sharpness by likelihood, then the least score whose accepted answers are right."""
    logits = np.log(np.maximum(model.probabilities(texts), 1e-12))
    known = np.arange(len(goal))
    loss = {
        s: -np.log(np.maximum(_softmax(s * logits)[known, goal], 1e-9)).mean() + 0.001 * abs(np.log(s))
        for s in 2.0 ** np.arange(-4, 4.5, 0.5)
    }
    model.sharpness = float(min(loss, key=loss.get))
    found = _softmax(model.sharpness * logits)
    order = np.argsort(-found.max(1), kind="stable")
    right = np.cumsum(found.argmax(1)[order] == goal[order]) / (known + 1)
    good = np.flatnonzero(right >= PRECISION)
    model.least_score = float(found.max(1)[order][good[-1]]) if len(good) else 1.0


def predict(model: LanguageModel, text: Column | str) -> Column:
    """A struct of lang, score (0 to 1) and accepted for each whole text.

    A text that is null or has no letter has lang ``und``, score 0, and is not accepted.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.describe)
        for texts in batches:
            share = model.probabilities(list(texts), table)
            lettered = np.array([next(filter(str.isalpha, t or ""), None) is not None for t in texts], bool)
            score = np.where(lettered, share.max(1), 0.0) if len(texts) else np.zeros(0)
            name = np.where(lettered, np.array(model.languages, object)[share.argmax(1)], UNKNOWN)
            yield pd.DataFrame({"lang": name, "score": score, "accepted": lettered & (score >= model.least_score)})

    return languages(text)
