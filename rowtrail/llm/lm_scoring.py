"""How much more a text resembles a target corpus than the background, by language models.

Two word-pair models are counted: one from target documents, one from all documents. They
share order and smoothing, and both fall back on the same word frequencies. A corpus that
is read further knows more words and pairs, which must not count in its favour: the
background's loss is the one to expect from a part of it as large as the target. That
expectation is worked out from all of the background's counts; nothing is drawn.
A document's score is the mean over its words of the background model's loss minus the
target model's loss, in nats: above zero, the text reads more like the target.

No text is scored by counts that it is part of: texts fall into two halves by their hash,
copies into the same one, and each half is scored by the counts of the other.

The models grow with the text. Documents are read in blocks of bounded size. A block sends
each different word and pair once, with its own counts, to the range of hashes that it falls
in; there the counts of all blocks are summed and sent back, and the block scores its texts.
A word that is in every document thus costs one entry for each block, not one for each use.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtrail.llm.words import WordTable, chunks, word_hashes

#: How many seen pairs a word's own history must have to outweigh single-word chances.
BACKOFF = 5.0
#: How many words a corpus must have to outweigh the common word frequencies.
PRIOR = 1000.0
#: Bytes of text that are read together, on average; a longer text is read whole.
BLOCK_BYTES = 1 << 23
#: Stand for the place before a text's first word, and for any word at all.
START, ANY = np.uint64(0), np.uint64(1)
#: What a document is counted in: nothing, the background, or the target as well.
UNCOUNTED, BACKGROUND, TARGET = 0, 1, 2


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that small numbers compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _keys(values: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of some events, and the place among them of each event's key."""
    keys, place = np.unique((_mix(values) & ~np.uint64(1)) | half, return_inverse=True)
    return keys, place.astype(np.int32)


class _Block:
    """The words of some texts, and the different keys under which they are counted.

    A key is a hash of a pair, a word, START or ANY. Its lowest bit is the text's half.
    """

    def __init__(self, texts: list[str | None]):
        table, words, sizes = WordTable(word_hashes), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for some, n in chunks(texts, lower=True):
            if some:
                words.append(table.rows(some))
            sizes.append(n)
        word, self.sizes = np.concatenate(words), np.concatenate(sizes)
        del table, words
        self.text_half = np.fromiter((xxhash.xxh64_intdigest(t or "", 42) & 1 for t in texts), np.uint64, len(texts))
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes)
        self.first = np.diff(self.owner, prepend=-1) != 0
        self.half = self.text_half[self.owner]
        words, self.word = _keys(word, self.half)
        pairs, self.pair = _keys(_mix(word) + np.where(self.first, START, np.roll(word, 1)), self.half)
        marks = _mix(np.repeat([START, ANY], 2)) & ~np.uint64(1) | np.tile(np.arange(2, dtype=np.uint64), 2)
        self.cuts = np.cumsum([len(pairs), len(words)])
        keys = np.concatenate([pairs, words, marks])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def count(self, counted: np.ndarray) -> np.ndarray:
        """How often each key comes in the texts for which ``counted`` is true."""
        weight, n_pairs = counted[self.owner], self.cuts[0]
        marks = [
            np.bincount(self.text_half.astype(int), counted * n, 2) for n in (self.sizes > 0, self.sizes)
        ]
        found = [np.bincount(self.pair, weight, n_pairs), np.bincount(self.word, weight, self.cuts[1] - n_pairs), *marks]
        return np.concatenate(found)[self.order].astype(np.uint64)

    def split(self, counts: np.ndarray) -> list[np.ndarray]:
        """Counts in the order of the keys as those of pairs, words, and START and ANY by half."""
        placed = np.empty(len(counts))
        placed[self.order] = counts
        return np.split(placed, self.cuts)


_ASKED = pa.schema([("part", pa.int64()), ("block", pa.int64()), *[(n, pa.binary()) for n in ("keys", "every", "aimed")]])


def _ask(shift: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Make the function that counts a block, in one row for each range of keys."""

    def ask(docs: pa.Table, labels: pa.Table) -> pa.Table:
        if not docs.num_rows:  # labels of documents that are not there
            return _ASKED.empty_table()
        block = _Block(docs["text"].to_pylist())
        row = pc.index_in(docs["doc_id"], labels["doc_id"].combine_chunks()).to_pylist()
        known = [{True: TARGET, False: BACKGROUND, None: UNCOUNTED}[t] for t in labels["is_target"].to_pylist()]
        corpus = np.array([BACKGROUND if r is None else known[r] for r in row], np.int64)
        counts = [block.count(corpus >= least) for least in (BACKGROUND, TARGET)]
        part = (block.keys >> np.uint64(shift)).astype(np.int64)
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({
            "part": part[edges[:-1]],
            "block": [docs["block"][0].as_py()] * len(cuts),
            "keys": [_pack(np.diff(block.keys[c], prepend=np.uint64(0))) for c in cuts],
            "every": [_pack(counts[0][c]) for c in cuts],
            "aimed": [_pack(counts[1][c]) for c in cuts],
        }, schema=_ASKED)

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """For each key that a block asked for, the counts of all blocks in the other half."""
    keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    edges = np.cumsum([len(k) for k in keys])[:-1]
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    other = np.minimum(np.searchsorted(known, known ^ np.uint64(1)), len(known) - 1)
    there = known[other] == known ^ np.uint64(1)
    found = {"part": asked["part"], "block": asked["block"]}
    for name in ("every", "aimed"):
        own = np.concatenate([_unpack(c, np.uint64) for c in asked[name].to_pylist()])
        total = np.bincount(place, own, len(known))
        counts = np.where(there, total[other], 0).astype(np.uint64)[place]
        found[name] = pa.array([_pack(c) for c in np.split(counts, edges)], pa.binary())
    return pa.table(found)


def _expected_log(count: np.ndarray, share: float, more: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Chance that none of ``count`` is in a random ``share`` of a corpus, and the mean of
    log(found + ``more``) over the cases where some are (to the second order)."""
    none, mean = np.power(1 - share, count), count * share
    some = np.where(none < 1, 1 - none, 1)
    found = mean / some
    spread = (mean * (1 - share) + mean * mean) / some - found * found
    return none, np.where(none < 1, np.log(found + more) - spread / (2 * (found + more) ** 2), 0.0)


def _log_of(count: np.ndarray, share: float, more: np.ndarray | float) -> np.ndarray:
    none, found = _expected_log(count, share, more)
    return none * np.log(more) + (1 - none) * found


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Losses of a block's texts by the counts that came back for its keys."""
    block = _Block(docs["text"].to_pylist())
    answers = answers.sort_by("part")
    every, aimed = (
        block.split(np.concatenate([_unpack(c, np.uint64) for c in answers[name].to_pylist()])) for name in ("every", "aimed")
    )
    losses = {"target": np.zeros(len(block.sizes)), "background": np.zeros(len(block.sizes))}
    for half in (0, 1):
        all_words, aimed_words = every[2][2 + half], aimed[2][2 + half]
        share, size = aimed_words / max(all_words, 1), aimed_words + PRIOR
        at = np.flatnonzero(block.half == half)
        common = PRIOR * (every[1][block.word[at]] + 0.5) / (all_words + 1)
        for model, (pairs, words, marks), part in (("target", aimed, 1.0), ("background", every, share)):
            pair, word = pairs[block.pair[at]], words[block.word[at]]
            before = np.where(block.first[at], marks[half], words[block.word[at - 1]])
            none, found = _expected_log(pair, part, BACKOFF * (word * part + common) / size)
            chance = none * (np.log(BACKOFF / size) + _log_of(word - pair, part, common)) + (1 - none) * found
            loss = _log_of(before, part, BACKOFF) - chance
            losses[model] += np.bincount(block.owner[at], loss, len(block.sizes))
    target, background = (loss / np.maximum(block.sizes, 1) for loss in losses.values())
    return pa.table({
        "doc_id": docs["doc_id"], "n_tokens": block.sizes, "target_loss": target,
        "background_loss": background, "score": background - target,
    })


def likeness(docs: DataFrame, corpora: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text): doc_id, n_tokens, target_loss, background_loss, score.

    ``corpora`` (doc_id, is_target) names the target's documents. All others are background,
    but those whose ``is_target`` is null are only scored and counted in neither; of several
    rows for one document, true goes before false and false before null. Losses are means per
    word; a text without a word has losses and score 0. Rows that share a doc_id, or have
    none, are scored each for itself. Without a target document every score is 0.
    """
    kind = docs.schema["doc_id"].dataType
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    bits = max(1, int(blocks).bit_length())

    by_id, by_text = (F.pmod(F.xxhash64(c), F.lit(blocks)) for c in ("doc_id", "text"))
    block = F.when(F.col("doc_id").isNull(), by_text).otherwise(by_id).alias("block")
    texts = docs.select(block, "doc_id", "text").groupBy("block")
    named = corpora.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast(kind).alias("doc_id"))
    named = named.agg(F.max("is_target").alias("is_target")).select(by_id.alias("block"), "doc_id", "is_target").groupBy("block")

    asked = texts.cogroup(named).applyInArrow(
        _ask(64 - bits), "part long, block long, keys binary, every binary, aimed binary"
    )
    answers = asked.groupBy("part").applyInArrow(_answer, "part long, block long, every binary, aimed binary")
    result = T.StructType([T.StructField("doc_id", kind), T.StructField("n_tokens", T.LongType())])
    for name in ("target_loss", "background_loss", "score"):
        result.add(name, T.DoubleType())
    return texts.cogroup(answers.groupBy("block")).applyInArrow(_score, result)
