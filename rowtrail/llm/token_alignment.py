"""How two tokenizers cut the same texts: the smallest stretches where both agree, and which tokens meet.

Each text is encoded by a byte-level vocabulary A (with a space before it) and by a piece
vocabulary B (which puts that space itself). Tokens are intervals of the text's bytes. With all
intervals of both sorted by their start, a new group begins where a start reaches the
greatest end so far; inside the groups, every A token is linked to each B token it overlaps.

How often two ids are linked in the whole corpus says how well they translate into each
other. Those counts are taken over all texts. The pairs that make up at least one in
:data:`COMMON` of all links number at most that many; their counts go to every task. The few
links left are joined with the counts of the rare pairs.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtrail.workspace import new_folder

#: Most id pairs whose counts are sent to every task.
COMMON = 1 << 19
#: Tokens of either vocabulary that are aligned at once (one text may have more).
BLOCK_TOKENS = 200_000
#: Texts that are encoded at once.
BLOCK_TEXTS = 500

#: Texts up to this many characters go through the faster encoder, which fails on endless white space.
FAST_CHARS = 200_000

#: How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A token table. Ids are packed as little-endian numbers of 2 bytes, or 4 if a vocabulary needs them.
TOKENS = "row long, doc_id long, a binary, b binary"


class Side(NamedTuple):
    """How one vocabulary's ids are packed, and the bytes that each stands for."""

    packed: np.dtype
    size: np.ndarray


class Vocabularies:
    """Two tokenizer files, read once and carried to the tasks; ``a_bytes`` and ``b_bytes`` map ids to bytes."""

    def __init__(self, byte_level_json: str, pieces_model: str):
        with open(byte_level_json, encoding="utf-8") as file:
            self.byte_level = file.read()
        described = json.loads(self.byte_level)
        if described["model"]["type"] != "BPE" or (described["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{byte_level_json} is not a byte-level BPE tokenizer")
        # Each byte is written as one character: itself where printable, else from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        octet = {chr(b): b for b in shown}
        octet |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        special = {token["content"] for token in described["added_tokens"]}
        vocabulary = described["model"]["vocab"].items()
        self.ranks = {bytes(map(octet.__getitem__, text)): i for text, i in vocabulary if text not in special}
        with open(pieces_model, "rb") as file:
            self.pieces = file.read()
        self.a_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.a_bytes[i] = token
        b = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        self.b_bytes = [
            bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(b.get_piece_size())
        ]

    def layout(self) -> tuple[Side, Side]:
        """What is needed to read packed ids of A and of B."""
        return tuple(
            Side(np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4"), np.fromiter(map(len, tokens), np.int64))
            for tokens in (self.a_bytes, self.b_bytes)
        )

    def encoders(self) -> tuple[Callable[[str], list[int]], Callable[[list[str]], list[list[int]]]]:
        """Functions that encode one text by A and a list of texts by B, special tokens as plain text."""
        fast = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        steady = Tokenizer.from_str(self.byte_level)
        steady.encode_special_tokens = True

        def encode_a(text: str) -> list[int]:
            if len(text) <= FAST_CHARS:
                return fast.encode_ordinary(" " + text)
            return steady.encode(" " + text, add_special_tokens=False).ids

        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        return encode_a, lambda texts: pieces.encode(texts, num_threads=1)


def vocabularies(folder: str | None = None) -> Vocabularies:
    """The public 50k byte-level and 32k piece vocabularies of a folder, by default that of TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabularies(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def tokenize(docs: DataFrame, vocabulary: Vocabularies) -> DataFrame:
    """Token ids (row, doc_id, a, b) of each row of ``docs`` (doc_id, text), written once and read again.

    Null and empty texts have no tokens, nor have texts that one of the vocabularies does
    not give back byte for byte. ``row`` tells rows of equal doc_id apart.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        encode_a, encode_b = known.encoders()
        pack_a, pack_b = (side.packed.char for side in known.layout())
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_TEXTS):
                rows = batch.slice(start, BLOCK_TEXTS)
                a, b = [], []
                texts = [text or "" for text in rows.column("text").to_pylist()]
                for text, two in zip(texts, encode_b(texts)):
                    one = encode_a(text) if text else []
                    whole = (" " + text).encode() if text else b""
                    spelled = [b"".join(map(t.__getitem__, ids)) for t, ids in ((known.a_bytes, one), (known.b_bytes, two))]
                    same = spelled == [whole, whole]
                    a.append(array(pack_a, one if same else []).tobytes())
                    b.append(array(pack_b, two if same else []).tobytes())
                ids = [pa.array(side, pa.binary()) for side in (a, b)]
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), *ids], names=["row", "doc_id", "a", "b"])

    folder = new_folder(docs.sparkSession, "tokens")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    numbered.mapInArrow(encode, TOKENS).write.parquet(folder)
    return docs.sparkSession.read.schema(TOKENS).parquet(folder)


class Block:
    """Tokens of several texts, laid end to end, and how they lie."""

    def __init__(self, rows: pa.RecordBatch, a: Side, b: Side):
        self.a, self.n_a, self.a_start, self.a_end = self._lay(rows.column("a"), a)
        self.b, self.n_b, self.b_start, self.b_end = self._lay(rows.column("b"), b)

    def _lay(self, column: pa.BinaryArray, side: Side) -> tuple[np.ndarray, ...]:
        texts = column.to_pylist()
        ids = np.frombuffer(b"".join(texts), side.packed)
        size = side.size[ids]
        end = np.cumsum(size)
        return ids, np.fromiter(map(len, texts), np.int64) // side.packed.itemsize, end - size, end

    def owner(self, sizes: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(sizes)), sizes)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each A token and of each B token, counted through the block."""
        start, end = np.concatenate([self.a_start, self.b_start]), np.concatenate([self.a_end, self.b_end])
        order = np.lexsort((end, start))
        reached = np.maximum.accumulate(end[order])
        begins = np.ones(len(order), bool)
        begins[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(begins) - 1
        return group[: len(self.a)], group[len(self.a) :]

    def met(self) -> tuple[np.ndarray, np.ndarray]:
        """For each A token, the first B token it overlaps and how many it does."""
        first = np.searchsorted(self.b_end, self.a_start, "right")
        return first, np.searchsorted(self.b_start, self.a_end, "left") - first

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the A and the B token of each overlap. It lies inside one group, as each end of a group ends both."""
        first, many = self.met()
        a = np.repeat(np.arange(len(many)), many)
        return a, np.arange(len(a)) + np.repeat(first - np.cumsum(many) + many, many)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Both ids of each link as one number, and the text it is in."""
        a, b = self.links()
        return self.a[a].astype(np.int64) << 32 | self.b[b].astype(np.int64), self.owner(self.n_a)[a]


def _blocks(batches: Iterator[pa.RecordBatch], a: Side, b: Side) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Rows of a token table in blocks of bounded size."""
    for batch in batches:
        length = pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False).astype(np.int64)
        passed = np.cumsum(length) // (BLOCK_TOKENS * a.packed.itemsize)
        edges = [0, *(np.flatnonzero(np.diff(passed)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            part = batch.slice(start, end - start)
            yield part, Block(part, a, b)


def align(tokens: DataFrame, vocabulary: Vocabularies) -> DataFrame:
    """Groups of each text of a :func:`tokenize` table.

    Returns row, doc_id, n_a, n_b, n_groups, n_links and groups: the ids of each group as
    ``a1,a2|b1``, with ``;`` between the groups. A text without tokens has zeros and ''.
    """
    sides = vocabulary.layout()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [str(i) for i in range(max(len(side.size) for side in sides))]
        inside, after_a, after_b = (np.array([n + mark for n in names], object) for mark in ",|;")
        for rows, block in _blocks(batches, *sides):
            group_a, group_b = block.groups()
            texts = []
            for ids, group, last in ((block.a, group_a, after_a), (block.b, group_b, after_b)):
                ends = np.diff(group, append=-1) != 0
                texts.append(np.where(ends, last[ids], inside[ids]))
            order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
            written = np.concatenate(texts)[order]
            ends = np.cumsum(block.n_a + block.n_b)
            groups = ["".join(written[end - n : end])[:-1] for end, n in zip(ends, block.n_a + block.n_b)]
            count = len(rows)
            links = np.bincount(block.owner(block.n_a), block.met()[1], count).astype(np.int64)
            owner = block.owner(block.n_a)[np.diff(group_a, prepend=-1) != 0]
            counts = [block.n_a, block.n_b, np.bincount(owner, minlength=count), links]
            columns = [rows.column("row"), rows.column("doc_id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(groups, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])

    return tokens.mapInArrow(
        describe, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
    )


def pair_counts(tokens: DataFrame, vocabulary: Vocabularies) -> DataFrame:
    """(pair, n, best): how many links hold each pair of ids, and whether that is the most of its B id.

    ``pair`` is the A id times 2^32 plus the B id.
    """
    sides = vocabulary.layout()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches, *sides):
            found = np.unique(block.pairs()[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["pair", "n"])

    folder = new_folder(tokens.sparkSession, "token-pairs")
    tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = tokens.sparkSession.read.schema("pair long, n long").parquet(folder)
    # At most one row for each B id.
    most = counts.groupBy((F.col("pair") % (1 << 32)).alias("b")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), F.col("pair") % (1 << 32) == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best")
    )


def link_support(tokens: DataFrame, counts: DataFrame, vocabulary: Vocabularies, common: int = COMMON) -> DataFrame:
    """(row, n_best, count_sum) of each text: its links that are the most frequent of their B id, and all links' counts.

    ``counts`` is the :func:`pair_counts` table of the same tokens, or of a larger corpus.
    """
    spark = tokens.sparkSession
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * common >= total
    frequent = counts.where(is_common).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast(tuple(frequent.column(c).to_numpy() for c in ("pair", "n", "best")))
    sides = vocabulary.layout()

    def support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = sent.value
        for rows, block in _blocks(batches, *sides):
            row = rows.column("row").to_numpy()
            pair, owner = block.pairs()
            place = np.searchsorted(known, pair)
            place[place == len(known)] = 0
            found = known[place] == pair if len(known) else np.zeros(len(pair), bool)
            place, own = place[found], owner[found]
            # One row for each text with what is known, and one for each of its rare pairs.
            sums = [np.bincount(own, v[place], len(row)).astype(np.int64) for v in (best, n)]
            order = np.lexsort((pair[~found], owner[~found]))
            pair, owner = pair[~found][order], owner[~found][order]
            first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            times = np.diff(first, append=len(pair))
            none = np.zeros(len(first), np.int64)
            columns = [
                np.concatenate([row, row[owner[first]]]),
                np.concatenate([-1 - row, pair[first]]),
                np.concatenate([np.zeros(len(row), np.int64), times]),
                *[np.concatenate([s, none]) for s in sums],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "pair", "times", "n_best", "count_sum"])

    parts = tokens.select("row", "a", "b").mapInArrow(support, "row long, pair long, times long, n_best long, count_sum long")
    rare = counts.where(~is_common)
    n_best = F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)
    count_sum = F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))
    return parts.join(rare, "pair", "left").groupBy("row").agg(
        F.sum(n_best).alias("n_best"), F.sum(count_sum).alias("count_sum")
    )
