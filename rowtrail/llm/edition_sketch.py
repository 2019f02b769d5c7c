"""Fingerprints that tell which paragraphs differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest is added to one
cell of each third of a small table; a cell holds only sums. Subtracting the tables of two
versions cancels all that they share, whatever its amount. What is left is peeled: a cell
with a single digest in it gives that digest away, which is then taken from its other
cells, and so on. A table too small for the differences is noticed by what cannot be
peeled, and the comparison is retried with larger tables until everything is recovered.

A paragraph is a line, cut further after punctuation, so that text without line breaks has
several too. The second of two equal paragraphs has a digest of its own, so repeats count.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells of a fingerprint, a multiple of 3. They suffice for about ten differing paragraphs.
CELLS = 15
#: A comparison that fails is retried with this many times the cells.
GROWTH = 4
#: Cells filled at once when many texts are compared, which bounds the memory.
_ROOM = 1 << 19

_MARKS = [mark + " " for mark in ".!?;:,"]


class Digests(NamedTuple):
    """Paragraphs of several texts: the text's place, the digest, and the number of characters."""

    text: np.ndarray
    digest: np.ndarray
    size: np.ndarray

    def of(self, chosen: np.ndarray) -> Digests:
        """Those of the texts at ``chosen`` (sorted places), numbered anew."""
        place = np.searchsorted(chosen, self.text)
        own = chosen[np.minimum(place, len(chosen) - 1)] == self.text
        return Digests(place[own], self.digest[own], self.size[own])


class Tables(NamedTuple):
    """Cells of one table for each text: number, sum of digests, sum of checks, sum of characters."""

    count: np.ndarray
    digest: np.ndarray
    check: np.ndarray
    size: np.ndarray


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    h = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def paragraphs(text: str | None) -> list[str]:
    """The paragraphs of one text; a null or empty text has none."""
    text = text or ""
    for mark in _MARKS:
        text = text.replace(mark, mark + "\n")
    return [part for part in text.split("\n") if part]


def digests(texts: Iterable[str | None]) -> Digests:
    """Digests of the paragraphs of ``texts``."""
    parts: list[str] = []
    sizes: list[int] = []
    for text in texts:
        own = paragraphs(text)
        parts += own
        sizes.append(len(own))
    text = np.repeat(np.arange(len(sizes)), sizes)
    digest = np.fromiter((xxhash.xxh64_intdigest(p.encode()) for p in parts), np.uint64, len(parts))
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    order = np.lexsort((digest, text))
    text, digest, size = text[order], digest[order], size[order]
    # The how-manieth of its equals a paragraph is goes into its digest.
    place = np.arange(len(parts))
    first = (np.diff(text, prepend=-1) != 0) | (np.diff(digest, prepend=np.uint64(0)) != 0)
    repeat = place - np.maximum.accumulate(np.where(first, place, 0))
    again = repeat > 0
    digest[again] = _mix(digest[again] + repeat[again].astype(np.uint64), 7)
    return Digests(text, digest, size)


def _places(text: np.ndarray, digest: np.ndarray, cells: int) -> list[np.ndarray]:
    third = cells // 3
    return [text * cells + i * third + (_mix(digest, i + 1) % np.uint64(third)).astype(np.int64) for i in range(3)]


def _add(tables: Tables, found: Digests, sign: np.ndarray, cells: int) -> None:
    """Add digests to the tables of their texts, or take them out where ``sign`` is -1."""
    factor = sign.astype(np.uint64)  # -1 wraps around, and so do the sums
    check = _mix(found.digest, 5)
    for place in _places(found.text, found.digest, cells):
        np.add.at(tables.count, place, sign)
        np.add.at(tables.digest, place, found.digest * factor)
        np.add.at(tables.check, place, check * factor)
        np.add.at(tables.size, place, found.size * sign)


def _empty(texts: int, cells: int) -> Tables:
    return Tables(*[np.zeros(texts * cells, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64)])


def sketches(found: Digests, texts: int, cells: int = CELLS) -> Tables:
    """The tables of ``texts`` texts, one after the other."""
    tables = _empty(texts, cells)
    _add(tables, found, np.ones(len(found.text), np.int64), cells)
    return tables


def _peel(tables: Tables, cells: int) -> tuple[Digests, np.ndarray, np.ndarray]:
    """Digests left in subtracted tables, their signs, and for each text whether that is all of them."""
    taken, signs = [], []
    while True:
        at = np.flatnonzero(np.abs(tables.count) == 1)
        sign = tables.count[at]
        digest = tables.digest[at] * sign.astype(np.uint64)
        single = tables.check[at] * sign.astype(np.uint64) == _mix(digest, 5)
        at, sign, digest = at[single], sign[single], digest[single]
        if not len(at):
            break
        # A digest may be alone in more than one of its cells.
        order = np.lexsort((digest, at // cells))
        text, digest, sign = (at // cells)[order], digest[order], sign[order]
        new = (np.diff(text, prepend=-1) != 0) | (np.diff(digest, prepend=np.uint64(0)) != 0)
        size = (tables.size[at] * tables.count[at])[order]
        some = Digests(text[new], digest[new], size[new])
        taken.append(some)
        signs.append(sign[new])
        _add(tables, some, -sign[new], cells)
    rest = (tables.count != 0) | (tables.digest != 0) | (tables.check != 0)
    whole = ~rest.reshape(-1, cells).any(axis=1)
    none = Digests(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    every = Digests(*map(np.concatenate, zip(none, *taken)))
    return every, np.concatenate([np.empty(0, np.int64), *signs]), whole


def differences(left: Digests, right: Digests, texts: int) -> tuple[Digests, np.ndarray]:
    """Paragraphs that only one of two versions has: their digests, and 1 for left or -1 for right."""
    found, signs = [], []
    open_, cells = np.arange(texts), CELLS
    while len(open_):
        failed = []
        step = max(1, _ROOM // cells)
        for at in range(0, len(open_), step):
            chosen = open_[at : at + step]
            tables = sketches(left.of(chosen), len(chosen), cells)
            other = right.of(chosen)
            _add(tables, other, np.full(len(other.text), -1), cells)
            some, sign, whole = _peel(tables, cells)
            own = whole[some.text]
            found.append(Digests(chosen[some.text[own]], some.digest[own], some.size[own]))
            signs.append(sign[own])
            failed.append(chosen[~whole])
        open_, cells = np.concatenate(failed), cells * GROWTH
    if not found:
        return left, np.empty(0, np.int64)
    return Digests(*map(np.concatenate, zip(*found))), np.concatenate(signs)


def _likeness(left: Digests, right: Digests, found: Digests, texts: int) -> np.ndarray:
    """Share of two versions' characters that lie in paragraphs of both; 1 if neither has any."""
    every, apart = (
        sum(np.bincount(d.text, d.size, texts) for d in some) for some in ((left, right), (found,))
    )
    return np.where(every > 0, 1 - apart / np.maximum(every, 1), 1.0)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column; a null text has that of an empty one."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        tables = sketches(digests(texts), len(texts))
        # 4 bytes each for the number and the characters, 8 for the digests, 4 for their check.
        parts = [tables.count.astype("<u4"), tables.digest.astype("<u8"), tables.check.astype("<u4"), tables.size.astype("<u4")]
        octets = np.concatenate([np.ascontiguousarray(p).view(np.uint8).reshape(len(texts), -1) for p in parts], axis=1)
        return pd.Series([base64.b64encode(row.tobytes()).decode() for row in octets], dtype=object)

    return prints(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two text columns are by the difference of their fingerprints, from 0 to 1.

    Null texts count as empty; two texts without a paragraph are alike.
    """

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        one, two = digests(a), digests(b)
        found, _ = differences(one, two, len(a))
        return pd.Series(_likeness(one, two, found, len(a)))

    return alike(left, right)


def changed_paragraphs(left: Column | str, right: Column | str) -> Column:
    """Digests of the paragraphs that only ``left`` and only ``right`` has, as (removed, added) arrays."""

    @F.pandas_udf("removed array<long>, added array<long>")
    def changed(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        found, sign = differences(digests(a), digests(b), len(a))
        columns = {}
        for name, side in (("removed", 1), ("added", -1)):
            own = sign == side
            order = np.lexsort((found.digest[own], found.text[own]))
            edges = np.searchsorted(found.text[own][order], np.arange(1, len(a)))
            columns[name] = np.split(found.digest[own][order].view(np.int64), edges)
        return pd.DataFrame(columns)

    return changed(left, right)
