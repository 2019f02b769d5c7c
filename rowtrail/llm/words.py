"""Words of whole texts, and per-word results remembered across texts.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
``bytes.split()`` splits at exactly those six characters, so words are UTF-8 bytes
here; the DataFrame form of the same rule is :data:`WORD`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import xxhash

#: A word, as a regular expression for Spark's string functions.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handled together until they hold this many words (one text may hold more).
CHUNK_WORDS = 200_000


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of one text; a null text has none."""
    if not text:
        return []
    return (text.lower() if lower else text).encode().split()


def chunks(texts: Iterable[str | None], lower: bool = False) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Consecutive texts as one list of words with the number of words of each text."""
    words: list[bytes] = []
    sizes: list[int] = []
    for text in texts:
        own = words_of(text, lower)
        words += own
        sizes.append(len(own))
        if len(words) >= CHUNK_WORDS:
            yield words, np.array(sizes, np.int64)
            words, sizes = [], []
    if sizes:
        yield words, np.array(sizes, np.int64)


def per_text(reduce: np.ufunc, values: np.ndarray, sizes: np.ndarray, empty: float = 0.0) -> np.ndarray:
    """``reduce`` (such as np.add) over the rows of each text; ``empty`` where it has none."""
    out = np.full((len(sizes), *values.shape[1:]), empty, np.float64)
    full = sizes > 0
    if full.any():
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[full]
        out[full] = reduce.reduceat(values, starts, axis=0)
    return out


class WordTable:
    """What ``describe`` returns for each word, computed once for each distinct word.

    ``describe`` takes a list of words and returns an array with one row for each.
    The table starts anew when it is full, which bounds its memory and changes no
    result.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], room: int = 300_000):
        self.describe, self.room = describe, room
        self.place: dict[bytes, int] = {}
        self.values: np.ndarray | None = None

    def rows(self, words: list[bytes]) -> np.ndarray:
        """One row for each of ``words``, repeats included."""
        new = list(set(words) - self.place.keys())
        if self.values is None or len(self.place) + len(new) > len(self.values):
            self.place, new = {}, list(set(words))
            self.values = None
        if new:
            made = self.describe(new)
            if self.values is None:
                self.values = np.empty((max(self.room, len(new)), *made.shape[1:]), made.dtype)
            first = len(self.place)
            self.values[first : first + len(new)] = made
            self.place.update(zip(new, range(first, first + len(new))))
        if self.values is None:
            return self.describe([])
        return self.values[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word, the same in every process."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def subwords(words: list[bytes], lengths: Iterable[int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of ``<word>``: index of the word, and bucket, of each.

    ``buckets`` is a power of two.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    marked = "<" + "><".join(w.decode() for w in words) + ">"
    chars = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.fromiter((len(w.decode()) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), size)
    shift = np.uint64(65 - buckets.bit_length())
    owners, found = [], []
    for n in lengths:
        if len(chars) < n:
            continue
        count = len(chars) - n + 1
        h = np.full(count, n, np.uint64)
        for i in range(n):
            h = (h ^ chars[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        inside = owner[:count] == owner[n - 1 :]
        owners.append(owner[:count][inside])
        found.append(((h * np.uint64(0xD6E8FEB86659FD93)) >> shift)[inside].astype(np.int64))
    return np.concatenate(owners), np.concatenate(found)


def mean_subwords(
    texts: Iterable[str | None], lengths: Iterable[int], buckets: int, lower: bool = False
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the buckets of its words' n-grams and the share of n-grams in each."""
    found = []
    for text in texts:
        words = words_of(text, lower)
        _, bucket = subwords(words, lengths, buckets)
        kinds, times = np.unique(bucket, return_counts=True)
        found.append((kinds, times / max(1, len(bucket))))
    return found
