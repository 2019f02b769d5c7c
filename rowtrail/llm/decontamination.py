"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed placeholders, case
and punctuation go. Windows of eight template words are hashed, and every document's
windows are looked up among the benchmark's. Where they meet, the filled-in values are
compared: in a re-parameterised question each value of the original is replaced by one
value throughout, so a value that maps to two is no match at that place.

A document is taken to hold an item when, in one alignment, the matching windows span
thirteen words, or the whole item if it is shorter. Names are recognised by a capital. At the
start of a sentence that may be any word, so each text is looked up with and without such
names. It is also looked up with its names left as they are, which finds copies in another
case, and word for word, which finds copies that are mostly numbers. An item of fewer than
eight words is found where a document has all of it word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.words import WordTable, chunks, word_hashes

WINDOW = 8
#: Words that matching windows have to span.
SPAN = 13
#: Most benchmark items looked up in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 50_000

UNITS = set(
    "% $ € £ ¢ ° mm cm m km in inch inches ft foot feet yd yard yards mi mile miles meter meters metre metres "
    "kilometer kilometers kilometre kilometres centimeter centimeters mg g kg t gram grams kilogram kilograms ton tons "
    "tonne tonnes oz ounce ounces lb lbs pound pounds ml cl l liter liters litre litres gallon gallons s sec second "
    "seconds min minute minutes h hr hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros usd eur gbp percent kmh mph kw kwh w v a hz c f degree degrees".split()
)
NUMBERS = set(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)

_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (11, 13, 17))
_IS_NUMBER, _IS_UNIT, _CAPITAL, _ENDS = 1, 2, 4, 8


def describe(words: list[bytes]) -> np.ndarray:
    """Hash of each word without case and punctuation (0 if nothing is left), and its kind."""
    plain, kinds = [], np.zeros(len(words), np.uint64)
    for i, raw in enumerate(words):
        word = raw.decode()
        bare = word.strip("\"'`.,;:!?()[]{}<>*#&|_~-–—…“”‘’«»¿¡/\\=+^@")
        low = bare.lower()
        digits = low.strip("$€£%°+-")
        value = digits.rstrip("abcdefghijklmnopqrstuvwxyz°%")
        kind = 0
        if low in NUMBERS or (value and value[0].isdigit() and all(c.isdigit() or c in ".,:/" for c in value)):
            kind = _IS_NUMBER if low in NUMBERS or value == digits or digits[len(value) :] in UNITS else 0
        elif low in UNITS:
            kind = _IS_UNIT
        elif bare[:1].isupper() and not (len(bare) > 1 and bare.isupper()):
            kind = _CAPITAL
        kinds[i] = kind | (_ENDS if word.rstrip("\"')]”’»")[-1:] in tuple(".!?:") else 0)
        plain.append(low.encode())
    hashes = word_hashes(plain)
    hashes[[not p for p in plain]] = 0
    return np.stack([hashes, kinds], 1)


def templates(words: list[bytes], sizes: np.ndarray, table: WordTable) -> tuple[np.ndarray, ...]:
    """Templates of several texts in a row.

    Returns the index of each template word's text, its hash with names replaced, with names
    at the start of sentences replaced too, and with names kept, and the hash of the word itself.
    """
    both = table.rows(words) if words else np.empty((0, 2), np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    solid = both[:, 0] != 0
    value, kind, owner = both[solid, 0], both[solid, 1].astype(np.int64), owner[solid]
    first = np.diff(owner, prepend=-1) != 0
    last = np.roll(kind, 1)
    number = (kind & _IS_NUMBER) > 0
    unit = ((kind & _IS_UNIT) > 0) & ((last & _IS_NUMBER) > 0) & ~first
    capital = (kind & _CAPITAL) > 0
    name = capital & ~first & ((last & _ENDS) == 0)
    kept = np.where(number, _NUMBER, np.where(unit, _UNIT, value))
    return owner, np.where(name, _NAME, kept), np.where(capital, _NAME, kept), kept, value


def rolled(values: np.ndarray, n: int, base: int) -> np.ndarray:
    """Sum of every ``n`` values in a row, each times a power of ``base``."""
    if n == 1:
        return values
    half, count = n // 2, len(values) - n + 1
    left = rolled(values, half, base)
    right = left if n == 2 * half else rolled(values, n - half, base)
    return left[:count] * values.dtype.type(pow(base, n - half, 1 << 64)) + right[half : half + count]


def windows(owner: np.ndarray, template: np.ndarray, n: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each window of ``n`` that lies in one text and is half words at least."""
    if len(template) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    h = rolled(template, n, 0x9E3779B97F4A7C15)
    filled = rolled((template <= _NAME).astype(np.int8), n, 1)
    h = h ^ (h >> np.uint64(32))
    at = np.flatnonzero((owner[: len(h)] == owner[n - 1 :]) & (2 * filled <= n))
    return at, h[at] * np.uint64(0xD6E8FEB86659FD93)


class Benchmark:
    """Windows of benchmark items, to look up documents in."""

    def __init__(self, items: pd.DataFrame):
        """``items`` has item_id and text; an item without a word is never found."""
        self.ids = items["item_id"].tolist()
        words, sizes = [], []
        for part, size in chunks(items["text"]):
            words += part
            sizes.append(size)
        owner, *kinds = templates(words, np.concatenate([*sizes, np.empty(0, np.int64)]).astype(int), WordTable(describe))
        self.owner, self.kinds, self.values = owner, kinds, kinds[-1]
        self.length = np.bincount(owner, minlength=len(self.ids))
        # Which template is looked up by windows of how many words; short items are one window.
        short = np.unique(self.length[(self.length > 0) & (self.length < WINDOW)]).tolist()
        self.lookups = [(k, WINDOW) for k in range(len(kinds))] + [(len(kinds) - 1, n) for n in short]
        found = []
        for k, n in self.lookups:
            at, h = windows(owner, kinds[k], n)
            whole = (n == WINDOW) | (self.length[owner[at]] == n)
            found.append((at[whole], h[whole]))
        order = [np.argsort(h, kind="stable") for _, h in found]
        self.hashes = [h[o] for (_, h), o in zip(found, order)]
        self.starts = [at[o] for (at, _), o in zip(found, order)]
        self.maybe = [np.zeros(1 << 22, bool) for _ in found]
        for table, hashes in zip(self.maybe, self.hashes):
            table[hashes >> np.uint64(42)] = True

    def items_in(self, texts: Iterator[str | None] | pd.Series, table: WordTable) -> list[list]:
        """Ids of the items that each text holds."""
        out: list[list] = []
        for words, sizes in chunks(texts):
            owner, *kinds = templates(words, sizes, table)
            found: list[set] = [set() for _ in sizes]
            for i, (k, n) in enumerate(self.lookups):
                at, h = windows(owner, kinds[k], n)
                near = self.maybe[i][h >> np.uint64(42)]
                at, h = at[near], h[near]
                low, high = (np.searchsorted(self.hashes[i], h, side) for side in ("left", "right"))
                lines = defaultdict(list)
                for start, a, b in zip(at[high > low], low[high > low], high[high > low]):
                    for there in self.starts[i][a:b]:
                        lines[owner[start], self.owner[there], start - there].append(there)
                for (doc, item, shift), places in lines.items():
                    if item not in found[doc] and self._same(k, n, kinds[-1], shift, places, item):
                        found[doc].add(item)
            out += [sorted(self.ids[i] for i in f) for f in found]
        return out

    def _same(self, k: int, n: int, values: np.ndarray, shift: int, places: list[int], item: int) -> bool:
        """Whether matching windows of one alignment, with consistent values, span enough words."""
        covered = np.unique(np.add.outer(np.array(places), np.arange(n)))
        slots = covered[self.kinds[k][covered] <= _NAME]
        filled: dict[int, set[int]] = defaultdict(set)
        for there in slots:
            filled[self.values[there]].add(values[there + shift])
        wrong = [there for there in slots if len(filled[self.values[there]]) > 1]
        return len(covered) - len(wrong) >= min(SPAN, self.length[item])


def leaked_items(benchmark: DataFrame, text: Column | str) -> Column:
    """Ids of the benchmark items (item_id, text) that each whole text holds, as text.

    Null texts hold none. The benchmark is sent to every task in blocks of bounded size,
    each of which all documents are looked up in.
    """
    known = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    blocks = max(1, -(-known.count() // ITEMS_AT_ONCE))

    def lookup(block: int) -> Column:
        items = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        index = Benchmark(items.sort_values(["item_id", "text"]).fillna({"item_id": ""}))

        @F.pandas_udf("array<string>")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = WordTable(describe)
            for texts in batches:
                yield pd.Series(index.items_in(texts, table), dtype=object)

        return found(text)

    return F.array_distinct(F.concat(*map(lookup, range(blocks)))) if blocks > 1 else lookup(0)
