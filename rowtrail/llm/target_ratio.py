r"""Rules for the surface of a text, and how much it reads like trusted text.

Everything here is built-in DataFrame functions on whole texts; no text is shuffled.

The surface rules count words, symbols, repeated lines and words in repeated passages.
The verdict beyond them compares two multinomials over hashed word n-grams (single words
and pairs): one counted over trusted texts, one over the whole corpus. A text's score is
the mean over its n-grams of the logarithm of the two chances' ratio, so long and short
texts compare; a text is kept when the score reaches a fixed threshold, with no chance
involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
LEAST_WORDS = 20
#: Largest share of a text's words, in per cent, that may lie in repeated windows.
MOST_REPEATED = 30
BUCKETS = 1 << 14
#: Least mean log-likelihood ratio of a text that is kept.
THRESHOLD = -0.2
SYMBOLS = "[#*$%&|<>]"

#: Hash of each word of ``text``; the pattern is what separates words.
_WORDS = r"transform(array_remove(split(text, '[\\x20\\x09-\\x0D]+'), ''), w -> xxhash64(w))"
#: Hashes of spans from each position on, each from two spans of half the length: from
#: words to pairs, from pairs to fours, from fours to windows of eight.
def _spans(half: str, n: int) -> Column:
    return F.slice(F.expr(f"transform({half}, (h, i) -> xxhash64(h, get({half}, i + {n})))"), 1, F.greatest(F.size(half) - n, F.lit(0)))


#: Words in windows that occur again. Windows are sorted by hash to find equal neighbours;
#: each repeated window then adds the words up to the next one, eight at most. Arrays used
#: inside a function over themselves are bound to a name by a one-element transform.
_REPEATED = f"""CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
    transform(array(sort_array(transform(windows, (h, i) -> struct(h, i)))), s ->
      transform(array(sort_array(transform(
          filter(transform(s, (x, k) -> struct(x.i AS i, x.h <=> get(s, k - 1).h OR x.h <=> get(s, k + 1).h AS twice)),
                 x -> x.twice), x -> x.i))), p ->
        aggregate(transform(p, (x, k) -> least({WINDOW}, coalesce(get(p, k + 1) - x, {WINDOW}))), 0L, (a, x) -> a + x)
      )[0])[0] END"""

def surface(docs: DataFrame) -> DataFrame:
    """Count what the surface rules look at, for every row of ``docs``.

    Returns ``row`` (the input row as a struct, so that no column name can clash), words and
    pairs (the hashes of both), n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed. A null text has no
    words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"))
        .select("row", "text", F.expr(_WORDS).alias("words"), lines.alias("lines"))
        .select("*", _spans("words", 1).alias("pairs"))
        .select("*", _spans("pairs", 2).alias("fours"))
        .select("*", _spans("fours", 4).alias("windows"))
        .select(
            "row",
            "words",
            "pairs",
            F.size("words").cast("long").alias("n_words"),
            (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_REPEATED).alias("n_repeat_words"),
        )
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def looks_trusted() -> Column:
    """Texts of some length without symbols or repeated lines, to count trusted n-grams from."""
    clean = (F.col("n_symbols") * 100 <= F.col("n_words")) & (F.col("n_dup_lines") == 0)
    return clean & (F.col("n_words") >= 2 * LEAST_WORDS)


def ngram_weights(counted: DataFrame, trusted: Column, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of each bucket's chance in trusted texts and in all texts.

    Counts every n-gram of every text; ``buckets`` bounds what is returned.
    """
    found = (
        counted.select(F.coalesce(trusted, F.lit(False)).alias("trusted"), F.explode(F.concat("words", "pairs")).alias("h"))
        .select("trusted", F.pmod("h", F.lit(buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("bucket").alias("n"), F.count_if("trusted").alias("good"))
        .collect()
    )
    every, good = sum(r["n"] for r in found), sum(r["good"] for r in found)
    weights = [0.0] * buckets
    if good:
        for r in found:
            # One n-gram in each bucket is taken for seen, at the corpus's own rate.
            prior = r["n"] / every
            weights[r["bucket"]] = math.log((r["good"] + prior) / (good + 1) / prior)
    return weights


def judge(counted: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Add score (mean log ratio) and kept to every row of :func:`surface`'s result."""
    # One constant that the optimizer turns into an array once.
    table = f"CAST(split('{','.join(f'{w:.4f}' for w in weights)}', ',') AS array<double>)"
    total = "aggregate({}, 0D, (a, h) -> a + get({}, CAST(pmod(h, {}) AS INT)))"
    total = " + ".join(total.format(spans, table, len(weights)) for spans in ("words", "pairs"))
    scored = counted.withColumn("score", F.expr(total) / F.greatest(F.lit(1), F.size("words") + F.size("pairs")))
    judged = scored.drop("words", "pairs").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    # Filters on the result stay above a generated row; pushed down through the steps of
    # surface(), they would repeat each step wherever a later one refers to it.
    return judged.select(F.inline(F.array(F.struct(*judged.columns))))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Judge every document: ``row`` with the input row, the surface counts, score and kept."""
    counted = surface(docs)
    return judge(counted, ngram_weights(counted, looks_trusted()))
