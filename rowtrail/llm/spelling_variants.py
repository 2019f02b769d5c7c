"""Words of a corpus that are one edit apart, each with the usual form it is a variant of.

Two words are near if one inserted, deleted or replaced character turns one into the other.
A word's form is its most frequent near word, if that is used many times as often; following
forms from a misspelling leads to its root.

Finding near words: the shorter of two contributes two disjoint chunks, its halves. One edit
touches at most one of them, so the other stands in the longer word too, at the same place
or shifted by the one character that the longer word has more. The longer word contributes its
grams of the halves' lengths at those places. An equality join on chunk and place brings the
candidates together, and the whole words are compared in the join, so only near pairs leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.workspace import ensure_checkpoint_dir

#: Characters of words: Latin letters with and without accents.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_CHARS = 6
MIN_COUNT = 5
#: How many times as frequent as a variant its form is, at least.
RATIO = 5
#: Words that share a chunk are compared by one task up to this number; more are dealt out.
CHUNK_WORDS = 10_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all whole texts of ``docs`` (text), with A-Z in lower case.

    A word is a longest run of :data:`LETTERS`. Words that are shorter or rarer than asked
    are left out. A null text has none.
    """
    run = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{int(min_chars)},}}"), F.lit(0))
    spelled = docs.select(F.explode(run).alias("run")).groupBy("run").count()
    word = F.translate("run", _UPPER, _LOWER).alias("word")
    return spelled.groupBy(word).agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


def _part(at: Column | int, chunk: Column, length: Column) -> Column:
    place = F.lit(at) if isinstance(at, int) else at
    return F.struct(length.alias("length"), place.alias("at"), chunk.alias("chunk"))


def near_words(words: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of distinct words (word, n) that are one edit apart, each pair once."""
    size = F.length("word")

    def halves(length: Column, shift: int) -> list[Column]:
        """Both halves of a word of ``length``, the second one ``shift`` characters on."""
        half = F.floor(length / 2).cast("int")
        first = F.substring("word", F.lit(1), half)
        second = F.substring("word", half + 1 + shift, length - half)
        return [_part(0, first, length), _part(half, second, length)]

    chunks = words.select("word", "n", F.inline(F.array(*halves(size, 0))))
    grams = words.select("word", "n", F.inline(F.array(*halves(size, 0), *halves(size - 1, 1))))

    # Chunks that very many words share are dealt to several tasks by the word with the grams.
    key = ["length", "at", "chunk"]
    crowded = grams.groupBy(*key).count().where(F.col("count") > chunk_words)
    crowded = crowded.select(*key, F.ceil(F.col("count") / chunk_words).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    a = chunks.join(crowded, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    b = grams.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))

    a = a.select(*key, "part", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = b.select(*key, "part", F.col("word").alias("b"), F.col("n").alias("b_n"))
    # Of two words of one length the lesser gives the chunks. A character between the halves leaves
    # both of them whole; such a pair counts for the first half only.
    first_differs = ~F.col("b").startswith(F.left("a", "at"))
    near = (
        ((F.length("b") > F.col("length")) | (F.col("a") < F.col("b")))
        & ((F.col("at") == 0) | first_differs)
        & (F.levenshtein("a", "b", 1) == 1)
    )
    return a.join(b, [*key, "part"]).where(near).select("a", "a_n", "b", "b_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for a table (word, form) without circles: the last form on the way from each word."""
    ensure_checkpoint_dir(forms.sparkSession)
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:  # each round doubles the number of forms followed
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        now = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return now


def spelling_variants(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = RATIO
) -> DataFrame:
    """Every word of ``docs`` (text) with its form and root.

    Returns word, form (null if none is ``ratio`` times as frequent), root (the word itself
    without a form), n, n_near (near words) and form_n. Of equally frequent near words the
    first by code points is the form. An empty table gives no words.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_chars, min_count).checkpoint()
    pairs = near_words(words)
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")),
    )
    best = F.min(F.struct(-F.col("other_n"), "other"))["other"]
    near = pairs.select(F.inline(both)).groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"), F.max("other_n").alias("best_n")
    )
    usual = F.col("best_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n"),
    ).checkpoint()
    last = roots(found.where("form IS NOT NULL"))
    return found.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
