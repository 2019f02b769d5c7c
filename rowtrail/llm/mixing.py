"""Mix sources to target weights: how many words of each document a mix takes.

Every document gets a hash-random key and its source is read in key order. The key
range is cut into buckets, so a source of any size is sorted by many tasks: each
bucket's words are summed, prefix sums over a source's buckets give where each bucket
starts, and a running sum inside the bucket gives where each document starts. The
source is then cut at exactly its budget; a budget above the source's size repeats
the whole source first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.llm.words import WORD

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 20


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words each source gives to the mix, from rows of (source, size).

    Sources in code point order, null last, take ``weights`` in turn. They share the
    sum of all sizes by weight; a target stops at ``most`` times its source's size and
    the excess is shared again by weight. That ends where every target is
    ``least(most * source_size, level * weight)`` for one level. Each source, in the order
    in which a rising level meets their stops, tells the level that holds if only those
    before it have stopped; the highest that its own source's stop allows is the one.

    Returns source, source_size, weight, target (double); works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ).withColumn("stop", most * F.col("source_size") / F.col("weight"))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rising = Window.orderBy("stop", F.col("source").asc_nulls_last())
    here_on = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    ) / F.sum("weight").over(here_on)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(every))
        .select(
            "source",
            "source_size",
            "weight",
            F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED
) -> DataFrame:
    """Add size, source_size, target and taken to every document (doc_id, text, source).

    ``size`` counts the words of the whole text (null: 0), ``target`` is the number of
    words the document's source gives, and ``taken`` how many of them are this
    document's, repeats counted. Only the document at a source's cut is taken in part.
    Input columns of those names are replaced; all others are kept. Rows with equal
    doc_id and size share one place in the order, in any turn, which changes no sum.
    """
    added = ("size", "source_size", "target", "taken")
    own = [c for c in docs.columns if c.lower() not in added]
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # About as many buckets as rows in each, at any number of documents.
    width = (1 << 63) // max(1, math.isqrt(docs.count())) + 1
    bucket = F.expr(f"CAST(key DIV {width} AS INT)")

    narrow = docs.select("source", size.alias("size"), key.alias("key"))
    sums = narrow.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    targets = source_targets(sums.select("source", F.col("words").alias("size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    t, s = targets.alias("t"), starts.alias("s")
    plan = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.coalesce("s.source", F.lit("")).alias("name"), F.col("s.source").isNull().alias("unnamed"),
        "bucket", "start", "source_size", "target",
    )

    within = (
        Window.partitionBy("name", "unnamed", "bucket")
        .orderBy("key", "row.doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        docs.select(F.struct(*own).alias("row"), size.alias("size"), key.alias("key"))
        .withColumns({"name": F.coalesce("row.source", F.lit("")), "unnamed": F.col("row.source").isNull(), "bucket": bucket})
        .withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    )
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.expr("CAST(round(target) AS BIGINT) DIV source_size")).otherwise(0)
    left = budget - rounds * F.col("source_size") - F.col("start") - F.col("ahead")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return placed.join(plan, ["name", "unnamed", "bucket"]).select(
        "row.*", "size", "source_size", "target", taken.cast("long").alias("taken")
    )
