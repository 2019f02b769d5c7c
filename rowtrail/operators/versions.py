"""What changed between two versions of a table: the keys whose rows differ, and in which columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of keys whose fingerprints are compared before any row is; a few bytes each.
KEY_GROUPS = 65_536


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ: key, change, rows_before, rows_after, changed_columns.

    Versions are compared as collections of rows: repeats count, order does not, and null
    equals null, also as a key. ``change`` is ``added`` or ``removed`` for a key that only
    one version has, else ``changed``; then ``changed_columns`` names the columns whose set
    of values differs, sorted, and is empty if only the number of copies does. Both versions
    have the same columns, in any order.

    Both versions are first summed up to one fingerprint for each group of keys, without a
    shuffle of rows. Only rows of the groups that differ are compared, counted by their
    distinct values, so a key with very many equal rows costs no more than another.
    """
    columns = before.columns
    if sorted(columns) != sorted(after.columns):
        raise ValueError("the two versions have different columns")
    names = [f"c{i}" for i in range(len(columns))]
    own = names[columns.index(key)]
    old, new = (df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)]) for df in (before, after))
    both = old.withColumn("side", F.lit(-1)).unionByName(new.withColumn("side", F.lit(1)))
    both = both.withColumn("key_group", F.pmod(F.xxhash64(own), F.lit(KEY_GROUPS)))

    def hashed(salt: int, *of: str):
        return F.xxhash64(F.lit(salt), *[x for c in of for x in (F.col(c), F.col(c).isNull())])

    sums = [F.sum(hashed(salt, *names).cast("decimal(20,0)") * F.col("side")).alias(f"sum{salt}") for salt in (0, 1)]
    unequal = both.groupBy("key_group").agg(*sums).where("sum0 != 0 OR sum1 != 0").select("key_group")
    rows = both.join(F.broadcast(unequal), "key_group", "left_semi").groupBy(*names).agg(
        F.count_if(F.col("side") < 0).alias("old"), F.count_if(F.col("side") > 0).alias("new")
    )

    # Each distinct row as one part for the whole row, without a name, and one for each column.
    parts = [F.struct(F.lit(None).cast("string").alias("column"), hashed(0, *names).alias("value"))]
    parts += [F.struct(F.lit(c).alias("column"), hashed(0, n).alias("value")) for c, n in zip(columns, names)]
    held = rows.select(own, "old", "new", F.inline(F.array(*parts))).groupBy(own, "column", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    whole = F.col("column").isNull()
    differs = F.when(whole, F.col("old") != F.col("new"))
    moved = F.when((F.col("old") > 0) != (F.col("new") > 0), F.col("column"))
    found = held.groupBy(own).agg(
        F.sum(F.when(whole, F.col("old"))).alias("rows_before"), F.sum(F.when(whole, F.col("new"))).alias("rows_after"),
        F.max(differs).alias("differs"), F.array_sort(F.collect_set(moved)).alias("moved"),
    ).where("differs")
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return found.select(
        F.col(own).alias(key), change.alias("change"), "rows_before", "rows_after",
        F.when(change == "changed", F.col("moved")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
