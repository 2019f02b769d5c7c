"""Join building blocks that stay safe when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension table broadcast to every task.
BROADCAST_ROWS = 1_000_000


def dimension(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as is.

    The check counts at most ``max_rows + 1`` rows, so it is cheap for small tables
    and bounded for large ones; a table past the bound joins by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_join_split(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on ``key``, written as inner join plus unmatched rows.

    For a left join Spark may split a skewed partition of the left side only. A key
    that is hot on the right (a ticket with thousands of events) would then land in
    one task. As an inner join both sides' skewed partitions can be split by
    adaptive execution; left rows without a match come from an anti-join against
    the right side's distinct keys, which are aggregated before they shuffle.
    Result: the same rows as ``left.join(right, key, "left")``.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.join(right, key, "inner").select(*left.columns, *right_cols)
    keys = right.select(key).distinct()
    missing = left.join(keys, key, "left_anti").select(
        *left.columns,
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
    )
    return matched.unionByName(missing)
