"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.workspace import ensure_checkpoint_dir


def _least_neighbour(links: DataFrame, *, upward: bool) -> DataFrame:
    """Point neighbours at the least node around them.

    ``links`` holds (big, small) with big > small. Upward, every larger neighbour of a
    node is linked to the node's least neighbour (or itself); downward, every smaller
    neighbour is. The least neighbour is aggregated before the join, so a node with
    very many links is never gathered in one place. The join is by shuffle, so that the driver
    holds no part of the nodes.
    """
    if upward:
        both = links.unionByName(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        least = both.groupBy("big").agg(F.min("small").alias("m"))
        least = least.select(F.col("big").alias("node"), F.least("big", "m").alias("least"))
        moved = links.join(least.hint("merge"), links["small"] == least["node"]).select("big", F.col("least").alias("small"))
    else:
        least = links.groupBy("big").agg(F.min("small").alias("least"))
        near = links.join(least.hint("merge"), "big")
        moved = near.select(F.col("small").alias("big"), F.col("least").alias("small")).unionByName(
            least.select("big", F.col("least").alias("small"))
        )
    return moved.where("big != small").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the least node reachable.

    Nodes without a link do not appear. Each round cuts the lineage with a reliable
    checkpoint; the number of rounds grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        seen = now.agg(F.count("big"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("big").alias("node"), F.col("small").alias("root")).unionByName(
                now.select(F.col("small").alias("node"), F.col("small").alias("root")).distinct()
            )
        state = seen
        now = _least_neighbour(_least_neighbour(now, upward=True), upward=False).checkpoint()
