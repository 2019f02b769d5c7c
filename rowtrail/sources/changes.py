"""A capture store that keeps only what each step changed.

A run's step sides follow each other: the tasks in the order they ran, ``in`` before
``out``. Most cells of a side stand unchanged in the side before it. This store keeps the
others: a cell that is new or has another value is *set*, a cell that only the side before
has is *gone*. Applied in order, the changes give every side again.

Layout: ``<store>/changes`` holds the changes and ``<store>/sides`` each run's ordered list of
sides with what their cells have in common, both in one folder for each dag and run. Writing a
run again replaces it.

All versions of a cell, at most one a side, meet by record, row and field, so a record with
very many rows is spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtrail.operators.joins import dimension
from rowtrail.operators.trace import RUN, deal, task_order
from rowtrail.sources.store import conform, exists
from rowtrail.sources.tables import CAPTURE_SCHEMA

CELL = [*RUN, "record_key", "row_ordinal", "field_name"]
SIDES_SCHEMA = (
    "side_pos int, task_id string, direction string, capture_id string, captured_at timestamp_ntz, "
    "bundle_version string, record_key_field string, fields map<string,int>, dag_id string, run_id string"
)
CHANGES_SCHEMA = (
    "record_key string, row_ordinal int, field_name string, side_pos int, gone boolean, value string, "
    "dag_id string, run_id string"
)


def run_sides(captures: DataFrame) -> DataFrame:
    """The ordered sides of every run, numbered from 1 by ``side_pos``.

    A side that was written more than once has the labels of its latest write and the time of
    its first, which orders the tasks. ``fields`` gives the place of each field.
    """
    side = [*RUN, "task_id", "direction"]
    latest = F.max(F.struct("captured_at", "capture_id", "bundle_version", "record_key_field"))
    # One row for each field of a side, then one for each side.
    fields = captures.groupBy(*side, "field_name").agg(
        F.min("field_pos").alias("place"), latest.alias("latest"), F.min("captured_at").alias("first")
    )
    sides = fields.groupBy(*side).agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "place"))).alias("fields"),
        F.max("latest").alias("latest"),
        F.min("first").alias("captured_at"),
    )
    order = Window.partitionBy(*RUN).orderBy("task_pos", "direction")
    return sides.join(task_order(captures), [*RUN, "task_id"]).select(
        F.row_number().over(order).alias("side_pos"), "task_id", "direction", "latest.capture_id", "captured_at",
        "latest.bundle_version", "latest.record_key_field", "fields", *RUN,
    )


def cell_changes(captures: DataFrame, sides: DataFrame) -> DataFrame:
    """Cells that differ from the side before theirs: (record_key, ..., side_pos, gone, value).

    A cell's value is that of its latest write. All cells without a key are one record. Null
    equals null, but not an absent cell.
    """
    places = sides.select(*RUN, "task_id", "direction", "side_pos")
    last = sides.groupBy(*RUN).agg(F.max("side_pos").alias("last"))
    placed = captures.join(dimension(places.join(last, RUN)), [*RUN, "task_id", "direction"]).select(
        *RUN, "record_key", "last", "side_pos", "capture_id", "captured_at", "row_ordinal", "field_name", "value"
    )
    # All versions of a row's cells come together in one shuffle.
    held = deal(placed, *RUN, "record_key", "row_ordinal").groupBy(*CELL, "last", "side_pos").agg(
        F.max_by("value", F.struct("captured_at", "capture_id")).alias("value")
    )
    versions = Window.partitionBy(*CELL).orderBy("side_pos")
    pos = F.col("side_pos")
    same = (F.lag(pos).over(versions) == pos - 1) & F.lag("value").over(versions).eqNullSafe(F.col("value"))
    leaves = (pos < F.col("last")) & (F.coalesce(F.lead(pos).over(versions), F.lit(0)) != pos + 1)
    found = held.withColumn("same", F.coalesce(same, F.lit(False))).withColumn("leaves", leaves)
    changes = F.array(
        F.when(~F.col("same"), F.struct(pos.alias("side_pos"), F.lit(False).alias("gone"), F.col("value").alias("value"))),
        F.when(
            F.col("leaves"),
            F.struct((pos + 1).alias("side_pos"), F.lit(True).alias("gone"), F.lit(None).cast("string").alias("value")),
        ),
    )
    return found.select("record_key", "row_ordinal", "field_name", F.inline(F.array_compact(changes)), *RUN)


def write_changes(captures: DataFrame, path: str, sides: DataFrame | None = None) -> None:
    """Write the runs in ``captures`` to the change store at ``path``, in place of what it has of them.

    ``sides`` may pass the runs' :func:`run_sides` where they are known already.
    """
    captures = conform(captures)

    def replace(table: DataFrame, name: str) -> None:
        writer = table.write.partitionBy(*RUN).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{path}/{name}")

    replace(run_sides(captures) if sides is None else sides, "sides")
    if sides is None:
        known = captures.sparkSession.read.schema(SIDES_SCHEMA).parquet(f"{path}/sides")
        sides = known.join(captures.select(*RUN).distinct(), RUN, "left_semi")
    changes = cell_changes(captures, sides).hint("rebalance", *RUN)
    replace(changes.sortWithinPartitions(*RUN, "record_key", "row_ordinal", "field_name"), "changes")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every change of a store with the side it was made on; ``change`` is 'set' or 'gone'."""
    sides = spark.read.schema(SIDES_SCHEMA).parquet(f"{path}/sides").select(*RUN, "side_pos", "task_id", "direction")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{path}/changes")
    return changes.join(sides, [*RUN, "side_pos"]).select(
        *RUN, "record_key", "task_id", "direction", "row_ordinal", "field_name",
        F.when(F.col("gone"), "gone").otherwise("set").alias("change"), "value",
    )


def restore(spark: SparkSession, path: str) -> DataFrame:
    """All cells of all sides again, in the columns of the capture store.

    A cell that was written more than once comes back once, with its latest value.
    """
    if not exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], CAPTURE_SCHEMA)
    sides = spark.read.schema(SIDES_SCHEMA).parquet(f"{path}/sides")
    last = sides.groupBy(*RUN).agg(F.max("side_pos").alias("last"))
    versions = Window.partitionBy(*CELL).orderBy("side_pos")
    until = F.coalesce(F.lead("side_pos").over(versions) - 1, F.col("last"))
    held = (
        spark.read.schema(CHANGES_SCHEMA).parquet(f"{path}/changes").join(last, RUN)
        .withColumn("until", until)
        .where("NOT gone")
        .withColumn("side_pos", F.explode(F.sequence("side_pos", "until")))
    )
    place = F.try_element_at("fields", F.col("field_name"))
    return conform(held.join(sides, [*RUN, "side_pos"]).withColumn("field_pos", place))
