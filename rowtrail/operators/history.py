"""Where a record's values came from, and where its runs part ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.operators.trace import (
    RECORD,
    RECORD_TASK,
    captured_rows,
    keyed_cells,
    record_tasks,
    sort_by_field,
    task_order,
    with_task_pos,
)


def final_value_origin(captures: DataFrame) -> DataFrame:
    """For every final value: the task that first had the field, and the one that set the value.

    ``set_by`` is the earliest task from which on every task's first row holds exactly the
    final value, so a value that changed and changed back was set where it changed back.
    """
    steps = sort_by_field(
        F.collect_list(F.struct("task_pos", "task_id", "out_fields", "first_row")), "task_pos"
    )
    finals = (
        record_tasks(captures, values=True)
        .groupBy(*RECORD)
        .agg(steps.alias("_steps"))
        .select(*RECORD, "_steps", F.explode(F.element_at("_steps", -1)["first_row"]).alias("field_name", "value"))
    )
    field = F.col("field_name")
    first = F.get(F.filter("_steps", lambda s: F.array_contains(s["out_fields"], field)), F.lit(0))
    # Position of the last task that lacks the final value; the next task set it.
    lacking = F.array_max(
        F.transform(
            "_steps",
            lambda s, i: F.when(
                F.coalesce(F.map_contains_key(s["first_row"], field), F.lit(False))
                & F.try_element_at(s["first_row"], field).eqNullSafe(F.col("value")),
                -1,
            ).otherwise(i),
        )
    )
    return finals.select(
        *RECORD,
        "field_name",
        "value",
        first["task_id"].alias("first_task"),
        F.element_at("_steps", lacking + 2)["task_id"].alias("set_by"),
    )


def _task_digests(cells: DataFrame) -> DataFrame:
    """Per record task: its out rows' number, fields and a digest of all values in row order.

    A row shrinks to its digest before a record's rows are put together.
    """
    by_name = F.array_sort(F.transform("entries", lambda e: F.struct(e["field_name"], e["value"])))
    is_out = F.col("direction") == "out"
    row = F.struct(
        "row_ordinal",
        F.unhex(F.sha2(F.to_json(by_name, {"ignoreNullFields": "false"}), 256)).alias("digest"),
    )
    names = F.array_sort(F.transform("entries", lambda e: e["field_name"]))
    return (
        captured_rows(cells)
        .groupBy(*RECORD_TASK)
        .agg(
            F.count(F.when(is_out, 1)).alias("n"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(is_out, names))))).alias("fields"),
            F.array_sort(F.collect_list(F.when(is_out, row))).alias("_rows"),
            F.min("first_cell.captured_at").alias("seen_at"),
        )
        .withColumn(
            "digest", F.sha2(F.array_join(F.transform("_rows", lambda r: F.hex(r["digest"])), ""), 256)
        )
        .drop("_rows")
    )


def run_divergence(captures: DataFrame) -> DataFrame:
    """For every record and run: the first task that left it unlike in its previous run.

    ``shape_task`` is the first task with another number of rows or other fields,
    ``value_task`` the first with any difference in its rows. A task that only one of the
    runs has counts as one without rows in the other.
    """
    step = F.struct("task_pos", "task_id", F.struct("n", "fields", "digest").alias("out"))
    runs = (
        with_task_pos(_task_digests(keyed_cells(captures)), task_order(captures))
        .groupBy(*RECORD)
        .agg(F.array_sort(F.collect_list(step)).alias("steps"), F.min("seen_at").alias("seen_at"))
    )
    in_turn = Window.partitionBy("dag_id", "record_key").orderBy("seen_at", "run_id")
    pairs = (
        runs.withColumn("previous_run_id", F.lag("run_id").over(in_turn))
        .withColumn("previous", F.lag("steps").over(in_turn))
        .where(F.col("previous_run_id").isNotNull())
    )

    def tasks(steps: str) -> Column:
        return F.transform(steps, lambda s: s["task_id"])

    def out(steps: str, task: Column) -> Column:
        return F.get(F.filter(steps, lambda s: (s["task_id"] == task) & (s["out"]["n"] > 0)), F.lit(0))["out"]

    def first_unlike(*parts: str) -> Column:
        def unlike(task: Column) -> Column:
            found = F.lit(False)
            for part in parts:
                found = found | ~out("steps", task)[part].eqNullSafe(out("previous", task)[part])
            return found

        return F.get(F.filter(F.array_union(tasks("steps"), tasks("previous")), unlike), F.lit(0))

    return pairs.select(
        "dag_id",
        "record_key",
        "run_id",
        "previous_run_id",
        first_unlike("n", "fields").alias("shape_task"),
        first_unlike("n", "fields", "digest").alias("value_task"),
    )
