"""Compare records between two runs of one dag, usually two code versions.

Both runs are traced with the shared rules of ``trace.py`` (row counts per task,
final row = first out row of the record's last task) and paired per record with a
full outer join, so records present in only one run are kept and shown as missing.
The runs are selected by partition columns (dag_id, run_id) before anything else,
so a partitioned store reads only those two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.operators.trace import record_summary, record_tasks


def _two_runs(captures: DataFrame, dag_id: str, left_run: str, right_run: str) -> DataFrame:
    return captures.where((F.col("dag_id") == dag_id) & F.col("run_id").isin(left_run, right_run))


def _per_record(captures: DataFrame) -> DataFrame:
    """Tasks, row counts and final row of every record."""
    return record_summary(record_tasks(captures, values=True))


def _side(per: DataFrame, run_id: str, prefix: str) -> DataFrame:
    return per.where(F.col("run_id") == run_id).select(
        "record_key",
        F.col("row_counts").alias(f"{prefix}_row_counts"),
        F.col("tasks").alias(f"{prefix}_tasks"),
        F.col("final_row").alias(f"{prefix}_final"),
    )


def diff_runs(captures: DataFrame, dag_id: str, left_run: str, right_run: str) -> DataFrame:
    """Row count sequences of every record in two runs, and whether they differ."""
    per = _per_record(_two_runs(captures, dag_id, left_run, right_run))
    both = _side(per, left_run, "l").join(_side(per, right_run, "r"), "record_key", "full")
    empty_ints = F.array().cast("array<int>")
    empty_strs = F.array().cast("array<string>")
    left = F.coalesce(F.col("l_row_counts"), empty_ints)
    right = F.coalesce(F.col("r_row_counts"), empty_ints)
    return both.select(
        "record_key",
        left.alias("left_row_counts"),
        right.alias("right_row_counts"),
        (left != right).alias("row_counts_differ"),
        F.array_sort(
            F.array_union(F.coalesce(F.col("l_tasks"), empty_strs), F.coalesce(F.col("r_tasks"), empty_strs))
        ).alias("tasks"),
    )


def _final_cells(per: DataFrame, run_id: str, value_name: str) -> DataFrame:
    return per.where(F.col("run_id") == run_id).select(
        "record_key", F.explode("final_row").alias("field_name", value_name)
    )


def diff_final(captures: DataFrame, dag_id: str, left_run: str, right_run: str) -> DataFrame:
    """Final values of every record, field by field, in two runs (exact text)."""
    per = _per_record(_two_runs(captures, dag_id, left_run, right_run))
    left = _final_cells(per, left_run, "left_value")
    right = _final_cells(per, right_run, "right_value")
    return left.join(right, ["record_key", "field_name"], "full").select(
        "record_key",
        "field_name",
        "left_value",
        "right_value",
        (~F.col("left_value").eqNullSafe(F.col("right_value"))).alias("differs"),
    )


def latest_run_of_bundle(captures: DataFrame, dag_id: str, bundle_version: str) -> str | None:
    """The dag's run holding the bundle's cells that started last (ties: greatest run_id).

    A run's start is its earliest ``captured_at`` over all its cells. Returns one
    run id to the driver, so the comparison that follows reads two runs only.
    """
    runs = (
        captures.where(F.col("dag_id") == dag_id)
        .groupBy("run_id")
        .agg(
            F.min("captured_at").alias("started_at"),
            F.max((F.col("bundle_version") == bundle_version).cast("int")).alias("has"),
        )
        .where(F.col("has") == 1)
        .agg(F.max(F.struct("started_at", "run_id"))["run_id"].alias("run_id"))
        .first()
    )
    return runs["run_id"] if runs else None


def bundle_regression_scan(
    captures: DataFrame, dag_id: str, old_bundle: str, new_bundle: str
) -> DataFrame:
    """Records whose row counts or final values differ between two code versions."""
    spark = captures.sparkSession
    old_run = latest_run_of_bundle(captures, dag_id, old_bundle)
    new_run = latest_run_of_bundle(captures, dag_id, new_bundle)
    schema = (
        "record_key string, old_run_id string, new_run_id string, old_row_counts array<int>, "
        "new_row_counts array<int>, changed_fields array<string>"
    )
    if old_run is None or new_run is None:
        return spark.createDataFrame([], schema)
    per = _per_record(_two_runs(captures, dag_id, old_run, new_run))
    both = _side(per, old_run, "o").join(_side(per, new_run, "n"), "record_key")
    empty = F.create_map().cast("map<string,string>")
    o_f = F.coalesce(F.col("o_final"), empty)
    n_f = F.coalesce(F.col("n_final"), empty)
    changed = F.array_sort(
        F.filter(
            F.array_union(F.map_keys(o_f), F.map_keys(n_f)),
            lambda f: ~F.try_element_at(o_f, f).eqNullSafe(F.try_element_at(n_f, f)),
        )
    )
    return (
        both.select(
            "record_key",
            F.lit(old_run).alias("old_run_id"),
            F.lit(new_run).alias("new_run_id"),
            F.col("o_row_counts").alias("old_row_counts"),
            F.col("n_row_counts").alias("new_row_counts"),
            changed.alias("changed_fields"),
        )
        .where((F.col("old_row_counts") != F.col("new_row_counts")) | (F.size("changed_fields") > 0))
    )
