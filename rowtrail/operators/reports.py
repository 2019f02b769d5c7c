"""Run-level listings and audits over the capture store.

These answer "which runs, which records, how big, what went wrong with the
capture itself" rather than tracing one record. Filters on ``dag_id`` and
``run_id`` are applied before any aggregation, so on a store partitioned by
(dag_id, run_id) they prune whole directories at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.operators.trace import RECORD, RUN, SIDE, deal, keyed_cells


def _contains_ignoring_case(col: Column, text: str) -> Column:
    """Plain-substring test, case-insensitive; ``%`` and ``_`` are ordinary characters."""
    return F.contains(F.lower(col), F.lower(F.lit(text)))


def list_traces(
    captures: DataFrame, filter: str | None = None, exact: bool = False, limit: int = 50
) -> DataFrame:
    """Captured runs, newest first, with task and record counts."""
    cells = captures
    if filter is not None:
        cond = F.col("dag_id") == filter if exact else _contains_ignoring_case(F.col("dag_id"), filter)
        cells = cells.where(cond)
    runs = cells.groupBy(*RUN).agg(
        F.min("bundle_version").alias("bundle_version"),
        F.count_distinct("task_id").alias("tasks"),
        F.count_distinct("record_key").alias("records"),
        F.min("captured_at").alias("started_at"),
    )
    return runs.orderBy(F.col("started_at").desc_nulls_last(), "dag_id", "run_id").limit(limit)


def _record_row_spans(out_cells: DataFrame, by: list[str]) -> DataFrame:
    """Per record: max and min over its tasks of the task's ``max(row_ordinal) + 1``."""
    per_task = out_cells.groupBy(*by, "record_key", "task_id").agg(
        (F.max("row_ordinal") + 1).cast("int").alias("rows")
    )
    return per_task.groupBy(*by, "record_key").agg(
        F.max("rows").alias("max_rows"), F.min("rows").alias("min_rows")
    )


def list_records(
    captures: DataFrame, dag_id: str, run_id: str, contains: str | None = None, limit: int = 200
) -> DataFrame:
    """Records of one run, most-fanned first, with their most and fewest rows."""
    cells = keyed_cells(captures).where(
        (F.col("dag_id") == dag_id) & (F.col("run_id") == run_id) & (F.col("direction") == "out")
    )
    if contains is not None:
        cells = cells.where(_contains_ignoring_case(F.col("record_key"), contains))
    spans = _record_row_spans(cells, [])
    return spans.orderBy(F.col("max_rows").desc(), "record_key").limit(limit)


def count_records(captures: DataFrame) -> DataFrame:
    """Distinct non-null record keys of every run (exact text)."""
    return captures.groupBy(*RUN).agg(F.count_distinct("record_key").alias("records"))


def key_field(captures: DataFrame) -> DataFrame:
    """The record_key_field carried by the most cells of each run (ties: smallest)."""
    counted = captures.groupBy(*RUN, "record_key_field").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(
        F.when(
            F.col("record_key_field").isNotNull(),
            F.struct((-F.col("n")).alias("neg"), F.col("record_key_field").alias("f")),
        )
    )
    return counted.groupBy(*RUN).agg(best["f"].alias("key_field"))


def runs_for_record(captures: DataFrame, dag_id: str, record_key: str) -> DataFrame:
    """Runs of one dag that captured the record, newest first."""
    cells = captures.where((F.col("dag_id") == dag_id) & (F.col("record_key") == record_key))
    return (
        cells.groupBy("run_id")
        .agg(F.min("bundle_version").alias("bundle_version"), F.min("captured_at").alias("started_at"))
        .orderBy(F.col("started_at").desc_nulls_last(), "run_id")
    )


def other_runs(captures: DataFrame, dag_id: str, run_id: str, record_key: str) -> DataFrame:
    """The four newest runs of the dag, other than ``run_id``, that captured the record."""
    return (
        runs_for_record(captures, dag_id, record_key)
        .where(F.col("run_id") != run_id)
        .orderBy(F.col("started_at").desc_nulls_last(), "run_id")
        .limit(4)
    )


def captures_for(captures: DataFrame, dag_id: str, run_id: str, record_key: str) -> DataFrame:
    """Every stored cell of one record in one run, in capture order."""
    return (
        captures.where(
            (F.col("dag_id") == dag_id) & (F.col("run_id") == run_id) & (F.col("record_key") == record_key)
        )
        .select("task_id", "direction", "row_ordinal", "field_name", "value", "bundle_version", "captured_at")
        .orderBy("captured_at", "row_ordinal")
    )


def records_report(captures: DataFrame) -> DataFrame:
    """Per run: key column, records captured, records that ever had more than one row."""
    spans = _record_row_spans(keyed_cells(captures).where(F.col("direction") == "out"), RUN)
    fanned = spans.groupBy(*RUN).agg(F.count(F.when(F.col("max_rows") > 1, 1)).alias("fanned_records"))
    return (
        key_field(captures)
        .join(count_records(captures), RUN)
        .join(fanned, RUN, "left")
        .select(
            *RUN,
            "key_field",
            F.col("records").alias("total_records"),
            F.coalesce(F.col("fanned_records"), F.lit(0)).alias("fanned_records"),
        )
    )


def hot_records(captures: DataFrame, k: int = 10) -> DataFrame:
    """Per dag, the ``k`` records holding the most cells across all runs.

    The filter on the rank lets Catalyst add a per-partition top-k before the
    window's shuffle, so each dag's ranking sees at most k rows per partition.
    """
    per_record = keyed_cells(captures).groupBy("dag_id", "record_key").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("run_id").alias("runs")
    )
    w = Window.partitionBy("dag_id").orderBy(F.col("cells").desc(), "record_key")
    return (
        per_record.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("dag_id", "record_key", "cells", "runs", "rank")
    )


# A decimal number: sign, digits, fraction, exponent; the whole text, with no spaces.
DECIMAL_TEXT = r"\A([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,4}))?\z"

#: A whole number in its plain form.
PLAIN_NUMBER = r"\A(0|-?[1-9][0-9]*)\z"


def _whole_number(text: str) -> Column:
    """``text`` as a plain whole number, null unless it is one; digits are never rounded."""

    def plain_form(parts: Column) -> Column:
        digits = F.concat(parts["whole"], parts["fraction"])
        # How many of the digits stand behind the point once the exponent is applied.
        behind = F.length(parts["fraction"]) - F.when(parts["exponent"] == "", 0).otherwise(parts["exponent"].try_cast("int"))
        padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(-behind, F.lit(0))))
        behind = F.greatest(behind, F.lit(0))
        front = F.substring(padded, F.lit(1), F.greatest(F.length(padded) - behind, F.lit(0)))
        rest = F.substring(padded, F.greatest(F.length(padded) - behind, F.lit(0)) + 1, F.length(padded))
        plain = F.regexp_replace(front, "^0+", "")
        value = F.when(plain == "", "0").otherwise(F.concat(F.when(parts["sign"] == "-", "-").otherwise(""), plain))
        return F.when(rest.rlike(r"\A0*\z"), value)

    names = ("sign", "whole", "fraction", "exponent")
    parts = F.struct(*[F.regexp_extract(text, DECIMAL_TEXT, i).alias(name) for i, name in enumerate(names, 1)])
    # As an item of an array the parts are taken from the text once, not at each place they are used.
    return F.when(F.col(text).rlike(DECIMAL_TEXT), F.transform(F.array(parts), plain_form)[0])


def key_text_drift(captures: DataFrame) -> DataFrame:
    """Keys that are another key of the same run written in a non-canonical form."""
    keys = keyed_cells(captures).select(*RECORD).distinct()
    other_form = F.col("record_key").rlike(DECIMAL_TEXT) & ~F.col("record_key").rlike(PLAIN_NUMBER)
    drifted = keys.where(other_form).withColumn("canonical_key", _whole_number("record_key")).where(
        F.col("canonical_key") != F.col("record_key")
    )
    known = keys.select(*RUN, F.col("record_key").alias("canonical_key"))
    return drifted.join(known, [*RUN, "canonical_key"], "left_semi").select(
        *RECORD, "canonical_key"
    )


def stale_ordinals(captures: DataFrame) -> DataFrame:
    """Record sides holding ordinals that the side's latest capture batch lacks."""
    per_batch = keyed_cells(captures).groupBy(*SIDE, "row_ordinal", "capture_id").agg(
        F.max("captured_at").alias("at")
    )
    latest = per_batch.groupBy(*SIDE).agg(
        F.max(F.struct("at", "capture_id"))["capture_id"].alias("latest"),
        F.count_distinct("capture_id").alias("batches"),
    )
    per_ordinal = (
        per_batch.join(latest, SIDE)
        .groupBy(*SIDE, "row_ordinal", "batches")
        .agg(F.max((F.col("capture_id") == F.col("latest")).cast("int")).alias("in_latest"))
    )
    return (
        per_ordinal.where(F.col("in_latest") == 0)
        .groupBy(*SIDE, "batches")
        .agg(F.array_sort(F.collect_list("row_ordinal")).alias("stale_ordinals"))
        .select(*SIDE, "stale_ordinals", "batches")
    )


def approx_records_per_run(captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Run index with a HyperLogLog++ estimate of distinct records (error ``rsd``)."""
    return captures.groupBy(*RUN).agg(
        F.approx_count_distinct("record_key", rsd).cast("double").alias("records_estimate"),
        F.min("captured_at").alias("started_at"),
    )


def capture_quality_audit(captures: DataFrame) -> DataFrame:
    """Per step side of every run: cells, batches, repeated cells, null keys and values.

    Rows are first reduced to distinct rows with their multiplicity (one shuffle);
    every figure is then a sum over those, so no second pass over raw cells. Cells are dealt
    by their number, so a larger store takes more tasks, not larger ones.
    """
    slice_cols = ["dag_id", "run_id", "task_id", "direction"]
    distinct_rows = deal(captures, *RECORD, "row_ordinal").groupBy(*captures.columns).agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.groupBy(*slice_cols).agg(
        F.sum("n").alias("cells"),
        F.count_distinct("capture_id").alias("batches"),
        F.sum(F.col("n") - 1).alias("repeated_cells"),
        F.coalesce(F.sum(F.when(F.col("record_key").isNull(), F.col("n"))), F.lit(0)).alias("null_key_cells"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_value_cells"),
    ).withColumn("retried", F.col("batches") > 1)


def list_replays(replays: DataFrame, filter: str | None = None, limit: int = 50) -> DataFrame:
    """Replay attempts newest first, optionally for dags whose name contains ``filter``."""
    rows = replays
    if filter is not None:
        rows = rows.where(_contains_ignoring_case(F.col("dag_id"), filter))
    return rows.orderBy(F.col("created_at").desc_nulls_last(), "replay_id").limit(limit)


def capture_volume_by_step(captures: DataFrame) -> DataFrame:
    """Per dag, task and side: runs, records, cells and characters of value text.

    Sizes a capture store before whole-run capture is turned on: cells per record
    and text per cell show which step sides dominate the store.
    """
    return captures.groupBy("dag_id", "task_id", "direction").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("record_key").alias("records"),
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("value_chars"),
    )


def retried_step_timeline(captures: DataFrame) -> DataFrame:
    """Every capture batch of each step side that was written more than once.

    One row per (dag_id, run_id, task_id, direction, capture_id) of a side with
    two or more batches: when the batch was written, how many rows (distinct
    record key and ordinal pairs, a null key counting as one record) and cells it
    holds, and its place among the side's batches (1 = first written).
    """
    side = ["dag_id", "run_id", "task_id", "direction"]
    batches = captures.groupBy(*side, "capture_id").agg(
        F.min("captured_at").alias("captured_at"),
        F.count_distinct(F.struct("record_key", "row_ordinal")).alias("rows"),
        F.count(F.lit(1)).alias("cells"),
    )
    w = Window.partitionBy(*side)
    ordered = Window.partitionBy(*side).orderBy(F.col("captured_at").asc_nulls_last(), "capture_id")
    return (
        batches.withColumn("batches", F.count(F.lit(1)).over(w))
        .where(F.col("batches") > 1)
        .withColumn("batch_no", F.row_number().over(ordered).cast("int"))
        .select(*side, "capture_id", "batch_no", "captured_at", "rows", "cells")
    )


def shared_keys_across_jobs(captures: DataFrame) -> DataFrame:
    """Record key texts captured under more than one dag, with the dags and runs.

    Two jobs may key different records by the same number (an order and a ticket
    both numbered 88231); every trace groups by dag as well as key, so such
    records never mix. This lists where that happens: per key, the dags (sorted),
    how many (dag, run) pairs captured it and how many cells it holds.
    """
    keyed = captures.where(F.col("record_key").isNotNull())
    per_run = keyed.groupBy("record_key", "dag_id", "run_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_run.groupBy("record_key")
        .agg(
            F.array_sort(F.collect_set("dag_id")).alias("dags"),
            F.count(F.lit(1)).alias("runs"),
            F.sum("n").alias("cells"),
        )
        .where(F.size("dags") > 1)
    )
