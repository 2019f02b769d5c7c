"""What tracing costs: time and cells per step of a run, and per replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = ["dag_id", "run_id", "task_id"]


def _seconds(start: Column, end: Column) -> Column:
    """Exact seconds from one time to another, to the microsecond."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def step_cost_per_run(timings: DataFrame, captures: DataFrame) -> DataFrame:
    """Seconds of every timed step and of its capture, with the cells captured.

    Log lines that repeat a ``timing_id`` count once; a line without an end, or that ends
    before it starts, adds no time. Retries add up.
    """
    took = F.when(F.col("ended_at") >= F.col("started_at"), _seconds(F.col("started_at"), F.col("ended_at")))

    def total(*phases: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("phase").isin(*phases), took)).cast("double"), F.lit(0.0))

    steps = timings.dropDuplicates(["timing_id"]).groupBy(*STEP).agg(
        F.count_distinct("attempt").alias("attempts"),
        total("step").alias("step_seconds"),
        total("capture_in", "capture_out").alias("capture_seconds"),
    )
    cells = captures.groupBy(*STEP).agg(F.count(F.lit(1)).alias("cells"))
    both = F.col("step_seconds") + F.col("capture_seconds")
    return steps.join(cells, STEP, "left").select(
        *STEP,
        "attempts",
        "step_seconds",
        "capture_seconds",
        F.coalesce(F.col("cells"), F.lit(0)).alias("cells"),
        F.when(both > 0, F.col("capture_seconds") / both).alias("capture_share"),
    )


def replay_cost(replays: DataFrame, timings: DataFrame, captures: DataFrame) -> DataFrame:
    """Every logged replay with its running time and the cells and records it captured."""
    run = ["dag_id", "replay_id"]
    logged = replays.select("replay_id", "dag_id", "status", "created_at").dropDuplicates(["replay_id"])
    times = timings.withColumnRenamed("run_id", "replay_id").groupBy(*run).agg(
        _seconds(F.min("started_at"), F.max("ended_at")).cast("double").alias("duration_seconds")
    )
    captured = (
        captures.withColumnRenamed("run_id", "replay_id")
        .join(logged.select(*run), run, "left_semi")
        .groupBy(*run)
        .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("record_key").alias("records"))
    )
    return logged.join(times, run, "left").join(captured, run, "left").select(
        "replay_id", "dag_id", "status", "created_at", "duration_seconds",
        F.coalesce(F.col("cells"), F.lit(0)).alias("cells"),
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
    )
