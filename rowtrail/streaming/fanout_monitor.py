"""Running count of fanned-out records per run and task, as cells stream in.

A record fans out at a task when it leaves with more rows than went in; that needs
the row counts of both sides and of the record's previous task, so one cell alone
decides nothing and late cells can change an earlier answer. The monitor therefore
keeps, as its state, the distinct row positions seen so far — one row per (dag_id,
run_id, record_key, task_id, direction, row_ordinal) with its earliest
captured_at — and after every micro-batch recounts the runs that batch touched.

Exactly once across restarts: each micro-batch writes its positions to a folder
named by its batch id, overwriting it if the batch is replayed after a failure, so a
replay replaces rather than adds. Inside it, runs are dealt to a fixed number of groups
with a folder each, so the number of files does not grow with the number of runs, and
recounting reads only the groups of the runs the batch touched. Counts are always
recomputed from the positions, never incremented, so they cannot drift. They too are
written by batch; a run's counts are those of the last batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtrail.operators.joins import dimension
from rowtrail.operators.trace import RUN, SIDE, record_tasks
from rowtrail.sources.store import exists

POSITION = [*SIDE, "row_ordinal"]

#: Most runs one micro-batch may touch for their list to be broadcast.
BROADCAST_RUNS = 100_000

#: Groups that runs are dealt to by their names.
RUN_GROUPS = 64

#: Stored positions: one folder per micro-batch, inside it one per group of runs.
POSITION_SCHEMA = T.StructType(
    [
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("row_ordinal", T.IntegerType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_group", T.IntegerType()),
    ]
)


def _as_cells(positions: DataFrame) -> DataFrame:
    """Positions shaped as cells, so the trace rules apply to them unchanged."""
    return positions.select(
        F.lit("").alias("capture_id"),
        *SIDE,
        "row_ordinal",
        F.lit(None).cast("string").alias("field_name"),
        F.lit(None).cast("string").alias("value"),
        "captured_at",
        F.lit(None).cast("int").alias("field_pos"),
    )


def fanout_counts(positions: DataFrame) -> DataFrame:
    """Per (dag_id, run_id, task_id): records that fanned out there (zeros kept).

    A position may be given several times, as several batches may hold cells of one row.
    """
    rt = record_tasks(_as_cells(positions))
    return rt.groupBy("dag_id", "run_id", "task_id").agg(
        F.count(F.when(F.col("fans_out"), 1)).alias("fanned_records")
    )


def start_monitor(cells: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the monitor over a stream of cells; state and counts live under ``state``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (
            batch.where(F.col("record_key").isNotNull())
            .groupBy(*POSITION)
            .agg(F.min("captured_at").alias("captured_at"))
            .withColumn("run_group", F.pmod(F.xxhash64(*RUN), F.lit(RUN_GROUPS)).cast("int"))
        )
        # Each group's rows go to few files; one that is too big for a task is split.
        new.hint("rebalance", "run_group").write.mode("overwrite").partitionBy("run_group").parquet(
            f"{state}/positions/batch_id={batch_id}"
        )
        stored = spark.read.schema(POSITION_SCHEMA).parquet(f"{state}/positions")
        touched = stored.where(F.col("batch_id") == batch_id).select("run_group", *RUN).distinct()
        groups = [r["run_group"] for r in touched.select("run_group").distinct().collect()]
        positions = stored.where(F.col("run_group").isin(groups)).join(
            dimension(touched.select(*RUN), BROADCAST_RUNS), RUN, "left_semi"
        )
        fanout_counts(positions).write.mode("overwrite").parquet(f"{state}/counts/batch_id={batch_id}")

    w = cells.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """The monitor's counts: one row per run and task with at least one fan-out.

    Before the first batch there are none.
    """
    schema = "dag_id string, run_id string, task_id string, fanned_records long, batch_id long"
    path = f"{state}/counts"
    counts = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
    latest = counts.groupBy(*RUN, "task_id").agg(F.max_by("fanned_records", "batch_id").alias("fanned_records"))
    return latest.where(F.col("fanned_records") > 0)
