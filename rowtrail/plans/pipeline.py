"""Pipelines of DataFrame steps, run with per-step tables and capture.

A :class:`Pipeline` is an ordered list of :class:`Step` s. The first step reads the
scoped source; every later step reads the previous step's output, unless it names its
inputs: any earlier steps, the scoped source (:data:`SOURCE`), or none at all. So steps may
branch and join again. A step is a pure function ``(*inputs, tables) -> DataFrame``: it
never writes. The runner owns every write, so where data lands is decided in one place:

1. The scope predicate is resolved against the source before anything runs; a
   malformed scope raises and nothing is written. The filter sits directly on the
   source read, so parquet pushes it down.
2. Each step's output is written once as its own table (``<out_dir>/<task_id>``,
   overwritten on rerun) and read back. Later steps and the capture read that
   table, which cuts the lineage: no step is computed twice.
3. With a capture store, each step's output is rendered once and written with the names of
   the slices it belongs to: the step's ``out`` slice and the ``in`` slice of every step
   that has it as its first input (the same rows). Each slice gets its own ``capture_id`` and replaces any
   earlier slice of the same run and step.
   A run may instead keep only what each step changed (``sources.changes``).
4. With a cap of ``n`` records, the capture keeps the ``n`` smallest non-null keys
   of the first step's output, the same set for every step (a broadcast semi-join
   against at most ``n`` keys).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.functions.scope import ALL, apply_scope
from rowtrail.operators.cells import flatten_cells, group_stats, keyed_rows, label_cells
from rowtrail.sources.changes import SIDES_SCHEMA, restore, write_changes
from rowtrail.sources.store import ROW_COLUMNS, read_store, row_cells, write_cells, write_inputs, write_run

Tables = Mapping[str, DataFrame]
StepFn = Callable[..., DataFrame]

LOG = logging.getLogger(__name__)

#: Stands for the scoped source among the inputs of a step.
SOURCE = "<source>"


@dataclass(frozen=True)
class Step:
    """One step: its task id, its function, whether a replay may run it, and what it reads.

    A step is run by replays only if it is marked as safe. ``inputs`` names earlier steps or
    :data:`SOURCE`; by default a step reads the one before it.
    """

    task_id: str
    fn: StepFn
    replay_safe: bool = False
    inputs: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Pipeline:
    """An ordered list of steps over one scoped source table."""

    dag_id: str
    key: str
    source: str
    steps: tuple[Step, ...]
    reads: tuple[str, ...] = field(default=())

    def inputs(self) -> dict[str, tuple[str, ...]]:
        """What each step reads, in the order of the steps."""
        found: dict[str, tuple[str, ...]] = {}
        before = SOURCE
        for step in self.steps:
            found[step.task_id] = (before,) if step.inputs is None else step.inputs
            unknown = set(found[step.task_id]) - {SOURCE, *found} | set(found[step.task_id]) & {step.task_id}
            if unknown:
                raise ValueError(f"step {step.task_id} reads {sorted(unknown)}, which no earlier step writes")
            before = step.task_id
        return found

    def unsafe_steps(self) -> list[str]:
        return [s.task_id for s in self.steps if not s.replay_safe]


@dataclass
class RunResult:
    """Where one run's step tables and cells are."""

    spark: SparkSession
    pipeline: Pipeline
    run_id: str
    bundle_version: str
    out_dir: str
    store: str | None
    schemas: dict = field(default_factory=dict)
    changes_only: bool = False

    def output(self, task_id: str) -> DataFrame:
        """A step's written table (its schema is kept, so an empty table reads too)."""
        reader = self.spark.read
        if task_id in self.schemas:
            reader = reader.schema(self.schemas[task_id])
        return reader.parquet(f"{self.out_dir}/{task_id}")

    @property
    def final(self) -> DataFrame:
        return self.output(self.pipeline.steps[-1].task_id)

    def cells(self) -> DataFrame:
        """The run's cells in the store (pruned to this dag and run)."""
        if self.store is None:
            raise ValueError("this run was not captured")
        cells = restore(self.spark, self.store) if self.changes_only else read_store(self.spark, self.store)
        return cells.where(
            (F.col("dag_id") == self.pipeline.dag_id) & (F.col("run_id") == self.run_id)
        )


def _checked_cap(cap: int | None) -> int | None:
    """The cap as given; anything but ``None`` or a whole number from 1 is an error."""
    if cap is not None and (isinstance(cap, bool) or not isinstance(cap, int) or cap < 1):
        raise ValueError(f"a capture cap is None or a whole number from 1, not {cap!r}")
    return cap


def _now_text(offset_us: int) -> str:
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(microseconds=offset_us)
    return at.isoformat(sep=" ")


def run_pipeline(
    spark: SparkSession,
    pipeline: Pipeline,
    tables: Tables,
    out_dir: str,
    *,
    scope: str | None = ALL,
    run_id: str | None = None,
    bundle_version: str = "dev",
    store: str | None = None,
    cap: int | None = None,
    strict_capture: bool = False,
    changes_only: bool = False,
) -> RunResult:
    """Run every step, write its table, and capture it into ``store`` if given.

    With ``changes_only`` the store is one of changes: it holds the cells that differ from the
    step side before, and reads back as the whole capture.

    ``cap`` keeps the capture to that many records; ``None`` captures every record. A
    capture that fails is logged and leaves the job's own result as it is, unless
    ``strict_capture`` asks for the error.
    """
    run_id = run_id or f"manual__{uuid.uuid4().hex[:12]}"
    cap = _checked_cap(cap)
    inputs = pipeline.inputs()
    source = apply_scope(tables[pipeline.source], scope)
    result = RunResult(spark, pipeline, run_id, bundle_version, out_dir, store, changes_only=changes_only)
    for step in pipeline.steps:
        read = [source if name == SOURCE else result.output(name) for name in inputs[step.task_id]]
        out = step.fn(*read, tables)
        out.write.mode("overwrite").parquet(f"{out_dir}/{step.task_id}")
        result.schemas[step.task_id] = out.schema
    if store is not None:
        try:
            capture_run(result, cap)
        except Exception:
            if strict_capture:
                raise
            LOG.warning("run %s of %s was not captured", run_id, pipeline.dag_id, exc_info=True)
    return result


def capture_frame(
    df: DataFrame,
    key: str | None,
    store: str,
    *,
    dag_id: str,
    run_id: str,
    task_id: str,
    bundle_version: str = "dev",
    direction: str = "out",
) -> str:
    """Capture one relation as one step side: flatten, label, write its store slice.

    Returns the capture id of the written batch. A rerun with the same labels
    replaces the slice.
    """
    capture_id = str(uuid.uuid4())
    cells = label_cells(
        flatten_cells(df, key),
        dag_id=dag_id,
        run_id=run_id,
        bundle_version=bundle_version,
        task_id=task_id,
        direction=direction,
        record_key_field=key,
        capture_id=capture_id,
        captured_at=F.lit(_now_text(0)).cast("timestamp_ntz"),
    )
    write_cells(cells, store, [(dag_id, run_id, task_id, direction)])
    return capture_id


#: Caps up to this many keys filter with an IN list (pushed to the parquet scan);
#: larger caps semi-join the key list instead.
IN_LIST_KEYS = 10_000


def capped_keys(first: DataFrame, key: str, cap: int) -> DataFrame:
    """The ``cap`` smallest non-null keys of the first step (a bounded top-n)."""
    return first.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(cap)


def capture_run(result: RunResult, cap: int | None) -> None:
    """Write the in and out cells of every step of a finished run into its store.

    A step's output is rendered and written once; each of its rows names the step's ``out`` side
    and the ``in`` side of the steps that read it first (each with its own capture id
    and time), and reads back as the cells of all these sides. The largest key
    group of every step is measured in one job, and the rows of all steps are
    written by one job.
    """
    spark, p = result.spark, result.pipeline
    outputs = [result.output(step.task_id) for step in p.steps]
    keys = [p.key if p.key in out.columns else None for out in outputs]
    if cap:
        kept = capped_keys(outputs[0], p.key, cap)
        values = [r[0] for r in kept.collect()] if cap <= IN_LIST_KEYS else None
        for i, (out, key) in enumerate(zip(outputs, keys)):
            if key is None:
                outputs[i] = out.where(F.lit(False))
            elif values is not None:
                outputs[i] = out.where(F.col(key).isin(values))
            else:
                outputs[i] = out.join(kept, key, "left_semi")
    # A table without the key is one record with a null key.
    stats = group_stats([out.select(F.col(key) if key else F.lit(None).alias(p.key)) for out, key in zip(outputs, keys)], p.key)
    first_input = {task: read[0] for task, read in p.inputs().items() if read}
    batches = []
    listed = []
    for i, (step, out, key) in enumerate(zip(p.steps, outputs, keys)):
        sides = [(step.task_id, "out", str(uuid.uuid4()), _now_text(2 * i))]
        for j, reader in enumerate(p.steps):
            if first_input.get(reader.task_id) == step.task_id:
                sides.append((reader.task_id, "in", str(uuid.uuid4()), _now_text(2 * j - 1)))
        labels = F.array(
            *[
                F.struct(
                    F.lit(task).alias("task_id"),
                    F.lit(direction).alias("direction"),
                    F.lit(capture_id).alias("capture_id"),
                    F.lit(at).cast("timestamp_ntz").alias("captured_at"),
                )
                for task, direction, capture_id, at in sides
            ]
        )
        shared = {"bundle_version": F.lit(result.bundle_version), "record_key_field": F.lit(key).cast("string"), "sides": labels}
        rows = keyed_rows(out, key, stats=stats[i]).withColumns(shared)
        batches.append(rows.select(F.struct(*ROW_COLUMNS).alias("captured")))
        places = {name: place for place, name in enumerate(out.columns)}
        listed += [(*side, key, places) for side in sides]
    rows = batches[0]
    for b in batches[1:]:
        rows = rows.unionByName(b)
    if result.changes_only:
        labelled = rows.select(F.lit(p.dag_id).alias("dag_id"), F.lit(result.run_id).alias("run_id"), "captured")
        write_changes(row_cells(labelled), result.store, _ordered_sides(result, listed))
    else:
        # Sides that an earlier capture of the run filled and this one leaves without rows go too.
        write_run(rows, result.store, (p.dag_id, result.run_id), [step.task_id for step in p.steps])
    if any(step.inputs is not None for step in p.steps):
        read = {task: [None if name == SOURCE else name for name in names] for task, names in p.inputs().items()}
        write_inputs(spark, result.store, p.dag_id, result.run_id, read)


def _ordered_sides(result: RunResult, listed: list[tuple]) -> DataFrame:
    """The sides of one run, in the order they were captured, as a change store lists them."""
    rows = [
        (place, task, direction, capture_id, dt.datetime.fromisoformat(at), result.bundle_version, key, fields,
         result.pipeline.dag_id, result.run_id)
        for place, (task, direction, capture_id, at, key, fields) in enumerate(sorted(listed, key=lambda side: side[3]), 1)
    ]
    return result.spark.createDataFrame(rows, SIDES_SCHEMA)
