"""The capture store: a parquet table of cells, partitioned by run.

Layout: ``<store>/dag_id=.../run_id=.../part-*.parquet``. Partitioning by (dag_id, run_id)
makes every per-run question a directory listing plus a scan of that run only. A run of usual
size is one file: a folder for each of its step sides would cost several times as many small
files. Re-capturing a step (a retry, a rerun) writes its run's folder anew with Spark's dynamic
partition overwrite: the step's new cells and those of all other steps.

The capture of a whole run is written by row, not by cell: one ``captured`` value holds a row's
fields and the step sides that it belongs to, so that nothing is written again for every cell. A
store with such files has an empty folder ``_rows``; :func:`read_store` gives cells for all files.

A store that has a folder for each step side reads the same, but takes further captures only
after :func:`write_store` has written it anew.

Older stores may lack later-added columns (``record_key_field``, ``field_pos``)
or hold columns in another physical order. Reads merge file schemas and select by
column name, so such files read as one store with nulls where a column is missing.

Many runs may have been captured together (``plans.batch_replay``). What they share is kept
once, in a folder beside the store, and each reads back as a run of its own.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtrail.operators.joins import dimension
from rowtrail.sources.tables import CAPTURE_SCHEMA

STORE_PARTITIONS = ["dag_id", "run_id"]
STEP_SIDE = [*STORE_PARTITIONS, "task_id", "direction"]

_SIDE_SCHEMA = (
    T.StructType()
    .add("task_id", "string")
    .add("direction", "string")
    .add("capture_id", "string")
    .add("captured_at", T.TimestampNTZType())
)
_FIELD_SCHEMA = T.StructType().add("field_name", "string").add("field_pos", "integer").add("value", "string")
#: What the files that hold a run by row keep of a row, in their column ``captured``.
ROW_SCHEMA = (
    T.StructType()
    .add("bundle_version", "string")
    .add("record_key", "string")
    .add("record_key_field", "string")
    .add("row_ordinal", "integer")
    .add("sides", T.ArrayType(_SIDE_SCHEMA))
    .add("fields", T.ArrayType(_FIELD_SCHEMA))
)
ROW_COLUMNS = ROW_SCHEMA.names


def conform(df: DataFrame) -> DataFrame:
    """Columns of the capture schema by name, in schema order; missing ones null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in CAPTURE_SCHEMA.fields
        ]
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All cells of a store, old and new files alike, matched by column name.

    The read uses the declared capture schema, so files written before a column
    existed read that column as null, columns are matched by name whatever their
    physical order, and a store with no files yet (or no folder) reads as empty.
    """
    found = spark.createDataFrame([], CAPTURE_SCHEMA)
    if exists(spark, path):
        found = _stored(spark, path)
    return found.unionByName(read_shared(spark, path)) if exists(spark, f"{path}-shared") else found


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The cells of all files in the store's folder, those written by row included."""
    if not exists(spark, f"{path}/_rows"):
        return conform(spark.read.schema(CAPTURE_SCHEMA).parquet(path))
    schema = T.StructType([*CAPTURE_SCHEMA.fields, T.StructField("captured", ROW_SCHEMA)])
    files = spark.read.schema(schema).parquet(path)
    cells = files.where("captured.row_ordinal IS NULL")
    return conform(cells).unionByName(row_cells(files.where("captured.row_ordinal IS NOT NULL")))


def row_cells(rows: DataFrame) -> DataFrame:
    """The cells of ``rows`` (dag_id, run_id, captured): one for each field and step side."""
    sides = rows.select(*STORE_PARTITIONS, "captured.*").select("*", F.inline("sides"))
    return conform(sides.select("*", F.inline("fields")))


def write_shared(path: str, records: DataFrame, groups: DataFrame) -> None:
    """Say which runs share a capture that was written to the store ``<path>-shared/cells``.

    ``records`` (shared_run, record_key, list_a, list_b) names the group of runs that hold each
    record of the captured run, and ``groups`` (shared_run, list_a, list_b, run_id) their ids.
    """
    records.write.mode("append").parquet(f"{path}-shared/records")
    groups.write.mode("append").parquet(f"{path}-shared/groups")


def read_shared(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """Cells of the runs that were captured together, each under its own run id.

    Runs times records can be far more than the cells kept. ``wanted`` (run_id, record_key)
    names the records to read, and no others are then put together.
    """
    if not exists(spark, f"{path}-shared/groups"):
        return spark.createDataFrame([], CAPTURE_SCHEMA)
    groups, on = spark.read.parquet(f"{path}-shared/groups"), ["shared_run", "list_a", "list_b"]
    if wanted is not None:
        groups, on = groups.join(wanted.select("run_id", "record_key"), "run_id"), [*on, "record_key"]
    records = spark.read.parquet(f"{path}-shared/records").join(groups, on)
    records = records.select("shared_run", "run_id", F.col("record_key").alias("_key"))
    cells = read_store(spark, f"{path}-shared/cells").withColumnRenamed("run_id", "_run")
    own = (F.col("_run") == F.col("shared_run")) & F.col("record_key").eqNullSafe(F.col("_key"))
    return conform(cells.join(records, own).withColumn("capture_id", F.md5(F.concat_ws("/", "capture_id", "run_id"))))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _any_of(names: list[str], values: set[tuple]) -> Column:
    """Whether the columns ``names`` have one of ``values``; an empty folder label reads back as null."""

    def equal(name: str, value: str | None) -> Column:
        return F.col(name).eqNullSafe(F.lit((value or None) if name in STORE_PARTITIONS else value))

    return reduce(or_, [reduce(and_, [equal(n, v) for n, v in zip(names, row)]) for row in sorted(values, key=str)])


def write_cells(cells: DataFrame, path: str, sides: list[tuple[str, str, str, str]] | None = None) -> None:
    """Write cells into the store; each (dag, run, task, direction) slice written replaces the old one.

    ``sides`` lists the slices to replace where the caller knows them, also such as have no
    cells any more; by default they are those of ``cells``. All others stay as they are. This is for the
    slices of a few runs: :func:`write_store` writes whole stores.
    """
    spark, cells = cells.sparkSession, conform(cells)
    if exists(spark, path):
        given = sides is not None
        sides = sides if given else [tuple(r) for r in cells.select(*STEP_SIDE).distinct().collect()]
        if not sides:
            return
        runs = {side[:2] for side in sides}
        stored = _stored(spark, path).where(_any_of(STORE_PARTITIONS, runs))
        if not stored.isEmpty():
            kept = stored.where(~_any_of(STEP_SIDE, set(sides)))
            if not kept.isEmpty():
                cells = cells.unionByName(kept)
            elif given and cells.isEmpty():
                for run in runs:
                    _clear_run(spark, path, run)
                return
    writer = cells.write.partitionBy(*STORE_PARTITIONS)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def write_run(rows: DataFrame, path: str, run: tuple[str, str], tasks: list[str]) -> None:
    """Write the ``captured`` rows of one run into the store, in place of all earlier sides of ``tasks``.

    A run that the store already knows is written by cell, together with its other steps.
    """
    spark = rows.sparkSession
    if exists(spark, path) and not _stored(spark, path).where(_any_of(STORE_PARTITIONS, {run})).isEmpty():
        dag_id, run_id = run
        cells = row_cells(rows.select(F.lit(dag_id).alias("dag_id"), F.lit(run_id).alias("run_id"), "captured"))
        return write_cells(cells, path, [(*run, task, direction) for task in tasks for direction in ("in", "out")])
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_rows")
    to_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(to_path)
    rows.write.mode("overwrite").parquet(_run_folder(spark, path, run))


def _run_folder(spark: SparkSession, path: str, run: tuple[str, str]) -> str:
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join([path, *(f"{name}={escape(value)}" for name, value in zip(STORE_PARTITIONS, run))])


def _clear_run(spark: SparkSession, path: str, run: tuple[str, str]) -> None:
    """Replace the cells of one run by none."""
    none = spark.createDataFrame([], CAPTURE_SCHEMA).drop(*STORE_PARTITIONS)
    none.write.mode("overwrite").parquet(_run_folder(spark, path, run))


INPUTS_SCHEMA = "task_id string, place int, input string, dag_id string, run_id string"


def write_inputs(spark: SparkSession, path: str, dag_id: str, run_id: str, inputs: dict[str, list[str | None]]) -> None:
    """Keep what each step of a branching run read, in a table beside the store."""
    rows = [(task, place, name, dag_id, run_id) for task, read in inputs.items() for place, name in enumerate(read)]
    writer = spark.createDataFrame(rows, INPUTS_SCHEMA).coalesce(1).write.partitionBy("dag_id", "run_id")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{path}-inputs")


def read_inputs(spark: SparkSession, path: str) -> DataFrame:
    """(dag_id, run_id, task_id, place, input) of the branching runs of a store.

    ``place`` counts a step's inputs from 0; a null input is the source.
    """
    if not exists(spark, f"{path}-inputs"):
        return spark.createDataFrame([], INPUTS_SCHEMA)
    return spark.read.schema(INPUTS_SCHEMA).parquet(f"{path}-inputs")


def write_store(cells: DataFrame, path: str) -> None:
    """Write a whole new store at ``path``, which must not exist yet.

    A rebalance on the run groups each run's rows into few files; adaptive execution still
    splits a run that is too big for one task. The store is written beside ``path`` and renamed
    when complete, so readers never see part of it.
    """
    spark = cells.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    unfinished = f"{path}.unfinished-{uuid.uuid4().hex[:8]}"
    (
        conform(cells)
        .hint("rebalance", *STORE_PARTITIONS)
        .sortWithinPartitions(*STEP_SIDE, "record_key")
        .write.partitionBy(*STORE_PARTITIONS)
        .parquet(unfinished)
    )
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(to_path(unfinished), to_path(path)):
        raise OSError(f"could not rename {unfinished} to {path}")


def compact(captures: DataFrame) -> DataFrame:
    """Keep each step side's latest capture batch only, and each identical row once.

    A batch is the cells of one (dag_id, run_id, task_id, direction, capture_id);
    per step side the batch with the latest ``captured_at`` (then greatest
    ``capture_id``) wins and older batches of retried steps are dropped whole. The
    batch table is one row per batch, tiny next to the cells it selects.
    Up to a bound on its rows it is broadcast, so that the cells stay where they are.
    """
    batches = captures.groupBy(*STEP_SIDE, "capture_id").agg(F.max("captured_at").alias("_at"))
    winners = batches.groupBy(*STEP_SIDE).agg(
        F.max(F.struct("_at", "capture_id"))["capture_id"].alias("capture_id")
    )
    on = [captures[c].eqNullSafe(winners[c]) for c in [*STEP_SIDE, "capture_id"]]
    kept = captures.join(dimension(winners), on, "left_semi")
    return kept.dropDuplicates()
