"""Trace every record of every captured run in one plan.

The capture store holds one cell per field of every captured row. The reading
rules shared by every trace operator:

* Cells with a null ``record_key`` are ignored; keys compare as exact text.
* A *side* is the cells of one (dag_id, run_id, record_key, task_id, direction).
  Its rows are its distinct ``row_ordinal`` values, its fields its distinct
  ``field_name`` values. When a step was captured more than once (a retry), the
  value of a (row, field) comes from the cell with the latest ``captured_at``,
  then the greatest ``capture_id``.
* Tasks of a run are ordered by their earliest ``captured_at``, then ``task_id``;
  ``task_pos`` is the 1-based place. A record's tasks are those where it has any
  cell.
* ``rows_out`` is the out side's row count (0 if none); ``rows_in`` is the in
  side's row count if it has rows, else the previous record task's ``rows_out`` if
  above 0, else null. A task *fans out* the record when ``rows_out > rows_in``.

Plan shape: cells are shuffled once, by record. Rows, sides, record tasks and the
per-record look-back to the previous task (a ``lag`` window) are then all put together
where the record's cells are; the order of the tasks is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.operators.joins import dimension

RUN = ["dag_id", "run_id"]
RECORD = ["dag_id", "run_id", "record_key"]
RECORD_TASK = ["dag_id", "run_id", "record_key", "task_id"]
SIDE = ["dag_id", "run_id", "record_key", "task_id", "direction"]

#: Cells that one task puts together to records.
CELLS_PER_TASK = 250_000


def _latest() -> Column:
    """Ordering key of a cell's write: later capture first, then greater capture id."""
    return F.struct(F.col("captured_at"), F.col("capture_id"))


def _empty() -> Column:
    return F.array().cast("array<string>")


def sort_by_field(items: Column, field: str) -> Column:
    """Sort an array of structs by one orderable field (structs holding maps are not)."""
    return F.array_sort(
        items,
        lambda a, b: F.when(a[field] < b[field], -1).when(a[field] > b[field], 1).otherwise(0),
    )


def keyed_cells(captures: DataFrame) -> DataFrame:
    """Cells that belong to a record (null keys dropped)."""
    return captures.where(F.col("record_key").isNotNull())


def task_order(captures: DataFrame) -> DataFrame:
    """(dag_id, run_id, task_id, first_seen, task_pos) for every task of every run.

    Grouping is by the task, so the per-run window that ranks tasks sees only a
    handful of rows.
    """
    firsts = captures.groupBy("dag_id", "run_id", "task_id").agg(
        F.min("captured_at").alias("first_seen")
    )
    w = Window.partitionBy(*RUN).orderBy(F.col("first_seen").asc_nulls_last(), "task_id")
    return firsts.withColumn("task_pos", F.row_number().over(w).cast("int"))


def with_task_pos(records: DataFrame, order: DataFrame) -> DataFrame:
    """``records`` with the ``task_pos`` of a :func:`task_order` table.

    That table has a row for each task of each run. Up to a bound on its rows it is broadcast,
    so that the records stay where they are.
    """
    return records.join(dimension(order.drop("first_seen")), ["dag_id", "run_id", "task_id"])


def deal(cells: DataFrame, *keys: str) -> DataFrame:
    """``cells`` partitioned by ``keys``, counted first to give each task what it can sort in memory."""
    tasks = max(cells.count() // CELLS_PER_TASK, cells.sparkSession.sparkContext.defaultParallelism)
    return cells.repartition(tasks, *keys)


def by_record(cells: DataFrame, *columns: str) -> DataFrame:
    """The SIDE columns and ``columns`` of ``cells``, with all cells of a record in one partition.

    Every later grouping by record, side or row then needs no shuffle of its own. Cells are
    sent as they are read: nearly each is different, so combining them first would only sort
    all of them. The columns that tell cells of one row apart stand last, which lets the
    shuffle compress the rest.
    """
    return deal(cells.select(*SIDE, *columns), *RECORD)


def side_shapes(cells: DataFrame) -> DataFrame:
    """One row per side: its row count and its sorted distinct fields."""
    return by_record(cells, "row_ordinal", "field_name").groupBy(*SIDE).agg(
        F.count_distinct("row_ordinal").cast("int").alias("n_rows"),
        F.array_sort(F.collect_set("field_name")).alias("fields"),
    )


def captured_rows(cells: DataFrame) -> DataFrame:
    """One row per captured row of a side, with its fields in field order.

    ``entries`` holds (field_pos, field_name, value), each value from the latest cell of
    its position; ``first_cell`` holds the time and code version of the earliest cell.
    """
    cells = by_record(
        cells, "capture_id", "bundle_version", "captured_at", "row_ordinal", "field_pos", "field_name", "value"
    )
    positions = cells.groupBy(*SIDE, "row_ordinal", "field_name").agg(
        F.max_by("value", _latest()).alias("value"),
        F.min("field_pos").alias("field_pos"),
        F.min(F.struct("captured_at", "bundle_version")).alias("first_cell"),
    )
    return positions.groupBy(*SIDE, "row_ordinal").agg(
        F.array_sort(F.collect_list(F.struct("field_pos", "field_name", "value"))).alias("entries"),
        F.min("first_cell").alias("first_cell"),
    )


def _names(entries: Column | str) -> Column:
    return F.transform(entries, lambda e: e["field_name"])


def _as_map(entries: Column | str) -> Column:
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["field_name"], e["value"])))


def _shapes(cells: DataFrame) -> DataFrame:
    """Row counts and fields of both sides of every record task."""
    is_out, is_in = F.col("direction") == "out", F.col("direction") == "in"
    # A record task has at most one side per direction; collect_list keeps this a
    # hash-based aggregation (a first() over arrays would force a sort).
    return (
        side_shapes(cells)
        .groupBy(*RECORD_TASK)
        .agg(
            F.max(F.when(is_out, F.col("n_rows"))).alias("_out_rows"),
            F.max(F.when(is_in, F.col("n_rows"))).alias("_in_rows"),
            F.flatten(F.collect_list(F.when(is_out, F.col("fields")))).alias("out_fields"),
            F.flatten(F.collect_list(F.when(is_in, F.col("fields")))).alias("_in_fields"),
        )
    )


def _shapes_with_rows(cells: DataFrame, rows: bool) -> DataFrame:
    """The same shapes with each task's first out row; with ``rows`` all its out rows."""
    is_out, is_in = F.col("direction") == "out", F.col("direction") == "in"

    def fields(side: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(side, _names("entries"))))))

    row = F.when(is_out, F.struct("row_ordinal", "entries"))
    found = [
        F.count(F.when(is_out, 1)).cast("int").alias("_out_rows"),
        F.count(F.when(is_in, 1)).cast("int").alias("_in_rows"),
        fields(is_out).alias("out_fields"),
        fields(is_in).alias("_in_fields"),
        _as_map(F.min(row)["entries"]).alias("first_row"),
    ]
    if rows:
        found += [
            F.transform(F.array_sort(F.collect_list(row)), lambda r: r["entries"]).alias("rows"),
            F.min("first_cell").alias("first_cell"),
        ]
    return captured_rows(cells).groupBy(*RECORD_TASK).agg(*found)


def record_tasks(
    captures: DataFrame, values: bool = False, rows: bool = False, order: DataFrame | None = None
) -> DataFrame:
    """One row per record task with its shape; with ``values`` also its first rows.

    Columns: dag_id, run_id, record_key, task_id, task_pos, rows_in, rows_out,
    in_fields, out_fields, fields_added, fields_dropped, fans_out, is_last (the
    record's last task); with ``values``: first_row, prev_first_row, changed; with
    ``rows`` besides: rows (every out row as entries) and first_cell.

    ``order`` is a :func:`task_order` table. Without it the order comes from the keyed
    cells of ``captures``, so pass it when ``captures`` holds only some of a run's records.
    """
    cells = keyed_cells(captures)
    order = task_order(cells) if order is None else order
    values = values or rows
    shapes = _shapes_with_rows(cells, rows) if values else _shapes(cells)
    rt = with_task_pos(shapes, order)
    w = Window.partitionBy(*RECORD).orderBy("task_pos")
    rt = (
        rt.withColumn("rows_out", F.coalesce(F.col("_out_rows"), F.lit(0)).cast("int"))
        .withColumn("_prev_out", F.lag("rows_out").over(w))
        .withColumn("_prev_fields", F.coalesce(F.lag("out_fields").over(w), _empty()))
        .withColumn("is_last", F.lead("task_pos").over(w).isNull())
    )
    has_in = F.coalesce(F.col("_in_rows"), F.lit(0)) > 0
    rows_in = F.when(has_in, F.col("_in_rows")).when(F.col("_prev_out") > 0, F.col("_prev_out"))
    in_fields = F.when(has_in, F.col("_in_fields")).otherwise(F.col("_prev_fields"))
    rt = rt.withColumn("rows_in", rows_in.cast("int")).withColumn("in_fields", in_fields)
    some_in = F.size("in_fields") > 0
    rt = (
        rt.withColumn(
            "fields_added",
            F.when(some_in, F.array_sort(F.array_except("out_fields", "in_fields"))).otherwise(_empty()),
        )
        .withColumn(
            "fields_dropped",
            F.when(some_in, F.array_sort(F.array_except("in_fields", "out_fields"))).otherwise(_empty()),
        )
        .withColumn(
            "fans_out",
            F.col("rows_in").isNotNull() & (F.col("rows_out") > F.col("rows_in")),
        )
    )
    if values:
        rt = rt.withColumn("prev_first_row", F.lag("first_row").over(w)).withColumn(
            "changed",
            F.array_sort(
                F.filter(
                    "out_fields",
                    lambda f: F.array_contains("_prev_fields", f)
                    & ~F.try_element_at("first_row", f).eqNullSafe(
                        F.try_element_at("prev_first_row", f)
                    ),
                )
            ),
        )
    return rt.drop("_out_rows", "_in_rows", "_in_fields", "_prev_out", "_prev_fields")


def branch_shapes(captures: DataFrame, inputs: DataFrame) -> DataFrame:
    """What each step of branching runs did to each record, beside the step's real input.

    ``inputs`` (dag_id, run_id, task_id, place, input) says what every step read; runs that are
    not in it are left out. A step's input rows are the out rows of its first input, whenever
    that ran. A step that first reads the source, or nothing, has null ``rows_in``, adds and drops
    no field and does not fan out. One row for each record and step where the record has rows
    in the output or the first input.
    """
    task = [*RUN, "task_id"]
    first = inputs.where("place = 0 AND input IS NOT NULL").select(*task, "input")
    sides = side_shapes(keyed_cells(captures).where("direction = 'out'"))
    sides = sides.join(inputs.select(*RUN).distinct(), RUN, "left_semi")
    given = sides.select(
        *RECORD, F.col("task_id").alias("input"), F.col("n_rows").alias("_given"), F.col("fields").alias("_given_fields")
    ).join(first, [*RUN, "input"])
    own = sides.drop("direction").join(first.select(*task, F.lit(True).alias("_reads")), task, "left")
    # A record that the step added has no input row, yet the step has an input.
    reads = F.col("_given").isNotNull() | F.col("_reads").isNotNull()
    both = own.join(given.drop("input"), RECORD_TASK, "full").select(
        *RECORD_TASK,
        F.when(reads, F.coalesce("_given", F.lit(0))).cast("long").alias("rows_in"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("rows_out"),
        F.coalesce("fields", _empty()).alias("_out"),
        F.coalesce("_given_fields", _empty()).alias("_in"),
    )

    def only(a: str, b: str) -> Column:
        return F.when(F.col("rows_in").isNotNull(), F.array_sort(F.array_except(a, b))).otherwise(_empty())

    return both.select(
        *RECORD_TASK, "rows_in", "rows_out", only("_out", "_in").alias("fields_added"), only("_in", "_out").alias("fields_dropped"),
        F.coalesce(F.col("rows_out") > F.col("rows_in"), F.lit(False)).alias("fans_out"),
    )


# --- per record task ----------------------------------------------------------


def shape_strip(captures: DataFrame) -> DataFrame:
    """Rows in/out, fields added/dropped and fan-out of every record task.

    Tasks are in the order of :func:`task_order`, which counts cells without a key too.
    """
    return record_tasks(captures, order=task_order(captures)).select(
        *RECORD_TASK, "task_pos", "rows_in", "rows_out", "fields_added", "fields_dropped", "fans_out"
    )


def changed_fields(captures: DataFrame) -> DataFrame:
    """Fields whose first-row value differs from the previous record task's first row."""
    return record_tasks(captures, values=True).select(*RECORD_TASK, "task_pos", "changed")


def dropped_records(captures: DataFrame) -> DataFrame:
    """Record tasks the record entered and left with no rows."""
    return (
        record_tasks(captures)
        .where(F.col("rows_in").isNotNull() & (F.col("rows_out") == 0))
        .select(*RECORD_TASK, "rows_in")
    )


# --- per record ---------------------------------------------------------------


def record_summary(rt: DataFrame) -> DataFrame:
    """Per record of a :func:`record_tasks` table: tasks, row_counts and breaks in task order.

    A table with values also gives ``final_row``, the first out row of the last task.
    """
    steps = F.array_sort(F.collect_list(F.struct("task_pos", "task_id", "rows_out", "fans_out")))
    final = [F.max_by("first_row", "task_pos").alias("final_row")] if "first_row" in rt.columns else []
    return rt.groupBy(*RECORD).agg(steps.alias("_steps"), *final).select(
        *RECORD,
        F.transform("_steps", lambda s: s["task_id"]).alias("tasks"),
        F.transform("_steps", lambda s: s["rows_out"]).alias("row_counts"),
        F.transform(F.filter("_steps", lambda s: s["fans_out"]), lambda s: s["task_id"]).alias("breaks"),
        *(["final_row"] if final else []),
    )


def row_counts(captures: DataFrame) -> DataFrame:
    """Each record's out row counts across its tasks in task order (1, 1, 2, 2)."""
    return record_summary(record_tasks(captures)).select(*RECORD, "row_counts")


def breaks(captures: DataFrame) -> DataFrame:
    """Each record's fan-out tasks in task order (empty when it never fanned out)."""
    return record_summary(record_tasks(captures)).select(*RECORD, "breaks")


def trace_verdict(captures: DataFrame) -> DataFrame:
    """One sentence per record: where its row count went up, or that it never did."""
    s = record_summary(record_tasks(captures))
    counts = F.array_join(F.transform("row_counts", lambda c: c.cast("string")), " → ")
    verdict = F.when(
        F.size("breaks") > 0,
        F.concat(
            F.lit("Row count changed at "),
            F.array_join("breaks", ", "),
            F.lit(" ("),
            counts,
            F.lit("). One record went in; more than one came out."),
        ),
    ).otherwise(F.concat(F.lit("One row in, one row out, all the way through ("), counts, F.lit(").")))
    return s.select(*RECORD, verdict.alias("verdict"))


def trace_fields(captures: DataFrame) -> DataFrame:
    """Every field a record carried, in the order it first appeared in out cells."""
    cells = keyed_cells(captures)
    out_place = F.when(F.col("direction") == "out", F.struct("row_ordinal", "field_pos"))
    place = F.when(F.col("_at").isNotNull(), F.struct("task_pos", "_at", "field_name"))
    return (
        cells.groupBy(*RECORD_TASK, "field_name")
        .agg(F.min(out_place).alias("_at"))
        .join(task_order(cells), ["dag_id", "run_id", "task_id"])
        .groupBy(*RECORD, "field_name")
        .agg(F.min(place).alias("_first"))
        .groupBy(*RECORD)
        .agg(F.array_sort(F.collect_list("_first")).alias("_seen"))
        .select(*RECORD, _names("_seen").alias("fields"))
    )


def rebuild_rows(captures: DataFrame) -> DataFrame:
    """Every captured row of every record side as a field -> value map."""
    return captured_rows(keyed_cells(captures)).select(
        *SIDE, "row_ordinal", _as_map("entries").alias("fields")
    )


def trace_grid(captures: DataFrame) -> DataFrame:
    """Fields x tasks: each field's value in every out row of the task, and presence."""
    rt = record_tasks(captures, rows=True).select(
        *RECORD_TASK, "task_pos", F.explode("out_fields").alias("field_name"), F.transform("rows", _as_map).alias("_rows")
    )
    return rt.select(
        *RECORD,
        "field_name",
        "task_id",
        "task_pos",
        F.transform("_rows", lambda r: F.try_element_at(r, F.col("field_name"))).alias("values"),
        F.transform("_rows", lambda r: F.map_contains_key(r, F.col("field_name"))).alias("present"),
    )


def final_values(captures: DataFrame) -> DataFrame:
    """Field values of the first out row of each record's last task."""
    return (
        record_tasks(captures, values=True)
        .where("is_last")
        .select(*RECORD, F.explode("first_row").alias("field_name", "value"))
    )


def trace_doc(captures: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """The whole trace of every record as one nested row.

    ``order`` gives the tasks' order when ``captures`` holds only some records of a run.
    """
    task = F.struct(
        "task_id", "rows_in", "rows_out", "fields_added", "fields_dropped", "changed",
        F.transform("rows", _as_map).alias("rows"),
    )
    step = F.struct(
        "task_pos", "fans_out", task.alias("task"),
        F.array_distinct(F.flatten(F.transform("rows", _names))).alias("fields"),
    )
    return (
        record_tasks(captures, rows=True, order=order)
        .groupBy(*RECORD)
        .agg(sort_by_field(F.collect_list(step), "task_pos").alias("_steps"), F.min("first_cell").alias("_first"))
        .select(
            *RECORD,
            F.col("_first.bundle_version"),
            F.array_distinct(F.flatten(F.transform("_steps", lambda s: s["fields"]))).alias("fields"),
            F.transform("_steps", lambda s: s["task"]["rows_out"]).alias("row_counts"),
            F.transform(F.filter("_steps", lambda s: s["fans_out"]), lambda s: s["task"]["task_id"]).alias("breaks"),
            F.transform("_steps", lambda s: s["task"]).alias("tasks"),
        )
    )


def trace_record(captures: DataFrame, dag_id: str, run_id: str, record_key: str) -> DataFrame:
    """The :func:`trace_doc` row of one record in one run; always one row.

    Tasks are ordered by all cells of the run, not by this record's alone. A record that
    the run never captured has the bundle version 'unknown' and empty arrays.
    """
    run = captures.where((F.col("dag_id") == dag_id) & (F.col("run_id") == run_id))
    doc = trace_doc(run.where(F.col("record_key") == record_key), order=task_order(run))
    asked = captures.sparkSession.createDataFrame(
        [(dag_id, run_id, record_key)], "dag_id string, run_id string, record_key string"
    )
    absent = {"bundle_version": F.lit("unknown")}
    return asked.join(doc, RECORD, "left").select(
        *RECORD,
        *[
            F.coalesce(F.col(f.name), absent.get(f.name, F.array().cast(f.dataType))).alias(f.name)
            for f in doc.schema.fields
            if f.name not in RECORD
        ],
    )


def trace_json(docs: DataFrame) -> DataFrame:
    """Each trace document of :func:`trace_doc` as one JSON text (nulls kept)."""
    return docs.select(
        *RECORD,
        F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"}).alias("trace"),
    )


# --- per run and task ---------------------------------------------------------


def fanout_report(captures: DataFrame) -> DataFrame:
    """Every record that fanned out: row counts, breaking tasks and final totals."""
    s = record_summary(record_tasks(captures, values=True)).where(F.size("breaks") > 0)
    return s.select(
        *RECORD,
        "row_counts",
        "breaks",
        F.try_element_at("final_row", F.lit("total_discount_pct")).alias("total_discount_pct"),
        F.try_element_at("final_row", F.lit("line_total")).alias("line_total"),
    )


def fanout_by_task(captures: DataFrame) -> DataFrame:
    """Per task of every run, how many records fanned out there and which."""
    return (
        record_tasks(captures)
        .where(F.col("fans_out"))
        .groupBy("dag_id", "run_id", "task_id")
        .agg(
            F.count(F.lit(1)).alias("fanned_records"),
            F.array_sort(F.collect_list("record_key")).alias("record_keys"),
        )
    )


def field_change_summary(captures: DataFrame) -> DataFrame:
    """Per run, task and field, how many records had that field changed there."""
    return (
        record_tasks(captures, values=True)
        .select("dag_id", "run_id", "task_id", F.explode("changed").alias("field_name"))
        .groupBy("dag_id", "run_id", "task_id", "field_name")
        .agg(F.count(F.lit(1)).alias("records_changed"))
    )


def run_shape_summary(captures: DataFrame) -> DataFrame:
    """Per run and task: records seen, fanned out, dropped; fields added/removed."""
    rt = record_tasks(captures, order=task_order(captures))

    def union(c: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(c))))

    return rt.groupBy("dag_id", "run_id", "task_id").agg(
        F.min("task_pos").alias("task_pos"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("fans_out"), 1)).alias("fanned"),
        F.count(F.when(F.col("rows_in").isNotNull() & (F.col("rows_out") == 0), 1)).alias("dropped"),
        union("fields_added").alias("fields_added"),
        union("fields_dropped").alias("fields_dropped"),
    )
