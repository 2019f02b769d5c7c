"""Ready-to-run jobs over a folder of tables: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the source tables and the capture store as
``<name>.parquet``. Jobs that write (pipeline runs, captures, replays, the
cleaned store, streams) write beneath a fresh folder of the session's shared
root (``workspace.new_folder``); they never write into ``base_dir``.

Jobs whose question needs a choice the tables do not fix (which run, which
record) take it as a keyword argument; without one, they pick from the data as
the job's docstring says.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.functions.render import render_columns
from rowtrail.functions.scope import ALL, apply_scope
from rowtrail.operators import audits, cells, costs, diff, history, reports, trace
from rowtrail.plans import batch_replay, desk, fanout, neutrality, orders, replay
from rowtrail.plans.pipeline import Pipeline, RunResult, capture_frame, run_pipeline
from rowtrail.sources import changes, run_index
from rowtrail.sources import store as capture_store
from rowtrail.sources.tables import SOURCE_TABLES, read_captures, read_table, table_path
from rowtrail.streaming import fanout_monitor, ingest
from rowtrail.workspace import new_folder


def _tables(spark: SparkSession, base_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def _cap(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, base_dir)


# --- trace operators over the capture store ----------------------------------


def shape_strip(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.shape_strip(_cap(spark, base_dir))


def changed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.changed_fields(_cap(spark, base_dir))


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.row_counts(_cap(spark, base_dir))


def breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.breaks(_cap(spark, base_dir))


def trace_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.trace_fields(_cap(spark, base_dir))


def rebuild_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.rebuild_rows(_cap(spark, base_dir))


def trace_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.trace_grid(_cap(spark, base_dir))


def final_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.final_values(_cap(spark, base_dir))


def trace_doc(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.trace_doc(_cap(spark, base_dir))


def trace_record(
    spark: SparkSession,
    base_dir: str,
    dag_id: str = "order_pricing",
    run_id: str | None = None,
    record_key: str | None = None,
) -> DataFrame:
    """The trace of one record in one run.

    By default the dag's run with the most records, and the record with the most rows there.
    """
    cap = _cap(spark, base_dir)
    if run_id is None:
        _, run_id = _largest_run(cap, dag_id)
    if record_key is None:
        top = reports.list_records(cap, dag_id, run_id, limit=1).first()
        record_key = top["record_key"] if top else None
    return trace.trace_record(cap, dag_id, run_id, record_key)


def final_value_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.final_value_origin(_cap(spark, base_dir))


def run_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.run_divergence(_cap(spark, base_dir))


def trace_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.trace_verdict(_cap(spark, base_dir))


def fanout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.fanout_report(_cap(spark, base_dir))


def fanout_by_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.fanout_by_task(_cap(spark, base_dir))


def dropped_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.dropped_records(_cap(spark, base_dir))


def field_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.field_change_summary(_cap(spark, base_dir))


def run_shape_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.run_shape_summary(_cap(spark, base_dir))


def task_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace.task_order(_cap(spark, base_dir))


# --- listings and audits of the store ----------------------------------------


def list_traces(
    spark: SparkSession, base_dir: str, filter: str | None = None, exact: bool = False, limit: int = 50
) -> DataFrame:
    return reports.list_traces(_cap(spark, base_dir), filter, exact, limit)


def _largest_run(captures: DataFrame, dag_id: str | None = None) -> tuple[str, str]:
    """(dag_id, run_id) of the run with the most distinct records (ties: newest, then greatest run id)."""
    runs = captures if dag_id is None else captures.where(F.col("dag_id") == dag_id)
    top = (
        runs.groupBy("dag_id", "run_id")
        .agg(F.count_distinct("record_key").alias("n"), F.min("captured_at").alias("t"))
        .orderBy(F.col("n").desc(), F.col("t").desc(), "dag_id", F.col("run_id").desc())
        .first()
    )
    return top["dag_id"], top["run_id"]


def list_records(
    spark: SparkSession,
    base_dir: str,
    dag_id: str | None = None,
    run_id: str | None = None,
    contains: str | None = None,
    limit: int = 200,
) -> DataFrame:
    """Records of one run; by default the order pricing run with the most records."""
    cap = _cap(spark, base_dir)
    if run_id is None:
        dag_id, run_id = _largest_run(cap, dag_id or "order_pricing")
    return reports.list_records(cap, dag_id, run_id, contains, limit)


def count_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.count_records(_cap(spark, base_dir))


def key_field(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.key_field(_cap(spark, base_dir))


def _hottest_record(captures: DataFrame, dag_id: str) -> str:
    """The dag's non-null record key captured in the most runs (ties: smallest key)."""
    top = (
        captures.where((F.col("dag_id") == dag_id) & F.col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(F.count_distinct("run_id").alias("n"))
        .orderBy(F.col("n").desc(), "record_key")
        .first()
    )
    return top["record_key"]


def runs_for_record(
    spark: SparkSession, base_dir: str, dag_id: str = "order_pricing", record_key: str | None = None
) -> DataFrame:
    """Runs holding one record; by default the record captured in the most runs."""
    cap = _cap(spark, base_dir)
    key = record_key if record_key is not None else _hottest_record(cap, dag_id)
    return reports.runs_for_record(cap, dag_id, key)


def other_runs(
    spark: SparkSession,
    base_dir: str,
    dag_id: str = "order_pricing",
    run_id: str | None = None,
    record_key: str | None = None,
) -> DataFrame:
    """Other runs of one record; by default the most-captured record of the largest run."""
    cap = _cap(spark, base_dir)
    key = record_key if record_key is not None else _hottest_record(cap, dag_id)
    if run_id is None:
        _, run_id = _largest_run(cap, dag_id)
    return reports.other_runs(cap, dag_id, run_id, key)


def captures_for(
    spark: SparkSession,
    base_dir: str,
    dag_id: str = "order_pricing",
    run_id: str | None = None,
    record_key: str | None = None,
) -> DataFrame:
    """Cells of one record in one run.

    By default the dag's most-captured record, in the run where that record has
    the most cells (ties: greatest run id).
    """
    cap = _cap(spark, base_dir)
    key = record_key if record_key is not None else _hottest_record(cap, dag_id)
    if run_id is None:
        run_id = (
            cap.where((F.col("dag_id") == dag_id) & (F.col("record_key") == key))
            .groupBy("run_id")
            .count()
            .orderBy(F.col("count").desc(), F.col("run_id").desc())
            .first()["run_id"]
        )
    return reports.captures_for(cap, dag_id, run_id, key)


def records_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.records_report(_cap(spark, base_dir))


def hot_records(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return reports.hot_records(_cap(spark, base_dir), k)


def key_text_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.key_text_drift(_cap(spark, base_dir))


def stale_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.stale_ordinals(_cap(spark, base_dir))


def approx_records_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_records_per_run(_cap(spark, base_dir))


def capture_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.capture_quality_audit(_cap(spark, base_dir))


def capture_volume_by_step(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.capture_volume_by_step(_cap(spark, base_dir))


def shared_keys_across_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.shared_keys_across_jobs(_cap(spark, base_dir))


def retried_step_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.retried_step_timeline(_cap(spark, base_dir))


def capture_store_compact(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Clean the store and write it to ``out``; return the written cells."""
    path = out or new_folder(spark, "compacted-store")
    capture_store.write_store(capture_store.compact(_cap(spark, base_dir)), path)
    return capture_store.read_store(spark, path)


# --- diffs between runs -------------------------------------------------------


def capture_change_log(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the capture table as a store of changes; every cell that differs from the side before."""
    path = out or new_folder(spark, "changes")
    changes.write_changes(_cap(spark, base_dir), path)
    return changes.read_changes(spark, path)


def _two_latest_runs(captures: DataFrame, dag_id: str) -> tuple[str, str]:
    """The dag's two runs with the most records, older first."""
    rows = (
        captures.where(F.col("dag_id") == dag_id)
        .groupBy("run_id")
        .agg(F.count_distinct("record_key").alias("n"), F.min("captured_at").alias("t"))
        .orderBy(F.col("n").desc(), F.col("t").desc(), "run_id")
        .limit(2)
        .collect()
    )
    a, b = sorted(rows, key=lambda r: (r["t"], r["run_id"]))
    return a["run_id"], b["run_id"]


def diff_runs(
    spark: SparkSession,
    base_dir: str,
    dag_id: str = "order_pricing",
    left_run: str | None = None,
    right_run: str | None = None,
) -> DataFrame:
    """Row-count diff of two runs; by default the dag's two largest runs, older left."""
    cap = _cap(spark, base_dir)
    if left_run is None or right_run is None:
        left_run, right_run = _two_latest_runs(cap, dag_id)
    return diff.diff_runs(cap, dag_id, left_run, right_run)


def diff_final(
    spark: SparkSession,
    base_dir: str,
    dag_id: str = "order_pricing",
    left_run: str | None = None,
    right_run: str | None = None,
) -> DataFrame:
    """Final-value diff of two runs; by default the dag's two largest runs, older left."""
    cap = _cap(spark, base_dir)
    if left_run is None or right_run is None:
        left_run, right_run = _two_latest_runs(cap, dag_id)
    return diff.diff_final(cap, dag_id, left_run, right_run)


def bundle_regression_scan(
    spark: SparkSession,
    base_dir: str,
    dag_id: str = "order_pricing",
    old_bundle: str | None = None,
    new_bundle: str | None = None,
) -> DataFrame:
    """Old vs new code version; by default the dag's smallest and greatest version labels."""
    cap = _cap(spark, base_dir)
    if old_bundle is None or new_bundle is None:
        b = cap.where(F.col("dag_id") == dag_id).agg(
            F.min("bundle_version").alias("lo"), F.max("bundle_version").alias("hi")
        ).first()
        old_bundle, new_bundle = b["lo"], b["hi"]
    return diff.bundle_regression_scan(cap, dag_id, old_bundle, new_bundle)


# --- capture of step outputs ---------------------------------------------------


def flatten_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders source captured as one step's output, key order_id.

    The cells are labelled and appended to a fresh capture store (partitioned by
    dag and run) and returned as read back from that store.
    """
    store = new_folder(spark, "flatten") + "/captures"
    run_id = f"manual__{uuid.uuid4().hex[:12]}"
    capture_frame(
        read_table(spark, base_dir, "shop_orders"), "order_id", store,
        dag_id="order_pricing", run_id=run_id, task_id="extract", bundle_version="current",
    )
    return capture_store.read_store(spark, store).where(F.col("run_id") == run_id).select(
        *cells.CELL_COLUMNS
    )


def sample_by_key(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return cells.sample_by_key(read_table(spark, base_dir, "shop_orders"), "order_id", n)


def sample_first_seen(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Every order of the first ``n`` customers to order, orders arriving by their id."""
    return cells.sample_first_seen(read_table(spark, base_dir, "shop_orders"), "customer_id", n, "order_id")


def capture_mixed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tickets and their events as one feed, captured by ticket: the ticket, then its events."""
    tickets = cells.carried_fields(
        read_table(spark, base_dir, "tickets"), "ticket_id", ["ticket_id", "priority", "opened_at", "channel"]
    )
    events = cells.carried_fields(
        read_table(spark, base_dir, "ticket_events"),
        "ticket_id",
        ["ticket_id", "event_id", "event_type", "occurred_on"],
    )
    feed = tickets.select("record_key", "carried", F.lit(0).alias("kind"), F.lit(None).alias("event_id")).unionByName(
        events.select("record_key", "carried", F.lit(1).alias("kind"), "event_id")
    )
    return cells.flatten_mixed(feed, [F.col("kind"), F.col("event_id").asc_nulls_first()])


def capture_unkeyed_capped(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return cells.capture_unkeyed(read_table(spark, base_dir, "tickets"), n)


def render_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pricing job's normalize step over the orders, each value as capture text."""
    src = read_table(spark, base_dir, "shop_orders")
    return render_columns(orders.normalize(orders.extract(src, {}), {}))


def scoped_extract(spark: SparkSession, base_dir: str, scope: str = ALL) -> DataFrame:
    return apply_scope(read_table(spark, base_dir, "tickets"), scope)


# --- the example jobs ---------------------------------------------------------


def _run(
    spark: SparkSession,
    base_dir: str,
    pipeline: Pipeline,
    scope: str,
    bundle_version: str,
    cap: int | None,
    capture: bool = True,
    strict: bool = False,
) -> RunResult:
    folder = new_folder(spark, pipeline.dag_id)
    return run_pipeline(
        spark,
        pipeline,
        _tables(spark, base_dir, pipeline.reads),
        f"{folder}/steps",
        scope=scope,
        bundle_version=bundle_version,
        store=f"{folder}/captures" if capture else None,
        cap=cap,
        strict_capture=strict,
    )


def order_pricing_run(spark: SparkSession, base_dir: str, scope: str = ALL, cap: int | None = 100) -> DataFrame:
    return _run(spark, base_dir, orders.ORDER_PRICING, scope, "current", cap).final


def order_pricing_v1_run(spark: SparkSession, base_dir: str, scope: str = ALL, cap: int | None = None) -> DataFrame:
    return _run(spark, base_dir, orders.ORDER_PRICING_V1, scope, "v1", cap).final


def desk_sla_flat_run(spark: SparkSession, base_dir: str, scope: str = ALL, cap: int | None = None) -> DataFrame:
    return _run(spark, base_dir, desk.DESK_SLA_FLAT, scope, "current", cap).final


def desk_sla_stepwise_run(spark: SparkSession, base_dir: str, scope: str = ALL, cap: int | None = None) -> DataFrame:
    return _run(spark, base_dir, desk.DESK_SLA_STEPWISE, scope, "current", cap).final


def desk_sla_single_join_run(
    spark: SparkSession, base_dir: str, scope: str = ALL, cap: int | None = None
) -> DataFrame:
    return _run(spark, base_dir, desk.DESK_SLA_SINGLE_JOIN, scope, "current", cap).final


def _run_cells(result: RunResult) -> DataFrame:
    return result.cells().select(
        "task_id", "direction", "record_key", "row_ordinal", "field_name", "field_pos", "value"
    )


def order_pricing_capture_cells(spark: SparkSession, base_dir: str, cap: int | None = None) -> DataFrame:
    """Every step side of a whole order pricing run as cells (uncapped by default)."""
    return _run_cells(_run(spark, base_dir, orders.ORDER_PRICING, ALL, "current", cap))


def desk_sla_stepwise_capture_cells(spark: SparkSession, base_dir: str, cap: int | None = None) -> DataFrame:
    """Every step side of a whole stepwise desk run as cells (uncapped by default)."""
    return _run_cells(_run(spark, base_dir, desk.DESK_SLA_STEPWISE, ALL, "current", cap))


def desk_branching_trace(spark: SparkSession, base_dir: str, scope: str = ALL) -> DataFrame:
    """What each step of the branching desk job did to every ticket, beside the step's own input."""
    result = _run(spark, base_dir, desk.DESK_BRANCHING, scope, "current", None, strict=True)
    shapes = trace.branch_shapes(result.cells(), capture_store.read_inputs(spark, result.store))
    return shapes.select(
        "record_key", "task_id", "rows_in", "rows_out", "fields_added", "fields_dropped", "fans_out"
    )


def order_pricing_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both pricing versions over all orders, captured apart; orders that differ."""
    folder = new_folder(spark, "pricing-versions")
    tables = _tables(spark, base_dir, orders.ORDER_PRICING.reads)
    kw = dict(scope=ALL, store=f"{folder}/captures")
    current = run_pipeline(
        spark, orders.ORDER_PRICING, tables, f"{folder}/current", bundle_version="current", cap=100, **kw
    )
    old = run_pipeline(spark, orders.ORDER_PRICING_V1, tables, f"{folder}/v1", bundle_version="v1", **kw)
    return fanout.pricing_version_diff(current.final, old.final)


def order_pricing_v1_fanout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _run(spark, base_dir, orders.ORDER_PRICING_V1, ALL, "v1", None, capture=False)
    return fanout.audit_run(result, read_table(spark, base_dir, "shop_orders"))


def desk_sla_stepwise_fanout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _run(spark, base_dir, desk.DESK_SLA_STEPWISE, ALL, "current", None, capture=False)
    return fanout.audit_run(result, read_table(spark, base_dir, "tickets"))


def source_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.source_fingerprint(_tables(spark, base_dir))


def duplicate_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_order_audit(read_table(spark, base_dir, "shop_orders"))


def promotion_overlap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.promotion_overlap_audit(read_table(spark, base_dir, "promotions"))


# --- replay -------------------------------------------------------------------


def replay_scoped(
    spark: SparkSession,
    base_dir: str,
    dag_id: str = "order_pricing",
    scope: str = ALL,
    bundle_version: str = "current",
    record_key: str | None = None,
) -> DataFrame:
    """Replay one job on a scope in scratch; returns the appended log row."""
    folder = new_folder(spark, "replay")
    return replay.replay(
        spark, _tables(spark, base_dir), dag_id, scope, bundle_version,
        scratch=f"{folder}/scratch", store=f"{folder}/captures", log_path=f"{folder}/replays",
        record_key=record_key,
    )


def replay_isolation_check(
    spark: SparkSession, base_dir: str, dag_id: str = "order_pricing", scope: str = ALL
) -> DataFrame:
    folder = new_folder(spark, "isolation")
    return replay.replay_isolation_check(
        spark, lambda: _tables(spark, base_dir), dag_id, scope,
        scratch=f"{folder}/scratch", store=f"{folder}/captures", log_path=f"{folder}/replays",
    )


def list_replays(
    spark: SparkSession, base_dir: str, filter: str | None = None, limit: int = 50
) -> DataFrame:
    return reports.list_replays(read_table(spark, base_dir, "replays"), filter, limit)


def replay_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay.replay_regression(_cap(spark, base_dir), read_table(spark, base_dir, "replay_expectations"))


def rerun_saved_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_folder(spark, "rerun")
    return replay.rerun_saved_replays(
        spark, _tables(spark, base_dir), read_table(spark, base_dir, "replays"), _cap(spark, base_dir),
        scratch=f"{folder}/scratch", store=f"{folder}/captures", log_path=f"{folder}/replays",
    )


def pricing_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the current pricing changes against the old one, for every saved order pricing scope."""
    tables = _tables(spark, base_dir, orders.ORDER_PRICING.reads)
    saved = read_table(spark, base_dir, "replays").where("dag_id = 'order_pricing'")
    valid = sorted(r["scope"] for r in replay.scope_preview(spark, saved, tables).where("valid").collect())
    return batch_replay.pricing_change_impact(spark, tables, valid, new_folder(spark, "pricing-impact"))


def replay_broken_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay every record that ever fanned out; say which ones the current code still breaks."""
    folder = new_folder(spark, "broken")
    return replay.replay_broken_records(
        spark, _tables(spark, base_dir), _cap(spark, base_dir),
        scratch=f"{folder}/scratch", store=f"{folder}/captures", log_path=f"{folder}/replays",
    )


def replay_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.replay_cost(
        read_table(spark, base_dir, "replays"), read_table(spark, base_dir, "step_timings"), _cap(spark, base_dir)
    )


def step_cost_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.step_cost_per_run(read_table(spark, base_dir, "step_timings"), _cap(spark, base_dir))


def capture_neutrality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every current job writes the same tables traced, untraced and when capture fails."""
    return neutrality.capture_neutrality_check(
        spark, replay.REGISTRY.values(), _tables(spark, base_dir), new_folder(spark, "neutrality")
    )


def scope_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay.scope_preview(
        spark, read_table(spark, base_dir, "replays"), _tables(spark, base_dir, ["shop_orders", "tickets"])
    )


# --- streams ------------------------------------------------------------------


def capture_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the capture table's files into a fresh store; return the cleaned store."""
    folder = new_folder(spark, "ingest")
    stream = ingest.read_cell_stream(spark, table_path(base_dir, "captures"))
    for q in ingest.start_ingest(stream, f"{folder}/store", f"{folder}/quarantine", f"{folder}/checkpoints"):
        q.awaitTermination()
    return ingest.ingested_store(spark, f"{folder}/store")


def fanout_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the capture table's files through the fan-out monitor; return its counts."""
    folder = new_folder(spark, "fanout-monitor")
    stream = ingest.read_cell_stream(spark, table_path(base_dir, "captures"))
    fanout_monitor.start_monitor(stream, f"{folder}/state", f"{folder}/checkpoint").awaitTermination()
    return fanout_monitor.current_counts(spark, f"{folder}/state")



def records_per_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different records that each code version captured, from an index of its runs."""
    folder = new_folder(spark, "run-index")
    run_index.add_captures(_cap(spark, base_dir), folder)
    return run_index.records_per_version(spark.read.parquet(folder))
