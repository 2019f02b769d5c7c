"""Trace operators against their reference SQL on the capture store tables."""

from __future__ import annotations

import pytest

from rowtrail.operators import trace, trace_sql
from rowtrail.operators.history import final_value_origin, run_divergence
from rowtrail.sources import tables
from rowtrail.sources.tables import read_captures
from tests.compare import assert_same

CASES = [
    (trace.shape_strip, trace_sql.SHAPE_STRIP_SQL),
    (trace.changed_fields, trace_sql.CHANGED_FIELDS_SQL),
    (trace.row_counts, trace_sql.ROW_COUNTS_SQL),
    (trace.breaks, trace_sql.BREAKS_SQL),
    (trace.final_values, trace_sql.FINAL_VALUES_SQL),
    (trace.dropped_records, trace_sql.DROPPED_RECORDS_SQL),
    (trace.fanout_by_task, trace_sql.FANOUT_BY_TASK_SQL),
    (trace.field_change_summary, trace_sql.FIELD_CHANGE_SUMMARY_SQL),
    (trace.trace_verdict, trace_sql.TRACE_VERDICT_SQL),
    (trace.fanout_report, trace_sql.FANOUT_REPORT_SQL),
    (trace.run_shape_summary, trace_sql.RUN_SHAPE_SUMMARY_SQL),
    (trace.task_order, trace_sql.TASK_ORDER_SQL),
]


@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, op, sql):
    base = request.getfixturevalue(folder)
    assert assert_same(op(read_captures(spark, base)), base, sql) > 0


@pytest.mark.parametrize(
    "query", [trace.trace_doc, trace.final_values, trace.shape_strip, trace.rebuild_rows, final_value_origin]
)
def test_cells_are_shuffled_once_by_record(spark, tiny, query):
    plan = query(read_captures(spark, tiny))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "record_key" in line]
    assert len(shuffles) == 1


def test_runs_of_a_record_meet_after_one_shuffle_of_the_cells(spark, tiny):
    plan = run_divergence(read_captures(spark, tiny))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "record_key" in line]
    assert len(shuffles) == 2  # the cells by record and run, then one row for each by record


def test_captures_are_read_in_small_parts(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "CAPTURE_SCAN_BYTES", 50_000, raising=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    captures = read_captures(spark, sf001)
    assert captures.rdd.getNumPartitions() > 4
    # The caller's session is left as it was, and the table is one of its own.
    assert captures.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
