"""Run-vs-run diffs against reference SQL, and the version regression scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtrail.operators import diff, trace
from rowtrail.operators.trace_sql import two_run_diff_sql
from rowtrail.sources.tables import read_captures
from tests.compare import assert_same


def _two_runs(cap, dag):
    rows = (
        cap.where(F.col("dag_id") == dag)
        .groupBy("run_id")
        .agg(F.count("*").alias("n"), F.min("captured_at").alias("t"))
        .orderBy(F.col("n").desc(), "run_id")
        .limit(2)
        .collect()
    )
    return rows[0].run_id, rows[1].run_id


@pytest.mark.parametrize("dag", ["order_pricing", "desk_sla_stepwise"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_diffs_match_sql(spark, request, folder, dag):
    base = request.getfixturevalue(folder)
    cap = read_captures(spark, base)
    left, right = _two_runs(cap, dag)
    runs_sql, finals_sql = two_run_diff_sql(dag, left, right)
    assert assert_same(diff.diff_runs(cap, dag, left, right), base, runs_sql) > 0
    assert assert_same(diff.diff_final(cap, dag, left, right), base, finals_sql) > 0


def test_bundle_regression_scan_against_two_run_diffs(spark, sf001):
    cap = read_captures(spark, sf001)
    dag, old_b, new_b = "order_pricing", "2026.01.2", "2026.03.1"
    old_run = diff.latest_run_of_bundle(cap, dag, old_b)
    new_run = diff.latest_run_of_bundle(cap, dag, new_b)
    got = {r.record_key: r for r in diff.bundle_regression_scan(cap, dag, old_b, new_b).collect()}
    counts = {r.record_key: r for r in diff.diff_runs(cap, dag, old_run, new_run).collect()}
    finals = diff.diff_final(cap, dag, old_run, new_run).where("differs").collect()
    changed: dict = {}
    for r in finals:
        changed.setdefault(r.record_key, []).append(r.field_name)
    both = {k for k, r in counts.items() if r.left_row_counts and r.right_row_counts}
    want = {k for k in both if counts[k].row_counts_differ or k in changed}
    assert set(got) == want and len(want) > 0
    for k in want:
        assert got[k].changed_fields == sorted(changed.get(k, []))
        assert (got[k].old_run_id, got[k].new_run_id) == (old_run, new_run)


def test_nested_trace_agrees_with_flat_operators(spark, odd):
    cap = read_captures(spark, odd)
    doc = {(r.dag_id, r.run_id, r.record_key): r for r in trace.trace_doc(cap).collect()}
    counts = {(r.dag_id, r.run_id, r.record_key): r.row_counts for r in trace.row_counts(cap).collect()}
    fields = {(r.dag_id, r.run_id, r.record_key): r.fields for r in trace.trace_fields(cap).collect()}
    shapes = {}
    for r in trace.shape_strip(cap).collect():
        shapes.setdefault((r.dag_id, r.run_id, r.record_key), []).append(r)
    assert set(doc) == set(counts) == set(fields)
    for k, d in doc.items():
        assert d.row_counts == counts[k] and d.fields == fields[k]
        strip = sorted(shapes[k], key=lambda s: s.task_pos)
        assert [t.task_id for t in d.tasks] == [s.task_id for s in strip]
        assert [t.rows_out for t in d.tasks] == [len(t.rows) for t in d.tasks]


def test_grid_and_rebuilt_rows_agree(spark, odd):
    cap = read_captures(spark, odd)
    rows = {}
    for r in trace.rebuild_rows(cap).where("direction = 'out'").collect():
        rows.setdefault((r.dag_id, r.run_id, r.record_key, r.task_id), {})[r.row_ordinal] = r.fields
    for g in trace.trace_grid(cap).collect():
        by_ordinal = rows[(g.dag_id, g.run_id, g.record_key, g.task_id)]
        ordinals = sorted(by_ordinal)
        assert len(g.values) == len(ordinals) == len(g.present)
        for o, v, p in zip(ordinals, g.values, g.present):
            assert p == (g.field_name in by_ordinal[o])
            assert v == by_ordinal[o].get(g.field_name)
