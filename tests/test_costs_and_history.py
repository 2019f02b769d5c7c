"""Costs of tracing, origins of values and divergence of runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowtrail.operators import costs, history, trace
from rowtrail.operators.costs_sql import REPLAY_COST_SQL, STEP_COST_PER_RUN_SQL
from rowtrail.operators.history_sql import FINAL_VALUE_ORIGIN_SQL
from rowtrail.sources.tables import CAPTURE_SCHEMA, read_captures, read_table
from tests.compare import assert_same


def cells(spark, rows):
    """Cells from (run, task, minute, direction, key, ordinal, field, value)."""
    start = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [
            (f"{run}-{task}-{side}", "dag", run, "v1", task, side, key, "id", ordinal, field, value,
             start + dt.timedelta(minutes=minute), ord(field[0]))
            for run, task, minute, side, key, ordinal, field, value in rows
        ],
        CAPTURE_SCHEMA,
    )


def test_costs_match_sql(spark, odd):
    timings, captures = read_table(spark, odd, "step_timings"), read_captures(spark, odd)
    assert assert_same(costs.step_cost_per_run(timings, captures), odd, STEP_COST_PER_RUN_SQL) > 0
    replays = read_table(spark, odd, "replays")
    assert assert_same(costs.replay_cost(replays, timings, captures), odd, REPLAY_COST_SQL) > 0


def test_final_value_origin_matches_sql(spark, odd):
    assert assert_same(history.final_value_origin(read_captures(spark, odd)), odd, FINAL_VALUE_ORIGIN_SQL) > 0


def test_value_that_changed_back_was_set_where_it_changed_back(spark):
    rows = [("r", f"t{i}", i, "out", "k", 0, "a", v) for i, v in enumerate(["1", "2", "1", "1"])]
    found = history.final_value_origin(cells(spark, rows)).first()
    assert (found.value, found.first_task, found.set_by) == ("1", "t0", "t2")


def divergence_by_hand(rows):
    """The same answer from plain dictionaries."""
    order = defaultdict(dict)  # run -> task -> first time
    seen = defaultdict(dict)  # (dag, key) -> run -> first time
    value = {}
    for r in sorted(rows, key=lambda r: (r.captured_at, r.capture_id)):
        order[r.dag_id, r.run_id].setdefault(r.task_id, r.captured_at)
        if r.record_key is not None:
            seen[r.dag_id, r.record_key].setdefault(r.run_id, r.captured_at)
            if r.direction == "out":
                value[r.dag_id, r.record_key, r.run_id, r.task_id, r.row_ordinal, r.field_name] = r.value
    outs = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
    for (dag, key, run, task, ordinal, field), v in value.items():
        outs[dag, key, run][task][ordinal][field] = v
    has = {(r.dag_id, r.record_key, r.run_id, r.task_id) for r in rows}
    found = set()
    for (dag, key), runs in seen.items():
        turns = sorted(runs, key=lambda run: (runs[run], run))
        for before, run in zip(turns, turns[1:]):
            tasks = []
            for one in (run, before):
                times = order[dag, one]
                in_order = sorted(times, key=lambda t: (times[t], t))
                tasks += [t for t in in_order if (dag, key, one, t) in has and t not in tasks]
            shape = whole = None
            for task in tasks:
                now, then = ([rows for _, rows in sorted(outs[dag, key, one][task].items())] for one in (run, before))
                fields = [set().union(*side) for side in (now, then)]
                if shape is None and (len(now) != len(then) or fields[0] != fields[1]):
                    shape = task
                if whole is None and now != then:
                    whole = task
            found.add((dag, key, run, before, shape, whole))
    return found


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_run_divergence_matches_brute_force(spark, request, folder):
    captures = read_captures(spark, request.getfixturevalue(folder))
    if folder == "odd":
        captures = captures.where(F.crc32("record_key") % 10 == 0)
    got = {tuple(r) for r in history.run_divergence(captures).collect()}
    assert got == divergence_by_hand(captures.collect()) and got


def test_null_absent_and_text_diverge(spark):
    out = [("r1", "t", 0, "out", "k", 0, "a", None), ("r1", "t", 0, "out", "k", 0, "b", "1")]
    again = [("r2", "t", 9, "out", "k", 0, "a", None), ("r2", "t", 9, "out", "k", 0, "b", "1")]
    assert history.run_divergence(cells(spark, out + again)).first()[4:] == (None, None)
    gone = history.run_divergence(cells(spark, out + again[1:])).first()
    assert (gone.shape_task, gone.value_task) == ("t", "t")
    said = history.run_divergence(cells(spark, out + [again[1], ("r2", "t", 9, "out", "k", 0, "a", "null")])).first()
    assert (said.shape_task, said.value_task) == (None, "t")


def test_trace_record_orders_tasks_by_the_whole_run(spark):
    rows = [
        ("r", "a", 5, "out", "k", 0, "x", "1"), ("r", "b", 3, "out", "k", 0, "x", "2"),
        ("r", "a", 1, "out", None, 0, "x", "0"), ("other", "b", 0, "out", "k", 0, "x", "9"),
    ]
    got = trace.trace_record(cells(spark, rows), "dag", "r", "k").first()
    assert [t.task_id for t in got.tasks] == ["a", "b"] and got.row_counts == [1, 1]
    assert got.tasks[1].changed == ["x"] and got.bundle_version == "v1"
    missing = trace.trace_record(cells(spark, rows), "dag", "r", "nobody").collect()
    assert [tuple(r)[3:] for r in missing] == [("unknown", [], [], [], [])]


def test_trace_record_is_the_trace_document_of_the_record(spark, tiny):
    captures = read_captures(spark, tiny)
    doc = trace.trace_doc(captures).orderBy("record_key", "run_id").first()
    assert trace.trace_record(captures, doc.dag_id, doc.run_id, doc.record_key).collect() == [doc]
