"""The change store: what it holds, what it gives back, and how much it saves."""

from __future__ import annotations

import os

import pytest

from rowtrail import jobs
from rowtrail.operators import trace
from rowtrail.sources import changes
from rowtrail.sources.changes_sql import CAPTURE_CHANGE_LOG_SQL
from rowtrail.sources.tables import read_captures, read_table
from rowtrail.workspace import new_folder
from tests.compare import assert_same, spark_rows


def _bytes(path: str) -> int:
    path = path.removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


@pytest.mark.parametrize("folder", ["tiny", "odd", "sf001"])
def test_changes_match_a_comparison_of_whole_sides(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same(jobs.capture_change_log(spark, base), base, CAPTURE_CHANGE_LOG_SQL) > 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_traces_of_the_restored_store_are_the_same(spark, request, folder):
    captures = read_captures(spark, request.getfixturevalue(folder))
    path = new_folder(spark, "test-changes")
    changes.write_changes(captures, path)
    again = changes.restore(spark, path)
    cell = [*changes.CELL, "task_id", "direction"]
    assert again.count() == captures.select(*cell).distinct().count()
    for operator in (trace.shape_strip, trace.changed_fields, trace.final_values, trace.row_counts, trace.rebuild_rows):
        assert spark_rows(operator(again)) == spark_rows(operator(captures)), operator.__name__


def test_rewriting_a_run_replaces_it_and_leaves_the_others(spark, tiny):
    captures = read_captures(spark, tiny)
    run = captures.select("run_id").first()[0]
    path = new_folder(spark, "test-changes")
    changes.write_changes(captures, path)
    before = changes.restore(spark, path).count()
    changes.write_changes(captures.where(captures.run_id == run), path)
    assert changes.restore(spark, path).count() == before
    assert changes.restore(spark, new_folder(spark, "nothing")).count() == 0


def test_cells_are_shuffled_once(spark, tiny):
    captures = read_captures(spark, tiny)
    plan = changes.cell_changes(captures, changes.run_sides(captures))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "record_key" in line]
    assert len(shuffles) == 1
