"""Runs whose steps branch and join again, traced beside their real inputs."""

from __future__ import annotations

from collections import Counter

import pytest

from rowtrail.jobs import desk_branching_trace
from rowtrail.operators.trace import branch_shapes
from rowtrail.plans.pipeline import SOURCE, Pipeline, Step, run_pipeline
from rowtrail.sources.store import read_inputs
from rowtrail.sources.tables import read_table
from rowtrail.workspace import new_folder


def shapes(tickets, events, queues):
    """The expected trace, from plain rows."""
    listed = Counter(t.ticket_id for t in tickets)
    happened = Counter(e.ticket_id for e in events if e.ticket_id in listed)
    limits = Counter(q.queue_id for q in queues)
    queued = Counter()
    for t in tickets:
        queued[t.ticket_id] += limits[t.queue_id]
    rows = set()
    columns = ["priority", "queue_id", "ticket_id"]
    for key, n in listed.items():
        rows.add((str(key), "ticket_list", None, n, (), (), False))
        if happened[key]:
            rows.add((str(key), "event_list", None, happened[key], (), (), False))
        out = queued[key]
        rows.add((str(key), "with_queue", n, out, ("sla_hours",) if out else (), () if out else tuple(columns), out > n))
        if out:
            joined = out * max(1, happened[key])
            rows.add((str(key), "with_events", out, joined, ("event_id", "event_type"), (), joined > out))
    return rows


@pytest.mark.parametrize("folder, scope", [("tiny", "true"), ("odd", "true"), ("tiny", "priority = 'P1'")])
def test_branching_desk_trace(spark, request, folder, scope):
    base = request.getfixturevalue(folder)
    tickets = read_table(spark, base, "tickets").where(scope).collect()
    want = shapes(tickets, read_table(spark, base, "ticket_events").collect(), read_table(spark, base, "queues").collect())
    found = desk_branching_trace(spark, base, scope).collect()
    assert len(found) == len(want) > 0
    assert {(*r[:4], tuple(r[4]), tuple(r[5]), r[6]) for r in found} == want


def test_a_step_compares_with_its_input_not_with_the_step_before_it(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    steps = (
        Step("all", lambda df, tables: df),
        Step("twice", lambda df, tables: df.unionAll(df), inputs=("all",)),
        Step("names", lambda df, tables: df.where("id = 1").select("id"), inputs=("all",)),
        Step("late", lambda names, source, tables: names.join(source, "id", "right"), inputs=("names", SOURCE)),
    )
    folder = new_folder(spark, "test-branches")
    plan = Pipeline("branches", "id", "rows", steps)
    run = run_pipeline(spark, plan, {"rows": source}, f"{folder}/steps", store=f"{folder}/cells", strict_capture=True)
    found = branch_shapes(run.cells(), read_inputs(spark, run.store)).drop("dag_id", "run_id").collect()
    assert {(r.record_key, r.task_id): (r.rows_in, r.rows_out, r.fields_added, r.fields_dropped, r.fans_out) for r in found} == {
        ("1", "all"): (None, 1, [], [], False),
        ("2", "all"): (None, 1, [], [], False),
        ("1", "twice"): (1, 2, [], [], True),
        ("2", "twice"): (1, 2, [], [], True),
        ("1", "names"): (1, 1, [], ["name"], False),
        ("2", "names"): (1, 0, [], ["id", "name"], False),
        ("1", "late"): (1, 1, ["name"], [], False),
        ("2", "late"): (0, 1, ["id", "name"], [], True),
    }


def test_unknown_inputs_are_refused(spark):
    steps = (Step("a", lambda df, tables: df, inputs=("b",)), Step("b", lambda df, tables: df))
    with pytest.raises(ValueError, match="step a reads"):
        run_pipeline(spark, Pipeline("d", "id", "rows", steps), {"rows": spark.range(1)}, new_folder(spark, "never"))
