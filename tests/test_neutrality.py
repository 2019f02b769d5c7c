"""The capture check tells jobs that tracing leaves alone from those it does not."""

from __future__ import annotations

from rowtrail import jobs


def test_broken_records_are_replayed(spark, tiny):
    rows = jobs.replay_broken_records(spark, tiny).collect()
    assert rows and all(r.old_breaks for r in rows)
    for r in rows:
        assert r.outcome == ("missing" if not r.new_row_counts else "broken" if r.new_breaks else "fixed")
        assert r.dag_id != "order_pricing" or r.outcome != "broken"
    assert len({(r.dag_id, r.record_key) for r in rows}) == len(rows)
