"""Running jobs with capture: cells per step side, caps, reruns, scopes."""

from __future__ import annotations

import pytest
from rowtrail.operators import trace
from rowtrail.operators.cells import flatten_cells
from rowtrail.sources.tables import SOURCE_TABLES, read_table


def _tables(spark, base):
    return {n: read_table(spark, base, n) for n in SOURCE_TABLES}


def test_trace_json_round_trips(spark, tiny):
    import json

    from rowtrail.sources.tables import read_captures

    docs = trace.trace_doc(read_captures(spark, tiny))
    one = trace.trace_json(docs).first()
    parsed = json.loads(one.trace)
    assert parsed["record_key"] == one.record_key and isinstance(parsed["tasks"], list)
