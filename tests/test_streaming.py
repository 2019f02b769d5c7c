"""Streaming ingest and fan-out monitor: same final result across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rowtrail import jobs
from rowtrail.operators import trace
from rowtrail.sources.store import compact


def _landing(base: str, parts: int) -> tuple[str, list[pa.Table]]:
    """A fresh landing folder and the capture table cut into ``parts`` pieces."""
    table = pq.read_table(os.path.join(base, "captures.parquet"))
    size = (table.num_rows + parts - 1) // parts
    return tempfile.mkdtemp(prefix="landing-"), [table.slice(i * size, size) for i in range(parts)]


def _invalid_cells() -> pa.Table:
    """Made-up cells that must be quarantined: bad direction, negative ordinal, null dag."""
    at = dt.datetime(2026, 1, 1)
    rows = [
        dict(capture_id="x1", dag_id="d", run_id="r", bundle_version="b", task_id="t", direction="IN",
             record_key="1", record_key_field="k", row_ordinal=0, field_name="f", value="v",
             captured_at=at, field_pos=0),
        dict(capture_id="x2", dag_id="d", run_id="r", bundle_version="b", task_id="t", direction="out",
             record_key="1", record_key_field="k", row_ordinal=-1, field_name="f", value="v",
             captured_at=at, field_pos=0),
        dict(capture_id="x3", dag_id=None, run_id="r", bundle_version="b", task_id="t", direction="out",
             record_key="1", record_key_field="k", row_ordinal=0, field_name="f", value="v",
             captured_at=at, field_pos=0),
    ]
    schema = pa.schema([
        ("capture_id", pa.string()), ("dag_id", pa.string()), ("run_id", pa.string()),
        ("bundle_version", pa.string()), ("task_id", pa.string()), ("direction", pa.string()),
        ("record_key", pa.string()), ("record_key_field", pa.string()), ("row_ordinal", pa.int32()),
        ("field_name", pa.string()), ("value", pa.string()), ("captured_at", pa.timestamp("us")),
        ("field_pos", pa.int32()),
    ])
    return pa.Table.from_pylist(rows, schema=schema)


def test_stream_jobs_read_tables_stored_as_folders(spark, tiny, tmp_path):
    table = pq.read_table(os.path.join(tiny, "captures.parquet"))
    for name, parts in (("split", 3), ("none", 0)):
        folder = tmp_path / name / "captures.parquet"
        folder.mkdir(parents=True)
        for i in range(parts):
            size = table.num_rows // parts + 1
            pq.write_table(table.slice(i * size, size), str(folder / f"part-{i}.parquet"))
    for job in (jobs.capture_stream_ingest, jobs.fanout_monitor_stream):
        whole, split = (job(spark, base) for base in (tiny, str(tmp_path / "split")))
        assert whole.count() == split.count() > 0 and whole.exceptAll(split).count() == 0
        assert job(spark, str(tmp_path / "none")).count() == 0
