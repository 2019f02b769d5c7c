"""Store listings and audits against reference SQL or a brute-force check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtrail.operators import reports, reports_sql, trace
from rowtrail.sources.tables import read_captures, read_table
from tests.compare import assert_same, duck_rows, spark_rows

CASES = [
    (reports.count_records, reports_sql.COUNT_RECORDS_SQL),
    (reports.key_field, reports_sql.KEY_FIELD_SQL),
    (reports.records_report, reports_sql.RECORDS_REPORT_SQL),
    (reports.hot_records, reports_sql.HOT_RECORDS_SQL),
    (reports.stale_ordinals, reports_sql.STALE_ORDINALS_SQL),
    (reports.capture_quality_audit, reports_sql.CAPTURE_QUALITY_AUDIT_SQL),
    (reports.capture_volume_by_step, reports_sql.CAPTURE_VOLUME_BY_STEP_SQL),
    (reports.retried_step_timeline, reports_sql.RETRIED_STEP_TIMELINE_SQL),
    (reports.shared_keys_across_jobs, reports_sql.SHARED_KEYS_ACROSS_JOBS_SQL),
]


@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, op, sql):
    base = request.getfixturevalue(folder)
    assert assert_same(op(read_captures(spark, base)), base, sql) > 0


def test_list_traces_orders_and_filters(spark, odd):
    cap = read_captures(spark, odd)
    got = [tuple(r) for r in reports.list_traces(cap, filter="DESK_SLA", limit=5).collect()]
    sql = """
    SELECT dag_id, run_id, min(bundle_version), count(DISTINCT task_id), count(DISTINCT record_key),
           min(captured_at) AS s
    FROM captures WHERE contains(lower(dag_id), 'desk_sla')
    GROUP BY dag_id, run_id ORDER BY s DESC NULLS LAST, dag_id, run_id LIMIT 5
    """
    assert spark_rows(spark.createDataFrame(got, reports.list_traces(cap).schema)) == duck_rows(odd, sql)
    exact = reports.list_traces(cap, filter="desk_sla", exact=True)
    assert exact.count() == 0
    plain = reports.list_traces(cap, filter="%", limit=50)
    assert plain.count() == 0


def test_list_records_most_fanned_first(spark, odd):
    cap = read_captures(spark, odd)
    run = cap.where("dag_id = 'desk_sla_stepwise'").groupBy("run_id").count().orderBy(
        F.col("count").desc()).first()["run_id"]
    got = [tuple(r) for r in reports.list_records(cap, "desk_sla_stepwise", run, limit=20).collect()]
    sql = f"""
    SELECT record_key, max(rows)::INT, min(rows)::INT FROM (
      SELECT record_key, task_id, max(row_ordinal) + 1 AS rows FROM captures
      WHERE dag_id = 'desk_sla_stepwise' AND run_id = '{run}' AND direction = 'out'
        AND record_key IS NOT NULL
      GROUP BY ALL)
    GROUP BY record_key ORDER BY max(rows) DESC, record_key LIMIT 20
    """
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW captures AS SELECT * FROM read_parquet('{odd}/captures.parquet')")
    assert got == [tuple(r) for r in con.execute(sql).fetchall()]


def _canonical(text: str) -> str | None:
    """Brute-force canonical integer form of a decimal number text, else None."""
    import re
    from decimal import Decimal, InvalidOperation

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    return str(int(d))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_key_text_drift_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    cap = read_captures(spark, base)
    keys = {}
    for r in cap.where("record_key IS NOT NULL").select("dag_id", "run_id", "record_key").distinct().collect():
        keys.setdefault((r.dag_id, r.run_id), set()).add(r.record_key)
    want = sorted(
        (d, run, k, c)
        for (d, run), ks in keys.items()
        for k in ks
        if (c := _canonical(k)) is not None and c != k and c in ks
    )
    got = sorted(tuple(r) for r in reports.key_text_drift(cap).collect())
    assert got == want and len(want) > 0


def test_key_text_drift_reads_numbers_exactly(spark):
    long_key = "9" * 31
    keys = ["1", "1.00000000001", "1.0", "12", "12\n", "12 ", "1.2e1", "120e-1", "+12", "012", long_key, long_key + ".0", "0", "-0.0", "1e", "."]
    cells = spark.createDataFrame([(k,) for k in keys], "record_key string").selectExpr(
        "'d' AS dag_id", "'r' AS run_id", "'t' AS task_id", "'out' AS direction", "record_key", "0 AS row_ordinal"
    )
    got = {(r.record_key, r.canonical_key) for r in reports.key_text_drift(cells).collect()}
    twelve = {(k, "12") for k in ("1.2e1", "120e-1", "+12", "012")}
    assert got == twelve | {("1.0", "1"), (long_key + ".0", long_key), ("-0.0", "0")}


def test_approximate_records_within_five_percent(spark, sf001):
    cap = read_captures(spark, sf001)
    exact = {(r.dag_id, r.run_id): r.records for r in reports.count_records(cap).collect()}
    for r in reports.approx_records_per_run(cap).collect():
        n = exact[(r.dag_id, r.run_id)]
        assert abs(r.records_estimate - n) <= 0.05 * n


def test_list_replays(spark, odd):
    rep = read_table(spark, odd, "replays")
    got = reports.list_replays(rep, filter="DESK", limit=3).collect()
    assert all("desk" in r.dag_id.lower() for r in got)
    stamps = [r.created_at for r in got]
    assert stamps == sorted(stamps, reverse=True)


def test_key_text_is_parsed_once(spark, capsys):
    keys = ["12", "12.0", "+12", "1.2e1", "012", "-0", "0", "7.0", "x", "12.5"]
    cells = spark.createDataFrame([("d", "r", key) for key in keys], "dag_id string, run_id string, record_key string")
    found = reports.key_text_drift(cells)
    assert {r.record_key: r.canonical_key for r in found.collect()} == {
        "12.0": "12", "+12": "12", "1.2e1": "12", "012": "12", "-0": "0"
    }
    found.explain(mode="formatted")
    assert 0 < capsys.readouterr().out.count("regexp_extract") <= 16


def test_quality_audit_takes_more_tasks_for_more_cells(spark, tiny, monkeypatch, capsys):
    monkeypatch.setattr(trace, "CELLS_PER_TASK", 100)
    cells = read_captures(spark, tiny)
    reports.capture_quality_audit(cells).explain()
    assert f", {cells.count() // 100}), REPARTITION_BY_NUM" in capsys.readouterr().out
