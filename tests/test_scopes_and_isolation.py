"""Scope forms on a source, first-seen sampling, and dag isolation of records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtrail.functions.scope import apply_scope
from rowtrail.operators import reports, trace
from rowtrail.operators.cells import sample_first_seen
from rowtrail.sources.tables import read_captures, read_table
from tests.compare import assert_same

SCOPES = [
    "priority = 'P1'",
    "ticket_id IN (82000000001, 82000000002, 82000000003)",
    "ticket_id BETWEEN 82000000010 AND 82000000040",
    "priority = 'P1' AND queue_id = 4",
    "channel = 'chat' AND first_response_mins > 60",
    "priority = 'P3 '",
]


@pytest.mark.parametrize("scope", SCOPES)
def test_scope_forms_match_sql(spark, odd, scope):
    got = apply_scope(read_table(spark, odd, "tickets"), scope)
    assert_same(got, odd, f"SELECT * FROM tickets WHERE {scope}")


def test_first_seen_sample(spark):
    # Made-up rows: key 3 arrives first, then 1, then a null key, then 2.
    rows = [(1, dt.datetime(2026, 1, 2)), (3, dt.datetime(2026, 1, 1)), (1, dt.datetime(2026, 1, 5)),
            (None, dt.datetime(2026, 1, 3)), (2, dt.datetime(2026, 1, 4)), (2, dt.datetime(2026, 1, 4))]
    df = spark.createDataFrame(rows, "k int, at timestamp_ntz")
    got = sorted((r.k, r.at) for r in sample_first_seen(df, "k", 2, "at").collect())
    assert got == [(1, dt.datetime(2026, 1, 2)), (1, dt.datetime(2026, 1, 5)), (3, dt.datetime(2026, 1, 1))]
    three = sample_first_seen(df, "k", 3, "at").where(F.col("k").isNull()).count()
    assert three == 1


def test_same_key_in_two_dags_stays_apart(spark, sf001):
    cap = read_captures(spark, sf001)
    shared = (
        cap.where("record_key IS NOT NULL")
        .groupBy("record_key")
        .agg(F.count_distinct("dag_id").alias("dags"))
        .where("dags > 1")
        .first()
    )
    assert shared is not None
    key = shared.record_key
    counts = trace.row_counts(cap).where(F.col("record_key") == key)
    per_dag = {r.dag_id for r in counts.collect()}
    assert len(per_dag) == shared.dags
    for dag in per_dag:
        runs = {r.run_id for r in reports.runs_for_record(cap, dag, key).collect()}
        own = {r.run_id for r in cap.where((F.col("dag_id") == dag) & (F.col("record_key") == key))
               .select("run_id").distinct().collect()}
        assert runs == own


def test_record_filter_is_plain_text(spark, sf001):
    cap = read_captures(spark, sf001)
    run = cap.where("dag_id = 'order_pricing'").groupBy("run_id").count().orderBy(F.col("count").desc()).first()
    got = reports.list_records(cap, "order_pricing", run.run_id, contains="0000001", limit=1000).collect()
    assert got and all("0000001" in r.record_key for r in got)
    assert reports.list_records(cap, "order_pricing", run.run_id, contains="%", limit=10).count() == 0
