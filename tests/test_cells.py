"""Flattening step outputs to cells, checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtrail.operators.cells import capture_unkeyed, flatten_cells
from rowtrail.functions.render import render_columns


def _brute_force(rows: list[tuple], names: list[str], key: str | None) -> list[tuple]:
    """Cells as the capture rules define them, computed row by row in Python."""
    ki = names.index(key) if key else None
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[ki] if ki is not None else None, []).append(r)
    out = []
    for k, members in groups.items():
        def order(r):
            return tuple((v is not None, (v or "").encode()) for i, v in enumerate(r) if i != ki)

        for ordinal, r in enumerate(sorted(members, key=order)):
            for pos, (name, v) in enumerate(zip(names, r)):
                out.append((k, ordinal, name, pos, v))
    return sorted(out, key=repr)


# Made-up rows for the test: repeated keys, exact copies, null keys and values,
# text that looks like SQL, and a non-ASCII code point.
ROWS = [
    (1, "a", 3, dt.datetime(2026, 1, 1, 10, 0, 0)),
    (1, "b", 1, dt.datetime(2026, 1, 1, 10, 0, 0, 250)),
    (1, "b", 1, dt.datetime(2026, 1, 1, 10, 0, 0, 250)),
    (2, None, 10, None),
    (2, "'); DROP TABLE x; --", 9, dt.datetime(2026, 1, 2)),
    (None, "z", 1, None),
    (None, "é", None, dt.datetime(2026, 1, 3)),
    (3, "x", 100, dt.datetime(2026, 1, 4)),
]


@pytest.mark.parametrize("hot_group_rows", [None, 0], ids=["window", "range_split"])
def test_flatten_matches_brute_force(spark, hot_group_rows):
    df = spark.createDataFrame(ROWS, "k bigint, s string, n int, t timestamp_ntz")
    got = sorted(
        (tuple(r) for r in flatten_cells(df, "k", hot_group_rows=hot_group_rows).collect()), key=repr
    )
    text_rows = [tuple(r) for r in render_columns(df).collect()]
    assert got == _brute_force(text_rows, df.columns, "k")


def test_flatten_on_source_both_plans_agree(spark, sf001):
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    a = flatten_cells(src, "order_id")
    b = flatten_cells(src, "order_id", hot_group_rows=0)
    assert a.count() == src.count() * len(src.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unkeyed_capture_is_whole_rows(spark, sf001):
    src = spark.read.parquet(f"{sf001}/tickets.parquet")
    cells = capture_unkeyed(src, 100)
    assert cells.where("record_key IS NOT NULL").count() == 0
    ords = sorted(r[0] for r in cells.select("row_ordinal").distinct().collect())
    assert ords == list(range(100))
    rows = {}
    for r in cells.collect():
        rows.setdefault(r.row_ordinal, {})[r.field_name] = r.value
    source_text = {tuple(r) for r in render_columns(src).collect()}
    for fields in rows.values():
        assert tuple(fields[c] for c in src.columns) in source_text


def test_dimension_join_same_rows_broadcast_or_not(spark, tiny):
    from rowtrail.operators.joins import dimension
    from rowtrail.sources.tables import read_table

    tickets = read_table(spark, tiny, "tickets")
    agents = read_table(spark, tiny, "agents")
    small = tickets.join(dimension(agents), "agent_id")
    large = tickets.join(dimension(agents, max_rows=1), "agent_id")
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0


def test_mixed_rows_keep_absent_apart_from_null(spark):
    from rowtrail.operators.cells import carried_fields, flatten_mixed

    people = spark.createDataFrame([(1, None), (2, "b")], "id int, name string")
    visits = spark.createDataFrame([(1, 20), (1, 10), (1, 10), (3, 5)], "id int, place int")
    feed = carried_fields(people, "id", ["id", "name"]).select("record_key", "carried", F.lit(-1).alias("at"))
    feed = feed.union(carried_fields(visits, "id", ["place"]).select("record_key", "carried", "place"))
    got = sorted(tuple(r) for r in flatten_mixed(feed, [F.col("at")]).where("field_name <> 'id'").collect())
    assert got == [
        ("1", 0, "name", 1, None), ("1", 1, "place", 0, "10"), ("1", 2, "place", 0, "10"),
        ("1", 3, "place", 0, "20"), ("2", 0, "name", 1, "b"), ("3", 0, "place", 0, "5"),
    ]
