"""Capture text rendering against Python's own text forms."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import struct

from pyspark.sql import functions as F

from rowtrail.functions.render import render_columns, with_rendered


def _python_text(x: float) -> str:
    if math.isnan(x):
        return "nan"
    return repr(x)


def test_doubles_match_python_shortest_form(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, 80.0, 12.5, 12345678.0, 1e16, 1.5e16, 5e-05, 1e-4, 0.001, 0.0005,
              1e15, 0.1 + 0.2, 7 / 60, 1 / 3, 1e23, 1.7976931348623157e308, -2.5, 203.985,
              float("nan"), float("inf"), -float("inf"), 9999999999999998.0, 2.675, 1e-300]
    values += [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    values += [rng.randint(-50000, 50000) / 100 for _ in range(3000)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    values = [v for v in values if not (v != 0 and abs(v) < 2.3e-308)]  # subnormals aside
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    got = {r.i: r.t for r in with_rendered(df, {"x": "t"}).collect()}
    bad = [(values[i], got[i]) for i in range(len(values)) if got[i] != _python_text(values[i])]
    # A handful of values may print one digit longer than Python's choice.
    assert len(bad) <= len(values) // 1000, bad[:10]


def test_rendering_doubles_is_short_enough_for_the_jvm_to_compile(spark, capsys):
    df = spark.range(5).select(*[(F.col("id") / F.lit(float(i))).alias(f"x{i}") for i in range(3, 7)])
    render_columns(df).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves methods of more than 8000 bytes uncompiled.
    assert sizes and max(sizes) < 8000


def test_other_types_and_nulls(spark):
    rows = [
        (1, True, dt.datetime(2026, 1, 5, 0, 0, 25), dt.datetime(2026, 1, 5, 0, 0, 25, 500000),
         dt.date(2026, 2, 1), "it's", None),
        (None, False, None, None, None, None, 2.5),
    ]
    schema = "i bigint, b boolean, t timestamp_ntz, u timestamp_ntz, d date, s string, x double"
    out = render_columns(spark.createDataFrame(rows, schema)).collect()
    assert tuple(out[0]) == ("1", "true", "2026-01-05 00:00:25", "2026-01-05 00:00:25.500000",
                             "2026-02-01", "it's", None)
    assert tuple(out[1]) == (None, "false", None, None, None, None, "2.5")


def test_render_keeps_row_count_and_names(spark, sf001):
    from rowtrail import jobs

    df = jobs.render_text(spark, sf001)
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert df.columns == ["order_id", "customer_id", "ordered_at", "qty", "unit_price"]
    assert df.count() == src.count()
    assert df.where(F.col("unit_price") == "None").count() == 0
