"""Turn a step's output relation into long capture cells.

A cell is one field of one row: ``(record_key, row_ordinal, field_name, field_pos,
value)``. ``record_key`` is the row's key column rendered as text, ``row_ordinal``
numbers the rows that share a key (0, 1, ... — two ordinals for one key is a
fan-out), and ``value`` is the field rendered as text (see ``functions.render``).

Row ordinals follow a total order, so a capture is reproducible: rows of one key
are ordered by the rendered values of their other columns, in column order, nulls
first, text by code point. Identical rows take consecutive ordinals and give
identical cells.

Skew: the ordinal is a rank inside each key. When every key's group is small, that
is one window partitioned by the key. A single hot key (a shared customer, a ticket
with thousands of events) would put its whole group in one task, so when the
largest group exceeds ``hot_group_rows`` the rank is computed from a
range-partitioned sort instead: rows are spread over partitions by (key, values),
each row's position within its partition comes from its sequence id, and per-key
offsets from earlier partitions are added through a join on (key, partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.functions.render import with_rendered
from rowtrail.workspace import ensure_checkpoint_dir

CELL_COLUMNS = ["record_key", "row_ordinal", "field_name", "field_pos", "value"]

#: Largest key group ranked with a plain window; bigger groups take the split plan.
HOT_GROUP_ROWS = 1_000_000

#: Rows per task when rendering and ranking a step output (capped by the session's
#: shuffle partitions), so a small capture is not spread over many idle tasks.
ROWS_PER_TASK = 10_000


def group_stats(frames: list[DataFrame], key: str) -> list[tuple[int, int]]:
    """(largest key group, row count) of each frame, all computed in one job."""
    parts = [
        f.groupBy(key)
        .count()
        .agg(F.max("count").alias("largest"), F.sum("count").alias("rows"))
        .select(F.lit(i).alias("i"), "largest", "rows")
        for i, f in enumerate(frames)
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {r["i"]: (int(r["largest"] or 0), int(r["rows"] or 0)) for r in union.collect()}
    return [found.get(i, (0, 0)) for i in range(len(frames))]


def _largest_group(df: DataFrame, key: str) -> int:
    return group_stats([df], key)[0][0]


def _ordinal_by_window(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("row_ordinal", (F.row_number().over(w) - 1).cast("int"))


def _ordinal_by_range_split(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_first(), *order]
    # Sequence ids follow the sorted order across range partitions; materialising
    # them once keeps every later read of the ids identical after a task retry.
    tagged = (
        df.repartitionByRange(parts, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_seq", 33))
        .withColumn("_knull", F.col(key).isNull())
        .withColumn("_k", F.coalesce(F.col(key), F.lit("")))
    )
    spans = tagged.groupBy("_k", "_knull", "_part").agg(
        F.min("_seq").alias("_base"), F.count(F.lit(1)).alias("_n")
    )
    before = (
        Window.partitionBy("_k", "_knull")
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(spans, ["_k", "_knull", "_part"])
        .withColumn("row_ordinal", (F.col("_offset") + F.col("_seq") - F.col("_base")).cast("int"))
        .drop("_k", "_knull", "_part", "_seq", "_base", "_n", "_offset")
    )


def with_row_ordinal(
    df: DataFrame, key: str, order: list[Column], hot_group_rows: int | None = None
) -> DataFrame:
    """Add ``row_ordinal``: 0-based rank of each row among rows with the same ``key``.

    A null key is one group. ``order`` must be a total order of the rows up to
    identical rows. The plan is picked from the size of the largest key group.
    """
    limit = HOT_GROUP_ROWS if hot_group_rows is None else hot_group_rows
    if _largest_group(df, key) <= limit:
        return _ordinal_by_window(df, key, order)
    return _ordinal_by_range_split(df, key, order)


def flatten_cells(
    df: DataFrame,
    key: str | None,
    hot_group_rows: int | None = None,
    stats: tuple[int, int] | None = None,
) -> DataFrame:
    """Cells of every row of ``df``: one per field, the key column included.

    Takes the arguments of :func:`keyed_rows`.
    """
    rows = keyed_rows(df, key, hot_group_rows, stats)
    return rows.select("record_key", "row_ordinal", F.inline("fields")).select(*CELL_COLUMNS)


def keyed_rows(
    df: DataFrame,
    key: str | None,
    hot_group_rows: int | None = None,
    stats: tuple[int, int] | None = None,
) -> DataFrame:
    """(record_key, row_ordinal, fields) of every row of ``df``, each field as (name, place, text).

    ``key`` names the record key column; ``None`` captures the rows without a key
    (every row in one record with a null key).

    Text rendering is one-to-one, so rows sharing a key value share its text. The
    small-group plan therefore hash-partitions by the typed key first and renders
    after that shuffle: the rendering runs on every shuffle partition, and the
    ordinal window reuses the partitioning without a second exchange.
    ``stats`` may pass (largest key group, row count) when the caller already
    measured them (see :func:`group_stats`); otherwise they are measured here.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    if key is not None and key not in names:
        raise ValueError(f"key column {key!r} is not in {names}")
    limit = HOT_GROUP_ROWS if hot_group_rows is None else hot_group_rows
    keyed = df.withColumn("_k", F.col(f"`{key}`") if key is not None else F.lit(None))
    text_names = {n: f"_v{i}" for i, n in enumerate(names)}
    others = [i for i, n in enumerate(names) if n != key] or [0]
    order = [F.col(f"_v{i}").asc_nulls_first() for i in others]
    largest, rows = group_stats([keyed], "_k")[0] if stats is None else stats
    small = largest <= limit
    if small:
        most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed = keyed.repartition(max(1, min(most, -(-rows // ROWS_PER_TASK))), "_k")
    key_text = F.col(text_names[key]) if key is not None else F.lit(None).cast("string")
    rows = with_rendered(keyed, text_names).select(
        "_k", *text_names.values(), key_text.alias("record_key")
    )
    if small:
        rows = _ordinal_by_window(rows, "_k", order)
    else:
        rows = _ordinal_by_range_split(rows, "record_key", order)
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("field_name"),
                F.lit(i).cast("int").alias("field_pos"),
                F.col(f"_v{i}").alias("value"),
            )
            for i, n in enumerate(names)
        ]
    )
    return rows.select("record_key", "row_ordinal", entries.alias("fields"))


def carried_fields(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``df`` plus ``record_key`` and ``carried``: the named fields as (name, place, text).

    Tables that carry different fields get the same two columns, so their rows can be put
    together and captured by :func:`flatten_mixed`.
    """
    texts = {name: f"_v{i}" for i, name in enumerate(dict.fromkeys([*fields, key]))}
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("field_name"),
                F.lit(i).cast("int").alias("field_pos"),
                F.col(texts[name]).alias("value"),
            )
            for i, name in enumerate(fields)
        ]
    )
    rendered = with_rendered(df, texts)
    return rendered.select(*df.columns, F.col(texts[key]).alias("record_key"), entries.alias("carried"))


def flatten_mixed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Cells of rows that carry different fields, made by :func:`carried_fields`.

    A field that a row lacks gives no cell; a null field gives a cell with a null value.
    ``order`` numbers the rows of a record; rows it leaves tied must be equal.
    """
    placed = with_row_ordinal(rows, "record_key", order)
    return placed.select("record_key", "row_ordinal", F.inline("carried")).select(*CELL_COLUMNS)


def sample_by_key(df: DataFrame, key: str, n: int = 100) -> DataFrame:
    """Every row of the ``n`` smallest distinct non-null keys, repeats kept.

    The key list is a top-``n`` (TakeOrderedAndProject). Adaptive execution broadcasts it
    to the semi-join when it is small, so the big side does not shuffle then.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    return df.join(keys, on=key, how="left_semi")


def sample_first_seen(df: DataFrame, key: str, n: int, arrival: str) -> DataFrame:
    """Every row of the first ``n`` keys to arrive, by an explicit arrival column.

    A key arrives at its smallest ``arrival`` value (ties: smaller key). Rows with
    a null key are one key of their own.
    """
    firsts = df.groupBy(key).agg(F.min(arrival).alias("_first"))
    chosen = firsts.orderBy(F.col("_first").asc_nulls_last(), F.col(key).asc_nulls_first()).limit(n)
    chosen = chosen.select(F.col(key).alias("_chosen"))
    return df.join(chosen, F.col(key).eqNullSafe(F.col("_chosen")), "left_semi")


def capture_unkeyed(df: DataFrame, n: int = 100) -> DataFrame:
    """Cells of at most ``n`` rows of a relation without a record key.

    The rows taken are the first ``n`` in the order of their rendered values (a
    top-``n`` kept per partition, so nothing but ``n`` rows moves), which makes the
    capture reproducible when a stage is recomputed. Each row gets a distinct
    ordinal 0..m-1 and a null record key.
    """
    fields = df.schema.fields
    texts = [f"_v{i}" for i in range(len(fields))]
    order = [F.col(t).asc_nulls_first() for t in texts]
    rendered = with_rendered(df, {f.name: t for f, t in zip(fields, texts)}).select(*texts)
    taken = rendered.orderBy(*order).limit(n)
    taken = taken.withColumn("row_ordinal", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field_name"),
                F.lit(i).cast("int").alias("field_pos"),
                F.col(t).alias("value"),
            )
            for i, (f, t) in enumerate(zip(fields, texts))
        ]
    )
    return taken.select(
        F.lit(None).cast("string").alias("record_key"), "row_ordinal", F.inline(entries)
    ).select(*CELL_COLUMNS)


def label_cells(
    cells: DataFrame,
    *,
    dag_id: str,
    run_id: str,
    bundle_version: str,
    task_id: str,
    direction: str,
    record_key_field: str | None,
    capture_id: str,
    captured_at: Column | None = None,
) -> DataFrame:
    """Cells with the capture store's labels, columns in store order."""
    at = captured_at if captured_at is not None else F.localtimestamp()
    return cells.select(
        F.lit(capture_id).alias("capture_id"),
        F.lit(dag_id).alias("dag_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(bundle_version).alias("bundle_version"),
        F.lit(task_id).alias("task_id"),
        F.lit(direction).alias("direction"),
        F.col("record_key"),
        F.lit(record_key_field).cast("string").alias("record_key_field"),
        F.col("row_ordinal").cast("int"),
        F.col("field_name"),
        F.col("value"),
        at.cast("timestamp_ntz").alias("captured_at"),
        F.col("field_pos").cast("int"),
    )
