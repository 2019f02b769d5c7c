"""Source tables of the example jobs and the capture store's schemas.

Tables are parquet files named ``<name>.parquet`` under one folder. Reading goes
through :func:`read_table` so that the column projection and any filter reach the
parquet scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.StringType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("bundle_version", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_key_field", T.StringType()),
        T.StructField("row_ordinal", T.IntegerType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("field_pos", T.IntegerType()),
    ]
)
CAPTURE_COLUMNS = [f.name for f in CAPTURE_SCHEMA.fields]

REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("replay_id", T.StringType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("source_run_id", T.StringType()),
        T.StructField("bundle_version", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("is_regression", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
REPLAY_COLUMNS = [f.name for f in REPLAY_SCHEMA.fields]

#: Largest part of a capture file that one task reads.
CAPTURE_SCAN_BYTES = 8 * 1024 * 1024

SOURCE_TABLES = ["shop_orders", "promotions", "tickets", "agents", "queues", "ticket_events"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One parquet table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The capture store table of ``base_dir``, columns in their declared order.

    Cells take a hundred times more memory than room in a file, so they are read in small parts
    (:data:`CAPTURE_SCAN_BYTES`): a task then shuffles its cells without spilling them first.
    Spark takes the size of the parts from the session that reads, so that is one of its own.
    """
    path = table_path(base_dir, "captures")
    schema = spark.read.parquet(path).schema
    reading = spark.newSession()
    reading.conf.set("spark.sql.files.maxPartitionBytes", CAPTURE_SCAN_BYTES)
    # The union hands the table back to the caller's session; its empty side is dropped from the plan.
    cells = spark.createDataFrame([], schema).where("false").union(reading.read.schema(schema).parquet(path))
    return cells.select(*CAPTURE_COLUMNS)
