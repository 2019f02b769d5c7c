"""Scopes: SQL predicates that select the slice of a source a job runs on.

A scope is the text of a boolean SQL expression over the source table's columns,
for example ``priority = 'P1' AND queue_id = 4``. It is parsed and resolved against
the source before anything runs, so a malformed scope or an unknown column fails
at plan time and nothing is written. Rows where the predicate is false or null are
skipped. The filter is applied to the source DataFrame itself, so it is pushed to
the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL = "true"


class ScopeError(ValueError):
    """The scope text is not a boolean predicate over the source's columns."""


def scope_column(df: DataFrame, scope: str | None) -> Column:
    """The predicate of ``scope`` resolved against ``df`` (raises ``ScopeError``)."""
    text = ALL if scope is None else scope
    if not text.strip():
        raise ScopeError("empty scope")
    try:
        predicate = F.expr(text)
        dtype = df.select(predicate.alias("_scope")).schema["_scope"].dataType
    except Exception as exc:
        raise ScopeError(f"scope {text!r} does not resolve: {type(exc).__name__}: {exc}") from exc
    if not isinstance(dtype, (T.BooleanType, T.NullType)):
        raise ScopeError(f"scope {text!r} is not a boolean predicate ({dtype.simpleString()})")
    return predicate


def apply_scope(df: DataFrame, scope: str | None) -> DataFrame:
    """Rows of ``df`` where the scope is true (a filter drops false and null alike).

    The predicate is used as written so Catalyst can split it and push its parts
    to the parquet scan.
    """
    return df.where(scope_column(df, scope))


@contextmanager
def many_scopes(spark: SparkSession) -> Iterator[None]:
    """Run the queries inside that evaluate many scopes without compiling each stage to one method.

    With some dozens of scopes that method gets too long for the JVM to optimize, and then it
    is about 25 times slower than the same expressions in methods of their own.
    """
    name = "spark.sql.codegen.wholeStage"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def matching(predicates: list[Column]) -> Column:
    """Places of the predicates that hold for a row, as an array in ascending order.

    Spark compiles these functions; those that take a lambda would interpret every predicate.
    """
    places = [F.when(F.coalesce(p, F.lit(False)), F.lit(i)).otherwise(F.lit(-1)) for i, p in enumerate(predicates)]
    return F.array_remove(F.array(*places), -1)
