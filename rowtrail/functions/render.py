"""Render typed values as capture text, with built-in column expressions only.

A capture stores every value as text so that one long table can hold the fields of
any step. The text form is fixed so that stored values compare equal no matter
which engine produced them:

* integers in base 10, booleans ``true``/``false``, text verbatim;
* timestamps ``yyyy-MM-dd HH:mm:ss``, plus ``.`` and six digits when the
  microseconds are not zero; dates ``yyyy-MM-dd``;
* doubles in the shortest form that reads back to the same double, with at least
  one digit after the point (``12.5``, ``80.0``, ``12345678.0``); exponent form
  ``1e+16`` / ``5e-05`` when the decimal exponent is below -4 or at least 16;
  ``nan``, ``inf``, ``-inf``;
* bytes as lower-case hex; arrays, maps and structs as JSON with nulls kept;
* NULL stays NULL, never the word ``None``.

Everything is a Catalyst expression chosen from the column's data type, so the
rendering never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _substr_from(s: Column, start: Column) -> Column:
    """``s`` from 1-based position ``start`` to its end."""
    return F.substring(s, start, F.length(s))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _decimal_text(sci: Column) -> Column:
    """The capture text of a finite double whose fewest digits are given as in ``-1.50e+02``."""
    # Significant digits without trailing zeros, and the decimal exponent.
    digits = F.concat(
        F.regexp_extract(sci, r"^-?([0-9])", 1),
        F.regexp_replace(F.regexp_extract(sci, r"^-?[0-9]\.?([0-9]*)[eE]", 1), "0+$", ""),
    )
    exponent = F.regexp_extract(sci, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int")

    def text(part: Column) -> Column:
        digits, e, n = part["digits"], part["e"], F.length(part["digits"])
        int_part = F.substring(F.rpad(digits, F.greatest(n, e + 1), F.lit("0")), 1, e + 1)
        frac_part = F.when(n > e + 1, _substr_from(digits, e + 2)).otherwise(F.lit("0"))
        positional = F.when(e >= 0, F.concat(int_part, F.lit("."), frac_part)).otherwise(
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
        )
        scientific = F.concat(
            F.substring(digits, 1, 1),
            F.when(n > 1, F.concat(F.lit("."), _substr_from(digits, F.lit(2)))).otherwise(F.lit("")),
            F.lit("e"),
            F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
            F.when(F.abs(e) < 10, F.lit("0")).otherwise(F.lit("")),
            F.abs(e).cast("string"),
        )
        return F.when((e >= -4) & (e < 16), positional).otherwise(scientific)

    sign = F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, _with(F.struct(digits.alias("digits"), exponent.alias("e")), text))


def render_double(x: Column) -> Column:
    """Shortest round-trip text of one double value.

    The engine's own text has the wanted form between 0.001 and 10 million. It reads back to the
    same double, but may have more digits than needed; up to 15 digits there are no fewer. All
    other values are formatted with 15 to 17 digits. That takes much code, so it stands in
    functions of its own: generated as part of a step's loop it would make that loop longer
    than the JVM compiles, and every row many times slower.
    """
    own = F.when((F.abs(x) >= 0.001) & (F.abs(x) < 1e7), x.cast("string"))
    f15, f16, f17 = (F.format_string(f"%.{p}e", x) for p in (14, 15, 16))

    def exact(own: Column) -> Column:
        n_own = F.length(F.ltrim(F.replace(own, F.lit(".")), F.lit("-0")))
        # Null where the engine's own text has the fewest digits that read back to the same double.
        sci = _with(
            f15,
            lambda c: F.when(c.try_cast("double") == x, c)
            .when(n_own == 16, F.lit(None))
            .when(f16.try_cast("double") == x, f16)
            .when(n_own == 17, F.lit(None))
            .otherwise(f17),
        )
        return F.when(n_own <= 15, own).otherwise(_with(sci, lambda s: F.when(s.isNull(), own).otherwise(_decimal_text(s))))

    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(_with(own, exact))
    )


def render_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when the microseconds are not 0."""
    micros = F.date_format(ts, "SSSSSS")
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))
    )


def render(col: Column, dtype: T.DataType) -> Column:
    """Text form of a column of type ``dtype`` (see the module docstring)."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return render_double(col.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return render_timestamp(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(col))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col, {"ignoreNullFields": "false"})
    if isinstance(dtype, _INTEGRAL) or isinstance(dtype, T.DecimalType):
        return col.cast("string")
    return col.cast("string")


def with_rendered(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` plus, for each ``source -> target`` pair, the source's text in ``target``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select("*", *[render(F.col(f"`{src}`"), types[src]).alias(out) for src, out in columns.items()])


def render_columns(df: DataFrame) -> DataFrame:
    """``df`` with every column replaced by its text form, same names and order."""
    names = df.columns
    tmp = {n: f"__text_{i}" for i, n in enumerate(names)}
    rendered = with_rendered(df, tmp)
    return rendered.select(*[F.col(tmp[n]).alias(n) for n in names])
