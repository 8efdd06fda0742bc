"""Cell equality between a source and a target column, decided from their Spark types.

Two flavours exist:

* ``text`` equality, used by keyed table checks: numbers compare by value whatever their
  numeric type, date-times by value, text after stripping outer whitespace (case and inner
  text significant), and values of different kinds by their stripped text.  Null equals null
  and nothing else.
* ``value`` equality, used by typed checks and extract files: numbers by value, date-times by
  value, text exactly; values of different kinds never match and a null matches nothing
  unless ``nulls_equal`` is set.

The type pair is known when the plan is built, so each pair compiles to one plain Catalyst
expression; no value is ever cast in a way that could fail under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.text import canonical_text, strip_text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
_DATETIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def family(dt: T.DataType) -> str:
    """Kind of a Spark type: integral, decimal, fractional, datetime, string, boolean or other."""
    if isinstance(dt, _INTEGRAL):
        return "integral"
    if isinstance(dt, T.DecimalType):
        return "decimal"
    if isinstance(dt, _FRACTIONAL):
        return "fractional"
    if isinstance(dt, _DATETIME):
        return "datetime"
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "string"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "other"


_NUMERIC = ("integral", "decimal", "fractional")


def _exact(c: Column) -> Column:
    """A number with its exact decimal value beside the double, for comparing a floating-point
    column with an exact one: doubles alone would merge long ids that are one apart."""
    return F.when(c.isNotNull(), F.struct((c.cast("double") + F.lit(0.0)).alias("near"),
                                          c.try_cast("decimal(38,10)").alias("exact")))


def _nan_to_null(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, _FRACTIONAL):
        return F.when(F.isnan(c), F.lit(None).cast(dt)).otherwise(c)
    return c


def comparable(c: Column, dt: T.DataType, other: T.DataType, mode: str) -> Column | None:
    """Normalise ``c`` for comparison with a column of type ``other``.

    Returns None when the two kinds can never be equal under ``mode`` (value equality of
    different kinds).  Both sides of a pair normalise to the same Spark type.
    """
    a, b = family(dt), family(other)
    if a in _NUMERIC and b in _NUMERIC:
        if "fractional" in (a, b):
            c = _nan_to_null(c, dt) if mode == "value" else c
            return c.cast("double") if a == b else _exact(c)
        # Integral and decimal mixes widen exactly under Spark's own comparison rules.
        return c.cast("long") if (a == "integral" and b == "integral") else c
    if a == "datetime" and b == "datetime":
        return c if type(dt) is type(other) else c.cast("timestamp_ntz")
    if a == b and a in ("string", "boolean"):
        return strip_text(c) if (a == "string" and mode == "text") else c
    if a == b and a == "other" and dt == other:
        # Maps have no equality in Spark; their sorted entries do.
        return F.array_sort(F.map_entries(c)) if isinstance(dt, T.MapType) else c
    if mode == "text":
        return canonical_text(c)
    return None


def cells_equal(s: Column, s_type: T.DataType, t: Column, t_type: T.DataType,
                mode: str = "text", nulls_equal: bool | None = None) -> Column:
    """Boolean (never null) telling whether a source cell equals a target cell."""
    if nulls_equal is None:
        nulls_equal = mode == "text"
    ns = comparable(s, s_type, t_type, mode)
    nt = comparable(t, t_type, s_type, mode)
    if ns is None or nt is None:
        same = F.lit(False)
        return (s.isNull() & t.isNull()) if nulls_equal else same
    if nulls_equal:
        return ns.eqNullSafe(nt)
    return F.coalesce(ns == nt, F.lit(False))


def canonical_pair(s: Column, s_type: T.DataType, t: Column, t_type: T.DataType) -> tuple[Column, Column]:
    """Both cells of a pair in one shared representation, such that two cells are equal under
    ``text`` equality exactly when their representations are identical.  Used to hash rows."""
    a, b = family(s_type), family(t_type)
    if a in _NUMERIC and b in _NUMERIC:
        if "fractional" in (a, b):
            # Adding 0.0 turns -0.0 into 0.0, which compares equal to it.
            return (s.cast("double") + F.lit(0.0), t.cast("double") + F.lit(0.0)) if a == b else (_exact(s), _exact(t))
        if a == "integral" and b == "integral":
            return s.cast("long"), t.cast("long")
        scale = max(getattr(s_type, "scale", 0), getattr(t_type, "scale", 0))
        target = f"decimal(38,{scale})"
        return s.cast(target), t.cast(target)
    if a == "datetime" and b == "datetime":
        return s.cast("timestamp_ntz"), t.cast("timestamp_ntz")
    if a == b == "string":
        return strip_text(s), strip_text(t)
    if a == b == "boolean":
        return s, t
    if a == b == "other" and s_type == t_type:
        if isinstance(s_type, T.MapType):
            return F.array_sort(F.map_entries(s)), F.array_sort(F.map_entries(t))
        return s, t
    return canonical_text(s), canonical_text(t)
