"""Why the cells of a keyed table check fail: what a load did to the values, counted per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.equality import cells_equal, family
from concord.functions.text import strip_text
from concord.operators.columns import ColumnPair, find_columns, pair_columns

NUMBERS = {"integral", "decimal", "fractional"}


def _rounded(source: Column, target: Column) -> Column:
    """Is the target the source's number, rounded to fewer decimals?"""
    # By way of text, a double becomes the shortest number that stands for it.
    s, t = (c.cast("string").try_cast("decimal(37,18)") for c in (source, target))
    decimals = lambda c: F.length(F.rtrim(F.substring_index(c.cast("decimal(37,18)").cast("string"), ".", -1), F.lit("0")))
    half = F.concat(F.lit("5E-"), decimals(t) + 1).try_cast("decimal(38,18)")
    return (decimals(t) < decimals(s)) & (F.abs(s - t) <= half)


def _shifted(source: Column, target: Column) -> Column:
    """Are two times whole hours apart, but less than a day?"""
    apart = F.abs(target.cast("timestamp_ntz") - source.cast("timestamp_ntz"))
    return (apart < F.expr("interval '1' day")) & (F.date_part(F.lit("minute"), apart) == 0) & (F.date_part(F.lit("second"), apart) == 0)


def _cause(pair: ColumnPair, source: Column, target: Column) -> Column:
    """The first cause that applies to a failing cell whose row has a source row."""
    kinds = family(pair.source_type), family(pair.target_type)
    blank = strip_text(target) == "" if kinds[1] == "string" else F.lit(False)
    cause = (F.when(source.isNull() & blank, "blank_for_null").when(source.isNull(), "added")
             .when(target.isNull() | blank, "lost"))
    if kinds == ("string", "string"):
        s, t = strip_text(source), strip_text(target)
        cause = cause.when((F.upper(s) == F.upper(t)) | (F.lower(s) == F.lower(t)), "case")
    elif set(kinds) <= NUMBERS:
        cause = cause.when(_rounded(source, target), "rounded")
    elif set(kinds) == {"datetime"}:
        cause = cause.when(_shifted(source, target), "shifted")
    return cause.otherwise("other")


def mismatch_causes(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Failing cells of ``target`` against ``source`` per column and cause, with the smallest key of each.

    Columns: column_name, cause, cells and ``first_<key>``.  The causes, of which the first that applies
    counts: no_source_row, blank_for_null, added (the source has no value), lost (the target has none),
    case, rounded, shifted (times whole hours apart) and other.

    Every target row is judged by itself, so repeated keys in the target are no obstacle; the source is
    expected to hold each key once, and one row stands for a key that repeats.
    """
    (source_key,), (target_key,) = find_columns(source, [key]), find_columns(target, [key])
    pairs = pair_columns(source, target, [source_key], [target_key])
    left = target.select(F.col(f"`{target_key}`").alias("k"), *[F.col(f"`{p.target}`").alias(f"t{p.ordinal}") for p in pairs])
    right = source.select(F.col(f"`{source_key}`").alias("k"), F.lit(True).alias("found"),
                          *[F.col(f"`{p.source}`").alias(f"s{p.ordinal}") for p in pairs]).dropDuplicates(["k"])
    cells = []
    for p in pairs:
        s, t = F.col(f"s{p.ordinal}"), F.col(f"t{p.ordinal}")
        cause = (F.when(F.col("found").isNull(), "no_source_row")
                 .when(~cells_equal(s, p.source_type, t, p.target_type), _cause(p, s, t)))
        cells.append(F.struct(F.lit(p.target).alias("column_name"), cause.alias("cause")))
    cells = F.array(*cells).cast("array<struct<column_name:string,cause:string>>")
    return (left.join(right, "k", "left").select("k", F.explode(cells).alias("cell")).filter("cell.cause is not null")
            .groupBy("cell.column_name", "cell.cause").agg(F.count("*").alias("cells"), F.min("k").alias(f"first_{target_key}")))
