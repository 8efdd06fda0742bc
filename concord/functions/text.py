"""Text helpers built from Spark SQL functions (all run inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace in the Unicode sense (tabs, non-breaking and ideographic
# spaces, line separators) plus the ASCII file/group/record/unit separators, the same set a
# Python str.strip() removes.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Tokens that a delimited extract uses for a missing value; a field equal to one of them
# (or empty) reads as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def canonical_text(c: Column) -> Column:
    """Render any value as text and strip outer whitespace (null stays null)."""
    return strip_text(c.cast("string"))


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of the missing-value tokens, else the text unchanged."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def concat_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, a null part read as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def split_key_list(c: Column) -> Column:
    """Comma-separated key names as an array: trimmed, lower-cased, empty entries dropped."""
    parts = F.transform(F.split(c, ","), lambda k: F.lower(strip_text(k)))
    return F.filter(parts, lambda k: k != F.lit(""))


def decode_extract(c: Column) -> Column:
    """Source extract as stored in a spec: ``&quote&`` back to a quote, outer blanks removed."""
    return strip_text(F.replace(c, F.lit("&quote&"), F.lit("'")))


def encode_extract(c: Column) -> Column:
    """Source extract as a spec stores it: every single quote written as ``&quote&``."""
    return F.replace(c, F.lit("'"), F.lit("&quote&"))


def is_select(c: Column) -> Column:
    """True when the (decoded) extract is a query: it starts with the word SELECT, any case."""
    return F.coalesce(c.rlike(r"(?i)^select\b"), F.lit(False))


def drop_trailing_semicolon(c: Column) -> Column:
    """Remove one trailing semicolon and the blanks before it; inner semicolons stay."""
    return F.regexp_replace(c, r"\s*;\s*\z", "")
