"""Delimited extract files: from raw lines to named fields, with built-in SQL functions only.

Input is a DataFrame of lines (file_name, line_no, line) such as ``lines_frame`` reads from
text files.  Line 1 of each file is its header.  One trailing carriage return is removed from
every line and blank lines are skipped.  Fields are split on the separator; a field enclosed
in double quotes may contain the separator and doubled quotes, and loses its enclosing quotes.
A field that is empty or a missing-value token reads as null.  A line with fewer fields than
the header is padded with nulls; a line with more is quarantined.

Splitting is one regular-expression pass per line (possessive quantifiers, so long quoted
fields cannot make the matcher backtrack or recurse), all inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.text import NULL_TOKENS
from concord.operators.position import row_position
from concord.session import materialize


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    not_sep = "[^" + s + "]"
    return '((?:"(?:[^"]++|"")*+"(?=' + s + ')|' + not_sep + '*+))' + s


def split_fields(line: Column, sep: str = "|") -> Column:
    """Array of the raw fields of a line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(_field_pattern(sep)), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner ones; other fields unchanged."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_values(line: Column, sep: str = "|", null_tokens=NULL_TOKENS) -> Column:
    """Array of the field values of a line: unquoted, missing-value tokens as null."""
    return F.transform(split_fields(line, sep),
                       lambda f: F.when(unquote(f).isin(*null_tokens), F.lit(None).cast("string"))
                       .otherwise(unquote(f)))


def lines_frame(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read delimited text files as (file_name, line_no, line), numbering lines from 1.

    Files are read line by line and split like any text source, so one very large file is
    read by many tasks.  Each line keeps its split's start offset and an id that increases
    within the split; numbering per file by (split start, id) with ``row_position`` restores
    file order without moving a whole file into one task.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    numbered = row_position(raw, ["file_name"], [F.col("_block").asc(), F.col("_seq").asc()], name="_pos")
    return numbered.select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_delimited(spark: SparkSession, paths: list[str] | str, sep: str = "|",
                   null_tokens=NULL_TOKENS) -> "ParsedExtracts":
    """Read pipe-delimited (or other ``sep``) files with a header line into parsed extracts."""
    return ParsedExtracts(lines_frame(spark, paths), sep, null_tokens)


class ParsedExtracts:
    """Parsed view of a lines frame: headers, data lines with their fields, quarantine."""

    def __init__(self, lines: DataFrame, sep: str = "|", null_tokens=NULL_TOKENS):
        text = F.regexp_replace(F.col("line"), r"\r\z", "")
        clean = lines.select("file_name", F.col("line_no").cast("long").alias("line_no"),
                             text.alias("text"))
        # One header per file, written first: Spark then knows its size and sends a small table of
        # headers to the lines instead of shuffling the lines by file.
        self.headers = materialize(clean.filter(F.col("line_no") == 1)
                                   .select("file_name", F.transform(split_fields(F.col("text"), sep), unquote)
                                           .alias("header")), "headers")
        # Lines are split below the join, so that its condition and its output share the fields.
        data = (clean.filter((F.col("line_no") > 1) & ~F.col("text").rlike(r"^\s*\z"))
                .select("file_name", "line_no", field_values(F.col("text"), sep, null_tokens).alias("fields")))
        self.lines = data.join(self.headers, "file_name").select("file_name", "line_no", "header", "fields")
        too_long = F.size("fields") > F.size("header")
        self.quarantine = self.lines.filter(too_long).select("file_name", "line_no")
        self.rows = self.lines.filter(~too_long)

    def cells(self) -> DataFrame:
        """One row per data line and header column: file_name, line_no, column_name, value."""
        pairs = F.transform(F.col("header"), lambda h, i: F.struct(
            h.alias("column_name"), F.try_element_at(F.col("fields"), i + 1).alias("value")))
        return (self.rows.select("file_name", "line_no", F.explode(pairs).alias("c"))
                .select("file_name", "line_no", "c.column_name", "c.value"))

    def shapes(self) -> DataFrame:
        """Per file: data rows, header columns and quarantined lines."""
        counts = self.lines.groupBy("file_name").agg(
            F.count_if(F.size("fields") <= F.size("header")).cast("long").alias("data_rows"),
            F.count_if(F.size("fields") > F.size("header")).cast("long").alias("quarantined_lines"))
        return (self.headers.join(counts, "file_name", "left")
                .select("file_name", F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
                        F.size("header").cast("int").alias("columns"),
                        F.coalesce("quarantined_lines", F.lit(0)).cast("long").alias("quarantined_lines")))
