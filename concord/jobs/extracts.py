"""Jobs over the raw lines of pipe-delimited extract files (table flat_file_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.plans.files import ExtractPairs, file_sets
from concord.session import new_workspace
from concord.sources.delimited import ParsedExtracts
from concord.sources.sinks import export_report, read_csv_export

KEY = "Order ID"


def _plain_names(df: DataFrame) -> DataFrame:
    """Column names with ``_`` for each blank."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def parsed(spark: SparkSession, data_dir: str) -> ParsedExtracts:
    return ParsedExtracts(spark.read.parquet(f"{data_dir}/flat_file_lines.parquet"))


def parse_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named fields of every data line: file_name, line_no, column_name, value."""
    return parsed(spark, data_dir).cells()


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with more fields than their file's header, by file name and line number."""
    return parsed(spark, data_dir).quarantine


def file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows, header columns and quarantined lines of every extract file."""
    return parsed(spark, data_dir).shapes()


def common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns shared by both files of each pair, numbered in code-point order."""
    return ExtractPairs(parsed(spark, data_dir)).common_columns()


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted position of every data row within its file."""
    return ExtractPairs(parsed(spark, data_dir)).positions().select("file_name", "line_no", "position")


def reconcile_files_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed comparison of each extract pair on Order ID."""
    return ExtractPairs(parsed(spark, data_dir)).keyed_summary(KEY)


def reconcile_files_nulls_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed comparison in which two empty cells count as equal."""
    return ExtractPairs(parsed(spark, data_dir)).keyed_summary(KEY, nulls_equal=True)


def reconcile_files_require_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed comparison that stops a pair whose key is null or repeated within a file."""
    pairs = ExtractPairs(parsed(spark, data_dir))
    status = pairs.key_status(KEY)
    summary = pairs.keyed_summary(KEY)
    ok = F.col("execution_status") == "SUCCESS"
    return status.join(summary, "file_pair", "left").select(
        "file_pair", "execution_status",
        F.when(ok, F.col("compared_rows")).alias("compared_rows"),
        F.when(ok, F.col("mismatch_count")).alias("mismatch_count"),
        F.when(ok, F.col("test_result")).alias("test_result"))


def reconcile_sorted_files_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional comparison of each extract pair after sorting by every common column."""
    return ExtractPairs(parsed(spark, data_dir)).sorted_summary()


def reconcile_sorted_files_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional comparison sorted by Country, Region and Order Date, ties in file order."""
    return ExtractPairs(parsed(spark, data_dir)).sorted_summary(ties="file")


def reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing aligned rows of the keyed comparison of each extract pair, both sides' values."""
    return ExtractPairs(parsed(spark, data_dir)).failing_alignments(KEY)


def reconcile_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every key that fails the keyed comparison, each listed once per file."""
    return ExtractPairs(parsed(spark, data_dir)).keyed_report(KEY)


def reconcile_sorted_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing positions of the positional comparison of each extract pair, both whole rows."""
    return ExtractPairs(parsed(spark, data_dir)).sorted_report()


def reconcile_sorted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing positions of the positional comparison, under names without blanks."""
    return _plain_names(reconcile_sorted_files_report(spark, data_dir))


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five data rows of every file, in file order and as sorted for the comparison."""
    return _plain_names(ExtractPairs(parsed(spark, data_dir)).previews())


def diff_files_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the files of a pair hold unequally often, compared without key or position."""
    return _plain_names(ExtractPairs(parsed(spark, data_dir)).unshared_rows())


def suggest_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each column, and each two columns, would serve as the key of an extract pair."""
    return ExtractPairs(parsed(spark, data_dir)).key_candidates()


def reconcile_file_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all files without a Batch column with all others, by key and by position, and export what fails."""
    files = parsed(spark, data_dir)
    sets = ExtractPairs(file_sets(files, F.array_contains("header", "Batch")), sort_first=("Order Date", KEY))
    keys, folder, rows = ["Order Date", KEY], new_workspace(spark, "file-sets"), []
    for method, summary, report in (
            ("keyed", lambda: sets.keyed_summary(keys), lambda: sets.failing_alignments(keys)),
            ("sorted", sets.sorted_summary, lambda: _plain_names(sets.sorted_report()))):
        found, exported = summary().first(), 0
        if found and found.test_result == "FAIL":
            failing = report()
            exported = read_csv_export(spark, export_report(failing, f"{folder}/{method}"), failing.schema).count()
        if found:
            rows.append((method, *found[1:], exported))
    return spark.createDataFrame(rows, "method string, compared_rows bigint, compared_columns int, mismatch_count bigint, "
                                       "mismatched_columns string, test_result string, exported_rows bigint")


def realign_sorted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each extract pair that differ in sorted order, without a missing row shifting all later ones."""
    return _plain_names(ExtractPairs(parsed(spark, data_dir)).realigned_report())
