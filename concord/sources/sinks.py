"""Writing results: tables that replace or must not exist yet, and a lossless CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from concord.sources.versions import TableExistsError, VersionedTable


def write_replace(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table at ``path``, replacing any table there at once when all rows are written.

    Read it with ``concord.sources.versions.read_table``.
    """
    VersionedTable(df.sparkSession, path).replace(df)


def write_replace_table(df: DataFrame, name: str) -> None:
    """Write ``df`` as the catalog table ``name``, replacing any table of that name."""
    df.write.mode("overwrite").saveAsTable(name)


def write_create_table(df: DataFrame, name: str) -> None:
    """Write ``df`` as the new catalog table ``name``; fail, writing nothing, if it exists."""
    try:
        df.write.mode("errorifexists").saveAsTable(name)
    except AnalysisException as exc:
        if "already exists" in str(exc) or "TABLE_OR_VIEW_ALREADY_EXISTS" in str(exc):
            raise TableExistsError(f"table {name} already exists") from exc
        raise


def write_replace_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Write ``df`` to a database table through JDBC, dropping and recreating it."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def write_create_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Write ``df`` to a new database table through JDBC; fail if the table exists."""
    df.write.mode("errorifexists").jdbc(url, table, properties=properties or {})


def write_create(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new table at ``path``; fail (writing nothing) if one exists."""
    VersionedTable(df.sparkSession, path).create(df)


# Options under which every value survives a write and a read: outer blanks are kept, a null
# is written as an unquoted empty field and an empty string as a quoted one (""), quotes are
# doubled, embedded line breaks stay inside quoted values and times keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# On reading, a quoted empty field first becomes this marker (an unquoted one becomes null);
# the marker is then turned back into the empty string.
_EMPTY_MARK = "\u0000empty\u0000"


def export_report(report: DataFrame, folder: str, when=None) -> str:
    """Export a report under ``folder`` as ``rec_<day of year><year><time>.csv``; returns the path."""
    from concord.functions.stamps import export_name, now_unique
    path = f"{folder.rstrip('/')}/{export_name(when or now_unique())}"
    export_csv(report, path)
    return path


def export_csv(report: DataFrame, path: str) -> None:
    """Write a report as comma-separated text with a header, in the report's row order.

    The files are compressed with gzip: every failing run has an export of its own, and they add up.
    """
    report.write.mode("errorifexists").options(**CSV_OPTIONS, compression="gzip").csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with the report's own column types, nulls and empty strings apart."""
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
          .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
