"""Which columns a check compares, decided from the two schemas alone (no data is read)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class UnknownKeyError(KeyError):
    """A key name that is not a column of the table it should identify."""


@dataclass(frozen=True)
class ColumnPair:
    """One compared pair: a target column and the source column of the same name."""

    ordinal: int
    target: str
    source: str
    target_type: T.DataType
    source_type: T.DataType


def find_columns(df: DataFrame, names: list[str], case_insensitive: bool = True) -> list[str]:
    """The table's own spelling of each name; raises UnknownKeyError for a missing one."""
    found = []
    for name in names:
        want = name.strip()
        matches = [c for c in df.columns
                   if (c.lower() == want.lower() if case_insensitive else c == want)]
        if not want or not matches:
            raise UnknownKeyError(f"key {name!r} is not a column of ({', '.join(df.columns)})")
        found.append(matches[0])
    return found


def pair_columns(source: DataFrame, target: DataFrame, source_keys: list[str],
                 target_keys: list[str], case_insensitive: bool = True) -> list[ColumnPair]:
    """Pair every non-key target column with the source column of the same name.

    Names match ignoring case (or exactly when ``case_insensitive`` is false); pairs are
    numbered from 1 in target column order, and a column found on one side only is skipped.
    """
    def norm(name: str) -> str:
        return name.lower() if case_insensitive else name

    s_types = {f.name: f.dataType for f in source.schema.fields}
    s_keys = {norm(k) for k in source_keys}
    s_by_name: dict[str, str] = {}
    for f in source.schema.fields:
        if norm(f.name) not in s_keys:
            s_by_name.setdefault(norm(f.name), f.name)
    t_keys = {norm(k) for k in target_keys}
    pairs = []
    for f in target.schema.fields:
        if norm(f.name) in t_keys or norm(f.name) not in s_by_name:
            continue
        s_name = s_by_name[norm(f.name)]
        pairs.append(ColumnPair(len(pairs) + 1, f.name, s_name, f.dataType, s_types[s_name]))
    return pairs


def pairs_frame(spark: SparkSession, pairs: list[ColumnPair]) -> DataFrame:
    """The numbered mapping as a DataFrame (ordinal, target_column, source_column)."""
    schema = "ordinal int, target_column string, source_column string"
    return spark.createDataFrame([(p.ordinal, p.target, p.source) for p in pairs], schema)


def common_columns(left: list[str], right: list[str]) -> list[str]:
    """Names present in both lists (case and blanks significant), in code-point order."""
    shared = set(left) & set(right)
    return sorted(shared, key=lambda s: [ord(ch) for ch in s])
