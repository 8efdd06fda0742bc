"""Key profiles: do the business keys identify rows?

Only the key columns are read and shuffled, and counting is partial-aggregated on the map
side, so a key held by a third of all rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyProfile:
    rows: int
    null_key_rows: int
    distinct_keys: int
    repeated_keys: int

    @property
    def is_unique(self) -> bool:
        return self.null_key_rows == 0 and self.repeated_keys == 0


def key_profile_frame(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, null_key_rows, distinct_keys (without nulls), repeated_keys."""
    cols = [F.col(f"`{k}`") for k in keys]
    grouped = (df.select(*[c.alias(f"k{i}") for i, c in enumerate(cols)])
               .groupBy(*[f"k{i}" for i in range(len(cols))])
               .agg(F.count(F.lit(1)).alias("n")))
    g_null = reduce(lambda a, b: a | b, [F.col(f"k{i}").isNull() for i in range(len(cols))]) \
        if cols else F.lit(False)
    return grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(g_null, F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count_if(~g_null).cast("long").alias("distinct_keys"),
        F.count_if(~g_null & (F.col("n") > 1)).cast("long").alias("repeated_keys"),
    )


def key_profile(df: DataFrame, keys: list[str]) -> KeyProfile:
    """Run the profile and return its four counts."""
    r = key_profile_frame(df, keys).first()
    return KeyProfile(r["rows"], r["null_key_rows"], r["distinct_keys"], r["repeated_keys"])


def table_shape(df: DataFrame) -> tuple[int, int]:
    """Row and column counts."""
    return df.count(), len(df.columns)
