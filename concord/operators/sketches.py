"""Cheap whole-table summaries: approximate distinct counts and multiset fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two differently salted 64-bit hashes per row give a 128-bit multiset fingerprint.
_SALTS = ("concord-fingerprint-a", "concord-fingerprint-b")


def row_hash(cols: list[Column], salt: str) -> Column:
    """64-bit hash of a row in which a null is marked, so (null, 'a') differs from ('a', null)."""
    parts = []
    for c in cols:
        parts.extend([c.isNull(), c])
    return F.xxhash64(F.lit(salt), *parts)


def multiset_fingerprint(df: DataFrame, cols: list[Column]) -> DataFrame:
    """One row: rows and two exact sums of salted row hashes.

    Sums are order independent and merge by partial aggregation, so the fingerprint costs one
    scan and no shuffle of rows.  Two different multisets agree on both sums with negligible
    probability (about 2^-64 each for independent hashes).
    """
    sums = [F.sum(row_hash(cols, s).cast("decimal(38,0)")).alias(f"h{i}")
            for i, s in enumerate(_SALTS)]
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"), *sums)


def approx_distinct(df: DataFrame, cols: list[str], rsd: float = 0.005) -> Column:
    """HyperLogLog++ estimate of the distinct tuples of ``cols`` (nulls count as values)."""
    return F.approx_count_distinct(F.struct(*[F.col(f"`{c}`") for c in cols]), rsd)
