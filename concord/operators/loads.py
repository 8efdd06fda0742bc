"""Distinct keys of a table that arrives in loads, estimated without reading earlier loads again.

A small sketch of its keys is stored with every load.  Sketches of several loads merge into the sketch of
all their rows, in which a key that came several times counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.operators.sketches import row_hash
from concord.session import materialize
from concord.sources.versions import VersionedTable

SKETCH_BITS = 16  # 2^16 registers: 32 KB a load, a standard error of 0.4%


class LoadKeys:
    """Row counts and key sketches of the loads taken in so far, stored in the folder ``path``.

    ``load_col`` tells loads apart and orders them; rows without one are a load of their own, the first.
    """

    def __init__(self, spark: SparkSession, path: str, load_col: str, keys: list[str]):
        self.table, self.load_col, self.keys = VersionedTable(spark, path), load_col, keys

    def take_in(self, rows: DataFrame) -> None:
        """Store what later estimates need of the loads in ``rows``, each of which must be there in full.

        A load that was taken in before is replaced, so a repeated delivery changes nothing.
        """
        key = row_hash([F.col(f"`{k}`") for k in self.keys], "load-keys")
        new = rows.groupBy(F.col(f"`{self.load_col}`").alias("load")).agg(
            F.count("*").alias("rows"), F.hll_sketch_agg(key, SKETCH_BITS).alias("sketch"))
        # A sketch that was never merged estimates by the order in which its rows came.
        new = materialize(new.withColumn("sketch", F.hll_union("sketch", "sketch")), "load-keys")
        if self.table.version():
            self.table.replace_keys(new, new.select("load"))
        else:
            self.table.replace(new)

    def estimates(self) -> DataFrame:
        """One row per load: ``rows`` and ``rows_so_far`` (exact), ``approx_keys`` and ``approx_keys_so_far``.

        The running figures pass through one task, which sees one row of fixed size per load.
        """
        so_far = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self.table.read().select(
            F.col("load").alias(self.load_col), "rows", F.sum("rows").over(so_far).alias("rows_so_far"),
            F.hll_sketch_estimate("sketch").cast("double").alias("approx_keys"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("approx_keys_so_far"))
