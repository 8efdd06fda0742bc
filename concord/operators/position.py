"""Sorted positions without a single-partition window.

``row_number()`` over a window without partitioning moves every row to one task.  Here rows
are range-partitioned on the full ordering instead, so partition *i* holds a contiguous slice
of the order.  Each partition numbers its own rows; a small table of per-partition counts
gives every slice its offset.  A group (a file, say) may span many partitions, so even a group
holding a third of all rows is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.session import materialize


def row_position(df: DataFrame, group_cols: list[str], order: list[Column],
                 name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row within its group under ``order``.

    ``group_cols`` must be non-null.  Rows tied on every ordering expression may exchange
    positions among themselves; positions within a group have no gaps.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(c) for c in group_cols]
    # Slice ids and in-slice order are written once to shared storage, so the counting pass
    # and the numbering pass see exactly the same slices even if a task reruns.
    ranged = materialize(df.repartitionByRange(n, *groups, *order)
                         .sortWithinPartitions(*groups, *order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    counts = (ranged.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_cols, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per slice and group; adaptive execution broadcasts it by its
    # measured size.
    out = ranged.join(offsets, ["_pid", *group_cols])
    return (out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
            .drop("_pid", "_mid", "_first", "_offset"))
