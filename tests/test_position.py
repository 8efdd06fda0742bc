"""Distributed sorted positions equal a global row_number, for any partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from concord.operators.position import row_position


def test_matches_global_row_number(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("big")).otherwise(F.concat(F.lit("g"), (F.col("id") % 4).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("v"), F.col("id")).repartition(13)
    got = row_position(df, ["g"], [F.col("v").asc(), F.col("id").asc()], num_partitions=9)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")) - 1)
    assert sorted(got.select("id", "position").collect()) == sorted(want.select("id", "position").collect())


def test_no_single_partition_window(spark):
    df = spark.range(0, 100).select((F.col("id") % 2).alias("g"), "id")
    plan = row_position(df, ["g"], [F.col("id").asc()])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
