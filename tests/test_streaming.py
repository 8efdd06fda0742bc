"""Streaming jobs reach the batch results whatever the arrival order, and resume cleanly."""

from pyspark.sql import functions as F

from concord.jobs import extracts, orders
from concord.session import new_workspace
from concord.streaming.extracts import parse_extract_stream
from concord.streaming.loads import reconcile_load_stream


def arrivals(df, folder, parts=4, seed=11):
    df.withColumn("_r", F.rand(seed)).repartitionByRange(parts, "_r").drop("_r").write.parquet(folder)


def test_parse_stream_equals_batch_parse_and_resumes(spark, small_dir):
    base = new_workspace(spark, "t-stream-extracts")
    lines = spark.read.parquet(f"{small_dir}/flat_file_lines.parquet")
    # Line 1 of every file (the header) arrives only in the second run, so data lines wait.
    arrivals(lines.filter(F.col("line_no") % 3 != 1), f"{base}/in/a")

    def stream():
        return spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")

    first = parse_extract_stream(spark, stream(), f"{base}/out", f"{base}/ckpt")
    assert first.cells().count() == 0
    arrivals(lines.filter(F.col("line_no") % 3 == 1), f"{base}/in/b", seed=5)
    job = parse_extract_stream(spark, stream(), f"{base}/out", f"{base}/ckpt")
    want = sorted(extracts.parse_delimited_files(spark, small_dir).collect())
    assert sorted(job.cells().collect()) == want


def test_load_stream_equals_batch_summary(spark, small_dir):
    base = new_workspace(spark, "t-stream-loads")
    target = spark.read.parquet(f"{small_dir}/wh_orders.parquet")
    early = F.col("etl_batch_id") < 20
    arrivals(target.filter(early), f"{base}/in/a", parts=3)
    source = spark.read.parquet(f"{small_dir}/nw_orders.parquet")

    def run():
        stream = spark.readStream.schema(target.schema).option("maxFilesPerTrigger", 2).parquet(f"{base}/in/*")
        return reconcile_load_stream(spark, source, stream, ["OrderID"], f"{base}/out", f"{base}/ckpt")

    partial = run().summary().first()
    assert partial["compared_rows"] == target.filter(early).count()
    # The rest of the loads arrive; the job resumes from its checkpoint.
    arrivals(target.filter(~early), f"{base}/in/b", parts=3)
    job = run()
    assert job.summary().collect() == orders.reconcile_tables_summary(spark, small_dir).collect()
    assert job.report().count() == job.summary().first()["mismatch_count"]
    # A restart with nothing new changes nothing.
    assert run().summary().collect() == job.summary().collect()


def test_repeated_key_in_a_later_batch_stops(spark, small_dir):
    base = new_workspace(spark, "t-stream-stop")
    target = spark.read.parquet(f"{small_dir}/wh_orders.parquet")
    target.write.parquet(f"{base}/in/a")
    target.limit(1).write.parquet(f"{base}/in/b")
    stream = spark.readStream.schema(target.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
    source = spark.read.parquet(f"{small_dir}/nw_orders.parquet")
    job = reconcile_load_stream(spark, source, stream, ["OrderID"], f"{base}/out", f"{base}/ckpt")
    assert job.summary().first()["execution_status"] == "STOPPED"
