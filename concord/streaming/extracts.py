"""Parse extract lines as they arrive; lines that come before their file's header wait for it.

Per micro-batch ``N`` the job reads the lines still waiting after batch ``N-1``, adds the new
lines, and parses every line whose file header (line 1) has arrived in any batch up to ``N``.
Outputs are written to ``batch=N`` partitions (parsed cells, quarantined lines, headers and
the lines still waiting), replacing that partition on a replay, so the final tables are exact
whatever the arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from concord.sources.delimited import ParsedExtracts

LINE_SCHEMA = "file_name string, line_no bigint, line string"
CELL_SCHEMA = "file_name string, line_no bigint, column_name string, value string"


def _read_batches(spark: SparkSession, path: str, upto: int, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).filter(F.col("batch") <= upto).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


class ExtractStream:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # The micro-batch feeds several writes below; keep it for the length of this call.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        lines = batch.select("file_name", F.col("line_no").cast("long"), "line")
        headers = lines.filter(F.col("line_no") == 1)
        _write_batch(headers, f"{self.out}/headers", batch_id)
        waiting = spark.createDataFrame([], LINE_SCHEMA)
        if _exists(spark, f"{self.out}/waiting"):
            waiting = (spark.read.parquet(f"{self.out}/waiting")
                       .filter(F.col("batch") == batch_id - 1).drop("batch"))
        candidates = lines.filter(F.col("line_no") > 1).unionByName(waiting)
        known = _read_batches(spark, f"{self.out}/headers", batch_id, LINE_SCHEMA)
        ready = candidates.join(known.select("file_name").distinct(), "file_name", "left_semi")
        still = candidates.join(known.select("file_name").distinct(), "file_name", "left_anti")
        parsed = ParsedExtracts(known.unionByName(ready))
        _write_batch(parsed.cells(), f"{self.out}/cells", batch_id)
        _write_batch(parsed.quarantine, f"{self.out}/quarantine", batch_id)
        _write_batch(still, f"{self.out}/waiting", batch_id)
        batch.unpersist()

    def _read_or_empty(self, name: str, schema: str) -> DataFrame:
        if _exists(self.spark, f"{self.out}/{name}"):
            return self.spark.read.parquet(f"{self.out}/{name}").drop("batch")
        return self.spark.createDataFrame([], schema)

    def cells(self) -> DataFrame:
        """Parsed cells so far: file_name, line_no, column_name, value."""
        return self._read_or_empty("cells", CELL_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Quarantined lines so far: file_name, line_no."""
        return self._read_or_empty("quarantine", "file_name string, line_no bigint")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def parse_extract_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str) -> ExtractStream:
    """Run the parsing stream over a streaming lines frame until no input is left."""
    job = ExtractStream(spark, out_dir)
    query = (lines.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return job
