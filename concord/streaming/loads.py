"""Check warehouse rows as their loads arrive, against a static source table.

Each micro-batch is checked exactly as the batch check checks target rows (``KeyedCheck``),
but against only the slice of the source its keys can match: the batch's smallest and largest
key bound a range filter that Parquet pushes down to row-group statistics, so a load of recent
orders reads recent source rows instead of shuffling the whole source every batch.

A key arriving a second time (in the same batch or any earlier one), or a null key, stops the
check (STOPPED), as in the batch check.  Keys of earlier batches are kept in a table written one
partition per batch and range-filtered the same way.

After every micro-batch the updated summary is written as that batch's partition, and the
failing rows of the batch to the report table; a replayed batch overwrites its own partitions
and reads only partitions of earlier batches, so a restart neither repeats nor loses a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from concord.operators.columns import find_columns, pair_columns
from concord.operators.keys import key_profile
from concord.plans.reconcile import KeyedCheck

SUMMARY_SCHEMA = ("execution_status string, test_result string, compared_rows bigint, "
                  "compared_columns int, mismatch_count bigint, source_only_rows bigint, "
                  "target_only_rows bigint")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


class LoadStreamCheck:
    def __init__(self, spark: SparkSession, source: DataFrame, target_schema, keys: list[str],
                 out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.source = source
        self.key_names = [k.strip().lower() for k in keys]
        self.source_keys = find_columns(source, self.key_names)
        target_like = spark.createDataFrame([], target_schema)
        self.target_keys = find_columns(target_like, self.key_names)
        self.pairs = pair_columns(source, target_like, self.source_keys, self.target_keys)
        self.source_profile = key_profile(source, self.source_keys)
        kinds = {k: target_like.schema[c].dataType for k, c in zip(self.key_names, self.target_keys)}
        for p in self.pairs:
            kinds |= {p.source + "_src": p.source_type, p.target + "_tgt": p.target_type}
        self.report_schema = T.StructType([T.StructField(n, kind) for n, kind in {**kinds, "target_only": T.BooleanType()}.items()])

    def _read(self, name: str, before: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.out}/{name}").filter(F.col("batch") < before)
        except AnalysisException:
            return None

    def _in_range(self, df: DataFrame, cols: list[str], lo, hi) -> DataFrame:
        """Rows whose (first) key lies within the batch's key range; pushed down to the scan."""
        c = F.col(f"`{cols[0]}`")
        return df.filter(c.between(F.lit(lo), F.lit(hi)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        tk = self.target_keys
        # The micro-batch is read several times below; keep it for the length of this call.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        keys = batch.select(*[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(tk)])
        null_key = reduce(lambda a, b: a | b, [F.col(f"k{i}").isNull() for i in range(len(tk))])
        stats = keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).alias("nulls"),
            F.count_if(~null_key & (F.col("n") > 1)).alias("repeats"),
            F.min("k0").alias("lo"), F.max("k0").alias("hi")).first()
        repeats_here = stats["repeats"]
        repeats_before = 0
        seen = self._read("keys", batch_id)
        if seen is not None and stats["lo"] is not None:
            seen_in_range = self._in_range(seen, ["k0"], stats["lo"], stats["hi"])
            repeats_before = keys.join(seen_in_range.drop("batch"), keys.columns, "left_semi").limit(1).count()
        fails = t_only = 0
        if stats["rows"] and stats["lo"] is not None:
            source = self._in_range(self.source, self.source_keys, stats["lo"], stats["hi"])
            check = KeyedCheck(source, batch.filter(~reduce(
                lambda a, b: a | b, [F.col(f"`{k}`").isNull() for k in tk])), self.key_names)
            failing = check.failing_rows()
            report_cols = [F.col(f"k{i}").alias(k) for i, k in enumerate(self.key_names)]
            for j, p in enumerate(check.pairs):
                report_cols += [F.col(f"s{j}").alias(p.source + "_src"), F.col(f"t{j}").alias(p.target + "_tgt")]
            report_cols.append((~F.col("_s")).alias("target_only"))
            # Counts are observed while the failing rows are written: no second pass.
            seen_rows = Observation(f"batch-{batch_id}")
            observed = failing.select(*report_cols).observe(
                seen_rows, F.count(F.lit(1)).alias("fails"), F.count_if("target_only").alias("t_only"))
            _write_batch(observed, f"{self.out}/report", batch_id)
            fails, t_only = seen_rows.get["fails"], seen_rows.get["t_only"]
        _write_batch(keys.filter(~null_key).sortWithinPartitions("k0"), f"{self.out}/keys", batch_id)
        prev = self._previous(batch_id)
        stopped = ((prev["stopped"] if prev else False) or stats["nulls"] > 0 or repeats_here > 0
                   or repeats_before > 0 or not self.source_profile.is_unique)
        state = [((prev["rows"] if prev else 0) + stats["rows"], (prev["fails"] if prev else 0) + fails,
                  (prev["t_only"] if prev else 0) + t_only, stopped)]
        _write_batch(spark.createDataFrame(state, "rows bigint, fails bigint, t_only bigint, stopped boolean"),
                     f"{self.out}/summary", batch_id)
        batch.unpersist()

    def _previous(self, before: int):
        prior = self._read("summary", before)
        return None if prior is None else prior.orderBy(F.col("batch").desc()).first()

    def report(self) -> DataFrame:
        """Failing target rows found so far, with both sides' values; no rows if none failed."""
        found = self._read("report", 1 << 62)
        return self.spark.createDataFrame([], self.report_schema) if found is None else found.drop("batch")

    def summary(self) -> DataFrame:
        """The running verdict after the latest processed batch, as one summary row."""
        prev = self._previous(1 << 62)
        if prev is None:
            rows, fails, t_only, stopped = 0, 0, 0, not self.source_profile.is_unique
        else:
            rows, fails, t_only, stopped = prev["rows"], prev["fails"], prev["t_only"], prev["stopped"]
        if stopped:
            return self.spark.createDataFrame([("STOPPED",) + (None,) * 6], SUMMARY_SCHEMA)
        matched = rows - t_only
        return self.spark.createDataFrame(
            [("SUCCESS", "PASS" if fails == 0 else "FAIL", rows, len(self.pairs), fails,
              self.source_profile.rows - matched, t_only)], SUMMARY_SCHEMA)


def reconcile_load_stream(spark: SparkSession, source: DataFrame, target_stream: DataFrame,
                          keys: list[str], out_dir: str, checkpoint_dir: str) -> LoadStreamCheck:
    """Check every arriving micro-batch of ``target_stream`` until no input is left."""
    job = LoadStreamCheck(spark, source, target_stream.schema, keys, out_dir)
    query = (target_stream.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{checkpoint_dir}/loads")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job
