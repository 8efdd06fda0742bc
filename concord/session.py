"""Session settings and the shared working folder.

Checks stage their failing rows, run logs and loaded marts under one working folder.  On a
cluster that folder must be shared storage, so it is taken from ``spark.checkpoint.dir``;
only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings that suit reconciliation jobs: adaptive execution re-plans joins from real
# sizes, splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "concord", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is also set as
    its checkpoint directory.  Any other session must name shared storage itself.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not base:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            base = current.get()
    if base:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running checks")
    base = tempfile.mkdtemp(prefix="concord-")
    sc.setCheckpointDir(base)
    return base


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint base, unique to this call."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary_stages(spark: SparkSession):
    """Delete, when the block ends, the rows that this thread's ``materialize`` calls wrote in it.

    What is built on them must have been written or collected by then.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str = "staged") -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the checkpoint base, and read it back.

    This cuts the lineage like ``checkpoint()`` but runs a single job (an uncached
    ``checkpoint()`` computes its plan twice) and stores the rows columnar and compressed.
    A lost executor afterwards costs a re-read, never a recomputation.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    # Parquet has no untyped column: a column that is null by construction is stored as text.
    cols = [F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, T.NullType)
            else F.col(f"`{f.name}`") for f in df.schema.fields]
    df.select(*cols).write.parquet(path)
    return spark.read.parquet(path)
