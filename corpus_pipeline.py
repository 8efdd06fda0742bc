"""Turn raw documents into training data: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes each result to the
shared folder and hands what it reads back to the next stage.  All stages but the last return
documents with their own columns; mixing adds ``training_place``, by which the token files are sorted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.decontamination import find_passages
from concord.llm.mixing import plan_mix, training_order
from concord.llm.near_duplicates import near_duplicates
from concord.llm.quality_classifier import score_quality
from concord.llm.token_files import read_document_index, write_token_blocks
from concord.operators.sketches import row_hash
from concord.session import materialize, new_workspace


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of id and text, which is never null.

    Ids may be null or stand for several texts; rows with the same key are copies of each other.
    """
    return docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def _kept(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose key is an ``id`` of ``found``, with all their columns."""
    return keyed.join(found.select(F.col("id").alias("row_key")).distinct(), "row_key", "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, does not reject."""
    keyed = _keyed(docs)
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
              .join(keyed.select("doc_id", "row_key"), "doc_id"))
    scored = score_quality(keyed, labels, F.lit(True), id_col="row_key")
    return _kept(keyed, scored.filter("score >= 0.5")).drop("row_key")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id, null before all others, of every group of near duplicates."""
    keyed = _keyed(docs)
    first = _kept(keyed, near_duplicates(keyed, id_col="row_key").filter("id = component"))
    return first.dropDuplicates(["row_key"]).drop("row_key")


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    benchmark, keyed = spark.read.parquet(f"{data_dir}/benchmark.parquet"), _keyed(docs)
    clean = find_passages(keyed, benchmark, id_col="row_key").filter(F.size("items") == 0)
    return _kept(keyed, clean).drop("row_key")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of training (``training_place``).

    The mix is planned on ids and sizes; whole rows join it once, before they are sorted.  Rows that are
    equal in every column keep a place each, and one of them stands for all in the join.
    """
    whole_row = F.struct("doc_id", row_hash([F.col(f"`{c}`") for c in docs.columns], "row").alias("row_hash"))
    plan = training_order(plan_mix(docs.select("doc_id", "text", "source", whole_row.alias("row_key")), keep=["row_key"]))
    places = plan.select(F.col("kept.row_key"), F.struct("position", "id", "copy").alias("training_place"))
    rows = docs.select(whole_row.alias("row_key"), F.struct("*").alias("doc")).dropDuplicates(["row_key"])
    return places.join(rows, "row_key").select("doc.*", "training_place").orderBy("training_place")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bit-packed token ids of all documents in training order, and where each document lies in them."""
    path = new_workspace(spark, "training-tokens")
    write_token_blocks(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                       order_col="training_place")
    return read_document_index(spark, path).withColumnRenamed("id", "doc_id").withColumn("path", F.lit(path))


STAGES = [("quality classifier", good_quality), ("near-duplicate removal", one_of_each),
          ("benchmark decontamination", decontaminated), ("mixing to target weights", mixed),
          ("token output", encoded)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the index of the token files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
