"""Group near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

Texts with equal shingle sets are one node from the start.  Every node falls into one bucket per
band of its signature, and in each bucket only the first node is compared with the others, so that a
group of near copies costs as many comparisons as it has members, not their square.

Where a bucket then still holds several groups, all their nodes are compared across groups, by sketches
of 128 bytes that tell a lower bound of how many shingles two sets do not share.  Only pairs that this
bound allows leave the bucket, to be confirmed on their full sets.  So no link is lost between nodes
that share a band, and texts that are nearly, but not quite, similar enough make no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.components import connected_components
from concord.llm.texts import MIX, WordHashes, map_batches, mixed, text_runs
from concord.session import materialize

# At a similarity of 0.8, 42 bands of 6 bins miss a pair with a chance of about 3 in a million.
BANDS, BINS_PER_BAND = 42, 6
BINS = BANDS * BINS_PER_BAND
STARS = 2  # turns in which one node of each bucket is compared, before all are
SKETCH = 16  # 64-bit numbers in a sketch

# For each bin, the order in which it looks for a filled one.
_PROBES = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)


def shingle_sets(hashes: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the text of each.

    A shingle is ``width`` words in a row; a text with fewer words is one shingle, without words none.
    """
    ends = np.cumsum(sizes)
    text_of, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(hashes))
    left = np.repeat(ends, sizes) - place
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        inside = left > k
        shingles[inside] = mixed(shingles[inside] * MIX ^ hashes[place[inside] + k]) + np.uint64(k)
    first = place == np.repeat(ends - sizes, sizes)
    whole = (left >= width) | first
    shingles, text_of = shingles[whole], text_of[whole]
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])])[:len(shingles)]
    return shingles[new], text_of[new]


def signatures(shingles: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """The least shingle hash in each bin; empty bins borrow from the first filled one they probe."""
    spread = mixed(shingles * MIX)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full(texts * BINS, empty)
    np.minimum.at(least, text_of * BINS + (spread % np.uint64(BINS)).astype(np.int64), spread >> np.uint64(8))
    least = least.reshape(texts, BINS)
    filled = least.copy()
    row, column = np.nonzero((least == empty) & (least != empty).any(1)[:, None])
    for step in range(BINS):
        if not len(row):
            break
        found = least[row, _PROBES[column, step]]
        filled[row, column] = found
        row, column = row[found == empty], column[found == empty]
    return filled


def sketches(shingles: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Bits that say whether an odd number of a text's shingles fall on them.

    Shingles that two texts share cancel out, so their sketches differ in at most as many bits as there
    are shingles in only one of them.
    """
    place = mixed(mixed(shingles * MIX)) >> np.uint64(20)
    found = np.zeros(texts * SKETCH, np.uint64)
    np.bitwise_xor.at(found, text_of * SKETCH + (place // np.uint64(64) % np.uint64(SKETCH)).astype(np.int64),
                      np.uint64(1) << place % np.uint64(64))
    return found.reshape(texts, SKETCH)


def _sign(width: int):
    def sign(batches):
        hashes, row = WordHashes(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for ids, own in text_runs(batch, 1 << 21):
                shingles, text_of = shingle_sets(*hashes(own), width)
                bins = signatures(shingles, text_of, len(own)).reshape(len(own), BANDS, BINS_PER_BAND)
                bands = np.arange(BANDS, dtype=np.uint64) * MIX
                for k in range(BINS_PER_BAND):
                    bands = mixed(bands * MIX ^ bins[:, :, k])
                cut = np.searchsorted(text_of, np.arange(len(own) + 1))
                keys = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest()
                        for a, b in zip(cut, cut[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(own))), pa.array(ids, batch.schema.field("id").type),
                     pa.array(np.diff(cut)), pa.array(keys, pa.binary()),
                     *[pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * x.shape[1], pa.int32()),
                                                pa.array(x.reshape(-1).view(np.int64)))
                       for x in (bands, sketches(shingles, text_of, len(own)))]],
                    names=["row", "id", "n_shingles", "key", "bands", "sketch"])
                row += len(own)
    return sign


def _sets(width: int):
    def sets(batches):
        hashes = WordHashes()
        for batch in batches:
            for _, own in text_runs(batch, 1 << 21):
                shingles, text_of = shingle_sets(*hashes(own), width)
                cut = np.searchsorted(text_of, np.arange(len(own) + 1))
                keys = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest()
                        for a, b in zip(cut, cut[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(shingles.view(np.int64)))],
                    names=["key", "shingles"])
    return sets


def _may_be_similar(n, sketch, m, other, percent: int):
    """Whether sizes and sketches of two sets leave room for a link."""
    apart = sum((F.bit_count(sketch[k].bitwiseXOR(other[k])) for k in range(1, SKETCH)), F.bit_count(sketch[0].bitwiseXOR(other[0])))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def _read_sets(asked: DataFrame, nodes: DataFrame, source: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of some nodes, read from their texts again."""
    wanted = asked.join(nodes.select("node", "id", "key"), "node")
    read = map_batches(source.join(wanted.select("id").distinct(), "id", "left_semi"), _sets(width),
                       "key binary, shingles array<bigint>")
    return materialize(read.join(wanted.select("key", "node"), "key").dropDuplicates(["node"])
                       .select("node", "shingles"), "shingles")


def _confirmed(pairs: DataFrame, nodes: DataFrame, source: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    asked = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    sets = _read_sets(asked, nodes, source, width)
    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    # The second node's set moves along; the first one's, which many pairs may share, stays.
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .filter(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """The group of every document, one row each: ``id``, ``n_shingles`` and ``component``.

    Two texts are linked when their sets of ``width``-word shingles share ``percent`` of their union,
    confirmed on the full sets.  ``component`` is the smallest id that links lead to.

    Null texts and texts without words have no shingles and are linked with nothing.  Repeated rows
    keep a row each, in one group.  Rows with a null id are groups of their own, with a null
    component.  Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(source.dtypes)["id"]
    signed = materialize(map_batches(source, _sign(width), f"row bigint, id {kind}, n_shingles bigint, "
                                     "key binary, bands array<bigint>, sketch array<bigint>"), "signatures")
    able = signed.filter("n_shingles > 0 and id is not null")
    nodes = materialize(able.groupBy("key").agg(F.min_by(F.struct("row", "id", "n_shingles", "bands", "sketch"), "row").alias("n"))
                        .select("key", F.col("n.row").alias("node"), F.col("n.id").alias("id"), F.col("n.n_shingles").alias("n"),
                                "n.bands", "n.sketch"), "nodes")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sketched = nodes.select("node", "n", "sketch")
    groups = nodes.limit(0).select("node", F.col("node").alias("component"))
    links = None
    for turn in range(STARS + 1):
        known = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # The first star is that of the least node, which is the same in many buckets; later ones differ.
        order = F.xxhash64("node", "bucket") if turn else F.col("node")
        open_ = (known.groupBy("bucket").agg(F.min_by(F.struct("node", "component"), order).alias("first"),
                                             F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low <> high").select("bucket", "first"))
        left = materialize(known.join(open_, "bucket"), "buckets")
        side = lambda x: sketched.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
        alike = _may_be_similar(F.col("n_a"), F.col("sketch_a"), F.col("n_b"), F.col("sketch_b"), percent)
        if turn < STARS:
            pairs = (left.filter("component <> first.component").select(F.col("first.node").alias("a"), F.col("node").alias("b"))
                     .distinct().join(side("b"), "b").join(side("a"), "a").filter(alike).select("a", "b"))
        else:
            inside = lambda x: left.select("bucket", F.col("node").alias(x), F.col("component").alias(f"of_{x}")).join(side(x), x)
            pairs = inside("a").join(inside("b"), "bucket").filter(
                (F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")) & alike).select("a", "b").distinct()
        pairs = materialize(pairs, "pairs")
        if not pairs.isEmpty():
            new = materialize(_confirmed(pairs, nodes, source, width, percent), "links")
            if not new.isEmpty():
                links = new if links is None else links.unionByName(new)
                groups = connected_components(links)
        members = left.select("node", "bucket")
        if left.isEmpty():
            break

    # Copies share their node's group; the smallest id of a group names it.
    placed = able.select("row", "id", "key").join(nodes.select("key", "node"), "key").join(groups, "node", "left").select(
        "row", "id", F.coalesce("component", "node").alias("group"))
    names = placed.groupBy("group").agg(F.min("id").alias("component"))
    named = placed.join(names, "group").select("row", "component")
    return signed.join(named, "row", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def duplicate_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by two-word shingles; the smallest id of each is kept."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
