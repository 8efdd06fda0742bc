"""Write token ids as bit-packed blocks, and read them back with numpy.

The store is a folder of Parquet files, so Spark's commit protocol guards it against lost
executors and it can live wherever Spark writes.  One row is one block of whole documents:

* ``shard``: number of the range of documents that the block belongs to; shards are in the order of writing
* ``block``: number of the block within its shard
* ``bits``: width of one id, the least that the vocabulary needs
* ``first``: ids of the shard before this block
* ``count``: ids in this block
* ``ids``: the block's ids, ``bits`` each, most significant bit first, without gaps
* ``documents`` and ``starts``: each document's id, and where in the block its ids begin

Position ``i`` of a shard lies in the last block whose ``first`` is at most ``i``, so any part of
the stream can be reached without reading what comes before.
"""

from __future__ import annotations

import os
import re
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, text_runs
from concord.session import new_workspace

BLOCK_IDS = 1 << 16
PIECES_HELD = 400_000

# A space between two other white-space characters, or after one at the end of the text: there
# the tokenizer groups white space, so that a cut before the space would change the ids.
GROUPED_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")
FREE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as one stream of ``bits``-wide numbers."""
    if bits % 8 == 0:
        return ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - bits // 8:].tobytes()
    each = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(each[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The inverse of ``pack``."""
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, 4 - bits // 8:] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
    else:
        each = np.zeros((count, 32), np.uint8)
        each[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
        wide = np.packbits(each, axis=1)
    return wide.reshape(-1).view(">u4").astype(np.uint32)


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Byte-level BPE that encodes each distinct piece of text once.

    The tokenizer splits a text before every single space, so the ids of a text are those of its
    space-separated pieces, joined.  Pieces repeat, and looking one up is far cheaper than encoding
    it.  The memory is emptied when it holds ``PIECES_HELD`` pieces.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known, self.starts, self.lengths = _Numbers(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The pieces without the space that leads them; the first, which has none, is marked by one."""
        found = FREE_SPACE.split(text) if GROUPED_SPACE.search(text) else text.split(" ")
        found[0] = " " + found[0]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        if len(self.known) > PIECES_HELD:
            self._forget()
        pieces, sizes = [], []
        for text in texts:
            own = self.pieces(text)
            pieces += own
            sizes.append(len(own))
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        if len(self.known) > before:
            new = [x[1:] if x.startswith(" ") else " " + x for x in islice(self.known, before, None)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, *[np.array(x, np.uint32) for x in found]])
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends + lengths, lengths)]
        ends = np.concatenate([[0], ends])[np.cumsum([0, *sizes])]
        return ids, np.diff(ends)


_encoders: dict[int, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        # A task has one core; threads of the tokenizer would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]


def _write_blocks(definition, bits: int, end_id: int, id_type: pa.DataType):
    def blocks(batches):
        encoder, shard = _encoder(definition.value), TaskContext.get().partitionId()
        block, first = 0, 0
        for batch in batches:
            for keys, own in text_runs(batch, 1 << 20):
                ids, sizes = encoder.encode(own)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = np.cumsum(sizes + 1)
                at = done = 0
                while at < len(keys):
                    upto = min(len(keys), int(np.searchsorted(ends, done + BLOCK_IDS)) + 1)
                    part = ids[done:ends[upto - 1]]
                    starts = np.concatenate([[0], ends[at:upto - 1] - done])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard], pa.int32()), pa.array([block], pa.int32()),
                         pa.array([bits], pa.int32()), pa.array([first], pa.int64()),
                         pa.array([len(part)], pa.int64()), pa.array([pack(part, bits)], pa.binary()),
                         pa.array([keys[at:upto]], pa.list_(id_type)),
                         pa.array([starts], pa.list_(pa.int64()))],
                        names=["shard", "block", "bits", "first", "count", "ids", "documents", "starts"])
                    block, first, done, at = block + 1, first + len(part), int(ends[upto - 1]), upto
    return blocks


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = 0, order_col: str | None = None) -> None:
    """Encode every whole text and write the ids to ``path``, in ascending order of ``order_col``.

    Without ``order_col`` the order is that of ``id_col``.  ``end_id`` closes each document.  Null and
    empty texts hold only that id.  Documents with equal places in the order keep a place each, side by
    side; nulls come first.  Other columns are not read.  The
    tokenizer must be a byte-level BPE, as ``tokenizers`` stores it; the driver reads its file and
    sends it to the workers.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    from tokenizers import Tokenizer
    bits = max(1, (Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.col(order_col or id_col).alias("order"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = source.repartitionByRange(parts, "order").sortWithinPartitions("order").select("id", "text")
    from pyspark.sql.pandas.types import to_arrow_type
    kind = source.schema["id"].dataType
    map_batches(
        ranged, _write_blocks(spark.sparkContext.broadcast(definition), bits, end_id, to_arrow_type(kind)),
        "shard int, block int, bits int, first bigint, count bigint, ids binary, "
        f"documents array<{kind.simpleString()}>, starts array<bigint>").write.parquet(path)


def _read_documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["ids"], row["bits"], row["count"])
            ends = [*row["starts"][1:], row["count"]]
            parts = [ids[a:b].astype("<u4") for a, b in zip(row["starts"], ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * len(parts), pa.int32()),
                 pa.array(row["documents"], batch.schema.field("documents").type.value_type),
                 pa.array([row["first"] + a for a in row["starts"]], pa.int64()),
                 pa.array([len(x) for x in parts], pa.int64()),
                 pa.array([zlib.crc32(x.tobytes()) for x in parts], pa.int64())],
                names=["shard", "id", "start", "n_tokens", "ids_crc32"])


def read_document_index(spark, path: str) -> DataFrame:
    """Where each document lies in the whole stream of ids, read from the stored blocks.

    Returns ``id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32`` (unsigned crc32 of its ids as little-endian 32-bit numbers).
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["documents"].dataType.elementType.simpleString()
    found = map_batches(
        stored.select("shard", "bits", "first", "count", "ids", "documents", "starts"), _read_documents,
        f"shard int, id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, that is per file.
    shards = (stored.groupBy("shard").agg(F.sum("count").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (found.join(shards, "shard")
            .select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_report(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` and say where each document's ids lie in the files.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_workspace(spark, "tokens")
    write_token_blocks(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file)
    return read_document_index(spark, path).withColumnRenamed("id", "doc_id")
