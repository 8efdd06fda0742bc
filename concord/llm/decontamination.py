"""Find benchmark passages in training texts with suffix arrays, and drop the texts that hold them.

Each task builds a suffix array over the words of its documents and binary-searches every suffix of
the benchmark in it.  A match of a full window marks its words; matches that follow one another join
into the longest verbatim passages.  The benchmark is sent to the workers in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, text_runs

WINDOW = 10
BLOCK_CHARS = 32_000_000

# Letters A-Z become a-z, other ASCII characters that are no letter or digit become spaces.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all other characters over 127."""
    return text.encode().translate(_WORD_BYTES).split()


class PassageIndex:
    """The suffixes of one block of the benchmark, cut to a window, as keys that sort by words.

    An item with fewer words than a window is one shorter suffix.  ``items`` lists, for each
    distinct suffix, the items that hold it.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.numbers = window, {}
        holders: dict[tuple, set] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                holders.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.items = [sorted(x) for x in holders.values()]
        self.lengths = np.array([len(x) for x in holders], np.int64)
        least = np.zeros((len(holders), window), ">u4")
        for row, suffix in zip(least, holders):
            row[:len(suffix)] = suffix
        most = np.where(np.arange(window) < self.lengths[:, None], least, 0xFFFFFFFF).astype(">u4")
        self.least, self.most = self._keys(least), self._keys(most)
        self.shortest = int(self.lengths.min(initial=window))

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").reshape(-1)

    def search(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, whether each word is in a match, and pairs of text and matched suffix."""
        get, ids, sizes = self.numbers.get, [], []
        for text in texts:
            own = words_of(text)
            ids += [get(w, 0) for w in own]
            ids.append(0)  # no suffix of the benchmark holds 0, so that no match crosses texts
            sizes.append(len(own))
        sizes = np.array(sizes, np.int64)
        ids = np.array(ids + [0] * self.window, ">u4")
        # Suffixes that can match: their first words, as many as the shortest suffix has, are all known.
        unknown = np.cumsum(np.concatenate([[0], ids == 0]))
        places = np.arange(len(ids) - self.window)
        places = places[unknown[places + self.shortest] == unknown[places]]
        keys = self._keys(np.lib.stride_tricks.sliding_window_view(ids, self.window)[places])
        order = np.argsort(keys, kind="stable")
        suffixes, places = keys[order], places[order]
        start, end = np.searchsorted(suffixes, self.least), np.searchsorted(suffixes, self.most, "right")
        found = np.repeat(np.arange(len(start)), end - start)
        at = places[np.arange(len(found)) + np.repeat(start - np.cumsum(end - start) + (end - start), end - start)]
        edge = np.zeros(len(ids) + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + self.lengths[found], -1)
        hit = np.cumsum(edge)[:len(ids)] > 0
        text_of = np.repeat(np.arange(len(texts)), sizes + 1)
        pairs = np.unique(np.column_stack([text_of[at], found]), axis=0) if len(at) else np.zeros((0, 2), np.int64)
        return sizes, hit[:len(text_of)], pairs[:, 0], pairs[:, 1]


def _runs(hit: np.ndarray) -> list[dict]:
    """The stretches of marked words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _search(index):
    def search(batches):
        own_index = index.value
        passage = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            for ids, own in text_runs(batch):
                sizes, hit, text, suffix = own_index.search(own)
                items: list[set] = [set() for _ in own]
                for a, b in zip(text, suffix):
                    items[a].update(own_index.items[b])
                starts = np.cumsum(sizes + 1) - sizes - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i["id"] for i in ids], batch.schema.field("id").type.field(0).type),
                     pa.array([i["text_hash"] for i in ids], pa.int64()), pa.array(sizes),
                     pa.array([_runs(hit[a:a + n]) if own_items else [] for a, n, own_items in zip(starts, sizes, items)],
                              pa.list_(passage)),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=["id", "text_hash", "n_words", "passages", "items"])
    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every whole text, one row per document.

    Returns ``id``, ``n_words``, ``passages`` (the longest runs of words that windows of the
    benchmark cover; words count from 0, the end is exclusive) and ``items`` (ids of the items found,
    as sorted strings).  An item of fewer than ``window`` words must occur whole.

    Null texts have no words, and items without words are never found.  Items with a null id count
    under the id ``null``; items that share an id count as one.  Repeated rows keep a row each.  An
    empty benchmark is found nowhere.  Other columns are not read.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    source = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("id"),
                         F.col(text_col).alias("text"))
    kind = docs.select(F.col(id_col)).dtypes[0][1]
    found = None
    for block in range(blocks):
        rows = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(PassageIndex([(r["item"], r["text"]) for r in rows], window))
        part = map_batches(source, _search(index), f"id {kind}, text_hash bigint, n_words bigint, "
                           "passages array<struct<start:bigint,end:bigint>>, items array<string>")
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found.drop("text_hash")
    # Each row was searched once per block; equal rows have equal results and are counted back.
    joined = found.groupBy("id", "text_hash").agg(
        F.first("n_words").alias("n_words"), F.count("*").alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("passages")))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (joined.withColumn("passages", _joined_runs(F.col("passages")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / blocks).cast("int"))))
            .select("id", "n_words", "passages", "items"))


def _joined_runs(runs):
    """Overlapping and touching runs as one, from runs sorted by start."""
    def add(done, run):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= run["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(run)))
    return F.aggregate(runs, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def passage_report(spark, data_dir: str) -> DataFrame:
    """How much of each row of ``documents`` stands in ``benchmark``."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
