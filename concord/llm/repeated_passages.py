"""Remove long passages that stand more than once in a corpus, byte for byte.

Comparing everything with everything is avoided by anchors: every string of the wanted length
contains one stretch of half that length whose hash is the least, wherever the string stands.  So
only the surroundings of equal anchors need comparing.  Equal surroundings are folded into one;
where an anchor has several, their strings are lined up at the anchor and sorted column-wise: from
the last column to the first, one byte of every string is put before what is sorted already, and the
order and the common prefixes of neighbours are brought up to date.  A prefix of the wanted length
between neighbours is a passage that stands twice.

An anchor that very many texts hold in different surroundings is not sorted in one task.  There, the
strings are told apart by hashes, counted for each place before the anchor.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, text_bytes
from concord.session import materialize

CHUNK = 1 << 22  # positions of a very long text that are looked at together
STRINGS = 20_000  # surroundings that are sorted together, if no anchor has more
SORTED_KINDS = 2_000  # different surroundings of one anchor that one task sorts
OUTSIDE = 0xFF  # no UTF-8 text holds this byte

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


_ups: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def anchors(text: bytes, length: int) -> np.ndarray:
    """Starts of the stretches of ``length // 2`` bytes that some string of ``length`` bytes picks."""
    half, found = length // 2, []
    for start in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8)[start:start + CHUNK + length - 1]
        size = 1 << max(12, int(len(part)).bit_length())
        if size not in _ups:
            _ups[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        up, down = _ups[size]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * up[:len(part)])])
        hashes = (sums[half:] - sums[:-half]) * down[:len(part) - half + 1]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        least = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        span, reach = length - half + 1, 1
        count = len(least) - span + 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[:count], least[span - reach:span - reach + count])
        picked = (least & np.uint64(0xFFFFFF)).astype(np.int64) + start
        found.append(picked[np.concatenate([[True], picked[1:] != picked[:-1]])])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _around(text: bytes, at: int, length: int) -> tuple[int, bytes]:
    """All bytes that a string of ``length`` bytes with this anchor may hold, and their start."""
    start = max(0, at - (length - length // 2))
    return start, text[start:at + length]


def repeated_columns(strings: np.ndarray, length: int) -> np.ndarray:
    """For lined-up strings: whether the ``length`` bytes from each column also start in that column
    of another string."""
    n, columns = strings.shape
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    found = np.zeros((n, columns - length + 1), bool)
    by_column = np.ascontiguousarray(strings.T)
    for column in range(columns - 1, -1, -1):
        symbols = by_column[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != OUTSIDE)) + 1
        updated = np.zeros(n + 1, np.int64)
        if len(same):
            # What two strings share is the least of what neighbours between them shared before.
            between = np.column_stack([moved[same - 1] + 1, moved[same] + 1]).reshape(-1)
            updated[same] = 1 + np.minimum.reduceat(common, between)[::2]
        common = updated
        if column <= columns - length:
            long = common >= length
            found[order, column] = long[:-1] | long[1:]
    return found


def _find_anchors(length: int):
    def find(batches):
        for batch in batches:
            keys, hashes, around, owner, places = batch.column("key").to_pylist(), [], [], [], []
            for key, text in zip(keys, text_bytes(batch.column("text"))):
                for at in anchors(text, length).tolist():
                    start, part = _around(text, at, length)
                    hashes.append(xxhash.xxh3_64_intdigest(text[at:at + length // 2]))
                    around.append(xxhash.xxh3_64_intdigest(part, at - start))
                    owner.append(key)
                    places.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(hashes, np.uint64).view(np.int64)),
                 pa.array(np.array(around, np.uint64).view(np.int64)), pa.array(owner, pa.binary()),
                 pa.array(places, pa.int64())], names=["anchor", "around", "key", "place"])
    return find


def _cut_out(length: int):
    """The surroundings of the wanted anchors, with bytes outside the text filled up.

    Strings of ``length`` bytes start in the columns from ``first`` to ``last``.
    """
    left = length - length // 2

    def cut(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(text_bytes(batch.column("text")), batch.column("wanted").to_pylist()):
                for w in wanted:
                    start, part = _around(text, w["place"], length)
                    before = left - w["place"] + start
                    part = bytes([OUTSIDE]) * before + part
                    rows.append((w["anchor"], w["around"], before, len(part) - length,
                                 part.ljust(left + length, bytes([OUTSIDE]))))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            columns = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)],
                                             names=["anchor", "around", "first", "last", "string"])
    return cut


def _compare(length: int):
    """Sort the strings of whole anchors together; say which parts of each stand elsewhere too."""
    left = length - length // 2
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def judged(table: pa.Table) -> pa.RecordBatch:
        strings = np.frombuffer(b"".join(table["string"].to_pylist()), np.uint8).reshape(-1, left + length)
        runs = []
        for own in repeated_columns(strings, length):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]]))).reshape(-1, 2)
            runs.append([{"start": int(a) - left, "end": int(b) - 1 - left + length} for a, b in edges])
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["around"].combine_chunks(), pa.array(runs, pa.list_(run))],
            names=["anchor", "around", "runs"])

    def compare(batches):
        held = None
        for batch in batches:
            more = pa.Table.from_batches([batch])
            held = more if held is None else pa.concat_tables([held, more])
            if len(held) >= STRINGS:
                anchor = held["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield judged(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None and len(held):
            yield judged(held)
    return compare


def _count_strings(around: DataFrame, length: int) -> DataFrame:
    """What ``_compare`` finds, by counting the strings of each column instead of sorting them.

    All strings of a column hold its half's core: the anchor and half of what may stand on one side
    of it.  Surroundings whose core stands nowhere else are left out before strings are counted.
    """
    left, middle = length - length // 2, (length - length // 2) // 2
    part = lambda start, size: F.xxhash64(F.substring("string", start + 1, size))
    halves = F.array(*[F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"), core.alias("core")) for low, high, core in (
        (0, middle, part(F.lit(middle), F.lit(length - middle))),
        (middle + 1, left, part(F.lit(left), F.lit(middle + 1 + length - left))))])
    cores = around.select("*", F.explode(halves).alias("half")).select("*", "half.low", "half.core")
    shared = cores.groupBy("anchor", "low", "core").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    columns = F.sequence(F.greatest("first", "half.low"), F.least("last", "half.high"))
    strings = materialize(
        cores.join(shared, ["anchor", "low", "core"])
        .filter(F.greatest("first", "half.low") <= F.least("last", "half.high"))
        .select("anchor", "around", "string", F.explode(columns).alias("column"))
        .select("anchor", "around", "column", part(F.col("column"), F.lit(length)).alias("hash")), "strings")
    twice = strings.groupBy("anchor", "column", "hash").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    # All of them hold the anchor, so that together they cover one run.
    run = F.struct((F.min("column") - left).cast("long").alias("start"), (F.max("column") - left + length).cast("long").alias("end"))
    return strings.join(twice, ["anchor", "column", "hash"]).groupBy("anchor", "around").agg(F.array(run).alias("runs"))


def _remove(batches):
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        kept, spans, sizes = [], [], []
        for text, runs in zip(text_bytes(batch.column("text")), batch.column("runs").to_pylist()):
            own: list[list[int]] = []
            for start, end in sorted((r["start"], min(r["end"], len(text))) for r in runs or []):
                if own and start <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], end)
                else:
                    own.append([start, end])
            edges = [0, *[x for pair in own for x in pair], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in own])
            sizes.append(len(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)),
             pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 400) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Returns ``id``, ``n_bytes``, ``removed`` (the longest removed runs, as byte offsets with an
    exclusive end) and ``kept`` (the remaining bytes; a run may start or end inside a character).
    Strings are judged on the texts as given, the same text included, and never cross texts.

    Null and empty texts have no bytes, and shorter texts keep all.  Repeated rows are copies of each
    other and lose what is long enough.  Other columns are not read.
    """
    key = F.unhex(F.md5(F.concat_ws("\x01", F.col(id_col).cast("string"), F.sha2(F.col(text_col), 256))))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key.alias("key"))
    found = materialize(map_batches(source.select("key", "text"), _find_anchors(length),
                                    "anchor bigint, around bigint, key binary, place bigint"), "anchors")

    folded = found.groupBy("anchor", "around").agg(F.count("*").alias("n"),
                                                   F.min(F.struct("key", "place")).alias("one"))
    several = folded.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).filter("all > 1")
    folded = materialize(folded.join(several, "anchor").select("anchor", "around", "n", "one", "kinds"), "folded")

    def surroundings(which: str) -> DataFrame:
        wanted = folded.filter(which).groupBy("one.key").agg(
            F.collect_list(F.struct("anchor", "around", "one.place")).alias("wanted"))
        return map_batches(source.join(wanted, "key").dropDuplicates(["key"]).select("text", "wanted"), _cut_out(length),
                           "anchor bigint, around bigint, first int, last int, string binary")

    runs = "array<struct<start:bigint,end:bigint>>"
    few = surroundings(f"kinds between 2 and {SORTED_KINDS}").select("anchor", "around", "string")
    compared = materialize(map_batches(few.repartition("anchor").sortWithinPartitions("anchor"), _compare(length),
                                       f"anchor bigint, around bigint, runs {runs}"), "compared")
    many = f"kinds > {max(1, SORTED_KINDS)}"
    if not folded.filter(many).isEmpty():
        counted = _count_strings(materialize(surroundings(many), "surroundings"), length)
        compared = compared.unionByName(materialize(counted, "counted"))

    # Surroundings that stand twice repeat as a whole; the text's own ends cut them below.
    whole = F.array(F.struct(F.lit(-(length - length // 2)).cast("long").alias("start"), F.lit(length).cast("long").alias("end")))
    repeated = (folded.join(compared, ["anchor", "around"], "left")
                .select("anchor", "around", F.when(F.col("n") > 1, whole).otherwise(F.col("runs")).alias("runs"))
                .filter(F.size("runs") > 0))
    of_text = (found.join(repeated, ["anchor", "around"]).select("key", "place", F.explode("runs").alias("r"))
               .select("key", F.struct(F.greatest(F.col("place") + F.col("r.start"), F.lit(0)).alias("start"),
                                       (F.col("place") + F.col("r.end")).alias("end")).alias("run"))
               .groupBy("key").agg(F.collect_set("run").alias("runs")))
    return map_batches(source.join(of_text, "key", "left").select("id", "text", "runs"), _remove,
                       f"id {dict(source.dtypes)['id']}, n_bytes bigint, removed {runs}, kept binary")


def repeat_report(spark, data_dir: str) -> DataFrame:
    """What is left of each row of ``documents`` without its repeated passages."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
