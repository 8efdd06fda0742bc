"""Score texts with a language model whose counts live in a log-frequency Bloom filter.

The filter holds the counts of words and word pairs by magnitude: an n-gram of level q is inserted
q times, as (n-gram, 1) to (n-gram, q), and its count is read back by probing upwards until a probe
misses.  Quantised counts take a few bits per n-gram.

Words are told apart by 64-bit hashes.  Texts are numbered once, in runs.  Every run sends the sorted
hashes of its n-grams with their counts to the parts that the leading bits of the hash name.  Each
part adds up its own counts, builds its own segment of the filter and answers every run that asked.
So no n-gram is left out, however many there are, and no task holds more than a segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from concord.llm.texts import MIX, WordHashes, map_batches, mixed, text_runs
from concord.session import materialize

BASE = 1.25  # ratio of two neighbouring levels
BITS, PROBES = 12, 5  # bits of the filter per inserted item, and bits set for each
TOKENS_HELD = 1_000_000
END = b""


def level(count: np.ndarray) -> np.ndarray:
    """Level of each count: 1 for 1, one more for every factor of ``BASE``."""
    return np.where(count > 0, 1 + np.floor(np.log(np.maximum(count, 1)) / np.log(BASE) + 1e-9), 0).astype(np.int64)


def level_count(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the least one, 0 for level 0."""
    return np.where(levels > 0, np.ceil(BASE ** (levels - 1.0) - 1e-6), 0.0)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the first follows an end."""
    before = np.concatenate([[np.uint64(xxhash.xxh3_64_intdigest(END))], words[:-1]]) if len(words) else words
    return mixed(mixed(before * MIX) ^ words)


def _short(pairs: np.ndarray, part_bits: int) -> np.ndarray:
    """The leading 32 + ``part_bits`` bits, which are enough to tell pairs apart in the filter."""
    return pairs >> np.uint64(32 - part_bits) << np.uint64(32 - part_bits)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers packed small: the lowest bytes of all, then the next ones, which are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T), 1)


def _from_planes(data, kind: str) -> np.ndarray:
    """The inverse of ``_planes``."""
    found = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(found.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _steps(keys: np.ndarray) -> bytes:
    """Sorted hashes, packed as the steps from each to the next."""
    return _planes(np.diff(keys, prepend=keys.dtype.type(0)))


def _from_steps(data, kind: str) -> np.ndarray:
    """The inverse of ``_steps``."""
    return np.cumsum(_from_planes(data, kind), dtype=kind)


def _number_texts(part_bits: int, id_type: pa.DataType):
    """Numbered words of each run of texts (order 0), and its words (1) and pairs (2) for each part.

    In place of counts, the row of a run's words says of each text whether it is learnt from.
    """
    def split(order: int, keys: np.ndarray, counts: np.ndarray):
        ends = np.searchsorted((keys >> np.uint64(64 - part_bits)).astype(np.int64), np.arange(1 << part_bits), "right")
        if order == 2:
            keys = (keys >> np.uint64(32 - part_bits)).astype(np.uint32)
        start = 0
        for part, end in enumerate(ends):
            if end > start:
                own = counts[start:end]
                yield (order, part, int(own.sum()), _steps(keys[start:end]), _planes(own.astype("<u4")), None, None, None)
            start = end

    def send(run: int, texts: list, sizes: list, tokens: list):
        sizes, tokens = np.concatenate(sizes), np.concatenate(tokens)
        learn = np.array([x["learn"] for x in texts], np.uint8)
        learnt = np.repeat(learn.astype(bool), sizes)
        words, at = np.unique(tokens, return_inverse=True)
        found = [(0, 0, 0, _steps(words), _planes(learn), [x["id"] for x in texts], sizes.tolist(), _planes(at.astype("<u4"))),
                 *split(1, words, np.bincount(at[learnt], minlength=len(words)))]
        pairs, at = np.unique(_short(pair_hashes(tokens), part_bits), return_inverse=True)
        found += split(2, pairs, np.bincount(at[learnt], minlength=len(pairs)))
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(id_type),
                 pa.list_(pa.int64()), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([run] * len(found), pa.int64()), *[pa.array(x, t) for x, t in zip(zip(*found), kinds)]],
            names=["run", "order", "part", "n", "keys", "counts", "ids", "sizes", "tokens"])

    def number(batches):
        hashes, texts, sizes, tokens, held = WordHashes(), [], [], [], 0
        run = TaskContext.get().partitionId() << 33
        for batch in batches:
            for ids, own in text_runs(batch, 1 << 20):
                found, lengths = hashes(own, END)
                texts += ids
                sizes.append(lengths)
                tokens.append(found)
                held += len(found)
                if held >= TOKENS_HELD:
                    yield send(run, texts, sizes, tokens)
                    hashes, run, texts, sizes, tokens, held = WordHashes(), run + 1, [], [], [], 0
        if held:
            yield send(run, texts, sizes, tokens)
    return number


def _place(keys: np.ndarray, at_level: int, probe: int, size) -> np.ndarray:
    """One of the bits of (key, level) in a segment of ``size`` bits."""
    first = mixed(keys + np.uint64(at_level * int(MIX) % (1 << 64)))
    return ((first + np.uint64(probe) * (mixed(first) | np.uint64(1))) >> np.uint64(11)) % size


class Segment:
    """The part of the filter that holds ``keys`` with their ``levels``."""

    def __init__(self, keys: np.ndarray, levels: np.ndarray):
        self.size = np.uint64(max(64, int(levels.sum()) * BITS))
        self.bits = np.zeros(self.size, bool)
        for q in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= q], levels[levels >= q]
            for probe in range(PROBES):
                self.bits[_place(keys, q, probe, self.size)] = True

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each n-gram, by probing one level after the other until one misses."""
        found, alive, q = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(alive):
            q += 1
            for probe in range(PROBES):
                alive = alive[self.bits[_place(keys[alive], q, probe, self.size)]]
            found[alive] = q
        return found


def _answer(part_bits: int):
    """Add up one part's counts, build its filter segment, and look up what every run asks for."""
    def answer(table: pa.Table) -> pa.Table:
        order, part = table["order"][0].as_py(), table["part"][0].as_py()
        keys = [_from_steps(x.as_buffer(), "<u8" if order == 1 else "<u4") for x in table["keys"]]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        counts = np.concatenate([_from_planes(x.as_buffer(), "<u4") for x in table["counts"]])
        keys = np.concatenate(keys)
        keys, at = np.unique(keys, return_inverse=True)
        counts, keys = np.bincount(at, counts, len(keys)).astype(np.int64), keys.astype(np.uint64)
        if order == 2:
            keys = (np.uint64(part) << np.uint64(64 - part_bits)) | (keys << np.uint64(32 - part_bits))
        known = counts > 0
        own = level(counts[known])
        levels = Segment(keys[known], own).levels(keys).astype(np.uint8)[at]
        exact = [_planes(x) for x in np.split(counts[at], ends)] if order == 1 else [None] * len(table)
        once = lambda x: [x] + [0] * (len(table) - 1)
        return pa.table({
            "run": table["run"], "order": table["order"], "part": table["part"],
            "levels": pa.array([_planes(x) for x in np.split(levels, ends)], pa.binary()),
            "exact": pa.array(exact, pa.binary()), "distinct": pa.array(once(int(known.sum())), pa.int64()),
            "quantised": pa.array(once(float(level_count(own).sum())), pa.float64())})
    return answer


def _answers(table: pa.Table, order: int, column: str, kind: str) -> np.ndarray:
    """What all parts answered, in the order of the hashes."""
    own = sorted((p, x) for o, p, x in zip(*(table[c].to_pylist() for c in ("order", "part", column))) if o == order)
    return np.concatenate([_from_planes(x, kind) for _, x in own])


def _judge(part_bits: int, share: int):
    """What each text of a run has by exact counts, and the levels that the filter gives each token.

    The levels are those of the token, of the one before it and of the pair, as one number.  There are few
    such numbers however long the texts are, so each is listed once, with its occurrences in learnt texts.
    """
    def judge(run: pa.Table, answers: pa.Table) -> pa.Table:
        ids, sizes = run["ids"].combine_chunks(), run["sizes"].combine_chunks().values.to_numpy()
        words, tokens = _from_steps(run["keys"][0].as_buffer(), "<u8"), _from_planes(run["tokens"][0].as_buffer(), "<u4")
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        learnt = _from_planes(run["counts"][0].as_buffer(), "u1").astype(bool)[text_of]
        exact = _answers(answers, 1, "exact", "<i8")
        alone = _answers(answers, 1, "levels", "u1").astype(np.int64)[tokens]
        at = np.unique(_short(pair_hashes(words[tokens]), part_bits), return_inverse=True)[1]
        # A run ends with an end, and so its first token follows one.
        both = _answers(answers, 2, "levels", "u1").astype(np.int64)[at]
        levels, at = np.unique(alone << 16 | np.roll(alone, 1) << 8 | both, return_inverse=True)
        sums = lambda x: np.bincount(text_of, x, len(sizes))
        own = lambda x, t: pa.array([x], pa.list_(t))
        return pa.table({
            "ids": ids, "sizes": own(sizes, pa.int64()), "known": own(sums((exact > 0)[tokens]).astype(np.int64), pa.int64()),
            "base": own(sums(np.log10((exact + 1) / share)[tokens]), pa.float64()), "levels": own(levels, pa.int64()),
            "learnt": own(np.bincount(at[learnt], minlength=len(levels)), pa.int64()),
            "tokens": pa.array([_planes(at.astype("<u4"))], pa.binary())})
    return judge


def _chances(levels: np.ndarray, size: float, leave_out: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Chance of a token by itself, and after the one before it (0 if that says nothing), by their levels.

    ``leave_out`` is taken off the counts of pairs, to judge texts that the counts include.
    """
    alone = (level_count(levels >> 16) + 1) / size
    # Upper ends of the levels below the line keep the chances after a word from adding up to more than 1.
    before = BASE ** (levels >> 8 & 255)
    together = np.maximum(level_count(levels & 255) - leave_out, 0)
    return alone, together / np.maximum(before, np.maximum(together, 1))


def pair_weight(alone: np.ndarray, after: np.ndarray, times: np.ndarray) -> float:
    """How much pairs must count against single words to make the tokens likeliest, each occurring ``times``."""
    keep = 0.5
    for _ in range(30 if len(alone) else 0):
        by_pair = keep * after
        keep = float(np.average(by_pair / (by_pair + (1 - keep) * alone), weights=times))
    return keep


def _score(size: float, keep: float):
    def score(batches):
        for batch in batches:
            for i in range(len(batch)):
                own = lambda c: batch.column(c)[i].values
                sizes = own("sizes").to_numpy()
                alone, after = _chances(own("levels").to_numpy(), size)
                chance = np.log10(keep * after + (1 - keep) * alone)
                tokens = _from_planes(batch.column("tokens")[i].as_buffer(), "<u4")
                scores = np.bincount(np.repeat(np.arange(len(sizes)), sizes), chance[tokens], len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [own("ids"), own("sizes"), own("known"), own("base"), pa.array(scores)],
                    names=["id", "n_tokens", "n_known", "base_score", "score"])
    return score


def fit_and_score(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``learn_from`` holds, and score every whole text.

    Returns ``id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the training part
    has), ``train_tokens``, ``base_score`` (log10 probability by exact add-one word counts) and
    ``score`` (log10 probability by the filter's words and pairs).

    All counts cover the whole training part, and the filter keeps every word and pair of it, also
    those seen once.  How much pairs count is fitted to all tokens of the training part, each judged as if
    its own pair had occurred once less.

    Null and empty texts hold the end only.  Without training rows every count is 0.  Repeated rows
    keep a row each.  Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(learn_from, F.lit(True)).alias("learn"))
    kind = source.schema["id"].dataType
    part_bits = min(16, max(5, (2 * source.rdd.getNumPartitions()).bit_length()))
    numbered = materialize(map_batches(
        source.select(F.struct("id", "learn").alias("id"), "text"), _number_texts(part_bits, to_arrow_type(kind)),
        f"run bigint, order int, part int, n bigint, keys binary, counts binary, ids array<{kind.simpleString()}>, "
        "sizes array<bigint>, tokens binary"), "grams")
    answers = materialize(
        numbered.filter("order > 0").select("run", "order", "part", "keys", "counts").groupBy("order", "part").applyInArrow(
            _answer(part_bits), "run bigint, order int, part int, levels binary, exact binary, distinct bigint, "
            "quantised double"), "answers")
    total = numbered.filter("order = 1").agg(F.sum("n")).first()[0] or 0
    distinct, quantised = answers.filter("order = 1").agg(F.sum("distinct"), F.sum("quantised")).first()
    share, size = total + (distinct or 0) + 1, (quantised or 0.0) + (distinct or 0) + 1

    asking = numbered.filter("order = 0").select("run", "keys", "counts", "ids", "sizes", "tokens")
    answered = answers.select("run", "order", "part", "levels", "exact")
    judged = materialize(asking.groupBy("run").cogroup(answered.groupBy("run")).applyInArrow(
        _judge(part_bits, share), f"ids array<{kind.simpleString()}>, sizes array<bigint>, known array<bigint>, "
        "base array<double>, levels array<bigint>, learnt array<bigint>, tokens binary"), "judged")
    # One short row for each combination of levels, whose number doesn't grow with the texts.
    seen = (judged.select(F.explode(F.arrays_zip("levels", "learnt")).alias("x")).groupBy("x.levels")
            .agg(F.sum("x.learnt").alias("times")).filter("times > 0").orderBy("levels").collect())
    levels, times = (np.array([r[c] for r in seen], np.int64) for c in ("levels", "times"))
    keep = pair_weight(*_chances(levels, size, leave_out=1), times)
    return map_batches(judged, _score(size, keep), f"id {kind.simpleString()}, n_tokens bigint, n_known bigint, "
                       "base_score double, score double").select(
        "id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def score_report(spark, data_dir: str) -> DataFrame:
    """Score ``documents`` with a model of six sevenths of them."""
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = fit_and_score(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out("doc_id"))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
