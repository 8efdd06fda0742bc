"""Identify the language of texts with character models.

Each language has an interpolated Kneser-Ney model over the letters of its words.  The models share
sorted arrays of n-gram hashes, so one binary search finds an n-gram in all of them.  A text gets
the language whose cross-entropy per letter is lowest; a text that no model fits as well as its own
training texts is marked as not accepted.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, text_runs, texts
from concord.session import materialize

ORDER = 4
START, END = "\x02", "\x03"
WORDS_HELD = 500_000
UNKNOWN = "und"


def letter_runs(word: str) -> list[str]:
    """The parts of a word between characters that are no letters."""
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


def _hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` codes that end at each place from the ``n``-th on."""
    h = np.full(len(codes) - n + 1, n, np.uint64)
    for k in range(n):
        h = (h ^ codes[k:len(codes) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


class LanguageModels:
    """Models of several languages over one set of sorted n-gram hashes.

    ``grams[n]`` are the sorted hashes of the n-grams, ``direct[n]`` their discounted shares, one
    column for each language; ``contexts[n]`` and ``rest[n]`` hold what a context leaves to the
    next shorter model.
    """

    def __init__(self, words: dict[str, Counter]):
        self.languages = sorted(words)
        self.grams, self.direct, self.contexts, self.rest = {}, {}, {}, {}
        counts = [self._count(words[x]) for x in self.languages]
        letters = {g for c in counts for g in c[1]}
        self.floor = 1.0 / (len(letters) + 2)
        self.most = np.full(len(self.languages), np.inf)
        for n in range(1, ORDER + 1) if counts else ():
            self._store(n, [c[n] for c in counts])

    @staticmethod
    def _count(words: Counter) -> dict[int, Counter]:
        """Counts of the longest n-grams, and for shorter ones in how many longer ones they end."""
        full: Counter = Counter()
        for word, n in words.items():
            padded = START * (ORDER - 1) + word + END
            for i in range(len(padded) - ORDER + 1):
                full[padded[i:i + ORDER]] += n
        found = {ORDER: full}
        for n in range(ORDER - 1, 0, -1):
            found[n] = Counter(g[1:] for g in found[n + 1])
        return found

    def _store(self, n: int, counts: list[Counter]) -> None:
        shares, left = defaultdict(lambda: np.zeros(len(counts))), {}
        for k, own in enumerate(counts):
            once, twice = (sum(v == i for v in own.values()) for i in (1, 2))
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total, kinds = Counter(), Counter()
            for g, v in own.items():
                total[g[:-1]] += v
                kinds[g[:-1]] += 1
            for g, v in own.items():
                shares[g][k] = (v - discount) / total[g[:-1]]
            for context, v in kinds.items():
                left.setdefault(context, np.ones(len(counts)))[k] = discount * v / total[context]
        keys = list(shares)
        hashes = _hashes(_codes("".join(keys)), n)[::n] if keys else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self.grams[n], self.direct[n] = hashes[order], np.array([shares[g] for g in keys]).reshape(-1, len(counts))[order]
        keys = list(left)
        hashes = (np.array([_hashes(_codes(c), n - 1)[0] for c in keys], np.uint64) if n > 1
                  else np.zeros(len(keys), np.uint64))
        order = np.argsort(hashes)
        self.contexts[n], self.rest[n] = hashes[order], np.array([left[c] for c in keys]).reshape(-1, len(counts))[order]

    @staticmethod
    def _find(sorted_hashes, values, wanted, missing: float) -> np.ndarray:
        if not len(sorted_hashes):
            return np.full((len(wanted), values.shape[1]), missing)
        at = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
        return np.where((sorted_hashes[at] == wanted)[:, None], values[at], missing)

    def costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word: minus log2 of its probability in each language, and its letters."""
        padded = [[START * (ORDER - 1) + x + END for x in letter_runs(w)] for w in words]
        lengths = np.array([sum(map(len, x)) for x in padded], np.int64)
        costs = np.zeros((len(words), len(self.languages)))
        letters = np.array([sum(len(x) - ORDER for x in p) for p in padded], np.int64)
        if not lengths.any():
            return costs, letters
        codes = _codes("".join(x for p in padded for x in p))
        at = np.arange(ORDER - 1, len(codes))
        chance = np.full((len(at), len(self.languages)), self.floor)
        for n in range(1, ORDER + 1):
            gram = _hashes(codes, n)[ORDER - n:]
            context = _hashes(codes, n - 1)[ORDER - n:-1] if n > 1 else np.zeros(len(at), np.uint64)
            chance = (self._find(self.grams[n], self.direct[n], gram, 0.0)
                      + self._find(self.contexts[n], self.rest[n], context, 1.0) * chance)
        bits = -np.log2(chance)
        bits[codes[at] == ord(START)] = 0.0
        owner = np.repeat(np.arange(len(words)), lengths)[at]
        for k in range(len(self.languages)):
            costs[:, k] = np.bincount(owner, bits[:, k], len(words))
        return costs, letters


class _Scorer:
    """Adds up word costs per text; every distinct word is scored once."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self._forget()

    def _forget(self):
        self.known, self.costs, self.letters = {}, np.zeros((0, len(self.models.languages))), np.zeros(0, np.int64)

    def entropy(self, own: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text in each language, and its letters."""
        if len(self.known) > WORDS_HELD:
            self._forget()
        words, sizes = [], []
        for text in own:
            split = text.lower().split()
            words += split
            sizes.append(len(split))
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            costs, letters = self.models.costs(new)
            self.costs, self.letters = np.concatenate([self.costs, costs]), np.concatenate([self.letters, letters])
        at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        text_of = np.repeat(np.arange(len(own)), sizes)
        letters = np.bincount(text_of, self.letters[at], len(own))
        total = np.column_stack([np.bincount(text_of, self.costs[at, k], len(own))
                                 for k in range(self.costs.shape[1])])
        return total / np.maximum(letters, 1)[:, None], letters


_scorers: dict[str, _Scorer] = {}


def _predict(models, key: str):
    def predict(batches):
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = _Scorer(models.value)
        scorer = _scorers[key]
        languages = np.array([*scorer.models.languages, UNKNOWN], object)
        for batch in batches:
            for ids, own in text_runs(batch, 1 << 21):
                bits, letters = scorer.entropy(own)
                best = bits.argmin(1)
                lowest = bits[np.arange(len(own)), best]
                # A letter is weak evidence and letters depend on each other, so that texts over 32
                # letters count no surer than that.
                share = np.exp2(-(bits - lowest[:, None]) * np.minimum(letters, 32)[:, None]).sum(1)
                some = letters > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.field("id").type),
                     pa.array(languages[np.where(some, best, len(languages) - 1)], pa.string()),
                     pa.array(np.where(some, 1 / share, 0.0)),
                     pa.array(some & (lowest <= scorer.models.most[best]))],
                    names=["id", "language", "score", "accepted"])
    return predict


def _count_words(batches):
    """Words by language and half of the sample, each batch added up before it is shuffled."""
    for batch in batches:
        found: dict[tuple, Counter] = defaultdict(Counter)
        for language, text in zip(batch.column("language").to_pylist(), texts(batch.column("text"))):
            found[language].update(x for w in text.lower().split() for x in letter_runs(w))
        rows = [(a, w, n) for a, c in found.items() for w, n in c.items()]
        a, w, n = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(w, pa.string()),
                                          pa.array(n, pa.int64())], names=["language", "word", "n"])


def _sample_ends(rows: DataFrame, n: int) -> DataFrame:
    """``first`` and ``last`` hash of the sample of each language: its ``n`` rows of least hash, or a tenth more.

    Rows are counted in slices of the hashes, each a tenth as wide as all before it, so that a common
    language is never ranked in one task.
    """
    share = F.greatest(F.col("order") / F.lit(2.0 ** 64) + 0.5, F.lit(2.0 ** -60))
    slices = rows.groupBy("language", F.floor(F.log2(share) * 8).alias("slice")).agg(
        F.count("*").alias("n"), F.min("order").alias("first"), F.max("order").alias("last"))
    before = F.sum("n").over(Window.partitionBy("language").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    return (slices.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < n)
            .groupBy("language").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def fit_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                  language_col: str = "lang", rows_per_language: int = 4000,
                  accepted_share: float = 0.999) -> LanguageModels:
    """Models of all languages, each learnt from about ``rows_per_language`` rows, picked by a hash.

    Workers count the words of three quarters of these rows; the driver builds the models from the
    counts.  The other rows set how many bits a letter may cost: ``accepted_share`` of them pass.  A
    language with a single row is learnt from it.  Rows without text or language, and those where
    ``learn_from`` does not hold, are not used.
    """
    rows = (docs.filter(learn_from & F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(language_col).cast("string").alias("language"), F.col(text_col).alias("text"),
                    F.xxhash64(id_col, text_col).alias("order")))
    ends = materialize(_sample_ends(rows, rows_per_language), "languages")
    picked = rows.join(F.broadcast(ends), "language").filter("order <= last")
    check = (F.pmod("order", F.lit(4)) == 3) & (F.col("order") > F.col("first"))
    counted = map_batches(picked.filter(~check).select("language", "text"), _count_words,
                          "language string, word string, n bigint").groupBy("language", "word").agg(F.sum("n").alias("n"))
    words: dict[str, Counter] = defaultdict(Counter)
    for language, word, n in counted.toPandas().itertuples(index=False):
        words[language][word] = n
    models = LanguageModels(words)
    if models.languages:
        held = picked.filter(check).select("language", "text").toPandas()
        # A few texts at a time, as the letters of all their new words are held together.
        scorer, own = _Scorer(models), list(held["text"])
        found = [scorer.entropy(own[i:i + 100]) for i in range(0, max(1, len(own)), 100)]
        bits, letters = (np.concatenate(x) for x in zip(*found))
        for k, language in enumerate(models.languages):
            own = bits[(held["language"] == language).to_numpy() & (letters > 0), k]
            if len(own):
                models.most[k] = np.quantile(own, accepted_share) * 1.05
    return models


def identify_language(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id``, ``language``, ``score`` (0 to 1) and ``accepted`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text when no
    language was learnt.  A text that fits none of the models still gets the nearest language, but
    is not accepted.  Ties go to the first language by name.  Repeated rows keep a row each.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not models.languages:
        return source.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                             F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return map_batches(source, _predict(shared, uuid.uuid4().hex),
                       f"id {dict(source.dtypes)['id']}, language string, score double, accepted boolean")


def language_report(spark, data_dir: str) -> DataFrame:
    """Language of ``documents``, learnt from three quarters of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_language(docs, fit_languages(docs, ~held_out))
    return (found.withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted"))
