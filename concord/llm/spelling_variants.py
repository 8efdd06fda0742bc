"""Find spellings that differ by one character, and lead each rare one to the word it stands for.

One error leaves the first or the second half of a word as it was.  An index over the words of a block
matches one half exactly and then extends the match over the other half, allowing one error.  It is an
FM-index read in both directions: from a word's start over the words as they are, and from a word's end
over the reversed words.  A match is an interval of ranks, in which every prefix of every word has one.

Words can only be near if they begin, or end, with the same three characters.  Spark brings words
together by these; where so many share them that one index would grow too large, they are dealt to
several, and every word is looked up in each.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, texts
from concord.session import materialize

KEY = 3  # characters that words must share to meet; an exact half has at least as many
BLOCK_WORDS = 50_000
_RUN = re.compile("[a-zÀ-ÿ]+")  # after lower-casing A-Z; with × and ÷, which lie in this range


class HalfIndex:
    """FM-index of sorted distinct words, by which a match grows from the words' start to their end.

    There is a row for each prefix of each word, in the order of the reversed prefixes.  ``after`` is the
    character that follows it, 0 at a word's end, and ``onward`` the row of the prefix longer by that.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.words, rows = len(lengths), len(codes) + len(lengths)
        word = np.repeat(np.arange(self.words), lengths + 1)
        place = np.arange(rows) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
        inner = place > 0
        rank = word.copy()
        rank[inner] = self.words + codes
        known = 1
        while known <= lengths.max(initial=0):
            far = np.flatnonzero(place >= known)
            key = rank * np.int64(rows + 1)
            key[far] += rank[far - known] + 1
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            known *= 2
        self.rows, self.after, self.onward = np.int64(rows), np.zeros(rows, np.int64), np.zeros(rows, np.int64)
        before = np.flatnonzero(inner) - 1
        self.after[rank[before]], self.onward[rank[before]] = codes, rank[before + 1]
        self.word = np.empty(rows, np.int64)
        self.word[rank] = word
        # In the order of the longer prefixes: what was added, and the row that it was added to.
        self.added = np.empty(len(codes), np.int64)
        self.added[rank[before + 1] - self.words] = codes * self.rows + rank[before]
        self.change = np.searchsorted(np.flatnonzero(np.diff(self.after)), np.arange(rows))
        self.change = np.append(np.flatnonzero(np.diff(self.after)) + 1, rows)[self.change]

    def extend(self, low: np.ndarray, high: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which intervals go on with ``char``, and where to."""
        # The rows of an interval stand in the order of their words, so what follows them is sorted.
        able = np.flatnonzero((self.after[low] <= char) & (char <= self.after[high - 1]))
        low, high, char = low[able], high[able], char[able]
        to, size = self.onward[low], np.ones(len(low), np.int64)
        many = np.flatnonzero(high - low > 1)
        if len(many):
            key = char[many] * self.rows
            to[many] = np.searchsorted(self.added, key + low[many]) + self.words
            size[many] = np.searchsorted(self.added, key + high[many]) + self.words - to[many]
        going = size > 0
        return able[going], to[going], (to + size)[going]

    def near(self, patterns: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a pattern and a word that has its first ``exact`` characters and one error after them.

        ``patterns`` has a row of characters for each pattern, filled up with 0.
        """
        who = np.arange(len(lengths))
        low, high = np.zeros(len(who), np.int64), np.full(len(who), self.words)
        found, open_ = [], [np.zeros((4, 0), np.int64)]  # pattern, interval, place from which all must match
        for place in range(patterns.shape[1]):
            here, following = patterns[who, place], patterns[who, place + 1] if place + 1 < patterns.shape[1] else 0 * who
            free = np.flatnonzero(exact[who] <= place)
            # One character left out, the last of equal ones; a pattern that is over has none.
            cut = free[(here[free] > 0) & (here[free] != following[free])]
            open_.append(np.stack([who[cut], low[cut], high[cut], np.full(len(cut), place + 1)]))
            start, stop, own = low[free], high[free], free
            while len(own):
                char, end = self.after[start], np.minimum(self.change[start], stop)
                use = np.flatnonzero((char > 0) & (char != here[own]))
                to = self.onward[start[use]]
                state = np.stack([who[own[use]], to, to + end[use] - start[use], np.full(len(use), place)])
                open_.append(state)  # one character more
                state = state[:, here[own[use]] > 0].copy()
                state[3] += 1
                open_.append(state)  # another character
                more = end < stop
                start, stop, own = end[more], stop[more], own[more]
            # Matches with an error behind them take the next characters exactly.
            states = np.concatenate(open_, axis=1)
            now = states[:, states[3] == place]
            over = patterns[now[0], place] == 0
            found.append(self._whole(now[:, over]))
            now = now[:, ~over]
            kept, to, end = self.extend(now[1], now[2], patterns[now[0], place])
            open_ = [states[:, states[3] > place], np.stack([now[0][kept], to, end, now[3][kept] + 1])]
            kept, low, high = self.extend(low, high, np.where(here > 0, here, -1))
            who = who[kept]
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    def _whole(self, states: np.ndarray) -> np.ndarray:
        """The words that end where the pattern does: in each interval the first row, if any."""
        done = self.after[states[1]] == 0
        return np.stack([states[0][done], self.word[states[1][done]]])


def _codes(words: list[str], alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return np.searchsorted(alphabet, points) + 1, np.fromiter(map(len, words), np.int64, len(words))


def near_pairs(held: list[str], asked: list[str], from_end: bool, chunk: int = 20_000):
    """Pairs of places in ``asked`` and ``held`` whose words are one error apart, found from one side.

    Read from the end, pairs whose first halves agree are left out: they are found from the start.
    """
    order = np.array(sorted(range(len(held)), key=held.__getitem__), np.int64)
    alphabet = np.unique(np.frombuffer("".join([*held, *asked]).encode("utf-32-le"), np.uint32))
    index = HalfIndex(*_codes([held[k] for k in order], alphabet))
    turn = sorted(range(len(asked)), key=lambda k: (len(asked[k]), asked[k]))
    for begin in range(0, len(turn), chunk):
        own = turn[begin:begin + chunk]
        codes, lengths = _codes([asked[k] for k in own], alphabet)
        patterns = np.zeros((len(own), lengths.max() + 2), np.int64)
        patterns[np.arange(patterns.shape[1]) < lengths[:, None]] = codes
        half = lengths // 2
        a, b = index.near(patterns, lengths, lengths - half if from_end else half)
        for x, y in zip(a.tolist(), order[b].tolist()):
            word, other = asked[own[x]], held[y]
            if not from_end or other[len(other) - len(word) // 2:] != word[len(word) - len(word) // 2:]:
                yield own[x], y


def _search(batches):
    """Index the words of one or more keys and look up all that were sent to them."""
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    held, counts, asked, last = [], [], [], None

    def found():
        words, others, n = [], [], []
        way = -1 if last[0] else 1  # words that are read from their end come reversed
        for x, y in near_pairs(held, asked, last[0]) if held and asked else ():
            words.append(asked[x][::way])
            others.append(held[y][::way])
            n.append(counts[y])
        return pa.table([words, others, n], schema=schema).to_batches(100_000)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("from_end", "key", "block", "blocks", "is_held", "word", "n"))
        for from_end, key, block, blocks, is_held, word, n in zip(*columns):
            group = (from_end, key, block, blocks)
            if group != last:
                # Small keys share an index; a key dealt to several has each to itself.
                if last and (len(held) >= BLOCK_WORDS or from_end != last[0] or blocks > 1 or last[3] > 1):
                    yield from found()
                    held, counts, asked = [], [], []
                last = group
            if is_held:
                held.append(word)
                counts.append(n)
            asked.append(word)
            if not is_held and len(asked) >= 4 * BLOCK_WORDS:  # all that are held have come before
                yield from found()
                asked = []
    if last:
        yield from found()


def _count(batches):
    for batch in batches:
        ids, words, counts = [], [], []
        for key, text in zip(batch.column("id").to_pylist(), texts(batch.column("text"))):
            # Lower case for A-Z only: other letters are more than one byte and stay.
            found = Counter(_RUN.findall(text.encode().lower().decode()))
            ids += [key] * len(found)
            words += found.keys()
            counts += found.values()
        for a in range(0, len(ids), 100_000):
            b = a + 100_000
            yield pa.RecordBatch.from_arrays([pa.array(ids[a:b], batch.schema.field("id").type), pa.array(words[a:b], pa.string()),
                                              pa.array(counts[a:b], pa.int64())], names=["id", "word", "n"])


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``word`` and ``n``: how often each run of Latin letters occurs in each row's text, A-Z in lower case.

    Null and empty texts give no rows; repeated rows are counted each.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return map_batches(source, _count, f"id {dict(source.dtypes)['id']}, word string, n bigint")


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word that is long and frequent enough.

    ``words`` has ``word`` and ``n``, in any number of rows for a word; null words are left out and other
    columns are not read.  ``n_near`` counts the words one inserted, deleted or replaced character away.
    ``form`` is the most frequent of them, the first in code-point order among equals, if it occurs at
    least ``ratio`` times as often; ``root`` is where forms lead in the end, the word itself without one.
    ``min_length`` is 6 or more, as halves of three characters bring words together.
    """
    if min_length < 2 * KEY or ratio < 2:
        raise ValueError(f"min_length must be at least {2 * KEY} and ratio at least 2")
    counted = materialize(words.filter("word is not null").filter(F.char_length("word") >= min_length)
                          .groupBy("word").agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") >= min_count), "words")
    sided = counted.select("n", F.explode(F.array(
        F.struct(F.lit(False).alias("from_end"), F.col("word").alias("word")),
        F.struct(F.lit(True).alias("from_end"), F.reverse("word").alias("word")))).alias("s")).select(
        "s.*", "n", F.substring("s.word", 1, KEY).alias("key"))
    large = (sided.groupBy("from_end", "key").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks"))
             .filter("blocks > 1"))
    dealt = (sided.join(large, ["from_end", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("is_held", F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block")))
    order = ["from_end", "key", "block", F.desc("is_held"), "word"]
    pairs = map_batches(dealt.repartition("from_end", "key", "block").sortWithinPartitions(*order)
                        .select("from_end", "key", "block", "blocks", "is_held", "word", "n"), _search,
                        "word string, near string, near_n bigint")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    own = materialize(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.minus") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.minus")).alias("n")))
        .alias("led")).select("word", "n", "n_near", "led.form", F.col("led.n").alias("form_n")), "forms")

    # Every step leads to a more frequent word, so the paths end; each turn doubles the steps taken.
    roots = own.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(roots.join(on, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            break
    return own.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

