"""Statistics of whole texts that tell prose from junk, as plain columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, text_bytes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_lines", "n_letters", "n_upper", "n_digits", "n_marks", "n_chars"]
SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
DIGITS, MARKS, SPACES = b"0123456789", b"!?", b" \t\n\r\x0b\x0c"
CONTINUED = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words which the text holds twice or more."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    run = ids[:len(ids) - window + 1]
    for k in range(1, window):
        # Renumbering each step keeps the pair of numbers within 64 bits.
        run = np.unique(run, return_inverse=True)[1] if k > 1 else run
        run = run * len(known) + ids[k:len(ids) - window + 1 + k]
    _, which, count = np.unique(run, return_inverse=True, return_counts=True)
    edge = np.zeros(len(ids) + 1, np.int64)
    twice = np.flatnonzero(count[which] > 1)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    size = lambda drop: len(text) - len(text.translate(None, drop))
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    chars = len(text) - size(CONTINUED)
    upper, letters = size(UPPER), size(UPPER + LOWER)
    return (len(words), chars - size(SPACES), size(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), len(lines), letters, upper, size(DIGITS),
            size(MARKS), chars)


def _measure_all(batches):
    for batch in batches:
        columns = list(zip(*map(measure, text_bytes(batch.column("text"))))) or [()] * len(COUNTS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array(x, pa.int64()) for x in columns]], names=["id", *COUNTS])


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``COUNTS`` of every whole text; null and empty texts count 0 everywhere."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(source, _measure_all, f"id {dict(source.dtypes)['id']}, "
                       + ", ".join(f"{c} bigint" for c in COUNTS))


# Rates that do not grow with the text, so that what is learnt holds for texts of any length.
_PER = {"word_length": ("word_chars", "n_words"), "symbol_rate": ("n_symbols", "n_words"),
        "dup_line_rate": ("n_dup_lines", "n_lines"), "repeat_rate": ("n_repeat_words", "n_words"),
        "distinct_rate": ("n_distinct_words", "n_words"), "line_words": ("n_words", "n_lines"),
        "upper_rate": ("n_upper", "n_letters"), "digit_rate": ("n_digits", "n_chars"),
        "mark_rate": ("n_marks", "n_words"), "letter_rate": ("n_letters", "n_chars")}
RATES = ["n_words", *_PER]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the columns of ``RATES`` to the result of ``text_counts``; 0 where a rate has no base."""
    return counts.withColumns({name: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
                               for name, (a, b) in _PER.items()})
