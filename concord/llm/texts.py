"""Small helpers shared by the operators: whole texts as bytes, and Arrow functions on workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

_sent_to: set[str] = set()

MIX = np.uint64(0x9E3779B97F4A7C15)
WORDS_HELD = 1_000_000


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` that also sends this package to the workers, once per application.

    The functions live in this package, and an executor need not have it installed.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _sent_to:
        package = Path(__file__).resolve().parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _sent_to.add(context.applicationId)
    return df.mapInArrow(function, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as the empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """Each text as a string; a null counts as the empty text."""
    return ["" if x is None else x for x in column.to_pylist()]


def text_runs(batch: pa.RecordBatch, size: int = 1 << 22):
    """Runs of documents of about ``size`` characters, so that one step's memory stays small."""
    ids, own, total = [], [], 0
    for key, text in zip(batch.column("id").to_pylist(), texts(batch.column("text"))):
        ids.append(key)
        own.append(text)
        total += len(text)
        if total >= size:
            yield ids, own
            ids, own, total = [], [], 0
    if ids:
        yield ids, own


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z (and no other letter) in lower case."""
    return text.lower().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over each other."""
    return (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


class _Hashes(dict):
    """Hashes each word when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


class WordHashes:
    """64-bit hashes of lower-case words; each distinct word is hashed once until memory is emptied."""

    def __init__(self):
        self.known = _Hashes()

    def __call__(self, own: list[str], end: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts in a row, each text closed by ``end``, and their numbers."""
        if len(self.known) > WORDS_HELD:
            self.known = _Hashes()
        tokens, sizes = [], []
        for text in own:
            words = lower_words(text.encode())
            if end is not None:
                words.append(end)
            tokens += words
            sizes.append(len(words))
        return np.fromiter(map(self.known.__getitem__, tokens), np.uint64, len(tokens)), np.array(sizes, np.int64)
