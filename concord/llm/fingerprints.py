"""Fingerprints of documents whose agreement estimates how much text two documents share.

Consistent weighted sampling: every word of a text weighs as many characters as it takes up there.
For each of a fixed number of samples a word draws two gamma-distributed numbers and a shift, all
from hashes of the word, and with its weight they give it a value; the word with the least value is the
sample.  Two texts draw the same sample with a chance equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.

Everything is a built-in column expression.  A text becomes one row per distinct word, then one row.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.session import materialize

SAMPLES = 24
_DIGITS = 4  # hex digits kept of each sample: two different ones agree by chance once in 65,536
_PIECE = 21  # bits of a hash that make one random number
_BLANKS = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column, piece: int) -> Column:
    """A number between 0 and 1, neither included, from one of the three pieces of a 64-bit hash."""
    part = F.shiftrightunsigned(bits, piece * _PIECE).bitwiseAND((1 << _PIECE) - 1)
    return (part + F.lit(0.5)) * F.lit(2.0 ** -_PIECE)


def _value(sample: int) -> Column:
    """The logarithm of what a word competes with for a sample; it falls in steps as the weight grows."""
    first, second = F.xxhash64("word", F.lit(2 * sample)), F.xxhash64("word", F.lit(2 * sample + 1))
    rate = -F.ln(_uniform(first, 0) * _uniform(first, 1))
    size = -F.ln(_uniform(second, 0) * _uniform(second, 1))
    shift = _uniform(first, 2)
    return F.ln(size) - rate * (F.floor(F.col("log_weight") / rate + shift) - shift + 1)


def fingerprint_texts(texts: DataFrame, id_cols: list[str], text_col: str = "text",
                      samples: int = SAMPLES) -> DataFrame:
    """``id_cols`` and ``fingerprint``, a string of ``samples`` short codes, one row per id and text.

    Equal texts have equal fingerprints.  Null texts, empty texts and texts of white space alone have
    the empty fingerprint.  Repeated rows give one row, an id with several texts one for each, and a
    null id is an id like any other.  Other columns are not read.

    Rows that are already partitioned by some of ``id_cols`` are not shuffled again.
    """
    ids = [f"id{i}" for i in range(len(id_cols))]
    known = texts.select(*[F.col(f"`{c}`").alias(i) for c, i in zip(id_cols, ids)],
                         F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).distinct()
    own = [*ids, "text_hash"]
    words = (known.select(*ids, F.xxhash64("text").alias("text_hash"), F.explode(F.split("text", _BLANKS)).alias("word"))
             .select(*own, F.when(F.col("word") != "", F.xxhash64("word")).alias("word"),
                     F.greatest(F.char_length("word"), F.lit(1)).alias("chars")))
    weighed = words.groupBy(*own, "word").agg(
        F.when(F.col("word").isNotNull(), F.ln(F.sum("chars").cast("double"))).alias("log_weight"))
    drawn = weighed.groupBy(*own).agg(*[
        F.min(_value(k)).alias(f"s{k}") for k in range(samples)])
    # The least value stands for the word and the level that it came from.
    codes = [F.right(F.lpad(F.hex(F.xxhash64(f"s{k}")), _DIGITS, "0"), F.lit(_DIGITS)) for k in range(samples)]
    return drawn.select(*[F.col(i).alias(c) for c, i in zip(id_cols, ids)],
                        F.when(F.col("s0").isNull(), "").otherwise(F.concat(*codes)).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str, samples: int = SAMPLES) -> Column:
    """The share of samples that two fingerprints have in common, from 0 to 1.

    Empty fingerprints are like each other (1) and unlike all others (0); a null gives null.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = [(F.substring(a, k * _DIGITS + 1, _DIGITS) == F.substring(b, k * _DIGITS + 1, _DIGITS)).cast("int")
            for k in range(samples)]
    return reduce(add, same) / F.lit(float(samples))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    ``documents`` has ``doc_id``, ``next_id`` (the document to compare with), ``text`` and ``edited``.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and
    ``near_next``.  Ids are unique; a ``next_id`` that names no document gives a null ``near_next``.
    """
    both = documents.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("is_edit"), F.col("text").alias("text")),
        F.struct(F.lit(True).alias("is_edit"), F.col("edited").alias("text")))).alias("v")).select("doc_id", "v.*")
    signed = fingerprint_texts(both, ["doc_id", "is_edit"]).groupBy("doc_id").agg(
        F.max(F.when(~F.col("is_edit"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edit"), F.col("fingerprint"))).alias("edited_fingerprint"))
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited"))
    facts = documents.select("doc_id", "next_id", F.char_length(text).cast("long").alias("n_chars"),
                             F.sha2(edited.cast("binary"), 256).alias("edited_sha256"))
    # Texts are shuffled for this one table; what follows reads fingerprints alone.
    own = materialize(facts.join(signed, "doc_id"), "fingerprints")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (own.join(following, "next_id", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next")))
