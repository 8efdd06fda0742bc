"""Fingerprints agree as often as the weighted word sets of two texts overlap."""

from collections import Counter

from pyspark.sql import functions as F

from concord.llm.fingerprints import compare_with_edits, fingerprint_texts, likeness


def overlap(a: str, b: str) -> float:
    """Generalised Jaccard similarity with every word weighing its characters."""
    x, y = ({w: n * len(w) for w, n in Counter(t.split()).items()} for t in (a, b))
    both = x.keys() | y.keys()
    return sum(min(x.get(w, 0), y.get(w, 0)) for w in both) / sum(max(x.get(w, 0), y.get(w, 0)) for w in both)


def test_agreement_equals_the_overlap_of_weights(spark):
    words = [f"word{'x' * (i % 7)}{i}" for i in range(400)]
    texts = [(k, " ".join(words[j % 37 if j % 5 == 0 else j] for j in range(k * 6, k * 6 + 200))) for k in range(25)]
    found = fingerprint_texts(spark.createDataFrame(texts, "id int, text string"), ["id"], samples=64)
    got = {(r.a, r.b): r.near for r in found.select(F.col("id").alias("a"), F.col("fingerprint").alias("f")).join(
        found.select(F.col("id").alias("b"), F.col("fingerprint").alias("g"))).filter("a < b")
        .select("a", "b", likeness("f", "g", 64).alias("near")).collect()}
    gaps = [near - overlap(texts[a][1], texts[b][1]) for (a, b), near in got.items()]
    assert len(gaps) == 300 and abs(sum(gaps) / len(gaps)) < 0.02 and max(map(abs, gaps)) < 0.3


def test_odd_rows(spark):
    rows = [(1, "same text here", 9), (1, "same text here", 8), (1, "another", 7), (None, "same text here", 6), (2, None, 5),
            (3, "", 4), (4, " \t\n", 3), (5, "x" * 100_000 + " " + "y " * 50_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, word int")
    found = fingerprint_texts(docs, ["doc_id"]).collect()
    assert len(found) == 7 and len({r.fingerprint for r in found}) == 4
    assert {r.doc_id for r in found if r.fingerprint == ""} == {2, 3, 4}
    assert fingerprint_texts(docs.limit(0), ["doc_id"]).count() == 0
    near = spark.createDataFrame([("", "", "f" * 96), (None, "", "f" * 96)], "a string, b string, c string")
    assert [tuple(r) for r in near.select(likeness("a", "b"), likeness("b", "c")).collect()] == [(1.0, 0.0), (None, 0.0)]


def test_comparison_of_edited_texts(spark):
    rows = [(1, 2, "one two three", "one two three"), (2, 1, "a b c", None), (3, 9, None, "")]
    docs = spark.createDataFrame(rows, "doc_id int, next_id int, text string, edited string")
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert [found[k].near_edited for k in (1, 2, 3)] == [1.0, 0.0, 1.0]
    assert [found[k].near_next for k in (1, 2, 3)] == [0.0, 0.0, None]
    assert [found[k].n_chars for k in (1, 2, 3)] == [13, 5, 0]
