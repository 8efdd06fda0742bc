import math
from collections import Counter

from odd_rows import documents, empty, prose
from pyspark.sql import functions as F

from concord.llm import language_model
from concord.llm.language import fit_languages, identify_language
from concord.llm.language_model import fit_and_score
from concord.llm.quality_classifier import score_quality
from concord.llm.quality_rules import judge_quality
from concord.llm.text_statistics import repeated_words


def labelled(spark):
    """Prose, labelled good, and shouted or symbol-ridden text, labelled bad."""
    rows = []
    for i in range(240):
        text = prose(i, 60 + i % 50)
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ") if i % 2 else text.replace(" ", "### ")
        rows.append((i, text, int(i % 3 != 0)))
    return spark.createDataFrame(rows, "doc_id int, text string, quality int")


def test_quality_models_hold_on_unseen_rows(spark):
    docs = labelled(spark)
    scored = score_quality(docs, docs, F.col("id") < 160).join(docs.withColumnRenamed("doc_id", "id"), "id")
    assert scored.filter("id >= 160 and (score >= 0.5) <> (quality = 1)").count() <= 2
    judged = judge_quality(docs, docs.filter("doc_id < 160")).join(docs.withColumnRenamed("doc_id", "id"), "id")
    assert judged.filter("id >= 160 and (rule = 0) <> (quality = 1)").count() <= 2


def test_quality_of_odd_rows(spark):
    docs, none = documents(spark), labelled(spark).limit(0)
    scores = [r.score for r in score_quality(docs, labelled(spark), F.lit(True)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in score_quality(docs, none, F.lit(True)).collect()} == {0.5}
    assert judge_quality(docs, none).filter("rule = 0").count() == docs.count()
    assert score_quality(empty(spark), labelled(spark), F.lit(True)).count() == 0


def test_repeated_words():
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words(b"a b c".split()) == repeated_words([]) == 0


def test_base_scores_are_exact(spark):
    docs = documents(spark)
    tokens = [(r.doc_id, (r.text or "").encode().lower().split() + [b""]) for r in docs.collect()]
    counts = Counter(t for i, own in tokens if i % 4 for t in own)
    total, share = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    want = sorted((i, len(own), sum(t in counts for t in own), total,
                   round(sum(math.log10((counts[t] + 1) / share) for t in own), 6)) for i, own in tokens)
    found = fit_and_score(docs, F.col("doc_id") % 4 != 0).collect()
    assert sorted((r.id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    assert fit_and_score(empty(spark), F.lit(True)).count() == 0


def test_pairs_seen_once_count(spark):
    rows = [(i, prose(1, 60)) for i in range(6)] + [(6, "amber birch"), (7, "cedar dune"), (10, "amber birch"), (11, "amber dune")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    score = {r.id: r.score for r in fit_and_score(docs, F.col("doc_id") < 10).collect()}
    assert score[10] > score[11] + 0.1


def test_pairs_are_weighed_by_all_training_texts(spark, monkeypatch):
    seen, weight = [], language_model.pair_weight
    monkeypatch.setattr(language_model, "pair_weight", lambda *x: seen.append(int(x[-1].sum())) or weight(*x))
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 3)) for i in range(900)], "doc_id int, text string")
    found = fit_and_score(docs, F.col("doc_id") < 800).collect()
    assert seen == [sum(r.n_tokens for r in found if r.id < 800)]


def test_languages_of_unseen_texts(spark):
    german = "der fluss trägt alte steine von den hügeln herab und lässt sie an seinen ufern liegen".split()
    rows = [(i, prose(i, 40) if i % 2 else " ".join(german[(i * 3 + k * (i % 7 + 1)) % len(german)] for k in range(40)),
             "en" if i % 2 else "de") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    models = fit_languages(docs, F.col("doc_id") < 50)
    found = identify_language(docs, models).join(docs.withColumnRenamed("doc_id", "id"), "id")
    assert found.filter("language <> lang").count() == 0
    odd = {r.id: r.language for r in identify_language(documents(spark), models).collect()}
    assert [odd[i] for i in (4, 5, 6, 11)] == ["und"] * 4 and odd[1] == "en"
    assert identify_language(docs, fit_languages(docs.limit(0), F.lit(True))).filter("language = 'und'").count() == 80


def test_rare_languages_are_learnt(spark):
    rows = [(i, prose(i, 20), "en") for i in range(300)] + [(i, "szél fúj a hegyek között", "hu") for i in (300, 301)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    for learnt in ("doc_id < 301", "doc_id <> 300"):
        assert fit_languages(docs, F.expr(learnt), rows_per_language=4).languages == ["en", "hu"]
