from odd_rows import documents, prose

from concord.llm.mixing import plan_mix, training_order
from corpus_pipeline import decontaminated, encoded, good_quality, mixed, one_of_each


def test_token_files_keep_the_order_of_training(spark):
    docs = documents(spark)
    want = [r.id for r in training_order(plan_mix(docs)).collect()]
    found = encoded(spark, mixed(spark, docs, ""), "").orderBy("start").collect()
    assert [r.doc_id for r in found] == want != sorted(want)


def test_stages_judge_rows_and_not_ids(spark, tmp_path):
    exam, bad = prose(11, 40), prose(3, 60).upper().replace(" ", "!! ")
    rows = [(None, prose(1, 60)), (None, exam), (1, prose(2, 60)), (1, exam), (2, prose(4, 60)), (2, bad), (3, prose(4, 60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([(1, exam)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = decontaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, found)) == sorted(str(r) for r in docs.collect() if r.text != exam)
    found = one_of_each(spark, docs, "").collect()
    texts = {exam: None, bad: 2, prose(1, 60): None, prose(2, 60): 1, prose(4, 60): 2}
    assert sorted((r.text, str(r.doc_id)) for r in found) == sorted((x, str(i)) for x, i in texts.items())

    learnt = [(i, prose(i, 60 + i) if i % 2 else prose(i, 60 + i).upper().replace(" ", "!! ")) for i in range(100, 220)]
    spark.createDataFrame([(i, i % 2) for i, _ in learnt], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = good_quality(spark, docs.union(spark.createDataFrame(learnt, docs.schema)), str(tmp_path)).collect()
    own = [(str(r.doc_id), r.text) for r in found if r.doc_id is None or r.doc_id < 100]
    assert sorted(own) == sorted((str(i), x) for i, x in rows if x != bad)


def test_the_mix_keeps_whole_rows_and_repeated_ones(spark):
    docs = documents(spark)
    places = [r.id for r in training_order(plan_mix(docs)).collect()]
    found = mixed(spark, docs, "").collect()
    assert [r.doc_id for r in found] == places and places.count(9) >= 2
    assert {tuple(r)[:-1] for r in found} <= {tuple(r) for r in docs.collect()}
    assert mixed(spark, docs.limit(0), "").count() == 0
