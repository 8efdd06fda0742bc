"""Keyed table checks on small pairs built here, covering alignment, equality and outcomes."""

from decimal import Decimal

import pytest

from concord.operators.columns import UnknownKeyError
from concord.plans.reconcile import KeyedCheck

SCHEMA = "k int, name string, qty int, tag string"
SOURCE = [(1, "a", 10, "x"), (2, "b", 20, "x"), (3, "c", 30, "x"), (4, None, 40, "x"),
          (5, "e", 50, "x"), (6, "f", 60, "x")]
TARGET = [(1, "a", 10, "x"), (2, " b ", 20, "x"), (3, "C", 31, "x"), (4, None, 40, "x"),
          (5, None, 50, "x"), (7, "g", 70, "x")]


@pytest.fixture
def pair(spark):
    return spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(TARGET, SCHEMA)


def failing_keys(check):
    return sorted(r["k"] for r in check.report().collect())


def test_left_alignment_checks_target_rows(pair):
    src, tgt = pair
    check = KeyedCheck(src, tgt, ["k"])
    r = check.run()
    assert (r.execution_status, r.test_result) == ("SUCCESS", "FAIL")
    assert failing_keys(check) == [3, 5, 7]
    assert (r.compared_rows, r.compared_columns, r.mismatch_count) == (6, 3, 3)
    assert (r.source_only_rows, r.target_only_rows) == (1, 1)
    assert dict(r.column_counts) == {"name": 3, "qty": 2, "tag": 1}
    assert check.report().columns == ["k", "name_src", "name_tgt", "qty_src", "qty_tgt", "tag_src", "tag_tgt"]


def test_full_alignment_also_fails_dropped_source_rows(pair):
    src, tgt = pair
    check = KeyedCheck(src, tgt, ["k"], how="full")
    assert failing_keys(check) == [3, 5, 6, 7]
    assert check.run().compared_rows == 7


def test_unfailing_pairs_are_left_out_of_the_report(pair):
    src, tgt = pair
    check = KeyedCheck(src.filter("k <= 5"), tgt.filter("k <= 5"), ["k"])
    assert failing_keys(check) == [3, 5]
    assert check.report().columns == ["k", "name_src", "name_tgt", "qty_src", "qty_tgt"]


def test_value_equality_keeps_blanks_and_fails_nulls(pair):
    src, tgt = pair
    check = KeyedCheck(src, tgt, ["k"], mode="value")
    assert failing_keys(check) == [2, 3, 4, 5, 7]


@pytest.mark.parametrize("rows,stopped", [
    ([(1, "a"), (1, "b")], True), ([(None, "a")], True), ([(1, "a"), (2, "b")], False)])
def test_null_or_repeated_key_stops(spark, rows, stopped):
    df = spark.createDataFrame(rows, "k int, v string")
    r = KeyedCheck(df, spark.createDataFrame([(1, "a")], "k int, v string"), ["k"]).run()
    assert (r.execution_status == "STOPPED") == stopped
    if stopped:
        assert r.mismatch_count is None and r.test_result is None


def test_empty_target_passes_left_and_fails_full(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    tgt = spark.createDataFrame([], "k int, v string")
    left = KeyedCheck(src, tgt, ["k"]).run()
    assert (left.test_result, left.source_only_rows, left.mismatch_count) == ("PASS", 2, 0)
    assert KeyedCheck(src, tgt, ["k"], how="full").run().test_result == "FAIL"
    both = KeyedCheck(tgt, tgt, ["k"]).run()
    assert (both.test_result, both.mismatch_count) == ("PASS", 0)


def test_only_key_columns_still_fail_orphans(spark):
    src = spark.createDataFrame([(1,)], "k int")
    tgt = spark.createDataFrame([(1,), (2,)], "k int")
    r = KeyedCheck(src, tgt, ["k"]).run()
    assert (r.test_result, r.compared_columns, r.mismatch_count) == ("FAIL", 0, 1)


def test_text_equality_across_types(spark):
    src = spark.createDataFrame(
        [(1, 1, 1, Decimal("18.0000"), "a\t", None, None, None)],
        "k int, i int, j int, d decimal(19,4), s string, n1 string, n2 string, n3 int")
    tgt = spark.createDataFrame(
        [(1, 1.0, "1", 18.0, " a", "", "None", 0)],
        "k int, i double, j string, d double, s string, n1 string, n2 string, n3 int")
    counts = dict(KeyedCheck(src, tgt, ["k"]).run().column_counts)
    assert counts == {"i": 0, "j": 0, "d": 0, "s": 0, "n1": 1, "n2": 1, "n3": 1}
    typed = dict(KeyedCheck(src, tgt, ["k"], mode="value").run().column_counts)
    assert typed["i"] == 0 and typed["j"] == 1 and typed["d"] == 0 and typed["s"] == 1


def test_text_against_number_never_raises(spark):
    src = spark.createDataFrame([(1, 1)], "k int, v int")
    tgt = spark.createDataFrame([(1, "a")], "k int, v string")
    assert KeyedCheck(src, tgt, ["k"]).run().mismatch_count == 1
    assert KeyedCheck(src, tgt, ["k"], mode="value").run().mismatch_count == 1


def test_names_pair_ignoring_case_and_odd_names_compare(spark):
    src = spark.createDataFrame([(1, "x", 2, 3, 4)], "ID int, Name string, `Order Date` int, `a.b` int, x_src int")
    tgt = spark.createDataFrame([(1, "x", 2, 3, 5)], "id int, NAME string, `Order Date` int, `a.b` int, x_src int")
    check = KeyedCheck(src, tgt, ["Id "])
    assert [(p.target, p.source) for p in check.pairs] == [
        ("NAME", "Name"), ("Order Date", "Order Date"), ("a.b", "a.b"), ("x_src", "x_src")]
    assert dict(check.run().column_counts) == {"NAME": 0, "Order Date": 0, "a.b": 0, "x_src": 1}
    assert check.report().columns == ["id", "x_src_src", "x_src_tgt"]


def test_unknown_key_is_rejected(pair):
    src, tgt = pair
    with pytest.raises(UnknownKeyError):
        KeyedCheck(src, tgt, ["k", "nope"])


def test_identical_copy_passes_whatever_the_partitioning(spark, small_dir):
    orders = spark.read.parquet(f"{small_dir}/orders.parquet")
    r = KeyedCheck(orders, orders.repartition(7).orderBy("o_totalprice"), ["o_orderkey"]).run()
    assert (r.test_result, r.mismatch_count, r.compared_rows) == ("PASS", 0, orders.count())


def test_changing_k_rows_counts_k(spark, small_dir):
    from pyspark.sql import functions as F
    orders = spark.read.parquet(f"{small_dir}/orders.parquet")
    changed = orders.withColumn("o_orderpriority", F.when(F.col("o_orderkey") % 10 == 3,
                                                          F.lit("other")).otherwise(F.col("o_orderpriority")))
    expected = orders.filter(F.col("o_orderkey") % 10 == 3).count()
    assert KeyedCheck(orders, changed, ["o_orderkey"]).run().mismatch_count == expected


def test_maps_and_arrays_compare_by_content(spark):
    src = spark.createDataFrame([(1, {"a": 1, "b": 2}, [1, 2]), (2, {"a": 1}, [1])],
                                "k int, m map<string,int>, a array<int>")
    tgt = spark.createDataFrame([(1, {"b": 2, "a": 1}, [1, 2]), (2, {"a": 2}, [1, None])],
                                "k int, m map<string,int>, a array<int>")
    counts = dict(KeyedCheck(src, tgt, ["k"]).run().column_counts)
    assert counts == {"m": 1, "a": 1}


def test_integers_compare_exactly_with_doubles(spark):
    source = spark.createDataFrame([(1, 9007199254740993), (2, 5)], "id int, v bigint")
    target = spark.createDataFrame([(1, 9007199254740992.0), (2, 5.0)], "id int, v double")
    for mode in ("text", "value"):
        assert KeyedCheck(source, target, ["id"], mode=mode).run().mismatch_count == 1


def test_keys_of_different_kinds_are_refused(spark):
    source, target = spark.createDataFrame([("01", 1)], "id string, v int"), spark.createDataFrame([(1, 1)], "id int, v int")
    with pytest.raises(TypeError, match="cast one side"):
        KeyedCheck(source, target, ["id"])


def test_each_side_is_read_and_shuffled_once(spark, small_dir):
    from concord.jobs.orders import orders_check
    plan = orders_check(spark, small_dir).failing_rows()._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("== Initial Plan ==")[-1]
    assert initial.count("FileScan parquet") == 2 and initial.count("Exchange ") == 1 and "Join" not in initial


def test_empty_sides_and_hot_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    none = rows.limit(0)
    found = {name: KeyedCheck(a, b, ["k"], how="full").run().summary_row() for name, a, b in (
        ("both", none, none), ("source", none, rows), ("target", rows, none))}
    assert found["both"] == ("SUCCESS", "PASS", 0, 1, 0, 0, 0)
    assert found["source"] == ("SUCCESS", "FAIL", 2, 1, 2, 0, 2) and found["target"] == ("SUCCESS", "FAIL", 2, 1, 2, 2, 0)
    hot = spark.range(20_000).selectExpr("int(if(id % 3 = 0, 7, id + 100)) k", "string(id) v")
    check = KeyedCheck(hot, hot, ["k"])
    assert check.run().execution_status == "STOPPED" and check.profiles()[0].repeated_keys == 1
    keys_only = KeyedCheck(rows.select("k"), rows.select("k"), ["k"]).run()
    assert (keys_only.test_result, keys_only.compared_columns) == ("PASS", 0)


def test_expected_equality_writes_no_rows_unless_some_fail(spark, pair, monkeypatch):
    written = []
    monkeypatch.setattr("concord.plans.reconcile.materialize", lambda df, name: written.append(name) or df.localCheckpoint())
    src, tgt = pair
    summary = lambda source, target, **options: KeyedCheck(source, target, ["k"], **options).run()
    assert summary(src, src, expect_equal=True).summary_row() == ("SUCCESS", "PASS", 6, 3, 0, 0, 0)
    assert summary(src, src.union(src), expect_equal=True).execution_status == "STOPPED"
    # A value that moved to the next column, leaving a null, is another row.
    moved = [spark.createDataFrame([(1, *cells)], "k int, a string, b string") for cells in ((None, "x"), ("x", None))]
    assert not written and summary(*moved, expect_equal=True).mismatch_count == 1
    for how in ("left", "full"):
        quick = KeyedCheck(src, tgt, ["k"], how=how, expect_equal=True)
        assert quick.run() == summary(src, tgt, how=how)
        assert len(written) and failing_keys(quick) == failing_keys(KeyedCheck(src, tgt, ["k"], how=how))
