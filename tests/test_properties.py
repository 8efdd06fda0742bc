"""Property tests: the keyed check against a brute-force comparison on generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from concord.plans.reconcile import KeyedCheck

# Generated cell values include outer whitespace, case changes and nulls.
TEXT = st.sampled_from([None, "a", " a", "a ", "A", "", "b", " b"])
NUMBER = st.sampled_from([None, 0, 1, 2, -1])


def strip(v):
    return v.strip() if isinstance(v, str) else v


def brute(source, target, how):
    s = {r[0]: r for r in source}
    t = {r[0]: r for r in target}
    keys = set(t) | (set(s) if how == "full" else set())
    fails = set()
    for k in keys:
        if k not in s or k not in t:
            fails.add(k)
        elif any(strip(a) != strip(b) for a, b in zip(s[k][1:], t[k][1:])):
            fails.add(k)
    return fails


rows = st.dictionaries(st.integers(0, 30), st.tuples(TEXT, NUMBER), max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=rows, target=rows, how=st.sampled_from(["left", "full"]))
def test_failing_keys_match_brute_force(spark, source, target, how):
    schema = "k int, t string, n int"
    src = spark.createDataFrame([(k, *v) for k, v in source.items()], schema)
    tgt = spark.createDataFrame([(k, *v) for k, v in target.items()], schema)
    check = KeyedCheck(src, tgt, ["k"], how=how)
    want = brute([(k, *v) for k, v in source.items()], [(k, *v) for k, v in target.items()], how)
    got = {r["k0"] for r in check.staged().collect()}
    assert got == want
    r = check.run()
    assert r.mismatch_count == len(want)
    assert r.source_only_rows == len(set(source) - set(target))


def test_no_python_udf_or_cartesian_product_in_plans(spark, small_dir):
    from concord.jobs import extracts, marts, orders
    plans = [orders.orders_check(spark, small_dir).failing_rows(),
             marts.build_fact_invoice(spark, small_dir),
             extracts.reconcile_files_summary(spark, small_dir),
             extracts.row_position(spark, small_dir)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text
