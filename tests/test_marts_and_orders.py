"""Invariants of the mart builds and order checks that no single SQL statement states."""

from pyspark.sql import functions as F

from concord.jobs import marts, orders


def test_row_loss_accounts_for_every_line(spark, small_dir):
    loss = {r["reason"]: r["rows"] for r in marts.fact_invoice_row_loss(spark, small_dir).collect()}
    assert list(loss) == ["no_order", "no_shipper", "no_customer", "no_employee", "no_product", "repeat", "kept"]
    lines = spark.read.parquet(f"{small_dir}/nw_order_details.parquet").count()
    assert sum(loss.values()) == lines
    assert loss["kept"] == marts.build_fact_invoice(spark, small_dir).count()


def test_reload_keeps_create_only_table(spark, small_dir):
    got = {(r["run"], r["table_name"]): r["outcome"] for r in marts.reload_marts_twice(spark, small_dir).collect()}
    assert all(v == "written" for (run, _), v in got.items() if run == 1)
    assert got[(2, "dim_demography")] == "exists_error"
    assert got[(2, "fact_invoice")] == "written"


def test_row_counts_run_each_defining_query_once(spark, small_dir, monkeypatch):
    built = []
    for name, build in list(marts.marts.BUILDERS.items()):
        monkeypatch.setitem(marts.marts.BUILDERS, name, lambda src, name=name, build=build: built.append(name) or build(src))
    rows = marts.mart_row_counts(spark, small_dir).collect()
    assert sorted(built) == sorted(r.table_name for r in rows) and all(r.counts_equal for r in rows)
    assert {r.table_name: r.source_rows for r in rows}["fact_invoice"] == marts.build_fact_invoice(spark, small_dir).count()


def test_loaded_marts_reconcile(spark, small_dir):
    got = {r["table_name"]: (r["execution_status"], r["test_result"])
           for r in marts.reconcile_loaded_marts(spark, small_dir).collect()}
    assert got["dim_products"] == ("SUCCESS", "PASS") and got["dim_demography"] == ("SUCCESS", "PASS")
    counts = marts.mart_row_counts(spark, small_dir).collect()
    assert all(r["counts_equal"] for r in counts)


def test_fingerprints(spark, small_dir):
    assert not orders.fingerprint_compare(spark, small_dir).first()["fingerprints_equal"]
    from concord.operators.sketches import multiset_fingerprint
    df = spark.read.parquet(f"{small_dir}/nw_orders.parquet")
    cols = [F.col(c) for c in df.columns]
    a = multiset_fingerprint(df, cols).first()
    b = multiset_fingerprint(df.repartition(5).orderBy(F.rand(3)), cols).first()
    c = multiset_fingerprint(df.withColumn("ShipRegion", F.lit(None).cast("string")), cols).first()
    assert a == b and a != c


def test_drilldown_equals_failing_keys_of_full_check(spark, small_dir):
    got = {(r["orderid"], r["side"]) for r in orders.drilldown_mismatched_keys(spark, small_dir).collect()}
    check = orders.orders_check(spark, small_dir, how="full")
    staged = check.staged()
    want = {(r["k0"], "source_only" if not r["_t"] else "target_only" if not r["_s"] else "both")
            for r in staged.collect()}
    assert got == want and got


def test_sampled_rate_within_bound(spark, small_dir):
    r = orders.sampled_mismatch_rate(spark, small_dir, fraction=0.5).first()
    full = orders.orders_check(spark, small_dir).run()
    p = full.mismatch_count / full.compared_rows
    m = r["sampled_rows"]
    assert abs(r["estimated_rate"] - p) <= 4 * (p * (1 - p) / m) ** 0.5 + 1 / m


def test_approx_distinct_within_two_percent(spark, mid_dir):
    r = orders.approx_key_uniqueness(spark, mid_dir).first()
    exact = [x for x in orders.check_key_unique(spark, mid_dir).collect() if x["table_name"] == "nw_order_details"][0]
    assert abs(r["approx_distinct_keys"] - exact["distinct_keys"]) <= 0.02 * exact["distinct_keys"]


def test_incremental_batch_equals_filtered_check(spark, small_dir):
    r = orders.incremental_reconcile_batch(spark, small_dir).first()
    by_batch = {x["etl_batch_id"]: x for x in orders.reconcile_by_load_batch(spark, small_dir).collect()}
    b = by_batch[r["etl_batch_id"]]
    assert (r["compared_rows"], r["mismatch_count"], r["target_only_rows"]) == (
        b["compared_rows"], b["mismatch_count"], b["target_only_rows"])


def test_csv_round_trip_keeps_awkward_values(spark):
    from concord.session import new_workspace
    from concord.sources.sinks import export_csv, read_csv_export
    # Values made up for the test: blanks, empty text, quotes, commas, line breaks, non-Latin.
    rows = [(1, " lead", "", 'q"uote', 1.5e300), (2, "trail ", None, "a,b\nc", -0.1),
            (3, "日本語", "x", "\r\n", None)]
    df = spark.createDataFrame(rows, "k int, a string, b string, c string, d double")
    path = new_workspace(spark, "csv") + "/out"
    export_csv(df.orderBy("k"), path)
    assert sorted(read_csv_export(spark, path, df.schema).collect()) == sorted(df.collect())
