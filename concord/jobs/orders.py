"""Jobs that check the warehouse order copy (wh_orders) against the source orders (nw_orders).

Each job takes a session and the folder holding the tables as Parquet files
(``<data_dir>/<table>.parquet``) and returns a DataFrame.  Jobs that record runs write their
run log, staged rows and exports under a fresh folder in the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.equality import canonical_pair
from concord.operators.keys import key_profile_frame
from concord.operators.loads import LoadKeys
from concord.operators.sketches import approx_distinct, multiset_fingerprint, row_hash
from concord.plans.causes import mismatch_causes
from concord.plans.reconcile import KeyedCheck
from concord.plans.refresh import repaired_rows
from concord.plans.runlog import RunLog
from concord.plans.suite import CheckPlan, run_logged_check
from concord.session import materialize, new_workspace
from concord.sources.versions import VersionedTable

ORDER_KEY = ["OrderID"]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def orders_check(spark: SparkSession, data_dir: str, **options) -> KeyedCheck:
    """Keyed check of wh_orders (target) against nw_orders (source) on OrderID."""
    return KeyedCheck(read(spark, data_dir, "nw_orders"), read(spark, data_dir, "wh_orders"),
                      ORDER_KEY, **options)


def logged_orders_check(spark: SparkSession, data_dir: str):
    """The orders check run with its run-log events, step trail and CSV export on FAIL."""
    log = RunLog(spark, new_workspace(spark, "orders-check") + "/runlog")
    plan = CheckPlan(lambda: read(spark, data_dir, "nw_orders"),
                     lambda: read(spark, data_dir, "wh_orders"), ORDER_KEY,
                     "source: orderdb.dbo.nw_orders; target: warehouse.wh_orders; keys: OrderID")
    outcome = run_logged_check(log, "wh_orders", lambda: plan)
    if outcome.status == "FAILED":
        raise RuntimeError(outcome.error)
    return log, outcome


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing target rows of the orders check with both sides' values, sorted by key."""
    _, outcome = logged_orders_check(spark, data_dir)
    return outcome.check.report()


def reconcile_tables_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row verdict and counts of the orders check (recorded in the run log)."""
    _, outcome = logged_orders_check(spark, data_dir)
    return outcome.check.summary()


def reconcile_tables_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing cells per compared column of the orders check."""
    return orders_check(spark, data_dir).column_status()


def reconcile_tables_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders check that also fails source rows the load dropped."""
    return orders_check(spark, data_dir, how="full").summary()


def reconcile_tables_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders check under typed equality: text exact, a null equal to nothing."""
    return orders_check(spark, data_dir, mode="value").summary()


def pair_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered target/source column pairs of the orders check."""
    return orders_check(spark, data_dir).pairs_frame()


def mismatch_breakdown_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows and failing rows of the orders check per ship country of the target row."""
    check = orders_check(spark, data_dir, carry=["ShipCountry"])
    return check.breakdown(["shipcountry"]).select("shipcountry", "compared_rows", "mismatch_count")


def failing_orders_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of the orders check with the ship country of the target row in front."""
    return orders_check(spark, data_dir, carry=["ShipCountry"]).report(carried=True)


def explain_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why cells of the orders check fail, counted per column and cause."""
    return mismatch_causes(read(spark, data_dir, "nw_orders"), read(spark, data_dir, "wh_orders"), *ORDER_KEY)


def track_load_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order keys per warehouse load and so far: first the loads that are there, then the newest."""
    orders = read(spark, data_dir, "wh_orders")
    newest = F.lit(orders.agg(F.max("etl_batch_id")).first()[0])
    loads = LoadKeys(spark, new_workspace(spark, "load-keys") + "/loads", "etl_batch_id", ["orderid"])
    loads.take_in(orders.filter(~F.col("etl_batch_id").eqNullSafe(newest)))
    loads.take_in(orders.filter(F.col("etl_batch_id").eqNullSafe(newest)))
    return loads.estimates()


def reconcile_by_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows, failing rows and target-only rows of the orders check per load batch."""
    check = orders_check(spark, data_dir, carry=["etl_batch_id"])
    return check.breakdown(["etl_batch_id"]).select(
        F.col("etl_batch_id").cast("long"), "compared_rows", "mismatch_count", "target_only_rows")


def incremental_reconcile_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only the newest load batch of wh_orders against all source orders."""
    target = read(spark, data_dir, "wh_orders")
    newest = target.agg(F.max("etl_batch_id")).first()[0]
    schema = ("etl_batch_id bigint, execution_status string, compared_rows bigint, "
              "mismatch_count bigint, target_only_rows bigint, test_result string")
    if newest is None:
        return spark.createDataFrame([], schema)
    batch = target.filter(F.col("etl_batch_id") == F.lit(newest))
    r = KeyedCheck(read(spark, data_dir, "nw_orders"), batch, ORDER_KEY).run()
    if r.execution_status != "SUCCESS":
        return spark.createDataFrame([(newest, r.execution_status, None, None, None, None)], schema)
    return spark.createDataFrame([(newest, "SUCCESS", r.compared_rows, r.mismatch_count,
                                   r.target_only_rows, r.test_result)], schema)


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the business keys of the main tables identify rows?  One row per table and key."""
    checks = [("nw_orders", ["OrderID"]), ("wh_orders", ["orderid"]),
              ("nw_order_details", ["OrderID", "ProductID"]), ("nw_customers", ["CustomerID"])]
    frames = []
    for table, keys in checks:
        prof = key_profile_frame(read(spark, data_dir, table), keys)
        frames.append(prof.select(F.lit(table).alias("table_name"),
                                  F.lit(",".join(keys)).alias("key_columns"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("is_unique", (F.col("repeated_keys") == 0) & (F.col("null_key_rows") == 0))


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and a HyperLogLog estimate of distinct (OrderID, ProductID) in order lines."""
    lines = read(spark, data_dir, "nw_order_details")
    return lines.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                     approx_distinct(lines, ["OrderID", "ProductID"]).cast("double")
                     .alias("approx_distinct_keys"))


def row_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and warehouse order rows per order month, and their difference."""
    src = (read(spark, data_dir, "nw_orders").groupBy(F.trunc("OrderDate", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("source_rows")))
    tgt = (read(spark, data_dir, "wh_orders").groupBy(F.trunc("orderdate", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("target_rows")))
    joined = src.join(tgt, src["month"].eqNullSafe(tgt["month"]), "full")
    return joined.select(
        F.coalesce(src["month"], tgt["month"]).alias("month"),
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.col("target_rows"), F.lit(0)).cast("long").alias("target_rows"),
    ).withColumn("difference", F.col("target_rows") - F.col("source_rows"))


def _canonical_sides(check: KeyedCheck) -> tuple[DataFrame, DataFrame]:
    """Key plus every compared pair, each side normalised to a shared representation."""
    s_cols, t_cols = [], []
    for sk, tk in zip(check.source_keys, check.target_keys):
        stype = check.source.schema[sk].dataType
        ttype = check.target.schema[tk].dataType
        a, b = canonical_pair(F.col(f"`{sk}`"), stype, F.col(f"`{tk}`"), ttype)
        s_cols.append(a)
        t_cols.append(b)
    for p in check.pairs:
        a, b = canonical_pair(F.col(f"`{p.source}`"), p.source_type, F.col(f"`{p.target}`"), p.target_type)
        s_cols.append(a)
        t_cols.append(b)
    return (check.source.select(*[c.alias(f"v{i}") for i, c in enumerate(s_cols)]),
            check.target.select(*[c.alias(f"v{i}") for i, c in enumerate(t_cols)]))


def fingerprint_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are the canonical rows of source and warehouse orders the same multiset?"""
    src, tgt = _canonical_sides(orders_check(spark, data_dir))
    cols = [F.col(c) for c in src.columns]
    a = multiset_fingerprint(src, cols).first()
    b = multiset_fingerprint(tgt, cols).first()
    same = a["rows"] == b["rows"] and a["h0"] == b["h0"] and a["h1"] == b["h1"]
    return spark.createDataFrame([(a["rows"], b["rows"], same)],
                                 "source_rows bigint, target_rows bigint, fingerprints_equal boolean")




def drilldown_mismatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose rows differ, found by comparing fingerprints of ever narrower key ranges.

    Each level aggregates both sides to one (count, hash sum) per range, with partial
    aggregation and no shuffle of rows; only ranges that disagree are narrowed further, and
    only keys in the last disagreeing ranges are compared one by one.  The result equals the
    failing keys of the full outer keyed check.
    """
    check = orders_check(spark, data_dir, how="full")
    schema = "orderid bigint, side string"
    if not check.keys_unique:
        return spark.createDataFrame([], schema)
    src, tgt = _canonical_sides(check)
    nk = len(check.key_names)
    value_cols = [F.col(c) for c in src.columns]

    def prepare(df):
        return df.select(*[F.col(f"v{i}").alias(f"k{i}") for i in range(nk)],
                         F.xxhash64(*[F.col(f"v{i}") for i in range(nk)]).alias("kh"),
                         row_hash(value_cols, "drilldown").alias("rh"))

    # Each level aggregates only (key hash, row hash); compute them once per side.
    s = materialize(prepare(src), "drilldown-source")
    t = materialize(prepare(tgt), "drilldown-target")
    bad = None
    # Ranges of about 64 rows, then of about one: wider ones would nearly all disagree.
    rows = max(p.rows for p in check.profiles())
    for bits in (max(1, rows.bit_length() - 6), min(63, max(2, rows.bit_length()))):
        rng = F.shiftrightunsigned(F.col("kh"), 64 - bits).alias("r")
        if bad is not None:
            small = bad.withColumnRenamed("r", "p")
            prev = F.shiftrightunsigned(F.col("kh"), 64 - prev_bits)
            s = s.join(small, prev == F.col("p"), "left_semi")
            t = t.join(small, prev == F.col("p"), "left_semi")
        fs = s.groupBy(rng).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rh").cast("decimal(38,0)")).alias("h"))
        ft = t.groupBy(rng).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rh").cast("decimal(38,0)")).alias("h"))
        joined = fs.join(ft, "r", "full")
        bad = materialize(joined.filter(~(fs["n"].eqNullSafe(ft["n"]) & fs["h"].eqNullSafe(ft["h"])))
                          .select("r"), "drilldown-ranges")
        prev_bits = bits
    small = bad.withColumnRenamed("r", "p")
    prev = F.shiftrightunsigned(F.col("kh"), 64 - prev_bits)
    s = s.join(small, prev == F.col("p"), "left_semi").withColumn("_s", F.lit(True))
    t = t.join(small, prev == F.col("p"), "left_semi").withColumn("_t", F.lit(True))
    keys = [f"k{i}" for i in range(nk)]
    leaf = s.select(*keys, F.col("rh").alias("hs"), "_s").join(
        t.select(*keys, F.col("rh").alias("ht"), "_t"), keys, "full")
    side = (F.when(F.col("_t").isNull(), "source_only").when(F.col("_s").isNull(), "target_only")
            .when(F.col("hs") != F.col("ht"), "both"))
    names = check.key_names
    return (leaf.select(*[F.col(f"k{i}").alias(n) for i, n in enumerate(names)], side.alias("side"))
            .filter(F.col("side").isNotNull()))


def sampled_mismatch_rate(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                          seed: int = 20190712) -> DataFrame:
    """Share of failing target rows, estimated from a Bernoulli sample of wh_orders rows."""
    schema = "sampled_rows bigint, sampled_mismatches bigint, estimated_rate double"
    sample = read(spark, data_dir, "wh_orders").sample(False, fraction, seed)
    r = KeyedCheck(read(spark, data_dir, "nw_orders"), sample, ORDER_KEY).run()
    if r.execution_status != "SUCCESS":
        return spark.createDataFrame([], schema)
    m, x = r.compared_rows, r.mismatch_count
    return spark.createDataFrame([(m, x, (x / m) if m else None)], schema)


def repair_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired warehouse copy of the orders, check the written table, and return its rows.

    The repair is wrong if the check finds anything, so that fails the job.
    """
    source, target = read(spark, data_dir, "nw_orders"), read(spark, data_dir, "wh_orders")
    own = [c for c in target.columns if c.startswith("etl_")]
    table = VersionedTable(spark, new_workspace(spark, "warehouse") + "/wh_orders")
    table.create(repaired_rows(source, target, ORDER_KEY, leave_out=own))
    outcome = KeyedCheck(source, table.read().drop("repair"), ORDER_KEY, how="full").run()
    if outcome.test_result != "PASS":
        raise RuntimeError(f"the repaired orders still differ from the source: {outcome.summary_row()}")
    return table.read()
