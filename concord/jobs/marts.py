"""Jobs that build, load and verify the order marts from the order-entry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from concord.plans import marts
from concord.plans.refresh import refresh_fact_invoice
from concord.plans.runlog import RunLog
from concord.plans.suite import CheckPlan, run_logged_check
from concord.session import new_workspace
from concord.sources.sinks import TableExistsError, write_create, write_replace
from concord.sources.versions import VersionedTable, read_table

SOURCE_TABLES = {
    "orders": "nw_orders", "shippers": "nw_shippers", "customers": "nw_customers",
    "employees": "nw_employees", "order_details": "nw_order_details", "products": "nw_products",
    "categories": "nw_categories", "territories": "nw_territories", "regions": "nw_regions",
}

# Load order and write mode of each mart: three replace, the last must not exist yet.
LOAD_PLAN = [("fact_invoice", "replace"), ("fact_order_details_extended", "replace"),
             ("dim_products", "replace"), ("dim_demography", "create")]


def sources(spark: SparkSession, data_dir: str) -> marts.Sources:
    return marts.Sources(**{k: spark.read.parquet(f"{data_dir}/{v}.parquet")
                            for k, v in SOURCE_TABLES.items()})


def build_fact_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_fact_invoice(sources(spark, data_dir))


def build_fact_order_details_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_fact_order_details_extended(sources(spark, data_dir))


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_dim_products(sources(spark, data_dir))


def build_dim_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_dim_demography(sources(spark, data_dir))


def fact_invoice_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_invoice_row_loss(sources(spark, data_dir))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sources(spark, data_dir)
    return marts.orphan_order_lines(s.order_details, s.orders, s.products)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.duplicate_key_report(sources(spark, data_dir).order_details)


def mart_path(warehouse: str, table: str) -> str:
    return f"{warehouse}/{table}"


def load_marts_into(spark: SparkSession, src: marts.Sources, warehouse: str,
                    only: set[str] | None = None, built: dict[str, int] | None = None) -> list[tuple[str, str, str]]:
    """Write the four marts (or those in ``only``) to ``warehouse`` in load order; returns
    (table, mode, outcome).

    A create-only table that exists already is reported as ``exists_error`` and left as it was;
    the writes before it stand.  ``built`` takes the rows that the query of each written mart gave.
    """
    outcomes = []
    for table, mode in LOAD_PLAN:
        if only is not None and table not in only:
            continue
        df, seen = marts.BUILDERS[table](src), Observation()
        if built is not None:
            df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        try:
            if mode == "replace":
                write_replace(df, mart_path(warehouse, table))
            else:
                write_create(df, mart_path(warehouse, table))
            outcomes.append((table, mode, "written"))
            if built is not None:
                built[table] = seen.get["rows"]
        except TableExistsError:
            outcomes.append((table, mode, "exists_error"))
    return outcomes


def load_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the four marts to a fresh warehouse folder, then read dim_demography back.

    One row per mart: table_name, mode and the rows the written table holds.
    """
    warehouse = new_workspace(spark, "warehouse")
    outcomes = load_marts_into(spark, sources(spark, data_dir), warehouse)
    read_table(spark, mart_path(warehouse, "dim_demography")).count()
    rows = [(t, m, read_table(spark, mart_path(warehouse, t)).count()) for t, m, _ in outcomes]
    return spark.createDataFrame(rows, "table_name string, mode string, row_count bigint")


def reload_marts_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart load twice on an empty warehouse and report how each write ended."""
    warehouse = new_workspace(spark, "warehouse")
    src = sources(spark, data_dir)
    rows = []
    for run in (1, 2):
        rows += [(run, t, outcome) for t, _, outcome in load_marts_into(spark, src, warehouse)]
    return spark.createDataFrame(rows, "run int, table_name string, outcome string")


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each loaded mart against the rows of the query that defines it, counted as it ran for the load."""
    warehouse = new_workspace(spark, "warehouse")
    src = sources(spark, data_dir)
    built: dict[str, int] = {}
    load_marts_into(spark, src, warehouse, built=built)
    rows = []
    for table, _ in LOAD_PLAN:
        expected = built[table]
        loaded = read_table(spark, mart_path(warehouse, table)).count()
        rows.append((table, expected, loaded, expected == loaded))
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, target_rows bigint, counts_equal boolean")


def reconcile_loaded_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marts, then check each against its defining query on the mart's keys."""
    base = new_workspace(spark, "marts-check")
    warehouse = f"{base}/warehouse"
    src = sources(spark, data_dir)
    load_marts_into(spark, src, warehouse)
    log = RunLog(spark, f"{base}/runlog")
    rows = []
    for table, _ in LOAD_PLAN:
        keys = marts.MART_KEYS[table]

        def plan(table=table, keys=keys):
            return CheckPlan(lambda: marts.BUILDERS[table](src),
                             lambda: read_table(spark, mart_path(warehouse, table)), keys,
                             f"source: build of {table}; target: warehouse.{table}; keys: {','.join(keys)}")

        o = run_logged_check(log, table, plan, expect_equal=True)
        ok = o.status == "SUCCESS"
        rows.append((table, o.status, o.result.test_result if ok else None,
                     o.result.mismatch_count if ok else None))
    return spark.createDataFrame(
        rows, "table_name string, execution_status string, test_result string, mismatch_count bigint")


def mart_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marts, then count the fact rows whose key is missing from the mart they should join to."""
    warehouse = new_workspace(spark, "warehouse")
    load_marts_into(spark, sources(spark, data_dir), warehouse)
    return marts.orphan_keys({m: read_table(spark, mart_path(warehouse, m)) for m, _ in LOAD_PLAN})


def refresh_invoice_from(spark: SparkSession, data_dir: str, stale: DataFrame) -> DataFrame:
    """Store ``stale`` as the invoice fact of a warehouse and refresh it from the current orders."""
    table = VersionedTable(spark, mart_path(new_workspace(spark, "warehouse"), "fact_invoice"))
    table.create(stale)
    return refresh_fact_invoice(table, sources(spark, data_dir))
