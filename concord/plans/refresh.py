"""Bring tables up to date by writing only what changed: the invoice fact, and a warehouse copy."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.equality import cells_equal
from concord.operators.columns import find_columns, pair_columns
from concord.plans.marts import FACT_INVOICE_COLUMNS, Sources, build_fact_invoice, invoice_orders
from concord.session import materialize
from concord.sources.versions import VersionedTable


def _one_sided(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows that only one side has, with ``removed`` or ``added`` set to 1; null equals null."""
    sides = [df.select(*columns, F.lit(k).alias("_new")) for k, df in enumerate((old, new))]
    return (sides[0].unionByName(sides[1]).groupBy(*columns)
            .agg(F.min("_new").alias("removed"), F.max("_new").alias("added"))
            .filter(F.col("removed") == F.col("added"))
            .withColumn("removed", 1 - F.col("added")))


def refresh_fact_invoice(table: VersionedTable, src: Sources, touched: DataFrame | None = None) -> DataFrame:
    """Make the invoice fact in ``table`` what a full build from ``src`` would give, order by order.

    The fact's own order columns are compared with the current orders, which finds every order that was
    added, changed, or dropped, also by a change of its customer, salesperson or shipper.  Order lines are
    read for these orders alone, and only orders whose fact rows really differ are written.  Changed order
    lines and products do not show in the order columns: name their orders in ``touched`` (``OrderID``).

    Returns ``OrderID``, ``rows_removed`` and ``rows_added`` for each order that was written.  Where nothing
    changed, nothing is written.
    """
    stale, current = table.read(), invoice_orders(src)
    # Only the ids of changed orders are needed, so digests of the order columns (128 bits) are compared.  A
    # digest leaves nulls out, so it also takes where they are.
    header = [c for c in FACT_INVOICE_COLUMNS if c in current.columns]
    cells = [x for c in header for x in (F.col(c), F.col(c).isNull())]
    brief = lambda df: df.select("OrderID", *[F.xxhash64(F.lit(k), *cells).alias(f"d{k}") for k in (1, 2)])
    moved = _one_sided(brief(stale), brief(current), ["OrderID", "d1", "d2"]).select("OrderID")
    moved = materialize((moved if touched is None else moved.unionByName(touched.select("OrderID"))).distinct(), "moved-orders")
    own = lambda df: df.join(moved, df["OrderID"].eqNullSafe(moved["OrderID"]), "left_semi")
    fresh = materialize(build_fact_invoice(replace(src, orders=own(src.orders), order_details=own(src.order_details))), "fresh-rows")
    changes = materialize(_one_sided(own(stale), fresh, FACT_INVOICE_COLUMNS).groupBy("OrderID").agg(
        F.sum("removed").cast("long").alias("rows_removed"), F.sum("added").cast("long").alias("rows_added")), "changed-orders")
    if not changes.isEmpty():
        table.replace_keys(fresh.join(changes, "OrderID", "left_semi").select(stale.columns), changes.select("OrderID"))
    return changes


def repaired_rows(source: DataFrame, target: DataFrame, keys: list[str], leave_out: list[str] = ()) -> DataFrame:
    """What ``target`` should hold: one row for each row of ``source``, under the target's column names.

    ``repair`` says where a row comes from.  ``kept``: the target has its key once and all cells equal the
    source's, as the keyed check compares them; the target's text stays as it is.  ``corrected``: the target
    has the key, but a cell differs or the key repeats there.  ``inserted``: it lacks the key.  Values of
    the last two are the source's; all columns have its types.  Rows of ``target`` whose key the source
    lacks, or is null, are left out.  Its columns in ``leave_out`` and those without a source are dropped.

    Both sides are united and grouped by key once, so a key that repeats many times is one row per task
    before it moves.  Keys of ``source`` must be unique and not null, or the job fails with a message that says so.
    """
    s_keys, t_keys = find_columns(source, keys), find_columns(target, keys)
    pairs = [p for p in pair_columns(source, target, s_keys, t_keys) if p.target not in set(leave_out)]
    names = [f"k{i}" for i in range(len(keys))]
    wide = [source.schema[k].dataType for k in s_keys]
    cells = lambda side: F.struct(*[F.col(f"`{getattr(p, side)}`").alias(f"c{p.ordinal}") for p in pairs])
    nothing = lambda side: F.lit(None).cast(
        "struct<" + ",".join(f"c{p.ordinal}:{getattr(p, side + '_type').simpleString()}" for p in pairs) + ">")
    own = source.select(*[F.col(f"`{k}`").alias(n) for k, n in zip(s_keys, names)],
                        cells("source").alias("s"), nothing("target").alias("t"))
    copy = target.select(*[F.col(f"`{k}`").cast(t).alias(n) for k, n, t in zip(t_keys, names, wide)],
                         nothing("source").alias("s"), cells("target").alias("t"))
    grouped = own.unionByName(copy).groupBy(*names).agg(
        F.count("s").alias("in_source"), F.count("t").alias("in_target"),
        F.first("s", ignorenulls=True).alias("s"), F.first("t", ignorenulls=True).alias("t")).filter("in_source > 0")
    unfit = reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names], F.col("in_source") > 1)
    same = reduce(lambda a, b: a & b, [
        cells_equal(F.col(f"s.c{p.ordinal}"), p.source_type, F.col(f"t.c{p.ordinal}"), p.target_type) for p in pairs], F.lit(True))
    repair = (F.when(unfit, F.raise_error(F.lit(f"the source has a null or repeated key in {', '.join(s_keys)}")))
              .when(F.col("in_target") == 0, "inserted").when((F.col("in_target") == 1) & same, "kept").otherwise("corrected"))
    judged = grouped.withColumn("repair", repair)
    found = {p.target: F.when(F.col("repair") == "kept", F.col(f"t.c{p.ordinal}").cast(p.source_type))
             .otherwise(F.col(f"s.c{p.ordinal}")).alias(p.target) for p in pairs}
    found |= {k: F.col(n).alias(k) for k, n in zip(t_keys, names)}
    return judged.select(*[found[c] for c in target.columns if c in found], "repair")
