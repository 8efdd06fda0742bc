"""Refreshed and repaired tables equal what a full build or the source holds."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from concord.jobs import marts, orders
from concord.plans import refresh
from concord.plans.marts import build_fact_invoice, orphan_keys
from concord.plans.reconcile import KeyedCheck
from concord.plans.refresh import refresh_fact_invoice, repaired_rows
from concord.session import new_workspace
from concord.sources.versions import VersionedTable


def test_refreshed_invoices_equal_a_full_build(spark, small_dir):
    src = marts.sources(spark, small_dir)
    # Stale: some orders missing, some with another freight, customer or salesperson, some since deleted.
    old = src.orders.filter("OrderID % 11 <> 0").withColumn("Freight", F.when(F.col("OrderID") % 13 == 0, 1).otherwise(F.col("Freight")).cast("decimal(19,4)"))
    old = old.withColumn("CustomerID", F.when(F.col("OrderID") % 17 > 0, F.col("CustomerID")))
    now = replace(src, orders=src.orders.filter("OrderID % 19 <> 0"))
    table = VersionedTable(spark, new_workspace(spark, "fact"))
    stale = build_fact_invoice(replace(src, orders=old))
    table.create(stale)
    changes = refresh_fact_invoice(table, now)
    full = build_fact_invoice(now)
    assert table.read().exceptAll(full).isEmpty() and full.exceptAll(table.read()).isEmpty()
    totals = changes.agg(F.sum("rows_removed"), F.sum("rows_added"), F.min(F.col("rows_removed") + F.col("rows_added"))).first()
    assert stale.count() - totals[0] + totals[1] == full.count() and totals[2] > 0
    lone = changes.join(stale.exceptAll(full).unionByName(full.exceptAll(stale)), "OrderID", "left_anti")
    assert lone.isEmpty()  # orders whose rows stay the same were not written
    assert refresh_fact_invoice(table, now).isEmpty() and table.version() == 2


def test_changed_orders_are_found_by_digests(spark, small_dir, monkeypatch):
    compared, one_sided = [], refresh._one_sided
    monkeypatch.setattr(refresh, "_one_sided", lambda old, new, columns: compared.append(columns) or one_sided(old, new, columns))
    src = marts.sources(spark, small_dir)
    place = lambda city, region: src.orders.withColumns({"ShipCity": F.lit(city).cast("string"), "ShipRegion": F.lit(region).cast("string")})
    table = VersionedTable(spark, new_workspace(spark, "fact"))
    table.create(build_fact_invoice(replace(src, orders=place("Lund", None))))
    now = replace(src, orders=place(None, "Lund"))  # the same text, one column further
    assert refresh_fact_invoice(table, now).count() == table.read().select("OrderID").distinct().count()
    assert table.read().exceptAll(build_fact_invoice(now)).isEmpty()
    assert compared[0] == ["OrderID", "d1", "d2"]


def test_changed_lines_are_taken_in_when_named(spark, small_dir):
    src = marts.sources(spark, small_dir)
    table = VersionedTable(spark, new_workspace(spark, "fact"))
    table.create(build_fact_invoice(src))
    order = table.read().select("OrderID").first()[0]
    lines = src.order_details.withColumn("Quantity", F.when(F.col("OrderID") == order, 77).otherwise(F.col("Quantity")).cast("smallint"))
    now = replace(src, order_details=lines)
    assert refresh_fact_invoice(table, now).isEmpty()
    touched = spark.createDataFrame([(order,), (-1,)], "OrderID bigint")
    assert [r.OrderID for r in refresh_fact_invoice(table, now, touched).collect()] == [order]
    assert table.read().exceptAll(build_fact_invoice(now)).isEmpty()


def test_repair_by_hand(spark):
    source = spark.createDataFrame([(1, "a", 1.5), (2, "b", None), (3, "c", 3.0), (4, "d", 4.0), (5, None, 5.0)],
                                   "Id bigint, Name string, Price double").withColumn("Price", F.col("Price").cast("decimal(9,2)"))
    target = spark.createDataFrame([(" a ", 1, 1.5, 9), ("b", 2, 0.0, 9), ("c", 3, 3.0, 9), ("c", 3, 3.0, 9), ("x", 8, 1.0, 9), ("y", None, 1.0, 9),
                                    ("", 5, 5.0, 9)], "name string, id int, price double, etl_batch int")
    got = {r.id: (r.name, None if r.price is None else float(r.price), r.repair) for r in repaired_rows(source, target, ["ID"]).collect()}
    assert got == {1: (" a ", 1.5, "kept"), 2: ("b", None, "corrected"), 3: ("c", 3.0, "corrected"), 4: ("d", 4.0, "inserted"),
                   5: (None, 5.0, "corrected")}
    with pytest.raises(Exception, match="null or repeated key"):
        repaired_rows(source.unionByName(source.limit(1)), target, ["id"]).collect()


def test_repaired_orders_pass_and_stay(spark, small_dir):
    repaired = orders.repair_warehouse_orders(spark, small_dir)
    source = orders.read(spark, small_dir, "nw_orders")
    assert repaired.count() == source.count() and {r[0] for r in repaired.select("repair").distinct().collect()} == {"kept", "corrected", "inserted"}
    assert KeyedCheck(source, repaired.drop("repair"), ["OrderID"], how="full").run().mismatch_count == 0
    again = repaired_rows(source, repaired.drop("repair"), ["OrderID"])
    assert again.filter("repair <> 'kept'").isEmpty()


def test_orphan_keys_by_hand(spark):
    lines = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, None), (4, 2)], "o int, p int")
    tables = {"lines": lines, "parts": spark.createDataFrame([(2,), (2,)], "p int"), "none": lines.limit(0)}
    got = orphan_keys(tables, [("lines", "parts", ["p"]), ("parts", "lines", ["p"]), ("lines", "none", ["o", "p"]), ("none", "lines", ["o", "p"])])
    assert [tuple(r)[2:] for r in got.collect()] == [("p", 5, 4, 2), ("p", 2, 0, 0), ("o,p", 5, 5, 4), ("o,p", 0, 0, 0)]
