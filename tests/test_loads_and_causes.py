"""Key estimates per load, causes of failing cells, and failing rows with their group."""

from datetime import datetime
from decimal import Decimal

from concord.operators.loads import LoadKeys
from concord.plans.causes import mismatch_causes
from concord.plans.reconcile import KeyedCheck
from concord.session import new_workspace


def test_keys_that_come_again_count_once(spark):
    load = lambda n, a, b: spark.range(a, b).selectExpr(f"{n} as load", "id")
    loads = LoadKeys(spark, new_workspace(spark, "loads"), "load", ["id"])
    first, second, third = load(1, 0, 30000), load(2, 20000, 60000), load(3, 0, 100).unionByName(load(3, 0, 100))
    loads.take_in(first.unionByName(third))
    loads.take_in(second)
    exact = [(1, 30000, 30000, 30000, 30000), (2, 40000, 70000, 40000, 60000), (3, 200, 70200, 100, 60000)]
    got = sorted(map(tuple, loads.estimates().collect()))
    for row, want in zip(got, exact, strict=True):
        assert row[:3] == want[:3]
        assert all(abs(a - b) <= 0.02 * b for a, b in zip(row[3:], want[3:]))
    loads.take_in(second.orderBy("id", ascending=False))
    assert sorted(map(tuple, loads.estimates().collect())) == got


def test_no_loads(spark):
    loads = LoadKeys(spark, new_workspace(spark, "loads"), "load", ["id"])
    loads.take_in(spark.createDataFrame([], "load int, id int"))
    assert loads.estimates().count() == 0


def test_each_failing_cell_has_its_first_cause(spark):
    at = lambda h, m=0: datetime(2024, 3, 31, h, m)
    schema = "id int, name string, price {}, at timestamp_ntz"
    source = spark.createDataFrame([
        (1, None, Decimal("12.3456"), at(1)), (2, None, Decimal("12.3456"), at(1)), (3, "Ab", Decimal("12.3500"), at(1)),
        (4, "Ab", Decimal("12.3456"), at(1)), (5, "Ab", Decimal("7.0000"), None), (6, "Ab", None, at(1))], schema.format("decimal(19,4)"))
    target = spark.createDataFrame([
        (1, "  ", 12.35, at(2)), (2, "x", 12.34, at(1, 30)), (3, " aB", 12.4, None), (3, "Ab ", 12.3, at(23)),
        (4, " ", 12.3456, at(1)), (5, "Abc", 7.01, at(1)), (6, None, 1.0, at(1)), (9, "Ab", 1.0, at(1))],
        schema.format("double"))
    got = {(r.column_name, r.cause): (r.cells, r.first_id) for r in mismatch_causes(source, target, "ID").collect()}
    assert got == {
        ("name", "blank_for_null"): (1, 1), ("name", "added"): (1, 2), ("name", "case"): (1, 3), ("name", "lost"): (2, 4),
        ("name", "other"): (1, 5), ("name", "no_source_row"): (1, 9),
        # 12.35 is as near to 12.3 as to 12.4.
        ("price", "rounded"): (3, 1), ("price", "other"): (2, 2), ("price", "added"): (1, 6), ("price", "no_source_row"): (1, 9),
        ("at", "shifted"): (2, 1), ("at", "other"): (1, 2), ("at", "lost"): (1, 3), ("at", "added"): (1, 5), ("at", "no_source_row"): (1, 9)}
    assert mismatch_causes(source.select("id"), target.select("id"), "id").count() == 0


def test_report_with_groups_is_the_report_and_the_stored_group(spark):
    source = spark.createDataFrame([(1, "a", "DE"), (2, "b", "FR"), (3, "c", "FR")], "k int, v string, land string")
    target = spark.createDataFrame([(1, "x", "de "), (2, "b", "FR"), (3, "c", None)], "k int, v string, land string")
    check = KeyedCheck(source, target, ["k"], carry=["LAND"])
    assert [(r.land, r.k) for r in check.report(carried=True).collect()] == [("de ", 1), (None, 3)]
    assert check.report(carried=True).drop("land").collect() == check.report().collect()
    stopped = KeyedCheck(source, target.unionByName(target), ["k"], carry=["land"]).report(carried=True)
    assert stopped.count() == 0 and stopped.columns[:2] == ["land", "k"]
