"""Tables keep their old rows until a write is complete, and take over what has not changed."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from concord.session import new_workspace
from concord.sources import versions
from concord.sources.versions import TableExistsError, VersionedTable, read_table


def rows(table):
    return sorted(map(tuple, table.read().collect()))


def breaking(df, at):
    """The same rows, but computing the one with id ``at`` fails."""
    return df.repartition(6).withColumn("v", F.when(F.col("id") == at, F.raise_error(F.lit("broke off"))).otherwise(F.col("v")))


def test_a_broken_write_leaves_the_old_table(spark):
    path = new_workspace(spark, "table")
    table = VersionedTable(spark, path)
    table.replace(spark.range(5).withColumn("v", F.lit("old")))
    with pytest.raises(Exception, match="broke off"):
        table.replace(breaking(spark.range(600).withColumn("v", F.lit("new")), 599))
    assert rows(table) == [(k, "old") for k in range(5)] and table.version() == 1
    assert len(list(Path(path.removeprefix("file:")).glob("_rows/*"))) == 1
    reader = table.read()
    table.replace(table.read().withColumn("v", F.lit("new")))
    assert rows(table) == [(k, "new") for k in range(5)]
    assert {r.v for r in reader.collect()} == {"old"}  # whoever has begun to read goes on with the old version


def test_create_only_tables_stay(spark):
    table = VersionedTable(spark, new_workspace(spark, "table"))
    table.create(spark.range(2))
    with pytest.raises(TableExistsError):
        table.create(spark.range(9))
    assert table.read().count() == 2


def test_refreshes_by_key_write_only_their_rows(spark, monkeypatch):
    monkeypatch.setattr(versions, "MAX_KEY_LAYERS", 2)
    table = VersionedTable(spark, new_workspace(spark, "table"))
    frame = lambda *r: spark.createDataFrame(r, "k int, v string")
    table.replace(frame((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    for new, left in (([(1, "x")], [(1, "x"), (2, "c"), (None, "d")]), ([(None, "y"), (None, "z")], [(1, "x"), (2, "c"), (None, "y"), (None, "z")]),
                      ([(3, "n")], [(1, "x"), (2, "c"), (3, "n"), (None, "y"), (None, "z")])):
        table.replace_keys(frame(*new), frame(*new).select("k"))
        assert sorted(map(repr, map(tuple, table.read().collect()))) == sorted(map(repr, left))
    assert len(table.pieces()) == 1  # the third refresh joined them all
    table.replace_keys(frame().limit(0), frame((1, "")).select("k"))
    assert table.read().filter("k = 1").count() == 0


def test_plain_files_are_read_as_they_are(spark):
    path = new_workspace(spark, "plain")
    spark.range(4).write.parquet(path)
    assert read_table(spark, path).count() == 4
