"""Stored tables: replace, append by name, versions, inventory."""

from workforge.sources.tables import VersionedTable, append_table, register_views, replace_table, table_inventory


def test_replace_then_append_binds_by_name(spark, scratch):
    path = f"{scratch}/t"
    assert replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), path) == 2
    assert replace_table(spark.createDataFrame([(3, "c")], "id int, v string"), path) == 1
    added = append_table(spark.createDataFrame([("d", 4, "x")], "v string, id int, extra string"), path)
    assert added == 1
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(3, "c"), (4, "d")]


def test_append_creates_missing_table(spark, scratch):
    path = f"{scratch}/audit"
    assert append_table(spark.createDataFrame([(1,)], "id int"), path) == 1
    assert append_table(spark.createDataFrame([(1,)], "id int"), path) == 1
    assert spark.read.parquet(path).count() == 2


def test_versions(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/v")
    assert t.read() is None
    t.write(spark.createDataFrame([(1,)], "x int"), 1)
    t.write(spark.createDataFrame([(2,), (3,)], "x int"), 3)
    assert t.versions() == [1, 3]
    assert t.read().count() == 2
    assert t.read(before=3).count() == 1
    assert t.read(before=1) is None


def test_inventory_skips_missing(spark):
    register_views({"inv_a": spark.range(3), "inv_b": spark.range(0)})
    got = {r["table_name"]: r["row_count"] for r in table_inventory(spark, ["inv_a", "inv_missing", "inv_b"]).collect()}
    assert got == {"inv_a": 3, "inv_b": 0}
