import pytest
from pyspark.sql import functions as F

from encore.sources.store import TableStore


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, scratch_dir + "/tables")


def _values(df, col="v"):
    return sorted(r[col] for r in df.collect())


def test_failed_overwrite_keeps_previous_version(spark, store):
    store.overwrite("t", spark.createDataFrame([(1,), (2,)], "v int"))
    broken = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure for the test")))
         .otherwise(F.col("id")).alias("v"))
    with pytest.raises(Exception):
        store.overwrite("t", broken)
    assert _values(store.read("t")) == [1, 2]


def test_drop_then_create_empty(spark, store):
    store.overwrite("t", spark.createDataFrame([(1,)], "v int"))
    store.drop("t")
    assert not store.exists("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.create_empty("t", spark.createDataFrame([], "v int").schema)
    assert store.exists("t") and store.read("t").count() == 0


def test_append_adds_rows_without_rewriting(spark, store):
    first = store.overwrite("t", spark.createDataFrame([(1,)], "v int"))
    store.append("t", spark.createDataFrame([(2,), (3,)], "v int"))
    assert store.current("t") == first
    assert _values(store.read("t")) == [1, 2, 3]


def test_replace_partitions_touches_only_present_ones(spark, store):
    rows = [(d, v) for d in ["a", "b", "c"] for v in range(3)]
    store.replace_partitions("t", spark.createDataFrame(rows, "d string, v int"), ["d"], sort_by=["v"])
    store.replace_partitions("t", spark.createDataFrame([("b", 9)], "d string, v int"), ["d"], sort_by=["v"])
    got = sorted((r.d, r.v) for r in store.read("t").collect())
    assert got == [("a", 0), ("a", 1), ("a", 2), ("b", 9), ("c", 0), ("c", 1), ("c", 2)]


def test_staged_table_is_invisible_until_published(spark, store):
    store.overwrite("t", spark.createDataFrame([(1,)], "v int"))
    pending = store.stage("t", spark.createDataFrame([(5,)], "v int"))
    assert _values(store.read("t")) == [1]
    store.show({"t": pending})
    assert _values(store.read("t")) == [5]


def test_emptied_partitions_go(spark, store):
    store.replace_partitions("t", spark.createDataFrame([("a", 1), ("b", 2)], "d string, v int"), ["d"])
    none = spark.createDataFrame([], "d string, v int")
    store.replace_partitions("t", none, ["d"], emptied=["d=a"])
    assert [(r.d, r.v) for r in store.read("t").collect()] == [("b", 2)]
    store.replace_partitions("t", none, ["d"], emptied=["d=b"])
    assert store.read("t").count() == 0 and store.read("t").columns == ["d", "v"]
    store.replace_partitions("t", spark.createDataFrame([("c", 3)], "d string, v int"), ["d"])
    assert [(r.d, r.v) for r in store.read("t").collect()] == [("c", 3)]


def test_several_tables_change_together(spark, store):
    one, two = (spark.createDataFrame([(v,)], "v int") for v in (1, 2))
    store.show({"a": store.stage("a", one), "b": store.stage("b", one)})
    with pytest.raises(ValueError):
        store.show({"a": store.stage("a", two), "b": f"{store.root}/b/missing"})
    assert _values(store.read("a")) == [1]
    store.show({"a": store.stage("a", two)}, added={"b": store.stage("b", two)})
    assert _values(store.read("a")) == [2] and _values(store.read("b")) == [1, 2]
