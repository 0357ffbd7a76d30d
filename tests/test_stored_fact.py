"""Compaction of the stored fact, suggestions for unmatched plays and the inventory of raw keys."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.plans import compaction, drift, suggestions
from encore.sources import tables
from encore.sources.store import TableStore
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(compaction.compact_songplays, compaction.COMPACT_SONGPLAYS_SQL),
                                       (suggestions.match_suggestions, suggestions.MATCH_SUGGESTIONS_SQL)],
                         ids=["compact_songplays", "match_suggestions"])
def test_query_matches_expected_sql(spark, data_root, name, query, sql):
    assert_matches_sql(query(spark, os.path.join(data_root, name)), os.path.join(data_root, name), sql)


def test_compaction_keeps_rows_and_order(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.range(20000).select((F.col("id") % 3).cast("int").alias("m"), F.xxhash64("id").alias("t"), "id")
    store.overwrite("t", rows.repartition(12), partition_by=["m"])
    store.append("t", rows.where("id < 50").withColumn("id", F.col("id") + 20000))
    want = sorted(map(tuple, store.read("t").select("m", "t", "id").collect()))
    largest = compaction.partition_files(store, "t", ["m"]).agg(F.min("size")).first()[0] // 3
    assert compaction.compact(store, "t", ["m"], ["t"], largest) == 3
    assert sorted(map(tuple, store.read("t").select("m", "t", "id").collect())) == want
    files = defaultdict(list)
    for r in store.read("t").select("m", "t", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i")).collect():
        files[r.m, r.f].append((r.i, r.t))
    assert 3 < len(files) <= 12 and all([t for _, t in sorted(f)] == sorted(t for _, t in f) for f in files.values())
    before = store.read("t").inputFiles()
    assert compaction.compact(store, "t", ["m"], ["t"], largest) == 0 and store.read("t").inputFiles() == before


def test_compaction_does_not_gather_a_partition_in_one_task(spark, scratch_dir, monkeypatch):
    plans = []
    replace = TableStore.replace_partitions

    def noted(store, name, df, partition_by):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace(store, name, df, partition_by)

    monkeypatch.setattr(TableStore, "replace_partitions", noted)
    store = TableStore(spark, scratch_dir)
    store.overwrite("t", spark.range(1000).select((F.col("id") % 2).cast("int").alias("m"), "id").repartition(4), partition_by=["m"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        assert compaction.compact(store, "t", ["m"], ["id"]) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert store.read("t").count() == 1000


def test_suggestions_ignore_case_space_accents_and_length(spark):
    # Titles made up for this test.
    long = "Ä" * 200
    unmatched = spark.createDataFrame([("CAFÉ  del Mar", " ana ", 3), (long, "Bo", 2), (None, "Bo", 9), ("x", "Ana", 1)],
                                      "song string, artist string, n_plays long")
    songs = spark.createDataFrame([("S1", "A1", "Café del Mar"), ("S1", "A1", "café del mar"), ("S2", "A2", long[:128]), ("S3", "A2", "x")],
                                  "song_id string, artist_id string, title string")
    artists = spark.createDataFrame([("A1", "Ana"), ("A1", "ANA"), ("A2", "bo")], "artist_id string, name string")
    found = sorted(map(tuple, suggestions.suggest(unmatched, songs, artists).select("song_id", "artist_id", "n_plays").collect()))
    assert found == [("S1", "A1", 3), ("S2", "A2", 2)]


def expected_keys(rows, mapped):
    """The inventory in plain Python."""
    found = defaultdict(list)
    for file_key, line in rows:
        try:
            value = json.loads(line, parse_constant=lambda name: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(value, dict):
            for key, v in value.items():
                kind = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(v), "number")
                found[key, kind].append(file_key)
            for key in mapped - value.keys():
                found[key, "absent"].append(file_key)
    return {(key, kind, key in mapped, len(files), min(files, key=str.encode)) for (key, kind), files in found.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_keys_of_raw_lines(spark, data_root, name):
    folder = os.path.join(data_root, name)
    mapped = {r.json_path[3:-2] for r in tables.log_json_paths(spark, folder).collect()}
    rows = [(r.file_key, r.line) for r in tables.log_lines(spark, folder).collect()]
    assert set(map(tuple, drift.log_schema_drift(spark, folder).collect())) == expected_keys(rows, mapped)


def test_odd_lines(spark, data_root):
    # Lines made up for this test.
    lines = ['{"ts":1,"ts":"a","New":[1],"n\\u0065w":{"a":1}}', "{}", "[1]", "", '{"a":1}{"a":2}', '{"page":true,"song":null,"length":1e3}', '{"a":1', "7"]
    paths = tables.log_json_paths(spark, os.path.join(data_root, "sf0.001"))
    mapped = {r.json_path[3:-2] for r in paths.collect()}
    rows = [(f"f{9 - i}", line) for i, line in enumerate(lines)]
    found = drift.key_inventory(spark.createDataFrame(rows, "file_key string, line string"), paths)
    assert set(map(tuple, found.collect())) == expected_keys(rows, mapped)
