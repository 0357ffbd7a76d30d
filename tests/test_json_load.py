import os

import pandas as pd
import pytest

from encore.sources import json_load as J
from encore.sources import tables
from tests import json_brute_force as R
from tests.compare import assert_same_rows


def _mapping(spark, data_dir):
    return J.event_mapping(tables.log_json_paths(spark, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_load_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    mapping = _mapping(spark, data_dir)
    accepted, rejected, _ = J.load_events(tables.log_lines(spark, data_dir),
                                          tables.log_json_paths(spark, data_dir))
    lines = tables.log_lines(spark, data_dir).toPandas()
    ok_rows, bad_rows = [], []
    for key, no, line in lines.itertuples(index=False):
        values, reason = R.load_event_line(line, mapping)
        if reason:
            bad_rows.append({"file_key": key, "line_no": no, "reason": reason})
        else:
            ok_rows.append({"file_key": key, "line_no": no, **values})
    cols = ["file_key", "line_no"] + [c for _, c, _ in mapping]
    assert_same_rows(accepted.toPandas(), pd.DataFrame(ok_rows, columns=cols))
    assert_same_rows(rejected.select("file_key", "line_no", "reason").toPandas(),
                     pd.DataFrame(bad_rows, columns=["file_key", "line_no", "reason"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_song_load_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    accepted, rejected, _ = J.load_songs(tables.song_files(spark, data_dir))
    files = tables.song_files(spark, data_dir).toPandas()
    ok_rows, bad_rows = [], []
    for key, body in files.itertuples(index=False):
        values, reason = R.load_song_body(body)
        if reason:
            bad_rows.append({"file_key": key, "reason": reason})
        else:
            ok_rows.append({"file_key": key, **values})
    cols = ["file_key"] + [k for k, _ in R.SONG_FIELDS]
    assert_same_rows(accepted.toPandas(), pd.DataFrame(ok_rows, columns=cols))
    assert_same_rows(rejected.select("file_key", "reason").toPandas(),
                     pd.DataFrame(bad_rows, columns=["file_key", "reason"]))


def test_path_table_must_list_18_columns(spark, sf001):
    paths = tables.log_json_paths(spark, sf001)
    with pytest.raises(ValueError):
        J.event_mapping(paths.where("position < 18"))


def test_edge_lines(spark):
    # Made-up lines covering the rejection reasons and value conversions.
    mapping = [("userId", "user_id", "int"), ("ts", "ts", "bigint"), ("length", "length", "double"),
               ("artist", "artist", "string")]
    lines = [
        '{"userId":"3","ts":1,"length":1,"artist":"a"}', '{"userId":7}', '{"userId":""}', '{}',
        '{"userId":" 12 ","ts":"5","length":"2.5"}', '{"userId":"x"}', '{"userId":"3000000000"}',
        '{"userId":1.5}', '{"UserID":"4"}', '   ', '', '{oops', '{"a":1}{"a":2}', '{"a":1},{"a":2}',
        '[1,2]', '{"artist":"' + "é" * 129 + '"}', '{"artist":"' + "é" * 128 + '"}',
        '{"ts":true}', '{"length":"NaN"}', '{"userId":null,"artist":null}',
    ]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)],
                               "file_key string, line_no int, line string")
    parsed = J.parse_event_lines(df, mapping).toPandas()
    want = [R.load_event_line(x, mapping) for x in lines]
    assert list(parsed["reason"].where(parsed["reason"].notna(), None)) == [r for _, r in want]
    assert parsed.loc[0, "user_id"] == 3 and parsed.loc[1, "user_id"] == 7
    assert pd.isna(parsed.loc[2, "user_id"]) and parsed.loc[4, "user_id"] == 12
    assert parsed.loc[4, "ts"] == 5 and parsed.loc[4, "length"] == 2.5


def _write_files(root, rows):
    for key, text in rows:
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_raw_log_files_round_trip(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    lines = tables.log_lines(spark, data_dir).toPandas().sort_values(["file_key", "line_no"])
    files = [(key, "\n".join(g["line"]) + "\n") for key, g in lines.groupby("file_key")]
    _write_files(scratch_dir, files)
    prefix = os.path.join(scratch_dir, "log-data")
    got = J.read_log_files(spark, prefix).toPandas()
    assert_same_rows(got, lines.reset_index(drop=True)[["file_key", "line_no", "line"]])


def test_raw_song_files_round_trip(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    files = tables.song_files(spark, data_dir).toPandas()
    _write_files(scratch_dir, list(files.itertuples(index=False, name=None)))
    got = J.read_song_files(spark, os.path.join(scratch_dir, "song_data")).toPandas()
    assert_same_rows(got, files)


def test_song_file_reconciliation(spark, data_root):
    from encore.plans import jobs
    data_dir = os.path.join(data_root, "odd")
    got = jobs.song_file_reconciliation(spark, data_dir).toPandas()
    files = tables.song_files(spark, data_dir).toPandas()
    want = pd.DataFrame([(k, R.load_song_body(b)[1] or "loaded") for k, b in
                         files.itertuples(index=False)], columns=["file_key", "outcome"])
    assert_same_rows(got, want)


def test_large_log_file_numbers_lines_exactly(spark, scratch_dir):
    # Made-up lines; small blocks make one file span many splits.
    folder = os.path.join(scratch_dir, "log-data", "2018", "11")
    os.makedirs(folder)
    lines = [f'{{"n":{i},"pad":"{"x" * (i % 37)}"}}' for i in range(30000)] + ["", "tail"]
    with open(os.path.join(folder, "2018-11-01-events.json"), "w") as f:
        f.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = J.read_log_files(spark, os.path.join(scratch_dir, "log-data")).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = got.sort_values("line_no")
    assert list(got["line_no"]) == list(range(1, len(lines) + 1))
    assert list(got["line"]) == lines


def test_only_valid_json_is_loaded(spark, sf0001):
    # Deliberately broken lines, made up for this test.
    lines = ['{"song": "a\tb"}', "{'song': 'a'}", '{"song": "a"}]', '{"song": "a"} x', '\t{"song": "a"}', '\n {"song": "a"}\n', '{"song": "a"}{"song": "b"}']
    want = ["invalid_json"] * 4 + [None, None, "several_values"]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_key string, line_no int, line string")
    got = J.parse_event_lines(rows, _mapping(spark, sf0001)).orderBy("line_no").collect()
    assert [r["reason"] for r in got] == want
    files = spark.createDataFrame([(str(i), line) for i, line in enumerate(lines)], "file_key string, body string")
    assert [r["reason"] for r in J.parse_song_files(files).orderBy("file_key").collect()] == want


def test_last_of_repeated_keys_counts_in_song_files(spark):
    # File bodies made up for this test.
    bodies = ['{"title":"a","title":"b","x":{"k":1,"k":2}}', '{"title":1,"title":"c"}', '{"title":"c","title":1}']
    rows = J.parse_song_files(spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "file_key string, body string"))
    assert [(r.title, r.reason) for r in rows.orderBy("file_key").collect()] == [("b", None), ("c", None), (None, "bad_value")]
