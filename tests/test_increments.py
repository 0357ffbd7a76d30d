"""Later deliveries added to stored tables, and events recovered from rejected lines."""

import json
import os

import pytest

from encore.plans import increments, jobs, recovery, upkeep
from encore.sources import json_load, tables
from encore.sources.store import TableStore

TABLES = [*jobs.STAR_ORDER, "staging_events", "staging_songs", "rejected_lines", "rejected_files", "rejected_rows", "songplays_rejects"]


def rows(store, name):
    return sorted(map(str, store.read(name).drop("songplay_id").collect()))


def raw_inputs(spark, folder):
    """Raw lines and files with some more, made up for this test: songs without a title, a play without a time and a
    catalogue entry that arrives in the second delivery and names a song played in the first."""
    lines, files = tables.log_lines(spark, folder), tables.song_files(spark, folder)
    play = {"page": "NextSong", "userId": "7", "song": "Late", "artist": "Later", "level": "free", "sessionId": 1}
    more_lines = [("log-data/2018/11/2018-11-02-x.json", 1, json.dumps(play | {"ts": 1541121000000})),
                  ("log-data/2018/11/2018-11-02-x.json", 2, json.dumps(play)),
                  ("log-data/2018/12/2018-12-02-x.json", 1, json.dumps(play | {"ts": 1543713000000})),
                  ("log-data/2018/12/2018-12-02-x.json", 2, json.dumps(play))]
    song = {"song_id": "S1", "title": "Late", "duration": 1.5, "artist_id": "A1", "artist_name": "Other", "year": 0}
    more_files = [("song_data/A/a.json", json.dumps(song)), ("song_data/A/b.json", json.dumps(song | {"title": None})),
                  ("song_data/Z/a.json", json.dumps(song | {"artist_name": "Later"})),
                  ("song_data/Z/b.json", json.dumps(song | {"title": None})), ("song_data/Z/c.json", json.dumps(song | {"song_id": "S2"}))]
    return (lines.unionByName(spark.createDataFrame(more_lines, lines.schema)),
            files.unionByName(spark.createDataFrame(more_files, files.schema)), tables.log_json_paths(spark, folder))


def test_two_deliveries_equal_one(spark, sf0001, scratch_dir, monkeypatch):
    lines, files, paths = raw_inputs(spark, sf0001)
    log, song = upkeep.in_first_delivery("2018-12-01", "song_data/N")
    step, whole = os.path.join(scratch_dir, "step"), os.path.join(scratch_dir, "whole")
    jobs.json_to_star(spark, lines.where(log), paths, files.where(song), step)
    store = TableStore(spark, step)
    before = {name: rows(store, name) for name in TABLES}
    first_facts = set(store.read("songplays").collect())
    next_id = jobs.next_id(store)

    with monkeypatch.context() as patch:  # the load stops while it writes its last table
        stage = TableStore.stage
        patch.setattr(TableStore, "stage", lambda self, name, *a, **k: 1 / 0 if name == "songplays_rejects" else stage(self, name, *a, **k))
        with pytest.raises(ZeroDivisionError):
            increments.add_delivery(store, lines.where(~log), paths, files.where(~song))
    assert {name: rows(store, name) for name in TABLES} == before

    increments.add_delivery(store, lines.where(~log), paths, files.where(~song))
    jobs.json_to_star(spark, lines, paths, files, whole)
    for name in TABLES:
        assert rows(store, name) == rows(TableStore(spark, whole), name), name
    facts = store.read("songplays").collect()
    assert first_facts < set(facts) and len({r.songplay_id for r in facts}) == len(facts)
    assert all(r.songplay_id >= next_id for r in set(facts) - first_facts)
    assert sum(r.song_id in ("S1", "S2") for r in facts) == 4 and len(before["rejected_rows"]) == 1


def test_delivery_of_each_fact_row(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = increments.incremental_star_etl(spark, odd).collect()
    last = max(r.songplay_id for r in got if r.delivery == 1)
    assert {r.delivery for r in got} == {1, 2} and all((r.songplay_id > last) == (r.delivery == 2) for r in got)


def test_json_values():
    cases = {'{"a":1}{"b":"}{"}': ['{"a":1}', '{"b":"}{"}'], ' {"a":[1,{}]}\t7 "x" ': ['{"a":[1,{}]}', "7", '"x"'],
             '{"a":1},{"b":2}': None, '{"a":1}}': None, '{"a":1}{"b"': None, '{"a":NaN}': None, "": None, "  ": None, None: None,
             "[" * 100_000: None, "9" * 5000: ["9" * 5000]}
    assert {line: recovery.json_values(line) for line in cases} == cases


def test_recovery_moves_events_out_of_the_quarantine(spark, sf0001, scratch_dir):
    # Lines made up for this test.
    good, bad, long = {"page": "Home", "userId": "5", "ts": 1}, {"page": "Home", "ts": "soon"}, {"song": "é" * 200, "ts": 2}
    texts = [json.dumps(good), json.dumps(good) * 2, json.dumps(long, ensure_ascii=False), json.dumps(bad), json.dumps(good) + " 7 " + json.dumps(bad),
             json.dumps(good) + "," + json.dumps(good), json.dumps(good)[:-3], "", None, "[]"]
    paths = tables.log_json_paths(spark, sf0001)
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_key string, line_no int, line string")
    store = TableStore(spark, scratch_dir)
    store.show(jobs.stage_events(store, lines, paths))
    found = {(r.line_no, r.value_no): r for r in recovery.recover(store, paths).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1), (4, 1)} and found[2, 1].song == "é" * 128 and found[4, 1].user_id == 5
    assert sorted(r.line_no for r in store.read("staging_events").collect()) == [0, 1, 1, 2, 4]
    left = sorted((r.line_no, r.reason, r.line) for r in store.read("rejected_lines").na.fill({"line": "none"}).collect())
    assert left == [(3, "bad_value", texts[3]), (4, "bad_value", json.dumps(bad)), (4, "invalid_json", "7"), (5, "several_values", texts[5]),
                    (6, "invalid_json", texts[6]), (7, "blank", ""), (8, "blank", "none"), (9, "invalid_json", "[]")]
    assert recovery.recover(store, paths).count() == 0 and store.read("staging_events").count() == 5


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recovered_lines_were_rejected(spark, data_root, name):
    folder = os.path.join(data_root, name)
    _, rejected, parsed = json_load.load_events(tables.log_lines(spark, folder), tables.log_json_paths(spark, folder))
    reasons = {(r.file_key, r.line_no): r.reason for r in rejected.collect()}
    parsed.unpersist()
    got = recovery.recover_rejected_lines(spark, folder).collect()
    assert got and {reasons[r.file_key, r.line_no] for r in got} <= {"several_values", "too_long"}
    assert {k for k, reason in reasons.items() if reason == "too_long"} <= {(r.file_key, r.line_no) for r in got}
