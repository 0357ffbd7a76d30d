"""The whole raw-JSON-to-star job on a few hand-made records (all invented)."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from encore.plans import jobs
from encore.schemas import EVENT_KEY_TO_COLUMN, STAGING_EVENTS
from encore.sources import json_load
from encore.sources.store import TableStore

SONGS = [
    '{"song_id":"SO1","title":"Intro","artist_id":"AR1","artist_name":"Alpha","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"duration":200.5,"year":2001,"num_songs":1}',
    '{"song_id":"SO1","title":"Intro","artist_id":"AR1","artist_name":"Alpha","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"duration":200.5,"year":2001,"num_songs":1}',
    '{"song_id":"SO2","title":"Intro","artist_id":"AR2","artist_name":"Beta","artist_location":"","artist_latitude":null,"artist_longitude":null,"duration":95.25,"year":0,"num_songs":1}',
    '{"song_id":"SO3","title":"Tide","artist_id":"AR1","artist_name":"Alpha","artist_location":"Bergen","duration":180.0,"year":2005,"num_songs":1}',
    '{"song_id":"SO4","title":"Solo","artist_id":"AR3","artist_name":"Gamma","duration":240.0,"year":1999,"num_songs":1}',
    '{"song_id":null,"title":"Ghost","artist_id":"AR4","artist_name":"Delta","duration":100.0,"year":2010,"num_songs":1}',
    '{"song_id":"SO5","title":"Orphan","artist_id":null,"artist_name":"Nobody","duration":120.0,"year":2011,"num_songs":1}',
]

EVENTS = [
    '{"userId":"1","firstName":"Ann","lastName":"Ek","gender":"F","level":"free","page":"NextSong","artist":"Gamma","song":"Solo","ts":1541289600123,"sessionId":10,"userAgent":"Agent Mobile\\/1"}',
    '{"userId":"1","firstName":"Ann","lastName":"Ek","gender":"F","level":"free","page":"NextSong","artist":"Gamma","song":"Solo","ts":1541289600123,"sessionId":10,"userAgent":"Agent Mobile\\/1"}',
    '{"userId":"1","firstName":"Ann","lastName":"Ek","gender":"F","level":"paid","page":"NextSong","artist":"Alpha","song":"Intro","ts":1541289600999,"sessionId":11,"userAgent":"Desktop/1"}',
    '{"userId":"2","firstName":"Bo","lastName":"Li","gender":"M","level":"free","page":"NextSong","artist":"Gamma","song":"Tide","ts":1546214400000,"sessionId":20,"userAgent":"agent MOBILE/2"}',
    '{"userId":"2","firstName":"Bo","lastName":"Li","gender":"M","level":"paid","page":"Home","ts":1609459200000,"sessionId":21,"userAgent":"Mobile/no-plays"}',
    '{"userId":"","level":"free","page":"NextSong","artist":"Gamma","song":"Solo","ts":1541289661000,"sessionId":90}',
    '{"userId":"3","firstName":"Cy","lastName":"Oz","gender":"M","level":"free","page":"NextSong","artist":"Gamma","song":"solo","ts":1541894399000,"sessionId":30,"userAgent":"Desktop/3"}',
    '{"userId":"3","firstName":"Cy","lastName":"Oz","gender":"M","level":"free","page":"Home","ts":null,"sessionId":30,"userAgent":"Desktop/3"}',
    '{"userId":"3","firstName":"Cy","lastName":"Oz","gender":"M","level":"free","page":"NextSong","artist":"Beta","song":"Intro","ts":1541894399500,"sessionId":31,"userAgent":"Desktop/3"}',
]


def _paths(spark):
    types = {f.name: f.dataType.simpleString() for f in STAGING_EVENTS.fields}
    rows = [(i + 1, f"$['{key}']", col, types[col])
            for i, (key, col) in enumerate(EVENT_KEY_TO_COLUMN.items())]
    return spark.createDataFrame(rows, "position bigint, json_path string, column_name string, column_type string")


@pytest.fixture()
def raw(scratch_dir):
    for i, body in enumerate(SONGS):
        folder = os.path.join(scratch_dir, "song_data", "A", "B", "C")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"TRABC{i}.json"), "w") as f:
            f.write(body)
    folder = os.path.join(scratch_dir, "log_data", "2018", "11")
    os.makedirs(folder)
    with open(os.path.join(folder, "2018-11-04-events.json"), "w") as f:
        f.write("\n".join(EVENTS) + "\n")
    return scratch_dir


def _run(spark, raw, out, mode="overwrite"):
    return jobs.json_to_star(spark, json_load.read_log_files(spark, os.path.join(raw, "log_data")),
                             _paths(spark), json_load.read_song_files(spark, os.path.join(raw, "song_data")),
                             out, mode=mode)


def test_golden_star(spark, raw):
    out = os.path.join(raw, "out")
    counts = {r.table_name: r.n_rows for r in _run(spark, raw, out).collect()}
    store = TableStore(spark, out)
    assert counts["staging_events"] == 9 and counts["staging_songs"] == 7
    fact = store.read("songplays").orderBy("songplay_id").toPandas()
    assert list(fact["songplay_id"]) == list(range(9))
    pairs = list(zip(fact["song_id"], fact["artist_id"]))
    assert pairs[:2] == [("SO4", "AR3")] * 2
    assert sorted(pairs[2:6]) == [("SO1", "AR1"), ("SO1", "AR1"), ("SO2", "AR1"), ("SO2", "AR1")]
    assert sorted(pairs[6:8]) == [("SO1", "AR2"), ("SO2", "AR2")]
    assert pairs[8] == ("SO3", "AR3")
    time = store.read("time").orderBy("start_time").toPandas()
    assert [tuple(r) for r in time.itertuples(index=False)] == [
        (datetime.datetime(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, 0),
        (datetime.datetime(2018, 11, 4, 0, 1, 1), 0, 4, 44, 11, 2018, 0),
        (datetime.datetime(2018, 11, 10, 23, 59, 59), 23, 10, 45, 11, 2018, 6),
        (datetime.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
        (datetime.datetime(2021, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2021, 5)]
    users = store.read("users")
    assert users.count() == 5 and users.select("user_id").distinct().count() == 3
    assert sorted(r.song_id for r in store.read("songs").collect()) == ["SO1", "SO2", "SO3", "SO4", "SO5"]
    assert sorted(r.artist_id for r in store.read("artists").collect()) == ["AR1", "AR1", "AR2", "AR3", "AR4"]
    assert users.where("gender = 'M'").select("user_id").distinct().count() == 2
    agents = {r.user_agent for r in store.read("songplays").where(F.col("user_agent").ilike("%mobile%"))
              .select("user_agent").distinct().collect()}
    assert agents == {"Agent Mobile/1", "agent MOBILE/2"}


def test_golden_append_twice(spark, raw):
    out = os.path.join(raw, "out")
    _run(spark, raw, out)
    _run(spark, raw, out, mode="append")
    store = TableStore(spark, out)
    fact = store.read("songplays")
    assert fact.count() == 2 * 9  # new plays match the new load only
    assert fact.select("songplay_id").distinct().count() == 18
    assert store.read("users").count() == 10
