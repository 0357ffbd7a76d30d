import os

from datetime import datetime

import pytest

from encore.plans import jobs, upkeep
from encore.sources import tables
from encore.sources.store import TableStore
from tests.compare import assert_matches_sql

CASES = [
    (upkeep.songplays_wide, upkeep.SONGPLAYS_WIDE_SQL),
    (upkeep.erase_cancelled_users, upkeep.ERASE_CANCELLED_USERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def _star_rows(spark):
    """A fact with missing ids and ids that no dimension has, and dimensions with several rows per id."""
    day = datetime(2018, 11, 5, 13)
    ids = [(1, "S1", "A1"), (1, "S1", "A1"), (2, "S1", "A2"), (None, None, "A1"), (3, "S2", None), (1, "S9", "A9")]
    fact = spark.createDataFrame(
        [(i, day, user, "free", song, artist, 7, "Here", "agent") for i, (user, song, artist) in enumerate(ids)],
        "songplay_id long, start_time timestamp_ntz, user_id int, level string, song_id string, artist_id string, "
        "session_id int, location string, user_agent string")
    users = spark.createDataFrame([(1, "Ann", "Lee", "F"), (2, "Bo", None, None)], "user_id int, first_name string, last_name string, gender string")
    songs = spark.createDataFrame([("S1", "b", "A1", 2001, 1.0), ("S1", "a", "A1", 2002, 2.0), ("S2", None, "A2", 0, 3.0), ("S2", "c", "A2", 0, 3.0)],
                                  "song_id string, title string, artist_id string, year int, duration double")
    artists = spark.createDataFrame([("A1", "x", "Z"), ("A1", "x", None), ("A2", "y", "Q")], "artist_id string, name string, location string")
    return fact, users, songs, artists


def test_wide_rows_keep_every_fact_row(spark):
    wide = upkeep.widen(*_star_rows(spark)).orderBy("songplay_id")
    got = [tuple(r) for r in wide.select("songplay_id", "first_name", "title", "song_year", "artist_name", "artist_location", "hour", "weekday").collect()]
    assert got == [(0, "Ann", "a", 2002, "x", None, 13, 1), (1, "Ann", "a", 2002, "x", None, 13, 1), (2, "Bo", "a", 2002, "y", "Q", 13, 1),
                   (3, None, None, None, "x", None, 13, 1), (4, None, None, 0, None, None, 13, 1), (5, "Ann", None, None, None, None, 13, 1)]


def test_fact_rows_move_once_for_users_and_once_for_songs_and_artists(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        todo = [upkeep.widen(*_star_rows(spark))._jdf.queryExecution().executedPlan().initialPlan()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = []
    while todo:
        node = todo.pop()
        todo += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and "songplay_id#" in node.output().toString():
            moved.append(node.output().toString())
    assert len(moved) == 2 and not any("title#" in columns or "hour#" in columns for columns in moved)


def test_erasure_leaves_all_other_rows(spark, sf0001, scratch_dir):
    jobs.run_star(spark, sf0001, scratch_dir)
    store = TableStore(spark, scratch_dir)
    before = {t: sorted(map(str, store.read(t).collect())) for t in upkeep.PERSONAL_TABLES}
    some = store.read("songplays").select("user_id").distinct().orderBy("user_id").limit(3).checkpoint()
    ids = {r["user_id"] for r in some.collect()}
    report = {r["user_id"]: r for r in upkeep.erase_users(store, some).collect()}
    assert set(report) == ids and all(r["n_profiles"] >= 1 and r["n_songplays"] >= 1 for r in report.values())
    for t in upkeep.PERSONAL_TABLES:
        kept = sorted(map(str, store.read(t).collect()))
        assert kept == [r for r in before[t] if not any(f"user_id={i}," in r for i in ids)]


def test_deliveries_add_up(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = upkeep.append_staging_load(spark, odd).collect()
    assert len(got) == 8 and {r["delivery"] for r in got} == {1, 2}
    n = {r[0]: 0 for r in got}
    for name, _, rows in got:
        n[name] += rows
    assert n["staging_events"] + n["rejected_lines"] == tables.log_lines(spark, odd).count()
    assert n["staging_songs"] + n["rejected_files"] == tables.song_files(spark, odd).count()
    assert n["staging_events"] == jobs.load_staging_events(spark, odd).count()
