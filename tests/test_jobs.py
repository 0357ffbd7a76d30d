import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.operators.checks import ConstraintViolation
from encore.plans import jobs, star
from encore.schemas import STAR_TABLES
from encore.sources import tables
from encore.sources.store import TableStore
from tests.compare import assert_matches_sql, assert_same_rows

CASES = [
    (jobs.run_star_etl, jobs.RUN_STAR_ETL_SQL),
    (jobs.resume_star_etl, jobs.RESUME_STAR_ETL_SQL),
    (jobs.append_star_rerun, jobs.APPEND_STAR_RERUN_SQL),
    (jobs.reset_star_tables, jobs.RESET_STAR_TABLES_SQL),
    (jobs.incremental_daily_load, jobs.INCREMENTAL_DAILY_LOAD_SQL),
    (jobs.backfill_daily_loads, jobs.BACKFILL_DAILY_LOADS_SQL),
    (jobs.fact_partition_by_month, jobs.FACT_PARTITION_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_rows(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    assert_matches_sql(query(spark, odd), odd, sql)


def _star_rows(spark, out):
    store = TableStore(spark, out)
    return {t: store.read(t).toPandas() for t in jobs.STAR_ORDER}


def test_rerun_gives_same_rows_and_resume_equals_uninterrupted(spark, sf0001, scratch_dir):
    first = os.path.join(scratch_dir, "a")
    jobs.run_star(spark, sf0001, first)
    once = _star_rows(spark, first)
    jobs.run_star(spark, sf0001, first)
    again = _star_rows(spark, first)
    for t in jobs.STAR_ORDER:
        assert_same_rows(again[t], once[t])
    resumed = os.path.join(scratch_dir, "b")
    for stop in ["users", "time", "songplays"]:
        with pytest.raises(jobs.RunStopped):
            jobs.run_star(spark, sf0001, resumed, run_id="r1", stop_after=stop)
    jobs.run_star(spark, sf0001, resumed, run_id="r1")
    got = _star_rows(spark, resumed)
    for t in jobs.STAR_ORDER:
        assert_same_rows(got[t], once[t])


def test_failed_run_leaves_previous_tables(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "star")
    jobs.run_star(spark, sf0001, out)
    before = _star_rows(spark, out)
    store = TableStore(spark, out)
    events = star.staging_events_from_log(tables.listen_log(spark, sf0001))
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, sf0001))
    broken = songs.withColumn("title", F.when(F.col("year") == 0, None).otherwise(F.col("title")))
    with pytest.raises(ConstraintViolation):
        jobs.build_star(spark, store, events, broken)
    after = _star_rows(spark, out)
    for t in jobs.STAR_ORDER:
        assert_same_rows(after[t], before[t])


def test_append_mode_accumulates(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "star")
    jobs.run_star(spark, sf0001, out)
    one = _star_rows(spark, out)
    jobs.run_star(spark, sf0001, out, mode="append")
    two = _star_rows(spark, out)
    assert len(two["users"]) == 2 * len(one["users"])
    ids = two["songplays"]["songplay_id"]
    assert ids.is_unique and ids.min() == 0
    # The new plays are matched with the new load's songs and artists only.
    assert len(two["songplays"]) == len(one["songplays"]) * 2


def test_incremental_rerun_replaces_only_that_day(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "daily"))
    log = tables.listen_log(spark, sf001)
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, sf001))
    other = jobs.incremental_load(spark, store, log, songs, "2018-11-14").toPandas()
    first = jobs.incremental_load(spark, store, log, songs, "2018-11-15").toPandas()
    again = jobs.incremental_load(spark, store, log, songs, "2018-11-15").toPandas()
    assert_same_rows(again, first)
    whole = store.read("songplays_daily").toPandas()
    assert_same_rows(whole.drop(columns="load_day"), pd.concat([other, again]))
    assert whole["songplay_id"].is_unique


def test_month_partitions_read_back_as_fact(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "m"))
    staging = star.staging_songs_from_catalog(tables.song_catalog(spark, sf001))
    events = star.staging_events_from_log(tables.listen_log(spark, sf001))
    fact, _ = star.songplays_fact(star.match_plays(events, star.songs_dimension(staging),
                                                   star.artists_dimension(staging)))
    jobs.write_fact_by_month(store, fact)
    back = store.read("songplays_by_month").drop("year", "month").select(*fact.columns)
    assert_same_rows(back.toPandas(), fact.toPandas())


def test_json_to_star_counts(spark, sf001):
    counts = {r["table_name"]: r["n_rows"] for r in jobs.json_to_star_etl(spark, sf001).collect()}
    assert counts["staging_events"] + counts["rejected_lines"] == tables.log_lines(spark, sf001).count()
    assert counts["staging_songs"] + counts["rejected_files"] == tables.song_files(spark, sf001).count()
    assert counts["songplays"] > 0 and counts["users"] > 0


def test_reconciliation_sums_to_lines(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rec = jobs.load_reconciliation(spark, odd).groupBy("file_key").agg(F.sum("n_lines").alias("n"))
    lines = tables.log_lines(spark, odd).groupBy("file_key").count()
    joined = rec.join(lines, "file_key", "full").where("n IS NULL OR count IS NULL OR n <> count")
    assert joined.count() == 0


def test_ids_continue_after_zero_and_from_empty(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert jobs.next_id(store) == 0
    store.create_empty("songplays", STAR_TABLES["songplays"])
    assert jobs.next_id(store) == 0
    store.overwrite("songplays", spark.range(1).withColumnRenamed("id", "songplay_id"))
    assert jobs.next_id(store) == 1


def test_failed_append_changes_no_table(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "star")
    jobs.run_star(spark, sf0001, out)
    store = TableStore(spark, out)
    before = {t: store.read(t).count() for t in jobs.STAR_ORDER}
    events = star.staging_events_from_log(tables.listen_log(spark, sf0001))
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, sf0001)).withColumn("title", F.lit(None).cast("string"))
    with pytest.raises(ConstraintViolation):
        jobs.build_star(spark, store, events, songs, mode="append")
    assert {t: store.read(t).count() for t in jobs.STAR_ORDER} == before


def test_second_append_keeps_staging_and_rejects(spark, sf0001, scratch_dir):
    args = (tables.log_lines(spark, sf0001), tables.log_json_paths(spark, sf0001), tables.song_files(spark, sf0001), scratch_dir)
    first = {r["table_name"]: r["n_rows"] for r in jobs.json_to_star(spark, *args, mode="append").collect()}
    second = {r["table_name"]: r["n_rows"] for r in jobs.json_to_star(spark, *args, mode="append").collect()}
    assert second == {name: 2 * n for name, n in first.items()}


def test_a_day_without_plays_is_emptied(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    log = tables.listen_log(spark, sf001)
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, sf001))
    assert jobs.incremental_load(spark, store, log, songs, "2018-11-15").count() > 0
    assert jobs.incremental_load(spark, store, log.where("page <> 'NextSong'"), songs, "2018-11-15").count() == 0
    assert jobs.incremental_load(spark, store, log.limit(0), songs, "2019-05-01").count() == 0


STORED = [*jobs.STAR_ORDER, "songplays_rejects"]


def _contents(store, names):
    return {name: store.read(name).toPandas() if store.exists(name) else None for name in names}


def _same(one, other):
    for name in one:
        if one[name] is None or other[name] is None:
            assert one[name] is other[name], name
        else:
            assert_same_rows(one[name], other[name])


def test_run_stopped_anywhere_ends_like_an_uninterrupted_one(spark, sf0001, scratch_dir):
    log = tables.listen_log(spark, sf0001).withColumn("ts", F.when(F.col("ts") % 5 != 0, F.col("ts")))  # more events without time
    events = star.staging_events_from_log(log)
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, sf0001))
    jobs.build_star(spark, TableStore(spark, f"{scratch_dir}/whole"), events, songs)
    whole = _contents(TableStore(spark, f"{scratch_dir}/whole"), STORED)
    assert len(whole["songplays_rejects"]) > 0
    for stop in ("songs", "songplays_rejects", "songplays"):
        store = TableStore(spark, f"{scratch_dir}/{stop}")
        with pytest.raises(jobs.RunStopped):
            jobs.build_star(spark, store, events, songs, run_id="r", stop_after=stop)
        assert not any(store.exists(name) for name in STORED)
        jobs.build_star(spark, store, events, songs, run_id="r")
        _same(_contents(store, STORED), whole)


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_stop_while_publishing_changes_no_table(spark, sf0001, scratch_dir, monkeypatch, mode):
    args = (tables.log_lines(spark, sf0001), tables.log_json_paths(spark, sf0001), tables.song_files(spark, sf0001), scratch_dir)
    names = [r["table_name"] for r in jobs.json_to_star(spark, *args).collect()]
    store = TableStore(spark, scratch_dir)
    before = _contents(store, [*names, "songplays_rejects"])
    written = TableStore._touch

    def torn(self, path, text=""):
        """The made-up crash: half of the file that names the tables is written."""
        written(self, path, text[:len(text) // 2] if "/_tables/" in path else text)
        if "/_tables/" in path:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "_touch", torn)
        with pytest.raises(KeyboardInterrupt):
            jobs.json_to_star(spark, *args, mode=mode)
    _same(_contents(store, before), before)
    jobs.json_to_star(spark, *args, mode=mode)
    assert store.read("users").count() == len(before["users"]) * (2 if mode == "append" else 1)
