import os

from pyspark.sql import functions as F

from encore.plans import star, users
from encore.sources import tables
from encore.sources.store import TableStore
from encore.streaming import jobs as SJ
from tests.compare import assert_matches_sql, assert_same_rows




def _landing(spark, data_dir, scratch, parts):
    """Split the activity log into ``parts`` files by log file, as they would land."""
    log = tables.listen_log(spark, data_dir)
    keys = sorted(r[0] for r in log.select("log_key").distinct().collect())
    chunks = [keys[i::parts] for i in range(parts)]
    folder = os.path.join(scratch, "landing")
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(scratch, f"part{i}")
        log.where(F.col("log_key").isin(chunk)).coalesce(1).write.parquet(path)
        paths.append(path)
    os.makedirs(folder)
    return folder, paths


def _land(folder, part_path, i):
    for name in os.listdir(part_path):
        if name.endswith(".parquet"):
            os.link(os.path.join(part_path, name), os.path.join(folder, f"{i:03d}-{name}"))
            os.utime(os.path.join(folder, f"{i:03d}-{name}"), (1_000_000 + i, 1_000_000 + i))


def test_stream_plays_per_minute(spark, sf001):
    assert_matches_sql(SJ.stream_plays_per_minute(spark, sf001), sf001, SJ.STREAM_PLAYS_PER_MINUTE_SQL)


def test_stream_user_state_equals_batch(spark, sf001):
    assert_same_rows(SJ.stream_user_level_state(spark, sf001).toPandas(),
                     users.user_latest_level(spark, sf001).toPandas())


def test_stream_songplays_equals_batch_rows(spark, sf001):
    got = SJ.stream_songplays(spark, sf001).drop("songplay_id").toPandas()
    want = star.build_fact_songplays(spark, sf001).drop("songplay_id").toPandas()
    assert_same_rows(got, want)


def test_stream_load_lines_equals_batch(spark, sf001):
    from encore.plans import jobs
    assert_same_rows(SJ.stream_load_log_lines(spark, sf001).toPandas(),
                     jobs.load_staging_events(spark, sf001).toPandas())


def test_dedupe_keeps_first_in_table_order(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = SJ.stream_dedupe_events(spark, odd).toPandas()
    log = tables.listen_log(spark, odd).toPandas()
    ids = ["userId", "sessionId", "itemInSession", "ts"]
    want = log.drop_duplicates(ids, keep="first")
    assert_same_rows(got[list(log.columns)], want.reset_index(drop=True))


def test_new_listeners_first_in_table_order(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = SJ.stream_new_listeners(spark, odd).toPandas()
    log = tables.listen_log(spark, odd).toPandas()
    want = log[log["userId"] != ""].drop_duplicates(["userId"], keep="first")
    assert_same_rows(got, want[["userId", "log_key", "ts", "page", "level"]].reset_index(drop=True))


def test_sliding_windows(spark, sf001):
    got = SJ.stream_active_users_sliding(spark, sf001).toPandas()
    log = tables.listen_log(spark, sf001).toPandas()
    log = log[log["ts"].notna() & (log["userId"] != "")]
    quarter = 15 * 60 * 1000
    rows = []
    for k in range(4):
        start = (log["ts"] // quarter - k) * quarter
        rows.append(log.assign(start=start)[["start", "userId"]])
    import pandas as pd
    allw = pd.concat(rows)
    want = allw.groupby("start").agg(n_users=("userId", "nunique"), n_events=("userId", "size")).reset_index()
    want["window_start"] = pd.to_datetime(want["start"], unit="ms")
    want["window_end"] = want["window_start"] + pd.Timedelta(hours=1)
    assert_same_rows(got, want[["window_start", "window_end", "n_users", "n_events"]])


def test_sliding_windows_match_expected_sql(spark, sf001):
    assert_matches_sql(SJ.stream_active_users_sliding(spark, sf001), sf001,
                       SJ.STREAM_ACTIVE_USERS_SLIDING_SQL)


def test_late_quarantine_splits_rows(spark, sf001):
    passed = SJ.stream_late_event_quarantine(spark, sf001)
    assert 0 < passed.count() <= tables.listen_log(spark, sf001).count()


def test_upsert_compaction_keeps_latest_rows(spark, scratch_dir):
    from encore.streaming.sinks import UpsertTable
    table = UpsertTable(TableStore(spark, scratch_dir + "/u"), "t", ["k"], compact_every=3)

    def batch_rows(batch):
        return [(k, batch) for k in range(batch % 4, 6)]
    for batch in range(8):
        table.write(spark.createDataFrame(batch_rows(batch), "k int, v int"), batch)
    # A replay of the last batch writes the same rows again.
    table.write(spark.createDataFrame(batch_rows(7), "k int, v int"), 7)
    want = {}
    for batch in range(8):
        want.update(dict(batch_rows(batch)))
    assert {r.k: r.v for r in table.current().collect()} == want
    assert table.current().count() == len(want)


def test_late_events_are_quarantined_by_watermark(spark, sf001, scratch_dir):
    SJ.quarantine_late(spark, os.path.join(sf001, "listen_log.parquet"), scratch_dir)
    store, columns = TableStore(spark, scratch_dir), ["log_key", "userId", "ts", "itemInSession"]
    log = tables.listen_log(spark, sf001).toPandas()
    seen = log.groupby("log_key")["ts"].max().sort_index().cummax().shift()
    limit = log["log_key"].map(seen) - 86_400_000
    ok = log["ts"].notna() & ~(log["ts"] < limit)
    assert 0 < (~ok & log["ts"].notna()).sum()
    assert_same_rows(store.read("events").select(*columns).toPandas(), log[ok][columns].reset_index(drop=True))
    assert_same_rows(store.read("late_events").select(*columns).toPandas(), log[~ok][columns].reset_index(drop=True))


def test_first_arrivals_do_not_depend_on_file_times(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(folder)

    def land(name, seconds, keys):
        path = os.path.join(scratch_dir, name)
        spark.createDataFrame([(k, name) for k in keys], "k string, file string").coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.link(os.path.join(path, part), os.path.join(folder, f"{name}.parquet"))
        os.utime(os.path.join(folder, f"{name}.parquet"), (seconds, seconds))

    def run():
        return sorted(map(tuple, SJ.first_arrivals(spark, SJ.stream_table(spark, folder), ["k"], ["k", "file"], out, "t").collect()),
                      key=str)

    land("a", 5000, ["x", "y", None])
    land("b", 5000, ["y", "z"])
    assert dict(run()) == {None: "a", "x": "a", "y": "a", "z": "b"}
    land("c", 5000, ["z", "u", None])
    land("d", 1000, ["v", "x"])
    rows = run()
    assert sorted(str(k) for k, _ in rows) == ["None", "u", "v", "x", "y", "z"]
    assert dict(rows)["v"] == "d" and dict(rows)["x"] == "a" and dict(rows)["u"] == "c"


def test_late_events_are_the_same_for_one_file_and_many(spark, sf001, scratch_dir):
    folder, parts = _landing(spark, sf001, scratch_dir, 3)
    for i, part in enumerate(parts):
        _land(folder, part, i)
    columns = ["log_key", "userId", "ts", "itemInSession"]
    one = SJ.quarantine_late(spark, os.path.join(sf001, "listen_log.parquet"), scratch_dir + "/one").select(*columns)
    many = SJ.quarantine_late(spark, folder, scratch_dir + "/many").select(*columns)
    assert_same_rows(one.toPandas(), many.toPandas())
    late = TableStore(spark, scratch_dir + "/one").read("late_events")
    assert late.where("reason = 'late'").count() > 0
