"""Batch jobs: staging loads, the star-schema run (overwrite, append and
resume), table reset, per-day incremental loads and month-partitioned
storage.

A star run stages all five tables, checks their NOT NULL columns, and only
then publishes them together, so a failed run leaves the previous tables
readable and unchanged.  With a run id, each finished table is recorded and a
restarted run keeps it instead of building it again.
"""

import datetime
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.checks import ConstraintViolation, null_counts, split_not_null
from encore.operators.keys import with_dense_ids
from encore.plans import sqlparts as Q
from encore.plans import star
from encore.schemas import NOT_NULL, STAGING_SONGS, STAR_TABLES
from encore.session import fresh_location
from encore.sources import json_load, tables
from encore.sources.store import TableStore

STAR_ORDER = ["users", "songs", "artists", "time", "songplays"]
SORT_KEYS = {"songs": ["year", "song_id"]}  # numbering leaves songplays in order
_TYPE_NAMES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
               "double": T.DoubleType()}


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a given table."""


def _counts(spark: SparkSession, counts: dict) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 "table_name string, n_rows bigint")


# -- staging loads ----------------------------------------------------------------
def _stage_outcomes(store: TableStore, table: str, rejects: str, loaded: tuple) -> dict:
    accepted, rejected, parsed = loaded
    pending = {table: store.stage(table, accepted), rejects: store.stage(rejects, rejected)}
    parsed.unpersist()
    return pending


def stage_events(store: TableStore, lines: DataFrame, paths: DataFrame) -> dict:
    """Type raw lines into pending folders of staging_events and the rejected_lines quarantine."""
    return _stage_outcomes(store, "staging_events", "rejected_lines", json_load.load_events(lines, paths))


def stage_songs(store: TableStore, files: DataFrame) -> dict:
    """Type raw song files into pending folders of staging_songs and the rejected_files quarantine."""
    return _stage_outcomes(store, "staging_songs", "rejected_files", json_load.load_songs(files))


def load_staging(store: TableStore, lines: DataFrame, paths: DataFrame, files: DataFrame, mode: str) -> None:
    """Load a delivery of raw lines and song files into the staging and reject tables, in one step."""
    pending = stage_events(store, lines, paths) | stage_songs(store, files)
    store.show(**{"added" if mode == "append" else "replaced": pending})


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines typed into staging_events; bad lines quarantined."""
    store = TableStore(spark, fresh_location(spark, "staging_events"))
    store.show(stage_events(store, tables.log_lines(spark, data_dir), tables.log_json_paths(spark, data_dir)))
    return store.read("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files typed into staging_songs; bad files quarantined."""
    store = TableStore(spark, fresh_location(spark, "staging_songs"))
    store.show(stage_songs(store, tables.song_files(spark, data_dir)))
    return store.read("staging_songs")


def reconcile(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Per (file, outcome): lines loaded or rejected for each reason."""
    parsed = json_load.parse_event_lines(lines, json_load.event_mapping(paths))
    return (parsed.select("file_key", F.coalesce("reason", F.lit("loaded")).alias("outcome"))
            .groupBy("file_key", "outcome").agg(F.count(F.lit(1)).alias("n_lines")))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read against rows loaded and lines rejected, per file and reason."""
    return reconcile(tables.log_lines(spark, data_dir), tables.log_json_paths(spark, data_dir))


def song_outcomes(files: DataFrame) -> DataFrame:
    """Per raw song file: 'loaded', or the reason it was rejected."""
    parsed = json_load.parse_song_files(files)
    return parsed.select("file_key", F.coalesce("reason", F.lit("loaded")).alias("outcome"))


def song_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw song file was loaded, and if not, why."""
    return song_outcomes(tables.song_files(spark, data_dir))


# -- star run -----------------------------------------------------------------------
def _require(name: str, df: DataFrame, cols: list) -> None:
    bad = {c: n for c, n in null_counts(df, cols).items() if n}
    if bad:
        raise ConstraintViolation(f"{name}: NULL in NOT NULL column(s) {bad}")


def reject_rows(table: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"),
                       F.to_json(F.struct(*rows.columns)).alias("record"))


def next_id(store: TableStore) -> int:
    """The id after the largest stored one; 0 for an absent or empty fact."""
    if not store.exists("songplays"):
        return 0
    last = store.read("songplays").agg(F.max("songplay_id")).first()[0]
    return 0 if last is None else last + 1


def build_star(spark: SparkSession, store: TableStore, events: DataFrame, songs_staging: DataFrame,
               mode: str = "overwrite", run_id: str | None = None, set_aside: bool = False,
               stop_after: str | None = None, along: dict | None = None) -> dict:
    """Build users, songs, artists, time and songplays from staging and store them.

    ``mode`` is ``overwrite`` (replace all five tables together) or ``append``
    (add rows; fact ids continue after the stored maximum).  Either way all
    tables are written aside and checked, and then change in one step.  Rows
    breaking NOT NULL fail the run, or with ``set_aside`` go to
    ``rejected_rows``.  Fact matches with a null ts always go to
    ``songplays_rejects``.  ``along`` has pending folders of other tables to
    show together with these.  ``run_id`` makes an overwriting run resumable;
    ``stop_after`` ends it after a table.  Returns the row count of each table.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    run_id = run_id or uuid.uuid4().hex
    if mode == "overwrite" and store.is_published(run_id):
        return {t: store.read(t).count() for t in STAR_ORDER}

    cached, staged = [], {}

    def finished(name):
        path = store.done_path(run_id, name) if mode == "overwrite" else None
        return path if store.is_complete(path) else None

    def write(name, build):
        """Write a table aside, unless the run did so before it was stopped.
        Rows breaking NOT NULL fail the run here, or with ``set_aside`` go to
        ``<name>_not_null``, which is written first."""
        staged[name] = finished(name)
        if staged[name]:
            if finished(f"{name}_not_null"):
                staged[f"{name}_not_null"] = finished(f"{name}_not_null")
            return
        df, cols = build(), NOT_NULL.get(name, [])
        if cols and set_aside:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(df)
            df, bad = split_not_null(df, cols)
            record(f"{name}_not_null", reject_rows(name, bad))
        path = store.stage(name, df, sort_by=SORT_KEYS.get(name))
        if cols and not set_aside:
            # Checked on the written, still hidden files: two columns read
            # back instead of building the table a second time.
            _require(name, store.read_path(path), cols)
        record(name, path)

    def record(name, rows):
        staged[name] = rows if isinstance(rows, str) else store.stage(name, rows)
        store.mark_done(run_id, name, staged[name])
        if stop_after == name:
            raise RunStopped(f"stopped after {name}")

    write("users", lambda: star.users_dimension(events))
    write("songs", lambda: star.songs_dimension(songs_staging))
    write("artists", lambda: star.artists_dimension(songs_staging))
    write("time", lambda: star.time_dimension(events))
    if finished("songplays_rejects") and finished("songplays"):
        matched = None
    else:
        matched = star.match_plays(events, store.read_path(staged["songs"]),
                                   store.read_path(staged["artists"])).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(matched)
    write("songplays_rejects", lambda: matched.where(F.col("start_time").isNull()))
    write("songplays", lambda: star.number_songplays(matched.where(F.col("start_time").isNotNull()),
                                                     next_id(store) if mode == "append" else 0))
    broken = [staged.pop(name) for name in list(staged) if name.endswith("_not_null")]
    if broken:
        staged["rejected_rows"] = store.stage("rejected_rows", reduce(DataFrame.unionByName, map(store.read_path, broken)))
    for df in cached:
        df.unpersist()
    store.show(**{"added" if mode == "append" else "replaced": staged | (along or {})})
    if mode == "overwrite":
        store.mark_published(run_id)
    return {t: store.read(t).count() for t in STAR_ORDER}


def run_star(spark: SparkSession, data_dir: str, out: str, mode: str = "overwrite",
             run_id: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Whole batch run from the typed event log and catalogue into ``out``."""
    store = TableStore(spark, out)
    events = star.staging_events_from_log(tables.listen_log(spark, data_dir))
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir))
    return _counts(spark, build_star(spark, store, events, songs, mode=mode, run_id=run_id,
                                     stop_after=stop_after))


def run_star_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the five star tables from the typed inputs; their row counts."""
    return run_star(spark, data_dir, fresh_location(spark, "star"))


def resume_star_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after the artists table, then restarted with the same run
    id: finished tables are kept, the rest are built; final row counts."""
    out, run_id = fresh_location(spark, "star"), "resumable-run"
    try:
        run_star(spark, data_dir, out, run_id=run_id, stop_after="artists")
    except RunStopped:
        pass
    return run_star(spark, data_dir, out, run_id=run_id)


def json_to_star(spark: SparkSession, lines: DataFrame, paths: DataFrame, song_files: DataFrame,
                 out: str, mode: str = "overwrite") -> DataFrame:
    """The whole job: raw lines and song files into staging, then the star
    tables from this load's staging rows; returns each table's row count."""
    store = TableStore(spark, out)
    pending = stage_events(store, lines, paths) | stage_songs(store, song_files)
    events = store.read_path(pending["staging_events"]).drop("file_key", "line_no")
    songs = store.read_path(pending["staging_songs"]).drop("file_key")
    counts = build_star(spark, store, events, songs, mode=mode, set_aside=True, along=pending)
    counts |= {name: store.read(name).count() for name in pending}
    fact_rejects = store.read("songplays_rejects")
    n_rows = fact_rejects.count()
    if store.exists("rejected_rows"):
        n_rows += store.read("rejected_rows").count()
    counts["rejected_rows"] = n_rows
    order = ["staging_events", "staging_songs", "users", "songs", "artists", "time", "songplays",
             "rejected_lines", "rejected_files", "rejected_rows"]
    return _counts(spark, {k: counts[k] for k in order})


def json_to_star_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines and song files through staging into the star tables."""
    return json_to_star(spark, tables.log_lines(spark, data_dir), tables.log_json_paths(spark, data_dir),
                        tables.song_files(spark, data_dir), fresh_location(spark, "json_star"))


def append_fact(spark: SparkSession, store: TableStore, events: DataFrame,
                songs_staging: DataFrame) -> None:
    """Append the fact rows of ``events`` to the stored songplays table; ids
    continue after the stored maximum."""
    matched = star.match_plays(events, star.songs_dimension(songs_staging),
                               star.artists_dimension(songs_staging)).checkpoint()
    ok, null_ts = split_not_null(matched, ["start_time"])
    store.show(added={"songplays": store.stage("songplays", star.number_songplays(ok, next_id(store))),
                      "songplays_rejects": store.stage("songplays_rejects", null_ts)})


def append_star_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier fact load with this log's fact rows appended to it."""
    store = TableStore(spark, fresh_location(spark, "append"))
    store.overwrite("songplays", tables.prior_songplays(spark, data_dir))
    events = star.staging_events_from_log(tables.listen_log(spark, data_dir))
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir))
    append_fact(spark, store, events, songs)
    return store.read("songplays")


def reset_tables(spark: SparkSession, store: TableStore, paths: DataFrame) -> DataFrame:
    """Drop the seven tables if present and create them empty; (name, columns, rows)."""
    mapping = json_load.event_mapping(paths)
    staging_events = T.StructType([T.StructField(c, _TYPE_NAMES[t], True) for _, c, t in mapping])
    schemas = {"staging_events": staging_events, "staging_songs": STAGING_SONGS, **STAR_TABLES}
    rows = []
    for name, schema in schemas.items():
        store.drop(name)
        store.create_empty(name, schema)
        rows.append((name, len(store.read(name).columns), store.read(name).count()))
    return spark.createDataFrame(rows, "table_name string, n_columns int, n_rows bigint")


def reset_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the staging and star tables empty, twice in a row."""
    store = TableStore(spark, fresh_location(spark, "reset"))
    reset_tables(spark, store, tables.log_json_paths(spark, data_dir))
    return reset_tables(spark, store, tables.log_json_paths(spark, data_dir))


# -- incremental and partitioned storage ----------------------------------------------
DAY_ID_BASE = 10_000_000_000


def load_day(log_key: Column | str) -> Column:
    """The date that begins a log file's name; null if none does."""
    name = F.element_at(F.split(log_key, "/"), -1)
    return F.regexp_extract(name, r"^\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def daily_fact(events: DataFrame, songs_staging: DataFrame) -> DataFrame:
    """Fact rows of log events with their load day, and ids that are distinct across days:
    (days since 1970-01-01) * 10^10 + position within the day's load."""
    dated = events.withColumn("load_day", load_day("log_key")).where(F.col("load_day").isNotNull())
    plays = star.staging_events_from_log(dated, keep=["load_day"])
    matched = star.match_plays(plays, star.songs_dimension(songs_staging), star.artists_dimension(songs_staging),
                               keep=["load_day"]).where(F.col("start_time").isNotNull()).checkpoint()
    numbered = with_dense_ids(matched, "place", ["load_day", *star.FACT_ORDER]).checkpoint()
    first = numbered.groupBy("load_day").agg(F.min("place").alias("first"))  # one row per day
    base = F.unix_date("load_day").cast("long") * DAY_ID_BASE
    return numbered.join(first, "load_day").select(
        "load_day", (base + F.col("place") - F.col("first")).alias("songplay_id"), *star.FACT_ORDER)


def load_days(store: TableStore, events: DataFrame, songs_staging: DataFrame, first: str, last: str) -> None:
    """Load the log files of some successive days into the day-partitioned fact.

    Their rows take the place of those that an earlier load of these days has
    stored, also if there are none; other days stay as they are."""
    begin, end = datetime.date.fromisoformat(first), datetime.date.fromisoformat(last)
    days = [(begin + datetime.timedelta(n)).isoformat() for n in range((end - begin).days + 1)]
    rows = daily_fact(events.where(load_day("log_key").between(F.lit(begin), F.lit(end))), songs_staging)
    store.replace_partitions("songplays_daily", rows, ["load_day"], sort_by=["start_time", "songplay_id"],
                             emptied=[f"load_day={day}" for day in days])


def incremental_load(spark: SparkSession, store: TableStore, events: DataFrame,
                     songs_staging: DataFrame, day: str) -> DataFrame:
    """Replace only day ``day``'s share of the stored fact; returns that day's rows."""
    load_days(store, events, songs_staging, day, day)
    return store.read("songplays_daily").where(F.col("load_day") == F.lit(day).cast("date")).drop("load_day")


def incremental_daily_load(spark: SparkSession, data_dir: str, day: str = "2018-11-15") -> DataFrame:
    """One day's log files loaded into the day-partitioned fact."""
    store = TableStore(spark, fresh_location(spark, "daily"))
    songs = star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir))
    return incremental_load(spark, store, tables.listen_log(spark, data_dir), songs, day)


def backfill_daily_loads(spark: SparkSession, data_dir: str, first: str = "2018-11-10", last: str = "2018-11-20") -> DataFrame:
    """All days of the log loaded, those from ``first`` to ``last`` once more: the stored fact, every row once."""
    store = TableStore(spark, fresh_location(spark, "backfill"))
    log, songs = tables.listen_log(spark, data_dir), star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir))
    days = log.agg(F.min(load_day("log_key")).alias("first"), F.max(load_day("log_key")).alias("last")).first()
    if days["first"] is not None:
        load_days(store, log, songs, days["first"].isoformat(), days["last"].isoformat())
    load_days(store, log, songs, first, last)
    return store.read("songplays_daily")


def write_fact_by_month(store: TableStore, fact: DataFrame) -> DataFrame:
    """Store the fact partitioned by year and month of start_time, each
    partition sorted by start_time; report the partitions written."""
    parts = fact.withColumn("year", F.year("start_time").cast("int")).withColumn(
        "month", F.month("start_time").cast("int"))
    store.replace_partitions("songplays_by_month", parts, ["year", "month"],
                             sort_by=["start_time", "songplay_id"])
    stored = store.read("songplays_by_month")
    return (stored.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("start_time").alias("min_start"),
                 F.max("start_time").alias("max_start")))


def fact_partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact stored by year and month of play, and the partitions written."""
    staging = star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir))
    events = star.staging_events_from_log(tables.listen_log(spark, data_dir))
    matched = star.match_plays(events, star.songs_dimension(staging),
                               star.artists_dimension(staging)).checkpoint()
    fact, _ = star.songplays_fact(matched)
    return write_fact_by_month(TableStore(spark, fresh_location(spark, "by_month")), fact)


# -- expected results as DuckDB SQL -------------------------------------------
_STAR = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, Q.USERS, Q.TIME, Q.MATCHES)

RUN_STAR_ETL_SQL = _STAR + """
SELECT 'users' AS table_name, count(*) AS n_rows FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time_dim
UNION ALL SELECT 'songplays', count(*) FROM matches WHERE start_time IS NOT NULL"""

RESUME_STAR_ETL_SQL = RUN_STAR_ETL_SQL

APPEND_STAR_RERUN_SQL = _STAR + f"""
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM prior_songplays
UNION ALL
SELECT CAST((SELECT max(songplay_id) FROM prior_songplays) + row_number() OVER (ORDER BY {Q.FACT_ORDER}) AS BIGINT),
       {Q.FACT_COLUMNS}
FROM matches WHERE start_time IS NOT NULL"""

RESET_STAR_TABLES_SQL = """
SELECT 'staging_events' AS table_name, CAST(count(*) AS INTEGER) AS n_columns, CAST(0 AS BIGINT) AS n_rows
FROM log_json_paths
UNION ALL SELECT 'staging_songs', 10, 0 UNION ALL SELECT 'users', 5, 0
UNION ALL SELECT 'songs', 5, 0 UNION ALL SELECT 'artists', 5, 0
UNION ALL SELECT 'time', 7, 0 UNION ALL SELECT 'songplays', 9, 0"""

BACKFILL_DAILY_LOADS_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS) + f"""
, plays AS (
  SELECT *, {Q.USER_ID} AS user_id, TRY_CAST(regexp_extract(log_key, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^/]*$', 1) AS DATE) AS load_day
  FROM listen_log WHERE page = 'NextSong' AND regexp_matches(log_key, '(^|/)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[^/]*$')),
matches AS (
  SELECT load_day, make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.user_id, e.level, s.song_id,
         a.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM plays e JOIN songs s ON e.song = s.title JOIN artists a ON e.artist = a.name
  WHERE e.user_id IS NOT NULL AND e.ts IS NOT NULL AND load_day IS NOT NULL)
SELECT load_day, CAST((load_day - DATE '1970-01-01') * 10000000000
                      + row_number() OVER (PARTITION BY load_day ORDER BY {Q.FACT_ORDER}) - 1 AS BIGINT) AS songplay_id,
       {Q.FACT_COLUMNS}
FROM matches"""

INCREMENTAL_DAILY_LOAD_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS) + f"""
, plays AS (
  SELECT *, {Q.USER_ID} AS user_id FROM listen_log
  WHERE page = 'NextSong' AND starts_with(regexp_extract(log_key, '[^/]*$'), '2018-11-15')),
matches AS (
  SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.user_id, e.level, s.song_id,
         a.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM plays e JOIN songs s ON e.song = s.title JOIN artists a ON e.artist = a.name
  WHERE e.user_id IS NOT NULL AND e.ts IS NOT NULL)
SELECT CAST((DATE '2018-11-15' - DATE '1970-01-01') * 10000000000
            + row_number() OVER (ORDER BY {Q.FACT_ORDER}) - 1 AS BIGINT) AS songplay_id,
       {Q.FACT_COLUMNS}
FROM matches"""

FACT_PARTITION_BY_MONTH_SQL = _STAR + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(*) AS n_rows, min(start_time) AS min_start, max(start_time) AS max_start
FROM matches WHERE start_time IS NOT NULL GROUP BY 1, 2"""
