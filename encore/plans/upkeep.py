"""Jobs on stored tables: the wide songplays table, the erasure of users who
cancelled, and later deliveries of raw files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import calendar_parts
from encore.plans import jobs, star
from encore.plans import sqlparts as Q
from encore.plans.users import latest_level
from encore.session import fresh_location
from encore.sources import tables
from encore.sources.store import TableStore

WIDE_COLUMNS = ["songplay_id", "start_time", "hour", "week", "month", "year", "weekday", "user_id", "first_name",
                "last_name", "gender", "level", "song_id", "title", "song_year", "duration", "artist_id", "artist_name",
                "artist_location", "session_id", "location", "user_agent"]
PERSONAL_TABLES = ("users", "songplays", "songplays_rejects")


def _one_row(dimension: DataFrame, key: str, columns: dict) -> DataFrame:
    """One row per key: the least by ``columns`` (column: new name) in their order, nulls lowest."""
    least = dimension.groupBy(key).agg(F.min(F.struct(*columns)).alias("least"))
    return least.select(key, *[F.col(f"least.{c}").alias(name) for c, name in columns.items()])


def widen(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every fact row with the attributes of its user, song, artist and time.

    ``users`` has one row per user_id.  Of a song or artist with several rows
    the least is taken, so no fact row is multiplied; one without a dimension
    row stays, with nulls.  Songs and artists are joined to the distinct pairs
    of their ids first, so that the fact rows are moved once for both."""
    song = _one_row(songs, "song_id", {"title": "title", "year": "song_year", "duration": "duration"})
    artist = _one_row(artists, "artist_id", {"name": "artist_name", "location": "artist_location"})
    pairs = (fact.select("song_id", "artist_id").distinct().join(song, "song_id", "left").join(artist, "artist_id", "left")
             .withColumnsRenamed({"song_id": "__song", "artist_id": "__artist"}))
    return (fact.join(users.select("user_id", "first_name", "last_name", "gender"), "user_id", "left")
            .join(pairs, F.col("song_id").eqNullSafe(F.col("__song")) & F.col("artist_id").eqNullSafe(F.col("__artist")), "left")
            .select("*", *calendar_parts("start_time")).select(*WIDE_COLUMNS))


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide table for song play analysis: the fact with user, song, artist and calendar attributes."""
    staging = star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir))
    store = star.build_fact(spark, data_dir)
    # Stored, the users have a known size: while they are few, they are sent to the fact rows and not the other way round.
    users = store.read_path(store.stage("latest_users", latest_level(tables.listen_log(spark, data_dir)).drop("level", "last_seen")))
    store.overwrite("songplays_wide", widen(store.read("songplays"), users, star.songs_dimension(staging), star.artists_dimension(staging)))
    return store.read("songplays_wide")


def erase_users(store: TableStore, gone: DataFrame) -> DataFrame:
    """Remove the rows of the users in ``gone`` (user_id, distinct) from the stored star tables.

    Returns (user_id, n_profiles, n_songplays), the rows removed per user.  All
    tables are replaced in one step.  The store keeps the files of earlier
    versions; delete these once no reader needs them."""
    report = gone
    for name, count in (("users", "n_profiles"), ("songplays", "n_songplays")):
        removed = store.read(name).join(gone, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(count))
        report = report.join(removed, "user_id", "left")
    report = report.fillna(0).checkpoint()
    order = {"songplays": ["songplay_id"]}
    pending = {name: store.stage(name, store.read(name).join(gone, "user_id", "left_anti").select(*store.read(name).columns),
                                 sort_by=order.get(name)) for name in PERSONAL_TABLES}
    store.show(pending)
    return report


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled, erased from the stored star tables, and how many rows each had there."""
    out = fresh_location(spark, "erasure")
    jobs.run_star(spark, data_dir, out)
    events = star.staging_events_from_log(tables.listen_log(spark, data_dir))
    gone = events.where((F.col("page") == "Cancellation Confirmation") & F.col("user_id").isNotNull()).select("user_id").distinct()
    return erase_users(TableStore(spark, out), gone.checkpoint())


def _file_date(file_key: Column) -> Column:
    """The date at the start of a file's name, as text; null if there is none."""
    return F.nullif(F.regexp_extract(file_key, r"(?:^|/)(\d{4}-\d{2}-\d{2})[^/]*$", 1), F.lit(""))


def in_first_delivery(day: str, song_key: str) -> tuple[Column, Column]:
    """Which log files (dated before ``day``) and song files (below ``song_key``) came first."""
    return (F.coalesce(_file_date(F.col("file_key")) < day, F.lit(False)),
            F.coalesce(F.col("file_key") < song_key, F.lit(False)))


def append_staging_load(spark: SparkSession, data_dir: str, day: str = "2018-12-01", song_key: str = "song_data/N") -> DataFrame:
    """Two deliveries of raw files loaded one after the other: how many rows of each the staging and reject tables hold.

    The first has the log files dated before ``day`` and the song files below ``song_key``, the second all others."""
    early_log, early_song = in_first_delivery(day, song_key)
    store = TableStore(spark, fresh_location(spark, "deliveries"))
    lines, files = tables.log_lines(spark, data_dir), tables.song_files(spark, data_dir)
    for log_part, song_part in ((early_log, early_song), (~early_log, ~early_song)):
        jobs.load_staging(store, lines.where(log_part), tables.log_json_paths(spark, data_dir), files.where(song_part), "append")
    early = {"staging_events": early_log, "staging_songs": early_song, "rejected_lines": early_log, "rejected_files": early_song}
    return reduce(DataFrame.unionByName, [
        store.read(name).agg(F.count_if(part).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), F.lit(delivery).alias("delivery"), "n_rows")
        for name, first in early.items() for delivery, part in ((1, first), (2, ~first))])


# -- expected results as DuckDB SQL -------------------------------------------
_STAR = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, Q.USERS, Q.MATCHES)

SONGPLAYS_WIDE_SQL = _STAR + f"""
, fact AS (
  SELECT CAST(row_number() OVER (ORDER BY {Q.FACT_ORDER}) - 1 AS BIGINT) AS songplay_id, {Q.FACT_COLUMNS}
  FROM matches WHERE start_time IS NOT NULL),
latest AS (
  SELECT {Q.USER_ID} AS user_id, firstName AS first_name, lastName AS last_name, gender FROM listen_log
  WHERE {Q.USER_ID} IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {Q.USER_ID} ORDER BY ts DESC, level DESC NULLS LAST, firstName DESC NULLS LAST,
                             lastName DESC NULLS LAST, gender DESC NULLS LAST) = 1),
song AS (
  SELECT * FROM songs QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY title NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) = 1),
artist AS (
  SELECT * FROM artists QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY name NULLS FIRST, location NULLS FIRST) = 1)
SELECT songplay_id, start_time, hour(start_time) AS hour, week(start_time) AS week, month(start_time) AS month,
       year(start_time) AS year, dayofweek(start_time) AS weekday, user_id, first_name, last_name, gender, level,
       song_id, title, song.year AS song_year, duration, artist_id, name AS artist_name,
       artist.location AS artist_location, session_id, fact.location, user_agent
FROM fact LEFT JOIN latest USING (user_id)
LEFT JOIN (SELECT song_id, title, year, duration FROM song) AS song USING (song_id)
LEFT JOIN artist USING (artist_id)"""

ERASE_CANCELLED_USERS_SQL = _STAR + f"""
SELECT user_id, (SELECT count(*) FROM users u WHERE u.user_id = g.user_id) AS n_profiles,
       (SELECT count(*) FROM matches m WHERE m.user_id = g.user_id AND start_time IS NOT NULL) AS n_songplays
FROM (SELECT DISTINCT {Q.USER_ID} AS user_id FROM listen_log WHERE page = 'Cancellation Confirmation') AS g
WHERE user_id IS NOT NULL"""
