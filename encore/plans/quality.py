"""Data-quality reports: catalogue defects, string truncation, duplicate and
late events, load monitoring, constraint checks of the star tables and
plays the fact build cannot match."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import exceeds_bytes, truncate_utf8
from encore.functions.timeparts import epoch_ms_to_timestamp, utc_date
from encore.operators.checks import duplicate_keys, orphan_rows
from encore.plans import sqlparts as Q
from encore.plans import star
from encore.schemas import LISTEN_LOG_COLUMNS, NOT_NULL, PRIMARY_KEYS
from encore.sources import tables

CATALOG_STRINGS = ["artist_id", "artist_location", "artist_name", "song_id", "title"]


def _metrics(pairs: list) -> DataFrame:
    """Rows (metric, n) from a list of (name, one-row DataFrame with column n)."""
    parts = [df.select(F.lit(name).alias("metric"), F.col("n").cast("long").alias("n"))
             for name, df in pairs]
    return reduce(DataFrame.unionByName, parts)


def catalog_defects(catalog: DataFrame) -> DataFrame:
    """Counts of the catalogue's defects, one row per metric."""
    long_any = reduce(lambda a, b: a | b,
                      [F.coalesce(exceeds_bytes(c), F.lit(False))
                       for c, t in catalog.dtypes if t == "string"])
    basic = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("song_id").isNull(), 1)).alias("null_song_id"),
        F.count(F.when(F.col("artist_id").isNull(), 1)).alias("null_artist_id"),
        F.count(F.when(F.col("year") == 0, 1)).alias("year_zero"),
        F.count(F.when(F.col("artist_location") == "", 1)).alias("empty_location"),
        F.count(F.when(F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull(), 1))
         .alias("null_coordinates"),
        F.count(F.when(long_any, 1)).alias("long_strings"))
    distinct_rows = catalog.distinct().agg(F.count(F.lit(1)).alias("n"))
    song_conflicts = (catalog.where(F.col("song_id").isNotNull())
                      .select("song_id", "title", "artist_id", "year", "duration").distinct()
                      .groupBy("song_id").count().where(F.col("count") > 1)
                      .agg(F.count(F.lit(1)).alias("n")))
    artist_conflicts = (catalog.where(F.col("artist_id").isNotNull())
                        .select("artist_id", "artist_name", "artist_location",
                                "artist_latitude", "artist_longitude").distinct()
                        .groupBy("artist_id").count().where(F.col("count") > 1)
                        .agg(F.count(F.lit(1)).alias("n")))
    simple = basic.select(F.explode(F.create_map(*[
        x for name in ["rows", "null_song_id", "null_artist_id", "year_zero", "empty_location",
                       "null_coordinates", "long_strings"]
        for x in (F.lit(name), F.col(name))])).alias("metric", "n"))
    return simple.unionByName(_metrics([("distinct_rows", distinct_rows),
                                        ("songs_with_conflicts", song_conflicts),
                                        ("artists_with_conflicts", artist_conflicts)]))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's defects before loading."""
    return catalog_defects(tables.song_catalog(spark, data_dir))


def truncated_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Rows with an over-long string, with every string cut to 256 bytes."""
    too_long = reduce(lambda a, b: a | b,
                      [F.coalesce(exceeds_bytes(c), F.lit(False)) for c in CATALOG_STRINGS])
    return catalog.where(too_long).select(
        "file_key", *[truncate_utf8(c).alias(c) for c in CATALOG_STRINGS])


def truncate_catalog_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows changed by the 256-byte cut, as the song load cuts them."""
    return truncated_catalog_rows(tables.song_catalog(spark, data_dir))


def profiles(catalog: DataFrame) -> DataFrame:
    """One row per artist ID with a chosen name and counts of songs and variants."""
    rows = catalog.where(F.col("artist_id").isNotNull()).distinct()
    name_counts = rows.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    names = name_counts.groupBy("artist_id").agg(
        F.min_by("artist_name", F.struct((-F.col("n")).alias("n"), "artist_name")).alias("name"))
    year = F.when(F.col("year") != 0, F.col("year"))
    stats = rows.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("n_songs"),
        F.count_distinct("artist_name").alias("n_names"),
        F.count_distinct("artist_location").alias("n_locations"),
        F.min(year).cast("int").alias("first_year"),
        F.max(year).cast("int").alias("last_year"))
    return names.join(stats, "artist_id").select(
        "artist_id", "name", "n_songs", "n_names", "n_locations", "first_year", "last_year")


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist ID with a single chosen name and conflict counts."""
    return profiles(tables.song_catalog(spark, data_dir))


def event_copies(log: DataFrame) -> DataFrame:
    """Groups of events equal in every column but log_key, delivered twice or more."""
    cols = [c for c in LISTEN_LOG_COLUMNS if c != "log_key"]
    return (log.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("log_key").alias("n_files"))
            .where(F.col("n_copies") > 1)
            .select("userId", "sessionId", "itemInSession", "ts", "n_copies", "n_files"))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once, in the same file or a later one."""
    return event_copies(tables.listen_log(spark, data_dir))


def file_day(log_key):
    """Date written at the start of a log file's name (YYYY-MM-DD-...)."""
    text = F.regexp_extract(log_key, r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1)
    return F.when(text != "", F.to_date(text))


def late_events(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("ts").isNotNull()).select(
        file_day(F.col("log_key")).alias("file_day"), utc_date("ts").alias("event_day"))
    return (rows.where(F.col("file_day") > F.col("event_day"))
            .groupBy("file_day", "event_day")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("file_day", "event_day",
                    F.datediff("file_day", "event_day").cast("int").alias("days_late"), "n_rows"))


def late_arriving_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived in a daily file later than the day they happened."""
    return late_events(tables.listen_log(spark, data_dir))


def manifest(log: DataFrame) -> DataFrame:
    late = utc_date("ts") < file_day(F.col("log_key"))
    return (log.groupBy("log_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("ts").isNull(), 1)).alias("n_null_ts"),
                 F.min("ts").alias("lo"), F.max("ts").alias("hi"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.count_distinct("sessionId", "userId").alias("n_sessions"))
            .select("log_key", "n_rows", "n_null_ts", epoch_ms_to_timestamp("lo").alias("min_ts"),
                    epoch_ms_to_timestamp("hi").alias("max_ts"), "n_late", "n_sessions"))


def log_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily log file: rows, time range, late rows and sessions."""
    return manifest(tables.listen_log(spark, data_dir))


def song_file_copies(files: DataFrame) -> DataFrame:
    """Raw song files whose body is delivered under two or more keys: one row
    per such file with the smallest key sharing its body and the number of
    copies.  Bodies are grouped by their SHA-256, so no list of keys is
    gathered, however many copies a body has."""
    digests = files.select("file_key", F.sha2("body", 256).alias("__digest"))
    groups = (digests.groupBy("__digest")
              .agg(F.min("file_key").alias("first_key"), F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") > 1))
    return digests.join(groups, "__digest").select("file_key", "first_key", "n_copies")


def duplicate_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files delivered more than once under different keys."""
    return song_file_copies(tables.song_files(spark, data_dir))


# -- star-schema checks ---------------------------------------------------------
def star_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged events and the songs and artists dimensions."""
    events = star.staging_events_from_log(tables.listen_log(spark, data_dir))
    songs_staging = star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir))
    return events, star.songs_dimension(songs_staging), star.artists_dimension(songs_staging)


def required_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per NOT NULL and key column of the star tables, before any check."""
    events, songs, artists = star_inputs(spark, data_dir)
    users = star.users_dimension(events)
    time = star.time_dimension(events)
    matched = star.match_plays(events, songs, artists).checkpoint()
    songplays = star.number_songplays(matched)
    built = {"users": users, "songs": songs, "artists": artists, "time": time,
             "songplays": songplays}
    parts = []
    for table in ["users", "songs", "artists", "time", "songplays"]:
        cols = [PRIMARY_KEYS[table]] + NOT_NULL.get(table, [])
        counts = built[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        for c in cols:
            parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                       F.col(c).alias("n_nulls")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared primary-key values found on two or more rows of a dimension."""
    events, songs, artists = star_inputs(spark, data_dir)
    dims = {"users": star.users_dimension(events), "songs": songs, "artists": artists,
            "time": star.time_dimension(events)}
    parts = []
    for table, df in dims.items():
        key = PRIMARY_KEYS[table]
        text = (F.col(key).cast("string") if table == "time"
                else F.col(key).cast("string"))
        parts.append(duplicate_keys(df, key).select(
            F.lit(table).alias("table_name"), text.alias("key_value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the earlier fact load whose references miss the current dimensions."""
    events, songs, artists = star_inputs(spark, data_dir)
    fact = tables.prior_songplays(spark, data_dir)
    checks = [("user_id", star.users_dimension(events), "user_id"),
              ("song_id", songs, "song_id"),
              ("artist_id", artists, "artist_id"),
              ("start_time", star.time_dimension(events), "start_time")]
    parts = []
    for column, dim, key in checks:
        text = (F.col(column).cast("string") if column == "start_time"
                else F.col(column).cast("string"))
        parts.append(orphan_rows(fact, column, dim, key).select(
            "songplay_id", F.lit(column).alias("reference"), text.alias("value")))
    return reduce(DataFrame.unionByName, parts)


def unmatched(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays of known users the fact build cannot match, per (song, artist).

    Plays are counted per (song, artist) first, so the lookups of titles and
    names join one row per distinct pair instead of every play.
    """
    plays = (events.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
             .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n_plays")))
    titles = (songs.where(F.col("song_id").isNotNull()).select(F.col("title").alias("__t"))
              .distinct().withColumn("title_found", F.lit(True)))
    names = (artists.where(F.col("artist_id").isNotNull()).select(F.col("name").alias("__n"))
             .distinct().withColumn("artist_found", F.lit(True)))
    flagged = (plays.join(titles, plays["song"] == titles["__t"], "left")
               .join(names, plays["artist"] == names["__n"], "left")
               .select("song", "artist", "n_plays",
                       F.coalesce("title_found", F.lit(False)).alias("title_found"),
                       F.coalesce("artist_found", F.lit(False)).alias("artist_found")))
    return flagged.where(~(F.col("title_found") & F.col("artist_found")))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays the fact build cannot match, grouped by the song and artist they name."""
    return unmatched(*star_inputs(spark, data_dir))


def length_mismatches(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    matched = star.match_plays(events, songs, artists, strict=True, keep_lengths=True)
    return (matched.where(F.col("start_time").isNotNull() & F.col("length").isNotNull()
                          & F.col("duration").isNotNull()
                          & (F.abs(F.col("length") - F.col("duration")) > 0.001))
            .select("session_id", "user_id", "start_time", "song_id", "length", "duration",
                    (F.col("length") - F.col("duration")).alias("diff")))


def play_length_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly matched plays whose length differs from the catalogue duration."""
    return length_mismatches(*star_inputs(spark, data_dir))


# -- expected results as DuckDB SQL -------------------------------------------
_LONG = " OR ".join(f"coalesce(strlen({c}) > 256, false)" for c in
                    ["file_key", "artist_id", "artist_location", "artist_name", "song_id", "title"])

CATALOG_QUALITY_REPORT_SQL = f"""
SELECT 'rows' AS metric, count(*) AS n FROM song_catalog
UNION ALL SELECT 'distinct_rows', count(*) FROM (SELECT DISTINCT * FROM song_catalog)
UNION ALL SELECT 'null_song_id', count(*) FROM song_catalog WHERE song_id IS NULL
UNION ALL SELECT 'null_artist_id', count(*) FROM song_catalog WHERE artist_id IS NULL
UNION ALL SELECT 'year_zero', count(*) FROM song_catalog WHERE year = 0
UNION ALL SELECT 'empty_location', count(*) FROM song_catalog WHERE artist_location = ''
UNION ALL SELECT 'null_coordinates', count(*) FROM song_catalog
  WHERE artist_latitude IS NULL OR artist_longitude IS NULL
UNION ALL SELECT 'long_strings', count(*) FROM song_catalog WHERE {_LONG}
UNION ALL SELECT 'songs_with_conflicts', count(*) FROM (
  SELECT song_id FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
                       WHERE song_id IS NOT NULL) GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'artists_with_conflicts', count(*) FROM (
  SELECT artist_id FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                         artist_longitude FROM song_catalog WHERE artist_id IS NOT NULL)
  GROUP BY 1 HAVING count(*) > 1)"""

TRUNCATE_CATALOG_STRINGS_SQL = f"""
SELECT file_key, {Q.truncated('artist_id')} AS artist_id,
       {Q.truncated('artist_location')} AS artist_location,
       {Q.truncated('artist_name')} AS artist_name, {Q.truncated('song_id')} AS song_id,
       {Q.truncated('title')} AS title
FROM song_catalog
WHERE {" OR ".join(f"coalesce(strlen({c}) > 256, false)" for c in CATALOG_STRINGS)}"""

ARTIST_PROFILES_SQL = """
WITH r AS (SELECT DISTINCT * FROM song_catalog WHERE artist_id IS NOT NULL),
nc AS (SELECT artist_id, artist_name, count(*) AS n FROM r GROUP BY 1, 2),
nm AS (SELECT artist_id, artist_name AS name FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_name) AS rn FROM nc)
  WHERE rn = 1)
SELECT nm.artist_id, nm.name, count(DISTINCT r.song_id) AS n_songs,
       count(DISTINCT r.artist_name) AS n_names, count(DISTINCT r.artist_location) AS n_locations,
       CAST(min(CASE WHEN r.year <> 0 THEN r.year END) AS INTEGER) AS first_year,
       CAST(max(CASE WHEN r.year <> 0 THEN r.year END) AS INTEGER) AS last_year
FROM nm JOIN r USING (artist_id) GROUP BY nm.artist_id, nm.name"""

DUPLICATE_EVENTS_SQL = """
SELECT userId, sessionId, itemInSession, ts, count(*) AS n_copies,
       count(DISTINCT log_key) AS n_files
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1"""

_FILE_DAY = "TRY_CAST(regexp_extract(log_key, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE)"

LATE_ARRIVING_EVENTS_SQL = f"""
SELECT file_day, event_day, CAST(file_day - event_day AS INTEGER) AS days_late, count(*) AS n_rows
FROM (SELECT {_FILE_DAY} AS file_day, {Q.TS_DATE} AS event_day FROM listen_log
      WHERE ts IS NOT NULL)
WHERE file_day > event_day GROUP BY 1, 2"""

LOG_FILE_MANIFEST_SQL = f"""
SELECT log_key, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
       make_timestamp(min(ts) * 1000) AS min_ts, make_timestamp(max(ts) * 1000) AS max_ts,
       count(*) FILTER (WHERE {Q.TS_DATE} < {_FILE_DAY}) AS n_late,
       count(DISTINCT (sessionId, userId)) AS n_sessions
FROM listen_log GROUP BY 1"""

_DIMS = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, Q.USERS, Q.TIME, Q.MATCHES)

REQUIRED_COLUMN_NULLS_SQL = _DIMS + """
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n_nulls FROM users
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songs
UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM songs
UNION ALL SELECT 'songs', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM songs
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM artists
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM time_dim
UNION ALL SELECT 'songplays', 'songplay_id', 0 FROM (SELECT 1)
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM matches
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM matches"""

DUPLICATE_DIMENSION_KEYS_SQL = _DIMS + """
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM users WHERE user_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songs', song_id, count(*) FROM songs WHERE song_id IS NOT NULL
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM artists WHERE artist_id IS NOT NULL
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM time_dim
  WHERE start_time IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""

ORPHAN_FACT_ROWS_SQL = _DIMS + """
SELECT songplay_id, 'user_id' AS reference, CAST(user_id AS VARCHAR) AS value FROM prior_songplays
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT songplay_id, 'song_id', song_id FROM prior_songplays
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)
UNION ALL SELECT songplay_id, 'artist_id', artist_id FROM prior_songplays
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)
UNION ALL SELECT songplay_id, 'start_time', strftime(start_time, '%Y-%m-%d %H:%M:%S')
FROM prior_songplays
WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time_dim)"""

UNMATCHED_PLAYS_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS) + f"""
, p AS (SELECT song, artist, count(*) AS n_plays FROM listen_log
        WHERE page = 'NextSong' AND {Q.USER_ID} IS NOT NULL GROUP BY 1, 2),
f AS (SELECT song, artist, n_plays,
             coalesce(song IN (SELECT title FROM songs WHERE title IS NOT NULL), false) AS title_found,
             coalesce(artist IN (SELECT name FROM artists WHERE name IS NOT NULL), false) AS artist_found
      FROM p)
SELECT * FROM f WHERE NOT (title_found AND artist_found)"""

DUPLICATE_SONG_FILES_SQL = """
WITH g AS (SELECT sha256(body) AS digest, min(file_key) AS first_key, count(*) AS n_copies
           FROM song_files GROUP BY 1 HAVING count(*) > 1)
SELECT f.file_key, g.first_key, g.n_copies FROM song_files f JOIN g ON sha256(f.body) = g.digest"""

PLAY_LENGTH_MISMATCH_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, Q.MATCHES) + """
SELECT session_id, user_id, start_time, song_id, length, duration, length - duration AS diff
FROM matches
WHERE start_time IS NOT NULL AND song_artist_id = artist_id AND length IS NOT NULL
  AND duration IS NOT NULL AND abs(length - duration) > 0.001"""
