"""The star schema: users, songs, artists and time dimensions and the
songplays fact, built from the staging tables.

Builders are pure ``DataFrame -> DataFrame`` functions.  Dimensions are
whole-row DISTINCT projections, so their declared keys may repeat (a user seen
as free and as paid has two rows).  The fact matches each play to songs by
title and to artists by name independently, so one play can fan out into
several rows.  The query functions at the end read the input tables, run the
builders and write the results as tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import parse_int, truncate_utf8
from encore.functions.timeparts import calendar_parts, epoch_ms_to_second
from encore.operators.checks import require_not_null, split_not_null
from encore.operators.keys import with_dense_ids
from encore.plans import sqlparts as Q
from encore.schemas import EVENT_KEY_TO_COLUMN, NOT_NULL, STAGING_SONGS
from encore.session import fresh_location
from encore.sources import tables
from encore.sources.store import TableStore

FACT_ORDER = ["start_time", "user_id", "level", "song_id", "artist_id",
              "session_id", "location", "user_agent"]
SONG_STRINGS = ["artist_id", "artist_location", "artist_name", "song_id", "title"]


# -- staging ------------------------------------------------------------------
def staging_events_from_log(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed activity log in the staging_events layout: keys renamed to
    columns and userId read as an integer; ``keep`` names columns to carry along."""
    cols = []
    for key, column in EVENT_KEY_TO_COLUMN.items():
        if column == "user_id":
            cols.append(parse_int(F.col(key)).alias(column))
        else:
            cols.append(F.col(key).alias(column))
    return log.select(*cols, *keep)


def staging_songs_from_catalog(catalog: DataFrame) -> DataFrame:
    """The typed catalogue in the staging_songs layout, strings cut to 256 bytes."""
    cols = []
    for field in STAGING_SONGS.fields:
        c = F.col(field.name)
        if field.name in SONG_STRINGS:
            c = truncate_utf8(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return catalog.select(*cols)


# -- dimensions ---------------------------------------------------------------
def users_dimension(staging_events: DataFrame) -> DataFrame:
    return (staging_events.where(F.col("user_id").isNotNull())
            .select("user_id", "first_name", "last_name", "gender", "level")
            .distinct())


def songs_dimension(staging_songs: DataFrame) -> DataFrame:
    return (staging_songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration")
            .distinct())


def artists_dimension(staging_songs: DataFrame) -> DataFrame:
    return (staging_songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time_dimension(staging_events: DataFrame) -> DataFrame:
    """Distinct event seconds (all pages and users) with calendar parts.

    The DISTINCT runs on the single timestamp column; the calendar parts are
    functions of it and are computed after, on fewer rows.
    """
    seconds = (staging_events.where(F.col("ts").isNotNull())
               .select(epoch_ms_to_second("ts").alias("start_time")).distinct())
    return seconds.select("start_time", *calendar_parts("start_time"))


# -- fact ---------------------------------------------------------------------
def pair_matches(pairs: DataFrame, songs: DataFrame, artists: DataFrame,
                 strict: bool = False) -> DataFrame:
    """Songs rows matching each (song, artist) pair by title and artists rows
    matching it by name: one row per (pair, song row, artist row)."""
    s = songs.where(F.col("song_id").isNotNull()).select(
        F.col("title").alias("__title"), "song_id",
        F.col("artist_id").alias("__song_artist"), "duration")
    a = artists.where(F.col("artist_id").isNotNull()).select(
        F.col("name").alias("__name"), "artist_id")
    joined = (pairs.join(s, pairs["__song"] == s["__title"], "inner")
                   .join(a, pairs["__artist"] == a["__name"], "inner"))
    if strict:
        joined = joined.where(F.col("__song_artist") == F.col("artist_id"))
    return joined.select("__song", "__artist", "song_id", "artist_id", "duration")


def song_plays(staging_events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Plays by known users that name a song and an artist; ``keep`` names further columns to carry along."""
    return (staging_events
            .where((F.col("page") == "NextSong") & F.col("user_id").isNotNull()
                   & F.col("song").isNotNull() & F.col("artist").isNotNull())
            .select("ts", "user_id", "level", "song", "artist", "session_id",
                    "location", "user_agent", "length", *keep))


def named_pairs(plays: DataFrame) -> DataFrame:
    """The distinct (song, artist) pairs that plays name, as ``pair_matches`` takes them."""
    return plays.select(F.col("song").alias("__song"), F.col("artist").alias("__artist")).distinct()


def join_matches(plays: DataFrame, matches: DataFrame, keep_lengths: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per play and match of its pair, in the columns of the fact without its id."""
    joined = plays.join(matches, (plays["song"] == matches["__song"])
                        & (plays["artist"] == matches["__artist"]), "inner")
    cols = [epoch_ms_to_second("ts").alias("start_time"), "user_id", "level",
            "song_id", "artist_id", "session_id", "location", "user_agent"]
    if keep_lengths:
        cols += ["length", "duration"]
    return joined.select(*cols, *keep)


def match_plays(staging_events: DataFrame, songs: DataFrame, artists: DataFrame,
                strict: bool = False, keep_lengths: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Song plays by known users joined to songs on title and artists on name.

    The distinct (song, artist) pairs of the plays are matched first (a small
    table: repeats collapse map-side), and the plays are then joined once to
    those matches, so the play rows are shuffled at most once, by their pair.
    Rows with a null ts are kept (with a null start_time) so the caller can
    set them aside.  With ``strict`` the song must also belong to the artist.
    ``keep`` names further columns of the events to carry along.
    """
    plays = song_plays(staging_events, keep)
    return join_matches(plays, pair_matches(named_pairs(plays), songs, artists, strict=strict), keep_lengths, keep)


def number_songplays(matched: DataFrame, start: int = 0) -> DataFrame:
    """Give matched plays dense ids ``start ..`` in a repeatable order."""
    return with_dense_ids(matched.select(*FACT_ORDER), "songplay_id", FACT_ORDER, start=start)


def songplays_fact(matched: DataFrame, start: int = 0) -> tuple[DataFrame, DataFrame]:
    """(fact rows with ids, rejected matches whose start_time is null)."""
    ok, rejected = split_not_null(matched, ["start_time"])
    return number_songplays(ok, start), rejected


# -- queries ------------------------------------------------------------------
def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_events_from_log(tables.listen_log(spark, data_dir))


def _songs_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_songs_from_catalog(tables.song_catalog(spark, data_dir))


def build_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """users dimension of the activity log, written as a table."""
    store = TableStore(spark, fresh_location(spark, "users"))
    store.overwrite("users", users_dimension(_events(spark, data_dir)))
    return store.read("users")


def build_dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """songs dimension of the catalogue, checked for NOT NULL and written in year order."""
    songs = songs_dimension(_songs_staging(spark, data_dir))
    require_not_null(songs, NOT_NULL["songs"], "songs")
    store = TableStore(spark, fresh_location(spark, "songs"))
    store.overwrite("songs", songs, sort_by=["year", "song_id"])
    return store.read("songs")


def build_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """artists dimension of the catalogue, checked for NOT NULL and written."""
    artists = artists_dimension(_songs_staging(spark, data_dir))
    require_not_null(artists, NOT_NULL["artists"], "artists")
    store = TableStore(spark, fresh_location(spark, "artists"))
    store.overwrite("artists", artists)
    return store.read("artists")


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """time dimension of every event second, written as a table."""
    store = TableStore(spark, fresh_location(spark, "time"))
    store.overwrite("time", time_dimension(_events(spark, data_dir)))
    return store.read("time")


def build_fact(spark: SparkSession, data_dir: str, strict: bool = False) -> tuple:
    """(store, fact path) after building the fact from the two input tables."""
    staging = _songs_staging(spark, data_dir)
    store = TableStore(spark, fresh_location(spark, "songplays"))
    # Read several times; as Parquet they take about a third of the space of a checkpoint.
    matched = store.read_path(store.stage("matches", match_plays(_events(spark, data_dir), songs_dimension(staging),
                                                                 artists_dimension(staging), strict=strict)))
    fact, rejected = songplays_fact(matched)
    store.overwrite("songplays_rejects", rejected)
    store.overwrite("songplays", fact)  # numbering leaves it in order
    return store


def build_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """songplays fact: plays matched by title and by artist name, numbered and
    written in start_time order; null-ts matches go to a rejects table."""
    return build_fact(spark, data_dir).read("songplays")


def strict_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with the stricter match: the song must belong to the artist."""
    staging = _songs_staging(spark, data_dir)
    # Materialized once: numbering reads the matches twice.
    matched = match_plays(_events(spark, data_dir), songs_dimension(staging),
                          artists_dimension(staging), strict=True).checkpoint()
    fact, _ = songplays_fact(matched)
    return fact


def male_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of gender exactly 'M' in the users dimension."""
    users = users_dimension(_events(spark, data_dir))
    return users.where(F.col("gender") == "M").agg(
        F.count_distinct("user_id").alias("n_users"))


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per gender value of the users dimension, null included."""
    users = users_dimension(_events(spark, data_dir))
    return users.groupBy("gender").agg(F.count_distinct("user_id").alias("n_users"))


def mobile_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user agents of fact rows containing 'mobile' in any case.

    An agent needs only one play that the fact build matches, so the distinct
    (agent, song, artist) rows are looked up and no match is built.
    """
    staging = _songs_staging(spark, data_dir)
    titles = staging.where(F.col("song_id").isNotNull()).select(F.col("title").alias("song"))
    names = staging.where(F.col("artist_id").isNotNull()).select(F.col("artist_name").alias("artist"))
    return (_events(spark, data_dir)
            .where((F.col("page") == "NextSong") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                   & F.col("user_agent").ilike("%mobile%"))
            .select("user_agent", "song", "artist").distinct()
            .join(titles, "song", "left_semi").join(names, "artist", "left_semi")
            .select("user_agent").distinct())


# -- expected results as DuckDB SQL over the input tables ----------------------
USERS_DIMENSION_SQL = Q.with_clause(Q.USERS) + " SELECT * FROM users"

SONGS_DIMENSION_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS) + " SELECT * FROM songs"

ARTISTS_DIMENSION_SQL = Q.with_clause(Q.STAGING_SONGS, Q.ARTISTS) + " SELECT * FROM artists"

TIME_DIMENSION_SQL = Q.with_clause(Q.TIME) + " SELECT * FROM time_dim"

SONGPLAYS_FACT_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, Q.MATCHES) + f"""
SELECT CAST(row_number() OVER (ORDER BY {Q.FACT_ORDER}) - 1 AS BIGINT) AS songplay_id,
       {Q.FACT_COLUMNS}
FROM matches WHERE start_time IS NOT NULL"""

STRICT_SONGPLAYS_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, Q.MATCHES) + f"""
SELECT CAST(row_number() OVER (ORDER BY {Q.FACT_ORDER}) - 1 AS BIGINT) AS songplay_id,
       {Q.FACT_COLUMNS}
FROM matches WHERE start_time IS NOT NULL AND song_artist_id = artist_id"""

MALE_USER_COUNT_SQL = Q.with_clause(Q.USERS) + """
SELECT count(DISTINCT user_id) AS n_users FROM users WHERE gender = 'M'"""

USERS_BY_GENDER_SQL = Q.with_clause(Q.USERS) + """
SELECT gender, count(DISTINCT user_id) AS n_users FROM users GROUP BY gender"""

MOBILE_USER_AGENTS_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, Q.MATCHES) + """
SELECT user_agent FROM matches
WHERE start_time IS NOT NULL AND user_agent ILIKE '%mobile%' GROUP BY 1"""
