"""DuckDB SQL fragments shared by the expected-result SQL of the queries.

The SQL states each query's result independently of the Spark code;
tests compare the two over the same Parquet tables.
"""

# userId text read as an INT: white space ignored; blank, non-numeric or
# out-of-range text gives NULL.
USER_ID = ("TRY_CAST(NULLIF(regexp_extract(userId, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') "
           "AS INTEGER)")

# Whole-second timestamp of an epoch-millisecond ts.
START_TIME = "make_timestamp((ts // 1000) * 1000000)"

# Timestamp of an epoch-millisecond ts with the milliseconds kept.
TS_MILLIS = "make_timestamp(ts * 1000)"

# UTC date of an epoch-millisecond ts.
TS_DATE = "CAST(make_timestamp(ts * 1000) AS DATE)"


def truncated(col: str, limit: int = 256) -> str:
    """Longest prefix of at most ``limit`` UTF-8 bytes on a character boundary."""
    return (f"CASE WHEN strlen({col}) <= {limit} THEN {col} ELSE left({col}, "
            f"len(list_filter(range(1, {limit + 1}), lambda i: strlen(left({col}, i)) <= {limit}))) END")


# song_catalog as the staging_songs table: strings cut to 256 bytes.
STAGING_SONGS = f"""
staging_songs AS (
  SELECT {truncated('artist_id')} AS artist_id, artist_latitude,
         {truncated('artist_location')} AS artist_location, artist_longitude,
         {truncated('artist_name')} AS artist_name, duration,
         CAST(num_songs AS DOUBLE) AS num_songs, {truncated('song_id')} AS song_id,
         {truncated('title')} AS title, CAST(year AS INTEGER) AS year
  FROM song_catalog)"""

SONGS = """
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM staging_songs WHERE song_id IS NOT NULL)"""

ARTISTS = """
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM staging_songs WHERE artist_id IS NOT NULL)"""

USERS = f"""
users AS (
  SELECT DISTINCT {USER_ID} AS user_id, firstName AS first_name, lastName AS last_name,
         gender, level
  FROM listen_log WHERE {USER_ID} IS NOT NULL)"""

TIME = f"""
time_dim AS (
  SELECT DISTINCT st AS start_time, CAST(hour(st) AS INTEGER) AS hour,
         CAST(day(st) AS INTEGER) AS day, CAST(week(st) AS INTEGER) AS week,
         CAST(month(st) AS INTEGER) AS month, CAST(year(st) AS INTEGER) AS year,
         CAST(dayofweek(st) AS INTEGER) AS weekday
  FROM (SELECT {START_TIME} AS st FROM listen_log WHERE ts IS NOT NULL))"""

# Matched plays, before numbering; null-ts matches included.
MATCHES = f"""
plays AS (
  SELECT *, {USER_ID} AS user_id FROM listen_log WHERE page = 'NextSong'),
matches AS (
  SELECT CASE WHEN e.ts IS NOT NULL THEN make_timestamp((e.ts // 1000) * 1000000) END AS start_time,
         e.user_id, e.level, s.song_id, a.artist_id, e.sessionId AS session_id,
         e.location, e.userAgent AS user_agent, s.artist_id AS song_artist_id,
         e.length, s.duration
  FROM plays e JOIN songs s ON e.song = s.title JOIN artists a ON e.artist = a.name
  WHERE e.user_id IS NOT NULL AND s.song_id IS NOT NULL AND a.artist_id IS NOT NULL)"""

FACT_ORDER = ("start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, "
              "song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, "
              "location NULLS FIRST, user_agent NULLS FIRST")

FACT_COLUMNS = ("start_time, user_id, level, song_id, artist_id, session_id, "
                "location, user_agent")


def with_clause(*parts: str) -> str:
    return "WITH " + ",".join(parts)
