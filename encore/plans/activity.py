"""Listening-activity reports over the typed activity log.

All reports are grouped aggregations.  Spark aggregates partially on the map
side before shuffling, so a heavy user or a popular song costs no more than
its number of map tasks in shuffle volume.  Days, hours and months are taken
from the epoch-millisecond ``ts`` as UTC, independent of the session zone.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import parse_int
from encore.functions.timeparts import (epoch_ms_to_timestamp, month_start,
                                        utc_date, weekday_sunday0)
from encore.plans import sqlparts as Q
from encore.plans.sessions import distinct_events
from encore.sources import tables

def _play():
    return F.col("page") == "NextSong"


def _known():
    return F.col("userId") != ""


def _known_user_id():
    """userId as exact text, or null for guests and logged-out visitors."""
    return F.when(_known(), F.col("userId"))


def _log(spark, data_dir) -> DataFrame:
    return tables.listen_log(spark, data_dir)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct known users, song plays and all events."""
    log = _log(spark, data_dir).where(F.col("ts").isNotNull())
    return (log.groupBy(utc_date("ts").alias("day"))
            .agg(F.count_distinct(_known_user_id()).alias("n_users"),
                 F.count(F.when(_play(), 1)).alias("n_plays"),
                 F.count(F.lit(1)).alias("n_events")))


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct known listeners per (weekday Sunday=0, hour)."""
    t = epoch_ms_to_timestamp("ts")
    plays = _log(spark, data_dir).where(_play() & F.col("ts").isNotNull())
    return (plays.groupBy(weekday_sunday0(t).alias("weekday"),
                          F.hour(t).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.count_distinct(_known_user_id()).alias("n_users")))


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct known listeners per (UTC day, level)."""
    plays = _log(spark, data_dir).where(_play() & F.col("ts").isNotNull())
    return (plays.groupBy(utc_date("ts").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.count_distinct(_known_user_id()).alias("n_users")))


def status_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct known users per (page, method, HTTP status)."""
    return (_log(spark, data_dir).groupBy("page", "method", "status")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct(_known_user_id()).alias("n_users")))


def state_codes(location):
    """Distinct state codes of a 'City, ST' or 'City-City, ST-ST' location."""
    part = F.substring_index(location, ", ", -1)
    codes = F.filter(F.transform(F.split(part, "-"), lambda c: F.trim(c)), lambda c: c != "")
    return F.when(location.contains(", "), F.array_distinct(codes))


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct known listeners per US state code of the location."""
    plays = _log(spark, data_dir).where(_play() & F.col("location").isNotNull())
    exploded = plays.select(F.explode(state_codes(F.col("location"))).alias("state"), "userId")
    return (exploded.groupBy("state")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.count_distinct(_known_user_id()).alias("n_users")))


def listening_time_per_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, seconds listened and distinct songs per (known user, UTC month)."""
    plays = _log(spark, data_dir).where(_play() & F.col("ts").isNotNull() & _known())
    return (plays.groupBy("userId", month_start("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.sum("length").alias("seconds"),
                 F.count_distinct("song").alias("n_songs")))


def repeat_listens_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, day, song, artist) played three or more times on one UTC day."""
    plays = _log(spark, data_dir).where(
        _play() & F.col("ts").isNotNull() & F.col("song").isNotNull()
        & F.col("artist").isNotNull() & _known())
    return (plays.groupBy("userId", utc_date("ts").alias("day"), "song", "artist")
            .agg(F.count(F.lit(1)).alias("n_plays"))
            .where(F.col("n_plays") >= 3))


def ad_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts shown to free users per UTC day, users reached, and adverts per play."""
    free = _log(spark, data_dir).where(F.col("ts").isNotNull() & (F.col("level") == "free"))
    advert = F.col("page") == "Roll Advert"
    daily = (free.groupBy(utc_date("ts").alias("day"))
             .agg(F.count(F.when(advert, 1)).alias("n_adverts"),
                  F.count_distinct(F.when(advert, F.col("userId"))).alias("n_users_exposed"),
                  F.count(F.when(_play(), 1)).alias("n_plays")))
    return daily.withColumn(
        "adverts_per_play",
        F.when(F.col("n_plays") > 0, F.col("n_adverts") / F.col("n_plays")))


def hourly_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with activity and events per UTC clock hour."""
    log = _log(spark, data_dir).where(F.col("ts").isNotNull())
    return (log.groupBy(epoch_ms_to_timestamp(F.col("ts") - F.pmod("ts", F.lit(3_600_000))).alias("hour_start"))
            .agg(F.count_distinct("sessionId", "userId").alias("n_sessions"),
                 F.count(F.lit(1)).alias("n_events")))


def new_listeners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the known users whose first ever play falls on it."""
    plays = _log(spark, data_dir).where(_play() & F.col("ts").isNotNull() & _known())
    first = plays.groupBy("userId").agg(F.min("ts").alias("first_ts"))
    return (first.groupBy(utc_date("first_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_new_listeners")))


def monthly_subscription_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: active users and users who viewed, took up or left the
    paid level, or cancelled.

    Per-(month, user) flags are aggregated first, so every count is a plain
    sum over one row per user and month.
    """
    log = _log(spark, data_dir).where(F.col("ts").isNotNull() & _known())
    page = F.col("page")
    flags = (log.groupBy(month_start("ts").alias("month"), "userId")
             .agg(F.max((page == "Upgrade").cast("int")).alias("uv"),
                  F.max((page == "Submit Upgrade").cast("int")).alias("up"),
                  F.max((page == "Submit Downgrade").cast("int")).alias("down"),
                  F.max((page == "Cancellation Confirmation").cast("int")).alias("cancel")))
    return (flags.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_active"),
                 F.sum("uv").cast("long").alias("n_upgrade_views"),
                 F.sum("up").cast("long").alias("n_upgrades"),
                 F.sum("down").cast("long").alias("n_downgrades"),
                 F.sum("cancel").cast("long").alias("n_cancellations")))


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of users grouped by their UTC registration month."""
    log = _log(spark, data_dir).where(
        _known() & F.col("ts").isNotNull() & F.col("registration").isNotNull())
    cohorts = (log.groupBy("userId").agg(F.min("registration").alias("reg"))
               .select("userId", month_start(F.floor("reg").cast("long")).alias("cohort")))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = log.select("userId", month_start("ts").alias("month")).distinct()
    counts = (active.join(cohorts, "userId").groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("n_active")))
    return (counts.join(sizes, "cohort")
            .select("cohort", "month", "cohort_size", "n_active",
                    (F.col("n_active") / F.col("cohort_size")).alias("share")))


def user_days(log: DataFrame) -> DataFrame:
    """One row per (known user, UTC day): events, plays, seconds played,
    distinct sessions and the level of the day's last event (the greatest
    level if several events share that time)."""
    rows = log.where(F.col("ts").isNotNull() & _known())
    play = _play()
    return (rows.groupBy("userId", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(play, 1)).alias("n_plays"),
                 F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("seconds"),
                 F.count_distinct("sessionId").alias("n_sessions"),
                 F.max(F.struct("ts", "level")).alias("last"))
            .select("userId", "day", "n_events", "n_plays", "seconds", "n_sessions",
                    F.col("last.level").alias("end_level")))


def user_day_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user and UTC day: activity totals and the end-of-day level."""
    return user_days(_log(spark, data_dir))


def funnel(log: DataFrame) -> DataFrame:
    """Per ISO week: known users who viewed Upgrade; who then submitted an
    upgrade at or after their first view; who then played a song at the
    paid level at or after that submission; and the share converted."""
    t = epoch_ms_to_timestamp("ts")
    rows = (log.where(F.col("ts").isNotNull() & _known())
            .select("userId", "ts", "page", "level",
                    F.extract(F.lit("YEAROFWEEK"), t).cast("int").alias("iso_year"),
                    F.weekofyear(t).cast("int").alias("iso_week")))
    week_user = ["iso_year", "iso_week", "userId"]
    views = (rows.where(F.col("page") == "Upgrade").groupBy(*week_user)
             .agg(F.min("ts").alias("viewed")))
    submits = (rows.where(F.col("page") == "Submit Upgrade").join(views, week_user)
               .where(F.col("ts") >= F.col("viewed"))
               .groupBy(*week_user).agg(F.min("ts").alias("submitted")))
    paid = (rows.where((F.col("page") == "NextSong") & (F.col("level") == "paid"))
            .groupBy(*week_user).agg(F.max("ts").alias("last_paid")))
    steps = (views.join(submits, week_user, "left").join(paid, week_user, "left")
             .select(*week_user, F.col("submitted").isNotNull().alias("did_submit"),
                     (F.col("last_paid") >= F.col("submitted")).alias("did_convert")))
    out = (steps.groupBy("iso_year", "iso_week")
           .agg(F.count(F.lit(1)).alias("n_viewed"),
                F.count(F.when(F.col("did_submit"), 1)).alias("n_submitted"),
                F.count(F.when(F.col("did_convert"), 1)).alias("n_converted")))
    return out.withColumn("conversion", F.col("n_converted") / F.col("n_viewed"))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly conversion from viewing the upgrade page to paid listening."""
    return funnel(_log(spark, data_dir))


def top_songs_per_week(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played (song, artist) pairs of each ISO week.

    The row-number filter lets Spark keep a partial top-k per week before the
    shuffle, so a week's many pairs never meet in one task.
    """
    t = epoch_ms_to_timestamp("ts")
    plays = _log(spark, data_dir).where(
        _play() & F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = (plays.groupBy(F.extract(F.lit("YEAROFWEEK"), t).cast("int").alias("iso_year"),
                            F.weekofyear(t).cast("int").alias("iso_week"), "song", "artist")
              .agg(F.count(F.lit(1)).alias("n_plays")))
    w = Window.partitionBy("iso_year", "iso_week").orderBy(
        F.col("n_plays").desc(), F.col("song").asc(), F.col("artist").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("iso_year", "iso_week", F.col("rank").cast("int"), "song", "artist", "n_plays"))


def top_artists_by_listeners(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` artists with the most distinct known listeners (a top-k report)."""
    plays = _log(spark, data_dir).where(_play() & F.col("artist").isNotNull())
    per_artist = (plays.groupBy("artist")
                  .agg(F.count_distinct(_known_user_id()).alias("n_listeners"),
                       F.count(F.lit(1)).alias("n_plays")))
    order = [F.col("n_listeners").desc(), F.col("n_plays").desc(), F.col("artist").asc()]
    top = per_artist.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "artist", "n_listeners", "n_plays")


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paying listener's month divided among the artists they played, as
    the basis for paying artists.

    Every listener has one unit a month, split in proportion to their plays.
    An event that was delivered again pays nobody twice.
    """
    plays = distinct_events(_log(spark, data_dir).where(
        _play() & (F.col("level") == "paid") & F.col("ts").isNotNull() & F.col("artist").isNotNull()))
    parts = (plays.select(month_start("ts").alias("month"), parse_int("userId").alias("user_id"), "artist")
             .where(F.col("user_id").isNotNull())
             .groupBy("month", "user_id", "artist").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    listeners = parts.groupBy("month", "user_id").agg(F.sum("n").alias("n_month"))
    months = listeners.groupBy("month").agg(F.count(F.lit(1)).alias("month_units"))
    artists = (parts.join(listeners, ["month", "user_id"]).groupBy("month", "artist")
               .agg(F.count(F.lit(1)).alias("n_listeners"), F.sum("n").alias("n_plays"),
                    F.sum(F.col("n") / F.col("n_month")).alias("units")))
    return artists.join(months, "month").select(
        "month", "artist", "n_listeners", "n_plays", "units", (F.col("units") / F.col("month_units")).alias("share"))


# -- expected results as DuckDB SQL -------------------------------------------
DAILY_ACTIVE_USERS_SQL = f"""
SELECT {Q.TS_DATE} AS day, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_users,
       count(*) FILTER (WHERE page = 'NextSong') AS n_plays, count(*) AS n_events
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({Q.TS_MILLIS}) AS INTEGER) AS weekday,
       CAST(hour({Q.TS_MILLIS}) AS INTEGER) AS hour, count(*) AS n_plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_users
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

PLAYS_BY_LEVEL_DAILY_SQL = f"""
SELECT {Q.TS_DATE} AS day, level, count(*) AS n_plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_users
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

STATUS_BY_PAGE_SQL = """
SELECT page, method, status, count(*) AS n_events,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_users
FROM listen_log GROUP BY 1, 2, 3"""

PLAYS_BY_STATE_SQL = """
WITH coded AS (
  SELECT userId, list_distinct(list_filter(list_transform(
           string_split(regexp_extract(location, '^.*, (.*)$', 1), '-'), lambda c: trim(c)),
           lambda c: c <> '')) AS codes
  FROM listen_log
  WHERE page = 'NextSong' AND location IS NOT NULL AND contains(location, ', '))
SELECT state, count(*) AS n_plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_users
FROM (SELECT userId, unnest(codes) AS state FROM coded) GROUP BY 1"""

LISTENING_TIME_PER_USER_MONTH_SQL = f"""
SELECT userId, CAST(date_trunc('month', {Q.TS_MILLIS}) AS DATE) AS month, count(*) AS n_plays,
       sum(length) AS seconds, count(DISTINCT song) AS n_songs
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '' GROUP BY 1, 2"""

REPEAT_LISTENS_DAILY_SQL = f"""
SELECT userId, {Q.TS_DATE} AS day, song, artist, count(*) AS n_plays
FROM listen_log
WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
  AND userId <> ''
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3"""

AD_EXPOSURE_DAILY_SQL = f"""
SELECT {Q.TS_DATE} AS day, count(*) FILTER (WHERE page = 'Roll Advert') AS n_adverts,
       count(DISTINCT CASE WHEN page = 'Roll Advert' THEN userId END) AS n_users_exposed,
       count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       CASE WHEN count(*) FILTER (WHERE page = 'NextSong') > 0
            THEN count(*) FILTER (WHERE page = 'Roll Advert')
                 / count(*) FILTER (WHERE page = 'NextSong') END AS adverts_per_play
FROM listen_log WHERE ts IS NOT NULL AND level = 'free' GROUP BY 1"""

HOURLY_ACTIVE_SESSIONS_SQL = f"""
SELECT date_trunc('hour', {Q.TS_MILLIS}) AS hour_start,
       count(DISTINCT (sessionId, userId)) AS n_sessions, count(*) AS n_events
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1"""

NEW_LISTENERS_DAILY_SQL = """
SELECT CAST(make_timestamp(first_ts * 1000) AS DATE) AS day, count(*) AS n_new_listeners
FROM (SELECT userId, min(ts) AS first_ts FROM listen_log
      WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '' GROUP BY 1)
GROUP BY 1"""

MONTHLY_SUBSCRIPTION_MOVES_SQL = f"""
SELECT CAST(date_trunc('month', {Q.TS_MILLIS}) AS DATE) AS month,
       count(DISTINCT userId) AS n_active,
       count(DISTINCT CASE WHEN page = 'Upgrade' THEN userId END) AS n_upgrade_views,
       count(DISTINCT CASE WHEN page = 'Submit Upgrade' THEN userId END) AS n_upgrades,
       count(DISTINCT CASE WHEN page = 'Submit Downgrade' THEN userId END) AS n_downgrades,
       count(DISTINCT CASE WHEN page = 'Cancellation Confirmation' THEN userId END) AS n_cancellations
FROM listen_log WHERE ts IS NOT NULL AND userId <> '' GROUP BY 1"""

REGISTRATION_COHORT_RETENTION_SQL = f"""
WITH rows AS (
  SELECT userId, ts, registration FROM listen_log
  WHERE userId <> '' AND ts IS NOT NULL AND registration IS NOT NULL),
cohorts AS (
  SELECT userId, CAST(date_trunc('month', make_timestamp(CAST(floor(min(registration)) AS BIGINT) * 1000)) AS DATE) AS cohort
  FROM rows GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (
  SELECT c.cohort, CAST(date_trunc('month', make_timestamp(r.ts * 1000)) AS DATE) AS month,
         count(DISTINCT r.userId) AS n_active
  FROM rows r JOIN cohorts c USING (userId) GROUP BY 1, 2)
SELECT a.cohort, a.month, s.cohort_size, a.n_active, a.n_active / s.cohort_size AS share
FROM active a JOIN sizes s USING (cohort)"""

USER_DAY_SNAPSHOT_SQL = f"""
WITH r AS (SELECT * FROM listen_log WHERE ts IS NOT NULL AND userId <> ''),
agg AS (
  SELECT userId, {Q.TS_DATE} AS day, count(*) AS n_events,
         count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
         coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS seconds,
         count(DISTINCT sessionId) AS n_sessions
  FROM r GROUP BY 1, 2),
last AS (
  SELECT userId, day, level AS end_level FROM (
    SELECT userId, {Q.TS_DATE} AS day, level,
           row_number() OVER (PARTITION BY userId, {Q.TS_DATE}
                              ORDER BY ts DESC, level DESC NULLS LAST) AS rn
    FROM r) WHERE rn = 1)
SELECT a.userId, a.day, a.n_events, a.n_plays, a.seconds, a.n_sessions, l.end_level
FROM agg a JOIN last l USING (userId, day)"""

UPGRADE_FUNNEL_SQL = f"""
WITH r AS (
  SELECT userId, ts, page, level, CAST(isoyear({Q.TS_MILLIS}) AS INTEGER) AS iso_year,
         CAST(week({Q.TS_MILLIS}) AS INTEGER) AS iso_week
  FROM listen_log WHERE ts IS NOT NULL AND userId <> ''),
v AS (SELECT iso_year, iso_week, userId, min(ts) AS viewed FROM r WHERE page = 'Upgrade' GROUP BY 1, 2, 3),
s AS (SELECT v.iso_year, v.iso_week, v.userId, min(r.ts) AS submitted
      FROM v JOIN r USING (iso_year, iso_week, userId)
      WHERE r.page = 'Submit Upgrade' AND r.ts >= v.viewed GROUP BY 1, 2, 3),
p AS (SELECT iso_year, iso_week, userId, max(ts) AS last_paid FROM r
      WHERE page = 'NextSong' AND level = 'paid' GROUP BY 1, 2, 3)
SELECT v.iso_year, v.iso_week, count(*) AS n_viewed, count(s.submitted) AS n_submitted,
       count(*) FILTER (WHERE p.last_paid >= s.submitted) AS n_converted,
       count(*) FILTER (WHERE p.last_paid >= s.submitted) / count(*) AS conversion
FROM v LEFT JOIN s USING (iso_year, iso_week, userId) LEFT JOIN p USING (iso_year, iso_week, userId)
GROUP BY 1, 2"""

TOP_SONGS_PER_WEEK_SQL = f"""
WITH counts AS (
  SELECT CAST(isoyear({Q.TS_MILLIS}) AS INTEGER) AS iso_year,
         CAST(week({Q.TS_MILLIS}) AS INTEGER) AS iso_week, song, artist, count(*) AS n_plays
  FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
  GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY iso_year, iso_week
                                    ORDER BY n_plays DESC, song, artist) AS INTEGER) AS rank
  FROM counts)
SELECT iso_year, iso_week, rank, song, artist, n_plays FROM ranked WHERE rank <= 10"""

TOP_ARTISTS_BY_LISTENERS_SQL = """
WITH per_artist AS (
  SELECT artist, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_listeners,
         count(*) AS n_plays
  FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n_listeners DESC, n_plays DESC, artist) AS INTEGER) AS rank,
         artist, n_listeners, n_plays FROM per_artist)
SELECT * FROM ranked WHERE rank <= 50"""

ARTIST_PAYOUT_SHARES_SQL = f"""
WITH events AS (SELECT DISTINCT * EXCLUDE (log_key) FROM listen_log),
plays AS (
  SELECT CAST(date_trunc('month', {Q.TS_MILLIS}) AS DATE) AS month, {Q.USER_ID} AS user_id, artist
  FROM events WHERE page = 'NextSong' AND level = 'paid' AND ts IS NOT NULL AND artist IS NOT NULL),
weighed AS (
  SELECT *, 1 / count(*) OVER (PARTITION BY month, user_id) AS unit FROM plays WHERE user_id IS NOT NULL)
SELECT month, artist, count(DISTINCT user_id) AS n_listeners, count(*) AS n_plays, sum(unit) AS units,
       sum(unit) / (SELECT count(DISTINCT user_id) FROM weighed m WHERE m.month = w.month) AS share
FROM weighed w GROUP BY 1, 2"""
