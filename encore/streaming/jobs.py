"""Streaming jobs: fact rows, windowed counts, session summaries, user state,
de-duplication, first arrivals, raw-line loading and late-event quarantine.

Stateful work runs in Structured Streaming's own operators (aggregation
state kept in the checkpoint, no watermark, so late rows still count); the
foreachBatch sinks make each micro-batch's output idempotent.  Each job
function runs its stream until it has caught up and returns the result table.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import parse_int
from encore.functions.timeparts import epoch_ms_to_timestamp
from encore.plans import star
from encore.schemas import LISTEN_LOG_COLUMNS
from encore.session import fresh_location
from encore.sources import json_load, tables
from encore.sources.store import TableStore
from encore.streaming.sinks import ORDER, BatchTable, UpsertTable, run_until_caught_up, stream_table

BATCH_ID_BASE = 1_000_000_000_000


def _paths(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _play():
    return F.col("page") == "NextSong"


# -- fact rows --------------------------------------------------------------------
def stream_fact(spark: SparkSession, log_path: str, catalog: DataFrame, out: str) -> DataFrame:
    """Match arriving plays to the (static) catalogue and append fact rows.

    Ids are ``batch_id * 10^12 + position in the batch``: distinct across
    batches and the same when a batch is replayed.
    """
    store = TableStore(spark, out)
    staging = star.staging_songs_from_catalog(catalog)
    store.overwrite("songs", star.songs_dimension(staging))
    store.overwrite("artists", star.artists_dimension(staging))
    songs, artists = store.read("songs"), store.read("artists")
    fact, rejects = BatchTable(store, "songplays"), BatchTable(store, "songplays_rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        matched = star.match_plays(star.staging_events_from_log(batch), songs, artists)
        matched = matched.persist(StorageLevel.MEMORY_AND_DISK)
        ok = matched.where(F.col("start_time").isNotNull())
        fact.write(star.number_songplays(ok, start=batch_id * BATCH_ID_BASE), batch_id)
        rejects.write(matched.where(F.col("start_time").isNull()), batch_id)
        matched.unpersist()

    run_until_caught_up(stream_table(spark, log_path), handle, f"{out}/_checkpoint", mode="append")
    return fact.read().drop("batch_id")


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built continuously from the event stream."""
    return stream_fact(spark, _paths(data_dir, "listen_log"), tables.song_catalog(spark, data_dir),
                       fresh_location(spark, "stream_songplays"))


# -- keyed state, upserted ----------------------------------------------------------
def stream_upsert(spark: SparkSession, aggregated: DataFrame, keys: list, out: str,
                  name: str, compact_every: int = 50) -> DataFrame:
    """Run a streaming aggregation in update mode and upsert its changed rows."""
    table = UpsertTable(TableStore(spark, out), name, keys, compact_every)
    run_until_caught_up(aggregated, lambda df, bid: table.write(df, bid), f"{out}/_checkpoint_{name}")
    return table.current()


def window_counts(spark: SparkSession, log_path: str, out: str, plays_only: bool,
                  duration: str, slide: str | None) -> DataFrame:
    log = stream_table(spark, log_path).where(F.col("ts").isNotNull())
    log = log.where(_play()) if plays_only else log.where(F.col("userId") != "")
    t = epoch_ms_to_timestamp("ts")
    w = F.window(t, duration, slide) if slide else F.window(t, duration)
    agg = (log.groupBy(w.alias("w"), "userId").agg(F.count(F.lit(1)).alias("n"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "userId", "n"))
    return stream_upsert(spark, agg, ["window_start", "window_end", "userId"], out, "window_users")


def stream_plays_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and known listeners per one-minute event-time window."""
    pairs = window_counts(spark, _paths(data_dir, "listen_log"),
                          fresh_location(spark, "plays_per_minute"), True, "1 minute", None)
    return (pairs.groupBy("window_start", "window_end")
            .agg(F.sum("n").alias("n_plays"),
                 F.count(F.when(F.col("userId") != "", 1)).alias("n_users")))


def stream_active_users_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known users per one-hour window sliding every fifteen minutes."""
    pairs = window_counts(spark, _paths(data_dir, "listen_log"),
                          fresh_location(spark, "active_sliding"), False, "1 hour", "15 minutes")
    return (pairs.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_events")))


def session_state(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Session summaries from a state with one small row per session and played song."""
    play = _play()
    agg = (stream_table(spark, log_path).withColumn("played", F.when(play, F.col("song")))
           .groupBy("sessionId", "userId", "played")
           .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                F.count(F.lit(1)).alias("n_events"), F.count(F.when(play, 1)).alias("n_plays"),
                F.sum(F.when(play, F.col("length"))).alias("seconds")))
    state = stream_upsert(spark, agg, ["sessionId", "userId", "played"], out, "sessions")
    return state.groupBy("sessionId", "userId").agg(
        epoch_ms_to_timestamp(F.min("first")).alias("first_ts"), epoch_ms_to_timestamp(F.max("last")).alias("last_ts"),
        F.sum("n_events").alias("n_events"), F.sum("n_plays").alias("n_plays"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds_played"), F.count("played").alias("n_songs"))


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session summaries maintained while events stream in."""
    return session_state(spark, _paths(data_dir, "listen_log"), fresh_location(spark, "sessions"))


def user_state(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    log = stream_table(spark, log_path).withColumn("user_id", parse_int("userId"))
    agg = (log.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
           .groupBy("user_id")
           .agg(F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("s")))
    state = stream_upsert(spark, agg, ["user_id"], out, "users_state")
    return state.select("user_id", F.col("s.firstName").alias("first_name"),
                        F.col("s.lastName").alias("last_name"), F.col("s.gender").alias("gender"),
                        F.col("s.level").alias("level"), epoch_ms_to_timestamp("s.ts").alias("last_seen"))


def stream_user_level_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current level, upserted from the event stream."""
    return user_state(spark, _paths(data_dir, "listen_log"), fresh_location(spark, "user_state"))


# -- first arrivals -------------------------------------------------------------------
def first_arrivals(spark: SparkSession, stream: DataFrame, keys: list, columns: list,
                   out: str, name: str) -> DataFrame:
    """Emit, once, the first row in arrival order of each key (nulls equal).

    Rows arrive by micro-batch, then by file and position.  Spark's aggregation
    state keeps for each key when it was first and last seen.  Every micro-batch
    has one time, also when it is replayed, so a key is new if both are equal.
    ``columns`` include ``keys``.
    """
    emitted = BatchTable(TableStore(spark, out), name)
    firsts = (stream.withColumn("batch_time", F.current_timestamp()).groupBy(*(F.col(k).alias(f"key_{k}") for k in keys))
              .agg(F.min_by(F.struct(*columns), ORDER).alias("row"), F.min("batch_time").alias("first"), F.max("batch_time").alias("last"))
              .where(F.col("first") == F.col("last")).select("row.*"))
    run_until_caught_up(firsts, lambda batch, batch_id: emitted.write(batch, batch_id), f"{out}/_checkpoint_{name}")
    if not emitted.exists():
        return spark.createDataFrame([], stream.select(*columns).schema)
    return emitted.read().drop("batch_id")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with re-deliveries dropped, keeping each event's first arrival."""
    stream = stream_table(spark, _paths(data_dir, "listen_log"))
    return first_arrivals(spark, stream, ["userId", "sessionId", "itemInSession", "ts"],
                          LISTEN_LOG_COLUMNS, fresh_location(spark, "dedupe"), "events")


def stream_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known user once, with their first arriving event."""
    stream = stream_table(spark, _paths(data_dir, "listen_log")).where(F.col("userId") != "")
    firsts = first_arrivals(spark, stream, ["userId"], ["userId", "log_key", "ts", "page", "level"],
                            fresh_location(spark, "new_listeners"), "listeners")
    return firsts.select("userId", "log_key", "ts", "page", "level")


# -- raw lines and late events ----------------------------------------------------------
def stream_lines(spark: SparkSession, lines_path: str, paths: DataFrame, out: str) -> DataFrame:
    """Type raw event lines as they land; accepted rows and quarantined lines
    are appended per micro-batch."""
    mapping = json_load.event_mapping(paths)
    store = TableStore(spark, out)
    staged, quarantine = BatchTable(store, "staging_events"), BatchTable(store, "rejected_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = json_load.parse_event_lines(batch.drop(ORDER), mapping).persist(
            StorageLevel.MEMORY_AND_DISK)
        accepted, rejected = json_load.split_outcomes(parsed)
        staged.write(accepted, batch_id)
        quarantine.write(rejected, batch_id)
        parsed.unpersist()

    run_until_caught_up(stream_table(spark, lines_path), handle, f"{out}/_checkpoint", mode="append")
    return staged.read().drop("batch_id")


def stream_load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines loaded continuously with the batch load's typing."""
    return stream_lines(spark, _paths(data_dir, "log_lines"), tables.log_json_paths(spark, data_dir),
                        fresh_location(spark, "stream_lines"))


def quarantine_late(spark: SparkSession, log_path: str, out: str,
                    delay_ms: int = 86_400_000) -> DataFrame:
    """Pass events whose ts is within ``delay_ms`` of the latest event time in
    earlier log files; set older (and timeless) events aside.

    Log files are ordered by their keys, so it does not matter how many of
    them a micro-batch holds."""
    store = TableStore(spark, out)
    passed, late, marks = (BatchTable(store, "events"), BatchTable(store, "late_events"),
                           BatchTable(store, "event_time_marks"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop(ORDER).persist(StorageLevel.MEMORY_AND_DISK)
        marks.write(rows.groupBy("log_key").agg(F.max("ts").alias("max_ts")), batch_id)
        # One row per log file and batch.
        files = marks.before(batch_id + 1).groupBy("log_key").agg(F.max("max_ts").alias("max_ts"))
        earlier = Window.orderBy("log_key").rowsBetween(Window.unboundedPreceding, -1)
        seen = files.select(F.col("log_key").alias("seen_key"), F.max("max_ts").over(earlier).alias("seen"))
        known = rows.join(seen, F.col("log_key").eqNullSafe(F.col("seen_key")), "left")
        ok = F.col("ts").isNotNull() & (F.col("seen").isNull() | (F.col("ts") >= F.col("seen") - delay_ms))
        passed.write(known.where(ok).select(*rows.columns), batch_id)
        late.write(known.where(~ok).select(
            *rows.columns, F.when(F.col("ts").isNull(), "no_event_time").otherwise("late").alias("reason")), batch_id)
        rows.unpersist()

    run_until_caught_up(stream_table(spark, log_path), handle, f"{out}/_checkpoint", mode="append")
    return passed.read().drop("batch_id")


def stream_late_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events within a one-day event-time watermark; later ones quarantined."""
    return quarantine_late(spark, _paths(data_dir, "listen_log"), fresh_location(spark, "late"))


# -- expected final states as DuckDB SQL ---------------------------------------------
STREAM_PLAYS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(ts * 1000)) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, make_timestamp(ts * 1000)) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_users
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

STREAM_ACTIVE_USERS_SLIDING_SQL = """
WITH r AS (SELECT userId, ts FROM listen_log WHERE ts IS NOT NULL AND userId <> ''),
w AS (SELECT userId, ((ts // 900000) - k) * 900000 AS s FROM r, range(4) AS t(k))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end,
       count(DISTINCT userId) AS n_users, count(*) AS n_events
FROM w GROUP BY s"""
