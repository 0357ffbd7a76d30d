"""Per-user views: latest level, level history, cancellations and the
upserted user-state table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import parse_int
from encore.functions.timeparts import epoch_ms_to_timestamp
from encore.operators.sequence import fill_forward, with_previous
from encore.plans import sqlparts as Q
from encore.session import fresh_location
from encore.sources import tables
from encore.sources.store import TableStore

DAY_MS = 86_400_000
# Width of the time buckets of per-user look-backs: a minute keeps even a user
# with a third of all events to a minute's worth of their rows per task.
LOOKBACK_BUCKET_MS = 60_000


def _with_user_id(log: DataFrame) -> DataFrame:
    return log.withColumn("user_id", parse_int("userId"))


def latest_level(log: DataFrame) -> DataFrame:
    """One row per user with the level, names and gender of their latest event.

    ``max`` of a struct orders by ts first, then level, first_name, last_name
    and gender, with nulls lowest: exactly the tie rule.  It is an ordinary
    aggregate, so a heavy user is combined map-side.
    """
    rows = _with_user_id(log).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    best = rows.groupBy("user_id").agg(
        F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("s"))
    return best.select(
        "user_id", F.col("s.firstName").alias("first_name"),
        F.col("s.lastName").alias("last_name"), F.col("s.gender").alias("gender"),
        F.col("s.level").alias("level"), epoch_ms_to_timestamp("s.ts").alias("last_seen"))


def user_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated users view: each user's level at their latest event."""
    return latest_level(tables.listen_log(spark, data_dir))


def level_history(log: DataFrame) -> DataFrame:
    """Validity intervals of each user's subscription level.

    Rows are first collapsed to distinct (user, ts, level) with counts, so the
    order (ts, level) has no ties.  The previous level is found by a bucketed
    look-back and each row is tagged with the start of its run.
    """
    rows = _with_user_id(log).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    points = rows.groupBy("user_id", "ts", "level").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("ts") / LOOKBACK_BUCKET_MS)
    points = with_previous(points, ["user_id"], ["ts", "level"], bucket,
                           F.struct("level"), "prev")
    starts = F.col("prev").isNull() | ~F.col("prev.level").eqNullSafe(F.col("level"))
    points = fill_forward(points, ["user_id"], ["ts", "level"], bucket,
                          F.when(starts, F.struct("ts", "level")), "run_start")
    runs = points.groupBy("user_id", "run_start").agg(F.sum("n").alias("n_events"))
    # Runs per user are bounded by the number of level changes, not by events.
    nxt = F.lead("run_start.ts").over(Window.partitionBy("user_id").orderBy("run_start"))
    return runs.select(
        "user_id", F.col("run_start.level").alias("level"),
        epoch_ms_to_timestamp("run_start.ts").alias("valid_from"),
        epoch_ms_to_timestamp(nxt).alias("valid_to"), F.col("n_events").cast("long"))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the periods spent on each subscription level."""
    return level_history(tables.listen_log(spark, data_dir))


def cancellations(log: DataFrame) -> DataFrame:
    """Users who cancelled: when, at which level, plays before, days registered."""
    rows = _with_user_id(log).where(F.col("user_id").isNotNull())
    cancel_rows = rows.where((F.col("page") == "Cancellation Confirmation")
                             & F.col("ts").isNotNull())
    first = cancel_rows.groupBy("user_id").agg(F.min("ts").alias("cancel_ts"))
    at_first = (cancel_rows.join(first, "user_id").where(F.col("ts") == F.col("cancel_ts"))
                .groupBy("user_id", "cancel_ts")
                .agg(F.max(F.struct("level", "registration")).alias("s")))
    plays = rows.where((F.col("page") == "NextSong") & F.col("ts").isNotNull()).select("user_id", "ts")
    before = (plays.join(first, "user_id").where(F.col("ts") < F.col("cancel_ts"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_plays_before")))
    days = F.floor((F.col("cancel_ts") - F.col("s.registration")) / DAY_MS).cast("long")
    return (at_first.join(before, "user_id", "left")
            .select("user_id", epoch_ms_to_timestamp("cancel_ts").alias("cancel_time"),
                    F.col("s.level").alias("level"),
                    F.coalesce("n_plays_before", F.lit(0)).cast("long").alias("n_plays_before"),
                    days.alias("days_registered")))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled, with when, at which level and how much they listened."""
    return cancellations(tables.listen_log(spark, data_dir))


# -- user state upsert ----------------------------------------------------------
def prior_user_state(prior: DataFrame) -> DataFrame:
    """Level per user at their latest row of an earlier fact load."""
    best = prior.groupBy("user_id").agg(
        F.max(F.struct("start_time", "songplay_id", "level")).alias("s"))
    return best.select("user_id", F.col("s.level").alias("level"),
                       F.col("s.start_time").alias("as_of"), F.lit("prior").alias("source"))


def log_user_state(log: DataFrame) -> DataFrame:
    return latest_level(log).select("user_id", "level", F.col("last_seen").alias("as_of"),
                                    F.lit("log").alias("source"))


STATE_COLUMNS = ["user_id", "level", "as_of", "source"]


def state_view(state_rows: DataFrame) -> DataFrame:
    """Current state: the most recently written row of each user."""
    latest = state_rows.groupBy("user_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS[1:]), "batch").alias("s"))
    return latest.select("user_id", "s.level", "s.as_of", "s.source")


def state_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` that win over the current state: users not yet
    present, or with a later as_of, or with an equal one unless they come from
    the older source."""
    cur = current.select(*[F.col(c).alias("cur_" + c) for c in STATE_COLUMNS])
    joined = incoming.join(cur, incoming["user_id"] == cur["cur_user_id"], "left")
    wins = (F.col("cur_user_id").isNull() | (F.col("as_of") > F.col("cur_as_of"))
            | ((F.col("as_of") == F.col("cur_as_of")) & (F.col("source") != "prior")))
    differs = F.col("cur_user_id").isNull() | ~(
        F.col("level").eqNullSafe(F.col("cur_level"))
        & F.col("as_of").eqNullSafe(F.col("cur_as_of"))
        & F.col("source").eqNullSafe(F.col("cur_source")))
    return joined.where(wins & differs).select(*STATE_COLUMNS)


def upsert_user_state(store: TableStore, name: str, incoming: DataFrame) -> int:
    """Append only the winning, changed rows of ``incoming`` to the state table
    ``name`` as a new batch; returns the number of rows written."""
    if store.exists(name):
        rows = store.read(name)
        batch = (rows.agg(F.max("batch")).first()[0] or 0) + 1
        changes = state_changes(state_view(rows), incoming).checkpoint()
    else:
        batch, changes = 0, incoming.checkpoint()
    n = changes.count()
    if n or not store.exists(name):
        store.append(name, changes.withColumn("batch", F.lit(batch).cast("long")))
    return n


def merge_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the user-state table from the earlier fact load, then upsert the
    newer event log into it; returns the current state."""
    store = TableStore(spark, fresh_location(spark, "users_state"))
    upsert_user_state(store, "users_state", prior_user_state(tables.prior_songplays(spark, data_dir)))
    upsert_user_state(store, "users_state", log_user_state(tables.listen_log(spark, data_dir)))
    return state_view(store.read("users_state"))


# -- expected results as DuckDB SQL -------------------------------------------
USER_LATEST_LEVEL_SQL = f"""
WITH r AS (
  SELECT {Q.USER_ID} AS user_id, firstName, lastName, gender, level, ts FROM listen_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
            firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM r WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(ts * 1000) AS last_seen
FROM ranked WHERE rn = 1"""

USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (
  SELECT {Q.USER_ID} AS user_id, ts, level FROM listen_log),
o AS (
  SELECT user_id, ts, level,
         lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev_level
  FROM r WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev_level IS NULL OR prev_level <> level THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts, level
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o),
runs AS (
  SELECT user_id, run, min(level) AS level, min(ts) AS valid_from, count(*) AS n_events
  FROM s GROUP BY 1, 2)
SELECT user_id, level, make_timestamp(valid_from * 1000) AS valid_from,
       make_timestamp(lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) * 1000) AS valid_to,
       n_events
FROM runs"""

CHURNED_USERS_SQL = f"""
WITH r AS (SELECT *, {Q.USER_ID} AS user_id FROM listen_log),
c AS (SELECT * FROM r WHERE user_id IS NOT NULL AND page = 'Cancellation Confirmation'
      AND ts IS NOT NULL),
f AS (SELECT user_id, min(ts) AS cancel_ts FROM c GROUP BY 1),
lv AS (SELECT c.user_id, max(c.level) AS level FROM c JOIN f ON c.user_id = f.user_id
       AND c.ts = f.cancel_ts GROUP BY 1),
reg AS (SELECT c.user_id, max(c.registration) AS registration FROM c
        JOIN f ON c.user_id = f.user_id AND c.ts = f.cancel_ts
        JOIN lv ON c.user_id = lv.user_id AND c.level = lv.level GROUP BY 1),
p AS (SELECT r.user_id, count(*) AS n FROM r JOIN f ON r.user_id = f.user_id
      WHERE r.page = 'NextSong' AND r.ts IS NOT NULL AND r.ts < f.cancel_ts GROUP BY 1)
SELECT f.user_id, make_timestamp(f.cancel_ts * 1000) AS cancel_time, lv.level,
       coalesce(p.n, 0) AS n_plays_before,
       CAST(floor((f.cancel_ts - reg.registration) / 86400000) AS BIGINT) AS days_registered
FROM f JOIN lv USING (user_id) LEFT JOIN reg USING (user_id) LEFT JOIN p USING (user_id)"""

MERGE_LATEST_USERS_SQL = f"""
WITH old AS (
  SELECT user_id, level, start_time AS as_of, 'prior' AS source FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, songplay_id DESC) rn
    FROM prior_songplays) WHERE rn = 1),
new AS (
  SELECT user_id, level, make_timestamp(ts * 1000) AS as_of, 'log' AS source FROM (
    SELECT {Q.USER_ID} AS user_id, level, ts, row_number() OVER (
      PARTITION BY {Q.USER_ID} ORDER BY ts DESC, level DESC NULLS LAST, firstName DESC NULLS LAST,
      lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
    FROM listen_log WHERE {Q.USER_ID} IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1)
SELECT coalesce(n.user_id, o.user_id) AS user_id,
       CASE WHEN n.user_id IS NOT NULL AND (o.user_id IS NULL OR n.as_of >= o.as_of) THEN n.level ELSE o.level END AS level,
       CASE WHEN n.user_id IS NOT NULL AND (o.user_id IS NULL OR n.as_of >= o.as_of) THEN n.as_of ELSE o.as_of END AS as_of,
       CASE WHEN n.user_id IS NOT NULL AND (o.user_id IS NULL OR n.as_of >= o.as_of) THEN n.source ELSE o.source END AS source
FROM new n FULL OUTER JOIN old o ON n.user_id = o.user_id"""
