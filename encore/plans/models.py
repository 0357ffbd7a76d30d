"""Models of listening behaviour: churn risk, song recommendations and
listener segments, trained and applied with Spark ML.

Per-user features are grouped aggregations over the activity log, so they
scale with users, not with a heavy user's events.  Models are saved to and
loaded from the output folder, so scoring always uses the stored model.
"""

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import parse_int
from encore.functions.timeparts import utc_date
from encore.operators.keys import with_dense_ids
from encore.session import fresh_location
from encore.sources import tables

DAY_MS = 86_400_000
ITEMS_IN_BLOCK = 16_384
CHURN_CUTOFF = datetime.datetime(2018, 12, 1)
FEATURE_PAGES = ["NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend",
                 "Roll Advert", "Error", "Help", "Settings", "Downgrade", "Submit Downgrade",
                 "Upgrade", "Submit Upgrade", "Logout", "Home", "About", "Cancel"]


def _epoch_ms(moment: datetime.datetime) -> int:
    return int((moment - datetime.datetime(1970, 1, 1)).total_seconds() * 1000)


def _name(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def user_features(rows: DataFrame, until_ms: int) -> DataFrame:
    """Behaviour features per user_id from ``rows`` (which must all be before
    ``until_ms``): activity volume, recency, tenure, level and page mix."""
    page = F.col("page")
    recent = F.col("ts") >= until_ms - 14 * DAY_MS
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("sessionId").alias("n_sessions"),
        F.count_distinct(utc_date("ts")).alias("n_days"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("registration").alias("registration"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        F.max_by((F.col("level") == "paid").cast("double"), "ts").alias("paid_now"),
        F.count(F.when(recent, 1)).alias("n_recent"),
        F.count(F.when(recent & (page == "NextSong"), 1)).alias("n_recent_plays"),
        *[F.count(F.when(page == p, 1)).alias(_name(p)) for p in FEATURE_PAGES])
    plays = F.col("n_nextsong") + 1.0
    return agg.select(
        "user_id",
        *[F.log1p(c).alias("log_" + c) for c in ["n_events", "n_sessions", "n_days", "n_recent",
                                                  "n_recent_plays"]],
        ((F.lit(until_ms) - F.col("last_ts")) / DAY_MS).alias("days_since_last"),
        ((F.col("last_ts") - F.col("first_ts")) / DAY_MS).alias("active_span_days"),
        F.coalesce((F.lit(until_ms) - F.col("registration")) / DAY_MS, F.lit(0.0)).alias("tenure_days"),
        "paid_share", "paid_now",
        (F.col("n_recent") / (F.col("n_events") + 1.0)).alias("recent_share"),
        *[(F.col(_name(p)) / plays).alias("rate_" + _name(p)[2:]) for p in FEATURE_PAGES
          if p != "NextSong"])


def _feature_columns(df: DataFrame) -> list:
    return [c for c in df.columns if c != "user_id"]


def churn_dataset(log: DataFrame, cutoff_ms: int) -> DataFrame:
    """(user_id, features..., label) for users active before the cutoff who had
    not cancelled by then; label 1 if they cancel at or after it."""
    rows = log.withColumn("user_id", parse_int("userId")).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    cancel = F.col("page") == "Cancellation Confirmation"
    before = rows.where(F.col("ts") < cutoff_ms)
    gone = before.where(cancel).select("user_id").distinct()
    later = rows.where((F.col("ts") >= cutoff_ms) & cancel).select("user_id").distinct() \
        .withColumn("label", F.lit(1.0))
    feats = user_features(before, cutoff_ms).join(gone, "user_id", "left_anti")
    return feats.join(later, "user_id", "left").fillna({"label": 0.0})


def fit_churn_model(train: DataFrame, path: str) -> None:
    """Fit a scaled logistic regression on ``train`` and save it to ``path``."""
    assembler = VectorAssembler(inputCols=_feature_columns(train.drop("label")),
                                outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                            elasticNetParam=0.0, maxIter=100)
    Pipeline(stages=[assembler, scaler, lr]).fit(train).write().overwrite().save(path)


def score_churn(data: DataFrame, path: str) -> DataFrame:
    """(user_id, churn_score) from the model stored at ``path``."""
    scored = PipelineModel.load(path).transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_score"))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk after 2018-12-01 per active user, from behaviour before it;
    fitted on users with an even id and applied to all."""
    data = churn_dataset(tables.listen_log(spark, data_dir), _epoch_ms(CHURN_CUTOFF)).checkpoint()
    path = fresh_location(spark, "churn_model")
    fit_churn_model(data.where(F.col("user_id") % 2 == 0), path)
    return score_churn(data.drop("label"), path)


# -- recommendations ---------------------------------------------------------------
def play_matrix(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user_id, item, plays) counts, and the (item, song, artist) catalogue of
    played pairs with dense item ids."""
    plays = log.where((F.col("page") == "NextSong") & F.col("song").isNotNull()
                      & F.col("artist").isNotNull()).withColumn("user_id", parse_int("userId")) \
        .where(F.col("user_id").isNotNull())
    items = with_dense_ids(plays.select("song", "artist").distinct().checkpoint(), "item", ["song", "artist"])
    counts = (plays.groupBy("user_id", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
              .join(items, ["song", "artist"]).select("user_id", F.col("item").cast("int"), "plays"))
    return counts, items


def _score_block(k: int):
    """Scores of a group of users for a block of items: those that reach the user's ``least``
    or, without one, the best ``k + n_played``, so that ``k`` unplayed ones are among them."""
    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_id": [], "item": [], "score": []})]
        v = np.stack(items["features"].to_list()) if len(items) and len(users) else None
        for start in range(0, len(users) if v is not None else 0, 512):
            part = users.iloc[start:start + 512]
            u = np.stack(part["features"].to_list())
            scores = u @ v.T
            least = part["least"].to_numpy(dtype=np.float32, na_value=np.nan, copy=True)
            unknown = np.flatnonzero(np.isnan(least))
            if len(unknown):
                asked = np.minimum(part["n_played"].to_numpy()[unknown] + k, len(v))
                least[unknown] = np.sort(scores[unknown], axis=1)[np.arange(len(unknown)), len(v) - asked]
            r, c = np.nonzero(scores >= (least - 1e-5 * np.abs(least) - 1e-7)[:, None])  # sums differ in the last digits
            exact = np.einsum("ij,ij->i", u[r].astype(float), v[c].astype(float)).astype(np.float32)
            found.append(pd.DataFrame({"user_id": part["user_id"].to_numpy()[r], "item": items["item"].to_numpy()[c], "score": exact}))
        return pd.concat(found[1:] or found)
    return score


def best_unplayed(users: DataFrame, items: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """(user_id, item, score, rank): each user's ``k`` unplayed items with the largest product of factors.

    Items are dealt into blocks by the length of their factors, longest first.  The
    first block gives each user a score to beat, and no item of a block can beat it
    if the lengths of the user's and the block's longest factors multiply to less."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    placed = (with_dense_ids(items.select(F.col("id").alias("item"), "features", (-length).alias("shortness")).checkpoint(), "place", ["shortness", "item"])
              .withColumn("block", F.floor(F.col("place") / ITEMS_IN_BLOCK).cast("int")).checkpoint())
    longest = placed.groupBy("block").agg(F.max(-F.col("shortness")).alias("longest"))
    n_blocks = max(1, longest.count())
    n_played = (counts.join(placed.select("item", "block"), "item").groupBy("user_id", "block").agg(F.count(F.lit(1)).alias("n_played"))).checkpoint()
    users = users.select(F.col("id").alias("user_id"), "features", length.alias("length")).checkpoint()
    n_users = users.count()
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item")

    def best(asked: DataFrame, blocks: DataFrame, together: int, n: int) -> DataFrame:
        chunks = max(1, math.ceil(n_users / together))
        asked = asked.join(n_played, ["user_id", "block"], "left").fillna(0, ["n_played"]).select(
            "user_id", "features", "least", "n_played", "block", F.pmod(F.xxhash64("user_id"), F.lit(chunks)).cast("int").alias("chunk"))
        blocks = blocks.select(F.col("block").alias("dealt"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("to_chunk"), "item", "features")
        key, item_key = ["block", "chunk"], ["dealt", "to_chunk"]
        scored = (asked.repartition(chunks * n, *key).groupBy(*key).cogroup(blocks.repartition(chunks * n, *item_key).groupBy(*item_key))
                  .applyInPandas(_score_block(k), "user_id int, item int, score float"))
        return scored.join(counts.select("user_id", "item"), ["user_id", "item"], "left_anti")

    def top(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = top(best(users.select("*", F.lit(0).alias("block"), F.lit(None).cast("float").alias("least")), placed.where("block = 0"), 4096, 1)).checkpoint()
    if n_blocks == 1:
        return first
    least = first.where(F.col("rank") == k).select("user_id", F.col("score").alias("least"))
    more = (users.join(least, "user_id", "left").crossJoin(F.broadcast(longest.where("block > 0")))  # one row per block
            .where(F.col("least").isNull() | (F.col("length") * F.col("longest") * 1.00001 >= F.col("least"))))
    return top(first.drop("rank").unionByName(best(more, placed.where("block > 0"), 32_768, n_blocks - 1)))


def recommend(counts: DataFrame, items: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Top ``k`` unplayed songs per user from implicit-feedback ALS."""
    model = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True,
                rank=16, maxIter=10, regParam=0.05, alpha=10.0, seed=seed,
                coldStartStrategy="drop").fit(counts)
    top = best_unplayed(model.userFactors, model.itemFactors, counts, k)
    return top.join(items, "item").select("user_id", F.col("rank").cast("int"), "song", "artist",
                                          F.col("score").cast("double"))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs per user that they have not played, from what all users play."""
    counts, items = play_matrix(tables.listen_log(spark, data_dir))
    return recommend(counts.checkpoint(), items.checkpoint())


# -- segments ------------------------------------------------------------------------
def habit_features(log: DataFrame) -> DataFrame:
    """Per user: plays, sessions, plays per session, paid share, average
    played length and the share of plays in each quarter of the UTC day."""
    rows = log.withColumn("user_id", parse_int("userId")).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    play = F.col("page") == "NextSong"
    hour = F.floor((F.col("ts") % DAY_MS) / 3_600_000)
    agg = rows.groupBy("user_id").agg(
        F.count(F.when(play, 1)).alias("n_plays"),
        F.count_distinct("sessionId").alias("n_sessions"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        F.avg(F.when(play, F.col("length"))).alias("avg_length"),
        *[F.count(F.when(play & (hour >= lo) & (hour < lo + 6), 1)).alias(f"plays_{lo:02d}h")
          for lo in (0, 6, 12, 18)])
    total = F.greatest(F.col("n_plays"), F.lit(1))
    return agg.select(
        "user_id", "n_plays", "n_sessions",
        (F.col("n_plays") / F.greatest(F.col("n_sessions"), F.lit(1))).alias("plays_per_session"),
        "paid_share", F.coalesce("avg_length", F.lit(0.0)).alias("avg_length"),
        *[(F.col(f"plays_{lo:02d}h") / total).alias(f"share_{lo:02d}h") for lo in (0, 6, 12, 18)])


def segment_users(features: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """KMeans segments over standardized habit features (counts log-scaled)."""
    prepared = features.withColumn("log_plays", F.log1p("n_plays")).withColumn(
        "log_sessions", F.log1p("n_sessions"))
    inputs = ["log_plays", "log_sessions", "plays_per_session", "paid_share", "avg_length",
              "share_00h", "share_06h", "share_12h", "share_18h"]
    spec = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50)])
    model = spec.fit(prepared)
    return model.transform(prepared).select("user_id", F.col("segment").cast("int"), *features.columns[1:])


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into segments of similar listening habits."""
    return segment_users(habit_features(tables.listen_log(spark, data_dir)).checkpoint())
