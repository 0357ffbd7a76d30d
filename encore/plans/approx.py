"""Approximate listening statistics with bounded error and small state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import utc_date
from encore.operators.sketches import heavy_hitters
from encore.sources import tables

# Relative standard deviation of the HyperLogLog++ distinct counts; three
# deviations stay well inside a 5% error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters of the heavy-hitter summary: count error at most N / (k + 1).
HEAVY_HITTER_COUNTERS = 2_000


def _play():
    return F.col("page") == "NextSong"


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known listeners per UTC day."""
    log = tables.listen_log(spark, data_dir).where(F.col("ts").isNotNull() & (F.col("userId") != ""))
    return (log.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("userId", DISTINCT_RSD).alias("n_users_est")))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known listeners per artist over the whole log."""
    plays = tables.listen_log(spark, data_dir).where(
        _play() & F.col("artist").isNotNull() & (F.col("userId") != ""))
    return (plays.groupBy("artist")
            .agg(F.approx_count_distinct("userId", DISTINCT_RSD).alias("n_listeners_est")))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of played length per level, from a
    mergeable quantile summary."""
    plays = tables.listen_log(spark, data_dir).where(_play() & F.col("length").isNotNull())
    qs = F.percentile_approx("length", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return (plays.groupBy("level").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
            .select("level", "n", *[F.col("q")[i].alias(name) for i, name in
                                    enumerate(["q25", "q50", "q75", "q99"])]))


def top_pairs(plays: DataFrame, k: int = 100, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """The ``k`` (song, artist) pairs with the largest heavy-hitter estimates."""
    found = heavy_hitters(plays.select("song", "artist"), ["song", "artist"], counters)
    return (found.orderBy(F.col("n_est").desc(), "song", "artist").limit(k)
            .select("song", "artist", F.col("n_est").alias("n_plays_est")))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most played (song, artist) pairs, with bounded counting error."""
    plays = tables.listen_log(spark, data_dir).where(
        _play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    return top_pairs(plays)
