"""Merge the many small files that daily loads leave in a partitioned table into few large ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.keys import with_dense_ids
from encore.plans import sqlparts as Q
from encore.plans import star
from encore.session import fresh_location
from encore.sources import tables
from encore.sources.store import TableStore

LARGEST = 128 << 20  # bytes; a partition up to this size gets one file
MONTH = ["year", "month"]


def partition_files(store: TableStore, name: str, partition_by: list) -> DataFrame:
    """Per partition: its rows, the files that hold them, and the bytes of these."""
    files = (store.read(name).groupBy(*partition_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
             .agg(F.count(F.lit(1)).alias("n_rows")))
    return files.groupBy(*partition_by).agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("size"))


def compact(store: TableStore, name: str, partition_by: list, order: list, largest: int = LARGEST) -> int:
    """Rewrite the partitions that have too many files; each new file is sorted by ``order``.

    A partition of at most ``largest`` bytes gets one file, a larger one files of
    half to all of that size.  The new files take the place of the old ones in
    one step.  Returns how many partitions were rewritten; a second call
    rewrites none."""
    wanted = F.ceil(F.col("size") / largest)
    allowed = F.when(wanted <= 1, 1).otherwise(F.floor(2 * F.col("size") / largest))
    before = Window.orderBy(*partition_by).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    crowded = (partition_files(store, name, partition_by).withColumn("wanted", wanted).where(F.col("n_files") > allowed)
               .withColumn("earlier", F.coalesce(F.sum("wanted").over(before), F.lit(0))).checkpoint())
    total = crowded.agg(F.sum("wanted").alias("files"), F.count(F.lit(1)).alias("partitions")).first()
    if not total["partitions"]:
        return 0
    columns = store.read(name).columns
    # One row per partition: sent to the rows, which a join by partition would gather in one task for each.
    rows = with_dense_ids(store.read(name).join(F.broadcast(crowded.select(*partition_by)), partition_by, "left_semi"), "place", [*partition_by, *order])
    first = rows.groupBy(*partition_by).agg(F.min("place").alias("first"))
    file = F.col("earlier") + F.floor((F.col("place") - F.col("first")) * F.col("wanted") / F.col("n_rows"))
    dealt = (rows.join(F.broadcast(crowded.join(F.broadcast(first), partition_by)), partition_by).select(*columns, file.cast("int").alias("__file"))
             .repartitionById(total["files"], F.col("__file")).sortWithinPartitions(*partition_by, *order).select(*columns))
    store.replace_partitions(name, dealt, partition_by)
    compact(store, name, partition_by, order, largest)  # merged rows take less space, so fewer files may do
    return total["partitions"]


def store_by_log_file(store: TableStore, log: DataFrame, songs_staging: DataFrame) -> None:
    """The fact by month of play, with separate files for each log file, as one append after the other leaves it."""
    matched = star.match_plays(star.staging_events_from_log(log, keep=["log_key"]), star.songs_dimension(songs_staging),
                               star.artists_dimension(songs_staging), keep=["log_key"])
    fact = with_dense_ids(matched.where(F.col("start_time").isNotNull()).checkpoint(), "songplay_id", [*star.FACT_ORDER, "log_key"])
    files = with_dense_ids(log.select("log_key").distinct(), "file", ["log_key"]).checkpoint()
    parts = (fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time")).join(F.broadcast(files), "log_key")
             .repartitionById(max(files.count(), 1), F.col("file").cast("int"))
             .select("songplay_id", *star.FACT_ORDER, *MONTH))
    store.overwrite("songplays_by_month", parts, partition_by=MONTH)


def compact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact's months with their rows and their files before and after compaction."""
    store = TableStore(spark, fresh_location(spark, "compaction"))
    store_by_log_file(store, tables.listen_log(spark, data_dir), star.staging_songs_from_catalog(tables.song_catalog(spark, data_dir)))
    before = partition_files(store, "songplays_by_month", MONTH).select(*MONTH, F.col("n_files").alias("n_files_before")).checkpoint()
    compact(store, "songplays_by_month", MONTH, ["start_time", "songplay_id"])
    after = partition_files(store, "songplays_by_month", MONTH)
    return after.join(before, MONTH).select(*MONTH, "n_rows", "n_files_before", F.col("n_files").alias("n_files_after"))


# -- expected results as DuckDB SQL: months of at most 128 MB -------------------
COMPACT_SONGPLAYS_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS) + f"""
, plays AS (SELECT *, {Q.USER_ID} AS user_id, {Q.START_TIME} AS start_time FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS n_rows,
       count(DISTINCT log_key) AS n_files_before, CAST(1 AS BIGINT) AS n_files_after
FROM plays e JOIN songs s ON e.song = s.title JOIN artists a ON e.artist = a.name
WHERE e.user_id IS NOT NULL GROUP BY 1, 2"""
