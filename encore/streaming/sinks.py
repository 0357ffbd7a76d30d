"""Streaming sources and idempotent micro-batch sinks.

Each micro-batch is written into its own ``batch_id`` partition with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it.  Together with the query checkpoint (source
offsets and operator state) every input row is reflected exactly once.
Upserted tables are read back as the latest row per key.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.store import TableStore

ORDER = "__arrival"


def stream_table(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Read a Parquet table as a stream, ``files_per_trigger`` files per
    micro-batch, oldest first, with an ``__arrival`` order column
    (file time, file path, row index) giving the table's row order."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    meta = F.col("_metadata")
    return stream.withColumn(ORDER, F.struct(meta.file_modification_time.alias("t"),
                                             meta.file_path.alias("f"), meta.row_index.alias("r")))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


class BatchTable:
    """A table written one micro-batch partition at a time."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition of the table's folder, whatever the number of earlier batches."""
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if not self.exists():
            self.store.overwrite(self.name, rows.limit(0), partition_by=["batch_id"])
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.store.current(self.name)))

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows of earlier batches only, so a replayed batch sees what it saw."""
        if not self.exists():
            return None
        return self.read().where(F.col("batch_id") < batch_id)


class UpsertTable(BatchTable):
    """A batch-partitioned table read as the latest row per key.

    Every ``compact_every`` micro-batches the rows of earlier batches are
    folded into one compacted version before the new batch is written, so
    reading the current state does not grow with the age of the stream.  The
    compacted rows carry the previous batch's id: once batch ``b`` runs,
    Spark never replays batch ``b - 1``, so no replay can overwrite them.
    """

    def __init__(self, store: TableStore, name: str, keys: list, compact_every: int = 50):
        super().__init__(store, name)
        self.keys, self.compact_every = keys, compact_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.compact_every == 0 and self.exists():
            earlier = self.before(batch_id)
            state = latest_per_key(earlier, self.keys).withColumn(
                "batch_id", F.lit(batch_id - 1).cast("long"))
            self.store.overwrite(self.name, state, partition_by=["batch_id"])
        super().write(df, batch_id)

    def current(self) -> DataFrame:
        return latest_per_key(self.read(), self.keys)


def latest_per_key(rows: DataFrame, keys: list) -> DataFrame:
    """The row of the latest batch for each key (upsert semantics)."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__s"))
    return latest.select(*keys, *[F.col("__s")[c].alias(c) for c in values])


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
