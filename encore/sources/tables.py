"""Readers of the input tables.

Each input is one Parquet dataset named ``<name>.parquet`` under a data folder.
The readers only select; Catalyst prunes columns and pushes filters into the
scan.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app events, one row per event, keys named as in the raw JSON."""
    return read_table(spark, data_dir, "listen_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed song records, one row per song file of the catalogue."""
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event log lines: (file_key, line_no, line)."""
    return read_table(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files: (file_key, body)."""
    return read_table(spark, data_dir, "song_files")


def log_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-to-column mapping of the event load."""
    return read_table(spark, data_dir, "log_json_paths")


def prior_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of an earlier load."""
    return read_table(spark, data_dir, "prior_songplays")
