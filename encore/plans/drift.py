"""What raw log lines really carry, against the path table: a warning before a format change loses data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources import json_load, tables


def key_inventory(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """(json_key, value_type, is_mapped, n_lines, first_file) over the lines that hold exactly one JSON object.

    Only top-level keys count, and the last of repeated ones.  A mapped key that
    some lines lack also has a row of type ``absent``, so its counts add up to
    the number of lines read."""
    mapped = [key for key, _, _ in json_load.event_mapping(paths)]
    objects = json_load.single_objects(lines.select("file_key", "line"), "line")

    kind = F.schema_of_variant("value")
    value_type = (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                  .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
    present = (objects.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("parsed").outer()))
               .select("file_key", F.col("key").alias("json_key"), value_type.alias("value_type")))
    lacking = F.filter(F.array(*(F.when(F.variant_get("parsed", f"$['{key}']", "variant").isNull(), key) for key in mapped)),
                       lambda key: key.isNotNull())
    absent = objects.select("file_key", F.explode(lacking).alias("json_key"), F.lit("absent").alias("value_type"))
    return (present.unionByName(absent).groupBy("json_key", "value_type")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("file_key").alias("first_file"))
            .select("json_key", "value_type", F.col("json_key").isin(mapped).alias("is_mapped"), "n_lines", "first_file"))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types of all raw log lines, with the mapped keys that lines lack."""
    return key_inventory(tables.log_lines(spark, data_dir), tables.log_json_paths(spark, data_dir))
