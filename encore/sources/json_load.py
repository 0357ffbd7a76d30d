"""Loaders of raw JSON events and song files into the typed staging tables.

Everything runs JVM-side.  Event lines are read once by Spark's JSON parser
into one text field per mapped key; song files are parsed into Spark's
VARIANT type, which keeps each value's JSON kind so that a string where a
number belongs can be rejected.  Keys match case-sensitively, and each input
either becomes one typed row or is set aside with a reason.  Reasons, in priority order:

``blank``           empty or white-space-only input
``invalid_json``    not JSON, or a single value that is not an object
``several_values``  more than one JSON value (e.g. two objects on one line)
``bad_value``       a value that does not convert to its column, or overflows
``too_long``        (events only) a string over 256 UTF-8 bytes
"""

import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import exceeds_bytes, parse_int, truncate_utf8
from encore.schemas import STAGING_SONGS, STRING_LIMIT_BYTES

REASONS = ["blank", "invalid_json", "several_values", "bad_value", "too_long"]
_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "double": T.DoubleType()}
_INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_BROKEN = "__not_json"  # holds the text of a line that is not valid JSON
_KEY_PATH = re.compile(r"^\$(?:\['([^'\]]+)'\]|\.([A-Za-z_][A-Za-z0-9_]*))$")


# -- structure ------------------------------------------------------------------
def _structure_reason(text: Column) -> Column:
    """Reason a text is not exactly one JSON object, or null if it is one.

    ``[`` + text + ``,0]`` is an array with one element more than the text has
    values.  It is shorter if the text closes the array itself, as a stray
    bracket after the object does.  Values written back to back (``{..}{..}``)
    are recognized by putting a comma between them.  The array functions
    forgive quotes and control characters that JSON forbids; the parsers of the
    values do not.
    """
    wrapped = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    separated = F.json_array_length(F.concat(
        F.lit("["), F.regexp_replace(text, r"\}\s*\{", "},{"), F.lit(",0]")))
    return (F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit("blank"))
            .when(wrapped > 2, F.lit("several_values"))
            .when(wrapped.isNull() & (F.coalesce(separated, F.lit(0)) > 2), F.lit("several_values"))
            .when(wrapped.isNull() | (wrapped < 2) | ~text.rlike(r"^[ \t\r\n]*\{"), F.lit("invalid_json")))


def _field_columns(parsed: Column, key: str, i: int) -> list:
    """Columns k{i} (JSON kind; null when absent, 'VOID' for JSON null),
    t{i} (text) and n{i} (variant value) of a top-level key.  They are
    materialized once, so the checks below reuse them instead of re-reading
    the variant."""
    path = "$['" + key.replace("'", "\\'") + "']"
    value = F.variant_get(parsed, path, "variant")
    return [F.schema_of_variant(value).alias(f"k{i}"),
            F.try_variant_get(parsed, path, "string").alias(f"t{i}"),
            value.alias(f"n{i}")]


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _blank_text(kind: Column, text: Column) -> Column:
    return (kind == "STRING") & F.trim(text).rlike(r"^\s*$")


def _convert(i: int, type_name: str, lenient: bool) -> tuple[Column, Column]:
    """(typed value, bad flag) of field ``i``.  ``lenient`` accepts numeric
    text for numeric columns and any scalar for string columns (event load);
    otherwise the JSON kind must match the column (song load)."""
    kind, text, value = F.col(f"k{i}"), F.col(f"t{i}"), F.col(f"n{i}")
    if type_name == "string":
        ok = (~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")) if lenient else (kind == "STRING")
        return F.when(~_absent(kind) & ok, text), ~_absent(kind) & ~ok
    blank = _blank_text(kind, text) if lenient else F.lit(False)
    if type_name in ("int", "bigint"):
        typed = F.when(kind.rlike(_INTEGER_KIND), F.try_variant_get(value, "$", type_name))
        if lenient:
            typed = typed.when((kind == "STRING") & ~blank, parse_int(text, type_name))
    elif type_name == "double":
        raw = F.when(kind.rlike(_NUMBER_KIND), F.try_variant_get(value, "$", "double"))
        if lenient:
            raw = raw.when((kind == "STRING") & ~blank & text.rlike(_NUMBER_TEXT),
                           F.trim(text).try_cast("double"))
        typed = F.when(~F.isnan(raw) & (F.abs(raw) != float("inf")), raw)
    else:
        raise ValueError(f"unsupported column type {type_name!r}")
    return typed, ~_absent(kind) & ~blank & typed.isNull()


def _first_reason(conditions: list) -> Column:
    out = None
    for cond, reason in conditions:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


# -- events ---------------------------------------------------------------------
def event_mapping(paths: DataFrame, expected_columns: int = 18) -> list:
    """The (key, column, type) list of the path table, in position order.

    The path table is a small fixed configuration; its size is checked before
    it is read on the driver.
    """
    n = paths.count()
    if n != expected_columns:
        raise ValueError(f"the path table lists {n} columns, expected {expected_columns}")
    rows = paths.orderBy("position").select("json_path", "column_name", "column_type").collect()
    mapping = []
    for r in rows:
        m = _KEY_PATH.match(r["json_path"].strip())
        if not m:
            raise ValueError(f"unsupported JSON path {r['json_path']!r}")
        if r["column_type"] not in _TYPES:
            raise ValueError(f"unsupported column type {r['column_type']!r}")
        mapping.append((m.group(1) or m.group(2), r["column_name"], r["column_type"]))
    return mapping


def _text_convert(text: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, bad flag) of a field read as JSON text: the string's
    content for a JSON string, the literal for any other value.  Blank text
    is null for numeric columns."""
    if type_name == "string":
        return text, F.lit(False)
    blank = text.rlike(r"^\s*$")
    if type_name in ("int", "bigint"):
        typed = F.when(~blank, parse_int(text, type_name))
    else:
        raw = F.when(~blank & text.rlike(_NUMBER_TEXT), F.trim(text).try_cast("double"))
        typed = F.when(~F.isnan(raw) & (F.abs(raw) != float("inf")), raw)
    return typed, text.isNotNull() & ~blank & typed.isNull()


def _spread(df: DataFrame) -> DataFrame:
    """Spread CPU-bound parsing over all cores when the input arrives in fewer
    splits than the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def parse_event_lines(lines: DataFrame, mapping: list, cut_strings: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """(file_key, line_no, typed columns..., reason, line); reason is null
    for accepted lines.  With ``cut_strings``, strings over the byte limit are
    cut instead of rejected; ``keep`` names further columns to carry along.

    Each line is read once by Spark's JSON parser into one text field per
    mapped key (keys match case-sensitively; absent keys and JSON null give
    null), then converted with strict patterns.
    """
    keys = T.StructType([T.StructField(key, T.StringType(), True) for key, _, _ in mapping]
                        + [T.StructField(_BROKEN, T.StringType(), True)])
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _BROKEN}
    fields = _spread(lines).select("file_key", "line_no", "line", *keep,
                                   F.from_json("line", keys, strict).alias("__j"))
    cols, bad, long_ = [], [], []
    for i, (key, column, type_name) in enumerate(mapping):
        typed, is_bad = _text_convert(F.col("__j")[key], type_name)
        if cut_strings and type_name == "string":
            typed = truncate_utf8(typed, STRING_LIMIT_BYTES)
        cols.append(typed.cast(_TYPES[type_name]).alias(column))
        bad.append(is_bad)
        if type_name == "string":
            long_.append(F.coalesce(exceeds_bytes(typed), F.lit(False)))
    checked = fields.select("file_key", "line_no", "line", *keep,
                            _structure_reason(F.col("line")).alias("__shape"), *cols,
                            F.col("__j")[_BROKEN].isNotNull().alias("__broken"),
                            F.array_contains(F.array(*bad), True).alias("__bad"),
                            F.array_contains(F.array(*long_), True).alias("__long"))
    reason = F.coalesce("__shape", _first_reason([(F.col("__broken"), "invalid_json"), (F.col("__bad"), "bad_value"),
                                                  (F.col("__long"), "too_long")]))
    return checked.select("file_key", "line_no", *keep, *[c for _, c, _ in mapping],
                          reason.alias("reason"), "line")


def split_outcomes(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without reason/line, rejected (file_key, line_no, reason, line)).

    Persist ``parsed`` first when both outputs are used: they then read it
    once, and the optimizer cannot copy the parsing into each filter.
    """
    accepted = parsed.where(F.col("reason").isNull()).drop("reason", "line")
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_key", "line_no", "reason", "line")
    return accepted, rejected


def load_events(lines: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed staging_events rows, rejected lines, the persisted parse to
    unpersist once both are written) from raw event lines."""
    parsed = parse_event_lines(lines, event_mapping(paths)).persist(StorageLevel.MEMORY_AND_DISK)
    return (*split_outcomes(parsed), parsed)


def _keep_last_of_repeated_keys(df: DataFrame) -> None:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def single_objects(df: DataFrame, text: str) -> DataFrame:
    """The rows whose ``text`` is exactly one JSON object, with the object as VARIANT column ``parsed``."""
    _keep_last_of_repeated_keys(df)
    whole = _spread(df).where(_structure_reason(F.col(text)).isNull())
    return whole.withColumn("parsed", F.try_parse_json(text)).where(F.col("parsed").isNotNull())


# -- songs ----------------------------------------------------------------------
def parse_song_files(files: DataFrame) -> DataFrame:
    """(file_key, typed staging_songs columns..., reason, body).  Keys match
    columns by name, and the last of repeated keys counts; numbers must be JSON
    numbers and strings JSON strings."""
    _keep_last_of_repeated_keys(files)
    staged = _spread(files).select("file_key", "body", F.try_parse_json(F.col("body")).alias("__v"))
    fields = staged.select("file_key", "body", "__v", *[
        c for i, f in enumerate(STAGING_SONGS.fields) for c in _field_columns(F.col("__v"), f.name, i)])
    cols, bad = [], []
    for i, field in enumerate(STAGING_SONGS.fields):
        type_name = field.dataType.simpleString()
        typed, is_bad = _convert(i, type_name, lenient=False)
        if type_name == "string":
            typed = truncate_utf8(typed, STRING_LIMIT_BYTES)
        cols.append(typed.cast(field.dataType).alias(field.name))
        bad.append(is_bad.alias(f"b{i}"))
    checked = fields.select("file_key", "body", "__v",
                            _structure_reason(F.col("body")).alias("__shape"),
                            *cols, *bad)
    any_bad = F.array_contains(F.array(*[F.col(f"b{i}") for i in range(len(cols))]), True)
    reason = F.coalesce("__shape", F.when(F.col("__v").isNull(), F.lit("invalid_json")),
                        F.when(any_bad, F.lit("bad_value")))
    return checked.select("file_key", *[f.name for f in STAGING_SONGS.fields],
                          reason.alias("reason"), "body")


def load_songs(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed staging_songs rows, rejected files, the persisted parse to
    unpersist once both are written) from raw song files."""
    parsed = parse_song_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = parsed.where(F.col("reason").isNull()).drop("reason", "body")
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_key", "reason", "body")
    return accepted, rejected, parsed


# -- raw files ------------------------------------------------------------------
def _key_prefix(spark: SparkSession, prefix: str) -> str:
    """Qualified URI of the folder holding ``prefix``; object keys are relative to it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(prefix.rstrip("/"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).getParent().toString().rstrip("/") + "/"


def _files(spark: SparkSession, prefix: str, glob: str) -> DataFrame:
    parent = _key_prefix(spark, prefix)
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .text(prefix, wholetext=True))
    path = F.col("_metadata.file_path")
    key = F.when(path.startswith(parent), F.substr(path, F.lit(len(parent) + 1))).otherwise(path)
    return raw.select(key.alias("file_key"), F.col("value").alias("body"))


def read_log_files(spark: SparkSession, prefix: str, glob: str = "*.json") -> DataFrame:
    """Raw event lines (file_key, line_no, line) of every file under ``prefix``,
    at any depth.

    Files are read line by line, so a large file is split over many tasks.
    Within one file block Spark numbers rows consecutively
    (``monotonically_increasing_id``), so a line's number is the count of lines
    in the file's earlier blocks plus its position in its block.  The
    per-block counts are a small table, one row per block; the lines
    themselves are never shuffled.
    """
    parent = _key_prefix(spark, prefix)
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .text(prefix))
    path = F.col("_metadata.file_path")
    key = F.when(path.startswith(parent), F.substr(path, F.lit(len(parent) + 1))).otherwise(path)
    rows = raw.select(key.alias("file_key"), F.col("_metadata.file_block_start").alias("__blk"),
                      F.monotonically_increasing_id().alias("__id"), F.col("value").alias("line"))
    blocks = rows.groupBy("file_key", "__blk").agg(F.count(F.lit(1)).alias("__n"),
                                                   F.min("__id").alias("__first"))
    earlier = Window.partitionBy("file_key").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_key", "__blk", "__first",
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    line_no = F.col("__before") + F.col("__id") - F.col("__first") + 1
    return rows.join(blocks, ["file_key", "__blk"]).select(
        "file_key", line_no.cast("int").alias("line_no"), "line")


def read_song_files(spark: SparkSession, prefix: str, glob: str = "*.json") -> DataFrame:
    """Raw song files (file_key, body), one row per file, at any depth."""
    return _files(spark, prefix, glob)
