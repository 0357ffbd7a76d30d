"""Events won back from rejected log lines: several on one line, or with strings over the byte limit."""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import jobs
from encore.session import fresh_location
from encore.sources import json_load, tables
from encore.sources.store import TableStore

_SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers stay text: only the ends of the values matter here.
_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)


def json_values(line: str | None) -> list[str] | None:
    """The texts of a line's JSON values, or None if it holds none or anything else beside white space."""
    line = line or ""
    values, at = [], _SPACE.match(line).end()
    while at < len(line):
        try:
            _, end = _DECODER.raw_decode(line, at)
        except (ValueError, RecursionError):
            return None
        values.append(line[at:end])
        at = _SPACE.match(line, end).end()
    return values or None


def _split(lines: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in lines:
        yield series.map(json_values)


def parse_rejected(rejected: DataFrame, paths: DataFrame) -> DataFrame:
    """(file_key, line_no, value_no, typed columns..., reason, line) per JSON value on rejected lines.

    ``reason`` is null for events won back, and ``line`` is the value's text.  A
    line that can't be taken apart is one row with value_no null and its
    old reason."""
    split = F.pandas_udf(_split, "array<string>")
    parts = rejected.select("file_key", "line_no", F.col("reason").alias("old_reason"), F.col("line").alias("whole"),
                            split("line").alias("values"))
    values = parts.select("file_key", "line_no", "old_reason", "whole", F.posexplode_outer("values").alias("at", "line"))
    parsed = json_load.parse_event_lines(values, json_load.event_mapping(paths), cut_strings=True, keep=["at", "old_reason", "whole"])
    intact = F.col("at").isNull()
    return (parsed.withColumns({"reason": F.when(intact, F.col("old_reason")).otherwise(F.col("reason")),
                                "line": F.when(intact, F.col("whole")).otherwise(F.col("line")),
                                "at": F.col("at") + 1})
            .withColumnRenamed("at", "value_no").drop("old_reason", "whole"))


def recover(store: TableStore, paths: DataFrame) -> DataFrame:
    """Move what can be won back from the stored ``rejected_lines`` to ``staging_events``, in one step.

    Values that still break a rule stay in the quarantine on their own, with
    their reason, so a second run finds nothing more.  Returns the recovered
    rows, with each one's place on its line as value_no."""
    parsed = parse_rejected(store.read("rejected_lines"), paths).checkpoint()
    found = parsed.where(F.col("reason").isNull()).drop("reason", "line")
    left = parsed.where(F.col("reason").isNotNull()).select("file_key", "line_no", "reason", "line")
    store.show(replaced={"rejected_lines": store.stage("rejected_lines", left)},
               added={"staging_events": store.stage("staging_events", found.drop("value_no"))})
    return found


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines loaded, then the events recovered from those that the load rejected."""
    store = TableStore(spark, fresh_location(spark, "recovery"))
    paths = tables.log_json_paths(spark, data_dir)
    store.show(jobs.stage_events(store, tables.log_lines(spark, data_dir), paths))
    return recover(store, paths)
