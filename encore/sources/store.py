"""A folder of Parquet tables that change together, in one step.

``<root>/_tables/`` holds a numbered series of small JSON files.  The newest
complete one names the folders that make up every table, so writing it replaces
or extends any number of tables at once: readers see either all old or all new
tables, whenever a job stops.  Data is written to new folders first, which
nobody reads until they are named; rows that are already stored are never
written again by an append.  Nothing is deleted, so readers of earlier states
can finish.  One job at a time may write to a store.
"""

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"
_SCHEMA = "_SCHEMA"
_VERSION = "__version"  # folder names are __version=..., which Spark reads as a column that is then dropped


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _touch(self, path: str, text: str = "") -> None:
        p, fs = self._path(path)
        out = fs.create(p, True)
        if text:
            out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    # -- what the tables are made of ---------------------------------------------
    def _state(self) -> tuple[int, dict]:
        """The number of the newest complete state and its tables: name to schema and parts."""
        p, fs = self._path(f"{self.root}/_tables")
        names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
        for name in (n for n in names if n.endswith(".json")):
            try:
                return int(name.removesuffix(".json")), json.loads(self._read_text(f"{self.root}/_tables/{name}"))
            except ValueError:  # a writer stopped before the end of the file
                continue
        return 0, {}

    def _write_state(self, tables: dict) -> None:
        p, fs = self._path(f"{self.root}/_tables")
        numbers = [int(s.getPath().getName().removesuffix(".json")) for s in fs.listStatus(p)
                   if s.getPath().getName().endswith(".json")] if fs.exists(p) else []
        self._touch(f"{self.root}/_tables/{max(numbers, default=0) + 1:012d}.json", json.dumps(tables))

    def current(self, name: str) -> str | None:
        """The first folder of a table, or None if the table is absent or dropped."""
        table = self._state()[1].get(name)
        return table and f"{self.root}/{name}/{table['parts'][0]}"

    def exists(self, name: str) -> bool:
        return name in self._state()[1]

    def read(self, name: str) -> DataFrame:
        table = self._state()[1].get(name)
        if table is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self._read_parts(name, table["parts"], T.StructType.fromJson(table["schema"]))

    def read_path(self, path: str) -> DataFrame:
        """Read a staged folder, which need not belong to a table yet."""
        name, part = path.removeprefix(f"{self.root}/").rsplit("/", 1)
        return self._read_parts(name, [part], T.StructType.fromJson(self._form(path)["schema"]))

    def _form(self, path: str) -> dict:
        """The schema and partition columns of a staged folder."""
        return json.loads(self._read_text(f"{path}/{_SCHEMA}"))

    def _read_parts(self, name: str, parts: list[str], schema: T.StructType) -> DataFrame:
        base = f"{self.root}/{name}"
        return (self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{part}" for part in parts))
                .select(*schema.names))

    # -- writes ------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, sort_by: list | None = None,
              partition_by: list | None = None) -> str:
        """Write ``df`` to a new folder that readers ignore until it is shown.

        ``sort_by`` range-partitions on the given columns and sorts within each
        file, so Parquet min/max statistics let readers skip row groups.
        """
        path = f"{self.root}/{name}/{_VERSION}=v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        out = df
        if sort_by:
            # With the partition columns first, one large partition is spread over many tasks.
            order = [*(partition_by or []), *sort_by]
            out = out.repartitionByRange(*order).sortWithinPartitions(*order)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._touch(f"{path}/{_SCHEMA}", json.dumps({"schema": df.schema.jsonValue(), "partition_by": partition_by or []}))
        return path

    def is_complete(self, path: str | None) -> bool:
        return bool(path) and self._exists(f"{path}/{_SUCCESS}") and self._exists(f"{path}/{_SCHEMA}")

    def show(self, replaced: dict[str, str] | None = None, added: dict[str, str] | None = None) -> None:
        """Let staged folders (table name to path) take the place of tables or extend them, all in one step."""
        replaced, added = replaced or {}, added or {}
        for path in (*replaced.values(), *added.values()):
            if not self.is_complete(path):
                raise ValueError(f"{path} is not a completely written table")
        tables = self._state()[1]
        for name, path in (*replaced.items(), *added.items()):
            part, form = path.rsplit("/", 1)[1], self._form(path)
            if name in added and name in tables:
                if form["partition_by"] != tables[name]["partition_by"]:
                    raise ValueError(f"{name} is partitioned by {tables[name]['partition_by']}, not by {form['partition_by']}")
                tables[name]["parts"].append(part)
            else:
                tables[name] = form | {"parts": [part]}
        self._write_state(tables)

    def overwrite(self, name: str, df: DataFrame, sort_by: list | None = None,
                  partition_by: list | None = None) -> str:
        """Write ``df`` as the new content of ``name``."""
        path = self.stage(name, df, sort_by=sort_by, partition_by=partition_by)
        self.show({name: path})
        return path

    def append(self, name: str, df: DataFrame, sort_by: list | None = None) -> str:
        """Add the rows of ``df`` to ``name``, partitioned as the table is."""
        partition_by = self._state()[1].get(name, {}).get("partition_by")
        path = self.stage(name, df, sort_by=sort_by, partition_by=partition_by)
        self.show(added={name: path})
        return path

    def _partitions(self, path: str, depth: int) -> list[str]:
        """The partition folders below a folder, as relative paths."""
        found = [""]
        for _ in range(depth):
            found = [f"{at}/{child}" for at in found for child in self._children(f"{path}{at}") if "=" in child]
        return found

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list, sort_by: list | None = None,
                           emptied: list | None = None) -> None:
        """Put the partitions in ``df`` in the place of those of ``name``, in one step; others stay as they are.

        ``emptied`` names partitions (such as ``day=2020-02-29``) that go even
        if ``df`` has no rows for them."""
        path = self.stage(name, df, sort_by=sort_by, partition_by=partition_by)
        version, tables = path.rsplit("/", 1)[1], self._state()[1]
        new = self._partitions(path, len(partition_by))
        gone = {*new, *(f"/{part}" for part in emptied or [])}
        kept = []
        for part in tables.get(name, {"parts": []})["parts"]:
            whole = "/" not in part
            below = [f"{part}{p}" for p in self._partitions(f"{self.root}/{name}/{part}", len(partition_by))] if whole else [part]
            kept += [p for p in below if p[p.index("/"):] not in gone]
        # A table without partitions keeps its new, empty folder, so that it can be read.
        parts = kept + [f"{version}{p}" for p in new] or [version]
        tables[name] = self._form(path) | {"parts": parts}
        self._write_state(tables)

    def create_empty(self, name: str, schema: T.StructType) -> str:
        return self.overwrite(name, self.spark.createDataFrame([], schema))

    def drop(self, name: str) -> None:
        """Take a table out of the store; its files stay."""
        tables = self._state()[1]
        if tables.pop(name, None):
            self._write_state(tables)

    # -- run bookkeeping -----------------------------------------------------
    def mark_done(self, run_id: str, name: str, path: str) -> None:
        """Record that run ``run_id`` finished writing ``name`` at ``path``."""
        self._touch(f"{self.root}/_runs/{run_id}/{name}.done", path)

    def done_path(self, run_id: str, name: str) -> str | None:
        marker = f"{self.root}/_runs/{run_id}/{name}.done"
        if not self._exists(marker):
            return None
        return self._read_text(marker).strip() or None

    def mark_published(self, run_id: str) -> None:
        self._touch(f"{self.root}/_runs/{run_id}/_PUBLISHED")

    def is_published(self, run_id: str) -> bool:
        return self._exists(f"{self.root}/_runs/{run_id}/_PUBLISHED")
