"""Compare the rows of many groups with each other, side by side and without a task for a large group."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.graph import connected_components

LIMIT = 2048  # rows of a group that one task compares with each other


def shared_groups(members: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The rows of ``members`` (group, node, ...) whose group has two or more, with ``lo``, ``hi`` and ``block``.

    A group of over ``limit`` nodes is dealt into blocks, and every two blocks
    meet in a group of their own; there, only nodes of different blocks are
    still to be compared (lo < hi)."""
    sizes = members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / limit).cast("int")
    met = (members.join(sizes, "group").withColumn("blocks", blocks)
           .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other")))
    return met.withColumn("group", F.xxhash64("group", "lo", "hi")).drop("n", "blocks", "other")


def map_groups(rows: DataFrame, run: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring the rows of each ``group`` together and call ``run`` with whole groups and the row where each begins."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1]))  # the last group may go on
            if cut or held and held[-1].column("group")[0].as_py() != group[0]:
                held.append(batch.slice(0, cut))
                yield call(held)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield call(held)

    def call(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        group = table.column("group").to_numpy()
        return run(table, np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)]))

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(read, schema)


def pairs(begin: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, some at a time: each row with the next one, the one after that, and so on."""
    end = np.repeat(np.append(begin[1:], n), np.diff(np.append(begin, n)))
    row, step = np.arange(n), 1
    while len(row := row[row + step < end[row]]):
        yield row, row + step
        step += 1


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the smallest row that can be reached over the links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def linked(edges: DataFrame) -> DataFrame:
    """(node, root): for each end of ``edges`` (src, dst), the smallest node that can be reached."""
    edges = edges.distinct().checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(nodes, edges).select("node", F.col("label").alias("root"))
