"""Shards of nearly equal bytes in which equal texts stay together.

Texts are put in the order of their hash and cut into 65,536 hash ranges.  A
range holds whole groups of equal texts, so it is never split.  The sizes of
the ranges, a list of fixed length at any scale, decide where they go.  The few
large ones are dealt out first; one that exceeds an equal share has its shard
for itself.  The others are divided into contiguous runs that fill up the
shards so that the largest is as small as possible: a binary search over the
capacity, where a greedy pass tells whether a capacity is enough.  A shard is
thus a run of hashes and some single ranges, and finding a row's shard needs no
join.
"""

from bisect import bisect_left, bisect_right
from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGES = 1 << 16
LARGE = 16  # a range over this part of an equal share is placed on its own
CELLS = 1 << 10  # pieces of a shard that are numbered apart


def smallest_capacity_cuts(sizes: list[int], shards: int, loads: list[int] | None = None) -> list[int]:
    """Where to cut an ordered list into ``shards`` runs so that the largest sum is least.

    ``loads`` is what each shard holds already, at most an equal share of all.
    Of the cuts that keep the largest sum least, those nearest to equal shares
    are taken.  Returns ``shards - 1`` positions; a run may be empty."""
    ends, loads = [0, *accumulate(sizes)], loads or [0] * shards
    total = ends[-1] + sum(loads)

    def reach(at: int, room: int) -> int:
        return bisect_right(ends, ends[at] + room) - 1

    low, high = max([*sizes, *loads, -(-total // shards)]), total
    while low < high:
        middle, at = (low + high) // 2, 0
        for load in loads:
            at = reach(at, middle - load)
        if at == len(sizes):
            high = middle
        else:
            low = middle + 1

    first = [len(sizes)]  # from the last cut back, the earliest place that leaves no more than fits behind it
    for load in reversed(loads[1:]):
        first.append(bisect_left(ends, ends[first[-1]] - (low - load)))
    found, at, held = [], 0, 0
    for nth, (load, earliest) in enumerate(zip(loads, reversed(first[1:])), 1):
        held += load
        equal = total * nth // shards - held
        near = bisect_left(ends, equal)
        near -= near > 0 and 2 * equal < ends[near - 1] + ends[near]
        at = min(max(near, earliest), reach(at, low - load))
        found.append(at)
    return found


def place_ranges(sizes: list[int], shards: int) -> tuple[list[int], dict[int, int]]:
    """The cuts between shards, and the shard of each large range, which the cuts do not place.

    Large ranges go one by one, the largest first, to the shard that holds
    least.  Shards that have more than an equal share by then get nothing else,
    and the other ranges fill up the rest."""
    left, open_shards, apart = sum(sizes), shards, {}
    large = sorted((i for i, size in enumerate(sizes) if size * LARGE * shards > left), key=lambda i: -sizes[i])
    held = [(0, shard) for shard in range(shards)]
    for i in large:
        load, apart[i] = held[0]
        heapreplace(held, (load + sizes[i], apart[i]))
    held.sort()
    while open_shards > 1 and held[open_shards - 1][0] * open_shards > left:
        open_shards -= 1
        left -= held[open_shards][0]
    number = {shard: nth for nth, (_, shard) in enumerate(held)}
    small = [0 if i in apart else size for i, size in enumerate(sizes)]
    cuts = smallest_capacity_cuts(small, open_shards, [load for load, _ in held[:open_shards]])
    return cuts + [len(sizes)] * (shards - open_shards), {i: number[shard] for i, shard in apart.items()}


def _hash_range(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 48).cast("int")


def _shard(hash_range: Column, cuts: list[int], apart: dict[int, int]) -> Column:
    shard = sum(((hash_range >= cut).cast("int") for cut in cuts), F.lit(0))
    if not apart:
        return shard
    return F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in apart.items() for x in pair)), hash_range), shard)


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one more for its end; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _places(ranges: DataFrame, shards: int) -> tuple[list[int], dict[int, int]]:
    sizes = [0] * RANGES
    for row in ranges.groupBy("hash_range").agg(F.sum("size").alias("size")).collect():  # at most RANGES rows
        sizes[row["hash_range"]] = row["size"]
    return place_ranges(sizes, shards)


def with_shards(docs: DataFrame, shards: int = 16, text: str = "text", to: str = "shard") -> DataFrame:
    """``docs`` with the shard number of each row in column ``to``, which replaces one of that name.

    Write the result with ``partitionBy(to)`` to store the shards."""
    at = _hash_range(F.col(text))
    places = _places(docs.select(at.alias("hash_range"), text_size(F.col(text)).alias("size")), shards)
    return docs.withColumn(to, _shard(at, *places))


def number_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): where every document goes, and its place there.

    Slots count from 0 without gaps, in an order that depends only on doc_id
    and text.  Equal texts share a shard, even if their group is larger than
    an equal share; null and empty texts are equal.  Repeated and null doc_ids
    are kept as rows of their own.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
                       _hash_range(F.col("text")).alias("hash_range"),
                       F.xxhash64("doc_id", text).alias("order")).checkpoint()
    rows = rows.select("doc_id", "size", "text_crc32", "order", F.pmod("order", F.lit(CELLS)).alias("cell"),
                       _shard(F.col("hash_range"), *_places(rows, shards)).alias("shard"))
    # At most shards * CELLS rows, whatever the input.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("shard", "cell").orderBy("order", "doc_id")
    return (rows.withColumn("row", F.row_number().over(within)).join(F.broadcast(cells), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("row") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of all documents, equal in bytes as far as groups of equal texts allow."""
    placed = number_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
