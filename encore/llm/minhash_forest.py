"""Near-duplicate texts by a forest of sorted MinHash signatures.

A text's set are its distinct runs of words (shingles).  The share of equal
MinHash values of two texts estimates how much their sets overlap.  Each tree of
the forest sorts the signatures by its own choice of values.  Texts that stand
next to each other with a long common prefix form a region, which is compared as
a whole.  The prefix has the least length that finds similar texts; where more
texts share it than one task can compare, it grows value by value until the
region is small enough.  Texts of such crowded regions are also sorted in more
trees, so that close texts still meet.

Neighbours whose signatures agree well enough form clusters.  Only texts in
clusters are read again, and their full sets decide which of them are linked.
Texts with equal sets are compared once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import map_texts
from encore.llm.groups import LIMIT, components, linked, map_groups, pairs, shared_groups
from encore.llm.words import mix, split_words, text_bytes, window_hashes

HASHES = 128
#: Least prefix length and number of trees, first for all texts, then for those in crowded regions.  Two texts with a
#: similarity of 0.8 meet in at least one tree with a probability over 0.999 at either depth, although trees share values.
DEPTHS = ((5, 20), (8, 64))
DEEPER = 4  # values by which a prefix can grow; of 16 bits each, so they fit in a long
SLACK = 0.13  # how far an estimate may fall below the similarity; over four standard deviations
_SEEDS = np.random.default_rng(17).integers(0, 2**32, (2, HASHES), dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For every text the sorted 64-bit hashes of its distinct runs of ``size`` words, A-Z taken as a-z.

    A text with fewer words has all of them as its one shingle; without words it has none."""
    words = split_words(*text_bytes(texts), lower=True)
    hashes, at = window_hashes(words, size)
    first = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        whole = np.array([words.counts[i]], np.uint64)
        for h in words.hash[words.first[i]:words.first[i + 1]]:
            whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + h)
        sets[i] = whole
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """(set, hash) the last 16 bits of each set's smallest value under every hash function.  No set may be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begin = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint16)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((values ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint32(1)), begin)
    return out


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, signature); the last two are null for empty sets."""
    def make():
        def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(batch.column("text"), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            ids, signed = [None] * len(sets), [None] * len(sets)
            for i, row in zip(full, signatures([sets[i] for i in full]) if full else ()):
                ids[i], signed[i] = _set_id(sets[i]), row.tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.binary()), pa.array(signed, pa.binary())],
                ["n_shingles", "set_id", "signature"])
        return sketch

    return map_texts(docs, make, "n_shingles long, set_id binary, signature binary", ("doc_id", "text_hash"))


def _set_id(values: np.ndarray) -> bytes:
    """128 bits that depend on the elements of a set only."""
    return np.array([values.sum(), mix(values).sum()], np.uint64).tobytes()


def first_places(depth: int, orders: int) -> np.ndarray:
    """(tree, place) which values of a signature come first in each tree's order."""
    random = np.random.default_rng([depth, orders])
    places = np.concatenate([random.permutation(HASHES) for _ in range(-(-depth * orders // HASHES) + 1)])
    return np.stack([places[i * depth:(i + 1) * depth] for i in range(orders)])


def _sorted_regions(limit: int, deeper: int):
    """Sort texts with a common prefix by the values after it and find the regions of at most ``limit`` neighbours."""
    def split(table: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
        root, after = table.column("group").to_numpy(), table.column("after").to_numpy().view(np.uint64)
        order = np.lexsort((after, root))
        root, after, node = root[order], after[order], table.column("node").to_numpy()[order]
        common = np.zeros(len(node), int)  # values after the prefix that a text shares with the one before it; -1: not even the prefix
        for length in range(1, deeper + 1):
            shift = np.uint64(64 - 16 * length)
            common[1:] += after[1:] >> shift == after[:-1] >> shift
        common[0], common[1:][root[1:] != root[:-1]] = -1, -1
        region, open_, crowded = root.copy(), np.ones(len(node), bool), np.zeros(len(node), bool)
        alone = np.zeros(len(node), bool)
        for length in range(deeper + 1):
            first = np.flatnonzero(common < length)
            size = np.diff(np.append(first, len(node)))
            size = np.repeat(size, size)
            if length:
                name = mix(root.view(np.uint64) + mix((after >> np.uint64(64 - 16 * length)) * np.uint64(8) + np.uint64(length)))
                region[open_] = name.view(np.int64)[open_]
            alone[open_] = size[open_] == 1
            open_ &= size > limit
            if not length:
                crowded = open_.copy()
        kept = crowded | ~alone
        return pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(region[kept]), pa.array(crowded[kept])], ["node", "group", "crowded"])
    return split


def _regions(sets: DataFrame, depth: int, trees: int, limit: int, deeper: int) -> DataFrame:
    """(node, group, crowded): the region of every signature in each tree, if it has neighbours there.

    ``crowded`` marks texts whose least prefix is shared by more than ``limit``."""
    places, further = first_places(depth, trees), first_places(DEEPER, trees)

    def keys(batches):
        for batch in batches:
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES).astype(np.uint64)
            key = np.broadcast_to(np.arange(trees, dtype=np.uint64) + np.uint64(1000 * depth), (len(signed), trees))
            for k in range(depth):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signed[:, places[:, k]])
            after = np.zeros((len(signed), trees), np.uint64)
            for k in range(DEEPER):
                after = (after << np.uint64(16)) | signed[:, further[:, k]]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), trees)), pa.array(key.ravel().view(np.int64)),
                                              pa.array(after.ravel().view(np.int64))], ["node", "group", "after"])

    rows = sets.select("node", "signature").mapInArrow(keys, "node long, group long, after long")
    return map_groups(rows, _sorted_regions(limit, deeper), "node long, group long, crowded boolean")


def _similar_signatures(least: float):
    """Compare whole regions: link each signature with another of its cluster."""
    def compare(table: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
        signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
        node, found = table.column("node").to_numpy(), []
        for a, b in pairs(begin, len(node)):
            near = np.count_nonzero(signed[a] == signed[b], axis=1) >= least * HASHES
            found.append((a[near], b[near]))
        return _stars(node, found)
    return compare


def _stars(node: np.ndarray, found: list) -> pa.RecordBatch:
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    root = components(len(node), a, b)
    own = root != np.arange(len(node))
    return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]])], ["src", "dst"])


def _clusters(sets: DataFrame, similarity: float, limit: int) -> DataFrame:
    """(node, root) of the signatures that are similar to another."""
    edges, left = None, sets
    for nth, (depth, trees) in enumerate(DEPTHS):
        last = nth + 1 == len(DEPTHS)
        # In the last trees crowded regions are compared as a whole, however large.
        members = _regions(left, depth, trees, limit, 0 if last else DEEPER).checkpoint()
        met = shared_groups(members.select("node", "group"), limit).join(sets.select("node", "signature"), "node")
        own = map_groups(met, _similar_signatures(similarity - SLACK), "src long, dst long")
        edges = own if edges is None else edges.unionByName(own)
        crowded = members.where("crowded").select("node").distinct()
        if last or crowded.isEmpty():
            break
        left = left.join(crowded, "node", "left_semi").checkpoint()
    return linked(edges)


def _confirm(size: int, percent: int):
    """Compare the full sets of whole clusters."""
    def compare(table: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
        node, lo, hi, block = (table.column(c).to_numpy() for c in ("node", "lo", "hi", "block"))
        sets = shingle_sets(pa.concat_arrays(table.column("text").chunks), size)
        found = []
        for a, b in zip(begin, np.append(begin[1:], len(node))):
            n = np.array([len(s) for s in sets[a:b]])
            common = _intersections(sets[a:b])
            linked_ = 100 * common >= percent * (n[:, None] + n - common)
            linked_ &= (lo[a] == hi[a]) | (block[a:b, None] != block[a:b])
            i, j = np.nonzero(np.triu(linked_, 1))
            found.append((a + i, a + j))
        return _stars(node, found)
    return compare


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    value, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    width = max(1, 4_000_000 // len(sets))  # columns at once
    for start in range(0, int((count > 1).sum()), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[row[part], column[part] - start] = 1
        common += table @ table.T
    return common.astype(np.int64)


def near_texts(docs: DataFrame, size: int = 5, percent: int = 80, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Texts are linked if their sets of ``size``-word shingles share at least
    ``percent`` percent of their union.  ``component_id`` is the smallest
    doc_id that can be reached over links; ``kept`` marks the rows that have
    it.  A text without words has no shingles and, like a row without doc_id,
    is linked with nothing.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = _sketch(docs, size).checkpoint()
    usable = sketches.where("doc_id is not null and set_id is not null")
    sets = (usable.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("least"), F.first("signature").alias("signature"))
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    clusters = _clusters(sets.select("node", "signature"), percent / 100, limit)
    members = shared_groups(clusters.select("node", F.col("root").alias("group")), limit)
    texts = (docs.join(sets.join(members.select("node").distinct(), "node", "left_semi").select("least.*", "node"), ["doc_id", "text_hash"])
             .dropDuplicates(["node"]).select("node", "text"))
    found = map_groups(members.join(texts, "node"), _confirm(size, percent), "src long, dst long")
    roots = linked(found)
    parts = (sets.select("node", "set_id", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint())
    least = parts.groupBy("root").agg(F.min("least.doc_id").alias("component_id"))
    known = parts.join(least, "root").select("set_id", "component_id")
    return (sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id")).join(known, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents by three-word shingles and a similarity of 0.85."""
    return near_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=85)
