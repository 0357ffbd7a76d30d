"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, projected on random Gaussian directions, moved
by a random offset and cut into steps.  Close vectors mostly fall into the same
step.  Several projections together make a bucket, and several tables of
buckets make it very unlikely that two close vectors never meet.  Vectors that
meet are compared exactly.

Equal vectors are counted once and then weighed by their number.  A pair that
meets in several tables counts in the first, so links are summed without ever
listing pairs.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.groups import components, linked, map_groups, pairs, shared_groups
from encore.llm.words import mix

COSINE = 0.98
TABLES = 32
PROJECTIONS = 10  # in a bucket
STEP = 1.2
#: Vectors at the limit are 0.2 apart and share a step with probability 0.87, so a table joins them with 0.24
#: and all tables miss them with 0.0002.  Unrelated ones share a step with 0.32 and a bucket with 0.00001.


def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([41, size])
    return random.normal(size=(size, TABLES * PROJECTIONS)), random.uniform(0, STEP, TABLES * PROJECTIONS)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """One 64-bit key per vector and table."""
    directions, offset = _directions(vectors.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor((unit @ directions + offset) / STEP).astype(np.int64).view(np.uint64)
    steps = steps.reshape(len(vectors), TABLES, PROJECTIONS)
    key = np.broadcast_to(np.arange(TABLES, dtype=np.uint64), steps.shape[:2])
    for k in range(PROJECTIONS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
    return key.view(np.int64)


def _hashed(batches):
    """(vec_id, label, digest, vector, keys) of every row; ``vector`` is its numbers as bytes.

    The last three are null for rows that can have no links."""
    for batch in batches:
        ids, labels = batch.column("vec_id"), batch.column("label").cast(pa.int64())
        rows = [(i, np.array(v, np.float64)) for i, v in enumerate(batch.column("embedding").to_pylist())
                if v and None not in v and ids[i].is_valid and labels[i].is_valid]
        rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
        rest = pa.array(np.setdiff1d(np.arange(len(ids)), [i for i, _ in rows]).astype(np.int64))
        yield pa.RecordBatch.from_pydict({
            "vec_id": ids.take(rest), "label": labels.take(rest), "digest": pa.nulls(len(rest), pa.binary()),
            "vector": pa.nulls(len(rest), pa.binary()), "keys": pa.nulls(len(rest), pa.list_(pa.int64()))})
        for size in sorted({len(v) for _, v in rows}):
            at = pa.array([i for i, v in rows if len(v) == size])
            vectors = np.stack([v for _, v in rows if len(v) == size])
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(at), "label": labels.take(at),
                "digest": pa.array([hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in vectors], pa.binary()),
                "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
                "keys": pa.array(list(bucket_keys(vectors)), pa.list_(pa.int64()))})


def _compare(table: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
    """Links found in these buckets: per vector their weight, and a vector of smaller number in the same component."""
    n = table.num_rows
    lo, hi, block, nth, copies = (table.column(c).to_numpy() for c in ("lo", "hi", "block", "nth", "copies"))
    raw = table.column("vector").to_pylist()
    keys = np.stack(table.column("keys").to_numpy(zero_copy_only=False))
    node = table.column("node").to_numpy()
    width = np.array([len(v) for v in raw]) // 8
    vectors = np.zeros((n, width.max()))
    for size in np.unique(width):
        own = np.flatnonzero(width == size)
        vectors[own, :size] = np.frombuffer(b"".join(raw[i] for i in own)).reshape(-1, size)
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    found, links = [], np.zeros(n, np.int64)
    for a, b in pairs(begin, n):
        cosine = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (length[a] * length[b])
        near = (cosine >= COSINE) & (width[a] == width[b]) & ((lo[a] == hi[a]) | (block[a] != block[b]))
        a, b = a[near], b[near]
        met = ((keys[a] == keys[b]) & (np.arange(TABLES) < nth[a][:, None])).any(1)
        a, b = a[~met], b[~met]
        links += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
        found.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    root = components(n, a, b)
    own = links > 0
    return pa.RecordBatch.from_pydict({"node": pa.array(node[own]), "links": pa.array(links[own]), "root": pa.array(node[root[own]])})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label and length are linked if their cosine is at least
    0.98.  ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest vec_id that can be reached.  A vector that
    is null, empty or zero, that holds a null, infinite or undefined number, or
    that has no label or vec_id has no links and stands alone.
    """
    every = (vectors.select("vec_id", "embedding", "label")
             .mapInArrow(_hashed, "vec_id long, label long, digest binary, vector binary, keys array<long>").checkpoint())
    rows = every.where("digest is not null")
    distinct = (rows.groupBy("label", "digest")
                .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("keys").alias("keys"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    buckets = distinct.select("node", "label", F.posexplode("keys").alias("nth", "key"))
    met = shared_groups(buckets.select("node", "nth", F.xxhash64("label", "key").alias("group")))
    found = map_groups(met.join(distinct.select("node", "copies", "vector", "keys"), "node"), _compare,
                       "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = linked(found.where("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst")))
    parts = (distinct.select("node", "label", "digest", "copies", "least").join(links, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")).checkpoint())
    least = parts.groupBy("root").agg(F.min("least").alias("component_id"))
    known = (parts.join(least, "root").select("label", "digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = rows.select("vec_id", "label", "digest").join(known, ["label", "digest"]).select("vec_id", "n_links", "component_id")
    rest = every.where("digest is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
