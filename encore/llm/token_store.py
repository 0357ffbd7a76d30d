"""Token ids in binary shard files with constant-time access by document key.

Documents are sorted by key over all shards.  A shard file holds the raw ids of
its documents one after the other, the keys, and an index.  The index is a
minimal perfect hash: it gives every key of the shard a different number below
the number of keys, without storing keys.  At that number the file has the
place of the document and a fingerprint of the key, which tells keys that the
shard does not hold.

File layout: 8 bytes of magic, the length of the header as a 64-bit integer,
the header in JSON (name, type, length and byte offset of every array), and
the arrays, all little-endian.
"""

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.batches import map_batches
from encore.llm.word_ids import WordEncoder, runs
from encore.llm.words import WHITE_SPACE, Words, mix, split_words
from encore.session import fresh_location

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARD_IDS = 8_000_000  # a shard is closed when it holds this many
_MAGIC = b"IDSHARD1"
_HEADER = 1024  # bytes before the arrays
_ALNUM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Keys are hashed into a bit array; those that meet no other key there have
    their bit set and are done, the rest go on to the next, smaller array.  A
    key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (2**64 - 1))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, levels = [], []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)  # about two places for each key
            at = cls._place(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *levels]))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that were not there."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            bit = self.first[level] + self._place(keys[left], level, size)
            word, shift = self.bits[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[hit]] = (self.before[bit >> 6] + below)[hit]
            left = left[~hit]
        return found


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0xF1A9E4)) >> np.uint64(32)).astype(np.uint32)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenShard:
    """One shard file, opened for reading."""

    def __init__(self, path: str):
        system, path = file_system(path)
        self.file = system.open_input_file(path)
        if self.file.read(8) != _MAGIC:
            raise ValueError(f"{path} is not a token shard")
        self.arrays = json.loads(self.file.read(int.from_bytes(self.file.read(8), "little")))
        self.keys, self.ends = self._read("keys"), self._read("ends")
        self.n_null = int(self._read("n_null")[0])
        self.hash = PerfectHash(self._read("hash_sizes"), self._read("hash_bits"))
        self.places, self.prints = self._read("places"), self._read("prints")

    def _read(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        kind, length, offset = self.arrays[name]
        stop = length if stop is None else stop
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at((stop - start) * width, offset + start * width), kind)

    @staticmethod
    def write(path: str, keys: np.ndarray, n_null: int, ids: np.ndarray, ends: np.ndarray) -> None:
        """Write documents in order of their keys; the first ``n_null`` have none.  ``ends[i]`` is where document i's ids end."""
        distinct, first = np.unique(keys[n_null:], return_index=True)
        index = PerfectHash.build(distinct)
        number = index.number(distinct)
        places, prints = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.uint32)
        places[number], prints[number] = first + n_null, _fingerprint(distinct)
        arrays = {"ids": ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4"), "ends": ends.astype("<i8"), "keys": keys.astype("<i8"),
                  "n_null": np.array([n_null], "<i8"), "hash_sizes": index.sizes.astype("<i8"), "hash_bits": index.bits.astype("<u8"),
                  "places": places.astype("<i8"), "prints": prints.astype("<u4")}
        about, offset = {}, _HEADER
        for name, a in arrays.items():
            about[name] = [a.dtype.str, len(a), offset]
            offset += a.nbytes
        header = json.dumps(about).ljust(_HEADER - 16).encode()
        system, path = file_system(path)
        system.create_dir(os.path.dirname(path), recursive=True)
        with system.open_output_stream(path) as out:
            out.write(_MAGIC + len(header).to_bytes(8, "little") + header)
            for a in arrays.values():
                out.write(a.tobytes())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of the first document with each key, or -1."""
        number = self.hash.number(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == _fingerprint(keys[known])
        place = np.where(known, self.places[number] if len(self.places) else -1, -1)
        known[known] = self.keys[place[known]] == keys[known]  # fingerprints can collide
        return np.where(known, place, -1)

    def ids(self, places: np.ndarray) -> list[np.ndarray]:
        """The ids of the documents at some places, read in one piece from the first place to the last."""
        if not len(places):
            return []
        begin = np.append(0, self.ends[:-1])[places]
        first = int(begin.min())
        read = self._read("ids", first, int(self.ends[places].max())).astype("<u4")
        return [read[a:b] for a, b in zip((begin - first).tolist(), (self.ends[places] - first).tolist())]

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the first document with a key, or None."""
        place = int(self.find(np.array([key], np.int64))[0])
        return None if place < 0 else self.ids(np.array([place]))[0]


def cut_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words, with a full stop or comma at the end of a word apart.  The tokenizer never joins these."""
    breaks = np.zeros(len(data), bool)
    space = np.append(WHITE_SPACE[data], True)
    space[bounds[1:]] = True
    breaks[1:] = _ALNUM[data[:-1]] & ((data[1:] == 44) | (data[1:] == 46)) & space[2:]
    return split_words(data, bounds, breaks=breaks)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> WordEncoder:
    """From texts to ids, with a tokenizer (its JSON) that drops white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own = Tokenizer.from_str(tokenizer)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in own.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum())), size

    return WordEncoder(cut_words, encode)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all ``docs`` (doc_id, text) to shard files in ``folder``; return the list of shards.

    The list has (path, first_key, last_key, n_docs, n_ids, start), where start
    counts the ids of all shards before.  A null or empty text has only the end
    id.  Documents without a key come first; those with equal keys stand
    together, over several shards if they are many.  A task that runs again
    writes new files, and only the files of finished tasks are in the list.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, n_held, nth = TaskContext.get().partitionId(), [], 0, 0

        def close() -> pa.RecordBatch:
            keys, ids, size = (pa.chunked_array([h[0] for h in held]), np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]))
            path = f"{folder}/{part:06d}-{nth:04d}-{uuid.uuid4().hex}.ids"
            TokenShard.write(path, keys.fill_null(0).to_numpy().astype(np.int64), keys.null_count, ids, np.cumsum(size))
            return pa.RecordBatch.from_pylist([{"path": path, "first_key": keys[0].as_py(), "last_key": keys[-1].as_py(), "n_docs": len(size),
                                                "n_ids": int(size.sum()), "part": part, "nth": nth}], schema)

        encoder = text_encoder(sent.value)
        for batch in batches:
            ids, size = encoder(batch.column("text"))
            ended = np.full(len(ids) + len(size), end_id, np.uint32)
            ended[runs(np.cumsum(size + 1) - size - 1, size)] = ids
            held.append((batch.column("doc_id"), ended, size + 1))
            n_held += len(ended)
            if n_held >= SHARD_IDS:
                yield close()
                held, n_held, nth = [], 0, nth + 1
        if held:
            yield close()

    schema = pa.schema([("path", pa.string()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_docs", pa.int64()),
                        ("n_ids", pa.int64()), ("part", pa.int32()), ("nth", pa.int32())])
    shards = map_batches(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order), write,
                       "path string, first_key long, last_key long, n_docs long, n_ids long, part int, nth int").checkpoint()
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.select("path", "first_key", "last_key", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_tokens(shards: DataFrame, keep_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the shards, each found through the index.

    ``start`` counts the ids of all documents before; the checksum is of the ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = TokenShard(path)
                distinct, copies = np.unique(shard.keys[shard.n_null:], return_counts=True)
                places = np.concatenate([np.arange(shard.n_null), runs(shard.find(distinct), copies)]).astype(np.int64)
                for at in range(0, len(places), 2000):
                    own = places[at:at + 2000]
                    ids = shard.ids(own)
                    size = np.fromiter(map(len, ids), np.int64, len(ids))
                    columns = {"doc_id": pa.array(shard.keys[own], pa.int64(), mask=own < shard.n_null), "start": pa.array(start + shard.ends[own] - size),
                               "n_tokens": pa.array(size), "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())}
                    yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {}))

    tasks = max(1, shards.sparkSession.sparkContext.defaultParallelism)
    return shards.select("path", "start").repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def document_token_store(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents to shard files and read every document back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shards = write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file, fresh_location(spark, "token-shards"))
    return read_tokens(shards, keep_ids=False)
