"""Text quality by logistic regression on hashed word n-grams.

A text is cut into runs of letters and digits and runs of other characters,
in lower case.  A run that repeats the one before it becomes a marker, so that
stuttering looks the same whatever the word.  Single runs and pairs of runs are
hashed into a fixed number of buckets; the text's feature is each bucket's
count over the square root of all counts.  The weights come from
follow-the-regularised-leader updates, which leave most of them at zero, and a
score is the logistic function of one sparse dot product.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import map_texts
from encore.llm.words import split_words, text_bytes, window_hashes

BITS = 18  # 2**BITS buckets
TRAIN_ROWS = 4_000  # labelled texts that the model is fitted on, at most
UPDATES = 12_000
_REPEATED = np.uint64(0x5EEDED)
_RUN = np.zeros(256, bool)
_RUN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Model:
    """Weights by bucket and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; a text without words gets that of the bias."""
        buckets, first = ngram_buckets(column)
        total = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        n = np.diff(first)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.diff(total[first]) / np.sqrt(np.maximum(n, 1)), -35, 35)))


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams text by text, and where each text's begin and the last one's end."""
    data, bounds = text_bytes(column)
    breaks = np.zeros(len(data), bool)
    breaks[1:] = _RUN[data[1:]] != _RUN[data[:-1]]
    words = split_words(data, bounds, lower=True, breaks=breaks)
    again = np.zeros(len(words.hash), bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    again[words.first[:-1][words.counts > 0]] = False
    words.hash[again] = _REPEATED
    pairs, at = window_hashes(words, 2)
    text = np.concatenate([words.text, words.text[at]])
    order = np.argsort(text, kind="stable")
    buckets = (np.concatenate([words.hash, pairs])[order] >> np.uint64(64 - BITS)).astype(np.int32)
    return buckets, np.searchsorted(text[order], np.arange(len(bounds)))


def fit(texts: pa.Array, labels: np.ndarray, updates: int = UPDATES, alpha: float = 0.3, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.01, seed: int = 7) -> Model:
    """Pass over the texts in random order until ``updates`` steps are done.

    Every step changes only the weights of the buckets that its text has."""
    buckets, first = ngram_buckets(texts)
    rows = []
    for i in range(len(labels)):
        own, counts = np.unique(buckets[first[i]:first[i + 1]], return_counts=True)
        rows.append((own, counts / np.sqrt(max(1, counts.sum()))))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0
    random = np.random.default_rng(seed)
    order = np.concatenate([random.permutation(len(rows)) for _ in range(-(-updates // max(1, len(rows))))] or [[]]).astype(int)
    for i in order[:updates]:
        at, x = rows[i]
        w = _weights(z[at], n[at], alpha, beta, l1, l2)
        error = 1 / (1 + np.exp(-np.clip(bias + w @ x, -35, 35))) - labels[i]
        g = error * x
        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
        n[at] += g * g
        bias_n += error * error
        bias -= 0.1 * error / np.sqrt(1 + bias_n)
    return Model(_weights(z, n, alpha, beta, l1, l2).astype(np.float32), bias)


def _weights(z, n, alpha, beta, l1, l2):
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``rows`` documents, chosen by a hash of their id.

    ``labels`` has (doc_id, quality); null and contradicting labels are left out.
    Without any label the model scores every text 0.5."""
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "quality"))
    got = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``rows`` rows at most
           .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").combine_chunks())
    texts = got.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks or [pa.array([], pa.string())])
    return fit(texts, got.column("quality").to_numpy())


def score_texts(docs: DataFrame, model: Model, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` and the score of every row of ``docs``; null and empty texts get the score of the bias."""
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def make():
        own = Model(*sent.value)
        return lambda batch: pa.RecordBatch.from_arrays(
            [pa.array(own.scores(batch.column("text")))], ["score"])

    return map_texts(docs, make, "score double", carry)


def is_held_out():
    """Every third document by the CRC-32 of its id is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted on labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out()))
    return score_texts(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))
