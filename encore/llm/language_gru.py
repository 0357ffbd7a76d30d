"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read as windows of fixed length.  In each window one network runs
forwards and one backwards, and at every byte the two hidden states together
give the probabilities of the languages.  A text's probabilities are the means
over all its bytes.  The network is small and is trained here by
backpropagation through time with numpy; the windows of many texts move through
it side by side, so that every step is a few operations on large arrays.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import map_texts
from encore.llm.words import text_bytes

WINDOW = 32  # bytes that are read in one go
HIDDEN = 8  # units in each direction
TRAIN_ROWS = 3_000  # texts that the network is trained on, at most
TRAIN_STEPS = 300
WINDOWS_AT_ONCE = 2048
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_ASCII_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: a cheap curve from -1 to 1 for the candidate state; gates use half of it plus a half."""
    bound = np.abs(x)
    bound += 1
    return np.divide(x, bound, out=x)


class ByteGru:
    """Parameters of the network.  Per direction (f, b) and part (update gate z, reset gate r, candidate c)
    there is an input table ``E`` with a row for each byte and a recurrent matrix ``U``; ``W`` and ``b`` are the output layer."""

    def __init__(self, languages: list[str], seed: int = 11):
        random = np.random.default_rng(seed)
        h, self.languages = HIDDEN, languages
        self.p = {"W": random.normal(0, 0.3, (2 * h, len(languages))), "b": np.zeros(len(languages))}
        for part in ("fz", "fr", "fc", "bz", "br", "bc"):
            self.p |= {"E" + part: random.normal(0, 0.5, (256, h)), "U" + part: random.normal(0, 0.3, (h, h))}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, bytes_at: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (position, window, unit) of direction ``d`` over bytes (position, window).

        ``keep`` gets what training needs."""
        steps, n = bytes_at.shape
        out = np.empty((steps, n, HIDDEN), self.p["W"].dtype)
        state = np.zeros_like(out[0]) if steps else None
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            update, reset, candidate = (np.take(self.p["E" + d + k], bytes_at[t], axis=0, mode="clip") for k in "zrc")
            for k, gate in (("z", update), ("r", reset)):
                gate += state @ self.p["U" + d + k]
                _squash(gate)
                gate *= 0.5
                gate += 0.5
            recurrent = state @ self.p["U" + d + "c"]
            candidate += reset * recurrent
            _squash(candidate)
            if keep is not None:
                keep.append((t, state, update, reset, candidate, recurrent))
            step = np.subtract(candidate, state, out=out[t])
            step *= update
            step += state
            state = out[t]
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of the languages, at every position of every window."""
        at, w = np.ascontiguousarray(windows.T, dtype=np.intp), self.p["W"]
        x = self._read(at, "f") @ w[:HIDDEN]
        x += self._read(at, "b") @ w[HIDDEN:]
        x += self.p["b"]
        np.exp(x, out=x)
        x /= (x @ np.ones((x.shape[2], 1), x.dtype))
        return x

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
        at, kept = np.ascontiguousarray(windows.T, dtype=np.intp), {"f": [], "b": []}
        states = np.concatenate([self._read(at, d, kept[d]) for d in "fb"], axis=2)
        x = states @ self.p["W"] + self.p["b"]
        x -= x.max(-1, keepdims=True)
        prob = np.exp(x)
        prob /= prob.sum(-1, keepdims=True)
        rows = np.arange(len(labels))
        loss = -float(np.log(prob[:, rows, labels] + 1e-9).mean())
        prob[:, rows, labels] -= 1
        error = prob / prob.dtype.type(prob.shape[0] * prob.shape[1])
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["W"] = states.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, error.shape[2])
        g["b"] = error.sum((0, 1))
        to_states = error @ self.p["W"].T
        for i, d in enumerate("fb"):
            later, inputs = np.zeros((len(labels), HIDDEN), to_states.dtype), []
            for t, before, update, reset, candidate, recurrent in reversed(kept[d]):
                later = later + to_states[t][:, i * HIDDEN:(i + 1) * HIDDEN]
                # The slope of x / (1 + |x|) is (1 - |y|) ** 2 at its value y.
                c = later * update * (1 - np.abs(candidate)) ** 2
                z = later * (candidate - before) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
                r = c * recurrent * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
                later = later * (1 - update)
                for k, back in (("z", z), ("r", r), ("c", c * reset)):
                    g["U" + d + k] += before.T @ back
                    later += back @ self.p["U" + d + k].T
                inputs.append((at[t], z, r, c))
            place = np.concatenate([x[0] for x in inputs])
            for j, k in enumerate("zrc"):
                values = np.concatenate([x[j + 1] for x in inputs])
                g["E" + d + k] = np.stack([np.bincount(place, values[:, h], 256) for h in range(HIDDEN)], 1).astype(values.dtype)
        return loss, g


def text_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, the text of each, bytes that count in each): every text cut into windows, the last padded with spaces."""
    per_text = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(per_text)), per_text)
    start = bounds[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
    size = np.minimum(WINDOW, bounds[text + 1] - start)
    at = start[:, None] + np.arange(WINDOW)
    windows = np.append(data, np.zeros(WINDOW, np.uint8))[at]
    windows[np.arange(WINDOW) >= size[:, None]] = 32
    return windows, text, size


def fit(texts: pa.Array, languages: list[str], steps: int = TRAIN_STEPS, batch: int = 256, seed: int = 5) -> ByteGru:
    """Train on random windows of the texts, every language as often as the others."""
    net = ByteGru(sorted(set(languages)))
    labels = np.searchsorted(net.languages, languages)
    windows, text, size = text_windows(*text_bytes(texts))
    windows, text = windows[size == size.max(initial=0)], text[size == size.max(initial=0)]
    groups = [np.flatnonzero(labels[text] == k) for k in range(len(net.languages))]
    groups = [x for x in groups if len(x)]
    random = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    for step in range(1, steps + 1 if groups else 1):
        rows = np.concatenate([x[random.integers(0, len(x), -(-batch // len(groups)))] for x in groups])
        _, g = net.gradients(windows[rows], labels[text[rows]])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, v in g.items():
            mean[k] = 0.9 * mean[k] + 0.1 * v
            square[k] = 0.98 * square[k] + 0.02 * v * v
            net.p[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.98 ** step)) + 1e-7)).astype(np.float32)
    return net


def pooled_probabilities(net: ByteGru, column: pa.Array) -> np.ndarray:
    """Each text's mean of the probabilities at all its bytes; 0 for empty texts."""
    data, bounds = text_bytes(column)
    total = np.zeros((len(bounds) - 1, len(net.languages)))
    windows, text, size = text_windows(data, bounds)
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        part = slice(at, at + WINDOWS_AT_ONCE)
        prob = net.probabilities(windows[part])
        short = np.flatnonzero(size[part] < WINDOW)
        prob[:, short] *= (np.arange(WINDOW)[:, None] < size[part][short])[:, :, None]
        for k in range(total.shape[1]):
            total[:, k] += np.bincount(text[part], prob[:, :, k].sum(0), len(total))
    return total / np.maximum(1, np.diff(bounds))[:, None]


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, bounds = text_bytes(column)
    found = np.diff(np.concatenate([[0], np.cumsum(_ASCII_LETTERS[data])])[bounds]) > 0
    for i in np.flatnonzero(~found):
        found[i] = bool(_LETTER.search(column[i].as_py() or ""))
    return found


def train(docs: DataFrame, rows: int = TRAIN_ROWS) -> ByteGru:
    """Train on at most ``rows`` documents with a text and a language, chosen by a hash of their id."""
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang", F.xxhash64("doc_id").alias("hash"))
    # The greatest hash that is needed is found first, so that only the texts chosen leave their partitions.
    last = labelled.select("hash").orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    got = labelled.where(F.col("hash") <= F.lit(last)).orderBy("hash", "doc_id", "text").limit(rows).toArrow()
    texts = pa.concat_arrays([c.cast(pa.string()) for c in got.column("text").chunks] or [pa.array([], pa.string())])
    return fit(texts, got.column("lang").to_pylist())


def predict_languages(docs: DataFrame, net: ByteGru, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry``, lang_pred and score of every row of ``docs``.

    ``score`` is the pooled probability of the predicted language.  Texts that
    are null or have no letter are ``und`` with score 0, and so is everything
    if the network has learned no language."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def make():
        own = sent.value

        def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text")
            known = has_letter(texts) & bool(own.languages)
            prob = pooled_probabilities(own, texts) if own.languages else np.zeros((len(texts), 1))
            names = np.array(own.languages or [UNKNOWN], dtype=object)[prob.argmax(1)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.where(known, names, UNKNOWN), pa.string()),
                 pa.array(np.where(known, np.minimum(1, prob.max(1)), 0.0))], ["lang_pred", "score"])
        return predict

    return map_texts(docs, make, "lang_pred string, score double", carry)


def is_held_out():
    """Every fifth document by the CRC-32 of its id is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a network trained on documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    net = train(docs.where(~is_held_out()))
    return predict_languages(docs, net).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
