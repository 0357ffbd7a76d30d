"""Quality rules for texts, run as a short-circuit cascade.

Counts that are reported for every text are taken first.  The other rules form
a cascade: a text that one rule rejects is not shown to the next.  On a small
sample each rule's seconds per text and the share of texts it rejects are
measured, and the rules run in the order of rejections per second.  The order
changes how much work is done, never which texts are kept.
"""

import time
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.llm.batches import map_texts, slices
from encore.llm.words import split_words, span_hashes, text_bytes, window_hashes

WINDOW = 5  # words in a window that counts as repeated
SAMPLE_ROWS = 500  # texts on which the rules are timed
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_SMALL = np.isin(np.arange(256), range(97, 123))
#: First bytes of characters that are not white space.
_WORD_CHARS = ((np.arange(256) & 0xC0) != 0x80) & ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class Texts:
    """A batch of texts with the counts that every text gets."""

    data: np.ndarray
    bounds: np.ndarray
    words: object = field(init=False)

    def __post_init__(self):
        self.words = split_words(self.data, self.bounds)
        self.n_words = self.words.counts

    def bytes_in(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in a table of 256."""
        total = np.concatenate([[0], np.cumsum(table[self.data])])
        return np.diff(total[self.bounds])

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many words of each text are marked."""
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[self.words.first])

    def pick(self, rows: np.ndarray) -> "Texts":
        """Some of the texts as a batch of their own."""
        if len(rows) == len(self.bounds) - 1:
            return self
        spans = [self.data[self.bounds[i]:self.bounds[i + 1]] for i in rows]
        return Texts(np.concatenate([np.zeros(0, np.uint8), *spans]), np.concatenate([[0], np.cumsum([len(s) for s in spans], dtype=np.int64)]))


def _repeats(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item, whether its text holds an equal one anywhere, and whether an earlier one."""
    order = np.lexsort((key, text))
    k, t = key[order], text[order]
    same = (k[1:] == k[:-1]) & (t[1:] == t[:-1])
    edge = np.zeros(1, bool)
    shared, later = np.empty(len(key), bool), np.empty(len(key), bool)
    later[order] = np.concatenate([edge, same])[:len(key)]
    shared[order] = (np.concatenate([edge, same]) | np.concatenate([same, edge]))[:len(key)]
    return shared, later


def repeated_words(texts: Texts) -> np.ndarray:
    """Words inside windows of five words that occur at least twice in their text, the first time included."""
    hashes, at = window_hashes(texts.words, WINDOW)
    twice = at[_repeats(hashes, texts.words.text[at])[0]] if len(at) else at
    cover = np.zeros(len(texts.words.hash) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    return texts.per_text(np.cumsum(cover[:-1]) > 0)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their text."""
    newline = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.bounds[:-1][np.diff(texts.bounds) > 0], newline + 1)
    start = start[start < len(texts.data)]
    text = np.searchsorted(texts.bounds, start, "right") - 1
    stop = np.minimum(np.append(newline, len(texts.data))[np.searchsorted(newline, start)], texts.bounds[text + 1])
    filled = np.searchsorted(texts.words.start, stop) > np.searchsorted(texts.words.start, start)
    start, stop, text = start[filled], stop[filled], text[filled]
    key = span_hashes(texts.data, start, stop)
    return np.bincount(text[_repeats(key, text)[1]], minlength=len(texts.bounds) - 1) if len(key) else np.zeros(len(texts.bounds) - 1, np.int64)


def _symbol_heavy(t: Texts) -> np.ndarray:
    return t.bytes_in(_SYMBOLS) > 0.1 * t.n_words


def _few_letters(t: Texts) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_LETTERS[t.data])])
    return t.per_text(letters[t.words.end] == letters[t.words.start]) > 0.2 * t.n_words


def _shouting(t: Texts) -> np.ndarray:
    return t.bytes_in(_CAPITALS) > t.bytes_in(_SMALL)


def _stuttering(t: Texts) -> np.ndarray:
    same = np.zeros(len(t.words.hash), bool)
    same[1:] = t.words.hash[1:] == t.words.hash[:-1]
    same[t.words.first[:-1][t.n_words > 0]] = False
    return t.per_text(same) > 0.2 * t.n_words


def _odd_word_length(t: Texts) -> np.ndarray:
    chars = t.bytes_in(_WORD_CHARS)
    return (chars < 2 * t.n_words) | (chars > 20 * t.n_words)


def _repeated_lines(t: Texts) -> np.ndarray:
    lines = np.bincount(np.searchsorted(t.bounds, np.flatnonzero(t.data == 10), "right") - 1, minlength=len(t.bounds) - 1) + 1
    return duplicate_lines(t) > 0.3 * np.maximum(lines, 5)


#: Name and rule: true for texts to reject.
RULES = {
    "symbol_heavy": _symbol_heavy,
    "few_letters": _few_letters,
    "shouting": _shouting,
    "stuttering": _stuttering,
    "odd_word_length": _odd_word_length,
    "repeated_lines": _repeated_lines,
}


def order_rules(sample: pa.RecordBatch, rules: dict = RULES) -> list[str]:
    """Names of the rules, those first that reject most texts per second on the sample."""
    gain = {}
    parts = [Texts(*text_bytes(part.column("text"))) for part in slices(sample)]
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sum(int(rule(part).sum()) for part in parts)
        gain[name] = rejected / max(1e-9, time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def run_cascade(texts: Texts, rows: np.ndarray, order: list[str], rules: dict = RULES) -> np.ndarray:
    """For each text, the place in ``order`` of the first rule that rejects it, or -1.

    Only the texts in ``rows`` are judged, each by no more rules than it takes to reject it."""
    verdict = np.full(len(texts.bounds) - 1, -1)
    shown, place = texts, np.arange(len(verdict))  # the texts that rules see, and where each stands in the batch
    left = np.isin(place, rows)
    for i, name in enumerate(order):
        if left.sum() < 0.8 * len(place):  # copying the rest costs less than judging the others again
            shown, place, left = shown.pick(np.flatnonzero(left)), place[left], np.ones(left.sum(), bool)
        if not len(place):
            break
        bad = rules[name](shown) & left
        verdict[place[bad]] = i
        left &= ~bad
    return verdict


def judge_texts(docs: DataFrame, rules: dict = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, counts, base_failed, kept, rejected_by) for every row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts of under ten words and those where over a fifth
    of the words are repeated passages.  ``kept`` is false for these and for
    what a rule of the cascade rejects; ``rejected_by`` names that rule.  If
    several would reject a text, the name depends on the measured order.  A
    null or empty text has no words and is not kept.
    """
    docs = docs.select("doc_id", "text")
    sample = docs.where("text is not null").limit(sample_rows).toArrow().combine_chunks().to_batches()
    order = order_rules(sample[0], rules) if sample else list(rules)

    def make():
        def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = Texts(*text_bytes(batch.column("text")))
            n, repeated = texts.n_words, repeated_words(texts)
            failed = (n < 10) | (100 * repeated > 20 * n)
            verdict = run_cascade(texts, np.flatnonzero(~failed), order, rules)
            chars = texts.bytes_in(_WORD_CHARS)
            return pa.RecordBatch.from_arrays(
                [pa.array(n), pa.array(chars), pa.array(texts.bytes_in(_SYMBOLS)),
                 pa.array(duplicate_lines(texts)), pa.array(repeated), pa.array(failed), pa.array(~failed & (verdict < 0)),
                 pa.array([order[v] if v >= 0 else None for v in verdict], pa.string())],
                ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"])
        return judge

    return map_texts(docs, make, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
