"""Phrases whose words occur together far more often than apart, per language.

Texts are walks through a weighted de Bruijn graph: nodes are sequences of
``LONGEST - 1`` words, and each run of ``LONGEST`` words is an edge between two
that overlap.  Only edges are counted in the texts, with the shorter runs that
end a piece of text.  A shorter phrase occurs as often as the edges and ends
that begin with it.  Where a node has one way in and one way out, its two edges
belong to the same passage; such chains are joined to tell which phrases are
fragments of a longer repeated passage.

Earlier passes find which runs of two and then of three words can be frequent,
and shorten every run that is not.  All parts of a frequent phrase are frequent,
so the counts of frequent phrases stay exact, while few others are counted.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.batches import map_batches
from encore.llm.words import mix, split_words, text_bytes

LONGEST = 4  # words of a phrase
LEAST = 30  # occurrences of a phrase
CONTAINED = 80  # percent of a phrase's occurrences in a longer one that make it a fragment of that one
TOP = 2000  # phrases reported for each language
FILTER_BITS = 1 << 26  # marks frequent runs; when it fills up, more is counted but nothing is lost
CODE_BITS = 40  # of the hashes by which such runs are counted

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORDS = [f"w{k}" for k in range(LONGEST)]


class Pieces:
    """The words of a batch of texts, and which of them are followed by a word of the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, bounds = text_bytes(batch.column("text"))
        self.data = LOWER[self.data]
        self.words = split_words(self.data, bounds, spaces=GAPS)
        text = self.words.text
        piece = np.searchsorted(np.flatnonzero(BREAKS[self.data]), self.words.start)
        langs = batch.column("lang").fill_null("und").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text]
        self.followed = np.zeros(len(text), bool)
        self.followed[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])

    def runs(self, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many words from each one on can be a frequent run, as far as ``frequent`` tells (a filter for two words, for
        three, ...); and where runs start that are a word longer than the last filter and have frequent parts, with their hashes."""
        seeds = np.array([int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little") for lang in self.langs.to_pylist()],
                         np.uint64)
        code = mix(self.words.hash + seeds[self.lang]) if len(seeds) else self.words.hash.copy()
        size, at = np.ones(len(code), np.int8), np.flatnonzero(self.followed)
        for length, bits in enumerate([*frequent, None], 2):
            code[at] = mix(code[at] + self.words.hash[at + length - 1])
            found = code[at] & np.uint64((1 << CODE_BITS) - 1)
            if bits is None:
                return size, at, found
            bit = found % np.uint64(FILTER_BITS)
            size[at[bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1]] = length
            at = np.flatnonzero((size[:-1] == length) & (size[1:] == length) & self.followed[:-1])

    def strings(self) -> pa.DictionaryArray:
        """The words themselves."""
        size = self.words.end - self.words.start
        ends = np.concatenate([[0], np.cumsum(size)])
        letters = self.data[~GAPS[self.data]]
        return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()


def frequent_runs(texts: DataFrame, least: int, shorter: list[np.ndarray]) -> np.ndarray:
    """A bit for the hash of every run that occurs ``least`` times and is a word longer than those of the last filter in
    ``shorter``; few others are set."""
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = np.unique(Pieces(batch).runs(known.value)[2], return_counts=True)
            yield pa.record_batch({"code": codes.view(np.int64), "n": n})

    bits = (map_batches(texts, run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select(F.pmod("code", F.lit(FILTER_BITS)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).cast("int").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")))
    found = bits.toArrow()  # at most FILTER_BITS / 64 rows
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint64)


def edges(texts: DataFrame, least: int) -> DataFrame:
    """(lang, w0 to w3, n): how often each run of four words occurs, and each shorter one (null words) that ends a piece."""
    filters: list[np.ndarray] = []
    while len(filters) < LONGEST - 2:
        filters.append(frequent_runs(texts, least, filters))
    frequent = texts.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = Pieces(batch)
            size, longest, _ = pieces.runs(frequent.value)
            size[longest] = LONGEST
            strings = pieces.strings()
            word = np.concatenate([strings.indices.to_numpy().astype(np.int64) + 1, np.zeros(LONGEST, np.int64)])
            codes, key = [], pieces.lang.astype(np.int64)
            for k in range(LONGEST):  # 0: the piece has ended
                codes.append(np.where(size > k, word[k:k + len(strings)], 0))
                key = np.unique(key * (len(strings.dictionary) + 1) + codes[-1], return_inverse=True)[1]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            columns = [pa.array(c[first] - 1, mask=c[first] == 0) for c in codes]
            yield pa.RecordBatch.from_arrays([pieces.langs.take(pa.array(pieces.lang[first])),
                                              *(strings.dictionary.take(c).cast(pa.string()) for c in columns), pa.array(n)],
                                             ["lang", *WORDS, "n"])

    schema = f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long"
    return map_batches(texts, run, schema).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))


def phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, n) for phrases of up to four words that occur ``least`` times, from what flows out of each."""
    begun = F.array(*(F.struct(F.lit(k).alias("size"), F.when(F.col(WORDS[k - 1]).isNotNull(), F.concat_ws(" ", *WORDS[:k])).alias("phrase"))
                      for k in range(1, LONGEST + 1)))
    return (edges.select("lang", "n", F.inline(begun)).where("phrase IS NOT NULL")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def part(words: str | F.Column, first: int | F.Column, size: int | F.Column) -> F.Column:
    return F.array_join(F.slice(words, first, size), " ")


def passages(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, passage) for each edge among ``phrases``: the chain of edges without a fork that it lies in.

    Each edge points to the one before it; every round doubles how far it
    points, until all point to the first edge of their chain.  Edges on a closed
    ring have no first one and stay as they are."""
    edge = phrases.where(F.col("size") == LONGEST).select("lang", "phrase", F.split("phrase", " ").alias("words"))
    ends = (edge.select("lang", part("words", 2, LONGEST - 1).alias("node"), F.col("phrase").alias("comes"), F.lit(None).cast("string").alias("goes"))
            .union(edge.select("lang", part("words", 1, LONGEST - 1), F.lit(None).cast("string"), "phrase")))
    single = (ends.groupBy("lang", "node").agg(F.count("comes").alias("n_in"), F.count("goes").alias("n_out"),
                                               F.max("comes").alias("before"), F.max("goes").alias("phrase"))
              .where("n_in = 1 AND n_out = 1 AND before != phrase").select("lang", "phrase", "before"))
    state = edge.join(single, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("to"), F.col("before").isNotNull().cast("long").alias("steps"),
        F.col("before").isNull().alias("done")).checkpoint()
    left, before = state.where("NOT done").count(), None
    while left and left != before:  # only rings are left when a round finishes no edge
        ahead = state.select("lang", F.col("phrase").alias("to"), F.col("to").alias("further"), F.col("steps").alias("more"), F.col("done").alias("ended"))
        state = state.join(ahead, ["lang", "to"]).select(
            "lang", "phrase", F.col("further").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ended").alias("done")).checkpoint()
        left, before = state.where("NOT done").count(), left
    chained = state.select("lang", "phrase", F.when(F.col("done"), F.col("to")).otherwise(F.col("phrase")).alias("first"), "steps")
    last = F.substring_index("phrase", " ", -1)
    whole = (chained.groupBy("lang", "first").agg(F.sort_array(F.collect_list(F.struct("steps", last.alias("word")))).alias("steps"))
             .select("lang", "first", F.concat_ws(" ", F.substring_index("first", " ", LONGEST - 1), F.col("steps.word")).alias("passage")))
    return chained.join(whole, ["lang", "first"]).select("lang", "phrase", "passage")


def collocations(docs: DataFrame, least: int = LEAST, contained: int = CONTAINED, top: int = TOP) -> DataFrame:
    """The strongest phrases of two to four words for each language of ``docs`` (text, lang).

    Words are runs of characters other than space and tab in pieces between line
    ends and ``. , ; : ! ?``, with A-Z as a-z.  A phrase of a occurrences is cut
    in two parts of l and r occurrences where its score, 2,000,000 a / (l + r)
    rounded down, is lowest.  Phrases that mostly occur inside a longer one are
    left out.  Returns lang, rank, phrase, a, l, r, n (all words of the language),
    score, and passage: for phrases of four words the longer passage that always
    surrounds them, if any.

    A null text is empty and a null lang is ``und``; repeated rows count each
    time.  Without frequent phrases, as in an empty table, there are no rows.
    Texts may have any length.
    """
    counted = edges(docs.select("text", "lang"), least).checkpoint()
    total = counted.groupBy("lang").agg(F.sum("n").alias("n_words"))
    phrases = phrase_counts(counted, least).checkpoint()

    split = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    # A phrase inside a much longer one is also inside one that is a word longer and at least as frequent.
    inside = reduce(DataFrame.union, [split.where("size > 2").select("lang", part("words", k, F.col("size") - 1).alias("phrase"), F.col("n").alias("longer"))
                                      for k in (1, 2)]).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = split.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("n"), F.lit(True)))

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part("words", 1, F.col("k")).alias("left"),
        part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(30, 0)) * 2000000) div (cast(l as decimal(30, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return (best.join(total, "lang").join(passages(phrases), ["lang", "phrase"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score",
                    F.when(F.col("passage") != F.col("phrase"), F.col("passage")).alias("passage")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
