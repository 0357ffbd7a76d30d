"""Winnowing against the same rule in plain Python, with Spark's hash of each run of words."""

import os
import random

from pyspark.sql import functions as F

from encore.llm.fingerprints import RUN, WINDOW, hashes, likeness, marks, written

# Texts made up for this test.
TEXTS = [None, "", " \n\t ", "one", "one two three", "a b c d", "a b c d e f g h i j k", "same " * 60, "漢字 かな交じり文 x", "é😀 b c  d\ne", "q" * 200000 + " z",
         " ".join(random.Random(3).choice("abcdefg") * 3 for _ in range(60000))]


def winnow(words, spark):
    """Marks of each list of words: the last of the least hashes in every window."""
    rows = [(i, n, words[i][n:n + RUN]) for i in range(len(words)) for n in range(max(len(words[i]) - RUN + 1, min(len(words[i]), 1)))]
    run = F.xxhash64(*(F.get("words", k) for k in range(RUN)))
    found = [[] for _ in words]
    frame = spark.createDataFrame(rows, "i int, n int, words array<string>").select("i", "n", run.bitwiseAND(F.lit(0x7FFFFFFF)).alias("h"))
    for r in frame.orderBy("i", "n").collect():
        found[r.i].append(r.h)
    out = []
    for h in found:
        windows = [range(s, min(s + WINDOW, len(h))) for s in range(max(len(h) - WINDOW + 1, 1))] if h else []
        out.append(sorted({(max(p for p in w if h[p] == min(h[q] for q in w)), min(h[q] for q in w)) for w in windows}))
    return out


def test_marks_match_plain_winnowing(spark):
    import re
    alone = "[一-鿿぀-ヿ]"  # the characters above that stand alone
    words = [re.findall(f"{alone}|(?:(?!{alone})[^ \t\n\v\f\r])+", t or "") for t in TEXTS]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    found = {r.i: r.f for r in docs.select("i", written(marks(F.col("text"))).alias("f")).collect()}
    for i, want in enumerate(winnow(words, spark)):
        assert [(int(p), int(h, 16)) for p, h in (m.split(":") for m in found[i].split())] == want, i


def test_shared_words_share_a_mark(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    rows = []
    for n in range(200):
        shared = [word() for _ in range(RUN + WINDOW - 1)]
        rows.append(tuple(" ".join([word() for _ in range(rng.randrange(30))] + shared + [word() for _ in range(rng.randrange(30))]) for _ in "ab"))
    found = spark.createDataFrame(rows, "a string, b string").select(
        F.size(F.array_intersect(hashes(marks(F.col("a"))), hashes(marks(F.col("b"))))).alias("n"))
    assert found.where("n = 0").count() == 0


def test_likeness(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 3000")
    own, other = marks(F.col("text")), marks(F.concat("text", F.lit(" one more sentence at the end.")))
    assert docs.select(likeness(own, other).alias("near")).where("near < 0.8 OR near > 1").count() == 0
    pairs = spark.createDataFrame([("", None), ("", "a"), ("a b", "a b"), ("a b", "c d")], "a string, b string")
    assert [r.near for r in pairs.select(likeness(marks(F.col("a")), marks(F.col("b"))).alias("near")).collect()] == [1, 0, 1, 0]
