"""Phrase mining against plain counting."""

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from encore.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= least}
    inside = Counter()
    for p, n in frequent.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                sub = (p[0], *p[i:i + k])
                inside[sub] = max(inside[sub], n)
    found = []
    for (lang, *w), a in frequent.items():
        if len(w) > 1 and 100 * inside[(lang, *w)] < 80 * a:
            score, k, l, r = min((2000000 * a // (l + r), k, l, r) for k in range(1, len(w))
                                 for l, r in [(counts[(lang, *w[:k])], counts[(lang, *w[k:])])])
            found.append((lang, -score, -a, " ".join(w).encode(), l, r))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def check(docs, least=30, top=2000):
    found = collocations(docs, least=least, top=top).orderBy("lang", "rank").collect()
    assert [tuple(r)[:8] for r in found] == plain([(r.text, r.lang) for r in docs.collect()], least, top)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrases_of_the_given_documents(spark, name):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"))
    assert check(docs)


def test_odd_texts(spark):
    # Texts made up for this test.
    rows = [("Ha ha ha ha ha ha.", "en", 1), (None, "en", 2), ("", None, 3), ("a  b\tc d e f g h", None, 4), ("A b c; d e f g h", None, 5),
            ("b c d\ne f g", "en", 6), ("é É ß x é É", "fr", 7)] * 4 + [("x y " * 50000, "en", 8), ("one two three four " * 3, "", 9)]
    docs = spark.createDataFrame(rows, "text string, lang string, n long")  # n: a column with the name of a count
    found = check(docs, least=3, top=7)
    assert {r.passage for r in found if r.lang == "und" and r.passage} <= {"a b c d e f g h", "d e f g h"}
    assert collocations(docs.limit(0)).count() == 0


def test_passages(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(" ".join(words), "en")] * 3 + [("r1 r2 r3 r4 r5 r1 r2 r3 r4 r5 r1 r2 r3 r4 r5", "de")], "text string, lang string")
    found = collocations(docs, least=3).collect()
    assert {r.passage for r in found if r.lang == "en" and r.phrase.count(" ") == 3} == {" ".join(words)}
