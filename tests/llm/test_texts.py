"""Jobs that judge, compare or encode texts, on small tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from encore.llm import language_gru, minhash_forest, piece_encoding, quality_model, rule_cascade, token_store
from encore.llm.words import text_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, label int"
# Made-up texts; the last columns of the table clash with names that the jobs use.
TEXTS = [None, "", " \n\t", "one", "one two", "A b c d e f", "a B c d e f", "a b c d e f", "x " * 3000, "12 34 !?", "é ß 漢字 😀\n\nx\0y",
         "  two  spaces ▁ here ", "line one\nline one\nline two", "a b c d e a b c d e z", "It's the end, isn't it? 1,5.", "q" * 5000,
         " ".join(f"w{i}," for i in np.random.default_rng(4).integers(0, 10**6, 300_000))]  # 2.6 MB


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", None, None, "s", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "a b c d e f", "en", "s", 1, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).cache()


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_counts_of_rules_match_brute_force(docs):
    for r in rule_cascade.judge_texts(docs).where("doc_id is not null").collect():
        text = TEXTS[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), text[:50]
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    for got in (rule_cascade.judge_texts(none), language_gru.predict_languages(none, language_gru.train(none)),
                minhash_forest.near_texts(none), piece_encoding.encode_texts(none, file)):
        assert got.count() == 0


def test_order_of_rules_changes_no_verdict(corpus):
    texts = rule_cascade.Texts(*text_bytes(pa.array([r["text"] for r in corpus.limit(300).collect()])))
    rows, names = np.arange(300), list(rule_cascade.RULES)
    kept = [rule_cascade.run_cascade(texts, rows, order) < 0 for order in (names, names[::-1])]
    assert np.array_equal(*kept) and 0 < kept[0].sum() < 300


def test_quality_of_held_out_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scores = quality_model.document_quality(spark, data_dir).where("held_out")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = scores.join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(r["quality"] == r["predicted"] for r in rows) > 0.95 * len(rows) > 0


def test_quality_without_labels_or_texts(spark, docs):
    model = quality_model.train(docs, spark.createDataFrame([(1, None), (2, 0), (2, 1)], "doc_id long, quality int"))
    rows = quality_model.score_texts(docs, model).collect()
    assert len(rows) == docs.count() and {r["score"] for r in rows} == {0.5}
    assert quality_model.score_texts(docs.limit(0), model).count() == 0


def test_gradients_match_differences():
    net = language_gru.ByteGru(["a", "b", "c"])
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    random = np.random.default_rng(0)
    windows, labels = random.integers(0, 256, (5, 7)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, gradients = net.gradients(windows, labels)
    for name, values in net.p.items():
        at = (int(windows[0, 3]), 5) if name[0] == "E" else tuple(0 for _ in values.shape)
        old, losses = values[at], []
        for step in (1e-4, -1e-4):
            values[at] = old + step
            losses.append(net.gradients(windows, labels)[0])
        values[at] = old
        assert abs((losses[0] - losses[1]) / 2e-4 - gradients[name][at]) < 1e-6, name


def test_languages_of_held_out_documents_and_odd_texts(corpus, docs):
    net = language_gru.train(corpus.where("doc_id % 5 > 0"))
    truth = by_id(corpus.select("doc_id", "lang"))
    rows = language_gru.predict_languages(corpus.where("doc_id % 5 = 0"), net).collect()
    assert sum(truth[r["doc_id"]]["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows) > 0
    odd = by_id(language_gru.predict_languages(docs, net))
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {0, 1, 2, 9}
    assert all(0 <= r["score"] <= 1 for r in odd.values())


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(sets, percent):
    """Smallest id reachable from each, by comparing all pairs."""
    ids = sorted(sets)
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("limit", [2048, 4])
def test_near_duplicates_match_all_pairs(spark, docs, limit):
    # A long made-up text with many slightly changed copies; a low limit makes its regions crowded.
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    copies = []
    for i in range(30):
        own = list(base)
        for k in random.integers(0, 60, i % 4):
            own[k] = f"x{i}{k}"
        copies.append((100 + i, " ".join(own)))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    rows = minhash_forest.near_texts(table, size=3, percent=85, limit=limit).collect()
    texts = dict(enumerate(TEXTS)) | dict(copies)
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    want = components(sets, 85)
    assert len(rows) == len(TEXTS) + 2 + 30
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), want[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])


@pytest.mark.parametrize("depth, orders", minhash_forest.DEPTHS)
def test_similar_signatures_meet_in_an_order(depth, orders):
    equal = np.random.default_rng(1).random((100_000, minhash_forest.HASHES)) < 0.8
    met = np.zeros(len(equal), bool)
    for places in minhash_forest.first_places(depth, orders):
        met |= equal[:, places].all(axis=1)
    assert met.mean() > 0.999


def test_pieces_equal_the_library(docs, corpus):
    file = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = by_id(docs.where("doc_id is not null").select("doc_id", "text")) | {
        r["doc_id"] + 1000: r for r in corpus.limit(100).select("doc_id", "text").collect()}
    for r in [*piece_encoding.encode_texts(docs.where("doc_id is not null"), file).collect(),
              *piece_encoding.encode_texts(corpus.limit(100).selectExpr("doc_id + 1000 as doc_id", "text"), file).collect()]:
        ids = library.encode(texts[r["doc_id"]]["text"] or "", add_bos=True, add_eos=True)
        assert r["ids"] == ids and r["n_tokens"] == len(ids) and r["decoded"] == library.decode(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_both_agendas_agree_with_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE), "rb") as file:
        vocabulary = piece_encoding.PieceVocabulary(file.read())
    words = ["▁international", "▁the", "aaaaaaaaaa", "▁▁▁▁▁", "x"]
    symbols, word = vocabulary.agendas(words)
    for i, w in enumerate(words):
        ids = vocabulary.library.encode("\n" + w)[2:]
        assert symbols[word == i].tolist() == vocabulary.agenda(w) == ids
    vocabulary.merged = np.full_like(vocabulary.merged, vocabulary.merged[0])
    with pytest.raises(ValueError, match="▁the"):
        vocabulary.encode_words(["x", "▁the"])


def test_token_files_give_every_document_back(spark, docs, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    shards = token_store.write_tokens(docs, file, scratch_dir)
    rows = sorted(token_store.read_tokens(shards).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([r["doc_id"] for r in docs.collect()], key=lambda i: -1 if i is None else i)
    start = 0
    for r in rows:
        text = "a b c d e f" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (r["start"], r["ids"], r["ids_crc32"]) == (start, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    shard = token_store.TokenShard(shards.orderBy("start", ascending=False).first()["path"])
    known = int(shard.keys[-1])
    assert shard.get(known)[-1] == 2 and shard.get(10**9) is None
    assert token_store.read_tokens(token_store.write_tokens(docs.limit(0), file, scratch_dir + "/none")).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 50_000))
    numbers = token_store.PerfectHash.build(keys).number(keys)
    assert np.array_equal(np.sort(numbers), np.arange(len(keys)))
