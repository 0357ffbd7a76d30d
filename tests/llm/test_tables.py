"""Jobs on vectors, sources, shards and urls, and the whole pipeline, against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import sharding, source_mixing, url_filter, vector_dups


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centre = random.normal(size=(4, 16))
    rows = [(i, (centre[i % 4] + random.normal(size=16) * (0.02 + 0.1 * (i % 3))).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 16, 0), (205, [], 0),
             (206, [float("nan")] * 16, 0), (207, [None] * 16, 0), (208, [1.0, 2.0], 0), (209, [2.0, 4.0], 0)]
    got = {r["vec_id"]: r for r in vector_dups.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: np.array(v) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    label, links = {i: label for i, _, label in rows}, {i: set() for i, _, _ in rows}
    for a, x in usable.items():
        for b, y in usable.items():
            if a != b and label[a] == label[b] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= vector_dups.COSINE:
                links[a].add(b)
    assert len(got) == len(rows)
    assert sum(r["n_links"] for r in got.values()) > 500
    for i, r in got.items():
        reached, front = {i}, {i}
        while front := set().union(*(links[k] for k in front)) - reached:
            reached |= front
        assert (r["n_links"], r["component_id"], r["kept"]) == (len(links[i]), min(reached), i == min(reached))


def test_every_vector_row_stays(spark):
    rows = [(1, [1.0, 0.0], 0), (1, None, 0), (1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (None, None, None)]
    got = vector_dups.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == [
        (-1, 0, -1, True), (-1, 0, -1, True), (1, 0, 1, True), (1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_smallest_capacity():
    sizes = [5, 1, 9, 2, 2, 7, 3]
    cuts = [0, *sharding.smallest_capacity_cuts(sizes, 3), len(sizes)]
    best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(8) for b in range(a, 8))
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best
    assert sharding.smallest_capacity_cuts([0, 0], 3) and sharding.smallest_capacity_cuts([4], 1) == []


def test_shards(spark):
    rows = [(i % 90, None if i % 10 == 0 else "same" if i % 3 == 0 else "é" * (i % 17), "old") for i in range(400)]
    got = sharding.number_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 4).toPandas()
    assert len(got) == 400
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in got.groupby("shard"))
    assert got["size"].sum() == sum(len((t or "").encode()) + 1 for _, t, _ in rows)
    assert sharding.number_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("part", [0.02, 0.06, 0.08, 0.15, 1 / 3, 0.97])
def test_a_large_group_leaves_the_other_shards_equal(part):
    sizes = np.random.default_rng(2).integers(50, 150, sharding.RANGES).tolist()
    sizes[20_000] = round(sum(sizes) * part / (1 - part))
    cuts, apart = sharding.place_ranges(sizes, 16)
    shard = np.searchsorted(cuts, np.arange(len(sizes)), side="right")
    shard[list(apart)] = list(apart.values())
    held = np.sort(np.bincount(shard, sizes, minlength=16))
    assert held[-1] == pytest.approx(max(sizes[20_000], sum(sizes) / 16), rel=0.01)
    assert held[0] == pytest.approx(held[-2], rel=0.01)


def test_shards_are_equal_beside_a_third_of_equal_texts(spark):
    rows = [(i, "same text " * 5 if i % 3 == 0 else f"text {i:05} " + "x" * 39) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = sorted(r["sum(size)"] for r in sharding.number_shards(docs, 16).groupBy("shard").sum("size").collect())
    assert len(held) == 16 and held[-1] == 2000 * 51
    assert held[-2] - held[0] <= 0.05 * held[0]
    assert sharding.with_shards(docs, 16).select("shard").distinct().count() == 16


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 5 == 0 else f"s{i % 4}", None, None) for i in range(4000)]
    rows += [(9000, None, "empty", None, None), (9001, "", "s1", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    sizes = source_mixing.measured(docs).checkpoint()
    plan = source_mixing.plan_mix(sizes, max_copies=3)
    got = sizes.join(plan, "source_key").withColumn("taken", source_mixing.copies_taken() * sizes["size"]).toPandas()
    words = sum(len((t or "").split()) for _, t, *_ in rows)
    by_source = got.groupby("source_key").agg(words=("words", "first"), target=("target", "first"), taken=("taken", "sum"))
    # Weights by name, null last: empty 1, s0 2, s1 3, s2 1, s3 2, null 3.
    assert by_source["target"].sum() == pytest.approx(words)
    assert (by_source["target"] <= 3 * by_source["words"] + 1e-6).all()
    assert by_source["target"]["=s1"] == pytest.approx(3 * by_source["target"]["=s2"])
    assert by_source["target"]["=empty"] == 0
    assert (abs(by_source["taken"] - by_source["target"]) <= 30).all()
    mixed = source_mixing.mix_sources(docs).where("source = 's1' and doc_id < 9000").count()
    assert mixed == (got[got["source_key"] == "=s1"]["taken"] / got[got["source_key"] == "=s1"]["size"]).fillna(0).sum()
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_urls(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/1?x", "https://example.org/en/12#t", "http://badexample.org/es/", "http://x.com", "http://x.com/de/",
            "http://x.com/fr/?u=http://y.org/", "http://free-bets.example.net/en/1", "http://m.free-bets.example.com/fr/1", "http://x.net\n/org/"]
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(rows, url_filter.SECTION_RULES, url_filter.BLOCKED_HOSTS).collect()}
    assert got == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
        3: ("a.example.org", "/es/1", "example.org/es/", "block"), 4: ("example.org", "/en/12", "example.org/en/1", "block"),
        5: ("badexample.org", "/es/", "org/", "allow"), 6: ("x.com", "", None, "allow"), 7: ("x.com", "/de/", "com/de/", "block"),
        8: ("x.com", "/fr/", "com/fr/", "allow"), 9: ("free-bets.example.net", "/en/1", None, "block"),
        10: ("m.free-bets.example.com", "/fr/1", "com/fr/", "allow"), 11: ("x.net\n", "/org/", None, "allow")}


def test_the_session_names_the_blocked_hosts(spark, scratch_dir):
    # Made-up hosts.
    spark.createDataFrame([(1, "http://www.bad.test/x"), (2, "http://good.test/"), (3, "http://free-bets.example.com/")],
                          "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    with open(f"{scratch_dir}/hosts.txt", "w") as file:
        file.write("Bad.test \n\nother.test\n")

    def blocked():
        return {r["page_id"] for r in url_filter.page_verdicts(spark, scratch_dir).where("verdict = 'block'").collect()}

    assert blocked() == {3}
    spark.conf.set(url_filter.BLOCKED_HOSTS_CONF, f"{scratch_dir}/hosts.txt")
    try:
        assert blocked() == {1}
    finally:
        spark.conf.unset(url_filter.BLOCKED_HOSTS_CONF)


def test_near_duplicates_are_told_apart_by_row(spark, data_root):
    # Made-up texts; ids are repeated or missing.
    first, second, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(2, first), (1, first), (2, second), (None, third), (None, third), (None, first), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each(spark, docs, data_root).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, third), (1, first), (2, second), (5, ""), (5, "")]


def test_empty_tables_of_vectors_and_urls(spark):
    assert vector_dups.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), url_filter.SECTION_RULES).count() == 0


@pytest.fixture(scope="module")
def odd_docs(spark, data_root):
    """Documents with nulls, repeated rows and made-up columns whose names the stages use themselves."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "", "en", "src0", 0), (7, "12 34", None, None, 5),
                                 (8, "several words " * 90_000, None, None, None)], docs.schema)
    return (docs.union(odd).union(odd).withColumn("score", F.lit("s")).withColumn("row_key", F.lit(1))
            .withColumn("size", F.lit(None).cast("int")).cache())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_pipeline_stage_on_odd_rows(spark, data_root, odd_docs, name, stage):
    data_dir = os.path.join(data_root, "sf0.001")
    assert stage(spark, odd_docs.limit(0), data_dir).count() == 0
    got = stage(spark, odd_docs, data_dir).checkpoint()
    if name == "tokens":
        assert got.count() == odd_docs.count() and got.where("n_tokens < 2").count() == 0
        return
    columns = list(corpus_pipeline.COLUMNS)
    given = odd_docs.select(*columns)
    assert got.columns == columns and got.count() > 0
    assert (got.subtract(given) if name == "mix" else got.exceptAll(given)).count() == 0
    if name == "language":
        assert got.where("text is null or text in ('', '12 34')").count() == 0
    if name == "near_duplicates":
        assert got.where("text is null or text = ''").count() == given.where("text is null or text = ''").count()
        assert got.where("doc_id = 8 and length(text) > 1000000").count() == 1


def test_pipeline_stages(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir).checkpoint()
        assert kept.columns == list(corpus_pipeline.COLUMNS)
        assert 0 < kept.count() and kept.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).count() == docs.count()
