"""Build a training corpus from documents, in stages that each read what the one before has kept.

Every stage takes (spark, docs, data_dir) with docs (doc_id, text, lang,
source, n_chars) and returns the documents that go on with the same columns;
the last returns token ids instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import language_gru, minhash_forest, piece_encoding, quality_model, source_mixing
from encore.session import fresh_location

COLUMNS = source_mixing.COLUMNS
LEAST_LANGUAGE_SCORE = 0.4  # mean probability of the likeliest language


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those in which no language prevails."""
    found = language_gru.predict_languages(docs, language_gru.train(docs), COLUMNS)
    return found.where((F.col("lang_pred") != language_gru.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model scores under one half."""
    model = quality_model.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_model.score_texts(docs, model, COLUMNS).where("score >= 0.5").select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Only texts are compared: doc_ids can be repeated or null."""
    path = fresh_location(spark, "document-rows")
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")).write.parquet(path)  # keys stay the same from here on
    rows = spark.read.parquet(path)
    groups = (minhash_forest.near_texts(rows.select(F.col("row_key").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("row_key"), "component_id"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("least")
    kept = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(least).select("least.row_key")
    return rows.join(kept, "row_key", "left_semi").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights; documents of heavy sources come up to three times."""
    return source_mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with the digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    return piece_encoding.encode_texts(docs, model).drop("decoded")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_location(spark, "corpus")
    for nth, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{nth}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
