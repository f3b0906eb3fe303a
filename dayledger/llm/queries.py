"""Each operator over a folder of corpus tables, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm import language_spans, line_crf, ngram_classifier
from dayledger.llm.embedding_dedup import near_vectors
from dayledger.llm.line_window_dedup import remove_repeated_passages
from dayledger.llm.minhash_dedup import near_duplicates
from dayledger.llm.repeat_removal import remove_repeats
from dayledger.llm.scratch import new_folder
from dayledger.llm.sentencepiece_viterbi import PieceModel, encode_texts
from dayledger.llm.source_mixing import mix_sources
from dayledger.llm.surrogates import replace_entities
from dayledger.llm.training_shards import write_shards

#: Key of the surrogates; a deployment passes its own to ``replace_entities``.
SURROGATE_KEY = "corpus-surrogates"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later copies of three-line passages."""
    return remove_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))


def entities_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates."""
    return replace_entities(table(spark, tables_dir, "documents").select("doc_id", "text"), SURROGATE_KEY)


def lines_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    field = line_crf.train(docs, table(spark, tables_dir, "labels"))
    return line_crf.judge(docs, field, keep_text=False)


def quality_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = ngram_classifier.train(docs, table(spark, tables_dir, "labels"))
    scored = ngram_classifier.score(docs, model, keep_text=False)
    return scored.select("doc_id", "held_out", "score", "predicted")


def sources_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the training mix, in order of its first position."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, keep_text=False).withColumn("first_position", F.get("positions", F.lit(0)))
    return mixed.drop("positions", "source").orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def piece_model() -> PieceModel:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def texts_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), piece_model(), keep_text=False)


def training_shards_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the shards that hold all documents as token sequences in training order."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return write_shards(docs, piece_model(), end_id=2, folder=new_folder(spark, "shards"), key=2025)


def near_copies_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, by pairs of words."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, size=2).drop("text_key", "group")


def near_vectors_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors(table(spark, tables_dir, "embeddings"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur elsewhere."""
    return remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), keep_bytes=False).drop("kept_bytes")


def languages_identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language_spans.identify(docs, language_spans.learn(docs), keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans"))
