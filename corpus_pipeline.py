"""Turns a folder of raw documents into token sequences for language-model training.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables. Its result is written as Parquet and read again, so a
lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm import line_crf
from dayledger.llm.line_window_dedup import remove_repeated_passages
from dayledger.llm.minhash_dedup import without_near_duplicates
from dayledger.llm.queries import piece_model, table
from dayledger.llm.scratch import written
from dayledger.llm.sentencepiece_viterbi import encode_texts
from dayledger.llm.source_mixing import mix_sources, training_order


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules or the line labels reject."""
    field = line_crf.train(docs, table(spark, sf_dir, "labels"))
    return line_crf.judge(docs, field).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes later copies of passages, and documents of which nothing else is left."""
    left = remove_repeated_passages(docs).where("n_removed_lines = 0 OR trim(text) <> ''")
    length = F.when(F.col("n_removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 percent of its five-word runs."""
    return without_near_duplicates(docs)


def written_position() -> Column:
    """Place of a row in the sorted table that its Parquet files hold; ascending, with gaps.

    Readers take files by size, so only the number of the writing task, the
    number of its file and the row's place in that file tell the order.
    """
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    file = F.coalesce(F.regexp_extract(name, r"-c(\d+)\.", 1).try_cast("long"), F.lit(0))
    return F.shiftleft(task, 44) + F.shiftleft(file, 32) + F.col("_metadata.row_index")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as their source's weight asks for, in training order."""
    return training_order(mix_sources(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces texts by token ids and adds ``position``, which ascends in training order."""
    return encode_texts(docs.withColumn("position", written_position()), piece_model(), keep_text=False)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("source mixing", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
