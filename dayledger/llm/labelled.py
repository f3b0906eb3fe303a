"""Bounded samples of labelled documents, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """One document in five, chosen by its id, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents as ``text, label``, the same ones on every run.

    Only labels 0 and 1 count; an id with both is left out.
    """
    known = (
        labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("top"))
        .where("label = top")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", F.col("label").cast("int").alias("label"))
