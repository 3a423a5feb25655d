"""Labelled documents for training, and the rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One fold in this many is held out from training.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept for tests: CRC-32 of the ID as text, modulo the folds, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, text: str = "text") -> DataFrame:
    """Texts and labels (`text string, label int`) of at most `limit` labelled documents, none of them held out.

    The labelled IDs are taken in hash order, so the choice is the same in every run and
    spread over the whole table. Their number bounds the side of the join that is broadcast.
    Labels and IDs that are null take no part.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
