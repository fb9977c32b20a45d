"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on, at most.
SAMPLE = 16_000


def remainder(parts: int) -> Column:
    """The fold of a document: CRC-32 of its doc_id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int,
                   sample: int = SAMPLE) -> DataFrame:
    """(text, label) of a bounded sample of labelled documents outside the held-out fold.

    The sample is drawn by a hash of doc_id, so it doesn't depend on the order
    of rows. Labels that are null are skipped; of repeated labels the larger
    counts. The sample's size is bounded, so it is sent to every task that
    reads documents.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (remainder(parts) != held_out))
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
