"""Bounded training samples from labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """About ``rows`` labelled documents as ``text`` and ``label``, spread evenly by hashed key.

    ``labels`` holds the rows that may be learned from. The sample's bound
    keeps fitting affordable; scoring always covers all documents.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("__key"), F.col(label).cast("int").alias("__label")
    )
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("__key"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by the sample's size: a few bytes for each of its rows.
    return docs.join(F.broadcast(chosen), docs[key] == chosen["__key"]).select(
        F.coalesce(docs[text], F.lit("")).alias("text"), chosen["__label"].alias("label")
    )
