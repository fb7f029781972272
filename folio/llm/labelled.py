"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents of one of ``folds`` equal parts, chosen by a checksum of the id.

    A null id belongs to no fold and gives false.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_labelled(documents: DataFrame, labels: DataFrame, rows: int,
                    mean_chars: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, for a classifier's fit.

    ``labels`` has ``doc_id`` and ``label``; null labels are left out. The rows are
    chosen by a hash of the id, so that the choice is even and repeatable, and only
    they are joined with the texts. Texts are fitted on whole; those that would bring the
    sample above ``rows`` rows or ``rows * mean_chars`` characters are left out, which bounds
    what reaches the driver, whatever the corpus holds.
    """
    chosen = (labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id", "label").limit(rows))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    sizes = (texts.join(F.broadcast(chosen), "doc_id")  # at most `rows` small rows
             .groupBy("doc_id", "label").agg(F.count("*").alias("texts"), F.sum(F.length("text")).alias("chars"))
             .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id", "label").collect())
    kept, free_rows, free_chars = [], rows, rows * mean_chars
    for row in sizes:
        if row.texts <= free_rows and row.chars <= free_chars:
            kept.append((row.doc_id, row.label))
            free_rows, free_chars = free_rows - row.texts, free_chars - row.chars
    picked = documents.sparkSession.createDataFrame(kept, chosen.schema)
    table = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text").toArrow().sort_by("doc_id")
    found = [text.encode() for text in table["text"].to_pylist()]
    return found, np.array(table["label"].to_pylist())
