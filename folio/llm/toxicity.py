"""Toxicity scores from a character n-gram linear classifier.

The model is logistic regression on which hashed character n-grams a text contains,
each feature scaled by its naive Bayes log-count ratio (Wang and Manning, "Baselines
and Bigrams", ACL 2012). It is fitted on the driver from a bounded sample and applied
to every whole text in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.labelled import sample_labelled
from folio.llm.ngrams import char_ngrams, fit_logistic, sigmoid
from folio.llm.text_kernels import map_texts, text_chunks

ORDERS = (3, 4, 5)
BUCKET_BITS = 20
SAMPLE_ROWS = 6000
SAMPLE_CHARS = 8000
THRESHOLD = 0.3
# A feature is used if its log-count ratio is at least this large, lies this many standard
# errors from zero, and the feature occurs in as many sampled texts.
LEAST_RATIO = 0.5
LEAST_DEVIATION = 4.0
LEAST_TEXTS = 5
FIT_TEXTS = 250  # texts that are counted together during the fit


@dataclass
class ToxicityModel:
    """Weight of each n-gram bucket (0: not used) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; an empty text gets the intercept's."""
        text, bucket = char_ngrams(texts, ORDERS, BUCKET_BITS, self.weights != 0)
        return sigmoid(np.bincount(text, self.weights[bucket], len(texts)) + self.intercept)


def fit_toxicity(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    """Fit on texts with labels 0 and 1. With one class only, scores are constant."""
    labels = np.asarray(labels, np.float64)
    size = 1 << BUCKET_BITS
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    runs = range(0, len(texts), FIT_TEXTS)
    counts = np.zeros((2, size))
    for start in runs:
        text, bucket = char_ngrams(texts[start:start + FIT_TEXTS], ORDERS, BUCKET_BITS)
        for label in (0, 1):
            counts[label] += np.bincount(bucket[labels[start + text] == label], minlength=size)
    rates = (counts + 1) / (counts.sum(axis=1, keepdims=True) + size)
    ratio = np.log(rates[1] / rates[0])
    deviation = np.abs(ratio) / np.sqrt((1 / (counts + 1)).sum(axis=0))
    used = ((np.abs(ratio) >= LEAST_RATIO) & (deviation >= LEAST_DEVIATION)
            & (counts.sum(axis=0) >= LEAST_TEXTS))
    if not used.any():
        return model
    rows, columns = [], []
    order = np.cumsum(used) - 1
    for start in runs:
        text, bucket = char_ngrams(texts[start:start + FIT_TEXTS], ORDERS, BUCKET_BITS, used)
        rows.append(text + start)
        columns.append(order[bucket])
    weights, model.intercept = fit_logistic(np.concatenate(rows), np.concatenate(columns),
                                            ratio[used], labels)
    model.weights[used] = weights * ratio[used]
    return model


def score_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, toxicity ``score`` (0 to 1) and ``predicted`` (score >= threshold).

    ``labels`` (``doc_id``, ``label`` 0 or 1) are the rows that the model may learn from; at
    most ``sample_rows`` of them are used. Only the text decides. Every row gets a result:
    null and empty texts score as a text without any known n-gram, repeated rows score
    alike, and without usable labels all scores are equal.
    """
    texts, marks = sample_labelled(documents, labels, sample_rows, SAMPLE_CHARS)
    shared = documents.sparkSession.sparkContext.broadcast(fit_toxicity(texts, marks))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(part) for _, part in text_chunks(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "score": np.concatenate(found or [np.zeros(0)])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (map_texts(documents.select("doc_id", "text"), score, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
