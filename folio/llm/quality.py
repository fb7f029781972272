"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the lines around
it; labels of adjacent lines depend on each other. The forward-backward marginals of a
document's lines, weighted by line length, give its quality. The field is fitted on the
driver from a bounded sample of labelled documents and applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.labelled import sample_labelled
from folio.llm.text_kernels import join_texts, map_texts, span_hashes, text_chunks, words

SAMPLE_ROWS = 4000
SAMPLE_CHARS = 10_000
THRESHOLD = 0.3
BINS = 8
# Where the bins of features that are shares begin; sizes are cut at their quantiles.
SHARE_EDGES = (0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8)
SIZES = (0, 8, 9)
# Bytes by class; each class is counted per line.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"",
           b"!?", b"#$%&*+/<=>@\\^_`{|}~[]()", bytes(range(128, 256)))


def _pair_table(first: bytes, second: bytes) -> np.ndarray:
    """Counts of two byte classes side by side in one 64-bit number."""
    table = np.zeros(256, np.uint64)
    table[list(first)] += np.uint64(1)
    table[list(second)] += np.uint64(1 << 32)
    return table


_PAIRS = [_pair_table(*pair) for pair in zip(CLASSES[::2], (*CLASSES[1::2], b""))]


@dataclass
class Lines:
    """The non-empty lines of a batch of texts."""

    text: np.ndarray      # index of the line's text, ascending
    length: np.ndarray    # bytes
    features: np.ndarray  # lines x features


def line_features(texts: list[bytes]) -> Lines:
    """Shares of byte classes, word lengths and repetition for every non-empty line."""
    data, starts, _ = join_texts(texts)
    ends = np.flatnonzero(data == 10)
    begins = np.concatenate(([0], ends[:-1] + 1))
    filled = ends > begins
    begins, ends = begins[filled], ends[filled]
    text = np.searchsorted(starts, begins, side="right") - 1
    length = (ends - begins).astype(np.float64)
    counts = []
    for table in _PAIRS:
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[data])))
        found = total[ends] - total[begins]
        counts += [found & np.uint64(2**32 - 1), found >> np.uint64(32)]
    upper, lower, digit, stop, mark, symbol, high = np.array(counts[:7], np.float64)
    word_starts, word_ends, _ = words(data, starts)
    hashes = span_hashes(data, word_starts, word_ends)
    repeats = np.concatenate(([0], np.cumsum(hashes[1:] == hashes[:-1]), [0]))
    first, last = np.searchsorted(word_starts, begins), np.searchsorted(word_starts, ends)
    number = np.maximum(last - first, 1)
    inside = np.maximum(last - 1, first)
    repeated = repeats[np.minimum(inside, len(hashes) - 1)] - repeats[np.minimum(first, len(hashes) - 1)] \
        if len(hashes) else np.zeros(len(begins))
    line_hash = span_hashes(data, begins, ends)
    same = np.zeros(len(begins))
    same[1:] = line_hash[1:] == line_hash[:-1]
    letters = np.maximum(upper + lower + high, 1)
    features = np.stack([np.log1p(length), upper / letters, digit / length, stop / number,
                         mark / number, symbol / number, high / length, repeated / number,
                         length / number, np.log1p(number), same], axis=1)
    return Lines(text, length, features)


@dataclass
class QualityModel:
    """The field's weights, and the curve from a document's marginal to its score."""

    edges: np.ndarray        # features x (BINS - 1): where each feature's bins begin
    weights: np.ndarray      # 3 x features x BINS: of the line, the one before, the one after
    transition: np.ndarray   # 2 x 2, state 1 is good
    slope: float
    intercept: float

    def bins(self, lines: Lines) -> np.ndarray:
        return np.stack([np.searchsorted(edge, column, side="right")
                         for edge, column in zip(self.edges, lines.features.T)], axis=1)

    def document_share(self, lines: Lines, texts: int) -> np.ndarray:
        """Length-weighted mean probability of a good line; 0 without lines."""
        around = _neighbours(self.bins(lines), lines.text)
        good, _ = _marginals(_emissions(self.weights, around), lines.text, self.transition)
        total = np.bincount(lines.text, lines.length, texts)
        return np.bincount(lines.text, lines.length * good, texts) / np.maximum(total, 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        share = self.document_share(line_features(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * share + self.intercept, -30, 30)))


def _neighbours(bins: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Bins of each line, of the line before and of the one after (-1: there is none)."""
    before, after = np.full_like(bins, -1), np.full_like(bins, -1)
    joined = (text[1:] == text[:-1])[:, None]
    before[1:] = np.where(joined, bins[:-1], -1)
    after[:-1] = np.where(joined, bins[1:], -1)
    return [bins, before, after]


def _emissions(weights: np.ndarray, around: list[np.ndarray]) -> np.ndarray:
    """Log-odds of good for each line from its features."""
    columns = np.arange(weights.shape[1])
    return sum(np.where(bins >= 0, table[columns, bins], 0).sum(axis=1)
               for table, bins in zip(weights, around))


def _marginals(odds: np.ndarray, text: np.ndarray,
               transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each line, and the expected transitions of all chains.

    The chains of a batch advance together, the longest first, one line at a time.
    """
    if not len(odds):
        return np.zeros(0), np.zeros((2, 2))
    starts = np.concatenate(([0], np.flatnonzero(text[1:] != text[:-1]) + 1))
    lengths = np.diff(np.append(starts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    local = np.exp(np.stack([-np.clip(odds, -30, 30) / 2, np.clip(odds, -30, 30) / 2], axis=1))
    move = np.exp(transition)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    for t, count in enumerate(alive):
        here = starts[:count] + t
        value = local[here] * (ahead[here - 1] @ move if t else 1)
        ahead[here] = value / value.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        here = starts[:alive[t]] + t
        value = local[here] * behind[here]
        back = value @ move.T
        both = ahead[here - 1][:, :, None] * move * value[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[here - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), expected


def _sample_lines(texts: list[bytes], together: int = 250) -> Lines:
    """Lines of many texts, found in small batches to bound the temporary arrays."""
    parts = [line_features(texts[start:start + together]) for start in range(0, len(texts), together)]
    if not parts:
        return line_features(texts)
    return Lines(np.concatenate([part.text + k * together for k, part in enumerate(parts)]),
                 np.concatenate([part.length for part in parts]),
                 np.concatenate([part.features for part in parts]))


def fit_quality(texts: list[bytes], labels: np.ndarray, rounds: int = 3,
                steps: int = 50) -> QualityModel:
    """Fit on texts with labels 1 (good) and 0 (bad).

    Only documents are labelled, so the lines of bad ones are labelled in turns with the
    fit: at first all are bad, then those that the field itself finds bad, and always the
    worst one. All lines of good documents are good. With one class only, scores are
    constant.
    """
    labels = np.asarray(labels, np.float64)
    lines = _sample_lines(texts)
    features = lines.features.shape[1]
    edges = np.tile(SHARE_EDGES, (features, 1))
    if len(lines.text):
        edges[list(SIZES)] = np.quantile(lines.features[:, list(SIZES)],
                                         np.arange(1, BINS) / BINS, axis=0).T
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(edges, np.zeros((3, features, BINS)), np.zeros((2, 2)), 0.0,
                         float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2 or not len(lines.text):
        return model
    around = _neighbours(model.bins(lines), lines.text)
    good_text = labels[lines.text] == 1
    state = good_text.copy()
    for _ in range(rounds):
        _fit_field(model, around, lines, state, steps)
        good, _ = _marginals(_emissions(model.weights, around), lines.text, model.transition)
        worst = np.full(len(texts), 2.0)
        np.minimum.at(worst, lines.text, good)
        state = good_text | ((good > 0.5) & (good > worst[lines.text]))
    document = model.document_share(lines, len(texts))
    model.slope, model.intercept = _calibrate(document, labels)
    return model


def _fit_field(model: QualityModel, around: list[np.ndarray], lines: Lines, state: np.ndarray,
               steps: int, penalty: float = 1.0) -> None:
    """Raise the likelihood of the line states (Adam on the whole sample)."""
    adjacent = lines.text[1:] == lines.text[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (state[:-1][adjacent].astype(int), state[1:][adjacent].astype(int)), 1)
    shape = model.weights.shape
    columns = np.arange(shape[1]) * BINS
    theta = np.concatenate((model.weights.ravel(), model.transition.ravel()))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        model.weights, model.transition = theta[:-4].reshape(shape), theta[-4:].reshape(2, 2)
        good, expected = _marginals(_emissions(model.weights, around), lines.text, model.transition)
        error = good - state
        slopes = []
        for bins in around:
            there = bins[:, 0] >= 0
            slopes.append(np.bincount((bins[there] + columns).ravel(),
                                      np.repeat(error[there], shape[1]), shape[1] * BINS))
        slope = np.concatenate((*slopes, (expected - seen).ravel())) + penalty * theta
        slope /= len(state)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        theta = theta - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model.weights, model.transition = theta[:-4].reshape(shape), theta[-4:].reshape(2, 2)


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve from values to the rate of label 1 (Newton's method)."""
    design = np.stack([values, np.ones_like(values)], axis=1)
    theta = np.zeros(2)
    for _ in range(30):
        rate = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (rate - labels) + 0.01 * theta
        curve = (design * (rate * (1 - rate))[:, None]).T @ design + 0.01 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(theta[0]), float(theta[1])


def score_quality(documents: DataFrame, labels: DataFrame, columns: tuple[str, ...] = ("doc_id",),
                  sample_rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """``columns``, the quality ``score`` (0 to 1) and ``predicted`` (score >= threshold).

    ``labels`` (``doc_id``, ``label``: 1 good, 0 bad) are the rows that the field may learn
    from; at most ``sample_rows`` of them are used. Only the text decides. Every row gets a
    result: null, empty and blank texts have no line and score lowest, repeated rows score
    alike, and without usable labels all scores are equal. Columns of the documents that are
    named like a result give way to it.
    """
    columns = [name for name in columns if name not in ("score", "predicted")]
    texts, marks = sample_labelled(documents, labels, sample_rows, SAMPLE_CHARS)
    shared = documents.sparkSession.sparkContext.broadcast(fit_quality(texts, marks))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(part) for _, part in text_chunks(batch["text"])]
            yield pa.record_batch([*(batch[name] for name in columns),
                                   pa.array(np.concatenate(found or [np.zeros(0)]))], [*columns, "score"])

    schema = documents.select(*columns).withColumn("score", F.lit(0.0)).schema
    return (map_texts(documents.select(*dict.fromkeys([*columns, "text"])), score, schema)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
