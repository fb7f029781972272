"""Language identification with a small byte convolutional network.

Bytes are embedded, filters of several widths slide over fixed-length windows, each
filter keeps its largest answer in the window, and a softmax turns these into language
probabilities. The network is trained in numpy on the driver from a bounded sample and
applied to all windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from folio.llm.labelled import sample_labelled
from folio.llm.text_kernels import join_texts, map_texts, segment_sums, text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 4
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 2000
UNDETERMINED = "und"
# Windows that go through the network together, which bounds its temporary arrays.
BATCH = 256

# Whether each code point is a letter; there are none from the last one on.
_LETTER = np.fromiter((chr(point).isalpha() for point in range(0x40000)), bool)


@dataclass
class LanguageModel:
    """Network weights; ``languages[k]`` is the name of class k."""

    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray    # (longest width * EMBEDDING) x all filters, short ones zero-padded
    bias: np.ndarray
    dense: np.ndarray      # filters x languages
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest answer of each filter, where it was, and the embedded patches."""
        width = max(WIDTHS)
        cells = self.embedding[windows]
        patches = np.concatenate([cells[:, k:WINDOW - width + 1 + k] for k in range(width)], axis=2)
        answers = patches @ self.filters
        return answers.max(axis=1), answers, patches

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), BATCH):
            top = self.pooled(windows[start:start + BATCH])[0]
            out[start:start + BATCH] = _softmax(np.maximum(top + self.bias, 0) @ self.dense
                                                + self.offset)
        return out

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text, averaged over the letters of its windows."""
        windows, text, weight = _windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        found = self.probabilities(windows) * weight[:, None]
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(text, found[:, k], len(texts))
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        best = total.argmax(axis=1)
        names = np.array(self.languages, object)[best]
        scores = np.clip(total[np.arange(len(texts)), best], 0, 1)
        # Less than a whole byte of a window's weight is not from letters.
        for row in np.flatnonzero(np.bincount(text, np.floor(weight), len(texts)) < 1):
            if not any(map(str.isalpha, texts[row].decode("utf-8", "replace"))):
                names[row], scores[row] = UNDETERMINED, 0.0
        return list(names), scores


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def _letters(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to a letter, of any script."""
    letter = _LETTER[data] & (data < 0x80)
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    point = data[lead] & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
    found = _LETTER[np.minimum(point, len(_LETTER) - 1)]
    for k in range(4):
        letter[lead[found & (size > k)] + k] = True
    return letter


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All fixed-length windows of the texts, the text of each, and its bytes of letters.

    The last window of a text is filled up with zero bytes. An empty text has one.
    """
    data, starts, ends = join_texts(texts)
    counts = np.maximum(1, -(-(ends - starts) // WINDOW))
    text = np.repeat(np.arange(len(texts)), counts)
    index = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = starts[text] + index * WINDOW
    end = np.minimum(begin + WINDOW, ends[text])
    places = begin[:, None] + np.arange(WINDOW)
    padded = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
    windows = np.where(places < end[:, None], padded[places], 0)
    return windows, text, segment_sums(_letters(data), begin, end) + 1e-3


def fit_language(texts: list[bytes], labels: np.ndarray, epochs: int = 8,
                 seed: int = 5) -> LanguageModel:
    """Train on texts with language names. With one language, it is always the answer."""
    languages = sorted(set(map(str, labels)))
    rng = np.random.default_rng(seed)
    width, filters = max(WIDTHS), len(WIDTHS) * FILTERS
    mask = np.zeros((width * EMBEDDING, filters), np.float32)
    for k, size in enumerate(WIDTHS):
        mask[:size * EMBEDDING, k * FILTERS:(k + 1) * FILTERS] = 1
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages or [UNDETERMINED], small(256, EMBEDDING),
                          small(*mask.shape) * mask, np.zeros(filters, np.float32),
                          small(filters, max(1, len(languages))),
                          np.zeros(max(1, len(languages)), np.float32))
    if len(languages) < 2:
        return model
    windows, text, weight = _windows(texts)
    target = np.searchsorted(languages, np.asarray(labels, str))[text]
    kept = np.flatnonzero(weight >= 1)
    names = ("embedding", "filters", "bias", "dense", "offset")
    moments = {name: [np.zeros_like(getattr(model, name)) for _ in range(2)] for name in names}
    step = 0
    for _ in range(epochs):
        rng.shuffle(kept)
        for start in range(0, len(kept), 64):
            rows = kept[start:start + 64]
            slopes = _slopes(model, windows[rows], target[rows])
            slopes["filters"] *= mask
            step += 1
            for name in names:
                first, second = moments[name]
                first += 0.1 * (slopes[name] - first)
                second += 0.01 * (slopes[name]**2 - second)
                getattr(model, name)[...] -= (0.01 * first / (1 - 0.9**step)
                                              / (np.sqrt(second / (1 - 0.99**step)) + 1e-7))
    return model


def _slopes(model: LanguageModel, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of one batch."""
    top, answers, patches = model.pooled(windows)
    where = answers.argmax(axis=1)
    active = np.maximum(top + model.bias, 0)
    error = _softmax(active @ model.dense + model.offset)
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    back = (error @ model.dense.T) * (active > 0)
    rows = np.arange(len(target))[:, None]
    at_top = patches[rows, where]                       # batch x filters x patch
    width = max(WIDTHS)
    to_patch = (back[:, :, None] * model.filters.T[None]).reshape(len(target), -1, width, EMBEDDING)
    bytes_at = windows[rows[:, :, None], where[:, :, None] + np.arange(width)]
    embedding = np.stack([np.bincount(bytes_at.ravel(), to_patch[..., k].ravel(), 256)
                          for k in range(EMBEDDING)], axis=1).astype(np.float32)
    return {"embedding": embedding, "filters": np.einsum("bf,bfp->pf", back, at_top),
            "bias": back.sum(axis=0), "dense": active.T @ error, "offset": error.sum(axis=0)}


def identify_language(documents: DataFrame, labels: DataFrame,
                      sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, the predicted ``lang_pred`` and its ``score`` (0 to 1) for every document.

    ``labels`` (``doc_id``, ``label``) name the languages of documents that the network
    may learn from; at most ``sample_rows`` are used. Only the text decides. Every row gets
    a result: a null text or one without letters is ``und`` with score 0, texts of any
    length count with all their windows, repeated rows get equal answers. Without labels
    every text is ``und``.
    """
    texts, names = sample_labelled(documents, labels, sample_rows, SAMPLE_CHARS)
    model = fit_language(texts, names)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], [np.zeros(0)]
            for _, part in text_chunks(batch["text"]):
                found, score = shared.value.predict(part)
                languages += found
                scores.append(score)
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "lang_pred": pa.array(languages, pa.string()),
                                   "score": np.concatenate(scores).astype(np.float64)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(
        documents.select("doc_id", "text"), predict, f"doc_id {kind}, lang_pred string, score double")
