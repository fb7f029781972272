"""Hashed character n-grams, and logistic regression on sparse features."""

from __future__ import annotations

import numpy as np

from folio.llm.text_kernels import distinct


def _char_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of the texts, a line feed after each, and their ends."""
    strings = [text.decode("utf-8", "replace") for text in texts]
    codes = np.frombuffer(("\n".join(strings) + "\n").encode("utf-32-le", "replace"), np.uint32)
    upper = ((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7))
    return codes + 32 * upper.astype(np.uint32), np.cumsum([len(s) + 1 for s in strings])


def char_ngrams(texts: list[bytes], orders: tuple[int, ...], bits: int,
                used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs of the texts' character n-grams.

    N-grams of the given orders are hashed to ``2 ** bits`` buckets; ``used`` keeps some
    buckets only. The end of a text counts as one character.
    """
    codes, ends = _char_codes(texts)
    keys = [np.zeros(0, np.int64)]
    rolled = codes * np.uint32(0x9E3779B1)
    for order in range(2, max(orders) + 1):
        if len(codes) < order:
            break
        rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        rolled = rolled + codes[order - 1:] * np.uint32(0xC2B2AE35)
        if order not in orders:
            continue
        bucket = (rolled * np.uint32(0x27D4EB2F)) >> np.uint32(32 - bits)
        at = np.arange(len(bucket)) if used is None else np.flatnonzero(used[bucket])
        text = np.searchsorted(ends, at, side="right")
        at, text = (x[at + order <= ends[text]] for x in (at, text))
        keys.append((text << bits) | bucket[at])
    pairs = distinct(np.concatenate(keys))
    return pairs >> bits, pairs & ((1 << bits) - 1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray,
                 steps: int = 300, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression on sparse features (Adam on all rows).

    Row ``rows[k]`` has feature ``columns[k]`` with the value ``scale[columns[k]]``.
    Returns the weights and the intercept.
    """
    values = scale[columns]
    theta = np.zeros(len(scale) + 1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    theta[-1] = np.log(share / (1 - share))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        total = np.bincount(rows, theta[columns] * values, len(labels)) + theta[-1]
        error = sigmoid(total) - labels
        slope = np.append(np.bincount(columns, error[rows] * values, len(scale))
                          + penalty * theta[:-1], error.sum()) / len(labels)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        theta -= (0.05 * first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])
