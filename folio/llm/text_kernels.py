"""Vectorised numpy kernels over batches of texts, shared by the text operators.

A batch of texts is joined into one byte array with a line feed after each text, so
that no word, line or n-gram spans two texts. Every kernel is linear in the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are handled together up to this many bytes, which bounds the temporary arrays.
CHUNK_BYTES = 1 << 18
# Texts reach a Python worker in batches of about this many bytes.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# A random value for each byte; upper and lower case have the same one.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
# Powers of an odd base and of its inverse modulo 2^64, for one block of a text.
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS, _INVERSE = (np.multiply.accumulate(np.append(np.uint64(1), np.full(_BLOCK, base, np.uint64)))
                     for base in (_BASE, pow(_BASE, -1, 2**64)))


def map_texts(documents: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``documents.mapInArrow``, with the texts handed over in batches of a few megabytes.

    This lowers the session's ``spark.sql.execution.arrow.maxBytesPerBatch``, as a worker holds
    each batch several times. A longer text is a batch of its own.
    """
    conf = documents.sparkSession.conf
    if int(conf.get(_BATCH_LIMIT).rstrip("b")) > BATCH_BYTES:
        conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    return documents.mapInArrow(function, schema)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts into runs of about ``limit`` bytes: (first row, texts).

    Null texts come out empty. A text longer than the limit is a run of its own. Only one run
    at a time is turned into Python objects.
    """
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    texts = column.cast(kind)
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, done = 0, 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, [text or b"" for text in texts.slice(first, end - first).to_pylist()]
        first, done = end, ends[end - 1]


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start, end) of the texts joined with a line feed after each."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    return data, ends - lengths, ends


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair; 0 for empty ranges."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[ends] - total[starts]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]`` with A-Z lower-cased.

    Starts and ends must ascend. The bytes are summed in blocks, so that a long text needs no
    long tables.
    """
    before, after, scale = np.zeros((3, len(starts)), np.uint64)
    total, power, inverse = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    for first in range(0, len(data), _BLOCK):
        block = data[first:first + _BLOCK]
        sums = np.cumsum(np.append(total, _BYTE_VALUES[block] * _POWERS[:len(block)] * power))
        begin, end = np.searchsorted(starts, (first, first + _BLOCK))
        before[begin:end] = sums[starts[begin:end] - first]
        scale[begin:end] = _INVERSE[starts[begin:end] - first] * inverse
        begin, end = np.searchsorted(ends, (first, first + _BLOCK), side="right")
        after[begin:end] = sums[ends[begin:end] - first]
        total, power, inverse = sums[-1:], power * _POWERS[-1], inverse * _INVERSE[-1]
    return mix((after - before) * scale + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, starts: np.ndarray,
          apart: np.ndarray = _WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of joined texts: runs without white space, or without the bytes marked in ``apart``.

    Returns their starts, their ends, and the index of the first word of each text,
    with the number of words appended.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(apart[data], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    word_starts, word_ends = edges[::2], edges[1::2]
    first = np.searchsorted(word_starts, starts)
    return word_starts, word_ends, np.append(first, len(word_starts))


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as 64-bit hashes, sorted within the text.

    Returns all hashes and where each text's begin (with the total appended). A text
    of fewer than ``width`` words has one shingle, its whole word sequence; a text
    without words has none.
    """
    data, starts, _ = join_texts(texts)
    word_starts, word_ends, first = words(data, starts)
    hashes = span_hashes(data, word_starts, word_ends)
    factor = np.uint64(0xD6E8FEB86659FD93)
    usable = max(0, len(hashes) - width + 1)
    rolled = np.zeros(usable, np.uint64)
    for k in range(width):
        rolled = rolled * factor + hashes[k:k + usable]
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= width:
            sets.append(distinct(rolled[begin:end - width + 1]))
        elif end > begin:
            whole = np.array([end - begin], np.uint64)
            for k in range(begin, end):
                whole = whole * factor + hashes[k:k + 1]
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds
