"""Pack tokenised documents into training sequences of fixed capacity by best fit.

Documents are range-sorted by length, longest first, and matched with the gaps of open
sequences: each takes the smallest gap that it fits. Documents of one length are alike to
the packing, and so are gaps of one size, so a sweep matches whole runs of them: the k-th
document of a length goes to the k-th place in the gaps. The sweeps need only the number of
documents per length (at most ``capacity`` numbers); ranking and placing the documents is
spread over the executors, and no sequence is ever gathered in one place.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm.text_kernels import map_texts, text_chunks
from folio.session import materialize

CAPACITY = 1024
# Placements up to this many rows are sent to every executor; more are joined by shuffling.
BROADCAST_ROWS = 200_000
# How byte-level tokenizers cut a text into words before merging bytes.
BYTE_LEVEL_WORDS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, for a tokenizer's JSON definition.

    Plain byte-level vocabularies run in tiktoken, which gives the same ids about eight
    times faster; all others in tokenizers. A special token written out in a text gets its own id.
    """
    parts = json.loads(definition)
    model, words = parts["model"], parts.get("pre_tokenizer") or {}
    added = parts.get("added_tokens", [])
    if (model["type"] == "BPE" and words.get("type") == "ByteLevel" and words.get("use_regex", True)
            and not words.get("add_prefix_space") and not parts.get("normalizer")
            and not any(token.get(flag) for token in added for flag in ("lstrip", "rstrip", "single_word"))):
        # The vocabulary writes bytes as characters: printable ones as themselves, the
        # others, in order, as the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in plain]
        byte_of = {chr(byte): byte for byte in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in added}
        ranks = {bytes(map(byte_of.get, token)): number for token, number in model["vocab"].items()
                 if token not in special}
        fast = tiktoken.Encoding("corpus", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks,
                                 special_tokens=special)
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses the cores
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int,
                 capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``token_ids`` (little-endian unsigned 32-bit numbers). ``end_id`` ends
    every document. Of a document that is cut, the first piece takes what is left over and
    all others are full. Null and empty texts are one piece with the end alone.
    ``tokenizer_file`` is read on the driver and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        for batch in batches:
            for first, texts in text_chunks(batch["text"], 1 << 20):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(texts, first):
                    found = np.append(encode(text.decode("utf-8", "replace")), end_id).astype("<u4")
                    bounds = [0, *range((len(found) - 1) % capacity + 1, len(found) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        ids.append(found[start:end].tobytes())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
                    "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()), "token_ids": pa.array(ids, pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(
        documents.select("doc_id", "text"), cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


class Placement(NamedTuple):
    """Where the pieces of one length from one rank to another go.

    From sequence ``sequence`` on, each takes ``each`` of them, at ``offset`` and after.
    """

    length: int
    first_rank: int
    last_rank: int
    sequence: int
    each: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    One sweep per length, longest first: its pieces go to the smallest gaps that hold them,
    gaps are updated, and pieces without a gap open new sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: (first sequence, number)
    placements: list[Placement] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for size in sorted(size for size in gaps if size >= length):
            runs, gaps[size] = gaps[size], []
            for start, number in runs:
                each = size // length
                placed = min(left, number * each)
                used = _place(placements, gaps, length, rank, placed, start, each, size, capacity)
                rank, left = rank + placed, left - placed
                if used < number:
                    gaps[size].append((start + used, number - used))
            if not left:
                break
        if left:
            each = capacity // length
            sequences += _place(placements, gaps, length, rank, left, sequences, each, capacity, capacity)
        gaps = defaultdict(list, {size: runs for size, runs in gaps.items() if runs and size})
    return placements


def _place(placements: list[Placement], gaps: dict[int, list[tuple[int, int]]], length: int,
           rank: int, pieces: int, start: int, each: int, size: int, capacity: int) -> int:
    """Put pieces into gaps of one size, ``each`` per gap; the number of gaps touched."""
    full, rest = divmod(pieces, each)
    for number, take, at in ((full, each, start), (1 if rest else 0, rest, start + full)):
        if number:
            placements.append(Placement(length, rank, rank + number * take - 1, at, take,
                                        capacity - size))
            gaps[size - take * length].append((at, number))
            rank += number * take
    return full + (1 if rest else 0)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. Other columns are kept, but for those
    named like the two new ones, so keep the
    rows small: token ids can be joined back by piece afterwards. Equal rows are packed as
    pieces of their own, and an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Range partitioning samples its input; what is sorted must not be computed twice.
    stored = materialize(pieces)
    order = [F.col("length").desc(), *[c for c in ("doc_id", "piece") if c in stored.columns]]
    in_order = materialize(
        stored.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id()))
    runs = in_order.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_place").alias("_first")).collect()
    # A run for each length and for each border between two partitions.
    before: dict[int, int] = defaultdict(int)
    offsets = []
    for run in sorted(runs, key=lambda run: run["_part"]):
        offsets.append((run["_part"], run["length"], before[run["length"]] - run["_first"]))
        before[run["length"]] += run["_n"]
    placements = best_fit(before, capacity)
    offset_table = spark.createDataFrame(offsets, "_part int, length long, _shift long")
    table = spark.createDataFrame(
        placements, "length long, _from long, _to long, _sequence long, _each long, _offset long")
    if len(offsets) + len(placements) <= BROADCAST_ROWS:
        offset_table, table = F.broadcast(offset_table), F.broadcast(table)
    ranked = (in_order.join(offset_table, ["_part", "length"])
              .withColumn("_rank", F.col("_place") + F.col("_shift")))
    placed = ranked.join(table, (ranked["length"] == table["length"])
                         & F.col("_rank").between(F.col("_from"), F.col("_to"))).drop(table["length"])
    within = F.col("_rank") - F.col("_from")
    return placed.select(
        *pieces.columns, (F.col("_sequence") + F.floor(within / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + within % F.col("_each") * F.col("length")).alias("offset"))
