"""Licence statements in documents, found by diagonal voting.

All runs of three words of a document are joined with those of known statements. A statement
that stands in the text matches at one offset throughout, a diagonal; words put in or left out
move the rest of it to a diagonal close by. Matches are counted per diagonal, neighbouring
diagonals are merged into spans, and spans that hold enough of the statement are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.text_kernels import join_texts, mix, span_hashes, text_chunks, words

GRAM_WORDS = 3
# Matched places of a statement are the bits of one number.
MOST_WORDS = 64 + GRAM_WORDS - 1
MERGE_DISTANCE = 4    # diagonals up to this far apart belong to one span
LEAST_DENSITY = 0.5   # share of a span's places that match

_APART = np.ones(256, bool)
_APART[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


class Statement(NamedTuple):
    """A licence statement of 3 to 66 words, its label, and the share of it that must be found.

    With a share of 1, its words must stand together unchanged.
    """

    label: str
    text: str
    share: float = 1.0


# Telling sentences of common licences, and short ways to name one.
COMMON = [
    Statement("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                     "and associated documentation files, to deal in the Software without restriction", 0.6),
    Statement("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of "
                          "the License at http://www.apache.org/licenses/LICENSE-2.0", 0.6),
    Statement("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met", 0.6),
    Statement("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                     "fee is hereby granted", 0.7),
    Statement("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", 0.7),
    Statement("gpl-3", "GNU General Public License version 3"),
    Statement("gpl-2", "GNU General Public License version 2"),
    Statement("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation",
              0.7),
    Statement("cc-by", "licensed under a Creative Commons Attribution"),
    Statement("cc0", "CC0 1.0 Universal"),
    Statement("unlicense", "This is free and unencumbered software released into the public domain", 0.7),
]


def word_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of three words, where each text's begin, and each text's number of words.

    Words are runs of ASCII letters and digits, in any case, and of characters beyond ASCII.
    """
    data, starts, _ = join_texts(texts)
    word_starts, word_ends, first = words(data, starts, _APART)
    hashes = span_hashes(data, word_starts, word_ends)
    rolled = np.zeros(max(0, len(hashes) - GRAM_WORDS + 1), np.uint64)
    for k in range(GRAM_WORDS):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + len(rolled)]
    count = np.diff(first)
    grams = np.maximum(count - GRAM_WORDS + 1, 0)
    # The last words of a text begin no run within it.
    inside = np.arange(len(rolled)) < np.repeat(first[:-1] + grams, count)[:len(rolled)]
    return mix(rolled[inside]).view(np.int64), np.append(0, np.cumsum(grams)), count


def _places(statements: list[Statement]) -> list[tuple[int, int, int]]:
    """(statement, place, hash) of all their runs of three words."""
    grams, bounds, count = word_grams([statement.text.encode() for statement in statements])
    if len(count) and not GRAM_WORDS <= min(count) <= max(count) <= MOST_WORDS:
        raise ValueError(f"statements must have {GRAM_WORDS} to {MOST_WORDS} words")
    return [(k, place, gram) for k, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:]))
            for place, gram in enumerate(grams[begin:end].tolist())]


def license_spans(documents: DataFrame, statements: list[Statement]) -> DataFrame:
    """Where licence statements stand in documents: one row per span.

    Columns: ``row`` (one number per row of ``documents``), ``doc_id``, ``n_words``,
    ``statement`` (its index), ``label``, ``first_word`` and ``last_word`` (from 0) and ``share``
    (how much of the statement is there). A row without any span comes out once, with nulls from
    ``statement`` on; so do null, empty and very short texts. Repeated rows are searched each on
    their own. Other columns of the documents are not looked at.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    places = spark.createDataFrame(_places(statements), "statement int, place int, gram long")
    known = spark.createDataFrame(
        [(k, s.label, float(s.share), sum(1 for p in _places([s]))) for k, s in enumerate(statements)],
        "statement int, label string, least double, grams int")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch["text"]):
                grams, bounds, count = word_grams(texts)
                yield pa.record_batch({
                    "row": batch["row"].slice(first, len(texts)), "doc_id": batch["doc_id"].slice(first, len(texts)),
                    "n_words": pa.array(count), "grams": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams))})

    own = ["row", "doc_id", "n_words"]
    scanned = (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
               .mapInArrow(scan, f"row long, doc_id {kind}, n_words long, grams array<long>")
               .select(*own, F.posexplode_outer("grams").alias("position", "gram")))
    # The first place of each document stays, matched or not. Statements are a short list.
    hits = (scanned.join(F.broadcast(places), "gram", "left")
            .where(F.col("statement").isNotNull() | (F.coalesce("position", F.lit(0)) == 0))
            .join(F.broadcast(known), "statement", "left").repartition("row"))
    diagonals = (hits.groupBy(*own, "statement", "label", "least", "grams", (F.col("position") - F.col("place")).alias("diagonal"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"), F.count("place").alias("votes"),
                      F.min("position").alias("first_word"), F.max("position").alias("last_gram")))
    along = Window.partitionBy("row", "statement").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("least") < 1, MERGE_DISTANCE).otherwise(0)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy(*own, "statement", "label", "least", "grams", "span")
             .agg(F.bit_or("found").alias("found"), F.sum("votes").alias("votes"),
                  F.min("first_word").alias("first_word"), F.max("last_gram").alias("last_gram"))
             .withColumn("share", F.bit_count("found") / F.col("grams")))
    dense = F.col("votes") >= LEAST_DENSITY * (F.col("last_gram") - F.col("first_word") + 1)
    holds = F.coalesce((F.col("share") >= F.col("least")) & dense, F.lit(False))
    # Of the documents' rejected spans, one row without a statement remains.
    kept = lambda column: F.when(holds, column)
    found = spans.select(*own, *[kept(F.col(name)).alias(name) for name in ("statement", "label", "first_word")],
                         kept(F.col("last_gram") + GRAM_WORDS - 1).alias("last_word"), kept(F.col("share")).alias("share"))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.col("statement").isNull(), "statement", "first_word"))
    return found.withColumn("rank", rank).where(F.col("statement").isNotNull() | (F.col("rank") == 1)).drop("rank")
