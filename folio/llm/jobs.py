"""One job per operator, over a folder of ``<table>.parquet``.

Each takes the session and the folder, reads whole tables and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (decontaminate, labelled, language, licenses, near_duplicates, neighbours, packing, pii,
                       quality, toxicity, url_filter, whitening)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
URL_RULES = [
    url_filter.Rule(url_filter.ALLOW, "org"), url_filter.Rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/en/1"), url_filter.Rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com", "/de/"),
]


# Phrases that name a licence, and the label of each.
LICENSE_PHRASES = [
    licenses.Statement("mit", "under the mit license"), licenses.Statement("apache-2", "apache license version 2"),
    licenses.Statement("cc-by-nc", "cc by nc"),
]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key() -> bytes:
    """The secret of the surrogates, from ``FOLIO_SURROGATE_KEY``.

    Whoever knows it can undo the replacement, so set one of your own; the default only
    serves trials.
    """
    return os.environ.get("FOLIO_SURROGATE_KEY", "trial").encode()[:64]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity; a quarter of the labels is held out of the fit."""
    held_out = labelled.held_out(F.col("doc_id"), 4, 2)
    known = _read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(_read(spark, folder, "documents"), known)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    found = decontaminate.find_benchmark_items(_read(spark, folder, "documents").select("doc_id", "text"),
                                               _read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each with one document to keep."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a quarter is held out of the fit."""
    documents = _read(spark, folder, "documents")
    held_out = labelled.held_out(F.col("doc_id"), 4, 2)
    known = documents.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    found = language.identify_language(documents, known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece."""
    return pack_documents(_read(spark, folder, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Where each piece of the documents goes, with a checksum of its token ids."""
    pieces = packing.token_pieces(documents, tokenizer_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                             F.crc32("token_ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality; a fifth of the labels is held out of the fit."""
    held_out = labelled.held_out(F.col("doc_id"), 5, 0)
    known = _read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(_read(spark, folder, "documents"), known)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data, and how many were put in."""
    replaced = pii.replace_entities(_read(spark, folder, "documents"), surrogate_key())
    return replaced.select("doc_id", "text", "entities")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(_read(spark, folder, "pages"), URL_RULES)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their four leading components; ``deviation`` is null beyond 64 bits."""
    placed = whitening.whiten(_read(spark, folder, "embeddings"), 4)
    return placed.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name: where the phrases stand, and the labels of all statements."""
    spans = licenses.license_spans(_read(spark, folder, "documents"), LICENSE_PHRASES + licenses.COMMON)
    phrase = F.col("statement") < len(LICENSE_PHRASES)
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    start = F.when(phrase, F.col("first_word").cast("long"))
    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count_if(phrase).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
                 joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
                 F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row"))
