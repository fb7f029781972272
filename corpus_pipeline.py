"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
the input tables. Its result is written, and read again by the next stage. All stages but
the last return documents with their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import decontaminate, jobs, near_duplicates, pii, quality
from folio.session import materialize


def _beside_own(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``change`` returns, with the documents' own columns.

    An operator's results do not touch columns of the documents that have the same names.
    """
    used = ("doc_id", "text")
    own = {name: name if name in used else f"own {name}" for name in docs.columns}
    kept = change(docs.withColumnsRenamed(own)).select(*own.values())
    return kept.withColumnsRenamed({hidden: name for name, hidden in own.items()})


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null, empty and blank texts score lowest and go. Repeated rows score alike; an empty table stays
    empty.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return _beside_own(docs, lambda own: quality.score_quality(own, labels, tuple(own.columns)).where("predicted = 1"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Of rows that repeat an id, one stays. Null, empty and blank texts are like no other and stay,
    as do rows without an id.
    """
    groups = near_duplicates.near_duplicates(docs)
    repeats = materialize(groups.where(~F.col("kept")).select("doc_id").distinct())
    single = docs.join(near_duplicates.sized(repeats), "doc_id", "left_anti").select(*docs.columns)
    again = materialize(docs.groupBy("doc_id").count().where(F.col("doc_id").isNotNull() & (F.col("count") > 1)).select("doc_id"))
    if again.isEmpty():
        return single
    first = single.join(near_duplicates.sized(again), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.join(near_duplicates.sized(again), "doc_id", "left_anti").select(*docs.columns).unionByName(first)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _beside_own(docs, lambda own: decontaminate.find_benchmark_items(own, benchmark).where(F.size("leaks") == 0))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data.

    ``n_chars``, where documents have it, follows the new text. Null and empty texts stay as they are.
    """
    def replace(own: DataFrame) -> DataFrame:
        replaced = pii.replace_entities(own, jobs.surrogate_key())
        if "n_chars" not in docs.columns:
            return replaced
        length = F.when(F.col("entities") > 0, F.length("text")).otherwise(F.col("own n_chars"))
        return replaced.withColumn("own n_chars", length.cast(docs.schema["n_chars"].dataType))

    return _beside_own(docs, replace)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences.

    Null and empty texts are one piece with the end mark alone; repeated rows are packed each.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each result written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
