"""Stream review uploads into the catalogue, exactly once across restarts.

The upload stream reads upload-line files as they land. Each micro-batch is loaded by
``bulk_load_reviews`` under a run identity made of the checkpoint's id and the batch id;
Spark re-runs an unfinished batch with the same id after a restart, and the store
skips the writes that batch already committed, so no line is lost or appended twice.

The daily rating stream commits per (product, day) counts and rating sums of each
micro-batch under its batch id, so the totals are exact across restarts and rows however
late still count; no watermark drops anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio import schema as S
from folio.plans.uploads import accepted_uploads, bulk_load_reviews
from folio.sources.store import TableStore
from folio.streaming.identity import batch_run_id

DAILY_CHANGES = "daily_rating_changes"
DAILY_SCHEMA = S._schema(("asin", S.S), ("review_date", S.D), ("review_count", S.L),
                         ("rating_sum", S.L), ("batch_id", S.L))


def read_upload_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Upload lines (``review_upload`` schema) from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(S.REVIEW_UPLOAD)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_review_upload_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                               name: str = "review_uploads", available_now: bool = True
                               ) -> StreamingQuery:
    """Append every accepted upload line to ``review`` as it arrives."""
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        bulk_load_reviews(batch, store, batch_run_id(batch.sparkSession, checkpoint, name, batch_id))

    writer = (stream.writeStream.foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_daily_rating_stream(stream: DataFrame, product: Callable[[], DataFrame], store: TableStore,
                              checkpoint: str, name: str = "daily_rating",
                              available_now: bool = True) -> StreamingQuery:
    """Maintain review counts and rating sums per (asin, review_date).

    ``product`` returns the product table; it is called for each micro-batch, so that products
    added since the stream began are known.

    Each micro-batch is judged as a batch query (so adaptive execution can broadcast the
    batch's few products instead of shuffling the product table) and its per-key counts
    and rating sums are committed to the ``daily_rating_changes`` table under the batch
    id; a re-run batch is skipped. ``daily_rating_view`` adds the batches up, late rows
    included however late.
    """
    def write_totals(batch: DataFrame, batch_id: int) -> None:
        totals = (accepted_uploads(batch, product())
                  .groupBy("asin", "review_date")
                  .agg(F.count(F.lit(1)).alias("review_count"),
                       F.sum("rating").cast("bigint").alias("rating_sum"))
                  .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        store.append(DAILY_CHANGES, totals, batch_run_id(batch.sparkSession, checkpoint, name, batch_id))

    writer = (stream.writeStream.foreachBatch(write_totals)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_rating_view(store: TableStore) -> DataFrame:
    """Count and mean rating per (asin, review_date) over every committed batch."""
    totals = (store.read(DAILY_CHANGES, DAILY_SCHEMA).groupBy("asin", "review_date")
              .agg(F.sum("review_count").alias("review_count"), F.sum("rating_sum").alias("s")))
    return totals.select("asin", "review_date", "review_count",
                         (F.col("s").cast("double") / F.col("review_count")).alias("avg_rating"))
