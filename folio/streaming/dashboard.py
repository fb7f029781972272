"""Keep the dashboard's review reports current while review uploads arrive.

The store holds running totals per product and per customer, and the reports that follow from
them. Each micro-batch adds its accepted lines to the totals and commits these and the new
reports at once under the batch's run identity, so a restarted batch is neither lost nor counted
twice. Reviews are never read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folio import schema as S
from folio.operators import reports as R
from folio.plans.uploads import accepted_uploads
from folio.session import BROADCAST_ROWS, materialize
from folio.sources.store import REPLACE, TableStore
from folio.streaming.identity import batch_run_id

PRODUCT_TOTALS, REVIEWER_TOTALS, REPORTS = "dashboard_products", "dashboard_reviewers", "dashboard_reports"
SCHEMAS = {
    PRODUCT_TOTALS: S._schema(("asin", S.S), ("helpful_sum", S.L), ("review_count", S.L)),
    REVIEWER_TOTALS: S._schema(("product_group", S.S), ("customer_id", S.S), ("review_count", S.L)),
    REPORTS: S._schema(("report", S.S), ("pos", S.I), ("product_group", S.S), ("name", S.S), ("value", T.DoubleType())),
}
SUMS = ("helpful_sum", "review_count")


def _reports(tables: dict[str, DataFrame], products: DataFrame, reviewers: DataFrame) -> DataFrame:
    """The three reports in one table: ``report, pos, product_group, name, value``."""
    parts = [
        ("most_helpful_products", R.rank_products(tables["product"], products), None, "asin", "avg_helpful"),
        ("most_helpful_categories", R.rank_categories(tables["category"], tables["product_category"], products),
         None, "category_name", "avg_helpful"),
        ("top_reviewers", R.rank_reviewers(reviewers), "product_group", "customer_id", "review_count"),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(report).alias("report"), "pos",
                    (F.col(group) if group else F.lit(None).cast("string")).alias("product_group"),
                    F.col(name).alias("name"), F.col(value).cast("double").alias("value"))
        for report, rows, group, name, value in parts])


def _sum_up(rows: DataFrame) -> DataFrame:
    """One row per key of the totals."""
    keys = [c for c in rows.columns if c not in SUMS]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c in SUMS])


def _add_totals(stored: DataFrame, new: DataFrame, few: int = BROADCAST_ROWS) -> DataFrame:
    """The ``stored`` totals with ``new`` ones added, both with one row per key.

    A micro-batch changes few totals. They are sent to the stored ones, which are many and stay
    where they are read.
    """
    new = materialize(new)
    if new.count() > few:
        return _sum_up(stored.unionByName(new))
    keys = [c for c in stored.columns if c not in SUMS]

    def same(left: DataFrame, right: DataFrame) -> Column:
        return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in keys])

    known = materialize(stored.join(F.broadcast(new), same(stored, new), "left_semi").select(*keys))
    first = new.join(F.broadcast(known), same(new, known), "left_anti")
    more = new.select(*keys, *[F.col(c).alias(f"more_{c}") for c in new.columns if c in SUMS])
    raised = stored.join(F.broadcast(more), same(stored, more), "left").select(
        *[stored[c] + F.coalesce(more[f"more_{c}"], F.lit(0)) if c in SUMS else stored[c] for c in stored.columns])
    return raised.toDF(*stored.columns).unionByName(first)


def _add_reviews(reviews: DataFrame, tables: dict[str, DataFrame], store: TableStore, run_id: str) -> None:
    """Add reviews to the totals and bring the reports up to date, in one commit."""
    since, staged, totals = store.version(), {}, {}
    for name, new in ((PRODUCT_TOTALS, R.review_stats(reviews)),
                      (REVIEWER_TOTALS, R.reviewer_counts(tables["product"], reviews))):
        total = new.select(*SCHEMAS[name].fieldNames())
        if store.has_table(name):
            total = _add_totals(store.read(name, SCHEMAS[name]), total)
        staged[name] = store.stage(name, total, f"{run_id}-{name}")
        totals[name] = store.read_staged(name, staged[name], SCHEMAS[name])
    reports = _reports(tables, totals[PRODUCT_TOTALS], totals[REVIEWER_TOTALS])
    staged[REPORTS] = store.stage(REPORTS, reports, f"{run_id}-{REPORTS}")
    store.commit(staged, REPLACE, since)


def start_dashboard_stream(stream: DataFrame, tables: Callable[[], dict[str, DataFrame]], review: DataFrame,
                           store: TableStore, checkpoint: str, name: str = "dashboard",
                           available_now: bool = True) -> StreamingQuery:
    """Keep ``most_helpful_products``, ``most_helpful_categories`` and ``top_reviewers`` current.

    ``stream`` brings upload lines; those a bulk load accepts count, however late. ``review`` holds
    the reviews so far and is read once, when the store has no reports yet. ``tables`` returns
    product, category and product_category; it is called for each micro-batch. A review counts
    for the product group that its product has when it arrives.
    """
    if not store.has_table(REPORTS):
        _add_reviews(review, tables(), store, f"{name}-start")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(batch.sparkSession, checkpoint, name, batch_id)
        if not store.committed(REPORTS, f"{run_id}-{REPORTS}"):
            now = tables()
            _add_reviews(materialize(accepted_uploads(batch, now["product"])), now, store, run_id)

    writer = (stream.writeStream.foreachBatch(add_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_reports(store: TableStore) -> DataFrame:
    """The reports as of the last micro-batch: ``report, pos, product_group, name, value``."""
    return store.read(REPORTS, SCHEMAS[REPORTS])
