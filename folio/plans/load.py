"""Load catalogue dumps into the six tables: fresh, incremental, strict and restartable.

A load parses the dump once (the parsed lines are staged as a table of the run, so a
restart does not parse again), builds the new rows of every table, quarantines what
it cannot load with a reason, writes them aside, validates them and then makes them part of
all tables in one commit. A load that stops earlier leaves every table as it was; running it
again with the same identity finishes it, and a run already committed writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce
from threading import Lock
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schema as S
from folio.operators import dump as D
from folio.operators import integrity as I
from folio.operators import normalize as N
from folio.session import at_once, materialize
from folio.sources.store import TableStore

QUARANTINE = "quarantine"
# Quarantine reasons that only warn; every other reason stops a strict load.
WARNING_REASONS = ("bad_date", "no_match")


class LoadValidationError(RuntimeError):
    """The new rows break an integrity rule; nothing was written."""

    def __init__(self, violations: DataFrame):
        super().__init__("new rows violate integrity rules")
        self.violations = violations


class LoadRefused(RuntimeError):
    """A strict load found faults that must stop it; nothing was written."""

    def __init__(self, faults: DataFrame):
        super().__init__("the dump holds faults that stop a strict load")
        self.faults = faults


@dataclass
class LoadPlan:
    """Every DataFrame one load computes, before anything is written."""

    parsed: DataFrame
    records: DataFrame
    accepted: DataFrame
    reviews: DataFrame
    new_rows: dict[str, DataFrame]
    quarantine: DataFrame
    stored_asins: DataFrame
    existing: dict[str, DataFrame]
    offered: dict[str, DataFrame] = field(default_factory=dict)


def _empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], S.TABLES[name]) for name in S.TABLE_ORDER}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def plan_load(lines: DataFrame, existing: dict[str, DataFrame] | None = None,
              store: TableStore | None = None, run_id: str | None = None) -> LoadPlan:
    """Compute the new rows of every table and the quarantine for one dump.

    ``lines`` are dump lines ``(source_file, line_no, text)``; ``existing`` the tables
    as they stand (empty tables when omitted). With a ``store`` and ``run_id`` the
    parsed lines are kept in the store, so that a restart does not parse again.
    """
    spark = lines.sparkSession
    existing = existing or _empty_tables(spark)

    parsed = D.parse_lines(lines.select("source_file", "line_no", "text"))
    if store is not None and run_id:
        stage = f"_run_{run_id}_parsed"
        store.append(stage, parsed, f"{run_id}-parsed")
        parsed = store.read_batch(stage, f"{run_id}-parsed", None)
    else:
        parsed = materialize(parsed)
    records = materialize(D.parse_records(parsed))
    accepted = N.accepted_records(records)

    offset = (store.id_max("category") or 0) + 1 if store is not None else None
    product_new, category_new = at_once(spark, lambda: N.dedup_products(accepted, existing["product"]),
                                        lambda: N.build_categories(accepted, existing["category"], offset))
    # Written out, so that joins with the reviews of very popular products can be split.
    stored_asins = materialize(existing["product"].select("asin").unionByName(product_new.select("asin")).distinct())

    category_all = existing["category"].unionByName(
        category_new.select(*S.CATEGORY.fieldNames()))

    pairs = N.build_product_categories(accepted, category_all, stored_asins)
    pairs_new = pairs.join(existing["product_category"], ["asin", "category_id"], "left_anti")

    reviews = materialize(N.judge_reviews(D.parse_reviews(parsed, records), stored_asins))
    kept_reviews = N.accepted_reviews(reviews)
    top_id = (store.id_max("review") if store is not None
              else existing["review"].agg(F.max("review_id")).first()[0])
    review_new = N.build_reviews(kept_reviews, N.file_ranks(lines), (top_id or 0) + 1)
    reviewer_new = N.build_reviewers(kept_reviews, existing["reviewer"])

    similar_new = (N.build_similar(accepted, stored_asins)
                   .join(existing["similar_product"], ["asin", "similar_asin"], "left_anti"))

    quarantine = _union_all([
        D.parse_rejects(parsed),
        N.record_rejects(records),
        N.pair_rejects(accepted, stored_asins),
        N.review_rejects(reviews),
    ])
    new_rows = {
        "product": product_new.select(*S.PRODUCT.fieldNames()),
        "category": category_new.select(*S.CATEGORY.fieldNames()),
        "product_category": pairs_new.select(*S.PRODUCT_CATEGORY.fieldNames()),
        "reviewer": reviewer_new.select(*S.REVIEWER.fieldNames()),
        "review": review_new.select(*S.REVIEW.fieldNames()),
        "similar_product": similar_new.select(*S.SIMILAR_PRODUCT.fieldNames()),
    }
    offered = {
        "product": accepted,
        "category": N.category_names(accepted),
        "product_category": N.record_categories(accepted, category_all),
        "reviewer": reviewer_new,
        "review": review_new,
        "similar_product": N.offered_similar(accepted, stored_asins),
    }
    return LoadPlan(parsed, records, accepted, reviews, new_rows, quarantine, stored_asins,
                    existing, offered)


def validate_new_rows(new: dict[str, DataFrame], existing: dict[str, DataFrame]) -> DataFrame:
    """Integrity violations of the new rows, parents taken from existing plus new rows.

    Existing rows are not checked again.
    """
    after = {name: existing[name].unionByName(new[name]) for name in S.TABLE_ORDER}
    local = I.validate_tables(new).where(~F.col("rule").startswith("foreign_key:"))
    foreign_parts = []
    for child, column, parent, parent_column in S.FOREIGN_KEYS:
        keys = after[parent].select(F.col(parent_column).alias(column))
        per_key = (new[child].where(F.col(column).isNotNull()).groupBy(column)
                   .agg(F.count(F.lit(1)).alias("n")))
        missing = per_key.join(keys, column, "left_anti")
        foreign_parts.append(missing.groupBy().agg(F.coalesce(F.sum("n"), F.lit(0))
                                                   .alias("violations"))
                             .select(F.lit(child).alias("table_name"),
                                     F.lit(f"foreign_key:{column}").alias("rule"), "violations"))
    foreign = _union_all(foreign_parts).where(F.col("violations") > 0)
    return local.unionByName(foreign)


def faults(plan: LoadPlan) -> DataFrame:
    """Quarantine reasons that stop a strict load, with their row counts."""
    return (plan.quarantine.where(~F.col("reason").isin(*WARNING_REASONS))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("fault_count")))


def write_load(plan: LoadPlan, store: TableStore, run_id: str, since: int,
               on_step: Callable[[str], None] | None = None) -> None:
    """Write every table's new rows aside, validate them as written, then commit them at once.

    The tables are written side by side; ``on_step`` hears of each when it is written. Each table's
    rows are computed once, and the checks read what was written. ``since`` is the
    store's version that the plan was made from.
    """
    one_step = Lock()

    def write(name: str, rows: DataFrame) -> str:
        folder = store.stage(name, rows, f"{run_id}-{name}")
        if on_step:
            with one_step:
                on_step(name)
        return folder

    tables = {**plan.new_rows, QUARANTINE: plan.quarantine}
    staged = dict(zip(tables, at_once(store.spark, *[partial(write, name, rows) for name, rows in tables.items()])))
    new = {name: store.read_staged(name, staged[name], S.TABLES[name]) for name in S.TABLE_ORDER}
    violations = validate_new_rows(new, plan.existing)
    if not violations.isEmpty():
        raise LoadValidationError(materialize(violations))
    store.commit(staged, since=since)


def store_tables(store: TableStore) -> dict[str, DataFrame]:
    """The six tables in the store."""
    return {name: store.read(name, S.TABLES[name]) for name in S.TABLE_ORDER}


def load_catalog(lines: DataFrame, store: TableStore, run_id: str,
                 on_step: Callable[[str], None] | None = None,
                 strict: bool = False) -> LoadPlan | None:
    """Load a dump into the store's tables, inserting only absent keys.

    Existing rows are never updated; reviews always append. All tables change together when the
    load is complete. The same ``run_id`` may be used again after an interruption; a run that was
    completed before writes nothing and returns None.
    """
    if store.committed(QUARANTINE, f"{run_id}-{QUARANTINE}"):
        return None
    since = store.version()
    plan = plan_load(lines, store_tables(store), store, run_id)
    if strict:
        found = faults(plan)
        if not found.isEmpty():
            raise LoadRefused(materialize(found))
    write_load(plan, store, run_id, since, on_step)
    return plan


def table_counts(store: TableStore, before: dict[str, int] | None = None) -> DataFrame:
    """Rows per table now, and how many were added since ``before``."""
    rows = []
    for name in S.TABLE_ORDER:
        stored = store.read(name, S.TABLES[name]).count()
        added = stored - (before or {}).get(name, 0)
        rows.append((name, added, stored))
    return store.spark.createDataFrame(rows, "table_name string, added bigint, stored bigint")


def load_summary(plan: LoadPlan) -> DataFrame:
    """Per table: rows the load offered and rows the table holds afterwards."""
    spark = plan.parsed.sparkSession
    rows = []
    for name in S.TABLE_ORDER:
        submitted = plan.offered[name].count()
        stored = plan.existing[name].count() + plan.new_rows[name].count()
        rows.append((name, submitted, stored))
    return spark.createDataFrame(rows, "table_name string, submitted bigint, stored bigint")
