"""Upkeep of stored tables: repair, refresh from a newer dump, removal of repeated reviews.

Each job takes the tables as they are, works out the new ones and writes them in one commit, so
a job that fails leaves the old tables whole. To change a store in place, give its own tables
and the ``since`` they were read at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio import schema as S
from folio.operators import integrity as I
from folio.operators import normalize as N
from folio.operators.dump import KEYED_LINES_SQL
from folio.session import broadcast_if_small, materialize
from folio.sources.store import REPLACE, TableStore

# The key that names a row, and a further column that may not repeat: the row with the
# smallest key keeps its value.
ROW_KEYS = {"product": ["asin"], "category": ["category_id"], "product_category": ["asin", "category_id"],
            "reviewer": ["customer_id"], "review": ["review_id"], "similar_product": ["asin", "similar_asin"]}
UNIQUE_VALUES = {"product": "product_id", "category": "category_name"}
DOMAIN, UNIQUE, FOREIGN_KEY = "domain", "unique", "foreign_key"


class RepairFailed(RuntimeError):
    """Kept rows still break a rule; nothing was written."""


def _breaks_domain(name: str) -> Column:
    """A mandatory value is missing, or a value is out of range or too long."""
    missing = [F.col(c).isNull() for c in S.TABLES[name].fieldNames() if (name, c) not in S.NULLABLE]
    return reduce(Column.__or__, missing + [F.coalesce(broken, F.lit(False)) for broken in I.domain_faults(name)])


def _without_repeats(rows: DataFrame, name: str) -> DataFrame:
    """Sets ``reason`` on rows that repeat a key or a value that must be unique."""
    key, sound = ROW_KEYS[name], rows.where(F.col("reason").isNull())
    repeated = materialize(sound.groupBy(*key).count().where(F.col("count") > 1).select(*key))
    if not repeated.isEmpty():
        # Of rows with one key, the first in the order of all their values stays.
        order = Window.partitionBy(*key).orderBy(*S.TABLES[name].fieldNames())
        doubled = sound.join(repeated, key, "left_semi").withColumn("place", F.row_number().over(order))
        doubled = doubled.withColumn("reason", F.when(F.col("place") > 1, UNIQUE)).drop("place")
        single = sound.join(repeated, key, "left_anti")
        rows = materialize(reduce(DataFrame.unionByName, [rows.where(F.col("reason").isNotNull()), single, doubled]))
    if name in UNIQUE_VALUES:
        value, column = UNIQUE_VALUES[name], key[0]
        first = materialize(rows.where(F.col("reason").isNull()).groupBy(value)
                            .agg(F.min(column).alias("first"), F.count(F.lit(1)).alias("n"))
                            .where(F.col("n") > 1).select(value, "first"))
        late = F.when(F.col(column) > F.col("first"), UNIQUE)
        rows = rows.join(broadcast_if_small(first), value, "left").withColumn("reason", F.coalesce("reason", late)).drop("first")
    return rows


def _with_parents(rows: DataFrame, name: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Sets ``reason`` on rows that refer to a row that is absent or not kept.

    Only the distinct values without a parent, mostly few, are joined with the rows.
    """
    for child, column, parent, parent_column in S.FOREIGN_KEYS:
        if child == name:
            parents = kept[parent].select(F.col(parent_column).alias(column))
            missing = materialize(rows.where(F.col(column).isNotNull()).select(column).distinct()
                                  .join(parents, column, "left_anti").withColumn("missing", F.lit(FOREIGN_KEY)))
            rows = (rows.join(broadcast_if_small(missing), column, "left")
                    .withColumn("reason", F.coalesce("reason", "missing")).drop("missing"))
    return rows


def judge_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six tables with the first ``reason`` that each row breaks a rule; NULL if none.

    Rows with a missing mandatory value or one outside its domain come first, then those that
    repeat a unique value, then those whose product, category or reviewer is absent or is itself
    at fault.
    """
    judged, kept = {}, {}
    for name in S.TABLES:  # parents before children
        columns = S.TABLES[name].fieldNames()
        rows = tables[name].select(*columns, F.when(_breaks_domain(name), DOMAIN).alias("reason"))
        rows = _with_parents(_without_repeats(rows, name), name, kept)
        judged[name] = materialize(rows.select(*columns, "reason"))
        kept[name] = judged[name].where(F.col("reason").isNull()).drop("reason")
    return judged


def repair_tables(tables: dict[str, DataFrame], store: TableStore, run_id: str, since: int | None = None) -> DataFrame:
    """Write the valid rows of the six tables, and the others to ``<table>_quarantine``.

    All twelve tables change in one commit, after the integrity rules found nothing in the valid
    rows. Returns ``table_name``, ``key_value`` and ``reason`` of the quarantined rows.
    """
    judged = judge_tables(tables)
    kept = {name: rows.where(F.col("reason").isNull()).drop("reason") for name, rows in judged.items()}
    faulty = {name: rows.where(F.col("reason").isNotNull()) for name, rows in judged.items()}
    if not I.validate_tables(kept).isEmpty():
        raise RepairFailed("kept rows break integrity rules")
    store.write_together({**kept, **{f"{name}_quarantine": rows for name, rows in faulty.items()}}, run_id, REPLACE, since)
    return reduce(DataFrame.unionByName, [
        faulty[name].select(F.lit(name).alias("table_name"),
                            F.array(*[F.col(key).cast("string") for key in ROW_KEYS[name]]).alias("key_value"), "reason")
        for name in S.TABLE_ORDER])


def refresh_products(product: DataFrame, records: DataFrame, store: TableStore, run_id: str,
                     since: int | None = None) -> DataFrame:
    """Bring titles, groups and sales ranks up to date with the ``records`` of a newer dump.

    Of the records of one asin that a load accepts, the first counts. A value it lacks replaces
    nothing; unknown asins are not added. Writes the whole product table and returns one row per
    changed value: ``asin, column_name, old_value, new_value``.
    """
    fields = ["title", "product_group", "sales_rank"]
    values = F.struct(*[(F.nullif(F.col(name), F.lit("")) if name != "sales_rank" else F.col(name)).alias(name)
                        for name in fields])
    newest = materialize(N.acceptable(records).groupBy("asin").agg(F.min_by(values, F.struct(*N.ORDER)).alias("new")))
    differs = lambda name: F.col(f"new.{name}").isNotNull() & ~F.col(f"new.{name}").eqNullSafe(F.col(name))
    joined = materialize(product.join(newest, "asin", "left"))
    changes = F.array(*[F.when(differs(name), F.struct(F.lit(name).alias("column_name"),
                                                       F.col(name).cast("string").alias("old_value"),
                                                       F.col(f"new.{name}").cast("string").alias("new_value")))
                        for name in fields])
    updated = joined.select(*[F.coalesce(f"new.{name}", name).alias(name) if name in fields else name
                              for name in S.PRODUCT.fieldNames()])
    store.write_together({"product": updated}, run_id, REPLACE, since)
    return joined.select("asin", F.explode(F.array_compact(changes)).alias("change")).select("asin", "change.*")


def remove_repeated_reviews(review: DataFrame, store: TableStore, run_id: str, since: int | None = None) -> DataFrame:
    """Keep one review of each content, that with the smallest id.

    Reviews that agree in all other columns are repeats; a NULL equals another NULL. Writes the
    remaining reviews and returns the removed ones' ``review_id`` and the ``kept_review_id``.
    """
    content = [name for name in S.REVIEW.fieldNames() if name != "review_id"]
    # Only contents that repeat are joined with the reviews. They are written out, so that a
    # content with very many repeats can be split.
    repeated = materialize(review.groupBy(*content).agg(F.min("review_id").alias("kept_review_id"), F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") > 1).drop("n"))
    other = repeated.select("kept_review_id", *[F.col(name).alias(f"same_{name}") for name in content])
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"same_{name}")) for name in content])
    removed = materialize(review.join(broadcast_if_small(other), same).where(F.col("review_id") != F.col("kept_review_id"))
                          .select("review_id", "kept_review_id"))
    remaining = review.join(broadcast_if_small(removed.select("review_id")), "review_id", "left_anti")
    store.write_together({"review": remaining.select(*S.REVIEW.fieldNames())}, run_id, REPLACE, since)
    return removed


# -- reference SQL (DuckDB) ---------------------------------------------------------------

REPAIR_TABLES_SQL = """
WITH p AS (
  SELECT asin, CASE WHEN bad THEN 'domain' WHEN asin > min(CASE WHEN NOT bad THEN asin END) OVER (PARTITION BY product_id)
                    THEN 'unique' END AS reason
  FROM (SELECT *, length(asin) > 10 OR length(product_group) > 50 AS bad FROM product)),
c AS (
  SELECT category_id, CASE WHEN category_id > min(category_id) OVER (PARTITION BY category_name) THEN 'unique' END AS reason
  FROM category),
w AS (SELECT customer_id, CASE WHEN length(customer_id) > 70 THEN 'domain' END AS reason FROM reviewer),
good_p AS (SELECT asin FROM p WHERE reason IS NULL),
good_c AS (SELECT category_id FROM c WHERE reason IS NULL),
good_w AS (SELECT customer_id FROM w WHERE reason IS NULL),
judged AS (
  SELECT 'product' AS table_name, [asin] AS key_value, reason FROM p
  UNION ALL SELECT 'category', [CAST(category_id AS VARCHAR)], reason FROM c
  UNION ALL SELECT 'reviewer', [customer_id], reason FROM w
  UNION ALL SELECT 'product_category', [asin, CAST(category_id AS VARCHAR)],
    CASE WHEN length(asin) > 10 THEN 'domain'
         WHEN asin NOT IN (FROM good_p) OR category_id NOT IN (FROM good_c) THEN 'foreign_key' END FROM product_category
  UNION ALL SELECT 'review', [CAST(review_id AS VARCHAR)],
    CASE WHEN length(asin) > 10 OR length(customer_id) > 70 OR rating NOT BETWEEN 1 AND 5 THEN 'domain'
         WHEN asin NOT IN (FROM good_p) OR customer_id NOT IN (FROM good_w) THEN 'foreign_key' END FROM review
  UNION ALL SELECT 'similar_product', [asin, similar_asin],
    CASE WHEN length(asin) > 10 OR length(similar_asin) > 10 THEN 'domain'
         WHEN asin NOT IN (FROM good_p) OR similar_asin NOT IN (FROM good_p) THEN 'foreign_key' END FROM similar_product)
SELECT table_name, key_value, reason FROM judged WHERE reason IS NOT NULL
"""

REFRESH_PRODUCTS_SQL = KEYED_LINES_SQL + """
, newest AS (
  SELECT * FROM records
  WHERE product_id IS NOT NULL AND asin IS NOT NULL AND length(asin) BETWEEN 1 AND 10
    AND (product_group IS NULL OR length(product_group) <= 50)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY asin ORDER BY source_file, id_line_no) = 1)
SELECT asin, 'title' AS column_name, p.title AS old_value, n.title AS new_value
FROM product p JOIN newest n USING (asin) WHERE n.title <> '' AND n.title IS DISTINCT FROM p.title
UNION ALL SELECT asin, 'product_group', p.product_group, n.product_group
FROM product p JOIN newest n USING (asin) WHERE n.product_group <> '' AND n.product_group IS DISTINCT FROM p.product_group
UNION ALL SELECT asin, 'sales_rank', CAST(p.sales_rank AS VARCHAR), CAST(n.sales_rank AS VARCHAR)
FROM product p JOIN newest n USING (asin) WHERE n.sales_rank IS NOT NULL AND n.sales_rank IS DISTINCT FROM p.sales_rank
"""

REMOVE_REPEATED_REVIEWS_SQL = """
SELECT review_id, kept_review_id
FROM (SELECT review_id, min(review_id) OVER (
        PARTITION BY asin, customer_id, review_date, review_time, rating, votes, helpful) AS kept_review_id FROM review)
WHERE review_id <> kept_review_id
"""
