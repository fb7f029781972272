"""Turn parsed dump records into rows of the six catalogue tables.

Input order is ``(source_file, line_no)``; it decides which of two conflicting product
records is kept and the order of review ids. All id generation is local to a row or
keyed on small tables (one row per file or per new category name), so the large
tables are never funnelled through a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio import schema as S
from folio.operators.dump import KEYED_LINES_SQL, REJECTED_LINES_CTE
from folio.session import broadcast_if_small, in_small_tasks, materialize

ORDER = ["source_file", "id_line_no"]
# Review ids are offset + file rank * FILE_STRIDE + line number, which increases with
# input order and is unique as long as a file has fewer lines than the stride.
FILE_STRIDE = 1 << 40


def acceptable(records: DataFrame) -> DataFrame:
    """Records a load accepts: with an id, an ASIN of 1 to 10 characters and a group of at
    most 50."""
    group_ok = F.col("product_group").isNull() | (F.length("product_group") <= S.MAX_GROUP)
    return (records.where(F.col("product_id").isNotNull() & F.col("asin").isNotNull()
                          & F.length("asin").between(1, S.MAX_ASIN) & group_ok))


def accepted_records(records: DataFrame) -> DataFrame:
    """Records a load accepts, with default title and group filled in.

    Keeps ``similar_asins`` and ``categories``.
    """
    return (acceptable(records)
            .withColumn("title", F.coalesce(F.nullif(F.col("title"), F.lit("")),
                                            F.lit(S.DEFAULT_TITLE)))
            .withColumn("product_group", F.coalesce(F.nullif(F.col("product_group"), F.lit("")),
                                                    F.lit(S.DEFAULT_GROUP))))


def fill_product_defaults(records: DataFrame) -> DataFrame:
    """Accepted product rows: ``source_file, id_line_no, product_id, asin, title,
    product_group, sales_rank``."""
    return accepted_records(records).select(*ORDER, "product_id", "asin", "title",
                                            "product_group", "sales_rank")


def record_rejects(records: DataFrame) -> DataFrame:
    """Records with an id that a load refuses, with the first reason, on the Id line."""
    reason = (F.when(F.col("asin").isNull() | (F.col("asin") == ""), "no_asin")
              .when(F.length("asin") > S.MAX_ASIN, "asin_length")
              .when(F.length("product_group") > S.MAX_GROUP, "group_length"))
    return (records.where(F.col("product_id").isNotNull())
            .select(F.col("source_file"), F.col("id_line_no").alias("line_no"),
                    reason.alias("reason"), F.col("id_text").alias("text"))
            .where(F.col("reason").isNotNull()))


def _first_per_key(cand: DataFrame, key: str) -> DataFrame:
    return (cand.groupBy(key).agg(F.min(F.struct(*ORDER)).alias("o"))
            .select(key, "o.source_file", "o.id_line_no"))


def dedup_products(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Keep a record unless an earlier stored record has the same id or the same ASIN.

    This equals inserting the records one at a time in input order and skipping
    conflicts, with ``existing`` products counting as earlier than every record. It
    runs in rounds: a record that comes first among the undecided records for both its
    id and its ASIN is certainly stored; the records that clash with it are certainly
    skipped; the rest wait for the next round. Clean input takes one round. Every join
    includes the record position, which is unique, so a key shared by many records
    cannot concentrate work in one task. Each round's result is written out to cut
    the lineage.
    """
    cand = accepted.select(*ORDER, "product_id", "asin", "title", "product_group", "sales_rank")
    if existing is not None:
        cand = (cand.join(existing.select("product_id"), "product_id", "left_anti")
                .join(existing.select("asin"), "asin", "left_anti"))
    stored = []
    while not cand.isEmpty():
        safe = materialize(
            cand.join(_first_per_key(cand, "product_id"), ["product_id", *ORDER], "left_semi")
            .join(_first_per_key(cand, "asin"), ["asin", *ORDER], "left_semi"))
        stored.append(safe)
        cand = materialize(cand.join(safe.select("product_id"), "product_id", "left_anti")
                           .join(safe.select("asin"), "asin", "left_anti"))
    if not stored:
        return cand.select("asin", "product_id", "title", "product_group", "sales_rank", *ORDER)
    out = stored[0]
    for part in stored[1:]:
        out = out.unionByName(part)
    return out.select("asin", "product_id", "title", "product_group", "sales_rank", *ORDER)


# Buckets that new category names are numbered in.
CATEGORY_BUCKETS = 1024


def category_names(accepted: DataFrame) -> DataFrame:
    """Distinct category names over the accepted records."""
    return accepted.select(F.explode("categories").alias("category_name")).distinct()


def build_categories(accepted: DataFrame, existing: DataFrame | None = None,
                     id_offset: int | None = None) -> DataFrame:
    """New category rows for names not in ``existing``, with ids above every existing id.

    Ids start at ``id_offset`` (by default one above the largest existing id). Names are
    numbered within a fixed number of hash buckets, one bucket after the other, so the same
    new names always get the same ids, however the data is partitioned.
    """
    names = category_names(accepted)
    offset = id_offset or 1
    if existing is not None:
        names = names.join(existing.select("category_name"), "category_name", "left_anti")
        if id_offset is None:
            top = existing.agg(F.max("category_id")).first()[0]
            offset = (top or 0) + 1
    placed = materialize(names.withColumn("bucket", F.pmod(F.xxhash64("category_name"),
                                                           F.lit(CATEGORY_BUCKETS))))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("category_name"))
    ranked = placed.join(before, "bucket").withColumn(
        "category_id", F.lit(offset) + F.col("before") + place - 1)
    return materialize(ranked.select("category_name", "category_id"))


def record_categories(accepted: DataFrame, category: DataFrame) -> DataFrame:
    """(record, asin, category name, category id) for every distinct name of a record.

    The categories go to every task: the records are small as files, but not once there is a row
    for each of their names.
    """
    return (accepted.select(*ORDER, "asin", F.explode(F.array_distinct("categories"))
                            .alias("category_name"))
            .join(broadcast_if_small(category.select("category_name", "category_id")), "category_name"))


def build_product_categories(accepted: DataFrame, category: DataFrame,
                             stored_asins: DataFrame) -> DataFrame:
    """Distinct (asin, category name, category id) pairs whose asin is stored."""
    pairs = (record_categories(accepted, category)
             .join(stored_asins, "asin", "left_semi")
             .select("asin", "category_name", "category_id"))
    return in_small_tasks(pairs, _named(accepted, "categories"), "asin", "category_name").distinct()


def _named(accepted: DataFrame, column: str) -> int:
    """How many values the records name in the array ``column``, repeats counted."""
    return accepted.agg(F.sum(F.size(column))).first()[0] or 0


def offered_similar(accepted: DataFrame, stored_asins: DataFrame) -> DataFrame:
    """Links of accepted records whose both ends are stored products, repeats kept."""
    targets = stored_asins.select(F.col("asin").alias("similar_asin"))
    return (accepted.select("asin", F.explode("similar_asins").alias("similar_asin"))
            .join(stored_asins, "asin", "left_semi")
            .join(targets, "similar_asin", "left_semi")
            .select("asin", "similar_asin"))


def build_similar(accepted: DataFrame, stored_asins: DataFrame) -> DataFrame:
    """Distinct directed links whose both ends are stored products; self-links stay."""
    links = offered_similar(accepted, stored_asins)
    return in_small_tasks(links, _named(accepted, "similar_asins"), "asin", "similar_asin").distinct()


def judge_reviews(reviews: DataFrame, stored_asins: DataFrame) -> DataFrame:
    """Dump reviews with the first ``reason`` a load refuses them for; NULL if it keeps them.

    ``stored_asins`` holds each stored product once and must come from files, not from an
    aggregation: then the reviews of a very popular product can be split over several tasks.
    """
    stored = stored_asins.select("asin", F.lit(True).alias("stored"))
    return (reviews.join(stored, "asin", "left")
            .withColumn("reason",
                        F.when(F.col("stored").isNull(), "unknown_product")
                        .when(~F.col("rating").between(S.RATING_MIN, S.RATING_MAX),
                              "rating_range")
                        .when(F.length("customer_id") > S.MAX_CUSTOMER, "customer_length"))
            .drop("stored"))


def accepted_reviews(judged: DataFrame) -> DataFrame:
    """The reviews a load keeps: stored product, rating 1 to 5, customer id <= 70 chars."""
    return judged.where(F.col("reason").isNull()).drop("reason")


def review_rejects(judged: DataFrame) -> DataFrame:
    """Review lines a load refuses, with the first reason, as quarantine rows."""
    return (judged.where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", F.col("line").alias("text")))


def pair_rejects(accepted: DataFrame, stored_asins: DataFrame) -> DataFrame:
    """Accepted records with category names whose asin is not stored, on the Id line."""
    return (accepted.where(F.size("categories") > 0)
            .join(stored_asins, "asin", "left_anti")
            .select("source_file", F.col("id_line_no").alias("line_no"),
                    F.lit("pair_unknown_product").alias("reason"), F.col("id_text").alias("text")))


def file_ranks(lines: DataFrame) -> DataFrame:
    """A rank per source file in name order; one row per file."""
    files = lines.select("source_file").distinct()
    return files.withColumn("file_rank", F.dense_rank().over(Window.orderBy("source_file")))


def build_reviews(accepted: DataFrame, ranks: DataFrame, id_offset: int = 1) -> DataFrame:
    """Review rows with midnight time and ids that increase with input order.

    Never deduplicates: identical review lines all become rows.
    """
    review_id = (F.lit(id_offset) + (F.col("file_rank") - 1).cast("bigint") * FILE_STRIDE
                 + F.col("line_no"))
    return (accepted.join(ranks, "source_file")
            .select("source_file", "line_no", review_id.alias("review_id"), "asin",
                    "customer_id", "review_date", F.lit(S.MIDNIGHT).alias("review_time"),
                    "rating", "votes", "helpful"))


def build_reviewers(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct customers of the accepted reviews not already in ``existing``."""
    customers = accepted.select("customer_id").distinct()
    if existing is not None:
        customers = customers.join(existing.select("customer_id"), "customer_id", "left_anti")
    return customers


# -- reference SQL (DuckDB) ---------------------------------------------------------------

FILL_PRODUCT_DEFAULTS_SQL = KEYED_LINES_SQL + """
SELECT source_file, id_line_no, product_id, asin,
       coalesce(nullif(title, ''), 'Sem Nome') AS title,
       coalesce(nullif(product_group, ''), 'Sem Grupo') AS product_group, sales_rank
FROM records
WHERE product_id IS NOT NULL AND asin IS NOT NULL AND length(asin) BETWEEN 1 AND 10
  AND (product_group IS NULL OR length(product_group) <= 50)
"""

# Accepted records walked in input order, each stored unless its id or asin is taken.
_STORED_PRODUCTS_SQL = KEYED_LINES_SQL + """
, accepted AS (
  SELECT source_file, id_line_no, product_id, asin,
         coalesce(nullif(title, ''), 'Sem Nome') AS title,
         coalesce(nullif(product_group, ''), 'Sem Grupo') AS product_group, sales_rank,
         similar_asins, categories,
         row_number() OVER (ORDER BY source_file, id_line_no) AS k
  FROM records
  WHERE product_id IS NOT NULL AND asin IS NOT NULL AND length(asin) BETWEEN 1 AND 10
    AND (product_group IS NULL OR length(product_group) <= 50)),
walk AS MATERIALIZED (
  WITH RECURSIVE w(k, ids, asins, kept) AS (
    SELECT 0, CAST([] AS BIGINT[]), CAST([] AS VARCHAR[]), CAST([] AS BIGINT[])
    UNION ALL
    SELECT a.k,
           CASE WHEN list_contains(w.ids, a.product_id) OR list_contains(w.asins, a.asin)
                THEN w.ids ELSE list_append(w.ids, a.product_id) END,
           CASE WHEN list_contains(w.ids, a.product_id) OR list_contains(w.asins, a.asin)
                THEN w.asins ELSE list_append(w.asins, a.asin) END,
           CASE WHEN list_contains(w.ids, a.product_id) OR list_contains(w.asins, a.asin)
                THEN w.kept ELSE list_append(w.kept, a.k) END
    FROM w JOIN accepted a ON a.k = w.k + 1)
  SELECT kept FROM w ORDER BY k DESC LIMIT 1),
stored AS (SELECT * FROM accepted WHERE k IN (SELECT unnest(kept) FROM walk))
"""

DEDUP_PRODUCTS_SQL = _STORED_PRODUCTS_SQL + """
SELECT asin, product_id, title, product_group, sales_rank, source_file, id_line_no FROM stored
"""

BUILD_REVIEWERS_SQL = _STORED_PRODUCTS_SQL + """
SELECT DISTINCT customer_id FROM reviews
WHERE asin IN (SELECT asin FROM stored) AND rating BETWEEN 1 AND 5 AND length(customer_id) <= 70
"""

LOAD_CATALOG_DUMP_SQL = _STORED_PRODUCTS_SQL + """
, names AS (SELECT DISTINCT unnest(categories) AS category_name FROM accepted),
pairs AS (SELECT DISTINCT asin, unnest(categories) AS category_name FROM accepted
          WHERE asin IN (SELECT asin FROM stored)),
kept_reviews AS (SELECT * FROM reviews WHERE asin IN (SELECT asin FROM stored)
                 AND rating BETWEEN 1 AND 5 AND length(customer_id) <= 70),
links AS (SELECT DISTINCT asin, similar_asin
          FROM (SELECT asin, unnest(similar_asins) AS similar_asin FROM accepted)
          WHERE asin IN (SELECT asin FROM stored) AND similar_asin IN (SELECT asin FROM stored))
SELECT 'product' AS table_name, CAST(COUNT(*) AS BIGINT) AS stored FROM stored
UNION ALL SELECT 'category', COUNT(*) FROM names
UNION ALL SELECT 'product_category', COUNT(*) FROM pairs
UNION ALL SELECT 'reviewer', COUNT(DISTINCT customer_id) FROM kept_reviews
UNION ALL SELECT 'review', COUNT(*) FROM kept_reviews
UNION ALL SELECT 'similar_product', COUNT(*) FROM links
"""

LOAD_SUMMARY_SQL = _STORED_PRODUCTS_SQL + """
, kept_reviews AS (SELECT * FROM reviews WHERE asin IN (SELECT asin FROM stored)
                   AND rating BETWEEN 1 AND 5 AND length(customer_id) <= 70),
offered_links AS (SELECT asin, similar_asin
                  FROM (SELECT asin, unnest(similar_asins) AS similar_asin FROM accepted)
                  WHERE asin IN (SELECT asin FROM stored)
                    AND similar_asin IN (SELECT asin FROM stored))
SELECT 'product' AS table_name, (SELECT COUNT(*) FROM accepted) AS submitted,
       (SELECT COUNT(*) FROM stored) AS stored
UNION ALL SELECT 'category', (SELECT COUNT(DISTINCT c) FROM (SELECT unnest(categories) AS c FROM accepted)),
       (SELECT COUNT(DISTINCT c) FROM (SELECT unnest(categories) AS c FROM accepted))
UNION ALL SELECT 'product_category',
       (SELECT COALESCE(SUM(len(list_distinct(categories))), 0) FROM accepted),
       (SELECT COUNT(*) FROM (SELECT DISTINCT asin, unnest(categories) FROM accepted
                              WHERE asin IN (SELECT asin FROM stored)))
UNION ALL SELECT 'reviewer', (SELECT COUNT(DISTINCT customer_id) FROM kept_reviews),
       (SELECT COUNT(DISTINCT customer_id) FROM kept_reviews)
UNION ALL SELECT 'review', (SELECT COUNT(*) FROM kept_reviews), (SELECT COUNT(*) FROM kept_reviews)
UNION ALL SELECT 'similar_product', (SELECT COUNT(*) FROM offered_links),
       (SELECT COUNT(*) FROM (SELECT DISTINCT asin, similar_asin FROM offered_links))
"""

LOAD_QUARANTINE_SQL = _STORED_PRODUCTS_SQL + REJECTED_LINES_CTE + """
SELECT source_file, line_no, reason, line AS text FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, id_line_no, CASE WHEN asin IS NULL OR asin = '' THEN 'no_asin'
                                     WHEN length(asin) > 10 THEN 'asin_length'
                                     ELSE 'group_length' END, id_text
FROM records
WHERE product_id IS NOT NULL AND (asin IS NULL OR asin = '' OR length(asin) > 10
                                  OR length(product_group) > 50)
UNION ALL
SELECT source_file, id_line_no, 'pair_unknown_product', id_text FROM records
WHERE (source_file, id_line_no) IN (SELECT (source_file, id_line_no) FROM accepted
                                    WHERE len(categories) > 0
                                      AND asin NOT IN (SELECT asin FROM stored))
UNION ALL
SELECT source_file, line_no,
       CASE WHEN asin IS NULL OR asin NOT IN (SELECT asin FROM stored) THEN 'unknown_product'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' ELSE 'customer_length' END, line
FROM reviews
WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM stored) OR rating NOT BETWEEN 1 AND 5
   OR length(customer_id) > 70
"""

RELOAD_CATALOG_DUMP_SQL = """
WITH first AS (""" + LOAD_CATALOG_DUMP_SQL + """)
SELECT table_name, stored AS after_first,
       CASE WHEN table_name = 'review' THEN 2 * stored ELSE stored END AS after_second
FROM first
"""

LOAD_CATALOG_STRICT_SQL = """
WITH q AS (""" + LOAD_QUARANTINE_SQL + """)
SELECT reason, COUNT(*) AS fault_count FROM q
WHERE reason NOT IN ('bad_date', 'no_match') GROUP BY reason
"""

# Links kept by a load onto the stored product table: the walk starts from the stored
# ids and asins, so stored products count as earlier than every record.
BUILD_SIMILAR_SQL = _STORED_PRODUCTS_SQL.replace(
    "SELECT 0, CAST([] AS BIGINT[]), CAST([] AS VARCHAR[]), CAST([] AS BIGINT[])",
    "SELECT 0, CAST(list(product_id) AS BIGINT[]), CAST(list(asin) AS VARCHAR[]), "
    "CAST([] AS BIGINT[]) FROM product") + """
, kept_asins AS (SELECT asin FROM stored UNION SELECT asin FROM product)
SELECT DISTINCT asin, similar_asin
FROM (SELECT asin, unnest(similar_asins) AS similar_asin FROM accepted)
WHERE asin IN (SELECT asin FROM kept_asins) AND similar_asin IN (SELECT asin FROM kept_asins)
"""
