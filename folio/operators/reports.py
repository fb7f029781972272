"""The catalogue reports, as DataFrame plans over the stored tables.

Every limit in a report can cut through a tie, so each one appends sort keys that pick
one definite answer. Aggregations run before joins wherever the result allows
(reviews are summed per product before meeting products or categories), top-k
reports sort only their k rows (``TakeOrderedAndProject``), and per-group top-k
reports keep at most k rows per group in every task before the shuffle
(``WindowGroupLimit``), so a group or product holding a large share of the rows never
lands whole in one task. Means are integer sums divided by counts, as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import join_popular

REVIEW_COLUMNS = ["review_date", "customer_id", "rating", "votes", "helpful"]


def _mean(total: str, count: str) -> Column:
    return F.col(total).cast("double") / F.col(count)


def _top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position ``pos``."""
    return df.orderBy(*order).limit(n).withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def preview(report: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in ``order``, with their position ``pos`` first."""
    top = _top_n(report, order, n)
    return top.select("pos", *[c for c in report.columns if c != "pos"])


def _top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("pos", F.row_number().over(window)).where(F.col("pos") <= n)


def review_stats(review: DataFrame) -> DataFrame:
    """Per asin: sum of helpful and number of review rows."""
    return review.groupBy("asin").agg(F.sum("helpful").alias("helpful_sum"),
                                      F.count(F.lit(1)).alias("review_count"))


def _one_product(product: DataFrame, review: DataFrame, asin: str) -> DataFrame:
    """Review rows of ``asin`` when it is a stored product.

    One row says whether it is. Sent to every task, it leaves the reviews where they are read;
    a shuffle by asin would gather them all in one task.
    """
    known = product.where(F.col("asin") == F.lit(asin)).select("asin").limit(1)
    return review.where(F.col("asin") == F.lit(asin)).join(F.broadcast(known), "asin", "left_semi")


# -- per-product reports ---------------------------------------------------------

def _helpful_order(rating_ascending: bool) -> list[Column]:
    rating = F.col("rating").asc() if rating_ascending else F.col("rating").desc()
    return [F.col("helpful").desc(), rating, F.col("review_date").asc(),
            F.col("customer_id").asc(), F.col("votes").asc()]


def top_helpful_reviews(product: DataFrame, review: DataFrame, asin: str, n: int = 5) -> DataFrame:
    """Distinct union of the product's n most helpful reviews, ties broken by highest
    rating in one list and lowest rating in the other."""
    cand = _one_product(product, review, asin)
    high = cand.orderBy(*_helpful_order(False)).limit(n).select(*REVIEW_COLUMNS)
    low = cand.orderBy(*_helpful_order(True)).limit(n).select(*REVIEW_COLUMNS)
    return high.union(low).distinct()


def top_helpful_reviews_all(product: DataFrame, review: DataFrame, n: int = 5) -> DataFrame:
    """``top_helpful_reviews`` for every stored product at once."""
    cols = ["asin", *REVIEW_COLUMNS]
    high = _top_n_per_group(review, ["asin"], _helpful_order(False), n).select(*cols)
    low = _top_n_per_group(review, ["asin"], _helpful_order(True), n).select(*cols)
    return high.union(low).distinct().join(product.select("asin"), "asin", "left_semi")


def _rating_order(rating_ascending: bool) -> list[Column]:
    rating = F.col("rating").asc() if rating_ascending else F.col("rating").desc()
    return [rating, F.col("helpful").desc(), F.col("review_date").asc(),
            F.col("customer_id").asc(), F.col("votes").asc()]


def top_helpful_reviews_rating_first(product: DataFrame, review: DataFrame, asin: str,
                                     n: int = 5) -> DataFrame:
    """The product's n best-rated and n worst-rated reviews, each list by helpfulness;
    ``list`` says which list a row came from: positive, negative or both."""
    cand = _one_product(product, review, asin)
    pos = cand.orderBy(*_rating_order(False)).limit(n).select(
        *REVIEW_COLUMNS, F.lit(1).alias("p"), F.lit(0).alias("q"))
    neg = cand.orderBy(*_rating_order(True)).limit(n).select(
        *REVIEW_COLUMNS, F.lit(0).alias("p"), F.lit(1).alias("q"))
    flags = pos.union(neg).groupBy(*REVIEW_COLUMNS).agg(F.max("p").alias("p"), F.max("q").alias("q"))
    label = (F.when((F.col("p") == 1) & (F.col("q") == 1), "both")
             .when(F.col("p") == 1, "positive").otherwise("negative"))
    return flags.select(*REVIEW_COLUMNS, label.alias("list"))


def _better_targets(sources: DataFrame, targets: DataFrame, links: DataFrame) -> DataFrame:
    source = sources.select("asin", F.col("sales_rank").alias("source_rank"))
    target = targets.select(F.col("asin").alias("similar_asin"), "title", "sales_rank")
    return (links.join(source, "asin").join(target, "similar_asin")
            .where(F.col("source_rank").isNotNull() & F.col("sales_rank").isNotNull()
                   & (F.col("sales_rank") < F.col("source_rank"))))


def better_ranked_similar(product: DataFrame, similar: DataFrame, asin: str, n: int = 20) -> DataFrame:
    """Linked products that sell strictly better than ``asin``, best first."""
    better = _better_targets(product.where(F.col("asin") == F.lit(asin)), product,
                             similar.where(F.col("asin") == F.lit(asin)))
    top = _top_n(better, [F.col("sales_rank").asc(), F.col("similar_asin").asc()], n)
    return top.select("pos", F.col("similar_asin").alias("asin"), "title", "sales_rank")


def better_ranked_similar_all(product: DataFrame, similar: DataFrame, n: int = 20) -> DataFrame:
    """``better_ranked_similar`` for every stored product at once."""
    better = _better_targets(product, product, similar)
    top = _top_n_per_group(better, ["asin"], [F.col("sales_rank").asc(),
                                             F.col("similar_asin").asc()], n)
    return top.select(F.col("asin").alias("source_asin"), "pos", "similar_asin", "title",
                      "sales_rank")


def daily_average_rating(product: DataFrame, review: DataFrame, asin: str) -> DataFrame:
    """Mean rating per day with reviews of ``asin``, by date."""
    return (_one_product(product, review, asin).groupBy("review_date")
            .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))
            .select("review_date", _mean("s", "c").alias("avg_rating"))
            .orderBy("review_date"))


def daily_average_rating_all(product: DataFrame, review: DataFrame) -> DataFrame:
    """Review count and mean rating per (asin, day) for every stored product."""
    return (review.groupBy("asin", "review_date")
            .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("s"))
            .join(product.select("asin"), "asin", "left_semi")
            .select("asin", "review_date", "review_count", _mean("s", "review_count")
                    .alias("avg_rating")))


# -- global reports ----------------------------------------------------------------

def best_sellers_by_group(product: DataFrame, n: int = 10) -> DataFrame:
    """The n lowest non-NULL sales ranks of each group; -1 and 0 come first."""
    ranked = _top_n_per_group(product.where(F.col("sales_rank").isNotNull()), ["product_group"],
                              [F.col("sales_rank").asc(), F.col("asin").asc()], n)
    return (ranked.select("product_group", "pos", "asin", "title", "sales_rank")
            .orderBy("product_group", "sales_rank", "asin"))


def most_helpful_products(product: DataFrame, review: DataFrame, n: int = 10,
                          min_rating: int | None = None) -> DataFrame:
    """The n products with the highest mean helpful votes over their reviews.

    With ``min_rating`` only reviews rated at least that count.
    """
    if min_rating is not None:
        review = review.where(F.col("rating") >= min_rating)
    return rank_products(product, review_stats(review), n)


def rank_products(product: DataFrame, stats: DataFrame, n: int = 10) -> DataFrame:
    """``most_helpful_products`` from the products' ``review_stats``."""
    means = (stats.join(product.select("asin", "title"), "asin")
             .select("asin", "title", _mean("helpful_sum", "review_count").alias("avg_helpful")))
    top = _top_n(means, [F.col("avg_helpful").desc(), F.col("asin").asc()], n)
    return top.select("pos", "asin", "title", "avg_helpful")


def _category_pairs(category: DataFrame, product_category: DataFrame) -> DataFrame:
    return product_category.join(category.select("category_id", "category_name"), "category_id")


def most_helpful_categories(category: DataFrame, product_category: DataFrame,
                            review: DataFrame, n: int = 5,
                            min_rating: int | None = None) -> DataFrame:
    """The n categories with the highest mean helpful votes, each review counted once
    per category of its product. With ``min_rating`` only reviews rated at least that
    count."""
    if min_rating is not None:
        review = review.where(F.col("rating") >= min_rating)
    return rank_categories(category, product_category, review_stats(review), n)


def rank_categories(category: DataFrame, product_category: DataFrame, stats: DataFrame, n: int = 5) -> DataFrame:
    """``most_helpful_categories`` from the products' ``review_stats``."""
    sums = (stats.join(_category_pairs(category, product_category), "asin")
            .groupBy("category_name")
            .agg(F.sum("helpful_sum").alias("s"), F.sum("review_count").alias("c"))
            .select("category_name", _mean("s", "c").alias("avg_helpful")))
    top = _top_n(sums, [F.col("avg_helpful").desc(), F.col("category_name").asc()], n)
    return top.select("pos", "category_name", "avg_helpful")


def most_helpful_categories_per_product(category: DataFrame, product_category: DataFrame,
                                        review: DataFrame, n: int = 5,
                                        min_rating: int | None = None) -> DataFrame:
    """The n categories with the highest mean of their reviewed products' mean helpful.

    With ``min_rating`` only reviews rated at least that count."""
    if min_rating is not None:
        review = review.where(F.col("rating") >= min_rating)
    means = review_stats(review).select(
        "asin", _mean("helpful_sum", "review_count").alias("product_mean"))
    pairs = _category_pairs(category, product_category).select("asin", "category_name").distinct()
    per_category = (pairs.join(means, "asin").groupBy("category_name")
                    .agg(F.avg("product_mean").alias("avg_helpful")))
    top = _top_n(per_category, [F.col("avg_helpful").desc(), F.col("category_name").asc()], n)
    return top.select("pos", "category_name", "avg_helpful")


def reviewer_counts(product: DataFrame, review: DataFrame) -> DataFrame:
    """Per product group and customer: number of review rows."""
    return (join_popular(review.select("asin", "customer_id"), product.select("asin", "product_group"), "asin")
            .groupBy("product_group", "customer_id")
            .agg(F.count(F.lit(1)).alias("review_count")))


def top_reviewers(product: DataFrame, review: DataFrame, n: int = 10) -> DataFrame:
    """Review counts per (group, customer), by group then count, cut to n rows in total."""
    return rank_reviewers(reviewer_counts(product, review), n)


def rank_reviewers(counts: DataFrame, n: int = 10) -> DataFrame:
    """``top_reviewers`` from the ``reviewer_counts``."""
    top = _top_n(counts,
                 [F.col("product_group").asc(), F.col("review_count").desc(),
                  F.col("customer_id").asc()], n)
    return top.select("pos", "product_group", "customer_id", "review_count")


def top_reviewers_per_group(product: DataFrame, review: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the most reviews in each product group."""
    top = _top_n_per_group(reviewer_counts(product, review), ["product_group"],
                           [F.col("review_count").desc(), F.col("customer_id").asc()], n)
    return top.select("product_group", "pos", "customer_id", "review_count")


def product_review_summary(product: DataFrame, review: DataFrame) -> DataFrame:
    """One row per product: review count, mean rating and helpful, first and last day,
    distinct reviewers. Products without reviews get count 0 and NULLs."""
    stats = review.groupBy("asin").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("rs"), F.sum("helpful").alias("hs"),
        F.min("review_date").alias("first_review"), F.max("review_date").alias("last_review"),
        F.count_distinct("customer_id").alias("customer_count"))
    return (product.select("asin", "product_group").join(stats, "asin", "left")
            .select("asin", "product_group",
                    F.coalesce(F.col("c"), F.lit(0)).alias("review_count"),
                    _mean("rs", "c").alias("avg_rating"), _mean("hs", "c").alias("avg_helpful"),
                    "first_review", "last_review",
                    F.coalesce(F.col("customer_count"), F.lit(0)).alias("customer_count")))


def reviewer_summary(reviewer: DataFrame, review: DataFrame) -> DataFrame:
    """One row per reviewer: review count, distinct products, mean rating and helpful
    votes, first and last review day. Reviewers without reviews get count 0 and NULLs.

    Reviews are aggregated per customer (combined map-side, so a very active reviewer
    is no hot task) before meeting the reviewer table.
    """
    stats = review.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_distinct("asin").alias("product_count"),
        F.sum("rating").alias("rs"), F.sum("helpful").alias("hs"),
        F.min("review_date").alias("first_review"), F.max("review_date").alias("last_review"))
    return (reviewer.select("customer_id").join(stats, "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("c"), F.lit(0)).alias("review_count"),
                    F.coalesce(F.col("product_count"), F.lit(0)).alias("product_count"),
                    _mean("rs", "c").alias("avg_rating"), _mean("hs", "c").alias("avg_helpful"),
                    "first_review", "last_review"))


def mutual_similar_links(product: DataFrame, similar: DataFrame) -> DataFrame:
    """Pairs of stored products that each list the other as similar, once per pair
    (``asin`` < ``other_asin``), with both titles and sales ranks.

    The link table meets its own mirror on both columns, so a product many others point
    at is no hot key; self-links are left out.
    """
    links = similar.select("asin", "similar_asin").where(F.col("asin") < F.col("similar_asin")).distinct()
    back = similar.select(F.col("similar_asin").alias("asin"), F.col("asin").alias("similar_asin"))
    pairs = links.join(back.distinct(), ["asin", "similar_asin"], "left_semi")
    left = product.select("asin", "title", "sales_rank")
    right = product.select(F.col("asin").alias("similar_asin"), F.col("title").alias("other_title"),
                           F.col("sales_rank").alias("other_sales_rank"))
    return (pairs.join(left, "asin").join(right, "similar_asin")
            .select("asin", "title", "sales_rank", F.col("similar_asin").alias("other_asin"),
                    "other_title", "other_sales_rank"))


def group_daily_ratings(product: DataFrame, review: DataFrame) -> DataFrame:
    """Review count and mean rating per product group and day.

    Reviews are first counted per (asin, day), combined map-side, so the join with the
    product table sees one row per product and day rather than one per review.
    """
    per_day = review.groupBy("asin", "review_date").agg(F.count(F.lit(1)).alias("c"),
                                                        F.sum("rating").alias("s"))
    return (per_day.join(product.select("asin", "product_group"), "asin")
            .groupBy("product_group", "review_date")
            .agg(F.sum("c").alias("review_count"), F.sum("s").alias("s"))
            .select("product_group", "review_date", "review_count",
                    _mean("s", "review_count").alias("avg_rating")))


def approx_reviewers_by_group(product: DataFrame, review: DataFrame,
                              lg_config_k: int = 14) -> DataFrame:
    """Exact review count and estimated distinct customers per product group.

    Reviews are first summarised per product as a HyperLogLog sketch (built map-side,
    so a hot product is no hot task), the sketches of a group's products are merged,
    and the merged sketch gives the estimate. Only one row per product meets the
    product table. With ``lg_config_k`` 14 the relative standard error is about 0.8%.
    """
    per_product = review.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))
    return (per_product.join(product.select("asin", "product_group"), "asin")
            .groupBy("product_group")
            .agg(F.sum("n").alias("review_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                 .alias("customer_estimate")))


# -- reference SQL (DuckDB) stating what the reports return ------------------------------
# ``{asin}`` stands for the product of a per-product report.

MOST_HELPFUL_PRODUCTS_SQL = """
WITH s AS (SELECT asin, CAST(SUM(helpful) AS DOUBLE) / COUNT(*) AS avg_helpful
           FROM review GROUP BY asin)
SELECT CAST(row_number() OVER (ORDER BY s.avg_helpful DESC, s.asin) AS INTEGER) AS pos,
       s.asin, p.title, s.avg_helpful
FROM s JOIN product p ON p.asin = s.asin
ORDER BY s.avg_helpful DESC, s.asin LIMIT 10
"""

MOST_HELPFUL_POSITIVE_PRODUCTS_SQL = """
WITH s AS (SELECT asin, CAST(SUM(helpful) AS DOUBLE) / COUNT(*) AS avg_helpful
           FROM review WHERE rating >= 4 GROUP BY asin)
SELECT CAST(row_number() OVER (ORDER BY s.avg_helpful DESC, s.asin) AS INTEGER) AS pos,
       s.asin, p.title, s.avg_helpful
FROM s JOIN product p ON p.asin = s.asin
ORDER BY s.avg_helpful DESC, s.asin LIMIT 10
"""

MOST_HELPFUL_CATEGORIES_SQL = """
WITH pairs AS (SELECT pc.asin, c.category_name FROM product_category pc
               JOIN category c ON c.category_id = pc.category_id),
g AS (SELECT pairs.category_name,
             CAST(SUM(r.helpful) AS DOUBLE) / COUNT(*) AS avg_helpful
      FROM review r JOIN pairs ON pairs.asin = r.asin GROUP BY pairs.category_name)
SELECT CAST(row_number() OVER (ORDER BY avg_helpful DESC, category_name) AS INTEGER) AS pos,
       category_name, avg_helpful
FROM g ORDER BY avg_helpful DESC, category_name LIMIT 5
"""

MOST_HELPFUL_CATEGORIES_PER_PRODUCT_SQL = """
WITH m AS (SELECT asin, CAST(SUM(helpful) AS DOUBLE) / COUNT(*) AS product_mean
           FROM review GROUP BY asin),
pairs AS (SELECT DISTINCT pc.asin, c.category_name FROM product_category pc
          JOIN category c ON c.category_id = pc.category_id),
g AS (SELECT pairs.category_name, AVG(m.product_mean) AS avg_helpful
      FROM pairs JOIN m ON m.asin = pairs.asin GROUP BY pairs.category_name)
SELECT CAST(row_number() OVER (ORDER BY avg_helpful DESC, category_name) AS INTEGER) AS pos,
       category_name, avg_helpful
FROM g ORDER BY avg_helpful DESC, category_name LIMIT 5
"""

TOP_REVIEWERS_SQL = """
WITH c AS (SELECT p.product_group, r.customer_id, COUNT(*) AS review_count
           FROM review r JOIN product p ON p.asin = r.asin GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY product_group, review_count DESC, customer_id) AS INTEGER)
         AS pos, product_group, customer_id, review_count
FROM c ORDER BY product_group, review_count DESC, customer_id LIMIT 10
"""

TOP_REVIEWERS_PER_GROUP_SQL = """
WITH c AS (SELECT p.product_group, r.customer_id, COUNT(*) AS review_count
           FROM review r JOIN product p ON p.asin = r.asin GROUP BY 1, 2),
ranked AS (SELECT product_group, customer_id, review_count,
                  CAST(row_number() OVER (PARTITION BY product_group
                                          ORDER BY review_count DESC, customer_id) AS INTEGER) AS pos
           FROM c)
SELECT product_group, pos, customer_id, review_count FROM ranked WHERE pos <= 10
"""

TOP_HELPFUL_REVIEWS_SQL = """
WITH cand AS (SELECT r.* FROM review r
              WHERE r.asin = '{asin}' AND r.asin IN (SELECT asin FROM product)),
a AS (SELECT review_date, customer_id, rating, votes, helpful FROM cand
      ORDER BY helpful DESC, rating DESC, review_date, customer_id, votes LIMIT 5),
b AS (SELECT review_date, customer_id, rating, votes, helpful FROM cand
      ORDER BY helpful DESC, rating ASC, review_date, customer_id, votes LIMIT 5)
SELECT * FROM a UNION SELECT * FROM b
"""

TOP_HELPFUL_REVIEWS_ALL_SQL = """
WITH r AS (SELECT * FROM review WHERE asin IN (SELECT asin FROM product)),
a AS (SELECT asin, review_date, customer_id, rating, votes, helpful,
             row_number() OVER (PARTITION BY asin ORDER BY helpful DESC, rating DESC,
                                review_date, customer_id, votes) AS k FROM r),
b AS (SELECT asin, review_date, customer_id, rating, votes, helpful,
             row_number() OVER (PARTITION BY asin ORDER BY helpful DESC, rating ASC,
                                review_date, customer_id, votes) AS k FROM r)
SELECT asin, review_date, customer_id, rating, votes, helpful FROM a WHERE k <= 5
UNION
SELECT asin, review_date, customer_id, rating, votes, helpful FROM b WHERE k <= 5
"""

TOP_HELPFUL_REVIEWS_RATING_FIRST_SQL = """
WITH cand AS (SELECT r.* FROM review r
              WHERE r.asin = '{asin}' AND r.asin IN (SELECT asin FROM product)),
a AS (SELECT review_date, customer_id, rating, votes, helpful FROM cand
      ORDER BY rating DESC, helpful DESC, review_date, customer_id, votes LIMIT 5),
b AS (SELECT review_date, customer_id, rating, votes, helpful FROM cand
      ORDER BY rating ASC, helpful DESC, review_date, customer_id, votes LIMIT 5),
u AS (SELECT *, 1 AS p, 0 AS q FROM a UNION ALL SELECT *, 0 AS p, 1 AS q FROM b)
SELECT review_date, customer_id, rating, votes, helpful,
       CASE WHEN MAX(p) = 1 AND MAX(q) = 1 THEN 'both'
            WHEN MAX(p) = 1 THEN 'positive' ELSE 'negative' END AS list
FROM u GROUP BY review_date, customer_id, rating, votes, helpful
"""

BETTER_RANKED_SIMILAR_SQL = """
WITH q AS (SELECT t.asin, t.title, t.sales_rank
           FROM similar_product s JOIN product src ON src.asin = s.asin
           JOIN product t ON t.asin = s.similar_asin
           WHERE s.asin = '{asin}' AND src.sales_rank IS NOT NULL
             AND t.sales_rank IS NOT NULL AND t.sales_rank < src.sales_rank)
SELECT CAST(row_number() OVER (ORDER BY sales_rank, asin) AS INTEGER) AS pos,
       asin, title, sales_rank
FROM q ORDER BY sales_rank, asin LIMIT 20
"""

BETTER_RANKED_SIMILAR_ALL_SQL = """
WITH q AS (SELECT s.asin AS source_asin, t.asin AS similar_asin, t.title, t.sales_rank,
                  CAST(row_number() OVER (PARTITION BY s.asin ORDER BY t.sales_rank, t.asin)
                       AS INTEGER) AS pos
           FROM similar_product s JOIN product src ON src.asin = s.asin
           JOIN product t ON t.asin = s.similar_asin
           WHERE src.sales_rank IS NOT NULL AND t.sales_rank IS NOT NULL
             AND t.sales_rank < src.sales_rank)
SELECT source_asin, pos, similar_asin, title, sales_rank FROM q WHERE pos <= 20
"""

DAILY_AVERAGE_RATING_SQL = """
SELECT review_date, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
FROM review WHERE asin = '{asin}' AND asin IN (SELECT asin FROM product)
GROUP BY review_date ORDER BY review_date
"""

DAILY_AVERAGE_RATING_ALL_SQL = """
SELECT asin, review_date, COUNT(*) AS review_count,
       CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
FROM review WHERE asin IN (SELECT asin FROM product)
GROUP BY asin, review_date
"""

PRODUCT_REVIEW_SUMMARY_SQL = """
WITH s AS (SELECT asin, COUNT(*) AS c, SUM(rating) AS rs, SUM(helpful) AS hs,
                  MIN(review_date) AS first_review, MAX(review_date) AS last_review,
                  COUNT(DISTINCT customer_id) AS customer_count
           FROM review GROUP BY asin)
SELECT p.asin, p.product_group, COALESCE(s.c, 0) AS review_count,
       CAST(s.rs AS DOUBLE) / s.c AS avg_rating, CAST(s.hs AS DOUBLE) / s.c AS avg_helpful,
       s.first_review, s.last_review, COALESCE(s.customer_count, 0) AS customer_count
FROM product p LEFT JOIN s ON s.asin = p.asin
"""

REVIEWER_SUMMARY_SQL = """
WITH s AS (SELECT customer_id, COUNT(*) AS c, COUNT(DISTINCT asin) AS product_count,
                  SUM(rating) AS rs, SUM(helpful) AS hs,
                  MIN(review_date) AS first_review, MAX(review_date) AS last_review
           FROM review GROUP BY customer_id)
SELECT r.customer_id, COALESCE(s.c, 0) AS review_count,
       COALESCE(s.product_count, 0) AS product_count,
       CAST(s.rs AS DOUBLE) / s.c AS avg_rating, CAST(s.hs AS DOUBLE) / s.c AS avg_helpful,
       s.first_review, s.last_review
FROM reviewer r LEFT JOIN s ON s.customer_id = r.customer_id
"""

MUTUAL_SIMILAR_LINKS_SQL = """
WITH pairs AS (SELECT DISTINCT s.asin, s.similar_asin FROM similar_product s
               JOIN similar_product b ON b.asin = s.similar_asin AND b.similar_asin = s.asin
               WHERE s.asin < s.similar_asin)
SELECT p.asin, a.title, a.sales_rank, p.similar_asin AS other_asin, o.title AS other_title,
       o.sales_rank AS other_sales_rank
FROM pairs p JOIN product a ON a.asin = p.asin JOIN product o ON o.asin = p.similar_asin
"""

GROUP_DAILY_RATINGS_SQL = """
SELECT p.product_group, r.review_date, COUNT(*) AS review_count,
       CAST(SUM(r.rating) AS DOUBLE) / COUNT(*) AS avg_rating
FROM review r JOIN product p ON p.asin = r.asin
GROUP BY p.product_group, r.review_date
"""
