"""One nested document per product, for a search index or a product page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio import schema as S
from folio.operators.links import links_between
from folio.session import materialize

REVIEW_FIELDS = ["review_date", "customer_id", "rating", "votes", "helpful"]
RATINGS = range(S.RATING_MIN, S.RATING_MAX + 1)


def product_documents(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Every product with its categories, links and a digest of its reviews.

    ``top_reviews`` are its ``n`` most helpful ones; ties go to the better rating, then to the
    earlier date, the smaller customer id and the fewer votes. Lists with nothing to hold are
    empty. Rows that name an unknown product or category are ignored. The reviews of each
    product are cut to ``n`` in every task before they are gathered.
    """
    product = tables["product"]
    nodes = product.select("asin").distinct()
    review = tables["review"].where(F.col("asin").isNotNull())
    digest = (review.groupBy("asin")
              .agg(F.count(F.lit(1)).alias("review_count"), F.sum(F.col("rating").cast("long")).alias("rating_sum"),
                   F.array(*[F.count_if(F.col("rating") == k) for k in RATINGS]).alias("rating_counts")))
    order = Window.partitionBy("asin").orderBy(F.desc("helpful"), F.desc("rating"), "review_date", "customer_id", "votes")
    top = (review.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
           .groupBy("asin").agg(F.sort_array(F.collect_list(F.struct("place", F.struct(*REVIEW_FIELDS).alias("review"))))
                                .alias("top")))
    categories = (tables["product_category"].join(tables["category"], "category_id")
                  .groupBy("asin").agg(F.sort_array(F.collect_set("category_name")).alias("categories")))
    similar = (links_between(tables["similar_product"], nodes)
               .groupBy("asin").agg(F.sort_array(F.collect_set("similar_asin")).alias("similar_asins")))
    joined = product
    for part in (categories, similar, digest, top):
        joined = joined.join(part, "asin", "left")
    return joined.select(
        "asin", "title", "product_group", "sales_rank",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.coalesce("similar_asins", F.array().cast("array<string>")).alias("similar_asins"),
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        (F.col("rating_sum").cast("double") / F.col("review_count")).alias("avg_rating"),
        F.coalesce("rating_counts", F.array(*[F.lit(0).cast("long") for _ in RATINGS])).alias("rating_counts"),
        F.coalesce(F.col("top.review"), F.array().cast(
            "array<struct<review_date:date,customer_id:string,rating:int,votes:int,helpful:int>>")).alias("top_reviews"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

PRODUCT_DOCUMENTS_SQL = """
WITH names AS (
  SELECT asin, list_sort(list(DISTINCT category_name)) AS categories
  FROM product_category JOIN category USING (category_id) GROUP BY asin),
links AS (
  SELECT asin, list_sort(list(DISTINCT similar_asin)) AS similar_asins
  FROM similar_product WHERE similar_asin IN (SELECT asin FROM product) GROUP BY asin),
digest AS (
  SELECT asin, COUNT(*) AS review_count, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating,
         [COUNT(*) FILTER (rating = 1), COUNT(*) FILTER (rating = 2), COUNT(*) FILTER (rating = 3),
          COUNT(*) FILTER (rating = 4), COUNT(*) FILTER (rating = 5)] AS rating_counts
  FROM review GROUP BY asin),
placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY asin ORDER BY helpful DESC, rating DESC, review_date, customer_id, votes) AS place
  FROM review),
top AS (
  SELECT asin, list(row(review_date, customer_id, rating, votes, helpful) ORDER BY place) AS top_reviews
  FROM placed WHERE place <= 5 GROUP BY asin)
SELECT asin, title, product_group, sales_rank, coalesce(categories, []), coalesce(similar_asins, []),
       coalesce(review_count, 0), avg_rating, coalesce(rating_counts, [0, 0, 0, 0, 0]), coalesce(top_reviews, [])
FROM product LEFT JOIN names USING (asin) LEFT JOIN links USING (asin) LEFT JOIN digest USING (asin)
LEFT JOIN top USING (asin)
"""
