"""What the similar-product links say: how central products are, and what to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio import schema as S
from folio.session import materialize, numbered

DAMPING = 0.85
# Steps of the rank that run as one job, unless a product has more links than that. Then each
# step is written out, so that the join with its links can be split.
STEPS_TOGETHER = 4
MANY_LINKS = 1_000_000


def links_between(similar: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct links whose both ends are in ``nodes`` (distinct asins)."""
    return (similar.select("asin", "similar_asin").join(nodes, "asin", "left_semi")
            .join(nodes.select(F.col("asin").alias("similar_asin")), "similar_asin", "left_semi")
            .select("asin", "similar_asin").distinct())


def similar_link_rank(product: DataFrame, similar: DataFrame, error: float = 0.01) -> DataFrame:
    """PageRank of every product: ``asin`` and ``score``; the scores sum to 1.

    Links count once; self-links and links with an unknown end do not count. What a product
    without links would pass on is spread evenly over all products. As an even share is the same
    for all, it only scales the scores: these are the sum over all link paths of what arrives
    along them, divided by the total.

    The sum is taken path length by path length, and every score is within ``error`` of the exact
    one in proportion. If what the k-th step adds is at most q times the sum before it, for all
    products, the steps after it add at most that again for each of the k lengths so far: what
    is missing is at most k * q of the whole.
    """
    # Numbers take less room than asins in the rows that every step sends.
    nodes = numbered(product.where(F.col("asin").isNotNull()), "asin").withColumnRenamed("asin_number", "node")
    ends = nodes.select(F.col("asin").alias("similar_asin"), F.col("node").alias("to"))
    links = materialize(similar.select("asin", "similar_asin").join(nodes, "asin").join(ends, "similar_asin")
                        .where(F.col("node") != F.col("to")).select("node", "to").distinct())
    out = materialize(links.groupBy("node").agg(F.count(F.lit(1)).alias("links")))
    shares = materialize(links.join(out, "node").select("node", "to", (DAMPING / F.col("links")).alias("share")))
    most_links = out.agg(F.max("links")).first()[0] or 0
    together = STEPS_TOGETHER if most_links <= MANY_LINKS else 1
    start = nodes.select("node", F.lit(1.0).alias("total"))
    state, step, missing = start, 0, 1.0 if most_links else 0.0
    # Both a score and the sum of all may lack this much.
    while missing > error / 2:
        for _ in range(together):
            before = state
            # The paths up to one length, each made longer by a link, and those of no length again.
            arriving = (shares.join(before.select("node", "total"), "node")
                        .select(F.col("to").alias("node"), (F.col("total") * F.col("share")).alias("total")))
            state = start.unionByName(arriving).groupBy("node").agg(F.sum("total").alias("total"))
        state = materialize(state.join(before.select("node", F.col("total").alias("before")), "node"))
        step += together
        missing = step * state.agg(F.max(F.col("total") / F.col("before") - 1)).first()[0]
    whole = state.agg(F.sum("total")).first()[0] or 1.0
    return state.join(nodes, "node").select("asin", (F.col("total") / whole).alias("score"))


def recommend_products(product: DataFrame, review: DataFrame, similar: DataFrame,
                       min_rating: int = 4, n: int = 10) -> DataFrame:
    """For each customer the ``n`` products most often linked from those they like.

    A customer likes a product that they have rated ``min_rating`` or better at least once.
    ``score`` is the number of liked products that link to the recommended one, which the
    customer must not have reviewed. Ties go to the better sales rank, then to the smaller asin.
    """
    ranks = materialize(product.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.min("sales_rank").alias("sales_rank")))
    # Written out, so that the customers who like a very popular product can be split.
    links = materialize(links_between(similar, ranks.select("asin")))
    reviewed = materialize(review.groupBy("customer_id", "asin").agg(F.max("rating").alias("rating")))
    scores = (reviewed.where(F.col("rating") >= min_rating).select("customer_id", "asin").join(links, "asin")
              .groupBy("customer_id", F.col("similar_asin").alias("asin")).agg(F.count(F.lit(1)).alias("score")))
    unseen = scores.join(reviewed, ["customer_id", "asin"], "left_anti").join(ranks, "asin")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc_nulls_last("sales_rank"), "asin")
    return (unseen.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= n)
            .select("customer_id", "pos", "asin", "score"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

RECOMMEND_PRODUCTS_SQL = """
WITH liked AS (
  SELECT DISTINCT customer_id, asin FROM review WHERE rating >= 4 AND asin IN (SELECT asin FROM product)),
scores AS (
  SELECT l.customer_id, s.similar_asin AS asin, COUNT(DISTINCT l.asin) AS score
  FROM liked l JOIN similar_product s ON s.asin = l.asin
  WHERE NOT EXISTS (SELECT 1 FROM review r WHERE r.customer_id = l.customer_id AND r.asin = s.similar_asin)
  GROUP BY l.customer_id, s.similar_asin),
placed AS (
  SELECT customer_id, asin, score, ROW_NUMBER() OVER (
    PARTITION BY customer_id ORDER BY score DESC, sales_rank ASC NULLS LAST, asin) AS pos
  FROM scores JOIN product USING (asin))
SELECT customer_id, CAST(pos AS INTEGER) AS pos, asin, score FROM placed WHERE pos <= 10
"""
