"""Products that the same customers review, found without any list of similar products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.session import in_small_tasks, join_popular, materialize, numbered

# Customers of more products than this are very active: their products are never paired with each other.
VERY_ACTIVE = 1000


def also_reviewed_products(product: DataFrame, review: DataFrame, min_common: int = 3, n: int = 5,
                           very_active: int = VERY_ACTIVE) -> DataFrame:
    """For each product the ``n`` others whose reviewers overlap most with its own.

    ``common`` is the number of distinct customers who reviewed both, at least ``min_common``;
    ``overlap`` divides it by those who reviewed either. Ties go to the smaller asin. Reviews of
    unknown products or without a customer do not count.

    The result is exact, but only customers with up to ``very_active`` products have all pairs of
    them counted. For the others, products with the same very active reviewers form a class, and
    such reviewers are counted once for each pair of classes. Two products that share nobody else
    then have the more overlap the fewer reviewers they have, so the n + 1 smallest of a class
    (one may be the product itself) stand for all of it.
    """
    given = review.where(F.col("customer_id").isNotNull() & F.col("asin").isNotNull()).select("customer_id", "asin")
    activity = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    rows = materialize(in_small_tasks(given, review.count(), "customer_id").distinct()
                       .withColumn("active", activity > very_active))
    products = _with_classes(rows).join(numbered(product.where(F.col("asin").isNotNull()), "asin"), "asin")
    products = materialize(products.withColumnRenamed("asin_number", "number"))
    shared = materialize(_shared_by_classes(rows, products))
    few = _pairs_of_less_active(rows, products, shared, min_common)
    many = _smallest_of_classes(products, shared, min_common, n)
    # A pair found both ways has its full count from the first.
    pairs = (few.unionByName(many).groupBy("asin", "similar_asin")
             .agg(F.max("common").alias("common"), F.first("either").alias("either")))
    best = Window.partitionBy("asin").orderBy(F.desc("overlap"), "similar_asin")
    return (pairs.withColumn("overlap", F.col("common") / (F.col("either") - F.col("common")))
            .withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= n)
            .select("asin", "pos", "similar_asin", "common", "overlap"))


def _with_classes(rows: DataFrame) -> DataFrame:
    """Each product's number of reviewers, of very active ones, and its class (null without those)."""
    def digest(salt: int):
        return F.hex(F.bit_xor(F.when(F.col("active"), F.xxhash64("customer_id", F.lit(salt)))))

    return rows.groupBy("asin").agg(F.count(F.lit(1)).alias("reviewers"), F.count_if("active").alias("actives"),
                                    F.concat(digest(0), F.lit("-"), digest(1)).alias("class"))


def _shared_by_classes(rows: DataFrame, products: DataFrame) -> DataFrame:
    """How many very active reviewers two classes share, for all pairs that share any."""
    one_each = products.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("asin").alias("asin"))
    members = materialize(rows.where("active").join(materialize(one_each), "asin").select("customer_id", "class"))
    others = members.withColumnRenamed("class", "other_class")
    return members.join(others, "customer_id").groupBy("class", "other_class").agg(F.count(F.lit(1)).alias("shared"))


def _pairs_of_less_active(rows: DataFrame, products: DataFrame, shared: DataFrame, min_common: int) -> DataFrame:
    """Pairs that share a less active reviewer and have enough in common, in both directions."""
    less = join_popular(rows.where(~F.col("active")).select("customer_id", "asin"),
                        products.select("asin", "number", "actives"), "asin")
    # A less active customer has few products, so they fit in one row.
    baskets = materialize(in_small_tasks(less.select("customer_id", "number", "actives"), rows.count(), "customer_id")
                          .groupBy("customer_id").agg(F.collect_list(F.struct("number", "actives")).alias("items"))
                          .where(F.size("items") > 1))
    size = F.size("items").cast("bigint")
    count = baskets.agg(F.sum(size * (size - 1) / 2).cast("bigint")).first()[0] or 0
    # At best, two products share all very active reviewers of the one with fewer.
    both = (in_small_tasks(baskets, count, "customer_id").select("items", F.explode("items").alias("l"))
            .select("l", F.explode("items").alias("r")).where(F.col("l.number") < F.col("r.number"))
            .select(F.col("l.number").alias("number"), F.col("r.number").alias("other_number"),
                    F.least("l.actives", "r.actives").alias("more")))
    pairs = materialize(in_small_tasks(both, count, "number", "other_number").groupBy("number", "other_number")
                        .agg(F.count(F.lit(1)).alias("count"), F.first("more").alias("more"))
                        .where(F.col("count") + F.col("more") >= min_common).drop("more"))
    other = products.select(F.col("number").alias("other_number"), F.col("asin").alias("similar_asin"),
                            F.col("reviewers").alias("other_reviewers"), F.col("class").alias("other_class"))
    counted = (pairs.join(products, "number").join(other, "other_number").join(shared, ["class", "other_class"], "left")
               .select("asin", "similar_asin", (F.col("count") + F.coalesce("shared", F.lit(0))).alias("common"),
                       (F.col("reviewers") + F.col("other_reviewers")).alias("either"))
               .where(F.col("common") >= min_common))
    ends = F.explode(F.array(F.struct("asin", "similar_asin"),
                             F.struct(F.col("similar_asin").alias("asin"), F.col("asin").alias("similar_asin"))))
    return counted.select(ends.alias("ends"), "common", "either").select("ends.*", "common", "either")


def _smallest_of_classes(products: DataFrame, shared: DataFrame, min_common: int, n: int) -> DataFrame:
    """Each product with the n + 1 smallest of every class that shares enough very active reviewers."""
    enough = products.where(F.col("actives") >= min_common)
    size = Window.partitionBy("class").orderBy("reviewers", "asin")
    smallest = materialize(enough.withColumn("place", F.row_number().over(size)).where(F.col("place") <= n + 1).select(
        F.col("class").alias("other_class"), F.col("asin").alias("similar_asin"), F.col("reviewers").alias("other_reviewers")))
    partners = materialize(shared.where(F.col("shared") >= min_common).join(smallest, "other_class").drop("other_class"))
    return (enough.join(partners, "class").where(F.col("asin") != F.col("similar_asin"))
            .select("asin", "similar_asin", F.col("shared").alias("common"),
                    (F.col("reviewers") + F.col("other_reviewers")).alias("either")))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

ALSO_REVIEWED_PRODUCTS_SQL = """
WITH reviewed AS (
  SELECT DISTINCT asin, customer_id FROM review
  WHERE customer_id IS NOT NULL AND asin IN (SELECT asin FROM product)),
sizes AS (SELECT asin, COUNT(*) AS reviewers FROM reviewed GROUP BY asin),
pairs AS (
  SELECT a.asin, b.asin AS similar_asin, COUNT(*) AS common
  FROM reviewed a JOIN reviewed b ON a.customer_id = b.customer_id AND a.asin <> b.asin
  GROUP BY a.asin, b.asin HAVING COUNT(*) >= 3),
shares AS (
  SELECT p.asin, similar_asin, common, common / (s.reviewers + t.reviewers - common) AS overlap
  FROM pairs p JOIN sizes s ON s.asin = p.asin JOIN sizes t ON t.asin = p.similar_asin),
placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY asin ORDER BY overlap DESC, similar_asin) AS pos FROM shares)
SELECT asin, CAST(pos AS INTEGER) AS pos, similar_asin, common, overlap FROM placed WHERE pos <= 5
"""
