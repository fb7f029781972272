"""Connected components of the similar-product link graph.

Uses the alternating large-star / small-star edge rewriting of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each step is one
aggregation and one join on the edge list, every component turns into a star around
its smallest node, and the number of steps grows with the logarithm of the component
size rather than its diameter. A node with very many links is a hot join key. Adaptive
execution can split it only where both sides come straight from a shuffle, so aggregates
are written out before they are joined, unless there are so few links that any task can hold
them all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import materialize


# Links up to this many need no splitting.
ONE_TASK = 1_000_000


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    sym = _symmetric(edges)
    low = store(sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return (sym.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smaller = _symmetric(edges).where(F.col("v") < F.col("u"))
    low = store(smaller.groupBy("u").agg(F.min("v").alias("m")))
    moved = (smaller.join(low, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's centre and no leaf is
    also a centre; edges are oriented larger node first."""
    centres = edges.select(F.col("v").alias("u")).distinct().withColumn("is_centre", F.lit(1))
    stats = (edges.select("u").join(centres, "u", "left")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("u").alias("leaves"),
                  F.count("is_centre").alias("both")).first())
    return stats["n"] == stats["leaves"] and stats["both"] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``(node, component)``, where the
    component is its smallest node. ``edges`` has columns ``u, v``; direction is
    ignored and self-loops add nothing."""
    current = materialize(edges.where(F.col("u") != F.col("v"))
                          .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                          .distinct())
    while not _is_star_forest(current):
        store = materialize if current.count() > ONE_TASK else lambda df: df
        current = materialize(_small_star(materialize(_large_star(current, store)), store))
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return materialize(leaves.unionByName(centres))


def similar_components(product: DataFrame, similar: DataFrame) -> DataFrame:
    """Per product: the smallest asin reachable through links whose both ends are
    products, and the size of that component. Unlinked products are alone."""
    nodes = product.select("asin").distinct()
    edges = (similar.join(nodes, "asin", "left_semi")
             .join(nodes.select(F.col("asin").alias("similar_asin")), "similar_asin", "left_semi")
             .select(F.col("asin").alias("u"), F.col("similar_asin").alias("v")))
    labels = connected_components(edges)
    assigned = (nodes.join(labels.withColumnRenamed("node", "asin"), "asin", "left")
                .select("asin", F.coalesce("component", "asin").alias("component_id")))
    assigned = materialize(assigned)
    sizes = materialize(assigned.groupBy("component_id")
                        .agg(F.count(F.lit(1)).alias("component_size")))
    return assigned.join(sizes, "component_id").select("asin", "component_id", "component_size")


# -- reference SQL (DuckDB): reachability by recursion, fine for small tables -----------------

SIMILAR_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT asin FROM product),
edges AS (SELECT asin AS a, similar_asin AS b FROM similar_product
          WHERE asin IN (SELECT asin FROM nodes) AND similar_asin IN (SELECT asin FROM nodes)
            AND asin <> similar_asin),
both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(asin, other) AS (
  SELECT asin, asin FROM nodes
  UNION
  SELECT r.asin, w.b FROM reach r JOIN both_ways w ON w.a = r.other),
labelled AS (SELECT asin, min(other) AS component_id FROM reach GROUP BY asin)
SELECT asin, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size
FROM labelled
"""
