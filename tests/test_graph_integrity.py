"""Connected components against union-find; integrity rules on injected faults;
cascading deletes."""

import random

import pytest
from pyspark.sql import functions as F

from folio import schema as S
from folio.operators import graph as G
from folio.plans import jobs

from tests.conftest import data_dir


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"P{i:04d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    edges += [(f"P{i:04d}", f"P{i + 1:04d}") for i in range(100, 160)]  # a long chain
    edges += [("P0000", "X9999")]  # a link to no product
    product = spark.createDataFrame([(n,) for n in nodes], "asin string")
    similar = spark.createDataFrame(edges, "asin string, similar_asin string")
    got = {r.asin: (r.component_id, r.component_size)
           for r in G.similar_components(product, similar).collect()}
    assert got == _union_find(nodes, edges)


def test_components_on_shared_tables(spark):
    folder = data_dir("sf0.01")
    t = jobs._tables(spark, folder, "product", "similar_product")
    nodes = [r.asin for r in t["product"].collect()]
    edges = [tuple(r) for r in t["similar_product"].collect()]
    got = {r.asin: (r.component_id, r.component_size)
           for r in jobs.similar_components(spark, folder).collect()}
    assert got == _union_find(nodes, edges)


def _clean(spark):
    return {
        "product": spark.createDataFrame([("B1", 1, "t", "g", 5), ("B2", 2, "u", "g", None)], S.PRODUCT),
        "category": spark.createDataFrame([(1, "Books[1]")], S.CATEGORY),
        "product_category": spark.createDataFrame([("B1", 1)], S.PRODUCT_CATEGORY),
        "reviewer": spark.createDataFrame([("C1",)], S.REVIEWER),
        "review": spark.createDataFrame([(1, "B1", "C1", None, None, 5, 1, 1)], S.REVIEW).withColumn(
            "review_date", F.current_date()),
        "similar_product": spark.createDataFrame([("B1", "B2")], S.SIMILAR_PRODUCT),
    }
