"""Repair, refresh and removal of repeats in stored tables; ranks, recommendations and documents."""

import random
from collections import Counter

import numpy as np
import pytest

from folio import schema as S
from folio.operators import documents as PD
from folio.operators import links as K
from folio.plans import jobs
from folio.plans import upkeep as P

from tests.conftest import data_dir
from tests.oracle_util import assert_same, duck

QUERIES = {
    "recommend_products": K.RECOMMEND_PRODUCTS_SQL, "export_product_documents": PD.PRODUCT_DOCUMENTS_SQL,
    "repair_tables": P.REPAIR_TABLES_SQL, "refresh_products": P.REFRESH_PRODUCTS_SQL,
    "remove_repeated_reviews": P.REMOVE_REPEATED_REVIEWS_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_jobs_equal_their_reference(spark, name):
    folder = data_dir("sf0.01")
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), QUERIES[name])


def rows(df):
    return Counter(map(str, df.collect()))


def exact_rank(nodes, links):
    """The solution of the rank's equations, by numpy."""
    place = {asin: k for k, asin in enumerate(sorted(set(nodes)))}
    links = {(place[a], place[b]) for a, b in links if a != b and a in place and b in place}
    out, size = Counter(a for a, _ in links), len(place)
    moves = np.zeros((size, size))
    for a, b in links:
        moves[b, a] = 1 / out[a]
    moves[:, [k for k in range(size) if not out[k]]] = 1 / size
    return dict(zip(place, np.linalg.solve(np.eye(size) - 0.85 * moves, np.full(size, 0.15 / size))))


@pytest.mark.parametrize("together", [1, 1_000_000], ids=["hot", "usual"])
def test_link_rank_equals_the_exact_solution(spark, monkeypatch, together):
    monkeypatch.setattr(K, "MANY_LINKS", together)
    rng = random.Random(together)
    nodes = [f"P{k:03d}" for k in range(80)]
    # Two products that only list each other, a long chain, a popular product, and random links.
    links = [("P000", "P001"), ("P001", "P000")] + [(f"P{k:03d}", f"P{k + 1:03d}") for k in range(10, 30)]
    links += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(40)] + [(node, "P005") for node in nodes[40:70]]
    odd = [("P002", "P002"), ("P003", "X1"), ("X1", "P003"), *links[:5]]  # change nothing
    product = spark.createDataFrame([(node,) for node in nodes], "asin string")
    got = {r.asin: r.score for r in K.similar_link_rank(
        product, spark.createDataFrame(links + odd, S.SIMILAR_PRODUCT)).collect()}
    want = exact_rank(nodes, links)
    assert got.keys() == want.keys() and all(abs(got[a] / want[a] - 1) < 0.01 for a in want)
    reached = {b for a, b in links if a != b}
    assert len({round(got[a], 12) for a in nodes if a not in reached}) == 1
    assert abs(sum(got.values()) - 1) < 1e-9


def test_link_rank_steps_write_numbers_instead_of_asins(spark, monkeypatch):
    written = []
    monkeypatch.setattr(K, "materialize", lambda df, write=K.materialize: written.append(df.schema) or write(df))
    product = spark.createDataFrame([("A",), ("B",)], "asin string")
    K.similar_link_rank(product, spark.createDataFrame([("A", "B")], S.SIMILAR_PRODUCT))
    assert written and not [f.name for schema in written for f in schema if f.dataType.simpleString() == "string"]


def test_link_rank_without_links_or_products(spark):
    none = spark.createDataFrame([], S.SIMILAR_PRODUCT)
    product = spark.createDataFrame([("A",), ("B",)], "asin string")
    assert {r.score for r in K.similar_link_rank(product, none).collect()} == {0.5}
    assert K.similar_link_rank(product.limit(0), none).isEmpty()


def test_recommendations_equal_a_plain_loop(spark):
    rng = random.Random(5)
    ranks = {f"P{k:02d}": rng.choice([None, 1, 2, 3]) for k in range(30)}
    links = {(rng.choice(list(ranks)), rng.choice([*ranks, "X"])) for _ in range(120)}
    reviews = [(f"C{rng.randrange(12)}", rng.choice([*ranks, "X", *["P00"] * 20]), rng.randint(1, 5)) for _ in range(150)]
    want = []
    for customer in {c for c, _, _ in reviews}:
        seen = {p for c, p, _ in reviews if c == customer}
        liked = {p for c, p, r in reviews if c == customer and r >= 4 and p in ranks}
        score = Counter(b for a, b in links if a in liked and b in ranks and b not in seen)
        best = sorted(score, key=lambda p: (-score[p], ranks[p] is None, ranks[p] or 0, p))[:3]
        want += [(customer, pos, p, score[p]) for pos, p in enumerate(best, 1)]
    got = K.recommend_products(
        spark.createDataFrame(list(ranks.items()), "asin string, sales_rank int"),
        spark.createDataFrame(reviews * 2, "customer_id string, asin string, rating int"),
        spark.createDataFrame(sorted(links), S.SIMILAR_PRODUCT), n=3)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_documents_replace_earlier_ones(spark, tmp_root):
    folder = data_dir("sf0.001")
    for _ in range(2):
        exported = jobs.export_product_documents(spark, folder, tmp_root)
    made = PD.product_documents(jobs._tables(spark, folder))
    assert rows(exported) == rows(made) and exported.inputFiles()[0].endswith(".json")
