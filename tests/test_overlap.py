"""Products with common reviewers, against a plain loop and the reference SQL."""

import random
from collections import defaultdict

import pytest

from folio import session
from folio.operators import overlap as O
from folio.plans import jobs

from tests.conftest import data_dir
from tests.oracle_util import assert_same, duck


def tables(spark, asins, rows):
    """Products, and reviews from (customer, asin)."""
    return (spark.createDataFrame([(asin,) for asin in asins], "asin string"),
            spark.createDataFrame(rows, "customer_id string, asin string"))


def plain_overlaps(asins, rows, min_common, n):
    reviewers = defaultdict(set)
    for customer, asin in rows:
        if customer is not None and asin in asins:
            reviewers[asin].add(customer)
    result = set()
    for asin, own in reviewers.items():
        found = [(-len(own & other) / len(own | other), name, len(own & other))
                 for name, other in reviewers.items() if name != asin and len(own & other) >= min_common]
        result |= {(asin, pos, name, common, -share) for pos, (share, name, common) in enumerate(sorted(found)[:n], 1)}
    return result


@pytest.mark.parametrize("very_active", [0, 4, 12, 100])
def test_overlaps_equal_a_plain_loop(spark, very_active):
    """The limit of very active customers changes the way, not the result."""
    rng = random.Random(very_active)
    asins = [f"P{k:02}" for k in range(40)]
    # Five customers review half of everything, one product has nearly all customers.
    rows = [(f"BUSY{c}", asin) for c in range(5) for asin in asins if rng.random() < 0.5]
    rows += [(f"C{c}", rng.choice(asins)) for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += [(f"C{c}", "P07") for c in range(55)] + [(f"BUSY{c}", asin) for c in range(5) for asin in asins[30:]]
    odd = [(None, "P01"), (None, "P02"), ("C1", None), ("C1", "UNKNOWN"), ("C2", "UNKNOWN"), ("C3", "UNKNOWN")]
    product, review = tables(spark, [*asins, "P01", None, "UNSEEN"], rows + odd + rows[:50])
    for min_common, n in ((3, 5), (1, 2)):
        got = O.also_reviewed_products(product, review, min_common, n, very_active).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_overlaps(asins, rows, min_common, n)


def test_more_pairs_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    assert session.in_small_tasks(spark.range(9), 1000, "id").rdd.getNumPartitions() == 50
    asins = [f"P{k}" for k in range(6)]
    rows = [(f"C{c}", asins[(c + k) % 6]) for c in range(30) for k in range(1 + c % 5)]
    got = O.also_reviewed_products(*tables(spark, asins, rows)).collect()
    assert set(map(tuple, got)) == plain_overlaps(asins, rows, 3, 5)


def test_no_reviews_give_no_overlaps(spark):
    assert O.also_reviewed_products(*tables(spark, ["A"], [])).isEmpty()


def test_overlaps_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same(jobs.also_reviewed_products(spark, folder), duck(folder), O.ALSO_REVIEWED_PRODUCTS_SQL)
