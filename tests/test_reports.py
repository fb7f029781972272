"""Reports and integrity rules against their reference SQL, on the shared test tables."""

import pytest

from folio import schema as S
from folio.operators import reports as R
from folio.plans import jobs

from tests.conftest import data_dir
from tests.oracle_util import assert_same, duck

HOT = "B000HOT001"
LINKED = "B000HOT002"


def test_best_sellers_rank_within_their_group(spark):
    products = [(f"B{k:02d}", k, f"title {k}", "Book", k) for k in range(1, 13)]
    products += [("B00", 20, "tie with B01", "Book", 1), ("B99", 21, "no rank", "Book", None),
                 ("D01", 22, "only one", "DVD", 500)]
    product = spark.createDataFrame(products, S.PRODUCT)
    got = [(r.product_group, r.pos, r.asin) for r in R.best_sellers_by_group(product).collect()]
    assert got == [("Book", pos, f"B{pos - 1:02d}") for pos in range(1, 11)] + [("DVD", 1, "D01")]


def test_ordered_reports_keep_their_order(spark):
    folder = data_dir("sf0.01")
    rows = jobs.best_sellers_by_group(spark, folder).collect()
    keys = [(r.product_group, r.sales_rank, r.asin) for r in rows]
    assert keys == sorted(keys)
    days = [r.review_date for r in jobs.daily_average_rating(spark, folder, HOT).collect()]
    assert days == sorted(days)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_reviewer_estimate_within_five_percent(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    exact = {g: (c, d) for g, c, d in con.execute(
        "SELECT p.product_group, COUNT(*), COUNT(DISTINCT r.customer_id) FROM review r "
        "JOIN product p ON p.asin = r.asin GROUP BY 1").fetchall()}
    got = {r.product_group: (r.review_count, r.customer_estimate)
           for r in jobs.approx_reviewers_by_group(spark, folder).collect()}
    assert set(got) == set(exact)
    for group, (count, distinct) in exact.items():
        assert got[group][0] == count
        assert abs(got[group][1] - distinct) <= 0.05 * distinct


def test_category_reports_with_a_rating_floor(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    t = jobs._tables(spark, folder, "category", "product_category", "review")
    got = R.most_helpful_categories(t["category"], t["product_category"], t["review"], min_rating=4)
    assert_same(got, con, R.MOST_HELPFUL_CATEGORIES_SQL.replace(
        "FROM review r JOIN pairs", "FROM (SELECT * FROM review WHERE rating >= 4) r JOIN pairs"))
