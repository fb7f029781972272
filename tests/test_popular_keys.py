"""Very popular products and customers: their rows are never gathered and sorted in one task."""

import pytest

from folio import schema as S
from folio import session
from folio.operators import dump as D
from folio.operators import normalize as N
from folio.plans import dashboard as DB
from folio.plans import jobs
from folio.session import join_popular
from folio.sources.tables import read_folder

from tests.conftest import data_dir, dump_lines

HOT = "B000HOT001"


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for tables too large to send to every task."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def _joins(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("report", [jobs.top_helpful_reviews_rating_first, jobs.top_helpful_reviews])
def test_reviews_of_one_product_stay_where_they_are_read(spark, no_small_tables, report):
    assert "SortMergeJoin" not in _joins(report(spark, data_dir("sf0.001"), HOT))


@pytest.mark.parametrize("report", [jobs.top_reviewers, jobs.top_reviewers_per_group])
def test_reviews_meet_their_products_without_a_sort(spark, no_small_tables, report):
    assert "SortMergeJoin" not in _joins(report(spark, data_dir("sf0.001")))


def test_popular_keys_join_like_others(spark):
    rows = spark.createDataFrame([("a", i) for i in range(9)] + [("b", 9), ("c", 10), (None, 11)], "k string, i int")
    table = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("d", 4), (None, 5)], "k string, v int")
    found = join_popular(rows, table, "k", popular_rows=3)
    assert sorted(found.collect()) == sorted(rows.join(table, "k").collect())


def test_dashboard_sorts_no_reviews_by_product(spark, no_small_tables):
    reports = DB.dashboard_reports(read_folder(spark, data_dir("sf0.001")), HOT)
    for name in ("top_helpful_reviews", "daily_average_rating", "top_reviewers"):
        assert "SortMergeJoin" not in _joins(reports[name]), name


def test_more_dump_lines_are_keyed_in_more_tasks(spark, no_small_tables, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    keyed = D.key_lines(dump_lines(spark, {"a.txt": "Id: 1\nASIN: A\n" * 50}), chunk_lines=5)
    assert keyed.rdd.getNumPartitions() == 20
    assert {r.line_no: r.id_line_no for r in keyed.collect()} == {n: n - (n + 1) % 2 for n in range(1, 101)}


def test_more_pairs_and_links_are_made_distinct_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    # Made-up records, each given twice.
    names = [f"N{k}" for k in range(5)]
    records = spark.createDataFrame([("f", k, f"P{k % 30}", names, [f"P{j}" for j in range(5)]) for k in range(60)],
                                    "source_file string, id_line_no bigint, asin string, categories array<string>, "
                                    "similar_asins array<string>")
    category = spark.createDataFrame([(k, name) for k, name in enumerate(names)], S.CATEGORY)
    stored = records.select("asin").distinct()
    for rows in (N.build_product_categories(records, category, stored), N.build_similar(records, stored)):
        assert rows.count() == 150
        assert rows.rdd.getNumPartitions() == 30
