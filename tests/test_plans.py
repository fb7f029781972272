"""Physical plans: everything runs JVM-side, filters reach the scan, top-k stays partial."""

import pytest

from folio.plans import jobs

from tests.conftest import data_dir

HOT = "B000HOT001"

JOBS = {
    "best_sellers_by_group": lambda s, d: jobs.best_sellers_by_group(s, d),
    "most_helpful_products": lambda s, d: jobs.most_helpful_products(s, d),
    "most_helpful_categories": lambda s, d: jobs.most_helpful_categories(s, d),
    "top_reviewers_per_group": lambda s, d: jobs.top_reviewers_per_group(s, d),
    "top_helpful_reviews": lambda s, d: jobs.top_helpful_reviews(s, d, HOT),
    "top_helpful_reviews_all": lambda s, d: jobs.top_helpful_reviews_all(s, d),
    "daily_average_rating": lambda s, d: jobs.daily_average_rating(s, d, HOT),
    "product_review_summary": lambda s, d: jobs.product_review_summary(s, d),
    "parse_records": lambda s, d: jobs.parse_records(s, d),
    "upload_rejects": lambda s, d: jobs.upload_rejects(s, d),
    "check_foreign_keys": lambda s, d: jobs.check_foreign_keys(s, d),
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    folder = data_dir("sf0.01")
    for df in (jobs.best_sellers_by_group(spark, folder), jobs.top_helpful_reviews_all(spark, folder),
               jobs.top_reviewers_per_group(spark, folder)):
        spark_plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in spark_plan and "Partial" in spark_plan


def test_global_top_k_sorts_only_k_rows(spark):
    folder = data_dir("sf0.01")
    for df in (jobs.most_helpful_products(spark, folder), jobs.top_reviewers(spark, folder)):
        assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_product_filter_reaches_the_scan(spark):
    plan = _plan(jobs.daily_average_rating(spark, data_dir("sf0.01"), HOT))
    assert f"EqualTo(asin,{HOT})" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.most_helpful_categories(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<asin:string,helpful:int>" in plan
