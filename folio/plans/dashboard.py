"""The report dashboard: run the reports and export each one as a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import reports as R
from folio.sources.csv_report import export_csv

# Report names and their export file names, in run order; the first three need a product.
REPORT_FILES = [
    ("top_helpful_reviews", "q1_reviews.csv"),
    ("better_ranked_similar", "q2_similares.csv"),
    ("daily_average_rating", "q3_evolucao.csv"),
    ("best_sellers_by_group", "q4_top10_vendas.csv"),
    ("most_helpful_products", "q5_top10_util.csv"),
    ("most_helpful_categories", "q6_top5_categorias.csv"),
    ("top_reviewers", "q7_top10_clientes.csv"),
]
PER_PRODUCT = {"top_helpful_reviews", "better_ranked_similar", "daily_average_rating"}


def dashboard_reports(tables: dict[str, DataFrame], asin: str | None = None) -> dict[str, DataFrame]:
    """The dashboard's reports as exported: ordered rows without the position column."""
    product, review = tables["product"], tables["review"]
    out: dict[str, DataFrame] = {}
    if asin is not None:
        out["top_helpful_reviews"] = R.top_helpful_reviews(product, review, asin).orderBy(
            F.col("helpful").desc(), F.col("rating").desc(), "review_date", "customer_id", "votes")
        out["better_ranked_similar"] = R.better_ranked_similar(
            product, tables["similar_product"], asin).orderBy("pos").drop("pos")
        out["daily_average_rating"] = R.daily_average_rating(product, review, asin)
    out["best_sellers_by_group"] = R.best_sellers_by_group(product).drop("pos")
    out["most_helpful_products"] = R.most_helpful_products(product, review).orderBy("pos").drop("pos")
    out["most_helpful_categories"] = R.most_helpful_categories(
        tables["category"], tables["product_category"], review).orderBy("pos").drop("pos")
    out["top_reviewers"] = R.top_reviewers(product, review).orderBy("pos").drop("pos")
    return out


def _csv_records(spark: SparkSession, path: str) -> int:
    """Rows of an exported report; a quoted title may hold line breaks."""
    return spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True).count()


def run_dashboard(tables: dict[str, DataFrame], output: str, asin: str | None = None) -> DataFrame:
    """Export every report to ``output``; one row per report with its file and row count."""
    spark = tables["product"].sparkSession
    reports = dashboard_reports(tables, asin)
    rows = []
    for name, file_name in REPORT_FILES:
        if name not in reports:
            continue
        path = export_csv(reports[name], output, file_name)
        rows.append((name, file_name, _csv_records(spark, path)))
    return spark.createDataFrame(rows, "report string, file_name string, row_count bigint")
