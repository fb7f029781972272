"""Every run has an identity of its own, and repeated work gives the same ids."""

from pyspark.sql import functions as F

from folio.operators import normalize as N
from folio.plans import dashboard, load
from folio.sources.csv_report import export_csv

from tests.conftest import dump_lines

DUMP = """# Full information

Id:   1
ASIN: 0000000001
  title: One
  group: Book
  salesrank: 5
  similar: 0
  categories: 1
   |Books[10]
  reviews: total: 1  downloaded: 1  avg rating: 5
    2001-1-2  cutomer: A1  rating: 5  votes:   2  helpful:   1
"""


def test_category_ids_do_not_depend_on_partitions(spark):
    names = spark.range(20_000).select(
        F.array(F.concat(F.lit("Name["), F.col("id").cast("string"), F.lit("]"))).alias("categories"))
    one = N.build_categories(names.repartition(3))
    two = N.build_categories(names.repartition(7))
    assert one.select("category_id").distinct().count() == 20_000
    assert one.exceptAll(two.select(*one.columns)).isEmpty()


def test_report_rows_are_counted_despite_line_breaks(spark, tmp_root):
    report = spark.createDataFrame([("B1", "two\nlines"), ("B2", 'a "quoted" title')], "asin string, title string")
    assert dashboard._csv_records(spark, export_csv(report, tmp_root, "report.csv")) == 2
