"""Streams give the batch results whatever the batch sizes, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from folio import schema as S
from folio.plans import load as L
from folio.streaming import dashboard as SD


def _landing_waves(spark, uploads, root, waves=2):
    """Upload files as Parquet, split into waves landing one after another."""
    names = [r.file_name for r in uploads.groupBy("file_name").agg(F.min("arrived_at").alias("a"))
             .orderBy("a").collect()]
    size = -(-len(names) // waves)
    staged = []
    for number in range(waves):
        group = names[number * size:(number + 1) * size]
        target = os.path.join(root, f"wave{number}")
        uploads.where(F.col("file_name").isin(group)).repartition(3).write.parquet(target)
        staged.append(target)
    return staged


def _publish(staged, landing):
    os.makedirs(landing, exist_ok=True)
    for name in sorted(os.listdir(staged)):
        if name.startswith("part-"):
            os.rename(os.path.join(staged, name), os.path.join(landing, os.path.basename(staged) + name))


@pytest.mark.parametrize("few", [0, 10])
def test_dashboard_totals_are_raised_where_they_are(spark, tmp_root, few):
    schema = SD.SCHEMAS[SD.REVIEWER_TOTALS]
    spark.createDataFrame([("Book", "A", 5), ("Book", "B", 1), (None, "A", 2), ("Toy", None, 3)], schema).write.parquet(
        os.path.join(tmp_root, "stored"))
    stored = spark.read.schema(schema).parquet(os.path.join(tmp_root, "stored"))
    new = spark.createDataFrame([("Book", "A", 1), (None, "A", 1), ("Toy", None, 1), ("Toy", "C", 7)], schema)
    total = SD._add_totals(stored, new, few)
    assert {(r.product_group, r.customer_id): r.review_count for r in total.collect()} == {
        ("Book", "A"): 6, ("Book", "B"): 1, (None, "A"): 3, ("Toy", None): 4, ("Toy", "C"): 7}
    assert total.count() == 5
    plan = total._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning" in plan) == (few == 0)
