"""Cascading deletes: remove parents and every row that refers to them.

The keys to delete come as a DataFrame, never a driver-side list, and each affected
table is rewritten once with a left anti-join, so the delete set may be as large as
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio import schema as S
from folio.sources.store import REPLACE, TableStore


def _rewrite(store: TableStore, batch_id: str, kept: dict[str, DataFrame], since: int) -> DataFrame:
    """Replace the tables by their kept rows, all at once; rows removed and remaining per table."""
    before = {name: store.read(name, S.TABLES[name]).count() for name in kept}
    store.write_together(kept, batch_id, REPLACE, since)
    remaining = {name: store.read(name, S.TABLES[name]).count() for name in kept}
    return store.spark.createDataFrame([(name, before[name] - remaining[name], remaining[name]) for name in kept],
                                       "table_name string, removed bigint, remaining bigint")


def delete_products(store: TableStore, asins: DataFrame, batch_id: str) -> DataFrame:
    """Delete products with these asins, their reviews, category pairs and links both ways."""
    since = store.version()
    keys = asins.select("asin").distinct()
    t = {name: store.read(name, S.TABLES[name]) for name in
         ("product", "review", "product_category", "similar_product")}
    links = (t["similar_product"].join(keys, "asin", "left_anti")
             .join(keys.select(F.col("asin").alias("similar_asin")), "similar_asin", "left_anti")
             .select("asin", "similar_asin"))
    return _rewrite(store, batch_id, {
        "product": t["product"].join(keys, "asin", "left_anti"),
        "review": t["review"].join(keys, "asin", "left_anti"),
        "product_category": t["product_category"].join(keys, "asin", "left_anti"),
        "similar_product": links,
    }, since)


def delete_reviewers(store: TableStore, customer_ids: DataFrame, batch_id: str) -> DataFrame:
    """Delete these customers and all their reviews."""
    since = store.version()
    keys = customer_ids.select("customer_id").distinct()
    return _rewrite(store, batch_id, {
        "reviewer": store.read("reviewer", S.REVIEWER).join(keys, "customer_id", "left_anti"),
        "review": store.read("review", S.REVIEW).join(keys, "customer_id", "left_anti"),
    }, since)


def delete_categories(store: TableStore, category_ids: DataFrame, batch_id: str) -> DataFrame:
    """Delete these categories and the product pairs that refer to them."""
    since = store.version()
    keys = category_ids.select("category_id").distinct()
    return _rewrite(store, batch_id, {
        "category": store.read("category", S.CATEGORY).join(keys, "category_id", "left_anti"),
        "product_category": store.read("product_category", S.PRODUCT_CATEGORY)
         .join(keys, "category_id", "left_anti"),
    }, since)
