"""Read the catalogue tables with their declared schemas and write them to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schema as S
from folio.sources.store import REPLACE, TableStore, check_stored_schema

# Declared schemas of every table folio reads.
DECLARED = dict(S.TABLES, catalog_line=S.CATALOG_LINE, review_upload=S.REVIEW_UPLOAD)


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table stored as Parquet at ``path``, with the declared schema of ``name``.

    The file schema is checked first, so a column stored with another type fails
    the job instead of being cast or misread.
    """
    declared = DECLARED[name]
    check_stored_schema(spark, path, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_folder(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Tables kept as ``<root>/<name>.parquet``, by name."""
    names = names or list(S.TABLES)
    return {name: read_parquet_table(spark, f"{root.rstrip('/')}/{name}.parquet", name)
            for name in names}


def reset_tables(store: TableStore, batch_id: str) -> None:
    """Replace each of the six tables with an empty one of its declared schema."""
    empty = {name: store.spark.createDataFrame([], S.TABLES[name]) for name in S.TABLE_ORDER}
    store.write_together(empty, batch_id, REPLACE)


def write_tables(store: TableStore, tables: dict[str, DataFrame], batch_id: str) -> DataFrame:
    """Persist the given tables as they are, replacing earlier content.

    Output: one row per table with the number of rows written.
    """
    given = [name for name in S.TABLE_ORDER if name in tables]
    store.write_together({name: tables[name].select(*S.TABLES[name].fieldNames()) for name in given}, batch_id, REPLACE)
    counts = [(name, store.read(name, S.TABLES[name]).count()) for name in given]
    return store.spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_tables(store: TableStore) -> dict[str, DataFrame]:
    """The six stored tables with their declared schemas."""
    return {name: store.read(name, S.TABLES[name]) for name in S.TABLE_ORDER}


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count and number of distinct values of the first column.

    One aggregation pass per table; the result has one row per table.
    """
    parts = []
    for name in S.TABLE_ORDER:
        df = tables[name]
        first = df.columns[0]
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(F.col(first)).alias("distinct_first")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- reference SQL (DuckDB) -----------------------------------------------------------------

READ_TABLES_SQL = """
SELECT 'product' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT asin) AS distinct_first FROM product
UNION ALL SELECT 'category', COUNT(*), COUNT(DISTINCT category_id) FROM category
UNION ALL SELECT 'product_category', COUNT(*), COUNT(DISTINCT asin) FROM product_category
UNION ALL SELECT 'reviewer', COUNT(*), COUNT(DISTINCT customer_id) FROM reviewer
UNION ALL SELECT 'review', COUNT(*), COUNT(DISTINCT review_id) FROM review
UNION ALL SELECT 'similar_product', COUNT(*), COUNT(DISTINCT asin) FROM similar_product
"""

WRITE_TABLES_SQL = """
SELECT 'product' AS table_name, COUNT(*) AS rows_written FROM product
UNION ALL SELECT 'category', COUNT(*) FROM category
UNION ALL SELECT 'product_category', COUNT(*) FROM product_category
UNION ALL SELECT 'reviewer', COUNT(*) FROM reviewer
UNION ALL SELECT 'review', COUNT(*) FROM review
UNION ALL SELECT 'similar_product', COUNT(*) FROM similar_product
"""
