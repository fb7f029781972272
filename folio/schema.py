"""Declared schemas and constraints of the catalogue tables.

The six loaded tables are fixed in advance; every read applies these schemas,
never inference, so an all-digit product key stays a string with its zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCT = _schema(("asin", S), ("product_id", L), ("title", S), ("product_group", S),
                  ("sales_rank", I))
CATEGORY = _schema(("category_id", L), ("category_name", S))
PRODUCT_CATEGORY = _schema(("asin", S), ("category_id", L))
REVIEWER = _schema(("customer_id", S))
REVIEW = _schema(("review_id", L), ("asin", S), ("customer_id", S), ("review_date", D),
                 ("review_time", S), ("rating", I), ("votes", I), ("helpful", I))
SIMILAR_PRODUCT = _schema(("asin", S), ("similar_asin", S))

# Raw inputs: the catalogue dump as lines, and review CSV lines as they arrived.
CATALOG_LINE = _schema(("line_id", L), ("source_file", S), ("line_no", L), ("text", S))
DUMP_LINE = _schema(("source_file", S), ("line_no", L), ("text", S))
REVIEW_UPLOAD = _schema(("upload_line_id", L), ("file_name", S), ("arrived_at", TS), ("line", S))

# Rows kept out of the tables, with the reason.
QUARANTINE = _schema(("source_file", S), ("line_no", L), ("reason", S), ("text", S))
UPLOAD_QUARANTINE = _schema(("upload_line_id", L), ("file_name", S), ("reason", S), ("line", S))

# The six catalogue tables, parents before children.
TABLES: dict[str, T.StructType] = {
    "product": PRODUCT,
    "category": CATEGORY,
    "reviewer": REVIEWER,
    "product_category": PRODUCT_CATEGORY,
    "review": REVIEW,
    "similar_product": SIMILAR_PRODUCT,
}
TABLE_ORDER = ["product", "category", "product_category", "reviewer", "review", "similar_product"]

# Columns that may hold NULL; every other column of the six tables may not.
NULLABLE = {("product", "sales_rank"), ("review", "review_time")}

# Primary and unique keys.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("product", ("asin",)),
    ("product", ("product_id",)),
    ("category", ("category_id",)),
    ("category", ("category_name",)),
    ("product_category", ("asin", "category_id")),
    ("reviewer", ("customer_id",)),
    ("review", ("review_id",)),
    ("similar_product", ("asin", "similar_asin")),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("product_category", "asin", "product", "asin"),
    ("product_category", "category_id", "category", "category_id"),
    ("review", "asin", "product", "asin"),
    ("review", "customer_id", "reviewer", "customer_id"),
    ("similar_product", "asin", "product", "asin"),
    ("similar_product", "similar_asin", "product", "asin"),
]

# Length limits of the declared character columns, and the rating range.
MAX_ASIN = 10
MAX_GROUP = 50
MAX_CUSTOMER = 70
RATING_MIN, RATING_MAX = 1, 5

# Defaults for a product record without a title or group.
DEFAULT_TITLE = "Sem Nome"
DEFAULT_GROUP = "Sem Grupo"
# Time of day stored with every review loaded from a dump.
MIDNIGHT = "00:00:00"
