"""folio: a PySpark engine for product catalogues with customer reviews.

It reads multi-line catalogue dumps and review CSV uploads, normalises them into six
tables (product, category, product_category, reviewer, review, similar_product),
checks their integrity, loads them all-or-nothing and incrementally, and answers the
catalogue reports, all with DataFrame operations that Catalyst plans and Spark runs
in parallel.
"""

__version__ = "0.1.0"
