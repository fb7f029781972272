"""Jobs over a folder of tables kept as ``<root>/<name>.parquet``.

Each job reads the tables it needs with their declared schemas and returns a
DataFrame; jobs that write (loads, exports) write under ``out_root``, by default a
new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schema as S
from folio.operators import dump as D
from folio.operators import links as K
from folio.operators import graph as G
from folio.operators import integrity as I
from folio.operators import normalize as N
from folio.operators import overlap as O
from folio.operators import ratings as RT
from folio.operators import reports as R
from folio.operators.documents import product_documents
from folio.plans import dashboard as DB
from folio.plans import load as L
from folio.plans import upkeep as P
from folio.plans import uploads as U
from folio.session import checkpoint_dir, materialize, scratch_dir
from folio.sources.csv_report import export_csv, read_csv_lines
from folio.sources.store import TableStore
from folio.sources.tables import (read_folder, read_parquet_table, read_tables as stored_tables,
                                  reset_tables, table_profile, write_tables as _write)


def _tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_folder(spark, root, list(names) or None)


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``catalog_line`` table as dump lines ``(source_file, line_no, text)``."""
    table = read_parquet_table(spark, f"{root.rstrip('/')}/catalog_line.parquet", "catalog_line")
    return table.select("source_file", "line_no", "text")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    return D.parse_lines(dump_lines(spark, root))


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines that know whether they are in a record, but not in which one."""
    checkpoint_dir(spark)
    return D.analyse_lines(D.flag_lines(dump_lines(spark, root)))


def _out(spark: SparkSession, out_root: str | None, purpose: str) -> str:
    return out_root or scratch_dir(spark, purpose)


# -- integrity ---------------------------------------------------------------------

def check_not_null(spark, root):
    return I.check_not_null(_tables(spark, root))


def check_domains(spark, root):
    return I.check_domains(_tables(spark, root))


def check_unique(spark, root):
    return I.check_unique(_tables(spark, root))


def check_foreign_keys(spark, root):
    return I.check_foreign_keys(_tables(spark, root))


def validate_tables(spark, root):
    return I.validate_tables(_tables(spark, root))


# -- reports -----------------------------------------------------------------------

def top_helpful_reviews(spark, root, asin: str, n: int = 5):
    t = _tables(spark, root, "product", "review")
    return R.top_helpful_reviews(t["product"], t["review"], asin, n)


def top_helpful_reviews_all(spark, root, n: int = 5):
    t = _tables(spark, root, "product", "review")
    return R.top_helpful_reviews_all(t["product"], t["review"], n)


def top_helpful_reviews_rating_first(spark, root, asin: str, n: int = 5):
    t = _tables(spark, root, "product", "review")
    return R.top_helpful_reviews_rating_first(t["product"], t["review"], asin, n)


def better_ranked_similar(spark, root, asin: str, n: int = 20):
    t = _tables(spark, root, "product", "similar_product")
    return R.better_ranked_similar(t["product"], t["similar_product"], asin, n)


def better_ranked_similar_all(spark, root, n: int = 20):
    t = _tables(spark, root, "product", "similar_product")
    return R.better_ranked_similar_all(t["product"], t["similar_product"], n)


def daily_average_rating(spark, root, asin: str):
    t = _tables(spark, root, "product", "review")
    return R.daily_average_rating(t["product"], t["review"], asin)


def daily_average_rating_all(spark, root):
    t = _tables(spark, root, "product", "review")
    return R.daily_average_rating_all(t["product"], t["review"])


def best_sellers_by_group(spark, root, n: int = 10):
    return R.best_sellers_by_group(_tables(spark, root, "product")["product"], n)


def most_helpful_products(spark, root, n: int = 10):
    t = _tables(spark, root, "product", "review")
    return R.most_helpful_products(t["product"], t["review"], n)


def most_helpful_positive_products(spark, root, min_rating: int = 4, n: int = 10):
    t = _tables(spark, root, "product", "review")
    return R.most_helpful_products(t["product"], t["review"], n, min_rating=min_rating)


def most_helpful_categories(spark, root, n: int = 5):
    t = _tables(spark, root, "category", "product_category", "review")
    return R.most_helpful_categories(t["category"], t["product_category"], t["review"], n)


def most_helpful_categories_per_product(spark, root, n: int = 5):
    t = _tables(spark, root, "category", "product_category", "review")
    return R.most_helpful_categories_per_product(t["category"], t["product_category"],
                                                 t["review"], n)


def top_reviewers(spark, root, n: int = 10):
    t = _tables(spark, root, "product", "review")
    return R.top_reviewers(t["product"], t["review"], n)


def top_reviewers_per_group(spark, root, n: int = 10):
    t = _tables(spark, root, "product", "review")
    return R.top_reviewers_per_group(t["product"], t["review"], n)


def product_review_summary(spark, root):
    t = _tables(spark, root, "product", "review")
    return R.product_review_summary(t["product"], t["review"])


def mutual_similar_links(spark, root):
    t = _tables(spark, root, "product", "similar_product")
    return R.mutual_similar_links(t["product"], t["similar_product"])


def group_daily_ratings(spark, root):
    t = _tables(spark, root, "product", "review")
    return R.group_daily_ratings(t["product"], t["review"])


def reviewer_summary(spark, root):
    t = _tables(spark, root, "reviewer", "review")
    return R.reviewer_summary(t["reviewer"], t["review"])


def approx_reviewers_by_group(spark, root):
    t = _tables(spark, root, "product", "review")
    return R.approx_reviewers_by_group(t["product"], t["review"])


def similar_components(spark, root):
    checkpoint_dir(spark)
    t = _tables(spark, root, "product", "similar_product")
    return G.similar_components(t["product"], t["similar_product"])


def similar_link_rank(spark, root):
    checkpoint_dir(spark)
    t = _tables(spark, root, "product", "similar_product")
    return K.similar_link_rank(t["product"], t["similar_product"])


def recommend_products(spark, root, min_rating: int = 4, n: int = 10):
    checkpoint_dir(spark)
    t = _tables(spark, root, "product", "review", "similar_product")
    return K.recommend_products(t["product"], t["review"], t["similar_product"], min_rating, n)


def also_reviewed_products(spark, root, min_common: int = 3, n: int = 5):
    checkpoint_dir(spark)
    t = _tables(spark, root, "product", "review")
    return O.also_reviewed_products(t["product"], t["review"], min_common, n)


def trust_weighted_scores(spark, root):
    checkpoint_dir(spark)
    t = _tables(spark, root, "product", "review")
    return RT.trust_weighted_scores(t["product"], t["review"])


def export_product_documents(spark, root, out_root: str | None = None, n: int = 5):
    """Export one JSON document per product, in place of those exported to ``out_root`` before.

    Returns the documents as read back from the files.
    """
    store = TableStore(spark, _out(spark, out_root, "documents"), file_format="json")
    documents = product_documents(_tables(spark, root, "product", "category", "product_category", "review",
                                          "similar_product"), n)
    store.replace("product_document", documents, new_run("export"))
    return store.read("product_document", documents.schema)


def preview_report(spark, root, n: int = 20):
    """The first ``n`` rows of the best-seller report, with their position."""
    report = R.best_sellers_by_group(_tables(spark, root, "product")["product"]).drop("pos")
    return R.preview(report, [F.col("product_group"), F.col("sales_rank"), F.col("asin")], n)


def export_report_csv(spark, root, out_root: str | None = None):
    """Export the best-seller report as one CSV file and read the file back as lines."""
    report = R.best_sellers_by_group(_tables(spark, root, "product")["product"]).drop("pos")
    path = export_csv(report, _out(spark, out_root, "export"), "q4_top10_vendas.csv")
    return read_csv_lines(spark, path)


def run_dashboard(spark, root, asin: str | None = None, out_root: str | None = None):
    tables = _tables(spark, root, "product", "category", "product_category", "review",
                     "similar_product")
    checkpoint_dir(spark)
    return DB.run_dashboard(tables, _out(spark, out_root, "dashboard"), asin)


def new_run(purpose: str) -> str:
    """An identity of its own for each run, so that no run takes another's work for its own."""
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


# -- stored tables -------------------------------------------------------------------

def write_tables(spark, root, out_root: str | None = None):
    store = TableStore(spark, _out(spark, out_root, "tables"))
    return _write(store, _tables(spark, root), new_run("write"))


def read_tables(spark, root):
    return table_profile(_tables(spark, root))


# -- upkeep ----------------------------------------------------------------------------
# The tables in the folder are left as they are; the new ones go to a store.

def repair_tables(spark, root, out_root: str | None = None):
    return P.repair_tables(_tables(spark, root), TableStore(spark, _out(spark, out_root, "repair")), new_run("repair"))


def refresh_products(spark, root, out_root: str | None = None):
    """Refresh the product table from the dump in ``catalog_line``."""
    store = TableStore(spark, _out(spark, out_root, "refresh"))
    return P.refresh_products(_tables(spark, root, "product")["product"], D.parse_records(_parsed(spark, root)),
                              store, new_run("refresh"))


def remove_repeated_reviews(spark, root, out_root: str | None = None):
    store = TableStore(spark, _out(spark, out_root, "repeats"))
    return P.remove_repeated_reviews(_tables(spark, root, "review")["review"], store, new_run("repeats"))


# -- dump parsing --------------------------------------------------------------------

def split_records(spark, root):
    return D.split_records(D.key_lines(dump_lines(spark, root)))


def parse_records(spark, root):
    return D.parse_records(_parsed(spark, root)).drop("id_text")


def parse_similar(spark, root):
    return D.parse_similar(D.parse_records(_parsed(spark, root)))


def parse_categories(spark, root):
    return D.parse_categories(D.parse_records(_parsed(spark, root)))


def parse_reviews(spark, root):
    parsed = materialize(_parsed(spark, root))
    # Written out, so that the join with the reviews of one long record can be split.
    return D.parse_reviews(parsed, materialize(D.parse_records(parsed))).drop("id_line_no", "line")


def parse_rejects(spark, root):
    return D.parse_rejects(_flagged(spark, root))


def parse_counts(spark, root):
    return D.parse_counts(_flagged(spark, root))


def approx_parse_counts(spark, root):
    return D.parse_counts(_flagged(spark, root), approximate=True)


def category_hierarchy(spark, root):
    return D.category_edges(_flagged(spark, root))


# -- normalisation ---------------------------------------------------------------------

def _accepted(spark, root) -> DataFrame:
    return materialize(N.accepted_records(D.parse_records(_parsed(spark, root))))


def fill_product_defaults(spark, root):
    return N.fill_product_defaults(D.parse_records(_parsed(spark, root)))


def dedup_products(spark, root):
    return N.dedup_products(_accepted(spark, root))


def build_categories(spark, root):
    existing = _tables(spark, root, "category")["category"]
    return N.build_categories(_accepted(spark, root), existing)


def build_product_categories(spark, root):
    accepted = _accepted(spark, root)
    existing = _tables(spark, root, "category")["category"]
    category = existing.unionByName(N.build_categories(accepted, existing).select(
        *S.CATEGORY.fieldNames()))
    stored = N.dedup_products(accepted).select("asin")
    return N.build_product_categories(accepted, category, stored)


def _fresh_reviews(spark, root) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(_parsed(spark, root))
    records = materialize(D.parse_records(parsed))
    stored = materialize(N.dedup_products(N.accepted_records(records)).select("asin"))
    return N.accepted_reviews(N.judge_reviews(D.parse_reviews(parsed, records), stored)), stored


def build_reviewers(spark, root):
    return N.build_reviewers(_fresh_reviews(spark, root)[0])


def build_reviews(spark, root):
    kept, _ = _fresh_reviews(spark, root)
    return N.build_reviews(kept, N.file_ranks(dump_lines(spark, root)))


def build_similar(spark, root):
    """Links kept by an incremental load onto the stored product table."""
    accepted = _accepted(spark, root)
    existing = _tables(spark, root, "product")["product"]
    stored = existing.select("asin").unionByName(
        N.dedup_products(accepted, existing).select("asin"))
    return N.build_similar(accepted, stored)


# -- loads -----------------------------------------------------------------------------

def load_catalog_dump(spark, root, out_root: str | None = None,
                      run_id: str | None = None):
    """Load ``catalog_line`` into six empty tables; row count per table.

    Give the ``run_id`` of an interrupted load to finish it; without one, a new load begins.
    """
    store = TableStore(spark, _out(spark, out_root, "load"))
    L.load_catalog(dump_lines(spark, root), store, run_id or new_run("load"))
    return L.table_counts(store).select("table_name", "stored")


def load_quarantine(spark, root):
    checkpoint_dir(spark)
    return L.plan_load(dump_lines(spark, root)).quarantine


def load_summary(spark, root):
    checkpoint_dir(spark)
    return L.load_summary(L.plan_load(dump_lines(spark, root)))


def load_catalog_strict(spark, root, out_root: str | None = None):
    """Load only a fault-free dump; the faults found, one row per kind (empty when the
    load went ahead). The tables are not touched when a fault is found."""
    store = TableStore(spark, _out(spark, out_root, "strict"))
    try:
        L.load_catalog(dump_lines(spark, root), store, new_run("strict"), strict=True)
    except L.LoadRefused as refused:
        return refused.faults
    return spark.createDataFrame([], "reason string, fault_count bigint")


def reload_catalog_dump(spark, root, out_root: str | None = None):
    """Load the dump twice into empty tables: row counts after each load."""
    store = TableStore(spark, _out(spark, out_root, "reload"))
    lines = dump_lines(spark, root)
    L.load_catalog(lines, store, new_run("first"))
    first = {r["table_name"]: r["stored"] for r in L.table_counts(store).collect()}
    L.load_catalog(lines, store, new_run("second"))
    second = L.table_counts(store)
    rows = [(r["table_name"], first[r["table_name"]], r["stored"]) for r in second.collect()]
    return spark.createDataFrame(rows, "table_name string, after_first bigint, after_second bigint")


def dump_to_reports(spark, root, asin: str | None = "B000HOT001", out_root: str | None = None):
    """Reset the tables, load the dump, run and export the dashboard.

    Uses ``asin`` if it was loaded, else the asin of the first accepted record.
    """
    out = _out(spark, out_root, "dump-to-reports")
    store = TableStore(spark, f"{out}/tables")
    reset_tables(store, new_run("reset"))
    plan = L.load_catalog(dump_lines(spark, root), store, new_run("load"))
    tables = stored_tables(store)
    if asin is None or tables["product"].where(F.col("asin") == asin).isEmpty():
        first = plan.accepted.orderBy("source_file", "id_line_no").select("asin").first()
        asin = first[0] if first else None
    return DB.run_dashboard(tables, f"{out}/reports", asin)


# -- uploads ---------------------------------------------------------------------------

def upload_lines(spark, root) -> DataFrame:
    return read_parquet_table(spark, f"{root.rstrip('/')}/review_upload.parquet", "review_upload")


def upload_rejects(spark, root):
    product = _tables(spark, root, "product")["product"]
    return U.upload_rejects(upload_lines(spark, root), product)
