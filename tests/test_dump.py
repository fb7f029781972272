"""Dump parsing and loading: the hand-written dump, and the shared dump tables checked
against the one-line-at-a-time model."""

import pytest
from pyspark.sql import functions as F

from folio import schema as S
from folio.operators import dump as D
from folio.operators import normalize as N
from folio.plans import jobs
from folio.plans import load as L
from folio.session import materialize

from tests import dump_model as M
from tests.conftest import data_dir, dump_lines
from tests.fixture_dump import DUMP


@pytest.fixture(scope="module")
def sample(spark):
    lines = dump_lines(spark, {"f3.txt": DUMP})
    parsed = D.parse_lines(lines).checkpoint()
    return lines, parsed, D.parse_records(parsed).checkpoint()


def test_sample_counts(sample):
    _, parsed, _ = sample
    row = D.parse_counts(parsed).first()
    assert (row.record_count, row.review_count, row.customer_count, row.similar_count) == (7, 11, 7, 8)
    approx = D.parse_counts(parsed, approximate=True).first()
    assert approx.customer_estimate == 7.0


def test_sample_rejects(sample):
    _, parsed, _ = sample
    got = {(r.text.split()[2], r.reason) for r in D.parse_rejects(parsed).collect()}
    assert got == {("C7", "bad_date"), ("C8", "no_match")}


def test_sample_fields(sample):
    _, _, records = sample
    products = {r.asin: r for r in N.fill_product_defaults(records).collect()}
    assert products["B000000000"].title == "Sem Nome"
    assert products["B000000004"].title == "Sem Nome"
    assert products["B000000000"].product_group == "Sem Grupo"
    assert products["B000000004"].sales_rank is None
    titles = {r.product_id: r.title for r in records.collect()}
    assert titles[2] == "Maps Sub"
    assert titles[4] == ""


def test_two_key_first_wins(spark):
    # (1,A), (2,A), (2,B) keeps the first and the third
    rows = [("f", 1, 1, "A"), ("f", 2, 2, "A"), ("f", 3, 2, "B")]
    df = spark.createDataFrame(rows, "source_file string, id_line_no bigint, product_id bigint, asin string")
    df = df.select("*", F.lit("t").alias("title"), F.lit("g").alias("product_group"),
                   F.lit(None).cast("int").alias("sales_rank"))
    kept = {(r.product_id, r.asin) for r in N.dedup_products(df).collect()}
    assert kept == {(1, "A"), (2, "B")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shared(request, spark):
    folder = data_dir(request.param)
    lines = jobs.dump_lines(spark, folder)
    model = M.load([(r.source_file, r.line_no, r.text) for r in lines.collect()])
    return folder, model


def test_records_match_model(spark, shared):
    folder, model = shared
    got = {(r.source_file, r.id_line_no): r for r in jobs.parse_records(spark, folder).collect()}
    assert len(got) == len(model["records"])
    for want in model["records"]:
        row = got[(want["source_file"], want["id_line_no"])]
        for column in ("product_id", "asin", "title", "product_group", "sales_rank",
                       "similar_asins", "categories"):
            assert row[column] == want[column], (column, row, want)


def test_split_records_match_model(spark, shared):
    folder, model = shared
    got = {(r.source_file, r.id_line_no): (r.end_line_no, r.lines)
           for r in jobs.split_records(spark, folder).collect()}
    want = {(r["source_file"], r["id_line_no"]): (r["end_line_no"], r["lines"])
            for r in model["records"]}
    assert got == want


def test_reviews_and_rejects_match_model(spark, shared):
    folder, model = shared
    got = sorted((r.source_file, r.line_no, r.asin, r.customer_id, r.review_date, r.rating,
                  r.votes, r.helpful) for r in jobs.parse_reviews(spark, folder).collect())
    want = sorted((v["source_file"], v["line_no"], v["record"]["asin"], v["customer_id"],
                   v["review_date"], v["rating"], v["votes"], v["helpful"]) for v in model["reviews"])
    assert got == want
    rejects = sorted(tuple(r) for r in jobs.parse_rejects(spark, folder).collect())
    assert rejects == sorted(model["rejects"])


def test_counts_match_model(spark, shared):
    folder, model = shared
    row = jobs.parse_counts(spark, folder).first()
    assert row.record_count == len(model["records"])
    assert row.review_count == len(model["reviews"])
    assert row.customer_count == len({v["customer_id"] for v in model["reviews"]})
    assert row.similar_count == sum(len(r["similar_asins"]) for r in model["records"])
    approx = jobs.approx_parse_counts(spark, folder).first()
    assert abs(approx.customer_estimate - row.customer_count) <= 0.05 * row.customer_count


def test_review_ids_follow_input_order(spark, shared):
    folder, _ = shared
    rows = jobs.build_reviews(spark, folder).collect()
    ordered = sorted(rows, key=lambda r: (r.source_file, r.line_no))
    ids = [r.review_id for r in ordered]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


SQL_CASES = [
    ("split_records", jobs.split_records, D.SPLIT_RECORDS_SQL),
    ("parse_records", jobs.parse_records, D.PARSE_RECORDS_SQL),
    ("parse_similar", jobs.parse_similar, D.PARSE_SIMILAR_SQL),
    ("parse_categories", jobs.parse_categories, D.PARSE_CATEGORIES_SQL),
    ("parse_reviews", jobs.parse_reviews, D.PARSE_REVIEWS_SQL),
    ("parse_rejects", jobs.parse_rejects, D.PARSE_REJECTS_SQL),
    ("parse_counts", jobs.parse_counts, D.PARSE_COUNTS_SQL),
    ("category_hierarchy", jobs.category_hierarchy, D.CATEGORY_HIERARCHY_SQL),
    ("fill_product_defaults", jobs.fill_product_defaults, N.FILL_PRODUCT_DEFAULTS_SQL),
    ("dedup_products", jobs.dedup_products, N.DEDUP_PRODUCTS_SQL),
    ("build_reviewers", jobs.build_reviewers, N.BUILD_REVIEWERS_SQL),
    ("load_catalog_dump", jobs.load_catalog_dump, N.LOAD_CATALOG_DUMP_SQL),
    ("load_summary", jobs.load_summary, N.LOAD_SUMMARY_SQL),
    ("load_quarantine", jobs.load_quarantine, N.LOAD_QUARANTINE_SQL),
    ("build_similar", jobs.build_similar, N.BUILD_SIMILAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_dump_jobs_match_reference_sql(spark, scale, name, job, sql):
    from tests.oracle_util import assert_same, duck
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_dedup_equals_one_at_a_time_insertion(spark):
    """Random cases, each with its own ids and keys, checked against sequential insertion."""
    import random
    rng = random.Random(7)
    rows, want = [], set()
    for case in range(300):
        seen_ids, seen_asins = set(), set()
        for position in range(rng.randint(1, 8)):
            pid = case * 100 + rng.randint(0, 3)
            asin = f"C{case}-{rng.choice('ABCD')}"
            rows.append((f"f{rng.randint(0, 1)}", position * 10 + case % 7, pid, asin))
        ordered = sorted((r for r in rows if r[3].startswith(f"C{case}-")), key=lambda r: (r[0], r[1]))
        for source, line, pid, asin in ordered:
            if pid in seen_ids or asin in seen_asins:
                continue
            seen_ids.add(pid)
            seen_asins.add(asin)
            want.add((source, line, pid, asin))
    df = spark.createDataFrame(rows, "source_file string, id_line_no bigint, product_id bigint, asin string")
    df = df.select("*", F.lit("t").alias("title"), F.lit("g").alias("product_group"),
                   F.lit(None).cast("int").alias("sales_rank"))
    kept = {(r.source_file, r.id_line_no, r.product_id, r.asin) for r in N.dedup_products(df).collect()}
    assert kept == want


# An invented dump holding every kind of fault the loader handles.
FAULTY = (
    "ASIN: B0ORPHAN01\n"
    "  2001-1-1  cutomer: CX  rating: 5  votes: 1  helpful: 1\n"
    "Id:   10\r\n"
    "ASIN: B000000010\r\n"
    "\ttitle:\tTabbed\r\n"
    "  group: Book\n"
    "  salesrank: 3000000000\n"
    "    0000-1-1  cutomer: C1  rating: 4  votes: 1  helpful: 1\n"
    "    2002-2-2  customer: C2  rating: 4  votes: 3000000000  helpful: 1\n"
    "    2002-2-3  CUSTOMER:C3  rating:5  votes:2  helpful:1\n"
    "    2002-2-4  cutomer: C4 rating: 6 votes: 1 helpful: 0\n"
    "Id:   abc\n"
    "ASIN: B000000011\n"
    "Id:   11\n"
    "ASIN: B000000010\n"
    "   |Books[1]|Rail[100]\n"
    "    2003-1-1  cutomer: C5  rating: 3  votes: 1  helpful: 1\n"
    "Id:   10\n"
    "ASIN: B000000012\n"
    "   |Books[1]|Maps[200]\n"
    "    2003-1-2  cutomer: C6  rating: 3  votes: 1  helpful: 1\n"
    "Id:   13\n"
    "ASIN: B0000000130\n"
    "Id:   14\n"
    "  group: " + "G" * 51 + "\n"
    "ASIN: B000000014\n"
    "Id:   15\n"
    "  title: no key\n"
    "Id:   16\n"
    "ASIN: B000000016\n"
    "  similar: 2  B000000010  B000000016\n"
    "    2004-4-4  cutomer: " + "L" * 71 + "  rating: 2  votes: 0  helpful: 0\n"
)


def test_categories_and_not_records_go_to_every_task(spark):
    records = materialize(spark.createDataFrame([("f", 1, "P1", ["c1", "c2", "c2", "none"])],
                                                "source_file string, id_line_no long, asin string, categories array<string>"))
    category = materialize(spark.range(5000).select(F.concat(F.lit("c"), "id").alias("category_name"),
                                                    F.col("id").alias("category_id")))
    found = N.record_categories(records, category)
    assert "BuildRight" in found._jdf.queryExecution().sparkPlan().toString()
    assert sorted(r["category_id"] for r in found.collect()) == [1, 2]


def test_product_categories_of_a_load_are_found_from_the_categories(spark):
    records = materialize(spark.createDataFrame([("f", 1, "P1", ["c1", "c2"]), ("f", 9, "P1", ["c2"]), ("f", 20, "P2", ["c1"])],
                                                "source_file string, id_line_no long, asin string, categories array<string>"))
    category = materialize(spark.range(5000).select(F.concat(F.lit("c"), "id").alias("category_name"),
                                                    F.col("id").alias("category_id")))
    pairs = N.build_product_categories(records, category, spark.createDataFrame([("P1",)], "asin string"))
    assert "BuildRight" in pairs._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, pairs.collect())) == [("P1", "c1", 1), ("P1", "c2", 2)]


def test_second_load_sends_stored_and_new_categories_to_every_task(spark):
    records = materialize(spark.createDataFrame([("f", 1, "P1", ["c1", "new"])],
                                                "source_file string, id_line_no long, asin string, categories array<string>"))
    stored = materialize(spark.range(5000).select(F.concat(F.lit("c"), "id").alias("category_name"),
                                                  F.col("id").alias("category_id")))
    new = spark.createDataFrame([("new", 5000)], "category_name string, category_id long")
    found = N.record_categories(records, stored.unionByName(new))
    assert "BuildRight" in found._jdf.queryExecution().sparkPlan().toString()
    assert sorted(r["category_id"] for r in found.collect()) == [1, 5000]
