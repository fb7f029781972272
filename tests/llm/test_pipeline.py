"""The document pipeline on odd, repeated and clashing input."""

from pyspark.sql import functions as F

import corpus_pipeline

from tests.conftest import data_dir


def test_stages_keep_own_columns_and_odd_rows(spark):
    folder = data_dir("sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    clean = given.where("doc_id < 60").withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string"))
                                                    for name in ("score", "leaks", "entities", "predicted", "label")})
    odd = clean.limit(3).withColumns({"text": F.lit(None).cast("string"), "doc_id": F.col("doc_id") + 10**6})
    docs = clean.unionByName(clean.limit(10)).unionByName(odd)
    own = {row.doc_id: row for row in docs.drop("text").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.drop("text").collect()
        assert rows and all(row == own[row.doc_id] for row in rows), name
        if name == "near duplicates":
            assert len({row.doc_id for row in rows}) == len(rows)
        if name == "personal data":
            assert len(rows) == docs.count()
        assert stage(spark, docs.limit(0), folder).isEmpty(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("doc_id >= 1000000 and length = 1").count() == 3
