"""Licence statements in small texts, against a plain search over words."""

import re

import numpy as np

from folio.llm import jobs, licenses

NOTICE = licenses.COMMON[0].text


def test_places_equal_a_plain_search(spark, tmp_root):
    rng = np.random.default_rng(1)
    pieces = ["under the MIT License.", "Apache License, Version 2.0", "CC BY-NC", "cc", "by", "nc", "under the", "mit",
              "license", "éa", "\n", "x1", "-"]
    texts = [" ".join(rng.choice(pieces, rng.integers(0, 60))) for _ in range(200)]
    texts += [None, "", "mit", "cc by nc", "cc by ncé", "CC-BY-NC" * 3, " cc by nc" * 50_000]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, label string, row int").write.parquet(f"{tmp_root}/documents.parquet")
    got = {row.doc_id: row for row in jobs.license_labels(spark, tmp_root).collect()}
    assert len(got) == len(texts)
    phrases = {statement.label: statement.text.split() for statement in jobs.LICENSE_PHRASES}
    for k, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(start, label) for label, phrase in phrases.items() for start in range(len(words))
                  if words[start:start + len(phrase)] == phrase]
        labels = ",".join(sorted({label for _, label in places}))
        row = got[k]
        assert (row.n_words, row.n_base, row.base_labels, row.labels) == (len(words), len(places), labels, labels), text
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.score == (1.0 if places else 0.0)


def test_changed_notices_are_found(spark):
    words = NOTICE.split()
    changed = [word for k, word in enumerate(words) if k not in (8, 20)]
    changed.insert(14, "really")
    apart = " and then ".join(words[k] + " " + words[k + 1] for k in range(0, len(words) - 1, 2))
    texts = [f"Some code. {' '.join(changed)} End.", " ".join(words[:12]), apart, f"{NOTICE} {NOTICE}"]
    docs = spark.createDataFrame([(7, text) for text in texts], "doc_id long, text string")
    found = licenses.license_spans(docs, licenses.COMMON).orderBy("row", "first_word").collect()
    assert [row.label for row in found] == ["mit", None, None, "mit", "mit"]
    assert found[0].first_word == 2 and found[0].last_word == len(changed) + 1 and 0.6 < found[0].share < 1
    assert licenses.license_spans(docs.limit(0), licenses.COMMON).isEmpty()
