"""Readers and writers: dump text files, CSV reports and the table store."""

import gzip
import os

import pytest

from folio import schema as S
from folio.sources import csv_report
from folio.sources import fs


def _write(folder, name, data: bytes, compress=False):
    path = os.path.join(folder, name + (".gz" if compress else ""))
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as out:
        out.write(data)
    return path


# invented dump text: a header, a CRLF file, an empty file and a file of repeated records
FILES = {
    "a.txt": b"# header\nId:   1\nASIN: B1\n\n  title: x\nlast line without newline",
    "b.txt": b"Id:   2\r\nASIN: B2\r\n  title: crlf\r\n",
    "c.txt": b"",
    "d.txt": ("Id:   3\n  title: Canção\n" * 400).encode("utf-8"),
}


def _expected():
    rows = []
    for name, data in FILES.items():
        if not data:
            continue
        text = data.decode("utf-8")
        body = text[:-1] if text.endswith("\n") else text
        for number, line in enumerate(body.split("\n"), start=1):
            rows.append((name, number, line[:-1] if line.endswith("\r") else line))
    return sorted(rows)


def test_csv_export_quotes_only_when_needed(spark, tmp_root):
    # invented rows: a comma, a quote, a line break, spaces at both ends, a NULL
    rows = [("a,b", 1, 0.5), ('say "hi"', 2, None), ("two\nlines", 3, 1.0), ("  pad  ", None, 2.0)]
    df = spark.createDataFrame(rows, "name string, n int, x double")
    path = csv_report.export_csv(df, tmp_root, "out.csv")
    with open(path, encoding="utf-8") as handle:
        text = handle.read()
    assert text == ('name,n,x\n"a,b",1,0.5\n"say ""hi""",2,\n"two\nlines",3,1.0\n  pad  ,,2.0\n')
    empty = csv_report.export_csv(df.where("n > 10"), tmp_root, "out.csv")
    with open(empty, encoding="utf-8") as handle:
        assert handle.read() == "name,n,x\n"
    lines = csv_report.read_csv_lines(spark, empty).collect()
    assert [(r.line_no, r.text) for r in lines] == [(1, "name,n,x")]


def test_only_one_writer_creates_a_commit(spark, tmp_root):
    assert fs.publish_text(spark, f"{tmp_root}/log/0", "first")
    assert not fs.publish_text(spark, f"{tmp_root}/log/0", "second")
    assert fs.read_text(spark, f"{tmp_root}/log/0") == "first" and fs.list_names(spark, f"{tmp_root}/log") == ["0"]


def test_csv_export_keeps_report_order(spark, tmp_root):
    from folio.plans import jobs
    from tests.conftest import data_dir
    report = jobs.best_sellers_by_group(spark, data_dir("sf0.01")).drop("pos")
    path = csv_report.export_csv(report, tmp_root, "q4.csv")
    with open(path, encoding="utf-8") as handle:
        lines = handle.read().split("\n")
    assert lines[0] == "product_group,asin,title,sales_rank"
    rows = report.collect()
    assert len(lines) == len(rows) + 2 and lines[-1] == ""
    assert [line.split(",")[1] for line in lines[1:-1]] == [r.asin for r in rows]
