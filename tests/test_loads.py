"""Restartable, strict and incremental loads, and the dashboard export."""

import os
import threading

import pytest

from folio import schema as S
from folio.plans import dashboard as DB
from folio.plans import jobs
from folio.plans import load as L

from tests.conftest import data_dir, dump_lines


class Stop(RuntimeError):
    pass


def _counts(store):
    return {r.table_name: r.stored for r in L.table_counts(store).collect()}


def test_dashboard_exports_every_report(spark, tmp_root):
    tables = read_tables_from(spark, data_dir("sf0.01"))
    out = os.path.join(tmp_root, "reports")
    rows = {r.report: (r.file_name, r.row_count)
            for r in DB.run_dashboard(tables, out, "B000HOT001").collect()}
    assert [name for name, _ in DB.REPORT_FILES] == list(rows)
    for report, (file_name, count) in rows.items():
        with open(os.path.join(out, file_name), encoding="utf-8") as handle:
            lines = handle.read().split("\n")
        assert lines[-1] == "" and len(lines) - 2 == count
    unknown = {r.report: r.row_count
               for r in DB.run_dashboard(tables, out, "X000000000").collect()}
    assert unknown["top_helpful_reviews"] == 0
    with open(os.path.join(out, "q1_reviews.csv"), encoding="utf-8") as handle:
        assert handle.read() == "review_date,customer_id,rating,votes,helpful\n"
    without = DB.run_dashboard(tables, out).collect()
    assert [r.report for r in without] == [n for n, _ in DB.REPORT_FILES[3:]]


def read_tables_from(spark, folder):
    return jobs._tables(spark, folder)
