"""Keyed upserts, the SQL guard and documents without pages."""

import pytest

from carelens.operators import documents as docs
from carelens.operators.questions import guarded_readonly_sql

SCHEMA = "id string, a string, b string"


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM text.`/etc/hostname`",
        "SELECT * FROM another_view",
        "SELECT (SELECT max(v) FROM another_view) FROM eligibility",
        "SELECT java_method('java.lang.System', 'nanoTime') FROM eligibility",
        "SELECT `reflect`('java.lang.System', 'nanoTime') FROM eligibility",
        "SELECT CAST(v AS int) FROM eligibility",
    ],
)
def test_guard_answers_with_an_error_row(spark, sql):
    table = spark.createDataFrame([("word",)], "v string")
    table.createOrReplaceTempView("another_view")
    assert guarded_readonly_sql(spark, table, sql).columns == ["error"]


def test_guard_runs_a_plain_question(spark):
    table = spark.createDataFrame([(1.234,), (2.0,)], "v double")
    assert [r.v for r in guarded_readonly_sql(spark, table, "SELECT v FROM eligibility ORDER BY v;").collect()] == [1.23, 2.0]


def test_documents_without_pages(spark):
    page = "array<struct<page_number int, text string, blocks array<struct<text string, bbox struct<x0 double, y0 double, x1 double, y1 double>>>>>"
    rows = [("a.pdf", 0, 0, "2026-01-01", [], None), ("b.pdf", 1, 9, "2026-01-01", [(1, "Member ID: 7", None)], None)]
    parsed = spark.createDataFrame(rows, f"filename string, total_pages int, total_chars bigint, extracted_at string, pages {page}, parse_error string")
    assert [(r.filename, r.value) for r in docs.key_values(parsed).collect()] == [("b.pdf", "7")]
    assert [(r.source_file, r.member_id) for r in docs.eob_structured(parsed).collect()] == [("b.pdf", "7")]
