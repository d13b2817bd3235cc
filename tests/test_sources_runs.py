"""File intake, keyed upsert, warehouse export, the
SQL guard, and the batch and flow runs."""

import datetime as dt
import os

import pytest

from carelens.operators import quality
from carelens.operators.questions import guarded_readonly_sql, sql_refusal
from carelens.plans import quality as quality_jobs
from carelens.plans.common import table


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_sql_guard_refusals():
    assert sql_refusal("SELECT * FROM eligibility") is None
    assert sql_refusal("select updated_at from eligibility") is None
    assert sql_refusal("select updated_at from eligibility", mode="literal") is not None
    assert sql_refusal("DELETE FROM eligibility") is not None
    assert sql_refusal("SELECT 1; DROP TABLE eligibility") is not None
    assert sql_refusal("WITH x AS (SELECT 1) SELECT * FROM x") is not None


def test_guarded_sql_caps_rows_and_reports_errors(spark, sf001):
    raw = table(spark, sf001, "eligibility_raw")
    rows = guarded_readonly_sql(spark, raw, "SELECT mem_id, 1.23456 AS x FROM eligibility").collect()
    assert len(rows) == 20 and float(rows[0].x) == pytest.approx(1.23)
    err = guarded_readonly_sql(spark, raw, "SELECT nope FROM eligibility").collect()
    assert err[0].asDict().keys() == {"error"}
    refused = guarded_readonly_sql(spark, raw, "DROP TABLE eligibility").collect()
    assert "SELECT" in refused[0].error


def test_failing_rows_of_all_tests_equal_those_of_each(spark, odd):
    models = quality_jobs.eligibility_models(table(spark, odd, "eligibility_raw"), dt.date(2026, 3, 25))
    tests = quality.eligibility_model_tests()
    every = quality.all_failing_rows(models, tests).groupBy("model", "column_name", "test").count()
    counts = {(t.model, t.column, t.test): quality.failing_rows(models, t).count() for t in tests}
    assert {tuple(r)[:3]: r["count"] for r in every.collect()} == {k: n for k, n in counts.items() if n}
