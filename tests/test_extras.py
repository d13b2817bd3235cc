"""PHI generalisation, parsed-statement JSON intake, defect injection and
the expectation summary."""

import json

from pyspark.sql import functions as F

from carelens.functions.refdata import REPORT_DATE
from carelens.operators import quality
from carelens.operators.eligibility import clean_roster, clean_roster_step_counts
from tests.faults import inject_eligibility_defects
from carelens.operators.privacy import generalise_phi
from carelens.plans.common import table
from carelens.sources.documents import read_parsed_json


def test_generalised_view_has_no_direct_identifiers(spark, sf001):
    raw = table(spark, sf001, "eligibility_raw")
    out = generalise_phi(raw, salt="test-salt")
    for c in ["first_name", "last_name", "dob", "email", "phone", "address", "zip_code"]:
        assert c not in out.columns
    row = out.filter(F.col("zip3").isNotNull()).first()
    assert len(row.mem_id) == 64 and len(row.zip3) == 3 and len(row.birth_year) == 4
    assert out.count() == raw.count()
    # the same id always maps to the same pseudonym
    assert out.select("mem_id").distinct().count() == raw.select("mem_id").distinct().count()


def test_parsed_json_files_read_into_document_layout(spark, tmp_path):
    folder = tmp_path / "parsed"
    folder.mkdir()
    # made-up parsed statement; the second file lacks its file name field
    doc = {"filename": "stmt_1.pdf", "total_pages": 1, "total_chars": 5, "extracted_at": "2026-01-01T00:00:00",
           "pages": [{"page_number": 1, "text": "Key: v", "blocks": [{"text": "Key: v",
                      "bbox": {"x0": 1.0, "y0": 2.0, "x1": 3.0, "y1": 4.0}}]}]}
    (folder / "stmt_1.json").write_text(json.dumps(doc, indent=2))
    (folder / "stmt_2.pdf.json").write_text(json.dumps({"extracted_at": "2026-01-02T00:00:00", "parse_error": "bad"}))
    (folder / "ignore.txt").write_text("x")
    rows = {r.filename: r for r in read_parsed_json(spark, str(folder)).collect()}
    assert set(rows) == {"stmt_1.pdf", "stmt_2.pdf"}
    assert rows["stmt_1.pdf"].pages[0].blocks[0].bbox.x1 == 3.0
    assert rows["stmt_2.pdf"].pages is None and rows["stmt_2.pdf"].parse_error == "bad"


def test_injected_defects_are_all_found(spark, sf001):
    raw = table(spark, sf001, "eligibility_raw")
    before = {r.issue: r.records for r in quality.qa_findings(raw, clean_roster(raw)).collect()}
    planted = inject_eligibility_defects(raw, seed=11, lost_zip_zeros=30, blank_dob=10, blank_email=12, blank_phone=9)
    assert planted.count() == raw.count()
    after = {r.issue: r.records for r in quality.qa_findings(planted, clean_roster(planted)).collect()}
    assert after["missing_dob"] - before["missing_dob"] == 10
    assert after["missing_email"] - before["missing_email"] == 12
    assert after["missing_phone"] - before["missing_phone"] == 9
    lost = planted.filter(F.col("zip_code").rlike("^[0-9]{4}$")).count() - raw.filter(
        F.col("zip_code").rlike("^[0-9]{4}$")
    ).count()
    assert lost == 30
    again = inject_eligibility_defects(raw, seed=11, lost_zip_zeros=30, blank_dob=10, blank_email=12, blank_phone=9)
    assert planted.exceptAll(again).count() == 0


def test_clean_roster_step_counts_end_at_roster_size(spark, sf001):
    raw = table(spark, sf001, "eligibility_raw")
    steps = {r.step: r.rows for r in clean_roster_step_counts(raw, REPORT_DATE).collect()}
    assert steps[1] == raw.count()
    assert steps[1] >= steps[2] >= steps[3] >= steps[4]
    assert steps[4] == clean_roster(raw, REPORT_DATE).count()


def test_expectation_summary_lists_at_most_five_failures(spark, sf001):
    raw = table(spark, sf001, "eligibility_raw")
    results = quality.run_expectations(raw, quality.eligibility_expectations())
    s = quality.expectation_summary(results).first()
    assert s.rules_run == 17 and s.rules_passed + s.rules_failed == 17
    assert len(s.failing_rules) == min(5, s.rules_failed)


def test_batch_status_written_per_file(spark, sf001, tmp_path):
    from carelens.plans.documents import export_batch_status

    status = export_batch_status(spark, sf001, str(tmp_path / "status"))
    folders = [p for p in (tmp_path / "status").iterdir() if p.name.startswith("filename=")]
    assert len(folders) == status.select("filename").distinct().count()


def test_contract_completeness_matches_row_counts(spark, odd):
    raw = table(spark, odd, "eligibility_raw")
    got = {(r.source_file, r.column_name): r for r in quality.contract_completeness(raw).collect()}
    pdf = raw.select("source_file", "mem_id", "dob", "email", "phone", "zip_code").toPandas()
    for (f, c), r in list(got.items())[:200]:
        part = pdf[pdf.source_file == f][c]
        ok = int(((part.notna()) & (part != "")).sum())
        assert r.rows == len(part) and r.complete_rows == ok
        assert r.passed == (ok * 100.0 / len(part) >= r.minimum_pct)
    assert {k[1] for k in got} == {"mem_id", "dob", "email", "phone", "zip_code"}
