"""Claim files of one layout; all records are made up for the test."""

import re

import pytest

from carelens.plans import claim_files
from carelens.plans.claim_files import load_claim_files
from carelens.sources.tables import MEDICAL_CLAIMS

HEADER = ",".join(MEDICAL_CLAIMS.names)
GOOD = '1,M1,2025-03-04,medical,"Visit, ""short""",,99213,11,120.50,100.25,20,,,,,,2025-04-01T08:00:00'
AGAIN = GOOD.replace("120.50", "0.10")
BROKEN = [GOOD.replace("120.50", "unknown"), "2,M2,2025-03-04", GOOD + ",more", GOOD.replace("2025-03-04", "soon")]
NAMELESS = GOOD.replace("M1", "")


def _deliver(folder, name, *lines, header=HEADER):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join([header, *lines]) + "\n")


def test_claim_files_load_typed_and_hold_broken_records(spark, tmp_path):
    _deliver(tmp_path / "in" / "march", "a.csv", GOOD, *BROKEN)
    _deliver(tmp_path / "in" / "march", "b.csv", AGAIN, NAMELESS)
    _deliver(tmp_path / "in" / "april", "a.csv", BROKEN[0])
    _deliver(tmp_path / "in" / "may", "notes.txt", "no claims")
    report = {r.delivery: r for r in load_claim_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert set(report) == {"march", "april"}
    march = report["march"].asDict()
    assert [march[c] for c in ("files", "rows_loaded", "records_rejected", "repeated_claims")] == [2, 2, 5, 1]
    assert (str(march["allowed_amount"]), str(march["paid_amount"])) == ("120.60", "200.50")
    assert (report["april"].rows_loaded, report["april"].records_rejected, report["april"].paid_amount) == (0, 1, None)
    records = spark.read.parquet(str(tmp_path / "out"))
    assert {r.service_type for r in records.filter("accepted = 'true'").collect()} == {'Visit, "short"'}
    held = [r.broken for r in records.filter("accepted = 'false' and delivery = 'march'").collect()]
    assert set(BROKEN) <= set(held)


def test_claim_files_of_another_layout_are_refused(spark, tmp_path):
    _deliver(tmp_path / "in", "a.csv", GOOD, header=HEADER.replace("claim_id,mem_id", "mem_id,claim_id"))
    with pytest.raises(Exception, match="(?i)header"):
        load_claim_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_claim_ids_are_dealt_out_before_they_are_grouped(spark, monkeypatch, capsys):
    monkeypatch.setattr(claim_files, "CLAIMS_PER_TASK", 100)
    columns = ["'march' AS delivery", "'a.csv' AS source_file", "id % 900 AS claim_id", "true AS accepted", "date'2025-03-04' AS claim_date"]
    records = spark.range(0, 1000, 1, 1).selectExpr(*columns, "1.5D AS allowed_amount", "1D AS paid_amount")
    report = claim_files.claim_file_report(records)
    assert [(r.files, r.rows_loaded, r.records_rejected, r.repeated_claims) for r in report.collect()] == [(1, 1000, 0, 100)]
    capsys.readouterr()
    report.explain()
    # a plan lists the first steps last
    steps = [line for line in capsys.readouterr().out.splitlines() if re.search(r"(keys=\[|hashpartitioning\()[^\])]*claim_id", line)]
    assert steps and "Exchange" in steps[-1] and ", 11)" in steps[-1]
