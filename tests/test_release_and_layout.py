"""Release by role, layout findings, per-file checkpoints and the member risk map."""

import csv
import datetime as dt
import hashlib
import hmac
import io
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelens.functions.refdata import ELIGIBILITY_FIELDS
from carelens.operators import anomaly, quality
from carelens.operators.documents import key_values
from carelens.operators.layout import OPTIONAL, layout_findings
from carelens.operators.release import ROLES, keyed_hash, release, tag_eligibility
from carelens.operators.schema import CONTRACT_COLUMNS
from carelens.plans import quality as jobs
from carelens.sources.tables import read_table

SECRET = b"made up for this test only"


def test_keys_are_hmacs(spark):
    got = spark.createDataFrame([("MEM000000001",), ("Ünï",)], "id string").select("id", keyed_hash(F.col("id"), SECRET).alias("key")).collect()
    assert all(r.key == hmac.new(SECRET, r.id.encode(), hashlib.sha256).hexdigest() for r in got)


def test_release_by_role(spark, odd):
    raw = tag_eligibility(read_table(spark, odd, "eligibility_raw"))
    care, analyst, partner = (release(raw, role, SECRET) for role in ROLES)
    columns = raw.columns
    assert care.select(columns).exceptAll(raw).count() == 0 == raw.exceptAll(care.select(columns)).count()
    shown = ["source_file", "line_no", "first_name", "email", "dob", "zip_code", "mem_id", "city"]
    plain = {(r.source_file, r.line_no): r for r in raw.collect()}
    for r in analyst.select(shown).collect():
        own = plain[r.source_file, r.line_no]
        assert r.first_name is r.email is None and r.dob in (None, (own.dob or "")[:4])
        assert (r.zip_code, r.mem_id, r.city) == (own.zip_code, own.mem_id, own.city)
    for r in partner.select(shown).collect():
        own = plain[r.source_file, r.line_no]
        assert r.zip_code == (own.zip_code.strip(" ").rjust(5, "0")[:3] if own.zip_code else None)
        assert r.mem_id == (hmac.new(SECRET, own.mem_id.encode(), hashlib.sha256).hexdigest() if own.mem_id else own.mem_id)


def test_a_newly_tagged_column_is_withheld(spark):
    rows = spark.createDataFrame([("a", "b", "c")], "open string, hidden string, untagged string")
    rows = rows.select(F.col("open").alias("open", metadata={"sensitivity": "LOW"}), F.col("hidden").alias("hidden", metadata={"sensitivity": "PHI"}), "untagged")
    assert [tuple(release(rows, role, SECRET).first()) for role in ROLES] == [("care", "a", "b", "c"), ("analyst", "a", None, None), ("partner", "a", None, None)]
    with pytest.raises(ValueError):
        release(rows, ROLES[0], b"short")


def test_released_keys_stay_the_same_on_later_runs(spark, sf0001):
    keys = [jobs.member_data_release(spark, sf0001).filter("role = 'partner'").select("mem_id").distinct().collect() for _ in range(2)]
    assert set(keys[0]) == set(keys[1])


def _is_date(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text)) and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def _plain_findings(name, content):
    lines = re.split("\r?\n", content.decode().removeprefix("﻿"))
    if not lines[0].strip():
        return
    header = [c.strip(" ").lower() for c in next(csv.reader([lines[0]]))]
    rows = [next(csv.reader([line])) for line in lines[1:] if line.strip()]
    rows = [r for r in rows if len(r) == len(header)]
    contract = [c for c, _ in CONTRACT_COLUMNS]
    for column in {*header, *contract}:
        if column not in header or column not in contract:
            yield name, column, "extra" if column in header else "missing", header.index(column) + 1 if column in header else None, None, None, None, None
            continue
        values = [r[header.index(column)] for r in rows]
        filled = [v for v in values if v]
        wrong = 0
        if column in ("dob", "effective_date"):
            wrong = sum(not _is_date(v) for v in filled)
        if column == "monthly_premium":
            wrong = sum(not re.fullmatch(r"[+-]?\d{1,8}(\.\d{1,2})?", v) for v in filled)
        repeats = sum(n for n in Counter(filled).values() if n > 1) if column == "mem_id" else 0
        blanks = len(values) - len(filled)
        yield name, column, "present", header.index(column) + 1, blanks, wrong, repeats, not wrong and not repeats and (not blanks or column in OPTIONAL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_layout_findings(spark, request, folder):
    deliveries = read_table(spark, request.getfixturevalue(folder), "eligibility_deliveries")
    expected = set()
    for r in deliveries.collect():
        if r.content is not None and re.search(r"(?i)eligibility.*\.csv$", r.file_name):
            expected |= set(_plain_findings(r.file_name, r.content))
    rows = [tuple(r) for r in layout_findings(deliveries).collect()]
    assert set(rows) == expected


def test_file_checkpoints_equal_single_suites(spark, odd):
    raw = read_table(spark, odd, "eligibility_raw")
    records = {r.source_file: r for r in jobs.eligibility_file_checkpoint(spark, odd).collect()}
    files = [r.source_file for r in raw.select("source_file").distinct().collect()]
    assert set(records) == set(files)
    for name in files[:6]:
        single = quality.run_expectations(raw.filter(F.col("source_file") == name), quality.eligibility_expectations()).collect()
        failed = [r for r in single if not r.success]
        got = records[name]
        assert (got.record_count, got.expectations, got.expectations_failed) == (single[0].total, 17, len(failed))
        assert got.failed_columns == sorted({r.column_name for r in failed})
        assert got.overall_passed == (not failed) and got.coverage_passed == all(r.suite != "coverage" for r in failed)


def test_risk_map(spark):
    members = [(1, 0.5, 0), (1, 1023.999, 1), (3, 1023.994, 2), (4, -7.0, 3), (8, None, 0), (1024, 1e12, 3), (1, 1.0, 0), (1, 0.996, 0)]
    tiers = spark.createDataFrame(members, "claim_count long, total_paid double, risk_score int")
    expected = Counter()
    for count, paid, score in members:
        cell = None if paid is None else 0 if round(paid, 2) < 1 else 2 ** int(math.log2(round(paid, 2)))
        expected[2 ** int(math.log2(count)), cell, score] += 1
    got = Counter()
    for r in anomaly.risk_map(tiers).collect():
        assert r.members == r.normal + r.monitor + r.elevated + r.critical
        for score, n in enumerate((r.normal, r.monitor, r.elevated, r.critical)):
            got[r.claims_from, r.paid_from, score] += n
    assert +got == expected


def test_key_values_come_from_the_first_delivery_with_pages(spark):
    page = lambda text: [(1, text)]
    rows = [("a.pdf", "2026-01-02", page("Key: zzz")), ("a.pdf", "2026-01-01", []), ("b.pdf", "2026-01-01", page("Key: zzz")), ("b.pdf", "2026-01-01", page("Key: aaa") + [(2, "x")])]
    docs = spark.createDataFrame(rows, "filename string, extracted_at string, pages array<struct<page_number int, text string>>")
    assert {(r.filename, r.value) for r in key_values(docs).collect()} == {("a.pdf", "zzz"), ("b.pdf", "aaa")}


def test_released_columns(spark, sf0001):
    assert jobs.member_data_release(spark, sf0001).columns == ["role", "source_file", "line_no", *ELIGIBILITY_FIELDS, "loaded_at"]
