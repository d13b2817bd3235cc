"""OMOP and document jobs without a SQL statement: person ids, seed-line
repair, region text, lab-line parsing and page ranges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.operators import documents as docs
from carelens.plans.common import table
from carelens.sources.tables import PARSED_DOCUMENTS

PERSON_SQL = """
SELECT id AS person_source_value,
       CASE WHEN gender = 'M' THEN 8507 WHEN gender = 'F' THEN 8532 END AS gender_concept_id,
       year(birthdate) AS year_of_birth, lpad(CAST(month(birthdate) AS VARCHAR), 2, '0') AS month_of_birth,
       lpad(CAST(day(birthdate) AS VARCHAR), 2, '0') AS day_of_birth,
       CASE lower(race) WHEN 'white' THEN 8527 WHEN 'black' THEN 8516 WHEN 'asian' THEN 8515
            WHEN 'native' THEN 8657 WHEN 'other' THEN 8522 END AS race_concept_id,
       CASE lower(ethnicity) WHEN 'nonhispanic' THEN 38035 WHEN 'hispanic' THEN 38036 END AS ethnicity_concept_id,
       deathdate AS death_date,
       CAST(2026 - year(birthdate) - CASE WHEN 1 < month(birthdate) OR (1 = month(birthdate) AND 1 < day(birthdate))
            THEN 1 ELSE 0 END AS INTEGER) AS age_year,
       state
FROM patients
"""


def _doc(spark, pages, filename="stmt_1.pdf"):
    schema = PARSED_DOCUMENTS
    return spark.createDataFrame([(filename, len(pages), 10, "2026-01-01T00:00:00", pages, None)], schema)


def test_region_text_uses_strict_overlap(spark):
    blocks = [
        ("left edge touches", (0.0, 0.0, 10.0, 5.0)),
        ("inside", (12.0, 1.0, 20.0, 4.0)),
        ("second inside", (15.0, 2.0, 30.0, 3.0)),
        ("no box", None),
    ]
    page = (1, "x", [(t, None if b is None else b) for t, b in blocks])
    d = _doc(spark, [page])
    regions = spark.createDataFrame(
        [("r", 1, 10.0, 0.0, 15.0, 10.0), ("missing_page", 2, 0.0, 0.0, 5.0, 5.0), ("origin", 1, -1.0, -1.0, 2.0, 2.0)],
        "name string, page int, x double, y double, width double, height double",
    )
    got = {r.region: r.region_text for r in docs.region_text(d, regions).collect()}
    assert got == {"r": "inside second inside", "missing_page": "", "origin": "left edge touches no box"}


def test_lab_lines_are_typed_and_flagged(spark):
    text = "\n".join(
        [
            "Lab Results",
            "Test Value Unit Range",
            "Hemoglobin A1c 7.7 % <5.7",
            "Sodium 134 mmol/L 135-145",
            "Potassium 4.0 mmol/L 3.5-5.1",
            "no number here",
        ]
    )
    d = _doc(spark, [(1, "Key: v", []), (2, text, [])])
    got = {r.test: r for r in docs.lab_results(d).collect()}
    assert set(got) == {"Hemoglobin A1c", "Sodium", "Potassium"}
    assert got["Hemoglobin A1c"].flag == "HIGH" and got["Hemoglobin A1c"].low is None
    assert got["Hemoglobin A1c"].unit == "%" and got["Hemoglobin A1c"].high == 5.7
    assert got["Sodium"].flag == "LOW" and got["Sodium"].value == 134.0
    assert got["Potassium"].flag == "NORMAL" and got["Potassium"].range_text == "3.5-5.1"


def test_page_ranges():
    assert docs.parse_page_ranges(" 1-5, 10 ,15-20") == [(1, 5), (10, 10), (15, 20)]
    assert docs.parse_page_ranges("3-1") == [(3, 1)]


def test_select_pages_with_reversed_range_selects_nothing(spark):
    d = _doc(spark, [(1, "a", []), (2, "b", []), (3, "c", [])])
    assert docs.select_pages(d, "3-1").count() == 0
    assert [r.page_number for r in docs.select_pages(d, "2, 3-9").collect()] == [2, 3]
