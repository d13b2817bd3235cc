"""Tables that are kept between runs: contract loads, file intake and the roster history."""

import csv

import pytest
from pyspark.sql import functions as F

from carelens.functions.refdata import ELIGIBILITY_FIELDS
from carelens.functions.text import csv_fields
from carelens.plans import loads
from carelens.plans.common import staged, table
from carelens.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_contract_load_adds_new_files_and_ignores_known_ones(spark, sf0001, tmp_path):
    raw = table(spark, sf0001, "eligibility_raw")
    at_once, in_parts = str(tmp_path / "a"), str(tmp_path / "b")
    loads.load_under_contract(spark, raw, at_once)
    first = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    for part in (raw.filter(first), raw, raw):
        loads.load_under_contract(spark, part, in_parts)
    assert len(loads.read_log(spark, f"{in_parts}/_loads")) == 2
    report = loads.contract_load_report(spark, at_once)
    assert _rows(report) == _rows(loads.contract_load_report(spark, in_parts))
    rosters = [spark.read.parquet(loads.read_log(spark, f"{s}/_loads")[-1]["path"] + "/roster") for s in (at_once, in_parts)]
    assert _rows(rosters[0]) == _rows(rosters[1])
    assert rosters[0].count() == report.agg(F.max("roster_members")).first()[0]
    held = loads.contract_runs(spark, at_once, "held_files")
    assert held.filter(F.size("fatal_rules") == 0).isEmpty()
    assert held.count() == report.agg(F.sum("files_held")).first()[0]


def test_roster_history_continues_where_it_ended(spark, sf0001, tmp_path):
    rows = staged(spark, sf0001, keep=("loaded_at",))
    whole = loads.extend_roster_history(spark, rows, str(tmp_path / "a"))
    for until in ("2024-06-01", "2025-09-01", "2100-01-01", "2100-01-01"):
        parts = loads.extend_roster_history(spark, rows.filter(F.col("loaded_at") < until), str(tmp_path / "b"))
    assert _rows(parts) == _rows(whole)
    assert whole.filter("version > 1").count() > 0


@pytest.mark.parametrize("again", [True, False])
def test_roster_history_takes_later_deliveries_of_the_last_day(spark, sf0001, tmp_path, again):
    # All rows get one of two load days, and each day comes in deliveries at three times.
    part = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(6))
    time = F.expr("timestamp'2026-01-01 08:00:00'") + F.make_dt_interval(days=F.floor(part / 3).cast("int"), hours=(part % 3).cast("int"))
    rows = staged(spark, sf0001, keep=("loaded_at",))
    rows = rows.withColumn("part", part).withColumn("loaded_at", time.cast(rows.schema["loaded_at"].dataType))
    whole = loads.extend_roster_history(spark, rows, str(tmp_path / "a"))
    for n in (0, 1, 2, 3, 4, 5, 5):
        given = rows.filter(F.col("part") <= n if again else F.col("part") == n)
        parts = loads.extend_roster_history(spark, given, str(tmp_path / "b"))
    assert _rows(parts) == _rows(whole)
    assert whole.filter("version > 1").count() > 0
    assert len(loads.read_log(spark, f"{tmp_path}/b/_versions")) <= 6


def _parsed(deliveries):
    """The rows that the csv module finds in the delivered files."""
    for file in deliveries:
        name = file.file_name.lower()
        if "eligibility" not in name or not name.endswith(".csv") or not file.content:
            continue
        lines = bytes(file.content).decode("utf-8-sig").replace("\r\n", "\n").split("\n")
        header = [c.strip().lower() for c in next(csv.reader([lines[0]]))]
        for n, line in enumerate(lines[1:], 2):
            fields = next(csv.reader([line]), []) if line.strip() else []
            if len(fields) == len(header) and fields:
                row = dict(zip(header, fields))
                yield tuple(row.get(c) for c in ELIGIBILITY_FIELDS) + (file.file_name, n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivered_files_load_in_any_layout(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = list(_parsed(read_table(spark, data_dir, "eligibility_deliveries").collect()))
    got = [tuple(r) for r in loads.eligibility_delivery_intake(spark, data_dir).collect()]
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def test_status_of_delivered_files(spark, tmp_path):
    # made-up files
    files = [
        ("ELIGIBILITY_1.CSV", b'\xef\xbb\xbf"Mem_ID", state\r\n1,"N""Y, x"\r\n\r\n2\r\n,NJ'),
        ("eligibility_2.csv", b"mem_id\n"),
        ("eligibility_3.csv", None),
        ("claims.csv", b"mem_id\n1\n"),
    ]
    out = loads.take_in_deliveries(spark.createDataFrame(files, "file_name string, content binary"), str(tmp_path))
    status = {r.file_name: tuple(r)[1:] for r in spark.read.parquet(f"{out}/status").collect()}
    assert status == {
        "ELIGIBILITY_1.CSV": ("loaded", 2, 1), "eligibility_2.csv": ("empty", 0, 0),
        "eligibility_3.csv": ("missing", 0, 0), "claims.csv": ("foreign", 0, 0),
    }
    rows = spark.read.parquet(f"{out}/eligibility_raw").orderBy("line_no").select("mem_id", "state", "dob", "line_no")
    assert [tuple(r) for r in rows.collect()] == [("1", 'N"Y, x', None, 2), ("", "NJ", None, 5)]
    assert [tuple(r)[1:] for r in spark.read.parquet(f"{out}/rejected").collect()] == [(4, "2")]


def test_csv_fields(spark):
    lines = {"": [""], ",": ["", ""], 'a,"b,c",': ["a", "b,c", ""], '"",x': ["", "x"], '"open,x': ['"open', "x"], 'in "the, middle"': ['in "the', ' middle"']}
    df = spark.createDataFrame([(line,) for line in lines], "line string").select("line", csv_fields("line").alias("f"))
    assert {r.line: r.f for r in df.collect()} == lines
