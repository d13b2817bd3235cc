"""Tests of delivered tables, each on the rows that meet its condition."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ConditionalTest:
    """``check`` must hold for the rows of ``table`` that meet ``when``; both are SQL conditions.

    ``known_in`` names a set of keys; ``check`` is then that ``check``'s
    column has one of them.
    """

    table: str
    name: str
    check: str
    when: str = "true"
    known_in: str | None = None


CLINICAL_TESTS = (
    ConditionalTest("medical_claims", "admit_filled", "admit_date is not null", "claim_type = 'inpatient'"),
    ConditionalTest("medical_claims", "drg_filled", "drg_code is not null", "claim_type = 'inpatient'"),
    ConditionalTest("medical_claims", "stay_order", "discharge_date >= admit_date", "discharge_date is not null and admit_date is not null"),
    ConditionalTest("medical_claims", "provider_known", "provider_npi", "provider_npi is not null", "providers"),
    ConditionalTest("medical_claims", "diagnosis_known", "primary_diagnosis", "primary_diagnosis is not null", "diagnoses"),
    ConditionalTest("medical_claims", "cpt_format", r"cpt_code rlike r'\A([0-9]{5}|[A-Z][0-9]{4})\z'", "cpt_code is not null"),
    ConditionalTest("medical_claims", "paid_limit", "paid_amount <= allowed_amount", "paid_amount is not null and allowed_amount is not null"),
    ConditionalTest("claim_diagnoses", "claim_known", "claim_id", known_in="claims"),
    ConditionalTest("claim_diagnoses", "weight_filled", "hcc_weight is not null", "hcc_code is not null"),
    ConditionalTest("encounters", "visit_order", "stop >= start", "stop is not null"),
    ConditionalTest("conditions", "patient_known", "patient", known_in="patients"),
    ConditionalTest("conditions", "before_death", "start <= deathdate", "deathdate is not null"),
)


def with_failed_tests(rows: DataFrame, tests: list[ConditionalTest], keys: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``tested`` and ``failed``: names of the tests that apply to a row, and of those that it breaks.

    All tests of a table run in one scan; a test against known keys adds one
    join with the distinct keys.
    """
    checks = {}
    for test in tests:
        if test.known_in is None:
            checks[test.name] = F.expr(test.check)
            continue
        known = f"{test.name} key"
        distinct = keys[test.known_in].toDF(known).filter(F.col(f"`{known}`").isNotNull()).distinct()
        rows = rows.join(distinct, F.col(test.check) == F.col(f"`{known}`"), "left")
        checks[test.name] = F.col(f"`{known}`").isNotNull()

    def names(of: dict[str, Column]) -> Column:
        return F.filter(F.array(*(F.when(c, F.lit(name)) for name, c in of.items())), lambda name: name.isNotNull())

    applies = {t.name: F.expr(t.when) for t in tests}
    broken = {t.name: applies[t.name] & ~F.coalesce(checks[t.name], F.lit(False)) for t in tests}
    return rows.select(*(c for c in rows.columns if not c.endswith(" key")), names(applies).alias("tested"), names(broken).alias("failed"))


def count_failures(checked: Mapping[str, DataFrame], tests: tuple[ConditionalTest, ...]) -> DataFrame:
    """Rows tested and failures of each test, tests without any row included."""
    counts = []
    for table, rows in checked.items():
        own = [t.name for t in tests if t.table == table]
        sums = rows.agg(*(F.struct(F.lit(n).alias("test"), *(F.count_if(F.array_contains(c, n)).alias(a) for c, a in (("tested", "tested"), ("failed", "failures")))).alias(n) for n in own))
        counts.append(sums.select(F.lit(table).alias("table_name"), F.inline(F.array(*own))))
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("failures") == 0)
