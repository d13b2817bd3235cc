"""Eligibility quality, question and release jobs over the delivered tables."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.refdata import ELIGIBILITY_FIELDS, REPORT_DATE
from carelens.operators import eligibility as elig
from carelens.operators import questions as q
from carelens.operators import identity, quality
from carelens.operators.conditional_tests import CLINICAL_TESTS, count_failures, with_failed_tests
from carelens.operators.intake import rows_per_file
from carelens.operators.layout import layout_findings
from carelens.operators.omop import load_code_seed
from carelens.operators.privacy import minimise_phi
from carelens.operators.release import ROLES, release, tag_eligibility
from carelens.operators.schema import reconcile_to_contract
from carelens.plans.common import table
from carelens.session import checkpoint_root, run_folder
from carelens.sources.sinks import write_csv, write_json, write_table
from carelens.sources.tables import if_exists


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "eligibility_raw")


def eligibility_models(raw: DataFrame, as_of: date) -> dict[str, DataFrame]:
    """The staging, member-month and roster models built from raw lines."""
    staged = elig.stage_members(raw, keep=("loaded_at",))
    return {
        "stg_eligibility_members": staged.drop("loaded_at"),
        "member_months": elig.member_months(staged, as_of),
        "member_roster": elig.member_roster(staged, as_of),
    }


def eligibility_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics and coverage expectation results per rule; a summary record is written beside them."""
    out = run_folder(spark, "quality-suite")
    write_table(quality.run_expectations(_raw(spark, data_dir), quality.eligibility_expectations()), f"{out}/results")
    results = spark.read.parquet(f"{out}/results")
    write_json(quality.expectation_summary(results).withColumn("run_at", F.current_timestamp()), f"{out}/summary")
    return results


def eligibility_file_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both expectation suites on every delivered file, one record per file.

    The records are written with their run time, and so are the first failed
    rules of each file and suite.
    """
    out = run_folder(spark, "file-checkpoint")
    write_table(quality.run_expectations(_raw(spark, data_dir), quality.eligibility_expectations(), ("source_file",)), f"{out}/results")
    results = spark.read.parquet(f"{out}/results")
    records = quality.file_checkpoints(results)
    write_table(records.withColumn("run_at", F.current_timestamp()), f"{out}/records")
    write_table(quality.first_failed_rules(results, ("source_file",)), f"{out}/failed_rules")
    return spark.read.parquet(f"{out}/records").select(records.columns)


def eligibility_contract_gate(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Contract rule results per raw row with the good/quarantine gate."""
    return quality.contract_gate(_raw(spark, data_dir), as_of).select(
        "source_file", "line_no", "mem_id", "failed", "warnings", "gate", "file_fatal"
    )


def eligibility_model_tests(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Failures of the declared tests on the eligibility models."""
    models = eligibility_models(_raw(spark, data_dir), as_of)
    return quality.run_model_tests(models, quality.eligibility_model_tests(), as_of)


def dq_failure_report(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Model tests with failures, largest first."""
    return quality.failure_report(eligibility_model_tests(spark, data_dir, as_of))


def eligibility_qa_findings(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Known-defect counts of the raw file and the error rate; lost zip zeros per state are written as CSV."""
    raw = _raw(spark, data_dir)
    write_csv(quality.zip_lost_zero_by_state(raw).coalesce(1), f"{run_folder(spark, 'qa-findings')}/lost_zip_zeros_by_state")
    return quality.qa_findings(raw, elig.clean_roster(raw, as_of), as_of)


def eligibility_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every delivered eligibility field."""
    return quality.column_profile(_raw(spark, data_dir), ELIGIBILITY_FIELDS)


def eligibility_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day load counts with change, volume and freshness checks."""
    return quality.load_volume(_raw(spark, data_dir))


def eligibility_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per delivered eligibility file."""
    return rows_per_file(_raw(spark, data_dir))


def member_phi_minimise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility rows without the PHI-tagged columns."""
    released = minimise_phi(_raw(spark, data_dir))
    tail = ["source_file", "line_no", "loaded_at"]
    return released.select(*[c for c in released.columns if c not in tail], *tail)


def eligibility_schema_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility rows aligned to the contract's typed columns."""
    return reconcile_to_contract(_raw(spark, data_dir))


def delivery_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivered eligibility file's columns differ from the data contract."""
    return layout_findings(table(spark, data_dir, "eligibility_deliveries"))


def release_secret(spark: SparkSession) -> bytes:
    """The secret behind released keys: ``carelens.release.secret``, or one kept in the shared folder.

    The setting must hold 32 to 128 hexadecimal digits.  Without it a secret
    is drawn once and stored, so that later runs give the same keys.
    """
    given = spark.conf.get("carelens.release.secret", None)
    if given:
        return bytes.fromhex(given)
    path = f"{checkpoint_root(spark)}/release-secret"
    stored = if_exists(lambda: spark.read.text(path))
    if stored is None:
        spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.text(path)
        stored = spark.read.text(path)
    return bytes.fromhex(stored.first()[0])


def member_data_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility rows as each role may see them, written as one table per role."""
    rows, secret = tag_eligibility(_raw(spark, data_dir)), release_secret(spark)
    out = run_folder(spark, "data-release")
    for role in ROLES:
        write_table(release(rows, role, secret), f"{out}/{role.name}")
    released = spark.read.parquet(*(f"{out}/{role.name}" for role in ROLES))
    return released.select("role", "source_file", "line_no", *ELIGIBILITY_FIELDS, "loaded_at")


def clinical_claims_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests of claims and clinical records; the failing rows of each test are written to a folder of its own."""
    tables = {name: table(spark, data_dir, name) for name in ("medical_claims", "claim_diagnoses", "encounters", "conditions")}
    patients = table(spark, data_dir, "patients")
    deaths = patients.groupBy(F.col("id").alias("patient")).agg(F.max("deathdate").alias("deathdate"))
    tables["conditions"] = tables["conditions"].join(deaths, "patient", "left")
    keys = {
        "providers": table(spark, data_dir, "providers").select("provider_npi"),
        "diagnoses": load_code_seed(table(spark, data_dir, "code_seed_lines")).select("icd10_code"),
        "claims": tables["medical_claims"].select("claim_id"),
        "patients": patients.select("id"),
    }
    out = run_folder(spark, "clinical-tests")
    checked = {}
    for name, rows in tables.items():
        tests = [t for t in CLINICAL_TESTS if t.table == name]
        checked[name] = with_failed_tests(rows, tests, keys)
        failing = checked[name].filter("size(failed) > 0").withColumn("test", F.explode("failed")).drop("tested", "failed")
        write_table(failing, f"{out}/{name}", partition_by=["test"])
    return count_failures(checked, CLINICAL_TESTS)


def member_identity_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which person was delivered under which member ids, and which ids several persons share."""
    return identity.member_identity_crosswalk(_raw(spark, data_dir))


def ask_missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members are missing an email."""
    return q.missing_email(_raw(spark, data_dir))


def ask_top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which state has the most members."""
    return q.top_state(_raw(spark, data_dir))


def ask_most_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 10 members have the most missing fields."""
    return q.most_missing_fields(_raw(spark, data_dir))


def ask_children_over_26(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Which children are over 26."""
    return q.children_over_26(_raw(spark, data_dir), as_of)


def ask_lost_zip_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zip codes lost their leading zeros (up to 20 examples)."""
    return q.lost_zip_zeros(_raw(spark, data_dir))


def ask_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which member ids are duplicated."""
    return q.duplicate_ids(_raw(spark, data_dir))


def ask_plan_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakdown of members by plan type."""
    return q.plan_breakdown(_raw(spark, data_dir))


def ask_ny_missing_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which New York members have a missing zip code."""
    return q.ny_missing_zip(_raw(spark, data_dir))


# The question run when no SQL is given: premium by plan type and metal level.
DEFAULT_QUESTION_SQL = (
    "SELECT plan_type, metal_level, COUNT(*) AS members, "
    "AVG(try_cast(monthly_premium AS DOUBLE)) AS avg_premium "
    "FROM eligibility GROUP BY plan_type, metal_level "
    "ORDER BY members DESC, plan_type, metal_level"
)


def guarded_readonly_sql(
    spark: SparkSession, data_dir: str, sql: str = DEFAULT_QUESTION_SQL
) -> DataFrame:
    """Run a caller's read-only SQL over the eligibility rows."""
    return q.guarded_readonly_sql(spark, _raw(spark, data_dir), sql)
