"""Claims analytics jobs over the delivered tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.refdata import REPORT_DATE
from carelens.operators import care_gaps, coverage, review
from carelens.operators import claims as ops
from carelens.operators import eligibility as elig
from carelens.operators.omop import load_code_seed
from carelens.plans.common import member_attributes, staged, table

PLAN_COLUMNS = ["plan_type", "metal_level", "state"]


def running_claims(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Year-to-date claim lines with running, rolling and average paid."""
    return ops.running_claims(table(spark, data_dir, "medical_claims"), as_of)


def member_risk_hcc(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Top 100 members by simplified category-weighted risk score."""
    return ops.member_risk_hcc(
        table(spark, data_dir, "medical_claims"),
        table(spark, data_dir, "claim_diagnoses"),
        member_attributes(spark, data_dir, as_of, ["date_of_birth"]),
        as_of,
    )


def pmpm_trend(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per-member-per-month cost by claim month, plan type and metal level."""
    return ops.pmpm_trend(
        table(spark, data_dir, "medical_claims"),
        member_attributes(spark, data_dir, as_of, PLAN_COLUMNS),
        as_of,
    )


def pmpm_trend_approx(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per-member-per-month trend with sketch-based member counts."""
    return ops.pmpm_trend_approx(
        table(spark, data_dir, "medical_claims"),
        member_attributes(spark, data_dir, as_of, PLAN_COLUMNS),
        as_of,
    )


def pmpm_trend_literal(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per-member-per-month report with all-time member claims per month."""
    return ops.pmpm_trend_literal(
        table(spark, data_dir, "medical_claims"),
        member_attributes(spark, data_dir, as_of, PLAN_COLUMNS),
        as_of,
    )


def provider_attribution(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Providers ranked by year-to-date paid cost with a review flag."""
    return ops.provider_attribution(
        table(spark, data_dir, "medical_claims"), table(spark, data_dir, "providers"), as_of
    )


def readmission_rate(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Worst 25 facilities by thirty-day readmission rate."""
    return ops.readmission_rate(
        table(spark, data_dir, "medical_claims"), table(spark, data_dir, "providers"), as_of
    )


def claims_member_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines whose member id is unknown to eligibility."""
    return ops.claims_member_integrity(
        table(spark, data_dir, "medical_claims"), table(spark, data_dir, "eligibility_raw")
    )


def enrollment_spans(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Continuous enrollment spans per member."""
    return elig.enrollment_spans(staged(spark, data_dir), as_of)


def enrollment_chains(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Literal recursive enrollment-chain summary per member and plan."""
    return elig.enrollment_chains(staged(spark, data_dir), as_of)


def claims_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid claims by service month and reporting lag with completion share."""
    return ops.claims_lag_triangle(table(spark, data_dir, "medical_claims"))


def claim_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines delivered more than once."""
    return ops.claim_line_duplicates(table(spark, data_dir, "medical_claims"))


def continuous_enrollment(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Continuous enrollment in the last full calendar year before ``as_of``."""
    spans = elig.enrollment_spans(staged(spark, data_dir), as_of)
    return elig.continuous_enrollment(spans, as_of.year - 1)


def medical_loss_ratio(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Share of earned premium paid out for care, per employer group and year."""
    months = coverage.covered_months(table(spark, data_dir, "eligibility_raw"), as_of)
    return coverage.medical_loss_ratio(table(spark, data_dir, "medical_claims"), months)


def claim_cost_drivers(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Cost per member month of each service, split into use and price against a year before."""
    months = coverage.covered_months(table(spark, data_dir, "eligibility_raw"), as_of)
    return coverage.claim_cost_drivers(table(spark, data_dir, "medical_claims"), months)


def post_discharge_follow_up(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Share of hospital discharges followed by an office visit within 7 and 30 days."""
    plans = member_attributes(spark, data_dir, as_of, ["plan_type"])
    return care_gaps.post_discharge_follow_up(table(spark, data_dir, "medical_claims"), plans, as_of)


def hcc_recapture_gaps(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Risk conditions of active members documented last year, with their first record this year."""
    active = member_attributes(spark, data_dir, as_of, ["coverage_termination_date"]).filter(
        F.col("coverage_termination_date").isNull() | (F.col("coverage_termination_date") >= F.lit(as_of))
    )
    return care_gaps.hcc_recapture_gaps(
        table(spark, data_dir, "medical_claims"),
        table(spark, data_dir, "claim_diagnoses"),
        load_code_seed(table(spark, data_dir, "code_seed_lines")),
        active,
        as_of,
    )


def payments_outside_coverage(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Paid claims for days on which the member had no coverage."""
    return review.payments_outside_coverage(table(spark, data_dir, "medical_claims"), enrollment_spans(spark, data_dir, as_of))


def family_tier_audit(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Billed coverage tier of each family against the dependents covered."""
    return review.family_tier_audit(staged(spark, data_dir, keep=("loaded_at", "subscriber_id", "coverage_tier")), as_of)


def diagnosis_tree_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, members and cost at every level of the diagnosis code hierarchy."""
    return review.diagnosis_tree_costs(table(spark, data_dir, "medical_claims"))
