"""Claims anomaly jobs over the delivered claims table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import anomaly as A
from carelens.plans.common import table
from carelens.session import run_folder
from carelens.sources.sinks import write_csv, write_table

SEED = 42


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "medical_claims")


def claim_zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines with their z-score against all paid amounts."""
    return A.zscore_flags(_claims(spark, data_dir)).select(
        "claim_id", "mem_id", "claim_date", "paid_amount", "z_score", "z_flag"
    )


def _iqr(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    claims = _claims(spark, data_dir)
    return A.iqr_flags(claims, A.iqr_fences(claims, approximate)).select(
        "claim_id", "mem_id", "paid_amount", "lower_bound", "upper_bound", "iqr_flag"
    )


def claim_iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines outside the exact interquartile fences."""
    return _iqr(spark, data_dir, approximate=False)


def claim_iqr_flags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines outside fences from approximate quartiles."""
    return _iqr(spark, data_dir, approximate=True)


def member_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member claim features for the anomaly models."""
    return A.member_features(_claims(spark, data_dir))


def member_isolation_forest(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Isolation-forest score and label per member."""
    return A.forest_labels(A.member_features(_claims(spark, data_dir)), seed=seed)


def member_utilization_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with unusually many claims."""
    return A.utilization_flags(A.member_features(_claims(spark, data_dir)))


class AnomalyRun:
    """All anomaly outputs of one run over the same claims.

    Parts are computed on first use and then shared, so the forest is
    trained once per run and a caller asking only for the risk report does
    not compute the interquartile fences.  With a folder ``out``, shared
    parts are written there once and read back wherever they are used.
    """

    def __init__(self, claims: DataFrame, seed: int = SEED, out: str | None = None):
        self.claims = claims
        self.seed = seed
        self.out = out

    def _kept(self, part: DataFrame, name: str) -> DataFrame:
        if self.out is None:
            return part
        write_table(part, f"{self.out}/{name}")
        return part.sparkSession.read.parquet(f"{self.out}/{name}")

    @cached_property
    def features(self) -> DataFrame:
        return self._kept(A.member_features(self.claims), "member_features")

    @cached_property
    def claim_z(self) -> DataFrame:
        return A.zscore_flags(self.claims) if self.out is None else self.claim_iqr

    @cached_property
    def fences(self) -> DataFrame:
        return A.iqr_fences(self.claims)

    @cached_property
    def claim_iqr(self) -> DataFrame:
        return self._kept(A.iqr_flags(A.zscore_flags(self.claims), self.fences), "claim_flags")

    @cached_property
    def utilization(self) -> DataFrame:
        return A.utilization_flags(self.features)

    @cached_property
    def labels(self) -> DataFrame:
        return self._kept(A.forest_labels(self.features, seed=self.seed), "member_labels")

    @cached_property
    def tiers(self) -> DataFrame:
        return self._kept(A.risk_tiers(self.features, self.utilization, self.labels, self.claim_z), "member_tiers")

    @cached_property
    def flagged(self) -> DataFrame:
        return A.flagged_claims(self.claim_iqr, self.utilization, self.labels)

    @cached_property
    def summary(self) -> DataFrame:
        return A.summary(
            self.claims, self.claim_z, self.claim_iqr, self.labels, self.utilization, self.tiers
        )


def member_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member risk report."""
    return AnomalyRun(_claims(spark, data_dir)).tiers


def member_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by claim count, total paid and risk score, in cells for drawing."""
    return A.risk_map(member_risk_tiers(spark, data_dir))


def flagged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines with any anomaly signal, largest paid first."""
    return AnomalyRun(_claims(spark, data_dir)).flagged


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the anomaly run."""
    return AnomalyRun(_claims(spark, data_dir)).summary


def claim_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram data of paid amounts for normal and outlier claims."""
    return A.cost_histogram(A.zscore_flags(_claims(spark, data_dir)))


def claims_anomaly_run(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Whole anomaly job: flags, features, forest, risk report, exports.

    Flagged claims and the member risk report are written as CSV files in
    a new folder under the session's checkpoint root; the summary row is
    returned.
    """
    out = run_folder(spark, "claims-anomaly")
    run = AnomalyRun(_claims(spark, data_dir), seed=seed, out=out)
    write_csv(run.flagged, f"{out}/flagged_claims")
    write_csv(run.tiers, f"{out}/member_risk_report")
    return run.summary
