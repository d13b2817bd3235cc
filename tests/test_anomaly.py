"""Anomaly jobs: exact quantiles against numpy, forest laws, approximate
fences, risk-tier consistency and flagged-claim completeness."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators import anomaly as A
from carelens.operators.stats import exact_quantiles, kth_smallest
from carelens.plans import anomaly as jobs
from carelens.plans.common import table


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.lognormal(5, 2, 700).round(2)] + [0.0] * 300 + [None] * 50 + [12.5] * 40
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, "x", probs)
    present = np.array([v for v in values if v is not None])
    want = np.quantile(present, probs)
    assert np.allclose(got, want)


def test_kth_smallest_with_heavy_duplicates(spark):
    values = [1.0] * 500 + [2.0] * 10 + [3.0] * 490
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    for k in (0, 499, 500, 509, 510, 999):
        assert kth_smallest(df, "x", k) == ordered[k]


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]


@pytest.fixture(scope="module")
def forest_run(spark, sf001):
    claims = table(spark, sf001, "medical_claims")
    features = A.member_features(claims)
    first = {r.mem_id: r.anomaly_label for r in A.forest_labels(features, seed=42).collect()}
    again = {r.mem_id: r.anomaly_label for r in A.forest_labels(features, seed=42).collect()}
    top = features.orderBy(F.col("claim_count").desc()).first().mem_id
    return first, again, top


def test_forest_flags_about_five_percent(forest_run):
    first, _, _ = forest_run
    assert len(first) >= 100
    share = sum(first.values()) / len(first)
    assert 0.04 <= share <= 0.06


def test_forest_is_repeatable_by_seed(forest_run):
    first, again, _ = forest_run
    assert first == again


def test_forest_labels_member_with_most_claims(forest_run):
    first, _, top = forest_run
    assert first[top] == 1


def test_approximate_fences_keep_clear_outliers(spark, sf001):
    exact = jobs.claim_iqr_flags(spark, sf001)
    approx = jobs.claim_iqr_flags_approx(spark, sf001)
    e = exact.select("lower_bound", "upper_bound").first()
    a = approx.select("lower_bound", "upper_bound").first()
    pays = sorted(
        r.paid_amount
        for r in table(spark, sf001, "medical_claims").select("paid_amount").collect()
        if r.paid_amount is not None
    )
    n = len(pays)
    q1_exact = (e.lower_bound * 3 + e.upper_bound * 5) / 8  # inverts the fence formulas
    q1_approx = (a.lower_bound * 3 + a.upper_bound * 5) / 8
    rank_exact = np.searchsorted(pays, q1_exact)
    rank_approx = np.searchsorted(pays, q1_approx)
    assert abs(rank_exact - rank_approx) <= 0.01 * n + 1
    merged = exact.alias("e").join(approx.alias("a"), F.col("e.claim_id") == F.col("a.claim_id"))
    lo = min(e.lower_bound, a.lower_bound)
    hi = max(e.upper_bound, a.upper_bound)
    wrong = merged.filter(
        ((F.col("e.paid_amount") < lo) | (F.col("e.paid_amount") > hi)) & (F.col("a.iqr_flag") == 0)
    ).count()
    assert wrong == 0


def test_risk_tiers_and_flagged_claims_laws(spark, sf001):
    run = jobs.AnomalyRun(table(spark, sf001, "medical_claims"))
    tiers = run.tiers.collect()
    names = {0: "✅ Normal", 1: "🟡 Monitor", 2: "🟠 Elevated", 3: "🔴 Critical"}
    for r in tiers:
        assert r.risk_score - r.anomaly_label == r.utilization_flag + r.z_flagged
        assert r.risk_tier == names[r.risk_score]
    flagged_ids = {r.claim_id for r in run.flagged.select("claim_id").collect()}
    must = (
        A.iqr_flags(run.claim_z, A.iqr_fences(run.claims))
        .join(run.utilization.select("mem_id", "utilization_flag"), "mem_id")
        .filter((F.col("z_flag") == 1) | (F.col("iqr_flag") == 1) | (F.col("utilization_flag") == 1))
        .select("claim_id")
        .distinct()
        .collect()
    )
    assert {r.claim_id for r in must} <= flagged_ids
    s = run.summary.first()
    assert 0.04 * s.unique_members <= s.forest_anomalies <= 0.06 * s.unique_members


def test_planted_claim_spikes_are_flagged_and_their_members_found(spark, sf001):
    from tests.faults import inject_claim_spikes

    claims = table(spark, sf001, "medical_claims")
    spiked, members = inject_claim_spikes(claims, seed=3, members=15, lines_per_member=3)
    planted = {r.mem_id for r in members.collect()}
    z = A.zscore_flags(spiked)
    z_members = {r.mem_id for r in z.filter("z_flag = 1").select("mem_id").distinct().collect()}
    assert planted <= z_members
    labels = {r.mem_id: r.anomaly_label for r in A.forest_labels(A.member_features(spiked), seed=42).collect()}
    found = sum(labels[m] for m in planted)
    assert found >= 0.6 * len(planted)
