"""Claims anomaly detection: claim-level outlier flags, member features,
utilization flags, the member risk report and the run summary.

Population statistics (mean, deviation, quartiles) are single-row
aggregates broadcast against the claim lines, so no global window ever
pulls all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.text import flag
from carelens.operators import forest
from carelens.operators.stats import exact_quantiles
from carelens.session import checkpoint_root

FEATURES = ["total_paid", "claim_count", "avg_paid", "std_paid"]

RISK_TIERS = {0: "✅ Normal", 1: "🟡 Monitor", 2: "🟠 Elevated", 3: "🔴 Critical"}


def zscore_flags(claims: DataFrame, limit: float = 3.0) -> DataFrame:
    """|paid - mean| / population deviation per claim line; flag above ``limit``."""
    stats = claims.agg(
        F.avg("paid_amount").alias("_mean"), F.stddev_pop("paid_amount").alias("_sd")
    )
    z = F.when(
        F.col("_sd") != 0, F.abs(F.col("paid_amount") - F.col("_mean")) / F.col("_sd")
    )
    return (
        claims.crossJoin(F.broadcast(stats))
        .withColumn("z_score", z)
        .withColumn("z_flag", flag(F.col("z_score") > limit))
        .drop("_mean", "_sd")
    )


def iqr_fences(claims: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row with lower_bound and upper_bound = Q1 - 1.5 IQR, Q3 + 1.5 IQR.

    Exact quartiles use linear interpolation between order statistics and
    are found by distributed narrowing; the approximate form uses one
    ``approx_percentile`` aggregate (rank error at most n / accuracy).
    """
    spark = claims.sparkSession
    if approximate:
        q = claims.agg(F.approx_percentile("paid_amount", [0.25, 0.75], accuracy).alias("q"))
        q1, q3 = F.col("q")[0], F.col("q")[1]
        return q.select(
            (q1 - 1.5 * (q3 - q1)).alias("lower_bound"),
            (q3 + 1.5 * (q3 - q1)).alias("upper_bound"),
        )
    q1, q3 = exact_quantiles(claims, "paid_amount", [0.25, 0.75])
    if q1 is None:
        lo = hi = None
    else:
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return spark.createDataFrame(
        [(lo, hi)], "lower_bound double, upper_bound double"
    )


def iqr_flags(claims: DataFrame, fences: DataFrame) -> DataFrame:
    """Flag lines whose paid amount lies outside the fences."""
    paid = F.col("paid_amount")
    out = (paid < F.col("lower_bound")) | (paid > F.col("upper_bound"))
    return claims.crossJoin(F.broadcast(fences)).withColumn("iqr_flag", flag(out))


def member_features(claims: DataFrame) -> DataFrame:
    """Per-member total, count, mean and sample deviation of paid, copay ratio."""
    allowed, copay = F.col("allowed_amount"), F.col("member_copay")
    ratio = F.when(allowed.isNotNull() & copay.isNotNull() & (allowed != 0), copay / allowed)
    return claims.groupBy("mem_id").agg(
        F.sum("paid_amount").alias("total_paid"),
        F.count(F.lit(1)).alias("claim_count"),
        F.avg("paid_amount").alias("avg_paid"),
        F.coalesce(F.stddev_samp("paid_amount"), F.lit(0.0)).alias("std_paid"),
        F.avg(ratio).alias("avg_copay_ratio"),
    )


def utilization_flags(features: DataFrame, k: float = 2.5) -> DataFrame:
    """Flag members whose claim count exceeds mean + k sample deviations."""
    stats = features.agg(
        (F.avg("claim_count") + k * F.stddev_samp("claim_count")).alias("threshold")
    )
    return features.crossJoin(F.broadcast(stats)).select(
        "mem_id",
        "claim_count",
        "total_paid",
        "threshold",
        flag(F.col("claim_count") > F.col("threshold")).alias("utilization_flag"),
    )


def forest_labels(
    features: DataFrame,
    trees: int = 100,
    sample_size: int = 256,
    contamination: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Isolation-forest score per member and a label for the top share.

    Members whose score exceeds the (1 - contamination) quantile of all
    scores are labelled 1.
    """
    prepared = features.select(
        "mem_id",
        F.col("total_paid").cast("double").alias("total_paid"),
        F.col("claim_count").cast("double").alias("claim_count"),
        F.coalesce(F.col("avg_paid"), F.lit(0.0)).alias("avg_paid"),
        F.col("std_paid").cast("double").alias("std_paid"),
    ).fillna(0.0, subset=["total_paid", "std_paid"])
    # features feed the sample count, the tree samples and the scoring, and
    # scores feed a quantile search and the labels: compute each once and
    # keep them in the shared checkpoint folder
    checkpoint_root(features.sparkSession)
    prepared = prepared.checkpoint()
    model = forest.fit(prepared, "mem_id", FEATURES, trees, sample_size, seed)
    scored = forest.score(model, prepared, "mem_id").checkpoint()
    (cut,) = exact_quantiles(scored, "anomaly_score", [1.0 - contamination])
    return scored.select(
        "mem_id",
        "anomaly_score",
        flag(F.col("anomaly_score") > F.lit(cut)).alias("anomaly_label"),
    )


def risk_tiers(
    features: DataFrame, utilization: DataFrame, labels: DataFrame, claim_z: DataFrame
) -> DataFrame:
    """Member risk score = utilization flag + forest label + any z-flagged claim."""
    z_members = claim_z.groupBy("mem_id").agg(F.max("z_flag").alias("z_flagged"))
    tier = F.col("risk_score")
    tier_name = F.when(tier == 0, RISK_TIERS[0])
    for k in (1, 2, 3):
        tier_name = tier_name.when(tier == k, RISK_TIERS[k])
    return (
        features.select("mem_id", "claim_count", "total_paid")
        .join(utilization.select("mem_id", "utilization_flag"), "mem_id", "left")
        .join(labels.select("mem_id", "anomaly_label"), "mem_id", "left")
        .join(z_members, "mem_id", "left")
        .select(
            "mem_id",
            "claim_count",
            "total_paid",
            F.coalesce("utilization_flag", F.lit(0)).alias("utilization_flag"),
            F.coalesce("anomaly_label", F.lit(0)).alias("anomaly_label"),
            F.coalesce("z_flagged", F.lit(0)).alias("z_flagged"),
        )
        .withColumn(
            "risk_score",
            (F.col("utilization_flag") + F.col("anomaly_label") + F.col("z_flagged")).cast("int"),
        )
        .withColumn("risk_tier", tier_name)
    )


def flagged_claims(
    claim_flags: DataFrame, utilization: DataFrame, labels: DataFrame
) -> DataFrame:
    """Claim lines with any anomaly signal, largest paid first.

    ``claim_flags`` carries z_flag and iqr_flag per line; member flags are
    joined by member id (one row per member on that side).
    """
    members = utilization.select("mem_id", "utilization_flag").join(
        labels.select("mem_id", "anomaly_label"), "mem_id", "full"
    )
    rows = claim_flags.join(members, "mem_id", "left").select(
        "claim_id",
        "mem_id",
        "claim_date",
        "service_type",
        "paid_amount",
        "z_flag",
        "iqr_flag",
        F.coalesce("utilization_flag", F.lit(0)).alias("utilization_flag"),
        F.coalesce("anomaly_label", F.lit(0)).alias("anomaly_label"),
    )
    any_flag = (
        (F.col("z_flag") == 1)
        | (F.col("iqr_flag") == 1)
        | (F.col("utilization_flag") == 1)
        | (F.col("anomaly_label") == 1)
    )
    return rows.filter(any_flag).orderBy(
        F.col("paid_amount").desc_nulls_last(), F.col("claim_id").asc()
    )


def risk_map(tiers: DataFrame) -> DataFrame:
    """Members per cell of claim count and total paid, both in powers of two, split by risk score.

    There are never more than a few hundred cells, so the map can be drawn
    for any number of members.
    """

    def power_below(n: Column) -> Column:
        """The largest power of two up to a whole number above 0."""
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n)) - 1)

    paid = F.round("total_paid", 2)
    scores = {"normal": 0, "monitor": 1, "elevated": 2, "critical": 3}
    return tiers.groupBy(
        power_below(F.col("claim_count")).alias("claims_from"),
        F.when(paid >= 1, power_below(F.floor(paid))).when(paid < 1, F.lit(0)).alias("paid_from"),
    ).agg(F.count("*").alias("members"), *(F.count_if(F.col("risk_score") == s).alias(name) for name, s in scores.items()))


def summary(
    claims: DataFrame,
    claim_z: DataFrame,
    claim_iqr: DataFrame,
    labels: DataFrame,
    utilization: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """One-row summary of an anomaly run."""
    base = claims.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_distinct("mem_id").alias("unique_members"),
        F.min("claim_date").alias("first_claim_date"),
        F.max("claim_date").alias("last_claim_date"),
    )
    z = claim_z.agg(F.coalesce(F.sum("z_flag"), F.lit(0)).cast("bigint").alias("z_outliers"))
    iqr = claim_iqr.agg(F.coalesce(F.sum("iqr_flag"), F.lit(0)).cast("bigint").alias("iqr_outliers"))
    forest_n = labels.agg(F.count_if(F.col("anomaly_label") == 1).alias("forest_anomalies"))
    util_n = utilization.agg(F.count_if(F.col("utilization_flag") == 1).alias("high_utilization"))
    crit = tiers.agg(F.count_if(F.col("risk_tier") == RISK_TIERS[3]).alias("critical_members"))
    return base.crossJoin(z).crossJoin(iqr).crossJoin(forest_n).crossJoin(util_n).crossJoin(crit)


def cost_histogram(claim_z: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width histograms of paid amount for normal and outlier claims.

    Each series spans its own min..max; the maximum falls in the last bin;
    when min equals max every value is in bin 0 with width 1.  Empty bins
    are listed with 0 claims.
    """
    bins = bins or {"normal": 50, "outlier": 20}
    series = F.when(F.col("z_flag") == 1, "outlier").otherwise("normal")
    values = claim_z.filter(F.col("paid_amount").isNotNull()).select(
        series.alias("series"), F.col("paid_amount").alias("v")
    )
    nb = F.when(F.col("series") == "outlier", bins["outlier"]).otherwise(bins["normal"])
    ranges = values.groupBy("series").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "nbins", nb
    ).withColumn(
        "width",
        F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / F.col("nbins")).otherwise(F.lit(1.0)),
    )
    idx = F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int")
    counted = (
        values.join(F.broadcast(ranges), "series")
        .withColumn("bin", F.least(idx, F.col("nbins") - 1))
        .groupBy("series", "bin")
        .agg(F.count(F.lit(1)).alias("claims"))
    )
    all_bins = ranges.select(
        "series", "lo", "width", F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin")
    )
    return all_bins.join(counted, ["series", "bin"], "left").select(
        "series",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
    )
