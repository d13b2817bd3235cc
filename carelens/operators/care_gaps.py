"""Follow-up after hospital stays and risk conditions that wait for this year's review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.dates import month_start

FOLLOW_UP_SERVICES = ["Office Visit", "Specialist Visit"]


def hospital_stays(claims: DataFrame) -> DataFrame:
    """Last discharge of each hospital stay; stays that overlap or follow within a day are one.

    Repeated and equal-dated claims collapse first, so a member's window
    holds at most one row per admission day.
    """
    admissions = (
        claims.filter("claim_type = 'inpatient' and discharge_date >= admit_date")
        .groupBy("mem_id", "admit_date")
        .agg(F.max("discharge_date").alias("discharge"))
    )
    w = Window.partitionBy("mem_id").orderBy("admit_date")
    latest = F.max("discharge").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("admit_date") <= F.date_add(latest, 1), 0).otherwise(1)
    stays = admissions.withColumn("opens", opens).withColumn("stay", F.sum("opens").over(w))
    return stays.groupBy("mem_id", "stay").agg(F.max("discharge").alias("discharge")).drop("stay")


def post_discharge_follow_up(claims: DataFrame, plans: DataFrame, as_of: date) -> DataFrame:
    """Share of discharges followed by an office visit within 7 and 30 days, per plan type and month.

    Stays whose 30 days are not over at ``as_of`` are left out.  Discharges
    and visit days meet in one window per member, with at most two rows per day.
    """
    ended = hospital_stays(claims).filter(F.col("discharge") <= F.date_sub(F.lit(as_of), 30))
    visits = claims.filter(F.col("service_type").isin(FOLLOW_UP_SERVICES)).select("mem_id", "claim_date").distinct()
    days = ended.select("mem_id", F.col("discharge").alias("day"), F.lit(True).alias("is_discharge")).unionByName(
        visits.select("mem_id", F.col("claim_date").alias("day"), F.lit(False).alias("is_discharge"))
    )
    month_after = Window.partitionBy("mem_id").orderBy(F.unix_date("day")).rangeBetween(1, 30)
    next_visit = F.min(F.when(~F.col("is_discharge"), F.col("day"))).over(month_after)
    discharges = (
        days.withColumn("wait", F.datediff(next_visit, "day"))
        .filter("is_discharge")
        .join(plans.withColumnRenamed("member_id", "mem_id"), "mem_id", "left")
    )
    counts = discharges.groupBy("plan_type", month_start("day").alias("discharge_month")).agg(
        F.count("*").alias("discharges"),
        F.count_if(F.col("wait") <= 7).alias("followed_7"),
        F.count("wait").alias("followed_30"),
    )
    return counts.withColumns(
        {f"rate_{n}_pct": F.col(f"followed_{n}") / F.col("discharges") * 100 for n in (7, 30)}
    )


def _plain_code(code: Column) -> Column:
    return F.upper(F.regexp_replace(code, r"[\s.]", ""))


def hcc_recapture_gaps(
    claims: DataFrame, diagnoses: DataFrame, codes: DataFrame, active_members: DataFrame, as_of: date
) -> DataFrame:
    """Risk conditions of active members from last year, with their first record this year.

    A claim records a condition by one of its diagnosis lines or by its
    primary diagnosis, looked up in ``codes`` without regard to dots, white
    space and case.
    """
    this_year, last_year = date(as_of.year, 1, 1), date(as_of.year - 1, 1, 1)
    recent = claims.filter(F.col("claim_date").between(F.lit(last_year), F.lit(as_of)))
    lines = diagnoses.filter("hcc_code <> ''").select("claim_id", "hcc_code", "hcc_weight")
    primary = codes.filter("status <> 'rejected' and hcc_code <> ''").select(
        _plain_code(F.col("icd10_code")).alias("code"), "hcc_code", "hcc_weight"
    )
    columns = ["mem_id", "claim_id", "claim_date", "hcc_code", "hcc_weight"]
    records = recent.join(lines, "claim_id").select(columns).unionByName(
        recent.withColumn("code", _plain_code(F.col("primary_diagnosis"))).join(primary, "code").select(columns)
    )
    before = F.col("claim_date") < F.lit(this_year)
    conditions = records.groupBy("mem_id", "hcc_code").agg(
        F.max(F.when(before, F.col("claim_date"))).alias("last_recorded"),
        F.count_distinct(F.when(before, F.col("claim_id"))).alias("claims_last_year"),
        F.max(F.when(before, F.col("hcc_weight"))).alias("hcc_weight"),
        F.min(F.when(~before, F.col("claim_date"))).alias("recaptured_on"),
    )
    return (
        conditions.filter("last_recorded is not null")
        .join(active_members.select(F.col("member_id").alias("mem_id")), "mem_id", "left_semi")
        .withColumn("is_gap", F.col("recaptured_on").isNull())
    )
