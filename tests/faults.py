"""Deterministic defect injection for exercising the quality rules.

Given eligibility rows, plant a known number of each defect the QA checks
look for, choosing rows by a seeded hash so the same seed always picks the
same rows.  A test can then assert that every planted defect is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# States whose zip codes start with 0, where a lost leading zero is possible.
ZERO_ZIP_STATES = ["CT", "MA", "ME", "NH", "NJ", "RI", "VT"]


def _pick(df: DataFrame, n: int, seed: int, tag: str, eligible) -> DataFrame:
    """Mark ``n`` eligible rows chosen by a seeded hash (column ``_pick``)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), F.col("source_file"), F.col("line_no"))
    # top-n by hash: each task keeps its own n smallest before the merge,
    # so the merge holds at most n rows per task
    chosen = (
        df.filter(eligible)
        .select("source_file", "line_no", h.alias("_h"))
        .orderBy("_h", "source_file", "line_no")
        .limit(n)
    )
    return df.join(
        chosen.select("source_file", "line_no", F.lit(True).alias("_pick")), ["source_file", "line_no"], "left"
    ).withColumn("_pick", F.coalesce("_pick", F.lit(False)))


def inject_eligibility_defects(
    raw: DataFrame,
    seed: int = 7,
    lost_zip_zeros: int = 50,
    blank_dob: int = 20,
    blank_email: int = 20,
    blank_phone: int = 20,
) -> DataFrame:
    """Plant defects in raw eligibility rows (same columns, same row count).

    * ``lost_zip_zeros`` five-digit zips starting with 0 in zero-zip states
      lose their leading zero;
    * ``blank_dob``, ``blank_email``, ``blank_phone`` filled values become ''.
    """
    out = raw
    zip_ok = F.col("state").isin(ZERO_ZIP_STATES) & F.col("zip_code").rlike(r"^0[0-9]{4}$")
    out = _pick(out, lost_zip_zeros, seed, "zip", zip_ok)
    out = out.withColumn(
        "zip_code", F.when(F.col("_pick"), F.regexp_replace("zip_code", r"^0", "")).otherwise(F.col("zip_code"))
    ).drop("_pick")
    for column, n in [("dob", blank_dob), ("email", blank_email), ("phone", blank_phone)]:
        filled = F.col(column).isNotNull() & (F.col(column) != "")
        out = _pick(out, n, seed, column, filled)
        out = out.withColumn(column, F.when(F.col("_pick"), F.lit("")).otherwise(F.col(column))).drop("_pick")
    return out.select(*raw.columns)


def inject_claim_spikes(
    claims: DataFrame,
    seed: int = 7,
    members: int = 15,
    lines_per_member: int = 3,
    multiplier: float = 2.0,
) -> DataFrame:
    """Inflate the paid amount of a few lines of a few members.

    ``members`` members and, for each, ``lines_per_member`` of their lines
    are chosen by seeded hash; those lines are paid ``multiplier`` times
    (mean + 3 population deviations) of all paid amounts, so each is a
    claim outlier by construction.  Returns the changed claims and the
    chosen member ids.  Lines are thinned by hash before ranking, so a
    member may get fewer than ``lines_per_member`` spikes only when the
    thinning leaves too few candidates (unlikely by design).
    """
    stats = claims.agg((F.avg("paid_amount") + 3 * F.stddev_pop("paid_amount")).alias("_cut"))
    chosen_members = (
        claims.select("mem_id")
        .distinct()
        .select("mem_id", F.xxhash64(F.lit(seed), F.col("mem_id")).alias("_h"))
        .orderBy("_h", "mem_id")
        .limit(members)
        .select("mem_id")
    )
    h = F.xxhash64(F.lit(seed), F.col("claim_id"), F.col("mem_id"))
    theirs = claims.join(chosen_members, "mem_id", "left_semi").select("claim_id", "mem_id", h.alias("_h"))
    sizes = theirs.groupBy("mem_id").agg(F.count(F.lit(1)).alias("_n"))
    # thin each member's lines by hash to about 8 x the wanted number before
    # ranking, so a member with very many lines never sorts them all
    keep = F.least(F.lit(1.0), F.lit(8.0 * lines_per_member) / F.col("_n"))
    u = F.col("_h").cast("double") / F.lit(float(2**64)) + F.lit(0.5)
    w = Window.partitionBy("mem_id").orderBy("_h", "claim_id")
    lines = (
        theirs.join(sizes, "mem_id")
        .filter(u < keep)
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= lines_per_member)
        .select("mem_id", "claim_id", F.lit(True).alias("_spike"))
        .distinct()
    )
    spiked = (
        claims.join(lines, ["mem_id", "claim_id"], "left")
        .crossJoin(F.broadcast(stats))
        .withColumn(
            "paid_amount",
            F.when(F.col("_spike"), F.round(F.col("_cut") * multiplier, 2)).otherwise(F.col("paid_amount")),
        )
        .select(*claims.columns)
    )
    return spiked, chosen_members
