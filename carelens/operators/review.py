"""Reviews of claims and premiums against coverage, and cost by diagnosis hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.money import sum_cents
from carelens.functions.text import is_blank
from carelens.operators.claims import copy_key
from carelens.operators.eligibility import member_attributes

#: Fewest characters of a diagnosis code's category.
CATEGORY_CHARS = 3


def payments_outside_coverage(claims: DataFrame, spans: DataFrame) -> DataFrame:
    """Paid claim lines on days without coverage, with the covered days nearest before and after.

    ``spans`` holds merged enrollment spans, so a member has few; they are
    gathered in one row per member before they meet the claims.  Lines
    delivered twice are found once.
    """
    span = F.struct(F.col("span_start").alias("first"), F.col("span_end").alias("last"))
    covered = spans.groupBy(F.col("member_id").alias("mem_id")).agg(F.collect_list(span).alias("spans"))
    day = F.col("claim_date")
    rows = claims.filter("paid_amount > 0").join(covered, "mem_id", "left")
    inside = F.exists("spans", lambda s: (s["first"] <= day) & (s["last"].isNull() | (s["last"] >= day)))
    # Unpaired lines are few, so repeats are removed after the filter.
    outside = rows.filter(~F.coalesce(inside, F.lit(False))).dropDuplicates(claims.columns)
    return outside.select(
        "claim_id", "mem_id", "claim_date", "service_type", "paid_amount", "received_at",
        F.array_max(F.transform(F.filter("spans", lambda s: s["last"] < day), lambda s: s["last"])).alias("last_covered"),
        F.array_min(F.transform(F.filter("spans", lambda s: s["first"] > day), lambda s: s["first"])).alias("next_covered"),
    )


def family_tier_audit(staged: DataFrame, as_of: date) -> DataFrame:
    """Coverage tier billed to each family against the one its covered members call for.

    ``staged`` carries ``loaded_at``, ``subscriber_id`` and ``coverage_tier``.
    Each member counts with the current roster row, if it covers ``as_of``.
    """
    columns = ["coverage_effective_date", "coverage_termination_date", "relationship", "subscriber_id", "coverage_tier"]
    current = member_attributes(staged, as_of, columns).filter(~is_blank("member_id"))
    ends = F.col("coverage_termination_date")
    current = current.filter((F.col("coverage_effective_date") <= F.lit(as_of)) & (ends.isNull() | (ends >= F.lit(as_of))))
    relation = F.lower(F.trim("relationship"))
    subscriber = F.coalesce(relation == "self", F.lit(False))
    family = F.when(subscriber, F.col("member_id")).otherwise(F.nullif(F.trim("subscriber_id"), F.lit("")))
    families = current.groupBy(family.alias("subscriber_id")).agg(
        F.count("*").alias("members"),
        F.count_if(relation.isin("spouse", "domestic partner")).alias("partners"),
        F.count_if(relation == "child").alias("children"),
        F.max(F.when(subscriber, F.regexp_replace("coverage_tier", r"\s", ""))).alias("billed_tier"),
    )
    partners, children = F.col("partners") > 0, F.col("children") > 0
    expected = F.when(partners & children, "Family").when(partners, "Employee+Spouse").when(children, "Employee+Children").otherwise("Employee")
    return families.withColumn("expected_tier", expected).withColumn("tier_ok", F.col("billed_tier") == F.col("expected_tier"))


def _new_levels(lines: DataFrame, who: str, count: str) -> DataFrame:
    """For each code, how many of ``who`` reach its levels from ``start`` on by no code before it.

    In the order of the codes those of one node stand together.  So a claim or
    member with several codes counts once in a node if each of its codes counts
    only at the levels that it does not share with the one before.
    """
    before = F.lag("code").over(Window.partitionBy(who).orderBy("code"))
    codes = lines.filter(F.col(who).isNotNull()).select(who, "code").distinct().withColumn("before", before)
    levels = F.sequence(F.lit(CATEGORY_CHARS), F.length("code"))
    new = F.filter(levels, lambda n: ~F.left("code", n).eqNullSafe(F.left("before", n)))
    return codes.groupBy("code", F.array_min(new).alias("start")).agg(F.count("*").alias(count))


def diagnosis_tree_costs(claims: DataFrame) -> DataFrame:
    """Claims, members and cost at every level of the diagnosis codes, from the category down.

    Everything is counted per code before it goes to all beginnings of the
    code, so what is passed on grows with the codes and not with the claims.
    """
    code = F.upper(F.regexp_replace("primary_diagnosis", r"[\s.]", ""))
    lines = claims.withColumn("code", code).filter(F.length("code") >= CATEGORY_CHARS)
    once = lines.select("claim_id", "code", "paid_amount", copy_key(claims).alias("copy")).distinct()
    costs = once.groupBy("code").agg(F.coalesce(sum_cents("paid_amount"), F.lit(0)).alias("paid"))
    parts = costs.withColumn("start", F.lit(CATEGORY_CHARS))
    for who, count in (("claim_id", "claims"), ("mem_id", "members")):
        parts = parts.unionByName(_new_levels(lines, who, count), allowMissingColumns=True)
    each = parts.withColumn("level", F.explode(F.sequence("start", F.length("code")))).withColumn("node", F.left("code", F.col("level")))
    own = F.when(F.col("code") == F.col("node"), F.col("paid"))
    nodes = each.groupBy("node").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("claims", "members")),
        F.sum("paid").cast("double").alias("paid"),
        F.coalesce(F.sum(own), F.lit(0)).cast("double").alias("own_paid"),
    )
    parent = F.when(F.length("node") > CATEGORY_CHARS, F.left("node", F.length("node") - 1))
    return nodes.select("node", parent.alias("parent"), "claims", "members", "paid", "own_paid")
