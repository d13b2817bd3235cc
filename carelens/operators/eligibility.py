"""Eligibility models: staging, member months, roster, clean roster,
coverage spans and the literal enrollment-chain report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.dates import month_start, parse_iso_date, whole_years
from carelens.functions.refdata import ELIGIBILITY_FIELDS, REPORT_DATE
from carelens.functions.text import flag, is_blank, pad_zip_staged
from carelens.session import checkpoint_root

STAGED_COLUMNS = [
    "source_file", "line_no", "member_id", "first_name", "last_name",
    "date_of_birth", "email", "phone", "address", "city", "state", "zip_code",
    "coverage_effective_date", "coverage_termination_date", "relationship",
    "plan_type", "metal_level", "hsa_eligible",
]

ROSTER_COLUMNS = [
    "member_id", "first_name", "last_name", "date_of_birth", "age_bucket",
    "email", "phone", "address", "city", "state", "zip_code", "plan_type",
    "metal_level", "hsa_eligible", "coverage_effective_date",
    "coverage_termination_date", "days_enrolled", "relationship",
    "enrollment_status", "missing_zip", "missing_email", "missing_phone",
    "child_overage_flag",
]


def stage_members(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type raw eligibility lines; one output row per input row.

    Dates must be ``yyyy-MM-dd`` (else null); zip codes are trimmed and
    left-padded to five characters (cut to five); 'Active', blank or
    unparseable termination dates become null; plan type is upper-cased;
    the HSA flag is true only for 'Yes'.  ``keep`` carries extra raw
    columns (e.g. ``loaded_at``) for later ordering.
    """
    return raw.select(
        "source_file",
        "line_no",
        F.col("mem_id").alias("member_id"),
        "first_name",
        "last_name",
        parse_iso_date("dob").alias("date_of_birth"),
        "email",
        "phone",
        "address",
        "city",
        "state",
        pad_zip_staged("zip_code").alias("zip_code"),
        parse_iso_date("effective_date").alias("coverage_effective_date"),
        parse_iso_date("termination_date").alias("coverage_termination_date"),
        F.col("covered_relation").alias("relationship"),
        F.upper("plan_type").alias("plan_type"),
        "metal_level",
        F.coalesce(F.col("hsa_eligible") == "Yes", F.lit(False)).alias("hsa_eligible"),
        *keep,
    )


def _is_current(as_of: date) -> Column:
    term = F.col("coverage_termination_date")
    return term.isNull() | (term >= F.lit(as_of))


def _month_range(as_of: date) -> tuple[Column, Column]:
    start = month_start("coverage_effective_date")
    end = month_start(F.coalesce(F.col("coverage_termination_date"), F.lit(as_of)))
    return start, end


def member_months(staged: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """One row per covered calendar month of each current staged row.

    Rows whose coverage ended before ``as_of`` are skipped.  Months run from
    the effective month through the termination month (or the ``as_of``
    month when open); a missing or later start yields no rows.
    """
    start, end = _month_range(as_of)
    months = F.when(
        start.isNotNull() & (start <= end),
        F.sequence(start, end, F.expr("interval 1 month")),
    ).otherwise(F.array().cast("array<date>"))
    return (
        staged.filter(_is_current(as_of))
        .select(
            "member_id",
            "first_name",
            "last_name",
            "date_of_birth",
            whole_years("date_of_birth", as_of).alias("age"),
            "plan_type",
            "metal_level",
            "state",
            F.explode(months).alias("coverage_month"),
            (F.col("relationship") == "Self").alias("is_primary"),
        )
        .withColumn("is_primary", F.coalesce("is_primary", F.lit(False)))
        .withColumn("member_months", F.lit(1))
    )


def has_member_month(as_of: date) -> Column:
    """True when a staged row yields at least one member-month row."""
    start, end = _month_range(as_of)
    return _is_current(as_of) & start.isNotNull() & (start <= end)


def age_bucket(age: Column) -> Column:
    return (
        F.when(age < 18, "Minor")
        .when(age <= 25, "Young Adult")
        .when(age <= 40, "Adult")
        .when(age <= 55, "Middle")
        .when(age <= 65, "Pre-Senior")
        .otherwise("Senior")
    )


def roster_fields(current: DataFrame, as_of: date, age: Column) -> DataFrame:
    """Derive the roster columns from one chosen staged row per member."""
    eff = F.col("coverage_effective_date")
    term = F.col("coverage_termination_date")
    return current.select(
        "member_id",
        "first_name",
        "last_name",
        "date_of_birth",
        age_bucket(age).alias("age_bucket"),
        "email",
        "phone",
        "address",
        "city",
        "state",
        "zip_code",
        "plan_type",
        "metal_level",
        "hsa_eligible",
        "coverage_effective_date",
        "coverage_termination_date",
        F.datediff(F.lit(as_of), eff).alias("days_enrolled"),
        "relationship",
        F.when(term < F.lit(as_of), "Inactive").otherwise("Active").alias(
            "enrollment_status"
        ),
        flag(is_blank("zip_code")).alias("missing_zip"),
        flag(is_blank("email")).alias("missing_email"),
        flag(is_blank("phone")).alias("missing_phone"),
        flag((F.col("relationship") == "Child") & (age > 26)).alias(
            "child_overage_flag"
        ),
    )


def latest_row_per_member(
    staged: DataFrame, as_of: date, columns: list[str] | None = None
) -> DataFrame:
    """Pick each member's current staged row with one partial aggregation.

    The chosen row has the latest effective date (nulls last), then the
    latest load time, then the highest line number, then the last file name.  ``max`` over a struct
    whose leading fields are the ordering is evaluated map-side first, so a
    member with many rows does not concentrate work in one task.  The
    aggregation also records whether any of the member's rows yields a
    member month.  ``columns`` limits the carried columns, so a job that
    needs only a few roster attributes reads only those from storage.
    """
    payload = [c for c in (columns or STAGED_COLUMNS) if c != "member_id"]
    best = F.max(
        F.struct(
            F.col("coverage_effective_date").isNotNull().alias("_has_eff"),
            F.col("coverage_effective_date").alias("_eff"),
            F.col("loaded_at").alias("_loaded"),
            F.col("line_no").alias("_line"),
            F.col("source_file").alias("_file"),
            *[F.col(c) for c in payload],
        )
    )
    return staged.groupBy("member_id").agg(
        best.alias("_row"), F.max(has_member_month(as_of)).alias("_has_months")
    ).select("member_id", "_has_months", *[F.col(f"_row.{c}") for c in payload])


def member_roster(staged_with_load: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """One current row per member with age bucket, status and quality flags.

    ``staged_with_load`` is the staging output carrying ``loaded_at``.  Age
    is counted only for members that have member-month rows (as the
    member-month model defines them); others fall into the last bucket.
    """
    current = latest_row_per_member(staged_with_load, as_of)
    age = F.when(F.col("_has_months"), whole_years("date_of_birth", as_of))
    return roster_fields(current, as_of, age)


def member_attributes(staged_with_load: DataFrame, as_of: date, columns: list[str]) -> DataFrame:
    """Selected staged columns of each member's current roster row."""
    return latest_row_per_member(staged_with_load, as_of, columns).select("member_id", *columns)


def clean_zip(c: Column) -> Column:
    """Whole-number zip text written with at least 5 digits, else ''."""
    t = F.trim(c)
    digits = F.regexp_replace(t, r"^0+", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    padded = F.when(F.length(digits) < 5, F.lpad(digits, 5, "0")).otherwise(digits)
    return F.when(t.rlike(r"^[0-9]+$"), padded).otherwise(F.lit(""))


def _first_in_file_order(raw: DataFrame) -> DataFrame:
    """First row of each mem_id by (loaded_at, source_file, line_no)."""
    others = [c for c in raw.columns if c not in ("mem_id", "loaded_at", "source_file", "line_no")]
    first = F.min(
        F.struct(
            F.col("loaded_at"), F.col("source_file"), F.col("line_no"),
            *[F.col(c) for c in others],
        )
    )
    return raw.groupBy("mem_id").agg(first.alias("_r")).select(
        "mem_id",
        *[F.col(f"_r.{c}").alias(c) for c in ["loaded_at", "source_file", "line_no"] + others],
    )


def _still_active(as_of: date) -> Column:
    term = F.col("termination_date")
    parsed = parse_iso_date(term)
    return (term == "Active") | parsed.isNull() | (parsed >= F.lit(as_of))


def clean_roster(raw: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Clean active roster: padded zips, first row per member id in file
    order, active coverage only, date of birth present."""
    step1 = raw.withColumn("zip_code", clean_zip(F.col("zip_code")))
    step2 = _first_in_file_order(step1)
    step3 = step2.filter(_still_active(as_of))
    step4 = step3.filter(~is_blank("dob"))
    return step4.select(*ELIGIBILITY_FIELDS, "source_file", "line_no")


def clean_roster_step_counts(raw: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Rows left after each clean-roster step, computed in one pass."""
    total = raw.agg(F.count(F.lit(1)).alias("n"))
    firsts = _first_in_file_order(raw).agg(
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(_still_active(as_of)).alias("active"),
        F.count_if(_still_active(as_of) & ~is_blank("dob")).alias("with_dob"),
    )
    both = total.crossJoin(firsts)

    def step(n: int, name: str, column: str) -> Column:
        return F.struct(
            F.lit(n).alias("step"), F.lit(name).alias("name"), F.col(column).alias("rows")
        )

    return both.select(
        F.explode(
            F.array(
                step(1, "zip_padded", "n"),
                step(2, "first_per_member", "deduped"),
                step(3, "active_only", "active"),
                step(4, "dob_present", "with_dob"),
            )
        ).alias("s")
    ).select("s.*")


def coverage_segments(staged: DataFrame) -> DataFrame:
    """Distinct coverage segments with a start and a non-negative length."""
    eff = F.col("coverage_effective_date")
    term = F.col("coverage_termination_date")
    return (
        staged.filter(eff.isNotNull() & (term.isNull() | (term >= eff)))
        .select("member_id", eff.alias("seg_start"), term.alias("seg_end"))
        .distinct()
    )


def enrollment_spans(staged: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Merge overlapping or touching coverage segments into spans.

    Gaps-and-islands: a segment opens a new span when it starts more than
    one day after the latest end seen so far for the member (open segments
    count as ending never).
    """
    open_end = F.lit("9999-12-31").cast("date")
    segs = coverage_segments(staged).withColumn(
        "_end", F.coalesce(F.col("seg_end"), open_end)
    )
    w = Window.partitionBy("member_id").orderBy("seg_start", "_end")
    prev_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_span = prev_end.isNull() | (F.col("seg_start") > F.date_add(prev_end, 1))
    islands = segs.withColumn("_new", new_span.cast("int")).withColumn(
        "_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = islands.groupBy("member_id", "_span").agg(
        F.min("seg_start").alias("span_start"),
        F.max("_end").alias("_max_end"),
        F.bool_or(F.col("seg_end").isNull()).alias("_open"),
        F.count(F.lit(1)).alias("coverage_segments"),
    )
    span_end = F.when(~F.col("_open"), F.col("_max_end"))
    return spans.select(
        "member_id",
        "span_start",
        span_end.alias("span_end"),
        "coverage_segments",
        F.datediff(F.coalesce(span_end, F.lit(as_of)), F.col("span_start")).alias(
            "days_enrolled"
        ),
        F.when(span_end < F.lit(as_of), "Terminated").otherwise("Active").alias("status"),
    )


def enrollment_chains(
    staged: DataFrame, as_of: date = REPORT_DATE, max_depth: int = 10
) -> DataFrame:
    """The literal recursive chain report, summarised per member and plan.

    Start from every coverage row with an end date, numbered per member by
    effective date; repeatedly step to any row of the same member whose
    effective date is after the current row's end date, while the step
    number is below ``max_depth``.  Every reached row counts, so members
    with many rows are counted once per path.  Instead of materialising
    every path, equal rows are collapsed with a multiplicity, and running
    sums over dates tell how many paths reach a row.  So each level takes
    time in proportion to the coverage rows.
    """
    rows = staged.select(
        F.col("member_id").alias("mem_id"),
        F.col("coverage_effective_date").alias("effective_date"),
        F.col("coverage_termination_date").alias("termination_date"),
        "plan_type",
        "source_file",
        "line_no",
    )
    # rows are numbered by effective date; equal dates are put in a fixed
    # order (end date, plan, file, line) so the depth limit is repeatable
    w = Window.partitionBy("mem_id").orderBy(
        F.col("effective_date").asc_nulls_last(),
        F.col("termination_date").asc_nulls_last(),
        F.col("plan_type").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("line_no").asc_nulls_last(),
    )
    keys = ["mem_id", "effective_date", "termination_date", "plan_type", "rn"]
    level = (
        rows.filter(F.col("termination_date").isNotNull())
        .withColumn("rn", F.row_number().over(w))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    # each level is checkpointed to the shared checkpoint folder: the loop
    # stops at the first empty level and later levels do not re-plan the
    # earlier ones
    checkpoint_root(staged.sparkSession)
    level = level.checkpoint()
    levels = [level]
    steps = [f"from_{k}" for k in range(1, max_depth)]
    known = F.col("mem_id").isNotNull()
    targets = rows.filter(known & F.col("effective_date").isNotNull()).groupBy("mem_id", "effective_date", "termination_date", "plan_type").agg(F.count("*").alias("n"))
    targets = targets.withColumn("day", F.unix_date("effective_date"))
    # what ended before a day: a running sum, so rows of a member never meet in pairs
    ended_before = Window.partitionBy("mem_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    for _ in range(max_depth - 1):
        if level.isEmpty():
            break
        ended = level.filter(known & F.col("termination_date").isNotNull() & (F.col("rn") < max_depth))
        ended = ended.groupBy("mem_id", F.unix_date("termination_date").alias("day")).agg(
            *(F.sum(F.when(F.col("rn") == k, F.col("mult"))).alias(step) for k, step in enumerate(steps, 1))
        )
        dated = targets.unionByName(ended, allowMissingColumns=True)
        reached = dated.select(*targets.columns, *(F.sum(step).over(ended_before).alias(step) for step in steps)).filter("n is not null")
        next_steps = F.array(*(F.struct(F.lit(k + 1).alias("rn"), (F.col(step) * F.col("n")).alias("mult")) for k, step in enumerate(steps, 1)))
        level = reached.select(*keys[:-1], F.inline(next_steps)).filter("mult is not null").checkpoint()
        levels.append(level)
    chain = levels[0]
    for more in levels[1:]:
        chain = chain.unionByName(more)
    spans = chain.groupBy("mem_id", "plan_type").agg(
        F.min("effective_date").alias("span_start"),
        F.max("termination_date").alias("span_end"),
        F.sum("mult").cast("bigint").alias("coverage_segments"),
    )
    end = F.col("span_end")
    return spans.select(
        "mem_id",
        "span_start",
        "span_end",
        "plan_type",
        "coverage_segments",
        F.datediff(F.coalesce(end, F.lit(as_of)), F.col("span_start")).alias(
            "days_enrolled"
        ),
        F.when(end.isNull(), "Active")
        .when(end < F.lit(as_of), "Terminated")
        .otherwise("Active")
        .alias("status"),
    )


def continuous_enrollment(
    spans: DataFrame, year: int, max_gaps: int = 1, max_gap_days: int = 45
) -> DataFrame:
    """Continuous enrollment over a measurement year, from enrollment spans.

    Spans are clipped to the year; the uncovered stretches before the first
    span, between spans and after the last span are the gaps.  A member is
    continuously enrolled with at most ``max_gaps`` gaps, none longer than
    ``max_gap_days`` days.  One row per member with coverage in the year;
    the window runs per member over that member's few spans.
    """
    first, last = date(year, 1, 1), date(year, 12, 31)
    end = F.coalesce(F.col("span_end"), F.lit(last))
    clipped = spans.filter((F.col("span_start") <= F.lit(last)) & (end >= F.lit(first))).select(
        "member_id",
        F.greatest(F.col("span_start"), F.lit(first)).alias("s"),
        F.least(end, F.lit(last)).alias("e"),
    )
    w = Window.partitionBy("member_id").orderBy("s")
    prev_end = F.lag("e").over(w)
    gaps = clipped.withColumn(
        "gap_before",
        F.when(prev_end.isNull(), F.datediff(F.col("s"), F.lit(first))).otherwise(
            F.datediff(F.col("s"), prev_end) - 1
        ),
    )
    per_member = gaps.groupBy("member_id").agg(
        F.sum(F.datediff("e", "s") + 1).alias("enrolled_days"),
        F.collect_list(F.when(F.col("gap_before") > 0, F.col("gap_before"))).alias("_g"),
        F.max("e").alias("_last"),
    )
    tail_gap = F.datediff(F.lit(last), F.col("_last"))
    all_gaps = F.when(tail_gap > 0, F.concat("_g", F.array(tail_gap))).otherwise(F.col("_g"))
    out = per_member.select(
        "member_id",
        F.lit(year).alias("measurement_year"),
        F.col("enrolled_days").cast("int").alias("enrolled_days"),
        F.size(all_gaps).alias("gap_count"),
        F.coalesce(F.array_max(all_gaps), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    return out.withColumn(
        "continuously_enrolled",
        (F.col("gap_count") <= max_gaps) & (F.col("longest_gap_days") <= max_gap_days),
    )
