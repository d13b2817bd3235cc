"""Data-quality rules over eligibility data: expectation suites, the data
contract's row gate, declared model tests and the QA findings summary.

Rules are plain data.  Row-level rules of one table are evaluated together
in a single aggregation (one ``sum(when(...))`` per rule); only uniqueness
and referential rules need their own shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.dates import fractional_age, parse_iso_date, whole_years
from carelens.functions.money import ratio
from carelens.functions.refdata import (
    AGE_BUCKETS,
    COMPLETENESS_RULES,
    COVERAGE_TIERS,
    EMAIL_PATTERN,
    ENROLLMENT_STATUSES,
    METAL_LEVELS,
    PHONE_PATTERN,
    PLAN_TYPES,
    RELATIONSHIPS,
    REPORT_DATE,
    US_STATES,
    US_STATES_AND_DC,
    ZIP5_PATTERN,
    ZIP_PLUS4_PATTERN,
)
from carelens.functions.text import is_blank


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Expectation suites
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Expectation:
    suite: str
    rule: str
    column: str
    threshold: float = 1.0
    values: tuple[str, ...] = ()
    pattern: str | None = None
    low: object = None
    high: object = None


def eligibility_expectations() -> list[Expectation]:
    """The demographics and coverage suites over raw eligibility rows."""
    demo, cov = "demographics", "coverage"
    return [
        Expectation(demo, "unique", "mem_id"),
        Expectation(demo, "not_null", "mem_id"),
        Expectation(demo, "not_null", "first_name"),
        Expectation(demo, "not_null", "last_name"),
        Expectation(demo, "not_null", "dob"),
        Expectation(demo, "length_between", "dob", low=8, high=10),
        Expectation(demo, "match_regex", "email", 0.95, pattern=EMAIL_PATTERN),
        Expectation(demo, "match_regex", "phone", 0.90, pattern=PHONE_PATTERN),
        Expectation(demo, "match_regex", "zip_code", 0.99, pattern=ZIP5_PATTERN),
        Expectation(demo, "in_set", "state", values=tuple(US_STATES)),
        Expectation(cov, "not_null", "effective_date"),
        Expectation(cov, "of_type_date", "effective_date"),
        Expectation(cov, "between", "effective_date", low=date(2000, 1, 1), high=date(2030, 12, 31)),
        Expectation(cov, "in_set", "plan_type", 0.99, values=tuple(PLAN_TYPES)),
        Expectation(cov, "in_set", "metal_level", 0.98, values=tuple(METAL_LEVELS)),
        Expectation(cov, "in_set", "covered_relation", values=tuple(RELATIONSHIPS)),
        Expectation(cov, "not_null", "termination_date", 0.95),
    ]


def _breaks(e: Expectation, v: Column) -> Column:
    """True when the (non-null) value ``v`` breaks a row-level expectation."""
    if e.rule == "length_between":
        return ~F.length(v).between(e.low, e.high)
    if e.rule == "match_regex":
        return ~v.rlike(e.pattern)
    if e.rule == "in_set":
        return ~v.isin(list(e.values))
    if e.rule == "of_type_date":
        return parse_iso_date(v).isNull()
    if e.rule == "between":
        d = parse_iso_date(v)
        return d.isNull() | (d < F.lit(e.low)) | (d > F.lit(e.high))
    raise ValueError(e.rule)


def run_expectations(rows: DataFrame, expectations: list[Expectation], by: tuple[str, ...] = ()) -> DataFrame:
    """One result row per expectation, and per group if ``by`` names columns; '' counts as null.

    total = rows; evaluated = non-null values (all rows for not_null);
    failed = evaluated values breaking the rule; pct_ok and success against
    the rule's threshold ("mostly").
    """
    cols = sorted({e.column for e in expectations})
    clean = rows.select(*by, *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, e in enumerate(expectations):
        v = F.col(e.column)
        if e.rule == "not_null":
            aggs += [F.count(F.lit(1)).alias(f"_e{i}"), F.count_if(v.isNull()).alias(f"_f{i}")]
        elif e.rule == "unique":
            aggs += [F.count(v).alias(f"_e{i}"), F.lit(0).cast("bigint").alias(f"_f{i}")]
        else:
            aggs += [F.count(v).alias(f"_e{i}"), F.count_if(v.isNotNull() & _breaks(e, v)).alias(f"_f{i}")]
    counts = clean.groupBy(*by).agg(*aggs)
    # uniqueness: rows whose non-null value appears on another row
    for i, e in enumerate(expectations):
        if e.rule == "unique":
            repeated = (
                clean.filter(F.col(e.column).isNotNull())
                .groupBy(*by, e.column)
                .agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .groupBy(*by)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(f"_u{i}"))
            )
            joined = counts.join(repeated, list(by), "left") if by else counts.crossJoin(repeated)
            counts = joined.withColumn(f"_f{i}", F.coalesce(f"_u{i}", F.lit(0))).drop(f"_u{i}")
    items = [
        F.struct(
            F.lit(e.suite).alias("suite"),
            F.lit(e.rule).alias("rule"),
            F.lit(e.column).alias("column_name"),
            F.col("_total").alias("total"),
            F.col(f"_e{i}").alias("evaluated"),
            F.col(f"_f{i}").alias("failed"),
            F.lit(float(e.threshold)).alias("threshold"),
        )
        for i, e in enumerate(expectations)
    ]
    out = counts.select(*by, F.explode(F.array(*items)).alias("r")).select(*by, "r.*")
    pct = F.when(
        F.col("evaluated") > 0,
        (F.col("evaluated") - F.col("failed")) * 100.0 / F.col("evaluated"),
    )
    return out.select(
        *by,
        "suite",
        "rule",
        "column_name",
        F.col("total").cast("bigint").alias("total"),
        F.col("evaluated").cast("bigint").alias("evaluated"),
        F.col("failed").cast("bigint").alias("failed"),
        pct.alias("pct_ok"),
        "threshold",
        F.coalesce(pct >= F.col("threshold") * 100, F.lit(True)).alias("success"),
    )


def expectation_summary(results: DataFrame, max_listed: int = 5) -> DataFrame:
    """One summary record: rules run, passed, failed, overall success and up
    to ``max_listed`` failing rules."""
    failing = F.filter(
        F.sort_array(
            F.collect_list(
                F.when(~F.col("success"), F.concat_ws(":", "suite", "rule", "column_name"))
            )
        ),
        lambda x: x.isNotNull(),
    )
    return results.agg(
        F.count(F.lit(1)).alias("rules_run"),
        F.count_if("success").alias("rules_passed"),
        F.count_if(~F.col("success")).alias("rules_failed"),
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.slice(failing, 1, max_listed).alias("failing_rules"),
    )


def file_checkpoints(results: DataFrame) -> DataFrame:
    """One summary record per file from ``run_expectations`` by ``source_file``."""
    ok, suite = F.col("success"), F.col("suite")
    record = results.groupBy("source_file").agg(
        F.max("total").alias("record_count"),
        F.count("*").cast("int").alias("expectations"),
        F.count_if(~ok).cast("int").alias("expectations_failed"),
        F.bool_and(ok | (suite != "demographics")).alias("demographics_passed"),
        F.bool_and(ok | (suite != "coverage")).alias("coverage_passed"),
        F.bool_and(ok).alias("overall_passed"),
        F.array_sort(F.collect_set(F.when(~ok, F.col("column_name")))).alias("failed_columns"),
    )
    return record


def first_failed_rules(results: DataFrame, by: tuple[str, ...] = (), most: int = 5) -> DataFrame:
    """Up to ``most`` failed rules of each suite, as ``rule:column``."""
    rules = F.array_sort(F.collect_list(F.concat_ws(":", "rule", "column_name")))  # one entry per declared rule
    return results.filter("not success").groupBy(*by, "suite").agg(F.slice(rules, 1, most).alias("failed_rules"))


# ---------------------------------------------------------------------------
# Contract row gate
# ---------------------------------------------------------------------------

FATAL_RULES = ("mem_id_missing", "mem_id_duplicate")
#: All row rules of the contract.
CONTRACT_ROW_RULES = (
    "child_age", "dob_invalid", "effective_invalid", "mem_id_duplicate", "mem_id_missing",
    "subscriber_missing", "termination_invalid", "value_set", "zip_format",
)
#: Columns that the contract wants filled.
CONTRACT_FILLED = (
    "mem_id", "dob", "email", "phone", "zip_code", "first_name", "last_name", "state", "effective_date",
    "termination_date", "covered_relation", "plan_type", "metal_level", "coverage_tier", "monthly_premium",
)


def contract_gate(raw: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Check each raw row against the contract's row rules.

    ``failed`` lists broken rules (sorted); ``warnings`` the plan/metal
    alignment warning; ``gate`` is 'quarantine' when any rule broke;
    ``file_fatal`` marks every row of a file in which a fatal rule broke.
    Duplicate detection groups by (file, trimmed id) and joins the counts
    back, so a large file does not become a single window partition.
    """
    tid = F.trim(F.col("mem_id"))
    dup_keys = (
        raw.filter(F.col("mem_id").isNotNull())
        .groupBy(F.col("source_file").alias("_sf"), tid.alias("_tid"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    rows = raw.join(
        dup_keys,
        (raw["source_file"] == dup_keys["_sf"]) & (tid == dup_keys["_tid"]),
        "left",
    )
    dob = parse_iso_date("dob")
    eff = parse_iso_date("effective_date")
    term = parse_iso_date("termination_date")
    rel = F.col("covered_relation")
    as_of_c = F.lit(as_of)
    checks = [
        ("child_age", (rel == "Child") & (whole_years(dob, eff) >= 26)),
        ("dob_invalid", dob.isNull() | (dob > as_of_c) | (dob < F.add_months(as_of_c, -120 * 12))),
        ("effective_invalid", eff.isNull() | (eff > as_of_c)),
        ("mem_id_duplicate", F.col("_n").isNotNull()),
        ("mem_id_missing", is_blank("mem_id")),
        ("subscriber_missing", ~F.coalesce(rel == "Self", F.lit(False)) & is_blank("subscriber_id")),
        (
            "termination_invalid",
            ~F.coalesce(F.col("termination_date") == "Active", F.lit(False))
            & ~F.coalesce(term >= eff, F.lit(False)),
        ),
        (
            "value_set",
            ~F.coalesce(
                F.col("state").isin(US_STATES_AND_DC)
                & rel.isin(RELATIONSHIPS)
                & F.col("plan_type").isin(PLAN_TYPES)
                & F.col("metal_level").isin(METAL_LEVELS)
                & F.col("coverage_tier").isin(COVERAGE_TIERS),
                F.lit(False),
            ),
        ),
        ("zip_format", ~F.coalesce(F.col("zip_code").rlike(ZIP_PLUS4_PATTERN), F.lit(False))),
    ]
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    plan, metal = F.col("plan_type"), F.col("metal_level")
    misaligned = (plan.isin("HMO", "EPO") & ~F.coalesce(metal.isin("Silver", "Gold"), F.lit(False))) | (
        (plan == "HDHP") & ~F.coalesce(metal == "Bronze", F.lit(False))
    )
    checked = rows.select(
        *raw.columns,
        failed.alias("failed"),
        F.when(F.coalesce(misaligned, F.lit(False)), F.array(F.lit("plan_metal")))
        .otherwise(F.array().cast("array<string>"))
        .alias("warnings"),
    )
    fatal_row = F.exists("failed", lambda x: x.isin(*FATAL_RULES))
    fatal_files = checked.groupBy(F.col("source_file").alias("_sf")).agg(
        F.max(fatal_row).alias("file_fatal")
    )
    return checked.join(fatal_files, checked["source_file"] == fatal_files["_sf"]).select(
        *raw.columns,
        "failed",
        "warnings",
        F.when(F.size("failed") > 0, "quarantine").otherwise("good").alias("gate"),
        "file_fatal",
    )


def contract_completeness(raw: DataFrame, rules: dict | None = None) -> DataFrame:
    """Share of non-blank values per delivered file and contract column.

    One grouped aggregation per file; each (file, column) row carries the
    contract minimum, whether the rule is fatal and whether it passed.
    """
    rules = rules or COMPLETENESS_RULES
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~is_blank(c)).alias(f"_ok_{c}") for c in rules],
    )
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_ok_{c}").alias("complete_rows"),
            F.lit(minimum).alias("minimum_pct"),
            F.lit(fatal).alias("fatal"),
        )
        for c, (minimum, fatal) in rules.items()
    ]
    long = per_file.select("source_file", "_rows", F.explode(F.array(*items)).alias("r")).select(
        "source_file", "_rows", "r.*"
    )
    pct = F.col("complete_rows") * 100.0 / F.col("_rows")
    return long.select(
        "source_file",
        "column_name",
        F.col("_rows").alias("rows"),
        "complete_rows",
        pct.alias("complete_pct"),
        "minimum_pct",
        "fatal",
        (pct >= F.col("minimum_pct")).alias("passed"),
    )


# ---------------------------------------------------------------------------
# Declared model tests
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class ModelTest:
    model: str
    column: str
    test: str
    values: tuple[str, ...] = ()
    pattern: str | None = None
    expression: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    years: int | None = None
    severity: str = "error"


def eligibility_model_tests() -> list[ModelTest]:
    stg, mm, roster = "stg_eligibility_members", "member_months", "member_roster"
    tests = [
        ModelTest(stg, "member_id", "unique"),
        ModelTest(stg, "member_id", "not_null"),
        ModelTest(stg, "date_of_birth", "not_null"),
        ModelTest(stg, "date_of_birth", "recency", years=120),
    ]
    tests += [
        ModelTest(stg, c, "not_null")
        for c in ["first_name", "last_name", "email", "zip_code", "state",
                  "coverage_effective_date", "plan_type"]
    ]
    tests += [
        ModelTest(stg, "zip_code", "regex", pattern="^[0-9]{5}$"),
        ModelTest(stg, "state", "accepted_values", values=tuple(US_STATES)),
        ModelTest(stg, "plan_type", "accepted_values", values=tuple(PLAN_TYPES)),
        ModelTest(stg, "metal_level", "accepted_values", values=tuple(METAL_LEVELS)),
        ModelTest(stg, "relationship", "accepted_values", values=tuple(RELATIONSHIPS)),
        ModelTest(roster, "member_id", "unique"),
        ModelTest(roster, "member_id", "not_null"),
        ModelTest(roster, "enrollment_status", "accepted_values", values=tuple(ENROLLMENT_STATUSES)),
        ModelTest(roster, "age_bucket", "accepted_values", values=tuple(AGE_BUCKETS)),
        ModelTest(roster, "plan_type", "accepted_values", values=tuple(PLAN_TYPES)),
        ModelTest(roster, "child_overage_flag", "expression", expression="= 0", severity="warn"),
        ModelTest(roster, "missing_zip", "expression", expression="= 0", severity="warn"),
        ModelTest(mm, "member_id", "not_null"),
        ModelTest(mm, "member_id", "relationships", parent=roster, parent_column="member_id"),
    ]
    return tests


def _failing_predicate(t: ModelTest, as_of: date) -> Column:
    c = F.col(t.column)
    if t.test == "not_null":
        return c.isNull()
    if t.test == "accepted_values":
        return c.isNotNull() & ~c.isin(list(t.values))
    if t.test == "regex":
        return c.isNotNull() & ~c.rlike(t.pattern)
    if t.test == "expression":
        return ~F.coalesce(F.expr(f"`{t.column}` {t.expression}"), F.lit(True))
    raise ValueError(t.test)


def failing_rows(models: dict[str, DataFrame], t: ModelTest, as_of: date = REPORT_DATE) -> DataFrame:
    """The rows (or values) that make one test fail, for storing per test."""
    df = models[t.model]
    c = F.col(t.column)
    if t.test == "unique":
        return (
            df.filter(c.isNotNull())
            .groupBy(t.column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1)
        )
    if t.test == "relationships":
        parent = models[t.parent].select(F.col(t.parent_column).alias(t.column)).distinct()
        return df.filter(c.isNotNull()).join(parent, t.column, "left_anti")
    if t.test == "recency":
        return df.agg(F.max(c).alias(f"max_{t.column}")).filter(
            F.col(f"max_{t.column}") < F.add_months(F.lit(as_of), -12 * t.years)
        )
    return df.filter(_failing_predicate(t, as_of))


def all_failing_rows(models: dict[str, DataFrame], tests: list[ModelTest], as_of: date = REPORT_DATE) -> DataFrame:
    """What ``failing_rows`` gives for all tests: ``model``, ``column_name``, ``test`` and the ``row`` as JSON.

    Tests that look at single rows share one scan of their model.
    """
    def named(t: ModelTest) -> list[Column]:
        return [F.lit(t.column).alias("column_name"), F.lit(t.test).alias("test")]

    frames = []
    for model, df in models.items():
        own = [t for t in tests if t.model == model]
        grouped = [t for t in own if t.test in ("unique", "relationships", "recency")]
        frames += [failing_rows(models, t, as_of).select(F.lit(model).alias("model"), *named(t), F.to_json(F.struct("*")).alias("row")) for t in grouped]
        broken = F.array(*(F.when(_failing_predicate(t, as_of), F.struct(*named(t))) for t in own if t not in grouped))
        row = F.struct(*df.columns)
        found = df.select(F.filter(broken, lambda t: t.isNotNull()).alias("tests"), row.alias("row")).filter("size(tests) > 0")
        frames.append(found.select(F.lit(model).alias("model"), F.to_json("row").alias("row"), F.inline("tests")).select("model", "column_name", "test", "row"))
    return _union_all(frames)


def run_model_tests(
    models: dict[str, DataFrame], tests: list[ModelTest], as_of: date = REPORT_DATE
) -> DataFrame:
    """Failures per declared test with severity and pass/fail/warn status."""
    frames = []
    for model, df in models.items():
        mine = [(i, t) for i, t in enumerate(tests) if t.model == model]
        if not mine:
            continue
        aggs = []
        for i, t in mine:
            c = F.col(t.column)
            if t.test == "accepted_values":
                agg = F.count_distinct(F.when(_failing_predicate(t, as_of), c))
            elif t.test == "recency":
                agg = F.when(
                    F.max(c) < F.add_months(F.lit(as_of), -12 * t.years), 1
                ).otherwise(0)
            elif t.test in ("unique", "relationships"):
                continue
            else:
                agg = F.count_if(_failing_predicate(t, as_of))
            aggs.append(agg.cast("bigint").alias(f"_t{i}"))
        if aggs:
            counts = df.agg(*aggs)
            items = [
                F.struct(
                    F.lit(i).alias("_i"), F.col(f"_t{i}").alias("failures")
                )
                for i, t in mine
                if f"_t{i}" in counts.columns
            ]
            frames.append(counts.select(F.explode(F.array(*items)).alias("r")).select("r.*"))
        for i, t in mine:
            if t.test in ("unique", "relationships"):
                frames.append(
                    failing_rows(models, t, as_of).agg(
                        F.lit(i).alias("_i"),
                        F.count(F.lit(1)).cast("bigint").alias("failures"),
                    )
                )
    results = _union_all(frames)
    spec = results.sparkSession.createDataFrame(
        [(i, t.model, t.column, t.test, t.severity) for i, t in enumerate(tests)],
        "_i int, model string, column_name string, test string, severity string",
    )
    return results.join(F.broadcast(spec), "_i").select(
        "model",
        "column_name",
        "test",
        "failures",
        "severity",
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
        .alias("status"),
    )


def failure_report(test_results: DataFrame) -> DataFrame:
    """Tests with failures, ranked largest first, with the overall total.

    The input has one row per declared test, so the ranking window runs
    over a small, fixed-size table.
    """
    failing = test_results.filter(F.col("failures") > 0)
    w = F.row_number().over(
        Window.orderBy(F.col("failures").desc(), "model", "column_name", "test")
    )
    total = failing.agg(F.sum("failures").cast("bigint").alias("total_failures"))
    return failing.crossJoin(total).select(
        w.alias("rank"), "model", "column_name", "test", "failures", "severity", "total_failures"
    )


# ---------------------------------------------------------------------------
# QA findings, profile, load volume
# ---------------------------------------------------------------------------


def zip_lost_zero(zip_code: Column | str = "zip_code") -> Column:
    """Whether a zip has only 1 to 4 digits, so that its leading zeros are gone."""
    z = F.col(zip_code) if isinstance(zip_code, str) else zip_code
    return F.coalesce(z.rlike(r"\A[0-9]{1,4}\z") & ~z.rlike(r"\A0+\z"), F.lit(False))


def qa_findings(raw: DataFrame, clean_rows: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Count each known defect of the raw file and the overall error rate.

    ``clean_rows`` is the clean roster; its size against all rows gives
    the error rate.  Member-id repeats use one grouped count joined back.
    """
    ids = raw.groupBy("mem_id").agg(F.count(F.lit(1)).alias("_n"))
    repeats = ids.filter(F.col("mem_id").isNotNull() & (F.col("_n") > 1)).agg(
        F.count(F.lit(1)).alias("duplicate_ids"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("duplicate_rows"),
    )
    age = fractional_age(parse_iso_date("dob"), as_of)
    term = parse_iso_date("termination_date")
    per_row = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(zip_lost_zero()).alias("zip_leading_zero"),
        F.count_if((F.col("covered_relation") == "Child") & (age > 26)).alias("child_over_26"),
        F.count_if(is_blank("dob")).alias("missing_dob"),
        F.count_if(is_blank("email")).alias("missing_email"),
        F.count_if(is_blank("phone")).alias("missing_phone"),
        F.count_if((F.col("termination_date") == "Active") & (term < F.lit(as_of))).alias(
            "ended_but_active"
        ),
    )
    clean = clean_rows.agg(F.count(F.lit(1)).alias("_clean"))
    both = per_row.crossJoin(repeats).crossJoin(clean)
    issues = [
        "zip_leading_zero", "duplicate_ids", "duplicate_rows", "child_over_26",
        "missing_dob", "missing_email", "missing_phone", "ended_but_active",
    ]
    stacked = both.select(
        "_total",
        "_clean",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("records")) for i in issues])
        ).alias("r"),
    ).select("_total", "_clean", "r.*")
    return stacked.select(
        "issue",
        "records",
        ratio(F.col("records") * 100, F.col("_total"), 1).cast("double").alias("pct_of_rows"),
        ratio((F.col("_total") - F.col("_clean")) * 100, F.col("_total"), 1)
        .cast("double")
        .alias("error_rate_pct"),
    )


def zip_lost_zero_by_state(raw: DataFrame) -> DataFrame:
    """Rows whose zip lost its leading zero, counted per state."""
    return raw.filter(zip_lost_zero()).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows")
    )


def column_profile(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Rows, nulls, empties, distinct values and min/max per text field.

    Fields are unpivoted to (column, value) and grouped by value first, so
    repeated values collapse map-side before the per-column totals.
    """
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in fields])
        ).alias("kv")
    ).select("kv.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    real = F.col("value").isNotNull() & (F.col("value") != "")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty"),
        F.count_if(real).alias("distinct_values"),
        F.min(F.when(real, F.col("value"))).alias("min_value"),
        F.max(F.when(real, F.col("value"))).alias("max_value"),
    )


def load_volume(
    raw: DataFrame,
    min_rows: int = 100,
    max_rows: int = 10_000_000,
    delta_low: float = -10.0,
    delta_high: float = 25.0,
    fresh_hours: float = 24.0,
) -> DataFrame:
    """Rows loaded per day with day-over-day change, volume and freshness.

    Lines are first reduced to one row per load day; the comparison with
    the previous day then runs over that small per-day table.
    """
    days = raw.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("_last")
    )
    w = Window.orderBy("load_date")
    prev_n = F.lag("row_count").over(w)
    prev_t = F.lag("_last").over(w)
    out = days.select("load_date", "row_count", prev_n.alias("prev_row_count"), "_last", prev_t.alias("_prev_last"))
    delta = F.round(
        (F.col("row_count") - F.col("prev_row_count")) * 100.0 / F.col("prev_row_count"), 2
    )
    # wall-clock difference of the load times, whatever the session time zone
    hours = F.timestamp_diff("MICROSECOND", F.col("_prev_last"), F.col("_last")) / 3.6e9
    return out.select(
        "load_date",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("prev_row_count").cast("bigint").alias("prev_row_count"),
        delta.alias("delta_pct"),
        delta.between(delta_low, delta_high).alias("delta_ok"),
        F.col("row_count").between(min_rows, max_rows).alias("count_ok"),
        hours.alias("hours_since_prev"),
        (hours <= fresh_hours).alias("fresh"),
    )


def contract_scorecard(checked: DataFrame) -> DataFrame:
    """Score every delivered file against the contract's minimum shares.

    ``checked`` is the output of ``contract_gate``.  Checks are 'filled'
    columns, 'type' of the text columns (blanks pass) and each row 'rule'.
    All of them are counted in one aggregation per file.
    """
    premium = F.col("monthly_premium").rlike(r"^[+-]?[0-9]{1,8}(\.[0-9]{1,2})?$")
    types = {"dob": parse_iso_date("dob").isNotNull(), "effective_date": parse_iso_date("effective_date").isNotNull(), "monthly_premium": premium}
    checks = [("filled", c, *COMPLETENESS_RULES.get(c, (100.0, False)), ~is_blank(c)) for c in CONTRACT_FILLED]
    checks += [("type", c, 100.0, False, is_blank(c) | ok) for c, ok in types.items()]
    checks += [("rule", r, 100.0, r in FATAL_RULES, ~F.array_contains("failed", r)) for r in CONTRACT_ROW_RULES]
    per_file = checked.groupBy("source_file").agg(
        F.count("*").alias("rows"), *[F.count_if(ok).alias(f"{kind}_{item}") for kind, item, _, _, ok in checks]
    )
    scores = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(item).alias("item"),
            F.col(f"{kind}_{item}").alias("passed"),
            F.lit(minimum).alias("minimum"),
            F.lit(fatal).alias("fatal"),
        )
        for kind, item, minimum, fatal, _ in checks
    ]
    return per_file.select("source_file", "rows", F.inline(F.array(*scores))).select(
        "source_file",
        "kind",
        "item",
        "rows",
        "passed",
        (F.col("passed") / F.col("rows") * 100).alias("pct_ok"),
        "minimum",
        "fatal",
        (F.col("passed") * 100 >= F.col("minimum") * F.col("rows")).alias("met"),
    )


def contract_breaches(scorecard: DataFrame) -> DataFrame:
    """Files that miss a fatal check, with the checks they miss."""
    missed = F.array_sort(F.collect_set(F.concat_ws(" ", "kind", "item")))  # at most one per check
    return scorecard.filter("fatal and not met").groupBy("source_file").agg(missed.alias("breaches"))
