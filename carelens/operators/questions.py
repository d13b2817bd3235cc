"""The eligibility assistant's fixed questions, each as a DataFrame query
over the as-delivered (all text) eligibility rows, and a guard that runs a
caller's SQL only when it is a single read-only SELECT."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.dates import parse_iso_date, whole_years
from carelens.functions.refdata import ELIGIBILITY_FIELDS, REPORT_DATE
from carelens.functions.text import is_blank_trimmed


def missing_email(raw: DataFrame) -> DataFrame:
    """Rows and distinct member ids whose email is blank."""
    rows = raw.filter(is_blank_trimmed("email"))
    return rows.agg(
        F.count(F.lit(1)).alias("rows_missing"),
        F.count_distinct("mem_id").alias("members_missing"),
    )


def top_state(raw: DataFrame) -> DataFrame:
    """The state (or tied states) with the most distinct member ids."""
    per_state = raw.groupBy("state").agg(F.count_distinct("mem_id").alias("members"))
    best = per_state.agg(F.max("members").alias("_best"))
    return per_state.crossJoin(F.broadcast(best)).filter(
        F.col("members") == F.col("_best")
    ).select("state", "members")


def missing_field_count(fields: list[str] = ELIGIBILITY_FIELDS) -> F.Column:
    return sum(
        (F.when(is_blank_trimmed(c), 1).otherwise(0) for c in fields), F.lit(0)
    ).cast("int")


def most_missing_fields(raw: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` rows with the most blank file fields."""
    return (
        raw.select("mem_id", "source_file", "line_no", missing_field_count().alias("missing_fields"))
        .orderBy(
            F.col("missing_fields").desc(),
            F.col("mem_id").asc_nulls_last(),
            F.col("source_file").asc_nulls_last(),
            F.col("line_no").asc_nulls_last(),
        )
        .limit(top)
    )


def children_over_26(raw: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Rows of children whose whole-year age at ``as_of`` is over 26."""
    dob = parse_iso_date("dob")
    age = whole_years(dob, as_of)
    return raw.filter((F.col("covered_relation") == "Child") & (age > 26)).select(
        "mem_id", "dob", age.alias("age"), "source_file", "line_no"
    )


def lost_zip_zeros(raw: DataFrame, top: int = 20) -> DataFrame:
    """Up to ``top`` (state, zip) examples of zips with 1 to 4 digits."""
    z = F.col("zip_code")
    return (
        raw.filter(z.rlike(r"^[0-9]{1,4}$") & (z.try_cast("int") > 0))
        .select("state", "zip_code")
        .distinct()
        .orderBy(F.col("state").asc_nulls_last(), F.col("zip_code").asc_nulls_last())
        .limit(top)
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Member ids on more than one row, with their row counts."""
    return (
        raw.filter(F.col("mem_id").isNotNull())
        .groupBy("mem_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def plan_breakdown(raw: DataFrame) -> DataFrame:
    """Rows and distinct members per exact plan type text."""
    return raw.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("mem_id").alias("members")
    )


def ny_missing_zip(raw: DataFrame) -> DataFrame:
    """New York rows with a blank zip code."""
    return raw.filter((F.col("state") == "NY") & is_blank_trimmed("zip_code")).select(
        "mem_id", "first_name", "last_name", "source_file", "line_no"
    )


# Statement words that change data or schema; a query containing one is refused.
FORBIDDEN_WORDS = ["DROP", "DELETE", "UPDATE", "INSERT", "ALTER", "TRUNCATE", "CREATE"]


def sql_refusal(sql: str, mode: str = "word") -> str | None:
    """Why ``sql`` may not run, or None when it is a single read-only SELECT.

    ``mode='word'`` matches forbidden words as whole words; ``'literal'``
    refuses any occurrence as a substring (so a column named
    ``updated_at`` is refused too).
    """
    text = sql.strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    if not text.upper().startswith("SELECT"):
        return "Query must be a SELECT statement"
    if ";" in text:
        return "Only a single statement is allowed"
    upper = text.upper()
    for word in FORBIDDEN_WORDS:
        hit = word in upper if mode == "literal" else re.search(rf"\b{word}\b", upper)
        if hit:
            return f"Operation '{word}' is not allowed"
    return None


# Functions that call Java code.
FORBIDDEN_FUNCTIONS = ["java_method", "reflect", "try_reflect"]


def _foreign_access(spark: SparkSession, sql: str, view: str) -> str | None:
    """Why ``sql`` reaches beyond ``view``, judged by its parsed plan, or None."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toString()
    for relation in re.findall(r"UnresolvedRelation \[([^\]]*)\]", plan):
        if relation.lower() != view.lower():
            return f"Only the table '{view}' may be read"
    for function in FORBIDDEN_FUNCTIONS:
        if re.search(rf"\b{function}\b", re.sub("[`\"]", " ", sql), re.IGNORECASE):
            return f"Function '{function}' is not allowed"
    return None


def _error_frame(spark: SparkSession, message: str) -> DataFrame:
    return spark.createDataFrame([(message,)], T.StructType([T.StructField("error", T.StringType())]))


def guarded_readonly_sql(
    spark: SparkSession,
    eligibility: DataFrame,
    sql: str,
    max_rows: int = 20,
    view: str = "eligibility",
    mode: str = "word",
) -> DataFrame:
    """Run ``sql`` over ``eligibility`` (as view ``view``) if it is read-only.

    Fractional columns are rounded to two places and at most ``max_rows``
    rows are returned.  A refused or failing query returns one row with an
    ``error`` column instead of raising.
    """
    text = sql.strip().rstrip(";")
    reason = sql_refusal(sql, mode)
    if reason:
        return _error_frame(spark, reason)
    eligibility.createOrReplaceTempView(view)
    try:
        reason = _foreign_access(spark, text, view)
        if reason:
            return _error_frame(spark, reason)
        result = spark.sql(text)
        cols = []
        for f in result.schema.fields:
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
                c = F.round(c, 2)
            cols.append(c.alias(f.name))
        # At most max_rows rows are fetched, so that errors at run time show here too.
        answer = result.select(*cols).limit(max_rows)
        return spark.createDataFrame(answer.collect(), answer.schema)
    except Exception as exc:  # whatever fails becomes the error row
        return _error_frame(spark, str(exc).splitlines()[0])
