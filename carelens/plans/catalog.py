"""Tables in the session's catalog: published models and the store partitioned by day.

All tables are external.  A run writes new files and then points the table
to them, so readers see either the old or the new rows, and no run deletes
files.  Folders that no table points to any more are left to the owner of
the storage.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.dates import add_months
from carelens.functions.refdata import REPORT_DATE
from carelens.operators import eligibility as elig
from carelens.operators import omop
from carelens.operators.eligibility import STAGED_COLUMNS
from carelens.plans.common import roster, staged, table

DAY = "coverage_effective_date"


def _new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files of the table ``name``, whose schema is created if it is missing."""
    schema, short = name.split(".")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    return f"{spark.catalog.getDatabase(schema).locationUri}/{short}/{uuid.uuid4().hex[:12]}"


def _drop_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is no external table")
        spark.sql(f"DROP TABLE {name}")


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and make it the content of the table ``schema.name``; return the table."""
    spark = df.sparkSession
    path = _new_folder(spark, name)
    df.write.parquet(path)
    types = [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(name) and types == [(f.name, f.dataType) for f in spark.table(name).schema]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        _drop_external(spark, name)
        spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


def data_dictionary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Columns of published tables with their type, the table's rows and those where the column is filled."""
    parts = []
    for name in names:
        rows = spark.table(name)
        schema, short = name.split(".")
        counts = rows.agg(F.count("*").alias("row_count"), *(F.count(F.col(f"`{c}`")).alias(f"filled {c}") for c in rows.columns))
        columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"`filled {c}`").alias("filled")) for c, t in rows.dtypes))
        listed = counts.select("row_count", F.inline(columns))
        parts.append(listed.select(F.lit(schema).alias("schema_name"), F.lit(short).alias("table_name"), "column_name", "data_type", "row_count", "filled"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def published_models(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Publish every model in its schema; return a data dictionary read back from the tables.

    Models that build on others read these by their published names.
    """
    models = {
        "staging.stg_eligibility_members": lambda: staged(spark, data_dir),
        "intermediate.int_member_months": lambda: elig.member_months(spark.table("staging.stg_eligibility_members"), as_of),
        "marts.mart_member_roster": lambda: roster(spark, data_dir, as_of),
        "omop.person": lambda: omop.person(table(spark, data_dir, "patients")),
        "omop.condition_occurrence": lambda: omop.condition_occurrence(table(spark, data_dir, "conditions")),
        "omop.visit_occurrence": lambda: omop.visit_occurrence(table(spark, data_dir, "encounters")),
        "marts.mart_condition_prevalence": lambda: omop.condition_prevalence(spark.table("omop.condition_occurrence"), spark.table("omop.person")),
        "omop_vocab.icd10_codes": lambda: omop.load_code_seed(table(spark, data_dir, "code_seed_lines")).filter("status <> 'rejected'").drop("line_no", "status"),
    }
    for name, build in models.items():
        publish(build(), name)
    return data_dictionary(spark, list(models))


def _write_days(rows: DataFrame, path: str, rows_per_file: int) -> None:
    """Write ``rows`` with a folder per day, clustered by state, plan type and metal level.

    A day is spread over ``ceil(rows / rows_per_file)`` files, so a quiet day
    is one file and a busy one no single task's work.
    """
    # one row per day: bounded by the retention window, so it is broadcast
    days = rows.groupBy(F.col(DAY).alias("day")).agg(F.greatest(F.lit(1), F.ceil(F.count("*") / rows_per_file)).alias("files"))
    # a given number keeps small days apart: one task would write all their files in turn
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64("source_file", "line_no"), F.col("files")).alias("spread")
    laid_out = rows.join(F.broadcast(days), F.col(DAY).eqNullSafe(F.col("day"))).select(*rows.columns, spread)
    laid_out = laid_out.repartition(tasks, DAY, "spread").sortWithinPartitions(DAY, "state", "plan_type", "metal_level")
    laid_out.drop("spread").write.partitionBy(DAY).parquet(path)


def stored_days(spark: SparkSession, name: str) -> list[date]:
    """Days that the table has a partition for, without the one of rows that lack a date."""
    values = (r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    return sorted(date.fromisoformat(v) for v in values if v[0].isdigit())


def _folder_of(spark: SparkSession, name: str, day: date) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION ({DAY} = DATE'{day}')").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def store_partitioned(
    staged_rows: DataFrame, name: str, as_of: date, full_refresh: bool, lookback_days: int = 90, retention_months: int = 84, rows_per_file: int = 1_000_000
) -> list[str]:
    """Keep staged eligibility in the table ``name``, partitioned by effective date.

    A full refresh replaces the whole table.  Another run replaces the days
    in the ``lookback_days`` up to ``as_of``, also those that have no rows any
    more, and touches no other day's files.  Every run drops days older than
    ``retention_months``.  ``written_by`` tells which kind of run wrote a row.
    Returns the folders of replaced and expired days, for removal from storage.
    """
    spark, day = staged_rows.sparkSession, F.col(DAY)
    oldest = add_months(as_of, -retention_months)
    columns = [c for c in staged_rows.columns if c != DAY]
    kept = staged_rows.filter(day.isNull() | (day >= F.lit(oldest))).select(*columns, F.lit("refresh" if full_refresh else "lookback").alias("written_by"), DAY)
    path = _new_folder(spark, name)
    if full_refresh:
        _write_days(kept, path, rows_per_file)
        _drop_external(spark, name)
        fields = ", ".join(f"`{c}` {t}" for c, t in kept.dtypes)
        spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY ({DAY}) LOCATION '{path}'")
        spark.catalog.recoverPartitions(name)
        return []
    first = F.date_sub(F.lit(as_of), lookback_days)
    window = kept.filter(day.between(first, F.lit(as_of)))
    _write_days(window, path, rows_per_file)
    start = spark.range(1).select(first).first()[0]
    gone = [d for d in stored_days(spark, name) if start <= d <= as_of or d < oldest]
    folders = [_folder_of(spark, name, d) for d in gone]
    written = [r[0] for r in window.select(DAY).distinct().orderBy(DAY).collect()]  # at most one row per day of the window
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION ({DAY} = DATE'{d}')" for d in gone))
    if written:
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION ({DAY} = DATE'{d}') LOCATION '{path}/{DAY}={d}'" for d in written))
    spark.catalog.refreshTable(name)
    return folders


def eligibility_partitioned_store(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, name: str = "staging.eligibility_by_day") -> DataFrame:
    """The stored eligibility table after a full refresh."""
    store_partitioned(staged(spark, data_dir), name, as_of, full_refresh=True)
    return spark.table(name).select(STAGED_COLUMNS)


def eligibility_lookback_run(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, refreshed: date = date(2026, 3, 1), name: str = "staging.eligibility_with_lookback"
) -> DataFrame:
    """The stored eligibility table after a full refresh and one daily run.

    The refresh holds what was loaded before ``refreshed``.  The daily run at
    ``as_of`` replaces the last 90 days of effective dates by current rows.
    Folders that the table no longer uses are listed in ``unused_folders``.
    """
    rows = staged(spark, data_dir, keep=("loaded_at",))
    store_partitioned(rows.filter(F.col("loaded_at") < F.lit(refreshed)).select(STAGED_COLUMNS), name, refreshed, full_refresh=True)
    folders = store_partitioned(rows.select(STAGED_COLUMNS), name, as_of, full_refresh=False)
    publish(spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1), f"{name}_unused_folders")
    return spark.table(name).select(*STAGED_COLUMNS, "written_by")
