"""Jobs that keep eligibility tables between runs: contract load, file intake, roster history.

Each job takes the folder of its stored table.  A run writes its output to
a new folder there and then adds it to the table's log, so a run that fails
leaves the table as it was and can be repeated.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.refdata import REPORT_DATE
from carelens.operators import identity, intake, quality
from carelens.operators.eligibility import stage_members
from carelens.plans.common import staged, table
from carelens.plans.storage import append_log, current_version, publish_version, read_log
from carelens.session import run_folder
from carelens.sources.sinks import write_table


def _new_run(store: str) -> str:
    return f"{store}/load-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def contract_runs(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Rows that all contract loads so far wrote to ``files``, ``accepted``, ``quarantined`` or ``held_files``."""
    return spark.read.parquet(*[f"{run['path']}/{name}" for run in read_log(spark, f"{store}/_loads")])


def load_under_contract(spark: SparkSession, raw: DataFrame, store: str, as_of: date = REPORT_DATE) -> None:
    """Load the files of ``raw`` that ``store`` does not hold yet, as the data contract says.

    Files with a fatal error are held as a whole and listed with the fatal
    rules.  Of the others, good rows are accepted and typed, and broken
    ones quarantined with their failed rules.  The stored roster keeps each
    member's row of the latest load day.  Without new files nothing changes.
    """
    runs = read_log(spark, f"{store}/_loads")
    if runs:
        raw = raw.join(contract_runs(spark, store, "files").select("source_file"), "source_file", "left_anti")
    if raw.isEmpty():
        return
    out = _new_run(store)
    checked = _write(quality.contract_gate(raw, as_of), f"{out}/checked")
    files = _write(
        checked.groupBy("source_file").agg(
            F.to_date(F.max("loaded_at")).alias("load_date"),
            F.bool_or("file_fatal").alias("held"),
            F.count("*").alias("rows_in"),
            F.count_if(F.col("gate") == "good").alias("good"),
        ),
        f"{out}/files",
    )
    rules = F.array_sort(F.array_intersect(F.array_distinct(F.flatten(F.collect_set("failed"))), F.array(*map(F.lit, quality.FATAL_RULES))))
    write_table(checked.filter("file_fatal").groupBy("source_file").agg(rules.alias("fatal_rules")), f"{out}/held_files")
    dated = checked.filter("not file_fatal").join(files.select("source_file", "load_date"), "source_file")
    write_table(dated.filter("gate <> 'good'"), f"{out}/quarantined")
    accepted = _write(stage_members(dated.filter("gate = 'good'"), keep=("loaded_at", "load_date")), f"{out}/accepted")
    members = accepted if not runs else accepted.unionByName(spark.read.parquet(f"{runs[-1]['path']}/roster"))
    order = ["load_date", "coverage_effective_date", "loaded_at", "line_no", "source_file"]
    rest = [c for c in accepted.columns if c not in ["member_id", *order]]
    latest = members.groupBy("member_id").agg(F.max(F.struct(*order, *rest)).alias("row")).select("member_id", "row.*")
    write_table(latest.select(accepted.columns), f"{out}/roster")
    append_log(spark, f"{store}/_loads", path=out)


def contract_load_report(spark: SparkSession, store: str) -> DataFrame:
    """Files, rows and members per load day of a store that ``load_under_contract`` keeps."""
    rows, good, held = F.col("rows_in"), F.col("good"), F.col("held")
    zero = F.lit(0).cast("long")
    days = contract_runs(spark, store, "files").groupBy("load_date").agg(
        F.count("*").alias("files"),
        F.count_if("held").alias("files_held"),
        F.sum("rows_in").alias("rows_in"),
        F.sum(F.when(held, zero).otherwise(good)).alias("accepted"),
        F.sum(F.when(held, zero).otherwise(rows - good)).alias("quarantined"),
        F.sum(F.when(held, rows).otherwise(zero)).alias("held"),
    )
    seen = contract_runs(spark, store, "accepted").select("load_date", "member_id").distinct()
    members = seen.groupBy("load_date").agg(F.count("*").alias("members"))
    added = seen.groupBy("member_id").agg(F.min("load_date").alias("load_date")).groupBy("load_date").agg(F.count("*").alias("members_added"))
    report = days.join(members, "load_date", "left").join(added, "load_date", "left").fillna(0, ["members", "members_added"])
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per load day
    return report.select(
        *days.columns,
        "members_added",
        (F.col("members") - F.col("members_added")).alias("members_again"),
        F.sum("members_added").over(so_far).alias("roster_members"),
    )


def eligibility_contract_load(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Load all delivered eligibility rows under the contract into a new store; report each load day."""
    store = run_folder(spark, "contract-load")
    load_under_contract(spark, table(spark, data_dir, "eligibility_raw"), store, as_of)
    return contract_load_report(spark, store)


def eligibility_contract_scorecard(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Contract checks per delivered file; the scores and the list of breaches are written as tables."""
    out = run_folder(spark, "contract-scorecard")
    scores = quality.contract_scorecard(quality.contract_gate(table(spark, data_dir, "eligibility_raw"), as_of))
    scores = _write(scores, f"{out}/scorecard")
    write_table(quality.contract_breaches(scores), f"{out}/breaches")
    return scores


def take_in_deliveries(deliveries: DataFrame, store: str) -> str:
    """Load delivered CSV files as the new raw table; return the run's folder.

    It holds ``eligibility_raw``, the ``rejected`` lines and a ``status`` row
    per expected file.  A bad file does not stop the others.
    """
    out = _new_run(store)
    lines = _write(intake.delivered_lines(deliveries), f"{out}/lines")
    write_table(intake.eligibility_rows(lines), f"{out}/eligibility_raw")
    write_table(lines.filter("not complete").select("source_file", "line_no", "line"), f"{out}/rejected")
    write_table(intake.delivery_status(deliveries, lines), f"{out}/status")
    append_log(deliveries.sparkSession, f"{store}/_loads", path=out)
    return out


def eligibility_delivery_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw eligibility rows of all delivered CSV files, whatever their column layout."""
    out = take_in_deliveries(table(spark, data_dir, "eligibility_deliveries"), run_folder(spark, "delivery-intake"))
    return spark.read.parquet(f"{out}/eligibility_raw")


def extend_roster_history(spark: SparkSession, staged_with_load: DataFrame, store: str) -> DataFrame:
    """Add new rows of the last stored load day and of later days to the roster history in ``store``; return the history."""
    path = current_version(spark, store)
    stored = spark.read.parquet(path) if path else None
    day = F.to_date("loaded_at")
    if stored is not None:
        last = stored.agg(F.max("loaded_through")).first()[0]
        if last is not None:
            staged_with_load = staged_with_load.filter(day >= F.lit(last))
    if stored is None or identity.has_news(staged_with_load, stored):
        through = staged_with_load.agg(F.max(day)).first()[0]
        versions = identity.roster_versions(staged_with_load, stored)
        path = publish_version(versions.withColumn("loaded_through", F.lit(through).cast("date")), store)
    return spark.read.parquet(path).select(identity.HISTORY_COLUMNS)


def member_roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of each member, from which load day to which, and what changed."""
    return extend_roster_history(spark, staged(spark, data_dir, keep=("loaded_at",)), run_folder(spark, "roster-history"))
