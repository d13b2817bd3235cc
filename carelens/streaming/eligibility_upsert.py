"""Continuous eligibility intake: each arriving file is gated by the data
contract and its good rows are upserted into the roster by member id."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.dates import whole_years
from carelens.functions.refdata import REPORT_DATE
from carelens.operators import eligibility as elig
from carelens.operators.quality import contract_gate
from carelens.sources.tables import ELIGIBILITY_RAW, if_exists
from carelens.streaming.arrived import arrived_files

ORDER_COLS = ["_file_loaded", "_file", "_has_eff", "_eff", "_line"]


def process_eligibility_batch(
    batch: DataFrame, batch_id: int, out_dir: str, as_of: date
) -> None:
    """Gate the batch's files, quarantine bad rows, log the good rows.

    Every delivered file arrives whole inside one batch, so the contract's
    per-file rules see the whole file.  A member's row comes from the
    latest file (latest load time, then file name) and, within it, the
    latest effective date then highest line number.  Each batch writes only
    its own best row per member to ``roster_log/batch_id=N``; the roster
    is the latest row per member over the whole log.  A batch therefore
    costs time in proportion to its own size, replaying it overwrites its
    own log folder, and files arriving out of order give the same roster.
    """
    gated = contract_gate(batch, as_of)
    bad = gated.filter((F.col("gate") == "quarantine") | F.col("file_fatal"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
    good = gated.filter((F.col("gate") == "good") & ~F.col("file_fatal"))
    files = gated.groupBy("source_file").agg(F.max("loaded_at").alias("_file_loaded"))
    staged = elig.stage_members(good.join(files, "source_file"), keep=("_file_loaded",))
    keyed = staged.select(
        "*",
        F.col("source_file").alias("_file"),
        F.col("coverage_effective_date").isNotNull().alias("_has_eff"),
        F.col("coverage_effective_date").alias("_eff"),
        F.col("line_no").alias("_line"),
    )
    payload = [c for c in keyed.columns if c not in ORDER_COLS and c != "member_id"]
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    candidates = keyed.select("member_id", order.alias("_order"), *payload)
    _latest_per_member(candidates, payload).write.mode("overwrite").parquet(
        f"{out_dir}/roster_log/batch_id={batch_id}"
    )


def _latest_per_member(rows: DataFrame, payload: list[str]) -> DataFrame:
    """Each member's row with the greatest order key (map-side combined)."""
    return rows.groupBy("member_id").agg(F.max(F.struct("_order", *payload)).alias("_r")).select(
        "member_id", F.col("_r._order").alias("_order"), *[F.col(f"_r.{c}").alias(c) for c in payload]
    )


def run_eligibility_upsert(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    as_of: date = REPORT_DATE,
    files_per_batch: int | None = 4,
) -> None:
    """Process every eligibility file that has arrived in ``source``."""
    stream = arrived_files(spark, source, ELIGIBILITY_RAW, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, bid: process_eligibility_batch(df, bid, out_dir, as_of)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return if_exists(lambda: spark.read.parquet(path))


def stored_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest stored row per member: the newest snapshot plus later log batches."""
    snapshots = _read_or_none(spark, f"{out_dir}/roster_snapshot")
    log = spark.read.parquet(f"{out_dir}/roster_log")
    parts = []
    through = -1
    if snapshots is not None:
        through = snapshots.agg(F.max("through_batch")).first()[0]
        parts.append(snapshots.filter(F.col("through_batch") == through).drop("through_batch"))
    parts.append(log.filter(F.col("batch_id") > through).drop("batch_id"))
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    payload = [c for c in rows.columns if c not in ("member_id", "_order")]
    return _latest_per_member(rows, payload)


def compact_roster_log(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the log into a snapshot of each member's latest row.

    Later reads start from the newest snapshot and only merge log batches
    written after it; the log itself is left in place.  Returns the last
    batch the snapshot covers.
    """
    last = spark.read.parquet(f"{out_dir}/roster_log").agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    stored_rows(spark, out_dir).write.mode("overwrite").parquet(
        f"{out_dir}/roster_snapshot/through_batch={last}"
    )
    return last


def current_roster(spark: SparkSession, out_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """The upserted roster with the derived roster columns at ``as_of``.

    Age counts only when the stored row has an effective date and its
    coverage has not ended before ``as_of``.
    """
    current = stored_rows(spark, out_dir)
    term = F.col("coverage_termination_date")
    counted = F.col("coverage_effective_date").isNotNull() & (term.isNull() | (term >= F.lit(as_of)))
    age = F.when(counted, whole_years("date_of_birth", as_of))
    return elig.roster_fields(current, as_of, age)
