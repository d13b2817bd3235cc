"""Incremental intake of parsed statements into the structured statement
table and the batch status table, each file name processed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import documents as docs
from carelens.sources.tables import PARSED_DOCUMENTS, if_exists
from carelens.streaming.arrived import arrived_files


def _stored(spark: SparkSession, path: str, below_batch: int) -> DataFrame | None:
    df = if_exists(lambda: spark.read.parquet(path))
    return None if df is None else df.filter(F.col("batch_id") < below_batch)


def process_statement_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add the batch's new file names to the status and structured tables.

    Within the batch the earliest delivery of a file name counts; names
    already recorded by earlier batches are ignored.
    """
    spark = batch.sparkSession
    first = batch.groupBy("filename").agg(
        F.min(F.struct("extracted_at", *[c for c in batch.columns if c not in ("filename", "extracted_at")])).alias("r")
    ).select("filename", *[F.col(f"r.{c}").alias(c) for c in batch.columns if c != "filename"])
    seen = _stored(spark, f"{out_dir}/status", batch_id)
    if seen is not None:
        first = first.join(seen.select("filename").distinct(), "filename", "left_anti")
    first = first.select(*batch.columns).persist()
    status = docs.batch_status(first).withColumn("batch_id", F.lit(batch_id))
    status.write.mode("overwrite").parquet(f"{out_dir}/status/batch_id={batch_id}")
    eob = docs.eob_structured(first)
    eob.write.mode("overwrite").parquet(f"{out_dir}/eob_structured/batch_id={batch_id}")
    first.unpersist()


def run_statement_intake(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = 4,
) -> None:
    """Process every parsed-statement file that has arrived in ``source``.

    Runs until the files present at start are consumed, then stops; a later
    call with the same ``checkpoint`` picks up only files that arrived since.
    """
    stream = arrived_files(spark, source, PARSED_DOCUMENTS, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_statement_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def structured_statements(spark: SparkSession, out_dir: str) -> DataFrame:
    """The structured statement table accumulated by the intake."""
    cols = [
        "source_file", "parsed_at", "member_name", "member_id", "claim_number",
        "date_of_service", "provider", "billed_amount", "allowed_amount",
        "plan_paid", "you_owe", "plan_type", "group_number",
    ]
    return spark.read.parquet(f"{out_dir}/eob_structured").select(*cols)
