"""Claims delivered as CSV files: a typed table, the records held back, and a report per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.csv_files import read_fixed_layout
from carelens.sources.sinks import write_table
from carelens.sources.tables import MEDICAL_CLAIMS

CLAIMS_PER_TASK = 1_000_000


def load_claim_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load all claim files below ``folder`` into ``out`` and report what each delivery brought.

    The files are read once.  Good records go to ``accepted=true`` of the
    table ``out``, broken ones with their text to ``accepted=false``.  A
    record without claim id or member id counts as broken too, since no
    other table can be joined to it.

    Returns per delivery: ``files``, ``rows_loaded``, ``records_rejected``,
    ``repeated_claims`` (rows whose claim id the same delivery holds more than
    once, less the first of each), the range of claim dates, and the totals
    ``allowed_amount`` and ``paid_amount`` to compare with the sender's.
    """
    records = read_fixed_layout(spark, folder, MEDICAL_CLAIMS)
    nameless = F.col("claim_id").isNull() | F.col("mem_id").isNull()
    text = F.coalesce("broken", F.when(nameless, F.to_csv(F.struct(*MEDICAL_CLAIMS.names))))
    records = records.withColumn("broken", text).withColumn("accepted", F.col("broken").isNull())
    write_table(records, out, partition_by=["accepted"])
    return claim_file_report(spark.read.schema(records.schema).parquet(out))


def claim_file_report(records: DataFrame) -> DataFrame:
    """The report of ``load_claim_files`` from its table."""
    good = F.col("accepted")
    totals = records.groupBy("delivery").agg(
        F.count_distinct("source_file").alias("files"),
        F.count_if(good).alias("rows_loaded"),
        F.count_if(~good).alias("records_rejected"),
        F.min(F.when(good, F.col("claim_date"))).alias("first_claim_date"),
        F.max(F.when(good, F.col("claim_date"))).alias("last_claim_date"),
        *(F.sum(F.when(good, F.col(c).cast("decimal(18,2)"))).alias(c) for c in ("allowed_amount", "paid_amount")),
    )
    # Nearly every claim id is a group of its own, so ids are dealt out before
    # they are grouped: a task holds about CLAIMS_PER_TASK of them at any input size.
    claims = records.filter(good).select("delivery", "claim_id")
    tasks = claims.count() // CLAIMS_PER_TASK + 1
    distinct = claims.repartition(tasks, "delivery", "claim_id").distinct().groupBy("delivery").agg(F.count("*").alias("claims"))
    repeated = F.col("rows_loaded") - F.coalesce("claims", F.lit(0))
    return totals.join(distinct, "delivery", "left").select(
        "delivery", "files", "rows_loaded", "records_rejected", repeated.alias("repeated_claims"),
        "first_claim_date", "last_claim_date", "allowed_amount", "paid_amount",
    )
