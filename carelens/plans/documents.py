"""Jobs over parsed benefit statements and lab reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import documents as docs
from carelens.plans.common import table
from carelens.session import run_folder
from carelens.sources.sinks import write_csv


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "parsed_documents")


def document_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per text block with page, position and box."""
    return docs.blocks(_docs(spark, data_dir))


def region_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text inside each named statement region."""
    return docs.region_text(_docs(spark, data_dir), table(spark, data_dir, "doc_regions"))


def document_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Key: value' fields of each statement's first page."""
    return docs.key_values(_docs(spark, data_dir))


def eob_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statement table, also written as CSV with a header."""
    rows = docs.eob_structured(_docs(spark, data_dir))
    write_csv(rows, f"{run_folder(spark, 'statements')}/eob_structured")
    return rows


def document_prompt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt text per parsed statement."""
    return docs.prompt_text(_docs(spark, data_dir))


def document_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status per delivered file."""
    return docs.batch_status(_docs(spark, data_dir))


def page_range_select(spark: SparkSession, data_dir: str, ranges: str = "1,3-4") -> DataFrame:
    """Pages selected by a page-range text."""
    return docs.select_pages(_docs(spark, data_dir), ranges)


def lab_result_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lab results with HIGH/LOW flags."""
    return docs.lab_results(_docs(spark, data_dir))


# Statement files the batch processes: '.pdf' in either case.
PDF_NAME = r"(?i)\.pdf$"


def export_batch_status(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one JSON status output per parsed statement file; return the
    status rows of the files processed."""
    from carelens.sources.documents import write_status_json

    status = docs.batch_status(_docs(spark, data_dir)).filter(F.col("filename").rlike(PDF_NAME))
    write_status_json(status, out_dir)
    return status
