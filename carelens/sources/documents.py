"""Parsed-statement files written by the text extractor (one JSON document
per statement) read into the parsed-documents layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.tables import PARSED_DOCUMENTS

# Parsed files of statements: '*.json' next to each '*.pdf' / '*.PDF'.
STATEMENT_GLOB = "*.json"


def read_parsed_json(spark: SparkSession, folder: str, pattern: str = STATEMENT_GLOB) -> DataFrame:
    """Read parsed-statement JSON files with the declared nested schema.

    Missing fields read as null; ``filename`` falls back to the JSON file's
    own name (without ``.json``) when the document does not carry one.
    """
    docs = (
        spark.read.schema(PARSED_DOCUMENTS)
        .option("multiLine", "true")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .json(folder)
    )
    fallback = F.regexp_replace(F.col("_metadata.file_name"), r"\.json$", "")
    return docs.select(
        F.coalesce(F.col("filename"), fallback).alias("filename"),
        *[c for c in PARSED_DOCUMENTS.fieldNames() if c != "filename"],
    )


def write_status_json(status: DataFrame, folder: str) -> None:
    """One JSON status output per parsed file, in a folder per file name."""
    status.write.mode("overwrite").partitionBy("filename").json(folder)
