"""File sinks: CSV with header and JSON, written by Spark in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header row."""
    df.write.mode(mode).option("header", True).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines (nested columns kept)."""
    df.write.mode(mode).json(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as a Parquet table and return its rows, counted while they are written."""
    counted = Observation("written")
    write_table(df.observe(counted, F.count(F.lit(1)).alias("rows")), path, mode)
    return counted.get["rows"]


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a short text as the only file in the folder ``path``, on whatever storage Spark uses."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
