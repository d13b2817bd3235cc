"""Shared table loading and derived models for the named jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import eligibility as elig
from carelens.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def staged(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return elig.stage_members(table(spark, data_dir, "eligibility_raw"), keep=keep)


def roster(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return elig.member_roster(staged(spark, data_dir, keep=("loaded_at",)), as_of)


def member_attributes(spark: SparkSession, data_dir: str, as_of: date, columns: list[str]) -> DataFrame:
    """Roster attributes of each member (same row choice as the roster),
    reading only the columns needed."""
    raw = table(spark, data_dir, "eligibility_raw")
    return elig.member_attributes(elig.stage_members(raw, keep=("loaded_at",)), as_of, columns)
