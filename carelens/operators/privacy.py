"""Release views of eligibility data for consumers not cleared for
protected health information."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.refdata import PHI_COLUMNS


def minimise_phi(rows: DataFrame, tagged: list[str] = PHI_COLUMNS) -> DataFrame:
    """Drop the columns the contract tags as PHI; rows are kept as they are."""
    return rows.drop(*tagged)


def generalise_phi(rows: DataFrame, salt: str) -> DataFrame:
    """A de-identified view that keeps analytic value.

    Member and subscriber ids become salted SHA-256 pseudonyms (stable for
    joins, not reversible without the salt); names, email, phone and
    address are dropped; the birth date is cut to its year and the zip
    code to its first three digits.
    """
    def pseudonym(c: str):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.sha2(F.concat(F.lit(salt), F.col(c)), 256))

    out = rows
    for c in ["mem_id", "subscriber_id"]:
        if c in out.columns:
            out = out.withColumn(c, pseudonym(c))
    if "dob" in out.columns:
        out = out.withColumn("birth_year", F.when(F.col("dob").rlike(r"^[0-9]{4}-"), F.substring("dob", 1, 4)))
    if "zip_code" in out.columns:
        out = out.withColumn("zip3", F.when(F.trim("zip_code").rlike(r"^[0-9]{5}"), F.substring(F.trim("zip_code"), 1, 3)))
    return out.drop(*[c for c in PHI_COLUMNS + ["zip_code"] if c in out.columns])
