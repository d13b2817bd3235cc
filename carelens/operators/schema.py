"""Align eligibility rows of any delivered layout to the contract's typed
columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.dates import parse_iso_date

# The contract's nineteen columns, in order, with their types.
CONTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("mem_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("dob", T.DateType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
    ("effective_date", T.DateType()),
    ("termination_date", T.StringType()),
    ("covered_relation", T.StringType()),
    ("plan_type", T.StringType()),
    ("metal_level", T.StringType()),
    ("subscriber_id", T.StringType()),
    ("employer_group", T.StringType()),
    ("coverage_tier", T.StringType()),
    ("monthly_premium", T.DecimalType(10, 2)),
]


def _premium(c):
    text = F.trim(c.cast("string"))
    return F.when(
        text.rlike(r"^[+-]?([0-9]{1,8})(\.[0-9]{1,2})?$"), text.try_cast("decimal(10,2)")
    )


def reconcile_to_contract(rows: DataFrame) -> DataFrame:
    """Exactly the contract columns, in order and typed.

    Names match case-insensitively; columns missing from the delivered
    layout become typed nulls and other delivered columns are dropped.
    Dates must be ``yyyy-MM-dd``; the premium must be a plain number with
    at most two decimals (a leading '$' makes it null).
    """
    by_lower = {c.lower(): c for c in rows.columns}
    out = []
    for name, dtype in CONTRACT_COLUMNS:
        src = by_lower.get(name.lower())
        if src is None:
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        c = F.col(f"`{src}`")
        if isinstance(dtype, T.DateType):
            c = parse_iso_date(c.cast("string"))
        elif isinstance(dtype, T.DecimalType):
            c = _premium(c)
        else:
            c = c.cast("string")
        out.append(c.alias(name))
    return rows.select(*out)
