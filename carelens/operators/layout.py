"""How delivered eligibility files differ from the data contract's layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.dates import parse_iso_date
from carelens.functions.text import is_blank
from carelens.operators.intake import ELIGIBILITY_FILE_PATTERN, delivered_headers, delivered_lines, eligibility_rows
from carelens.operators.schema import CONTRACT_COLUMNS

#: Columns of the contract that may be blank.
OPTIONAL = ("email", "phone", "address", "city", "subscriber_id", "employer_group")
NUMBER = r"\A[+-]?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def layout_findings(deliveries: DataFrame, pattern: str = ELIGIBILITY_FILE_PATTERN) -> DataFrame:
    """One row per file and column that the file's header or the contract has.

    All counts of a file come from one aggregation over its accepted lines;
    only repeated member ids need a second one.
    """
    names = [c for c, _ in CONTRACT_COLUMNS]
    contract = F.array(*map(F.lit, names))
    headers = delivered_headers(deliveries, pattern)
    columns = headers.select("source_file", "names", F.explode(F.array_union("names", contract)).alias("column_name"))
    position = F.nullif(F.array_position("names", F.col("column_name")), F.lit(0)).cast("int")
    finding = F.when(position.isNull(), "missing").when(F.array_contains(contract, F.col("column_name")), "present").otherwise("extra")
    columns = columns.select("source_file", "column_name", finding.alias("finding"), position.alias("position"))

    rows = eligibility_rows(delivered_lines(deliveries, pattern))
    wrong = {c: parse_iso_date(c).isNull() for c in ("dob", "effective_date")} | {"monthly_premium": ~F.col("monthly_premium").rlike(NUMBER)}
    found = rows.groupBy("source_file").agg(
        *(
            F.struct(F.count_if(F.col(c) == "").alias("blanks"), F.count_if(~is_blank(c) & wrong.get(c, F.lit(False))).alias("wrong_type")).alias(c)
            for c in names
        )
    )
    found = found.select("source_file", F.explode(F.map_from_arrays(contract, F.array(*names))).alias("column_name", "n")).select("source_file", "column_name", "n.*")
    repeated = rows.filter(~is_blank("mem_id")).groupBy("source_file", "mem_id").count().filter("count > 1")
    repeated = repeated.groupBy("source_file").agg(F.sum("count").alias("repeats")).withColumn("column_name", F.lit("mem_id"))

    key = ["source_file", "column_name"]
    counts = {c: F.when(F.col("finding") == "present", F.coalesce(c, F.lit(0))) for c in ("blanks", "wrong_type", "repeats")}
    out = columns.join(found, key, "left").join(repeated, key, "left").withColumns(counts)
    filled = (F.col("blanks") == 0) | F.col("column_name").isin(*OPTIONAL)
    conforms = (F.col("wrong_type") == 0) & (F.col("repeats") == 0) & filled
    return out.select(F.col("source_file").alias("file_name"), "column_name", "finding", "position", *counts, conforms.alias("conforms"))
