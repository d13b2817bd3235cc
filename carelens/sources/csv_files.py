"""CSV files of one fixed layout, read with Spark's own parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_fixed_layout(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.csv") -> DataFrame:
    """Typed records of all CSV files below ``folder`` whose names match ``pattern``.

    Every file starts with a header that names the columns of ``schema`` in
    their order; any other header stops the read with an error.  A record is
    one line, so Spark splits files of any size.

    Adds ``delivery`` (the folder that holds the file), ``source_file`` and
    ``broken``: the line as delivered if it has too many or too few fields or
    a value that is not of its column's type, null for good records.  Blank
    fields are null.
    """
    rows = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("broken", T.StringType())]))
        .options(header=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord="broken", escape='"')
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .csv(folder)
    )
    path = F.split(F.col("_metadata.file_path"), "/")
    return rows.select(*schema.names, F.url_decode(F.get(path, F.size(path) - 2)).alias("delivery"), F.col("_metadata.file_name").alias("source_file"), "broken")
