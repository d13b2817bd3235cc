"""Declared schemas of the delivered tables and a reader by table name.

Tables are stored as one Parquet dataset per name under a data folder.
Reading with the declared schema (rather than whatever the file says)
keeps column types stable across deliveries and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelens.functions.refdata import ELIGIBILITY_FIELDS

S = T.StringType()
D = T.DateType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ELIGIBILITY_RAW = _schema(
    *[(name, S) for name in ELIGIBILITY_FIELDS],
    ("source_file", S),
    ("loaded_at", TS),
    ("line_no", T.LongType()),
)

MEDICAL_CLAIMS = _schema(
    ("claim_id", T.LongType()),
    ("mem_id", S),
    ("claim_date", D),
    ("claim_type", S),
    ("service_type", S),
    ("specialty", S),
    ("cpt_code", S),
    ("place_of_service", S),
    ("allowed_amount", DBL),
    ("paid_amount", DBL),
    ("member_copay", DBL),
    ("provider_npi", S),
    ("admit_date", D),
    ("discharge_date", D),
    ("primary_diagnosis", S),
    ("drg_code", S),
    ("received_at", TS),
)

CLAIM_DIAGNOSES = _schema(
    ("claim_id", T.LongType()),
    ("dx_seq", T.IntegerType()),
    ("icd10_code", S),
    ("description", S),
    ("hcc_code", S),
    ("hcc_weight", DBL),
)

PROVIDERS = _schema(
    ("provider_npi", S),
    ("provider_name", S),
    ("specialty", S),
    ("tier", T.IntegerType()),
    ("facility_name", S),
    ("facility_state", S),
)

CODE_SEED_LINES = _schema(("line_no", T.LongType()), ("line", S))

PATIENTS = _schema(
    ("id", S),
    ("birthdate", D),
    ("deathdate", D),
    ("gender", S),
    ("race", S),
    ("ethnicity", S),
    ("city", S),
    ("state", S),
    ("zip", S),
    ("income", T.LongType()),
    ("healthcare_expense", DBL),
    ("healthcare_coverage", DBL),
)

ENCOUNTERS = _schema(
    ("id", S),
    ("patient", S),
    ("encounterclass", S),
    ("start", TS),
    ("stop", TS),
    ("code", S),
    ("description", S),
    ("reasondescription", S),
)

CONDITIONS = _schema(
    ("encounter", S),
    ("patient", S),
    ("code", S),
    ("description", S),
    ("start", D),
    ("stop", D),
)

BBOX = _schema(("x0", DBL), ("y0", DBL), ("x1", DBL), ("y1", DBL))
BLOCK = _schema(("text", S), ("bbox", BBOX))
PAGE = _schema(
    ("page_number", T.IntegerType()),
    ("text", S),
    ("blocks", T.ArrayType(BLOCK, True)),
)
PARSED_DOCUMENTS = _schema(
    ("filename", S),
    ("total_pages", T.IntegerType()),
    ("total_chars", T.LongType()),
    ("extracted_at", S),
    ("pages", T.ArrayType(PAGE, True)),
    ("parse_error", S),
)

DOC_REGIONS = _schema(
    ("name", S),
    ("page", T.IntegerType()),
    ("x", DBL),
    ("y", DBL),
    ("width", DBL),
    ("height", DBL),
)

SCHEMAS: dict[str, T.StructType] = {
    "eligibility_raw": ELIGIBILITY_RAW,
    "medical_claims": MEDICAL_CLAIMS,
    "claim_diagnoses": CLAIM_DIAGNOSES,
    "providers": PROVIDERS,
    "code_seed_lines": CODE_SEED_LINES,
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "conditions": CONDITIONS,
    "parsed_documents": PARSED_DOCUMENTS,
    "doc_regions": DOC_REGIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def if_exists(load: Callable[[], DataFrame]) -> DataFrame | None:
    """The loaded table, or None if its path does not exist; any other error is raised."""
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
