"""Fixed reference values used by rules and mappings.

These lists are part of the business rules (eligibility contract, quality
suites, common-data-model concept ids), so they are stated here once, as
plain data, in their natural order.
"""

from __future__ import annotations

from datetime import date

# Reference date of the delivered data ("today" for every report).
REPORT_DATE = date(2026, 3, 25)

# Age is measured at this date in the person table of the common data model.
PERSON_AGE_DATE = date(2026, 1, 1)

# Two-letter codes of the 50 US states.
US_STATES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]

# The contract's state list: the 50 states plus the District of Columbia.
US_STATES_AND_DC = US_STATES + ["DC"]

# Accepted values of the eligibility coverage fields.
RELATIONSHIPS = ["Self", "Spouse", "Child", "Domestic Partner"]
PLAN_TYPES = ["HMO", "PPO", "EPO", "HDHP", "POS"]
METAL_LEVELS = ["Bronze", "Silver", "Gold", "Platinum"]
COVERAGE_TIERS = ["Employee", "Employee+Spouse", "Employee+Children", "Family"]

# Roster columns with accepted values checked by the model tests.
ENROLLMENT_STATUSES = ["Active", "Inactive"]
AGE_BUCKETS = ["Minor", "Young Adult", "Adult", "Middle", "Pre-Senior", "Senior"]

# Text patterns of the quality rules.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"
PHONE_PATTERN = r"^\d{3}-\d{3}-\d{4}$"
ZIP5_PATTERN = r"^\d{5}$"
ZIP_PLUS4_PATTERN = r"^[0-9]{5}(-[0-9]{4})?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Contract volume band and day-over-day change band, in rows and percent.
VOLUME_MIN_ROWS = 100
VOLUME_MAX_ROWS = 10_000_000
DELTA_MIN_PCT = -10.0
DELTA_MAX_PCT = 25.0
FRESHNESS_HOURS = 24.0

# Columns the contract tags as protected health information.
PHI_COLUMNS = ["first_name", "last_name", "dob", "email", "phone", "address"]

# Common data model concept ids: gender (exact code), race and ethnicity
# (lower-cased text).
GENDER_CONCEPTS = {"M": 8507, "F": 8532}
RACE_CONCEPTS = {
    "white": 8527,
    "black": 8516,
    "asian": 8515,
    "native": 8657,
    "other": 8522,
}
ETHNICITY_CONCEPTS = {"nonhispanic": 38035, "hispanic": 38036}

# ICD-10 code -> (standard condition concept id, source concept id).
CONDITION_CONCEPTS = {
    "E11.9": (319844, 44828250),
    "I10": (4027541, 320128),
    "J44.1": (255848, 257867),
    "M54.5": (3946111, 4029483),
    "F32.9": (3520530, 3520530),
    "R51": (4039357, 4039357),
    "K21.0": (4000961, 4000961),
    "E78.5": (4013720, 4013720),
    "I25.10": (4052490, 4052490),
    "Z23": (4302132, 4302132),
    "J45.909": (259153, 256675),
    "N18.3": (192623, 192623),
    "R73.03": (3004418, 3004418),
}

# Encounter class (exact text) -> visit concept id.
VISIT_CONCEPTS = {
    "encounter": 44814707,
    "emergency": 9203,
    "inpatient": 9201,
    "outpatient": 9202,
    "ambulatory": 44814707,
    "wellcare": 44814708,
    "telehealth": 508142,
    "urgentcare": 9203,
}

# Visit type concept ids: inpatient, emergency, anything else.
VISIT_TYPE_INPATIENT = 32035
VISIT_TYPE_EMERGENCY = 32036
VISIT_TYPE_OTHER = 44814717

# The twenty fields of a delivered eligibility file, in file order.
ELIGIBILITY_FIELDS = [
    "mem_id", "first_name", "last_name", "dob", "email", "phone", "address",
    "city", "state", "zip_code", "effective_date", "termination_date",
    "covered_relation", "plan_type", "metal_level", "hsa_eligible",
    "subscriber_id", "employer_group", "coverage_tier", "monthly_premium",
]

# Contract completeness: column -> (minimum share of non-blank values in
# percent, whether breaking it stops the file).
COMPLETENESS_RULES = {
    "mem_id": (100.0, True),
    "dob": (99.5, False),
    "email": (95.0, False),
    "phone": (90.0, False),
    "zip_code": (99.0, False),
}
