"""Patients with a condition, described at the time of their first diagnosis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.dates import whole_years
from carelens.operators.omop import gender_name, prevalence_age_bucket


def cohort_characteristics(occurrences: DataFrame, persons: DataFrame, births: DataFrame, visits: DataFrame, days_before: int = 365) -> DataFrame:
    """Patients per characteristic and value in the cohort of each condition.

    A cohort holds the persons with a condition concept; their index date is
    the first start with it.  Characteristics are gender, age at the index
    date, state, the kinds of visits in the ``days_before`` days before it and
    the other conditions that began earlier.  ``births`` has each person's
    ``id`` and ``birthdate``.  Occurrences are reduced to one row per person
    and condition first, so only few rows of a person ever meet.
    """
    first = occurrences.filter("condition_concept_id is not null").groupBy("condition_concept_id", "person_id").agg(F.min("condition_start_date").alias("index_date"))
    people = persons.select(F.col("person_source_value").alias("person_id"), gender_name(F.col("gender_concept_id")).alias("gender"), "state").distinct()
    people = people.join(births.select(F.col("id").alias("person_id"), "birthdate").distinct(), "person_id")
    members = first.join(people, "person_id")

    def having(rows: DataFrame, characteristic: str, value: Column) -> DataFrame:
        return rows.select("condition_concept_id", F.lit(characteristic).alias("characteristic"), value.cast("string").alias("value"), "person_id")

    seen = visits.select(F.col("patient_id").alias("person_id"), "visit_source_value", F.to_date("visit_start_datetime").alias("day")).distinct()
    before = F.col("day").between(F.date_sub("index_date", days_before), F.date_sub("index_date", 1))
    others = first.select("person_id", F.col("condition_concept_id").alias("other"), F.col("index_date").alias("began"))
    rows = [
        having(members, "gender", F.col("gender")),
        having(members, "age_bucket", prevalence_age_bucket(whole_years(F.col("birthdate"), F.col("index_date")))),
        having(members, "state", F.col("state")),
        having(members.join(seen, "person_id").filter(before), "prior_visit", F.col("visit_source_value")),
        having(members.join(others, "person_id").filter("began < index_date and other <> condition_concept_id"), "prior_condition", F.col("other")),
    ]
    counts = reduce(DataFrame.unionByName, rows).filter("value is not null").distinct().groupBy("condition_concept_id", "characteristic", "value").agg(F.count("*").alias("patients"))
    sizes = members.select("condition_concept_id", "person_id").distinct().groupBy("condition_concept_id").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "condition_concept_id").withColumn("pct", F.col("patients") / F.col("cohort_size") * 100)
