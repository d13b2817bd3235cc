"""Tables published in the catalog, and the store partitioned by day."""

import datetime as dt
import os

from pyspark.sql import functions as F

from carelens.operators import eligibility as elig
from carelens.plans import catalog
from carelens.plans.common import table

AS_OF = dt.date(2026, 3, 25)
STORE = "staging.store_for_test"


def _same(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_published_models_are_found_by_name_after_a_rerun(spark, sf0001):
    first = catalog.published_models(spark, sf0001).collect()
    later = catalog.published_models(spark.newSession(), sf0001).collect()
    assert sorted(first) == sorted(later)
    other = spark.newSession()
    assert _same(other.table("staging.stg_eligibility_members"), elig.stage_members(table(other, sf0001, "eligibility_raw")))
    person = {r.column_name: r for r in first if r.table_name == "person"}
    patients = table(spark, sf0001, "patients")
    assert person["death_date"].row_count == patients.count() and person["death_date"].filled == patients.filter("deathdate is not null").count()
    assert person["death_date"].data_type == "date"


def test_publishing_a_changed_layout_replaces_the_table(spark):
    catalog.publish(spark.range(3), "marts.layout_for_test")
    catalog.publish(spark.range(5), "marts.layout_for_test")
    assert spark.table("marts.layout_for_test").count() == 5
    catalog.publish(spark.createDataFrame([("x",)], "name string"), "marts.layout_for_test")
    assert [tuple(r) for r in spark.table("marts.layout_for_test").collect()] == [("x",)]


def test_daily_run_replaces_only_recent_days(spark, sf001):
    staged = elig.stage_members(table(spark, sf001, "eligibility_raw"))
    day = F.col("coverage_effective_date")
    catalog.store_partitioned(staged, STORE, dt.date(2026, 2, 25), full_refresh=True)
    before = spark.table(STORE).withColumn("file", F.input_file_name()).filter(day < F.lit(dt.date(2025, 12, 25)))
    before = {r.file for r in before.select("file").distinct().collect()}
    recent = staged.filter(day.between(dt.date(2026, 1, 1), dt.date(2026, 1, 3)))
    folders = catalog.store_partitioned(recent, STORE, AS_OF, full_refresh=False)
    stored = spark.table(STORE)
    window = day.between(dt.date(2025, 12, 25), AS_OF)
    assert _same(stored.filter(window).select(staged.columns), recent)
    kept = staged.filter((day.isNull() | (day >= F.lit(dt.date(2019, 3, 25)))) & ~F.coalesce(window, F.lit(False)))
    assert _same(stored.filter(~F.coalesce(window, F.lit(False))).select(staged.columns), kept)
    after = stored.withColumn("file", F.input_file_name()).filter(day < F.lit(dt.date(2025, 12, 25)))
    assert {r.file for r in after.select("file").distinct().collect()} <= before
    # Replaced and expired folders are reported, not removed.
    assert folders and all(os.path.isdir(f.removeprefix("file:")) for f in folders)
    again = stored.collect()
    catalog.store_partitioned(recent, STORE, AS_OF, full_refresh=False)
    assert sorted(map(str, spark.table(STORE).collect())) == sorted(map(str, again))
