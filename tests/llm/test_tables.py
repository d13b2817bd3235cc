"""The pre-filter in front of joins with wide rows."""

from pyspark.sql import functions as F

from carelens.llm.tables import likely_in, without, written


def test_prefilter_keeps_all_wanted_rows_and_few_others(spark):
    wanted = written(spark.range(0, 4_000_000, 2), "wanted-keys")
    rows = spark.range(100_000).withColumn("text", F.lit("x"))
    kept = likely_in(rows, "id", wanted)
    assert kept.filter("id % 2 = 0").count() == 50_000
    assert kept.filter("id % 2 = 1").count() < 50_000 * 0.15


def test_rows_without_repeated_unwanted_keys(spark):
    unwanted = written(spark.createDataFrame([(1,), (1,), (None,), (7,)], "id long"), "unwanted-keys")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (7, "d")], "id long, text string")
    assert sorted(r.text for r in without(rows, "id", unwanted).collect()) == ["b", "b", "c"]
    assert without(rows, "id", written(unwanted.filter("id < 0"), "no-keys")).count() == 5
