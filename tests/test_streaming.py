"""Incremental intake: files processed once, restart resumes, replay is
harmless, and the result equals the batch computation."""

import datetime as dt

from pyspark.sql import functions as F

from carelens.functions.refdata import REPORT_DATE
from carelens.operators import documents as docs
from carelens.operators import eligibility as elig
from carelens.operators.quality import contract_gate
from carelens.sources.tables import ELIGIBILITY_RAW, PARSED_DOCUMENTS
from carelens.streaming.eligibility_upsert import (
    current_roster,
    process_eligibility_batch,
    run_eligibility_upsert,
)
from carelens.streaming.statement_intake import run_statement_intake, structured_statements


def _statement(name, when, amount):
    # made-up statement text in the delivered layout
    text = f"Member Name: Test Person\nClaim Number: CLM-{name}\nPlan Paid: ${amount}\nDate of Service: 2025-01-02"
    return (name, 1, len(text), when, [(1, text, [])], None)


def test_statement_intake_resumes_and_ignores_redelivery(spark, tmp_path):
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [_statement("a.pdf", "2025-01-01T00:00:00", "10.00"), _statement("b.pdf", "2025-01-02T00:00:00", "20.00")]
    spark.createDataFrame(first, PARSED_DOCUMENTS).coalesce(1).write.parquet(str(src / "f1"))
    run_statement_intake(spark, str(src / "*"), out, ckpt)
    assert structured_statements(spark, out).count() == 2
    # a later re-delivery of a.pdf with another amount, plus a new file
    later = [_statement("a.pdf", "2025-02-01T00:00:00", "99.00"), _statement("c.pdf", "2025-02-02T00:00:00", "30.00")]
    spark.createDataFrame(later, PARSED_DOCUMENTS).coalesce(1).write.parquet(str(src / "f2"))
    run_statement_intake(spark, str(src / "*"), out, ckpt)
    got = {r.source_file: r.plan_paid for r in structured_statements(spark, out).collect()}
    assert got == {"a.pdf": 10.0, "b.pdf": 20.0, "c.pdf": 30.0}
    status = spark.read.parquet(f"{out}/status")
    assert status.count() == 3


def test_statement_intake_equals_batch_table(spark, sf001, tmp_path):
    src = tmp_path / "in"
    parsed = spark.read.schema(PARSED_DOCUMENTS).parquet(f"{sf001}/parsed_documents.parquet")
    parsed.repartition(3).write.parquet(str(src / "f1"))
    run_statement_intake(spark, str(src / "*"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    streamed = structured_statements(spark, str(tmp_path / "out"))
    batch = docs.eob_structured(parsed)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _line(mem, file, line, eff, loaded, state="NY", dob="1980-01-01", rel="Self"):
    # made-up eligibility line; the subscriber is the member itself
    return (mem, "Ann", "Lee", dob, "a@b.org", "555-111-2222", "1 Main St", "Albany", state, "12207",
            eff, "Active", rel, "PPO", "Silver", "No", mem, "G1", "Employee", "100.00", file, loaded, line)


def test_eligibility_upsert_latest_file_wins_and_replay_is_harmless(spark, tmp_path):
    t1, t2 = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 2, 1, 6)
    f1 = [_line("MEM000000001", "eligibility_000_20250101.csv", 2, "2024-01-01", t1, state="NY"),
          _line("MEM000000002", "eligibility_000_20250101.csv", 3, "2024-01-01", t1)]
    f2 = [_line("MEM000000001", "eligibility_000_20250201.csv", 2, "2023-06-01", t2, state="CA")]
    # a file with a repeated member id is rejected as a whole
    bad = [_line("MEM000000003", "eligibility_001_20250201.csv", 2, "2024-01-01", t2),
           _line("MEM000000003", "eligibility_001_20250201.csv", 3, "2024-01-01", t2)]
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame(f1, ELIGIBILITY_RAW).coalesce(1).write.parquet(str(src / "a1"))
    run_eligibility_upsert(spark, str(src / "*"), out, ckpt)
    spark.createDataFrame(f2 + bad, ELIGIBILITY_RAW).coalesce(1).write.parquet(str(src / "a2"))
    run_eligibility_upsert(spark, str(src / "*"), out, ckpt)
    got = {r.member_id: r.state for r in current_roster(spark, out).collect()}
    assert got == {"MEM000000001": "CA", "MEM000000002": "NY"}
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.filter(F.col("mem_id") == "MEM000000003").count() == 2
    # replaying the last batch leaves the roster as it was
    last = spark.read.parquet(f"{out}/roster_log").agg(F.max("batch_id")).first()[0]
    process_eligibility_batch(spark.createDataFrame(f2 + bad, ELIGIBILITY_RAW), last, out, REPORT_DATE)
    again = {r.member_id: r.state for r in current_roster(spark, out).collect()}
    assert again == got


def test_eligibility_upsert_equals_batch_rule(spark, sf001, tmp_path):
    raw = spark.read.schema(ELIGIBILITY_RAW).parquet(f"{sf001}/eligibility_raw.parquet")
    src = tmp_path / "in"
    raw.repartition(1).write.parquet(str(src / "a1"))
    out = str(tmp_path / "out")
    run_eligibility_upsert(spark, str(src / "*"), out, str(tmp_path / "ckpt"))
    streamed = current_roster(spark, out)
    gated = contract_gate(raw, REPORT_DATE)
    good = gated.filter((F.col("gate") == "good") & ~F.col("file_fatal"))
    files = gated.groupBy("source_file").agg(F.max("loaded_at").alias("fl"))
    staged = elig.stage_members(good.join(files, "source_file"), keep=("fl",))
    from pyspark.sql import Window

    w = Window.partitionBy("member_id").orderBy(
        F.col("fl").desc(), F.col("source_file").desc(),
        F.col("coverage_effective_date").desc_nulls_last(), F.col("line_no").desc(),
    )
    chosen = staged.withColumn("k", F.row_number().over(w)).filter("k = 1")
    term = F.col("coverage_termination_date")
    age = F.when(
        F.col("coverage_effective_date").isNotNull() & (term.isNull() | (term >= F.lit(REPORT_DATE))),
        elig.whole_years("date_of_birth", REPORT_DATE),
    )
    expected = elig.roster_fields(chosen, REPORT_DATE, age)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0


def test_compaction_keeps_the_roster(spark, tmp_path):
    from carelens.streaming.eligibility_upsert import compact_roster_log

    t1, t2 = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 2, 1, 6)
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame(
        [_line("MEM000000001", "eligibility_000_20250101.csv", 2, "2024-01-01", t1, state="NY"),
         _line("MEM000000002", "eligibility_000_20250101.csv", 3, "2024-01-01", t1, state="NJ")],
        ELIGIBILITY_RAW,
    ).coalesce(1).write.parquet(str(src / "a1"))
    run_eligibility_upsert(spark, str(src / "*"), out, ckpt)
    assert compact_roster_log(spark, out) is not None
    spark.createDataFrame(
        [_line("MEM000000001", "eligibility_000_20250201.csv", 2, "2023-06-01", t2, state="CA")], ELIGIBILITY_RAW
    ).coalesce(1).write.parquet(str(src / "a2"))
    run_eligibility_upsert(spark, str(src / "*"), out, ckpt)
    got = {r.member_id: r.state for r in current_roster(spark, out).collect()}
    assert got == {"MEM000000001": "CA", "MEM000000002": "NJ"}
