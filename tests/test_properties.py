"""Property tests: generated inputs compared with brute-force versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelens.operators import anomaly
from carelens.operators.eligibility import enrollment_spans
from carelens.operators.quality import contract_gate
from carelens.operators.windows import next_in_order, running_stats
from carelens.plans.common import table

BASE = dt.date(2025, 1, 1)
AS_OF = dt.date(2025, 3, 1)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

segment = st.tuples(
    st.sampled_from(["m1", "m2"]),
    st.integers(0, 40),
    st.one_of(st.none(), st.integers(-3, 15)),
)


def merge_spans(segments):
    """Independent interval merge over distinct (start, end-or-None) pairs."""
    never = dt.date.max
    out = []
    for s, e in sorted(set(segments), key=lambda x: (x[0], x[1] or never)):
        end = never if e is None else e
        if out and (out[-1][1] == never or s <= out[-1][1] + dt.timedelta(days=1)):
            out[-1][1] = max(out[-1][1], end)
            out[-1][2] += 1
        else:
            out.append([s, end, 1])
    return [(s, None if e == never else e, n) for s, e, n in out]


@SLOW
@given(st.lists(segment, min_size=1, max_size=12))
def test_spans_match_interval_merge(spark, segs):
    rows = []
    for mem, start, length in segs:
        s = BASE + dt.timedelta(days=start)
        e = None if length is None else s + dt.timedelta(days=length)
        rows.append((mem, s, e))
    df = spark.createDataFrame(
        rows, "member_id string, coverage_effective_date date, coverage_termination_date date"
    )
    got = sorted(
        (r.member_id, r.span_start, r.span_end, r.coverage_segments)
        for r in enrollment_spans(df, AS_OF).collect()
    )
    want = []
    for mem in sorted({r[0] for r in rows}):
        segs_m = [(s, e) for m, s, e in rows if m == mem and (e is None or e >= s)]
        want += [(mem, s, e, n) for s, e, n in merge_spans(segs_m)]
    assert got == sorted(want)


claim = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b"]),
    st.integers(0, 4),
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(0, 50)),
)


@SLOW
@given(st.lists(claim, min_size=1, max_size=40))
def test_chunked_running_stats_equal_plain_windows(spark, claims):
    rows = [(m, BASE + dt.timedelta(days=d), cid, None if p is None else float(p)) for m, d, cid, p in claims]
    df = spark.createDataFrame(rows, "mem_id string, claim_date date, claim_id long, paid double")
    order = [F.col("claim_id"), F.col("paid").asc_nulls_first()]
    got = running_stats(df, "mem_id", "claim_date", order, "paid", 4, prefix="r_")
    w = Window.partitionBy("mem_id").orderBy("claim_date", "claim_id", F.col("paid").asc_nulls_first())
    plain = df.select(
        "*",
        F.sum("paid").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.avg("paid").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.sum("paid").over(w.rowsBetween(-3, 0)).alias("r"),
        F.row_number().over(w).alias("p"),
        (F.count(F.lit(1)).over(Window.partitionBy("mem_id")) - F.row_number().over(w) + 1).alias("v"),
    )

    def norm(rs, cols):
        rows = [tuple(round(x, 6) if isinstance(x, float) else x for x in (r[c] for c in cols)) for r in rs]
        return sorted(rows, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))

    cols_got = ["mem_id", "claim_date", "claim_id", "paid", "r_sum", "r_avg", "r_roll", "r_pos", "r_rev"]
    cols_plain = ["mem_id", "claim_date", "claim_id", "paid", "s", "a", "r", "p", "v"]
    assert norm(got.collect(), cols_got) == norm(plain.collect(), cols_plain)


@SLOW
@given(st.lists(claim, min_size=1, max_size=40))
def test_chunked_next_row_equals_lead(spark, claims):
    rows = [(m, BASE + dt.timedelta(days=d), cid, float(p or 0)) for m, d, cid, p in claims]
    df = spark.createDataFrame(rows, "mem_id string, admit_date date, claim_id long, paid double")
    got = next_in_order(df, "mem_id", "admit_date", ["claim_id", "paid"], ["admit_date"])
    w = Window.partitionBy("mem_id").orderBy("admit_date", "claim_id", "paid")
    plain = df.select("*", F.lead("admit_date").over(w).alias("n"))
    def key(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    a = sorted(((r.mem_id, r.admit_date, r.claim_id, r.paid, r.next_admit_date) for r in got.collect()), key=key)
    b = sorted(((r.mem_id, r.admit_date, r.claim_id, r.paid, r.n) for r in plain.collect()), key=key)
    assert a == b


def test_gate_splits_every_row_once(spark, odd):
    raw = table(spark, odd, "eligibility_raw")
    gated = contract_gate(raw)
    assert gated.count() == raw.count()
    good = gated.filter("gate = 'good'").count()
    bad = gated.filter("gate = 'quarantine'").count()
    assert good + bad == raw.count()


def test_claim_flags_do_not_depend_on_partitioning(spark, sf001):
    claims = table(spark, sf001, "medical_claims")
    one = anomaly.zscore_flags(claims.repartition(1)).select("claim_id", "z_flag")
    many = anomaly.zscore_flags(claims.repartition(13)).select("claim_id", "z_flag")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
