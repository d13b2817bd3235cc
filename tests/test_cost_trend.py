"""The approximate cost trend keeps the exact one's sums and stays near its counts."""

import pytest

from carelens.plans import claims


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approximate_trend_is_within_five_percent(spark, tables, request):
    folder = request.getfixturevalue(tables)
    key = ("claim_month", "plan_type", "metal_level")
    exact = {tuple(r[c] for c in key): r for r in claims.pmpm_trend(spark, folder).collect()}
    approx = claims.pmpm_trend_approx(spark, folder).collect()
    assert len(approx) == len(exact) > 0
    for row in approx:
        want = exact[tuple(row[c] for c in key)]
        assert (row.total_paid, row.total_allowed) == (want.total_paid, want.total_allowed)
        assert abs(row.member_count - want.member_count) <= 0.05 * want.member_count
        if row.total_paid is None:
            assert row.pmpm_paid is None
        else:
            assert abs(row.pmpm_paid - row.total_paid / row.member_count) <= 0.0051
