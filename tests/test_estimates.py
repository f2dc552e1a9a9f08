"""Tests that estimates meet their error bounds, on data large enough for sketches to be inexact."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ledgermatch.plans import estimates, estimates_sql
from ledgermatch.plans.reports_sql import EXCEPTIONS_EXPORT
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(estimate_df, exact_sql, data_dir):
    return zip(
        sorted(to_multiset(estimate_df)),
        sorted(to_multiset(run_sql(exact_sql, data_dir))),
        strict=True,
    )


def test_extract_profile(spark, data_dir):
    profile_df = estimates.approx_extract_profile(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        profile_df, estimates_sql.EXACT_EXTRACT_PROFILE, data_dir
    ):
        assert row[:-1] == exact[:-1]
        assert row[-1] == pytest.approx(exact[-1], rel=0.03)


def test_key_overlap(spark, data_dir):
    overlap_df = estimates.approx_key_overlap(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        overlap_df, estimates_sql.EXACT_KEY_OVERLAP, data_dir
    ):
        assert row[0] == exact[0]
        assert row[1:] == pytest.approx(exact[1:], rel=0.03)
        assert row[3] <= min(row[1:3])


def test_affected_customers(spark, data_dir):
    affected_df = estimates.approx_affected_customers(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        affected_df, estimates_sql.EXACT_AFFECTED_CUSTOMERS, data_dir
    ):
        assert row[:3] == exact[:3]
        assert row[3:] == pytest.approx(exact[3:], rel=0.03)


def test_difference_percentiles(spark, data_dir):
    diffs_by_group = defaultdict(list)
    for row in run_sql(EXCEPTIONS_EXPORT, data_dir).to_pylist():
        currency = (row["invoice_currency"] or row["payment_currency"]).rstrip(" ")
        diffs_by_group[row["reconciliation_status"], currency].append(
            abs(row["amount_difference"])
        )
    rows = estimates.approx_difference_percentiles(spark, data_dir).collect()

    assert {row[:2]: row.row_count for row in rows} == {
        key: len(diffs_by_group[key]) for key in diffs_by_group
    }
    for row in rows:
        diffs = sorted(diffs_by_group[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in diffs
            assert bisect_left(diffs, estimate) <= (quantile + 0.002) * len(diffs) + 1
            assert bisect_right(diffs, estimate) >= (quantile - 0.002) * len(diffs) - 1
