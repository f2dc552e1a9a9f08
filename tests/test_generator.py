"""Tests for the ledger generator: determinism, value ranges and exact injected anomaly counts."""

from decimal import ROUND_DOWN, Decimal

import pytest
from pyspark.sql.functions import length

from ledgermatch import LedgerSpec, generate_files, reconcile_files
from ledgermatch.functions.status import STATUS
from ledgermatch.operators import generator, reconcile
from ledgermatch.operators.generator import generate_ledger
from ledgermatch.plans import loads
from ledgermatch.sources.tables import read_ledger
from tests.support import to_multiset, collect_tuples


def test_default_ledger_reconciles_to_injected_anomaly_counts(spark, store, tmp_path):
    totals_df, report = reconcile_files(
        store, *generate_files(spark, tmp_path), tmp_path / "out"
    )

    assert collect_tuples(report.summary, "row_count") == [
        (970,),
        (10,),
        (10,),
        (10,),
        (10,),
    ]
    assert collect_tuples(report.headline_counts) == [(1000, 1000, 40)]
    assert (
        collect_tuples(totals_df, "database_rows", "totals_agree") == [(1000, True)] * 2
    )
    assert report.exported_rows == 40
    for find_anomalies in (
        reconcile.orphan_payments,
        reconcile.unpaid_invoices,
        reconcile.amount_mismatches,
        reconcile.currency_mismatches,
    ):
        assert find_anomalies(report.ledger).count() == 10


def test_records_depend_on_seed_not_partitioning(spark, monkeypatch):
    def generate_records(seed):
        return [
            to_multiset(df) for df in generate_ledger(spark, LedgerSpec(120, seed, 3))
        ]

    baseline = generate_records(7)
    monkeypatch.setattr(generator, "MAX_ROWS_PER_TASK", 7)

    assert generate_records(7) == baseline
    assert generate_records(8) != baseline


def test_ids_can_exceed_six_digits(spark):
    invoices_df = generate_ledger(spark, LedgerSpec(1_000_001)).invoices
    long_ids_df = invoices_df.filter(length("invoice_id") > 10)

    assert collect_tuples(long_ids_df, "invoice_id") == [
        ("INV-1000000",),
        ("INV-1000001",),
    ]


@pytest.mark.parametrize(("count", "anomalies"), [(0, 0), (10, -1), (29, 10)])
def test_rejects_invalid_specs(count, anomalies):
    with pytest.raises(ValueError):
        LedgerSpec(count=count, anomalies_per_type=anomalies)


def test_generated_files_have_expected_formats_and_ranges(spark, small_dir):
    rows = sorted(loads.generate_ledger_files(spark, small_dir).collect())
    bucket_size = len(rows) // 100

    assert len(rows) == read_ledger(spark, small_dir).invoices.count()
    for row_number, row in enumerate(rows, start=1):
        bucket = (row_number - 1) // bucket_size
        half_amount = (row.invoice_amount / 2).quantize(Decimal("0.01"), ROUND_DOWN)
        assert (row.invoice_id, row.payment_id) == (
            f"INV-{row_number:06}",
            f"PAY-{row_number:06}",
        )
        assert row.paid_invoice_id == (
            f"INV-ORPHAN-{row_number:06}" if bucket == 0 else row.invoice_id
        )
        assert row.payment_amount == (
            half_amount if bucket == 1 else row.invoice_amount
        )
        assert row.payment_currency == ("EUR" if bucket == 2 else "USD")
        assert (row.invoice_date.year, (row.due_date - row.invoice_date).days) == (
            2025,
            30,
        )
        assert 10 <= row.invoice_amount <= 5000
    assert {(row.payment_date - row.invoice_date).days for row in rows} == set(
        range(46)
    )
    assert {row.customer_id for row in rows} == {f"CUST-{i:04}" for i in range(1, 101)}
    assert {row.payment_method for row in rows} == {"bank_transfer", "card", "check"}


def test_generate_load_reconcile_satisfies_invariants(spark, small_dir):
    invoice_count = read_ledger(spark, small_dir).invoices.count()
    rows = loads.generate_load_reconcile(spark, small_dir).collect()
    summary = {row[STATUS]: row for row in rows}
    matched = summary.pop("matched")
    mismatched = summary["amount_mismatch"]

    assert (matched.row_count, matched.difference) == (
        invoice_count - 3 * (invoice_count // 100),
        0,
    )
    assert [(row.row_count, row.totals_agree) for row in summary.values()] == [
        (invoice_count // 100, True)
    ] * 4
    assert (
        summary["missing_payment"].invoice_total
        == summary["missing_invoice"].payment_total
    )
    assert (
        0
        <= mismatched.invoice_total / 2 - mismatched.payment_total
        <= Decimal(mismatched.row_count) / 200
    )
