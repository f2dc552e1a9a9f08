"""Matchers join the full ledger once and restrict all other joins to candidate records."""

from unittest.mock import patch

from ledgermatch.matching import by_reference, subsets
from ledgermatch.operators import joins, reconcile
from ledgermatch.plans.matching import matching_accuracy
from tests.support import (
    timestamp_at_hour,
    invoice,
    create_ledger,
    collect_tuples,
    payment,
    write_tables,
)


def test_all_matchers_share_single_ledger_join(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_invoices=[invoice("INV-1"), invoice("INV-2", "70.00")],
        raw_payments=[payment("paid", "INV-1"), payment("orphan", "", "70.00")],
        payment_payers=[(1, "paid", "account"), (2, "orphan", "account")],
        match_reviews=[(1, "orphan", "INV-2", timestamp_at_hour(0), True)],
    )
    with patch.object(reconcile, "salted_join", wraps=joins.salted_join) as join_spy:
        confirmed_counts = collect_tuples(
            matching_accuracy(spark, data_dir), "confirmed_pairs"
        )

    assert join_spy.call_count == 1
    assert confirmed_counts == [(0,), (0,), (1,), (1,), (1,)]


def test_reference_lookup_joins_only_candidate_invoices(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    invoices, orphan_payments = create_ledger(
        spark, [invoice(f"INV-{i}") for i in range(1000)], [payment("1", "for inv-7")]
    )
    with patch.object(by_reference, "lookup", wraps=joins.lookup) as lookup_spy:
        referenced_invoices = by_reference.find_referenced_invoices(
            orphan_payments, invoices
        )

    assert collect_tuples(referenced_invoices, "invoice_id") == [("INV-7",)]
    assert lookup_spy.call_args.args[1].count() < 50


def test_paid_invoices_are_filtered_before_open_invoice_lookup(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_BYTES", 20_000)
    invoices = [invoice(f"I{i:04d}") for i in range(1000)]
    payments = [payment(f"P{i}", f"I{i:04d}") for i in range(2, 1000)]
    ledger = create_ledger(spark, invoices, [*payments, payment("both", "", "200.00")])
    with patch.object(joins, "lookup", wraps=joins.lookup) as lookup_spy:
        monkeypatch.setattr(subsets, "lookup", lookup_spy)
        matched_invoice_ids = collect_tuples(
            subsets.match_subsets(ledger), "matched_invoice_id"
        )
    (lookup_input,) = (
        call.args[0]
        for call in lookup_spy.call_args_list
        if "open" in call.args[1].columns
    )

    assert sorted(matched_invoice_ids) == [("I0000",), ("I0001",)]
    assert lookup_input.count() < 50
