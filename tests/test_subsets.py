"""Test that unreferenced payments match invoice sequences of any length or get a no-match reason."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, when

from ledgermatch import Ledger
from ledgermatch.matching.by_amount import get_open_items
from ledgermatch.matching.subsets import match_subsets
from ledgermatch.operators import ordered
from ledgermatch.plans import matching
from ledgermatch.sources.scratch import scratch_scope, shared_folder
from ledgermatch.sources.tables import (
    SCHEMAS,
    read_ledger,
    read_table,
    create_local_dataframe,
)
from tests.support import invoice, create_ledger, payment, count_parquet_rows


def group_subsets_by_payment(rows):
    subsets = defaultdict(set)
    for row in rows:
        if row.matched_invoice_id is not None:
            subsets[row.payment_id].add(row.matched_invoice_id)
    return subsets


def test_matches_each_sequence_type_and_reports_unmatched_reasons(spark):
    def total_amount(*indices):
        return sum(1000 * 2**i for i in indices)

    invoices = [invoice(f"I{i}", total_amount(i), issued=7 * i) for i in range(17)]
    invoices += [invoice(f"S{i:03d}", "700.01", customer="S") for i in range(150)]
    invoices += [invoice(f"R{i:02d}", "300.07", customer="R") for i in range(13)]
    invoices += [invoice(f"T{i}", 50_003 * 2**i, customer="T") for i in range(3)]
    invoices += [invoice(customer, "0.50", customer=customer) for customer in "DE"]
    invoices += [invoice("D-paid", customer="D"), invoice("INV-77", "9001")]
    payments = [
        *(payment(f"pays-{i}", f"I{i}", total_amount(i)) for i in (2, 10)),
        payment("pays-D", "D-paid"),
        payment("oldest-years-later", "", total_amount(0, 1), paid=1000),
        payment("after-a-paid-one", "N/A", total_amount(3, 4), paid=28 + 91),
        payment("start-of-february", "N/A", total_amount(5, 6), paid=200),
        payment("up-to-a-paid-one", "N/A", total_amount(8, 9), paid=200),
        payment("overlaps-that", "N/A", total_amount(7, 8, 9), paid=200),
        payment("single", "", total_amount(12), paid=200),
        payment("too-early", "", total_amount(15, 16), paid=111),
        payment("statement", "ON ACCOUNT", 130 * Decimal("700.01")),
        payment("thirteen", "ON ACCOUNT", 13 * Decimal("300.07")),
        payment("first-and-third", "", 50_003 * 5),
        payment("from-D", "", "0.50"),
        payment("from-D-or-E", "", "0.50"),
        payment("refund", "", "-5.00"),
        payment("has-a-reference", "inv 77", "9001"),
    ]
    payers = [(1, "pays-D", "account of D"), (2, "from-D", "account of D")]
    rows = match_subsets(
        create_ledger(spark, invoices, payments),
        create_local_dataframe(spark, payers, SCHEMAS["payment_payers"]),
    ).collect()

    assert group_subsets_by_payment(rows) == {
        "oldest-years-later": {"I0", "I1"},
        "after-a-paid-one": {"I3", "I4"},
        "start-of-february": {"I5", "I6"},
        "up-to-a-paid-one": {"I8", "I9"},
        "single": {"I12"},
        "statement": {f"S{i:03d}" for i in range(130)},
        "thirteen": {f"R{i:02d}" for i in range(13)},
        "from-D": {"D"},
    }
    assert {
        r.payment_id: (r.outcome, r.candidate_count) for r in rows if not r.set_size
    } == {
        "overlaps-that": ("contested", 1),
        "too-early": ("paid_before_billed", 1),
        "first-and-third": ("no_set", 0),
        "from-D-or-E": ("unknown_payer", 2),
        "refund": ("no_set", 0),
    }
    assert {row.payment_id for row in rows if row.identified_by == "payer"} == {
        "from-D"
    }


def test_conflicting_payments_fall_back_to_available_subsets_without_blocking(
    spark, monkeypatch
):
    invoice_amounts = {
        "A": [50, 20, 30],
        "B": [1, 2, 4, 8],
        "C": [50, 10, 40, 20, 30, 10],
    }
    paid_amounts = {"A": [50, 30], "B": [3, 7, 12], "C": [50, 40, 30]}
    invoices, payments = [], []
    for customer, amounts in invoice_amounts.items():
        invoices += [invoice(f"{customer}-paid", customer=customer, issued=0)]
        invoices += [
            invoice(f"{customer}{i}", amount, customer=customer, issued=i)
            for i, amount in enumerate(amounts, 1)
        ]
        payments += [payment(f"{customer} is known", f"{customer}-paid")]
        payments += [
            payment(f"{customer} pays {amount}", "", amount, paid=20)
            for amount in paid_amounts[customer]
        ]
    payers = [(i, row[0], f"account of {row[0][0]}") for i, row in enumerate(payments)]
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 4)
    rows = match_subsets(
        create_ledger(spark, invoices, payments),
        create_local_dataframe(spark, payers, SCHEMAS["payment_payers"]),
    ).collect()

    assert group_subsets_by_payment(rows) == {
        "A pays 30": {"A3"},
        "A pays 50": {"A1"},
        "B pays 3": {"B1", "B2"},
        "B pays 12": {"B3", "B4"},
        "C pays 30": {"C5"},
        "C pays 40": {"C3"},
        "C pays 50": {"C1"},
    }
    assert {r.payment_id: r.outcome for r in rows if not r.set_size} == {
        "B pays 7": "contested"
    }


def test_equal_payments_match_distinct_invoices_of_same_amount(spark):
    invoices = [invoice(f"I{i}") for i in range(3000)]
    payments = [payment(f"P{i}", "", "200.00") for i in range(300)]
    matches = match_subsets(create_ledger(spark, invoices, payments)).collect()

    assert len({row.matched_invoice_id for row in matches}) == len(matches) == 600


def test_materialized_rows_scale_linearly_for_skewed_account(spark):
    size = 2000
    invoices = [invoice(f"I{i:04d}") for i in range(size)]
    payments = [payment(f"P{i}", "", 100 * (i + 1)) for i in range(size)]
    rows_before = count_parquet_rows(shared_folder(spark))
    with scratch_scope(spark):
        result_df = match_subsets(create_ledger(spark, invoices, payments))

        assert result_df.select("payment_id").distinct().count() == size
        assert count_parquet_rows(shared_folder(spark)) - rows_before < 15 * size


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_subsets_sum_to_payment_amount_and_do_not_reuse_invoices(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    unpaid_invoices, orphan_payments = (
        {row[0]: row for row in df.collect()}
        for df in get_open_items(read_ledger(spark, data_dir))
    )
    matches = (
        matching.orphan_subset_matching(spark, data_dir)
        .filter("set_size > 0")
        .collect()
    )

    assert matches and len({row.matched_invoice_id for row in matches}) == len(matches)
    for payment_id, invoice_ids in group_subsets_by_payment(matches).items():
        payment_row, subset = orphan_payments[payment_id], [
            unpaid_invoices[key] for key in invoice_ids
        ]
        assert sum(row.amount for row in subset) == payment_row.amount
        assert {(row.customer_id, row.currency) for row in subset} == {
            (subset[0].customer_id, payment_row.currency)
        }
        assert max(row.invoice_date for row in subset) <= payment_row.payment_date


def test_recovers_remittances_with_masked_references(spark, medium_dir):
    remittances_df = matching.remittance_matching(spark, medium_dir)
    multi_invoice_df = remittances_df.filter("covers_all AND named_count > 1")
    expected = group_subsets_by_payment(
        multi_invoice_df.withColumnRenamed(
            "named_invoice_id", "matched_invoice_id"
        ).collect()
    )
    invoices, payments = read_ledger(spark, medium_dir)
    masked_ref = when(col("payment_id").isin(list(expected)), "").otherwise(
        col("invoice_id")
    )
    matches_df = match_subsets(
        Ledger(invoices, payments.withColumn("invoice_id", masked_ref)),
        read_table(spark, medium_dir, "payment_payers"),
    )
    actual = group_subsets_by_payment(matches_df.collect())
    is_correct = [
        actual[key] == expected[key] for key in expected.keys() & actual.keys()
    ]

    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(is_correct) >= 0.85 * len(expected) > 0


def test_perturbed_amounts_have_low_false_positive_rate(spark, large_dir):
    invoices, payments = read_ledger(spark, large_dir)
    perturbed_df = payments.withColumn(
        "amount", expr("try_cast(amount + 0.37 AS decimal(12,2))")
    )
    payers_df = read_table(spark, large_dir, "payment_payers")
    rows = match_subsets(Ledger(invoices, perturbed_df.dropna()), payers_df).collect()

    assert len(group_subsets_by_payment(rows)) <= 0.002 * len(
        {row.payment_id for row in rows}
    )
