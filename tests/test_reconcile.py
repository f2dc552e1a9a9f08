"""Reconciliation follows the business rules, and reports have the expected order and schema."""

from decimal import Decimal

import pytest

from ledgermatch import InputError, reconcile, run_report
from ledgermatch.functions.status import STATUS
from ledgermatch.jobs.report import read_exceptions
from ledgermatch.operators import reports
from ledgermatch.operators.validation import require_valid
from ledgermatch.schemas import DETAIL_FIELDS
from ledgermatch.sources.tables import read_ledger
from tests.support import (
    to_multiset,
    format_csv,
    invoice,
    create_ledger,
    collect_tuples,
    read_part_files,
    payment,
)


@pytest.fixture(scope="module")
def one_of_each(spark):
    return create_ledger(
        spark,
        [invoice(key) for key in ("exact", "unpaid", "over", "under", "abroad")],
        [
            payment("1", "abroad", currency="EUR"),
            payment("2", "under", "90.00"),
            payment("3", "over", "110.00"),
            payment("4", "nobody's", "75.00"),
            payment("5", "exact"),
        ],
    )


def test_detail_report_lists_each_status_in_report_order(one_of_each):
    detail = reports.detail_report(reconcile(one_of_each))

    assert collect_tuples(
        detail, "report_row", STATUS, "invoice_id", "amount_difference"
    ) == [
        (1, "matched", "exact", 0),
        (2, "missing_payment", "unpaid", -100),
        (3, "missing_invoice", "nobody's", 75),
        (4, "amount_mismatch", "over", 10),
        (5, "amount_mismatch", "under", -10),
        (6, "currency_mismatch", "abroad", 0),
    ]


@pytest.mark.parametrize(
    ("billed", "paid", "statuses"),
    [
        (invoice("A"), [payment("1", "A", "90.00", "EUR")], ["currency_mismatch"]),
        (invoice("A"), [payment("1", "A", "99.99")], ["amount_mismatch"]),
        (invoice("A"), [payment("1", "A", currency="usd")], ["currency_mismatch"]),
        (invoice("A", currency="US "), [payment("1", "A", currency="US")], ["matched"]),
        (invoice("A"), [payment("1", "A", paid=400)], ["matched"]),
        (invoice("", "-5.00"), [payment("", "", "-5.00")], ["matched"]),
        (invoice("A"), [payment("1", "A ")], ["missing_invoice", "missing_payment"]),
        (
            invoice("A"),
            [payment(key, "A", "50.00") for key in "12"],
            ["amount_mismatch"] * 2,
        ),
        (invoice("A"), [payment(key, "A") for key in "12"], ["matched"] * 2),
    ],
)
def test_reconciliation_status_edge_cases(spark, billed, paid, statuses):
    results = reconcile(create_ledger(spark, [billed], paid))

    assert sorted(row[STATUS] for row in results.collect()) == statuses


def test_summary_counts_an_invoice_once_per_payment(spark):
    ledger = create_ledger(
        spark, [invoice("A")], [payment(key, "A", "50.00") for key in "12"]
    )

    assert collect_tuples(run_report(ledger).summary) == [
        ("amount_mismatch", 4, 2, 200, 100, -100)
    ]


def test_summary_is_in_rank_order_with_or_without_an_export(one_of_each, tmp_path):
    report = run_report(one_of_each)
    exported_report = run_report(one_of_each, tmp_path / "out")

    assert collect_tuples(report.summary, "status_rank") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_tuples(exported_report.summary) == collect_tuples(report.summary)
    assert (report.exported_rows, exported_report.exported_rows) == (None, 5)


def test_status_counts_include_zero_counts_in_display_order(spark):
    report = run_report(create_ledger(spark, [invoice("A")]))

    assert collect_tuples(report.status_counts, "status_label", "row_count") == [
        ("Matched", 0),
        ("Amount mismatches", 0),
        ("Currency mismatches", 0),
        ("Missing payments", 1),
        ("Missing invoices / orphan payments", 0),
    ]


def test_empty_ledger_produces_zero_counts_and_header_only_export(spark, tmp_path):
    report = run_report(create_ledger(spark), tmp_path / "new" / "folder")

    assert collect_tuples(report.summary) == []
    assert collect_tuples(report.headline_counts) == [(0, 0, 0)]
    assert collect_tuples(report.status_counts, "row_count") == [(0,)] * 5
    assert collect_tuples(reports.summary_breakdown(report.results)) == [
        (None, None, None, 0, 0, 0, 0)
    ]
    assert report.exported_rows == 0
    assert read_part_files(tmp_path / "new" / "folder") == [reports.CSV_HEADER + "\r\n"]


def test_results_view_is_queryable_with_sql(spark, one_of_each):
    run_report(one_of_each)
    unpaid_total_sql = "SELECT sum(invoice_amount) FROM reconciliation_results WHERE payment_id IS NULL"

    assert spark.sql(unpaid_total_sql).first()[0] == Decimal("100.00")


def test_row_order_and_export_are_consistent_across_partitions(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report = run_report(read_ledger(spark, awkward_dir), tmp_path / "out")
    detail = collect_tuples(reports.detail_report(report.results))
    exceptions = [row[1:] for row in detail if row[1] != "matched"]
    header = reports.CSV_HEADER + "\r\n"
    parts = read_part_files(tmp_path / "out")

    assert [row[0] for row in detail] == list(range(1, len(detail) + 1))
    assert len(parts) > 1 and all(part.startswith(header) for part in parts)
    assert header + "".join(part.removeprefix(header) for part in parts) == format_csv(
        DETAIL_FIELDS, exceptions
    )
    assert report.exported_rows == len(exceptions)
    assert to_multiset(read_exceptions(spark, tmp_path / "out")) == to_multiset(
        report.exceptions
    )


def test_csv_lines_drop_extra_columns_and_leave_missing_columns_empty(spark):
    df = spark.sql(f"SELECT 'x' AS extra, 'a,b' AS payment_id, 'matched' AS {STATUS}")

    assert collect_tuples(reports.to_csv_lines(df)) == [('matched,,"a,b"' + "," * 10,)]


def test_ledger_validation_rejects_duplicate_keys_and_nulls(spark, one_of_each):
    require_valid(one_of_each)
    with pytest.raises(InputError, match="invoices: key 'A' occurs 2 times"):
        require_valid(create_ledger(spark, [invoice("A"), invoice("A")]))
    with pytest.raises(InputError, match="payments: a record has a null value"):
        require_valid(create_ledger(spark, payments=[payment("1", None)]))
