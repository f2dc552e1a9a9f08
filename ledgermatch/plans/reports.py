"""Queries that reconcile the stored invoices and payments and build the standard reports."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.jobs.report import read_exceptions, run_report
from ledgermatch.operators import reconcile, reports
from ledgermatch.sources.scratch import scratch_path
from ledgermatch.sources.tables import read_ledger


def _reconcile_stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile(read_ledger(spark, data_dir))


def reconciliation_report(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> DataFrame:
    """Create the results view, export the exceptions, and return counts and totals per status."""
    export_path = export_path or scratch_path(spark, "exceptions")
    return run_report(read_ledger(spark, data_dir), export_path).summary


def reconciliation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the results view: every payment and unpaid invoice with its status."""
    return reconcile.create_results_view(read_ledger(spark, data_dir))


def reconciliation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every result row with its amount difference, numbered in report order."""
    return reports.detail_report(_reconcile_stored_ledger(spark, data_dir))


def exceptions_export(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> DataFrame:
    """Export the exception rows as a 13-column CSV and read the export back."""
    export_path = export_path or scratch_path(spark, "exceptions")
    run_report(read_ledger(spark, data_dir), export_path)
    return read_exceptions(spark, export_path)


def results_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each result row as a CSV line. The header is ``operators.reports.CSV_HEADER``."""
    detail = reconcile.with_difference(_reconcile_stored_ledger(spark, data_dir))
    return reports.to_csv_lines(detail, keep=["invoice_id", "payment_id"])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the result rows for each of the five statuses, labelled and in display order."""
    return reports.status_counts(_reconcile_stored_ledger(spark, data_dir))


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices, payments and exceptions."""
    return reports.headline_counts(read_ledger(spark, data_dir))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose reference does not match any invoice."""
    return reconcile.orphan_payments(read_ledger(spark, data_dir))


def unpaid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that are not referenced by any payment."""
    return reconcile.unpaid_invoices(read_ledger(spark, data_dir))


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose amount differs from the invoice amount, regardless of currency."""
    return reconcile.amount_mismatches(read_ledger(spark, data_dir))


def currency_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose currency differs from the invoice currency, regardless of amount."""
    return reconcile.currency_mismatches(read_ledger(spark, data_dir))


def summary_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status summary by month and currency, with all subtotals."""
    return reports.summary_breakdown(_reconcile_stored_ledger(spark, data_dir))


def month_end_reconciliation(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return the status summary as of each month-end in ``year``."""
    month_ends = [
        dt.date(year, month, calendar.monthrange(year, month)[1])
        for month in range(1, 13)
    ]
    return reports.summary_as_of(read_ledger(spark, data_dir), month_ends)
