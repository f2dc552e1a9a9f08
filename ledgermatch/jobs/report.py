"""Build the reconciliation report, export its exceptions, and run the end-to-end CSV job."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgermatch.functions.status import MISSING_INVOICE, MISSING_PAYMENT, has_status
from ledgermatch.jobs.load import load_files
from ledgermatch.operators import reports
from ledgermatch.operators.reconcile import create_results_view, with_difference
from ledgermatch.schemas import DETAIL_FIELDS, DETAIL_SCHEMA, INVOICES, Ledger
from ledgermatch.sources.csv_files import read_csv, write_csv
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

# Maps string detail columns to the status for which they are null rather than empty.
_NULL_STATUS_BY_COLUMN = {
    "customer_id": MISSING_INVOICE,
    "invoice_currency": MISSING_INVOICE,
    "payment_id": MISSING_PAYMENT,
    "payment_currency": MISSING_PAYMENT,
    "payment_method": MISSING_PAYMENT,
}


@dataclass(frozen=True)
class Report:
    """Lazily evaluated views of a single reconciliation."""

    ledger: Ledger
    results: DataFrame
    exceptions: DataFrame
    summary: DataFrame
    exported_rows: int | None = None

    @property
    def status_counts(self) -> DataFrame:
        return reports.status_counts(self.results)

    @property
    def headline_counts(self) -> DataFrame:
        return reports.headline_counts(self.ledger)

    @property
    def detail(self) -> DataFrame:
        return reports.sort_for_report(with_difference(self.results))


def attach(spark: SparkSession, store_root: str, sample: bool = False) -> Snapshot:
    """Give a session the view ``reconciliation_results`` over a store's newest ledger.

    Raises:
        FileNotFoundError: nothing has been loaded there.
    """
    snapshot = TableStore(spark, store_root).snapshot()
    if INVOICES.table not in snapshot.tables:
        raise FileNotFoundError(f"Nothing has been loaded into {store_root}")
    create_results_view(snapshot.ledger(), sample)
    return snapshot


def run_report(ledger: Ledger, export_path: str | None = None) -> Report:
    """Reconcile a ledger through the results view and optionally export its exceptions.

    When exporting, the summary reuses the materialized exceptions so the join runs only once.
    """
    results = create_results_view(ledger)
    exceptions = reports.exceptions(results)
    if export_path is None:
        return Report(ledger, results, exceptions, reports.status_summary(results))
    exceptions = materialize(exceptions)
    summary = reports.summary_from_exceptions(exceptions, ledger.payments)
    return Report(
        ledger, results, exceptions, summary, export_exceptions(exceptions, export_path)
    )


def reconcile_files(
    store: TableStore,
    invoices_path: str,
    payments_path: str,
    export_path: str | None = None,
) -> tuple[DataFrame, Report]:
    """Load and reconcile invoice and payment CSVs, returning the control totals and the report."""
    control_totals = load_files(store, invoices_path, payments_path)
    return control_totals, run_report(store.snapshot().ledger(), export_path)


def export_exceptions(exceptions: DataFrame, path: str) -> int:
    """Write detail rows as 13-column CSV in report order and return the row count.

    Rows are globally sorted when the part files are read in filename order.
    """
    row_count = write_csv(reports.sort_for_report(exceptions), path, DETAIL_FIELDS)
    log.info("Exported %d exceptions to %s", row_count, path)
    return row_count


def read_exceptions(spark: SparkSession, path: str) -> DataFrame:
    """Read exported exceptions as typed detail rows.

    An empty string field becomes null only if its invoice or payment is missing.
    """

    def parse_column(name: str) -> Column:
        if name in _NULL_STATUS_BY_COLUMN:
            return when(~has_status(_NULL_STATUS_BY_COLUMN[name]), col(name))
        return col(name).try_cast(DETAIL_SCHEMA[name].dataType)

    records = read_csv(spark, path, DETAIL_FIELDS)
    return records.select(*(parse_column(name).alias(name) for name in DETAIL_FIELDS))
