"""Queries over uploaded invoice and payment CSV files. Each pair is reconciled independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.jobs.uploads import run_uploads
from ledgermatch.operators import uploads
from ledgermatch.schemas import INVOICES, PAYMENTS, Ledger
from ledgermatch.sources.store import TableStore
from ledgermatch.sources.tables import read_table


def _read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def read_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from every invoice file with a valid header."""
    return uploads.read_records(INVOICES, _read_upload_files(spark, data_dir))


def read_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from every payment file with a valid header."""
    return uploads.read_records(PAYMENTS, _read_upload_files(spark, data_dir))


def upload_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both files of each upload and report the reason for any rejection."""
    files = _read_upload_files(spark, data_dir)
    parsed = Ledger.build(lambda dataset: uploads.parse_files(dataset, files))
    return uploads.check_files(files, parsed).selectExpr(
        "upload_id", "dataset", "file_name", "verdict", "source_rows AS record_count"
    )


def upload_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header or field validation errors in each rejected file."""
    return uploads.build_error_report(_read_upload_files(spark, data_dir))


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, load and reconcile every upload, and return detail rows for the accepted ones."""
    return run_uploads(
        TableStore.in_scratch(spark), _read_upload_files(spark, data_dir), export=False
    ).detail()


def upload_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's counts and control verdict, and export its exceptions for download."""
    return run_uploads(
        TableStore.in_scratch(spark), _read_upload_files(spark, data_dir)
    ).review()
