"""Queries for investigating exceptions and auditing matched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import audit
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.sources.tables import read_ledger, read_table


def top_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest exceptions per status and currency."""
    return audit.top_exceptions(reconcile(read_ledger(spark, data_dir)))


def mismatch_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify amount mismatches by likely cause, so that harmless ones can be cleared in bulk."""
    return audit.mismatch_reasons(read_ledger(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full payments of invoices that were already paid in full."""
    return audit.duplicate_payments(read_ledger(spark, data_dir))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate invoices issued under different IDs."""
    return audit.duplicate_invoices(read_ledger(spark, data_dir))


def payment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund or returned payment to the payment it reverses."""
    return audit.payment_reversals(read_table(spark, data_dir, "raw_payments"))


def credit_note_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unpaid credit note to the unpaid invoice it offsets."""
    return audit.credit_note_offsets(read_ledger(spark, data_dir))


def currency_mismatch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both amounts of each currency mismatch to USD to show the actual difference."""
    fx_rates = read_table(spark, data_dir, "fx_rates")
    return audit.convert_mismatches_to_usd(read_ledger(spark, data_dir), fx_rates)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence and count the payments that reference each gap."""
    return audit.invoice_number_gaps(read_ledger(spark, data_dir))


def exception_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment method's daily exception rate with its trailing four-week baseline."""
    return audit.exception_rate_spikes(read_ledger(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of matched payments, weighted by amount."""
    return audit.monetary_unit_sample(read_ledger(spark, data_dir))
