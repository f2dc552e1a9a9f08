"""Accounts receivable queries for customer balances and payment behaviour."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import receivables
from ledgermatch.sources.tables import read_ledger

YEAR_END = dt.date(2025, 12, 31)


def payment_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's term, lag and days late, flagging 30-day terms and 0-45 day lags."""
    return receivables.payment_timing(read_ledger(spark, data_dir))


def invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice as unpaid, settled, underpaid or overpaid by its total payments."""
    return receivables.invoice_settlement(read_ledger(spark, data_dir))


def payment_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice's outstanding balance after each payment."""
    return receivables.running_balances(read_ledger(spark, data_dir))


def receivables_aging(
    spark: SparkSession, data_dir: str, closing_date: dt.date = YEAR_END
) -> DataFrame:
    """Bucket each customer's outstanding amounts by days past due."""
    return receivables.aging(read_ledger(spark, data_dir), closing_date)


def unapplied_cash_aging(
    spark: SparkSession, data_dir: str, closing_date: dt.date = YEAR_END
) -> DataFrame:
    """Aggregate unapplied cash by currency, reconciliation status and days since receipt."""
    return receivables.unapplied_cash_aging(read_ledger(spark, data_dir), closing_date)


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll receivables forward from opening to closing balance, by currency and month."""
    return receivables.rollforward(read_ledger(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exception rate and mean days late."""
    return receivables.customer_scorecard(read_ledger(spark, data_dir))


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's statement of account, with a running balance."""
    return receivables.customer_statements(read_ledger(spark, data_dir))


def oldest_first_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each customer's payments to their oldest invoices first (FIFO)."""
    return receivables.oldest_first_allocation(read_ledger(spark, data_dir))


def collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's billing collected within 15, 30, 45, 60 and 90 days."""
    return receivables.collection_curve(read_ledger(spark, data_dir))


def write_off_proposals(
    spark: SparkSession,
    data_dir: str,
    invoice_limit: Decimal = Decimal("25.00"),
    customer_limit: Decimal = Decimal("100.00"),
) -> DataFrame:
    """Propose write-offs of small residual balances, within per-invoice and per-customer limits."""
    return receivables.propose_write_offs(
        read_ledger(spark, data_dir), invoice_limit, customer_limit
    )
