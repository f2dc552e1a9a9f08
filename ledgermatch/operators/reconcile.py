"""Core reconciliation: full outer join payments to invoices and classify each row.

Each payment is compared with the full amount of the invoice it references. Payments are never
summed, amounts have no tolerance and currencies are never converted. The ledger must satisfy the
stored tables' constraints (unique keys, no nulls); use ``validation.require_valid`` to check a
ledger that didn't come from a load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.functions.money import amount_difference, currency_code
from ledgermatch.functions.status import STATUS, classify_status
from ledgermatch.operators.joins import salted_join, splittable_full_join, anti_join
from ledgermatch.schemas import DETAIL_FIELDS, INVOICES, PAYMENTS, Ledger

RESULTS_VIEW = "reconciliation_results"
RESULT_FIELDS = (*DETAIL_FIELDS[1:-1], STATUS)


def to_invoice_side(invoices: DataFrame) -> DataFrame:
    """Rename invoice columns to match the result schema."""
    return invoices.withColumnsRenamed(
        {"amount": "invoice_amount", "currency": "invoice_currency"}
    )


def to_payment_side(payments: DataFrame) -> DataFrame:
    """Rename payment columns to match the result schema."""
    return payments.withColumnsRenamed(
        {"amount": "payment_amount", "currency": "payment_currency"}
    )


def as_invoices(results: DataFrame) -> DataFrame:
    """Project result rows onto the invoices table schema."""
    renames = {"invoice_amount": "amount", "invoice_currency": "currency"}
    return results.withColumnsRenamed(renames).selectExpr(*INVOICES.fields)


def as_payments(results: DataFrame, *keep: str) -> DataFrame:
    """Project result rows onto the payments table schema, plus the ``keep`` columns."""
    renames = {"payment_amount": "amount", "payment_currency": "currency"}
    return results.withColumnsRenamed(renames).selectExpr(*PAYMENTS.fields, *keep)


def _join_sides(ledger: Ledger, how: str, scope: Sequence[str] = ()) -> DataFrame:
    """Join payments to invoices, salting the join key to handle skew.

    One collective invoice or placeholder can account for a third of all payments.
    """
    payments = to_payment_side(ledger.payments)
    invoices = to_invoice_side(ledger.invoices)
    return salted_join(
        payments, invoices, [*scope, "invoice_id"], how, fact_id="payment_id"
    )


def classify_payments(ledger: Ledger) -> DataFrame:
    """Left join each payment to its invoice and add its reconciliation status."""
    return _join_sides(ledger, "left").withColumn(STATUS, classify_status())


def reconcile(ledger: Ledger, scope: Sequence[str] = ()) -> DataFrame:
    """Return one result row per payment, plus one per invoice that no payment references.

    Args:
        scope: columns that divide the ledger into independent runs, such as an upload's id.
    """
    return as_results(_join_sides(ledger, "full", scope), scope)


def as_results(joined: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert joined ``to_payment_side`` and ``to_invoice_side`` rows to classified result rows."""
    return joined.withColumn(STATUS, classify_status()).selectExpr(
        *scope, *RESULT_FIELDS
    )


def create_results_view(ledger: Ledger, sample: bool = True) -> DataFrame:
    """Create or replace the view ``reconciliation_results`` for SQL users, and query it.

    Args:
        sample: whether to look for hot keys now. Without, creating the view reads no payments and
            querying it costs a little more, which suits a view that may never be queried.
    """
    if sample:
        results = reconcile(ledger)
    else:
        sides = to_payment_side(ledger.payments), to_invoice_side(ledger.invoices)
        results = as_results(splittable_full_join(*sides, "invoice_id"))
    results.createOrReplaceTempView(RESULTS_VIEW)
    return results.sparkSession.table(RESULTS_VIEW)


def with_difference(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``amount_difference`` and project result rows onto the 13-column detail schema."""
    detail = results.withColumn("amount_difference", amount_difference())
    return detail.selectExpr(*scope, *DETAIL_FIELDS)


def join_payments_to_invoices(ledger: Ledger) -> DataFrame:
    """Inner join payments to the invoices they reference."""
    return _join_sides(ledger, "inner")


def filter_as_of(ledger: Ledger, as_of_date: dt.date) -> Ledger:
    """Return the records dated on or before ``as_of_date``."""
    return ledger.map(
        lambda dataset, df: df.filter(df[dataset.date_field] <= as_of_date)
    )


def trim_currencies(ledger: Ledger) -> Ledger:
    """Trim padding from currency codes so they can be used as grouping and join keys."""
    return ledger.map(lambda _, df: df.withColumn("currency", currency_code()))


def get_applied_payments(ledger: Ledger) -> DataFrame:
    """Join payments to their invoices, keeping only pairs with the same ``currency``."""
    same_currency = currency_code("invoice_currency") == currency_code(
        "payment_currency"
    )
    applied = join_payments_to_invoices(ledger).filter(same_currency)
    return applied.withColumn("currency", currency_code("payment_currency"))


def orphan_payments(ledger: Ledger) -> DataFrame:
    """Return payments whose ``invoice_id`` matches no invoice."""
    return as_payments(_join_sides(ledger, "left_anti"))


def unpaid_invoices(ledger: Ledger) -> DataFrame:
    """Return invoices that no payment references."""
    return anti_join(ledger.invoices, ledger.payments, "invoice_id")


def amount_mismatches(ledger: Ledger) -> DataFrame:
    """Return payments whose amount differs from their invoice's, regardless of currency."""
    return as_payments(
        join_payments_to_invoices(ledger).filter("payment_amount != invoice_amount")
    )


def currency_mismatches(ledger: Ledger) -> DataFrame:
    """Return payments whose currency differs from their invoice's, regardless of amount."""
    is_mismatch = currency_code("invoice_currency") != currency_code("payment_currency")
    return as_payments(join_payments_to_invoices(ledger).filter(is_mismatch))
