"""Reconciliation statuses, their classification rules and their sort orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, isnull, lit, when

from ledgermatch.functions.money import currency_code

STATUS = "reconciliation_status"

MATCHED = "matched"
MISSING_PAYMENT = "missing_payment"
MISSING_INVOICE = "missing_invoice"
AMOUNT_MISMATCH = "amount_mismatch"
CURRENCY_MISMATCH = "currency_mismatch"

# The order in which the rules are evaluated.
PRECEDENCE = (
    MISSING_INVOICE,
    MISSING_PAYMENT,
    CURRENCY_MISMATCH,
    AMOUNT_MISMATCH,
    MATCHED,
)

# The order of statuses in reports and exports.
REPORT_ORDER = (
    MATCHED,
    MISSING_PAYMENT,
    MISSING_INVOICE,
    AMOUNT_MISMATCH,
    CURRENCY_MISMATCH,
)

# Human-readable labels, in display order.
DISPLAY_LABELS = {
    MATCHED: "Matched",
    AMOUNT_MISMATCH: "Amount mismatches",
    CURRENCY_MISMATCH: "Currency mismatches",
    MISSING_PAYMENT: "Missing payments",
    MISSING_INVOICE: "Missing invoices / orphan payments",
}


def classify_status() -> Column:
    """Derive a row's status from its invoice and payment amounts and currencies.

    Stored amounts are never null, so a null amount means that side of the join is missing.
    """
    exception_rules = {
        MISSING_INVOICE: isnull("invoice_amount"),
        MISSING_PAYMENT: isnull("payment_amount"),
        CURRENCY_MISMATCH: currency_code("invoice_currency")
        != currency_code("payment_currency"),
        AMOUNT_MISMATCH: col("invoice_amount") != col("payment_amount"),
    }
    return coalesce(
        *(when(rule, status) for status, rule in exception_rules.items()), lit(MATCHED)
    )


def has_status(status: str) -> Column:
    """Check whether a result row has the given status."""
    return col(STATUS) == status


def is_exception() -> Column:
    """Check whether a result row has a status other than ``MATCHED``."""
    return col(STATUS) != MATCHED


def status_rank(order: Sequence[str] = REPORT_ORDER) -> Column:
    """Return the 1-based position of a result row's status in ``order``."""
    return array_position(lit(list(order)), col(STATUS)).cast("int")
