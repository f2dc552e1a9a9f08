"""Exact monetary arithmetic. Amounts are always decimals and are never cast to double."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rtrim, when, zeroifnull

from ledgermatch.schemas import AMOUNT

TOTAL_TYPE = "decimal(38,2)"
DIFFERENCE_TYPE = "decimal(13,2)"
UNROUNDED_TOTAL_TYPE = "decimal(38,18)"


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    value = col(amount) if isinstance(amount, str) else amount
    if where is not None:
        value = when(where, value)
    return zeroifnull(F.sum(value)).cast(TOTAL_TYPE)


def amount_difference() -> Column:
    """Return the payment amount minus the invoice amount, treating a missing side as 0."""
    difference = zeroifnull("payment_amount") - zeroifnull("invoice_amount")
    return difference.cast(DIFFERENCE_TYPE)


def currency_code(currency: Column | str = "currency") -> Column:
    """Strip trailing padding from a stored currency, preserving case and leading spaces."""
    return rtrim(currency)


def result_currency() -> Column:
    """Return the reporting currency: the invoice currency, falling back to the payment currency."""
    return currency_code(coalesce("invoice_currency", "payment_currency"))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * lit(Decimal("0.01"))).cast(AMOUNT)
