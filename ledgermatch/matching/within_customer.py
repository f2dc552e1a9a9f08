"""Find payments that reference a valid invoice but fully or partly pay the customer's other ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when, zeroifnull

from ledgermatch.functions.money import TOTAL_TYPE, amount_difference
from ledgermatch.functions.status import (
    AMOUNT_MISMATCH,
    MISSING_PAYMENT,
    has_status,
    is_exception,
)
from ledgermatch.matching.by_amount import AMOUNT_JOIN_KEYS, find_nearest_invoices
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.operators.receivables import ACCOUNT
from ledgermatch.operators.reconcile import (
    as_invoices,
    as_payments,
    reconcile,
    trim_currencies,
)
from ledgermatch.schemas import Ledger
from ledgermatch.sources.scratch import materialize


def _exceptions_of_known_customers(ledger: Ledger) -> DataFrame:
    return (
        reconcile(trim_currencies(ledger))
        .filter(is_exception())
        .filter("customer_id != ''")
    )


def misapplied_payments(ledger: Ledger) -> DataFrame:
    """Return mismatched payments that exactly match an unpaid invoice of the same customer."""
    exceptions = materialize(_exceptions_of_known_customers(ledger))
    is_unpaid = has_status(MISSING_PAYMENT)
    items = Ledger(
        as_invoices(exceptions.filter(is_unpaid)),
        as_payments(exceptions.filter(~is_unpaid), "customer_id"),
    )
    suggestions = find_nearest_invoices(
        items, ["customer_id", *AMOUNT_JOIN_KEYS], max_lag=None
    )
    return suggestions.filter("candidate_count > 0").selectExpr(
        "payment_id",
        "invoice_id AS quoted_invoice_id",
        "candidate_count",
        "best_invoice_id AS suggested_invoice_id",
    )


def find_lump_sum_payments(ledger: Ledger) -> DataFrame:
    """Return overpayments whose excess equals the sum of the account's next unpaid invoices.

    The running total of an account's unpaid invoices is strictly increasing, so at most one invoice
    ends a run with the required sum. An equi-join on the running total finds it for any run length.
    """
    is_unpaid = has_status(MISSING_PAYMENT) & (col("invoice_amount") > 0)
    is_overpayment = has_status(AMOUNT_MISMATCH) & (amount_difference() > 0)
    # An overpayment sorts at its referenced invoice's position and adds 0 to the running total.
    entries = materialize(
        _exceptions_of_known_customers(ledger)
        .filter(is_unpaid | is_overpayment)
        .select(
            "customer_id",
            col("invoice_currency").alias("currency"),
            "invoice_date",
            "invoice_id",
            "payment_id",
            "payment_date",
            when(is_unpaid, col("invoice_amount")).alias("amount"),
            when(is_overpayment, amount_difference()).alias("excess"),
        )
    )
    indexed_entries = materialize(
        OrderedGroups.of(
            entries, by=ACCOUNT, order=["invoice_date", "invoice_id", "payment_id"]
        )
        .accumulate(
            sums={
                "place": isnotnull("amount").cast("int"),
                "reach": zeroifnull("amount"),
            }
        )
        .rows()
        .withColumn("reach", expr("reach + coalesce(excess, 0)").cast(TOTAL_TYPE))
    )
    unpaid = indexed_entries.filter("payment_id IS NULL")
    run_ends = unpaid.selectExpr(
        *ACCOUNT, "reach", "struct(place, invoice_id, invoice_date) AS last"
    )
    run_starts = unpaid.selectExpr(
        *ACCOUNT, "place - 1 AS place", "invoice_id AS first_invoice_id"
    )
    matches = lookup(
        indexed_entries.filter("payment_id IS NOT NULL"),
        run_ends,
        [*ACCOUNT, "reach"],
        "inner",
    )
    valid_matches = matches.filter("last.invoice_date <= payment_date")
    return lookup(valid_matches, run_starts, [*ACCOUNT, "place"], "inner").selectExpr(
        "payment_id",
        "invoice_id AS quoted_invoice_id",
        "excess",
        "last.place - place AS extra_invoices",
        "first_invoice_id",
        "last.invoice_id AS last_invoice_id",
    )
