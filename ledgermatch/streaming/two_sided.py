"""Match an invoice stream with a payment stream within a 45-day payment window.

A stream-stream outer join would require a watermark, so it would drop late records and could never
retract an unmatched row. This job appends to tables instead. A match is final once written. If
either side was previously reported as unmatched, a flag on the matched row retracts that result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, datediff, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.functions.money import DIFFERENCE_TYPE, amount_difference
from ledgermatch.functions.status import (
    MISSING_INVOICE,
    MISSING_PAYMENT,
    STATUS,
    classify_status,
)
from ledgermatch.operators.joins import lookup, prefilter_by_keys, anti_join
from ledgermatch.operators.reconcile import classify_payments
from ledgermatch.schemas import INVOICES, PAYMENT_WINDOW_DAYS, Ledger
from ledgermatch.session import run_concurrently
from ledgermatch.sources.store import Snapshot, TableStore, Update
from ledgermatch.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    advance_clock,
    read_clock,
    start_ledger_updates,
)

_INVOICES_TABLE = "invoices"
_PAYMENT_ROWS_TABLE = "payment_rows"
_UNPAID_ROWS_TABLE = "unpaid_rows"
_PENDING_PAYMENTS_TABLE = "waiting_payments"

_ROW_FIELDS = ("invoice_id", "payment_id", STATUS, "amount_difference")
_ROW_SCHEMA = f"invoice_id string, payment_id string, {STATUS} string, amount_difference {DIFFERENCE_TYPE}"
_PAYMENT_ROW_SCHEMA = (
    f"{_ROW_SCHEMA}, corrects_payment boolean, corrects_invoice boolean, "
    "waiting struct<payment_date: date, amount: decimal(12,2), currency: string>"
)


def start_matching(
    streams: Ledger, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Write matches as they are found, and unpaid invoices once their 45-day window expires."""
    return start_ledger_updates(streams, store, _apply_batch, trigger)


def _apply_batch(update: Update, arrivals: Ledger) -> None:
    new_invoices, (previous_clock, current_clock) = run_concurrently(
        update.spark,
        lambda: update.append(
            _INVOICES_TABLE, arrivals.invoices.drop("customer_id", "due_date")
        ),
        lambda: advance_clock(update, arrivals),
    )

    empty_df = update.before.read(_PAYMENT_ROWS_TABLE, _PAYMENT_ROW_SCHEMA).limit(0)
    pending_payments = update.before.read(
        _PENDING_PAYMENTS_TABLE, _get_pending_payments(empty_df).schema
    )
    retry_candidates = prefilter_by_keys(pending_payments, new_invoices, "invoice_id")
    payments_to_retry = lookup(
        retry_candidates, new_invoices, "invoice_id", "left_semi"
    ).selectExpr("*", "true")
    payments = arrivals.payments.selectExpr(
        *pending_payments.columns, "false AS woken"
    ).union(payments_to_retry)
    invoices = prefilter_by_keys(update.read(_INVOICES_TABLE), payments, "invoice_id")
    new_rows = update.append(
        _PAYMENT_ROWS_TABLE,
        _build_payment_rows(Ledger(invoices, payments), previous_clock),
    )

    existing_invoices = update.before.read(_INVOICES_TABLE, new_invoices.schema)
    newly_expired = (
        existing_invoices.filter(~_is_expired(previous_clock))
        .union(new_invoices)
        .filter(_is_expired(current_clock))
    )
    run_concurrently(
        update.spark,
        lambda: update.append(_PENDING_PAYMENTS_TABLE, _get_pending_payments(new_rows)),
        lambda: update.append(
            _UNPAID_ROWS_TABLE,
            _build_unpaid_rows(newly_expired, update.read(_PAYMENT_ROWS_TABLE)),
        ),
    )


def _get_pending_payments(payment_rows: DataFrame) -> DataFrame:
    """Return payments whose invoice has not arrived, to be stored separately from final results."""
    return payment_rows.filter("waiting IS NOT NULL").select(
        "payment_id", "invoice_id", "waiting.*"
    )


def _build_payment_rows(ledger: Ledger, previous_clock: Column) -> DataFrame:
    """Build result rows for new payments and for retried (``woken``) ones matching a late invoice.

    If a payment's invoice has not arrived, ``waiting`` holds the fields needed to retry the match.
    """
    in_window = datediff("payment_date", "invoice_date").between(0, PAYMENT_WINDOW_DAYS)
    retry_fields = expr(
        "struct(payment_date, payment_amount AS amount, payment_currency AS currency)"
    )
    return (
        classify_payments(ledger)
        .filter(in_window | ~col("woken"))
        .withColumn("invoice_amount", when(in_window, col("invoice_amount")))
        .select(
            "invoice_id",
            "payment_id",
            classify_status().alias(STATUS),
            amount_difference().alias("amount_difference"),
            col("woken").alias("corrects_payment"),
            (in_window & _is_expired(previous_clock)).alias("corrects_invoice"),
            when(isnull("invoice_date"), retry_fields).alias("waiting"),
        )
    )


def _build_unpaid_rows(invoices: DataFrame, payment_rows: DataFrame) -> DataFrame:
    matches = prefilter_by_keys(payment_rows, invoices, "invoice_id").filter(
        col(STATUS) != MISSING_INVOICE
    )
    return anti_join(invoices, matches, "invoice_id").selectExpr(
        "invoice_id",
        "string(NULL) AS payment_id",
        f"'{MISSING_PAYMENT}' AS {STATUS}",
        f"CAST(-amount AS {DIFFERENCE_TYPE}) AS amount_difference",
    )


def _is_expired(clock: Column) -> Column:
    return col("invoice_date") < date_sub(clock, PAYMENT_WINDOW_DAYS)


def read_matches(snapshot: Snapshot, streams_ended: bool = False) -> DataFrame:
    """Return the unretracted results. If ``streams_ended``, also report pending invoices as unpaid."""
    payment_rows = snapshot.read(_PAYMENT_ROWS_TABLE, _PAYMENT_ROW_SCHEMA)
    provisional_rows = payment_rows.filter("waiting IS NOT NULL")
    uncorrected_rows = anti_join(
        provisional_rows, payment_rows.filter("corrects_payment"), "payment_id"
    )
    payments = (
        payment_rows.filter("waiting IS NULL")
        .union(uncorrected_rows)
        .select(*_ROW_FIELDS)
    )

    reported_unpaid = snapshot.read(_UNPAID_ROWS_TABLE, _ROW_SCHEMA)
    unpaid = anti_join(
        reported_unpaid, payment_rows.filter("corrects_invoice"), "invoice_id"
    )
    if streams_ended:
        invoices = snapshot.read(_INVOICES_TABLE, INVOICES.schema)
        unexpired_invoices = invoices.filter(
            ~_is_expired(read_clock(snapshot.properties))
        )
        unpaid = unpaid.union(_build_unpaid_rows(unexpired_invoices, payment_rows))
    return payments.union(unpaid)
