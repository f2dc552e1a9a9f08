"""Alert on invoices that are not paid in full by their due date.

Each batch evaluates only newly overdue invoices and already overdue invoices that received a
payment. Results are appended to the verdicts table, where the latest row per invoice is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.functions.money import TOTAL_TYPE, total
from ledgermatch.operators.joins import prefilter_by_keys
from ledgermatch.operators.reconcile import trim_currencies
from ledgermatch.schemas import Ledger
from ledgermatch.session import run_concurrently
from ledgermatch.sources.store import Snapshot, TableStore, Update
from ledgermatch.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    advance_clock,
    start_ledger_updates,
)

_INVOICES_TABLE = "invoices"
_RECEIPTS_TABLE = "daily_receipts"
_VERDICTS_TABLE = "verdicts"

_KEY = ["invoice_id", "currency"]
_ALERT_FIELDS = [
    "invoice_id",
    "customer_id",
    "currency",
    "due_date",
    "paid_by_due",
    "shortfall",
]
_VERDICT_SCHEMA = (
    "invoice_id string, customer_id string, currency string, due_date date, "
    f"paid_by_due {TOTAL_TYPE}, shortfall {TOTAL_TYPE}, batch_id bigint"
)


def start_alerts(
    streams: Ledger, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Write alerts as due dates pass, and update or retract them for late-arriving payments."""
    return start_ledger_updates(trim_currencies(streams), store, _apply_batch, trigger)


def _apply_batch(update: Update, arrivals: Ledger) -> None:
    # Pre-aggregate by day so that even an invoice with many payments produces only a few rows.
    receipts = arrivals.payments.groupBy(*_KEY, "payment_date").agg(
        F.sum("amount").alias("paid")
    )
    new_invoices, new_receipts, (previous_clock, current_clock) = run_concurrently(
        update.spark,
        lambda: update.append(_INVOICES_TABLE, arrivals.invoices.filter("amount > 0")),
        lambda: update.append(_RECEIPTS_TABLE, receipts),
        lambda: advance_clock(update, arrivals),
    )
    existing_invoices = update.before.read(_INVOICES_TABLE, new_invoices.schema)
    due_date = col("due_date")
    newly_overdue = (
        existing_invoices.filter(due_date >= previous_clock)
        .union(new_invoices)
        .filter(due_date < current_clock)
    )
    earliest_payment_dates = new_receipts.groupBy(*_KEY).agg(
        F.min("payment_date").alias("earliest")
    )
    already_overdue = prefilter_by_keys(
        existing_invoices.filter(due_date < previous_clock), new_receipts, _KEY
    )
    invoices_to_recheck = already_overdue.join(earliest_payment_dates, _KEY).filter(
        "earliest <= due_date"
    )

    candidates = newly_overdue.unionByName(
        invoices_to_recheck, allowMissingColumns=True
    )
    verdicts = (
        candidates.join(
            prefilter_by_keys(update.read(_RECEIPTS_TABLE), candidates, _KEY),
            _KEY,
            "left",
        )
        .groupBy(*candidates.columns)
        .agg(total("paid", col("payment_date") <= due_date).alias("paid_by_due"))
        .withColumn("shortfall", expr("amount - paid_by_due").cast(TOTAL_TYPE))
        .filter("shortfall > 0 OR earliest IS NOT NULL")
    )
    batch_id = lit(update.properties["batch_id"]).cast("bigint").alias("batch_id")
    update.append(_VERDICTS_TABLE, verdicts.select(*_ALERT_FIELDS, batch_id))


def read_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the active alerts, one per overdue invoice."""
    verdicts_by_invoice = snapshot.read(_VERDICTS_TABLE, _VERDICT_SCHEMA).groupBy(
        "invoice_id"
    )
    latest_verdicts = verdicts_by_invoice.agg(
        max_by(struct(*_ALERT_FIELDS), "batch_id").alias("alert")
    )
    return latest_verdicts.select("alert.*").filter("shortfall > 0")
