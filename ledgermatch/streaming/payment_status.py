"""Classify streaming payments against static invoices, and monitor exception rates by method.

A plain stream-static join would reshuffle all invoices for every micro-batch. Using
``foreachBatch`` lets each batch prefilter the invoices it needs and salt its hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermatch.functions.status import (
    MISSING_INVOICE,
    STATUS,
    has_status,
    is_exception,
)
from ledgermatch.operators.joins import prefilter_by_keys
from ledgermatch.operators.reconcile import classify_payments, with_difference
from ledgermatch.schemas import DETAIL_SCHEMA, Ledger
from ledgermatch.sources.store import Snapshot, TableStore, Update
from ledgermatch.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger, start_updates

WINDOW_DAYS = 7

_STATUSES_TABLE = "payment_statuses"
_STATUS_FIELDS = (
    "payment_id",
    "invoice_id",
    "customer_id",
    STATUS,
    "amount_difference",
)

_RATES_TABLE = "exception_rates"
_COUNT_FIELDS = ("payment_count", "exception_count", "orphan_count")


def _classify(invoices: DataFrame, batch: DataFrame) -> DataFrame:
    return classify_payments(
        Ledger(prefilter_by_keys(invoices, batch, "invoice_id"), batch)
    )


def start_classifying(
    payments: DataFrame,
    invoices: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the status of each streamed payment to a stored table, exactly once."""

    def apply_batch(update: Update, batch: DataFrame) -> None:
        detail = with_difference(_classify(invoices, batch))
        update.append(_STATUSES_TABLE, detail.select(*_STATUS_FIELDS))

    return start_updates(payments, store, apply_batch, trigger)


def read_statuses(snapshot: Snapshot) -> DataFrame:
    """Return the payments classified so far."""
    return snapshot.read(
        _STATUSES_TABLE, StructType([DETAIL_SCHEMA[name] for name in _STATUS_FIELDS])
    )


def start_rate_monitor(
    payments: DataFrame,
    invoices: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain exception rates over sliding date windows. Backdated payments update past windows."""

    def apply_batch(update: Update, batch: DataFrame) -> None:
        previous_counts = read_rates(update.before).drop("exception_rate")
        window_counts = (
            previous_counts.unionByName(_counts_by_window(_classify(invoices, batch)))
            .groupBy("span_start", "payment_method")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_FIELDS))
        )
        rate = col("exception_count") / col("payment_count")
        update.replace(_RATES_TABLE, window_counts.withColumn("exception_rate", rate))

    return start_updates(payments, store, apply_batch, trigger)


def _counts_by_window(classified_payments: DataFrame) -> DataFrame:
    """Explode daily counts, rather than individual payments, into the windows containing each day."""
    daily_counts = classified_payments.groupBy("payment_date", "payment_method").agg(
        count("*").alias("payment_count"),
        count_if(is_exception()).alias("exception_count"),
        count_if(has_status(MISSING_INVOICE)).alias("orphan_count"),
    )
    window_starts = sequence(
        date_sub("payment_date", WINDOW_DAYS - 1), col("payment_date")
    )
    return daily_counts.select(
        explode(window_starts).alias("span_start"), "payment_method", *_COUNT_FIELDS
    )


def read_rates(snapshot: Snapshot) -> DataFrame:
    """Return the exception rate per payment method for each window that has payments."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_FIELDS)
    return snapshot.read(
        _RATES_TABLE,
        f"span_start date, payment_method string, {counts_ddl}, exception_rate double",
    )
