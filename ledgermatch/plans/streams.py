"""The streaming jobs, backfilled from a data folder. Each query returns its job's final state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.jobs.merge import register_external_ledger
from ledgermatch.schemas import Ledger
from ledgermatch.sources.store import Snapshot, TableStore
from ledgermatch.sources.tables import read_table
from ledgermatch.streaming import (
    feed_totals,
    overdue,
    payment_status,
    status_summary,
    two_sided,
    upload_intake,
)
from ledgermatch.streaming.replay import replay

_RECORDS = ("raw_invoices", "raw_payments")
_CHANGES = ("invoice_changes", "payment_changes")


def _backfill(
    store: TableStore,
    data_dir: str,
    tables: tuple[str, str],
    start_job: Callable[[Ledger, TableStore], StreamingQuery],
) -> Snapshot:
    replay(
        store.spark,
        data_dir,
        tables,
        lambda *streams: start_job(Ledger(*streams), store),
    )
    return store.snapshot()


def _backfill_payments(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame, DataFrame, TableStore], StreamingQuery],
) -> Snapshot:
    invoices = read_table(spark, data_dir, "raw_invoices")
    store = TableStore.in_scratch(spark)
    replay(
        spark,
        data_dir,
        ["raw_payments"],
        lambda stream: start_job(stream, invoices, store),
    )
    return store.snapshot()


def stream_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming payment against the stored invoices, exactly once."""
    snapshot = _backfill_payments(spark, data_dir, payment_status.start_classifying)
    return payment_status.read_statuses(snapshot)


def stream_exception_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's exception rate over seven-day sliding windows."""
    snapshot = _backfill_payments(spark, data_dir, payment_status.start_rate_monitor)
    return payment_status.read_rates(snapshot)


def stream_two_sided_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the invoice and payment streams within 45 days after each invoice date."""
    snapshot = _backfill(
        TableStore.in_scratch(spark), data_dir, _RECORDS, two_sided.start_matching
    )
    return two_sided.read_matches(snapshot, streams_ended=True)


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each invoice that was not paid in full by its due date."""
    snapshot = _backfill(
        TableStore.in_scratch(spark), data_dir, _RECORDS, overdue.start_alerts
    )
    return overdue.read_alerts(snapshot)


def stream_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the status summary as records are inserted, updated and deleted."""
    store = TableStore.in_scratch(spark)
    register_external_ledger(store, data_dir)
    snapshot = _backfill(store, data_dir, _CHANGES, status_summary.start_summary)
    return status_summary.read_summary(snapshot)


def stream_feed_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals for both change feeds, tracking redelivered, invalid and late rows."""
    store = TableStore.in_scratch(spark)
    snapshot = _backfill(store, data_dir, _CHANGES, feed_totals.start_feed_totals)
    return feed_totals.read_feed_totals(snapshot)


def stream_upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and reconcile each upload once, as soon as both of its files have arrived."""
    store = TableStore.in_scratch(spark)

    def start_job(files: DataFrame) -> StreamingQuery:
        return upload_intake.start_intake(files, store)

    replay(spark, data_dir, ["upload_files"], start_job)
    return upload_intake.read_upload_states(store.snapshot())
