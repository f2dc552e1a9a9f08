"""Queries that track ledger and reconciliation changes across extracts and change feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.jobs import merge, register
from ledgermatch.jobs.extracts import ExtractArchive, load_in_order
from ledgermatch.jobs.load import create_tables
from ledgermatch.operators import changes, runs
from ledgermatch.operators.reports import list_records
from ledgermatch.operators.validation import accepted_dates
from ledgermatch.session import create_isolated_session
from ledgermatch.sources.store import TableStore
from ledgermatch.sources.tables import read_changes, read_extracts, read_ledger


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that each full refresh added, removed or changed."""
    extracts = read_extracts(spark, data_dir)
    return runs.diff_extracts(extracts, accepted_dates(extracts))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice status transitions between consecutive runs."""
    extracts = read_extracts(spark, data_dir)
    return runs.status_transitions(extracts, accepted_dates(extracts))


def exception_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the exception register from all accepted extracts."""
    extracts = read_extracts(spark, data_dir)
    store = TableStore.in_scratch(spark)
    for extract_date in accepted_dates(extracts):
        register.record_run(
            store, extract_date, runs.get_typed_extract(extracts, extract_date)
        )
    return register.read_register(store.snapshot())


def weekly_reconciliation_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and register the extracts in one store, then build the aging report in a new session."""
    archive = ExtractArchive(read_extracts(spark, data_dir))
    store = TableStore.in_scratch(spark)
    create_tables(store)
    for attempt in load_in_order(store, archive.dates(), archive.files):
        if attempt.accepted:
            register.record_run(store, attempt.extract_date)
    return register.build_aging_report(create_isolated_session(spark), store.root)


def merge_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feeds into stored copies of both tables, and return their records."""
    store = TableStore.in_scratch(spark)
    merge.register_external_ledger(store, data_dir)
    return list_records(
        merge.merge_changes(store, read_changes(spark, data_dir)).ledger()
    )


def incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored results from the change feeds, and return only the rows that changed."""
    store = TableStore.in_scratch(spark)
    merge.register_external_ledger(store, data_dir)
    merge.store_results(store)
    return merge.merge_changes(store, read_changes(spark, data_dir)).read(
        merge.RESULT_CHANGES_TABLE
    )


def invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of invoice versions and their validity intervals."""
    invoices = read_ledger(spark, data_dir).invoices
    feed = read_changes(spark, data_dir).invoices
    transaction = TableStore.in_scratch(spark).begin()
    transaction.replace("invoice_history", changes.invoice_history(invoices, feed))
    return transaction.commit().read("invoice_history")


def closed_period_adjustments(
    spark: SparkSession, data_dir: str, first_open_month: dt.date = dt.date(2026, 2, 1)
) -> DataFrame:
    """Compute the effect of the change feeds on the control totals of closed months."""
    ledger = read_ledger(spark, data_dir)
    feeds = read_changes(spark, data_dir)
    return changes.period_adjustments(ledger, feeds, first_open_month)
