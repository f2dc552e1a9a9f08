"""Maintain the exception register, which tracks the runs that opened and resolved each exception.

Each run overwrites the table of open entries. Resolved entries go to a separate, append-only table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ledgermatch.functions.status import STATUS, is_exception
from ledgermatch.jobs.report import attach
from ledgermatch.operators.ordered import with_row_number
from ledgermatch.operators.reconcile import RESULTS_VIEW, reconcile, with_difference
from ledgermatch.operators.reports import sort_for_report
from ledgermatch.operators.runs import REGISTER_SCHEMA, update_exception_register
from ledgermatch.schemas import DETAIL_FIELDS, Ledger
from ledgermatch.session import run_concurrently
from ledgermatch.sources.scratch import materialize, scratch_scope
from ledgermatch.sources.store import Snapshot, TableStore

OPEN_ENTRIES_TABLE = "exception_register"
RESOLVED_ENTRIES_TABLE = "resolved_exceptions"


def record_run(
    store: TableStore, run_date: dt.date, ledger: Ledger | None = None
) -> Snapshot:
    """Update the register for ``run_date``. A no-op unless it is after the last recorded run.

    Reconciles ``ledger`` if provided, otherwise the store's current ledger.
    """
    with store.begin() as txn, scratch_scope(store.spark):
        if run_date.isoformat() <= txn.properties.get("last_run", ""):
            return txn.before
        exceptions = reconcile(ledger or txn.before.ledger()).filter(is_exception())
        open_entries = txn.before.read(OPEN_ENTRIES_TABLE, REGISTER_SCHEMA)
        entries = materialize(
            update_exception_register(open_entries, exceptions, run_date)
        )
        run_concurrently(
            store.spark,
            lambda: txn.replace(
                OPEN_ENTRIES_TABLE, entries.filter("resolved_on IS NULL")
            ),
            lambda: txn.append(
                RESOLVED_ENTRIES_TABLE, entries.filter("resolved_on IS NOT NULL")
            ),
        )
        txn.properties["last_run"] = run_date.isoformat()
        return txn.commit()


def read_register(snapshot: Snapshot) -> DataFrame:
    """Return all register entries, both open and resolved."""
    resolved_entries = snapshot.read(RESOLVED_ENTRIES_TABLE, REGISTER_SCHEMA)
    return snapshot.read(OPEN_ENTRIES_TABLE, REGISTER_SCHEMA).union(resolved_entries)


def build_aging_report(spark: SparkSession, store_root: str) -> DataFrame:
    """Build the detail report for ``store_root`` with row numbers and each exception's age.

    ``opened_on`` and ``runs_open`` are null for matched rows, or if no run has been recorded.
    """
    snapshot = attach(spark, store_root, sample=True)
    join_key = struct("invoice_id", "payment_id", STATUS).alias("exception")
    ages = snapshot.read(OPEN_ENTRIES_TABLE, REGISTER_SCHEMA).select(
        join_key, "opened_on", "runs_open"
    )
    detail = with_difference(spark.table(RESULTS_VIEW)).select("*", join_key)
    report = detail.join(ages, "exception", "left").select(
        *DETAIL_FIELDS, "opened_on", "runs_open"
    )
    return with_row_number(sort_for_report(report), "report_row")
