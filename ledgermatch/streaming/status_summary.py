"""Maintain the status summary incrementally from a stream of inserts, updates and deletes.

The large base tables are never rewritten. The store keeps a log of applied changes alongside them,
and each batch updates the summary using only the result rows affected by its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.jobs.merge import (
    SUMMARY_TABLE,
    validate_and_filter_changes,
    read_applied_changes,
)
from ledgermatch.operators.incremental import compute_result_delta
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.operators.reports import status_summary
from ledgermatch.schemas import Ledger
from ledgermatch.sources.store import Snapshot, TableStore, Update
from ledgermatch.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_ledger_updates,
)


def start_summary(
    feeds: Ledger, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Process both feeds on top of the ledger in ``store``, committing the summary after each batch."""
    return start_ledger_updates(feeds, store, _apply_batch, trigger)


def _apply_batch(update: Update, feeds: Ledger) -> None:
    new_changes = validate_and_filter_changes(update, feeds)
    delta = compute_result_delta(
        update.before.ledger(), new_changes, earlier=read_applied_changes(update.before)
    )
    update.replace(SUMMARY_TABLE, delta.apply_to_summary(read_summary(update.before)))


def read_summary(snapshot: Snapshot) -> DataFrame:
    """Return the last committed summary, or compute it from the initial ledger if there is none."""
    if SUMMARY_TABLE in snapshot.tables:
        return snapshot.read(SUMMARY_TABLE)
    return status_summary(reconcile(snapshot.ledger())).drop("status_rank")
