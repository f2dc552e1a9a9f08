"""Incrementally update stored tables and results from change data capture (CDC) feeds.

A merge writes only changed rows, as patches. Run ``TableStore.compact`` periodically to limit the
number of patches applied on read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgermatch.operators import changes
from ledgermatch.operators.incremental import (
    RESULT_KEY,
    ResultDelta,
    compute_result_delta,
)
from ledgermatch.operators.joins import prefilter_by_keys
from ledgermatch.operators.reconcile import create_results_view, reconcile
from ledgermatch.schemas import DATASETS, Dataset, Ledger
from ledgermatch.session import run_concurrently
from ledgermatch.sources.scratch import materialize_all, scratch_scope
from ledgermatch.sources.store import Snapshot, TableStore, Update
from ledgermatch.sources.tables import change_schema, table_path

RESULTS_TABLE = "reconciliation_results"
RESULT_CHANGES_TABLE = "result_changes"
SUMMARY_TABLE = "status_summary"


def applied_table(dataset: Dataset) -> str:
    """Return the table name of the applied change log, used to ignore stale, late changes."""
    return f"applied_{dataset.name}_changes"


def quarantine_table(dataset: Dataset) -> str:
    """Return the name of the quarantine table for a feed's invalid changes."""
    return f"unusable_{dataset.name}_changes"


# Tables derived from the stored ledger, which are invalidated when it is replaced.
DERIVED_TABLES = (
    RESULTS_TABLE,
    RESULT_CHANGES_TABLE,
    SUMMARY_TABLE,
    *map(applied_table, DATASETS),
)


def register_external_ledger(store: TableStore, data_dir: str) -> Snapshot:
    """Register the invoices and payments in ``data_dir``, unmodified, as the store's ledger."""
    txn = store.begin()
    txn.drop(*DERIVED_TABLES)
    for dataset in DATASETS:
        txn.adopt(dataset.table, table_path(data_dir, dataset.table), dataset.schema)
    return txn.commit()


def store_results(store: TableStore) -> Snapshot:
    """Store the full reconciliation results. Merges keep them up to date until the next load."""
    with store.begin() as txn:
        txn.replace(RESULTS_TABLE, reconcile(txn.before.ledger()))
        return txn.commit()


def merge_changes(store: TableStore, feeds: Ledger) -> Snapshot:
    """Merge both change feeds into the stored tables and commit them atomically.

    Replayed or stale changes are no-ops. Any stored results are updated in the same transaction,
    and the ``result_changes`` table lists the rows that changed.
    """
    with store.begin() as txn, scratch_scope(store.spark):
        if "batch_id" in txn.properties:
            raise ValueError(f"{store.root} is kept current by a streaming job")
        new_changes = validate_and_filter_changes(txn, feeds)
        tasks = [
            partial(_merge_table_changes, txn, *side) for side in new_changes.sides()
        ]
        if RESULTS_TABLE in txn.before.tables:
            tasks.append(partial(_update_results, txn, new_changes))
        run_concurrently(store.spark, *tasks)
        snapshot = txn.commit()
    create_results_view(snapshot.ledger(), sample=False)
    return snapshot


def _merge_table_changes(txn: Update, dataset: Dataset, news: DataFrame) -> None:
    if not news.isEmpty():
        deletes_df = news.filter("op = 'delete'")
        txn.patch(
            dataset.table,
            [dataset.key],
            deletes_df,
            changes.get_upserted_records(dataset, news),
        )


def _update_results(txn: Update, news: Ledger) -> None:
    delta = ResultDelta(
        *materialize_all(*compute_result_delta(txn.before.ledger(), news))
    )
    run_concurrently(
        txn.spark,
        lambda: txn.patch(RESULTS_TABLE, RESULT_KEY, delta.before, delta.after),
        lambda: txn.replace(RESULT_CHANGES_TABLE, delta.differences()),
    )


def read_applied_changes(snapshot: Snapshot) -> Ledger:
    """Read the applied change logs. The latest change for each key determines its state."""
    return Ledger.build(
        lambda dataset: snapshot.read(applied_table(dataset), change_schema(dataset))
    )


def validate_and_filter_changes(txn: Update, feeds: Ledger) -> Ledger:
    """Quarantine invalid changes; log and return new ones that are the latest for their key."""
    applied_changes = read_applied_changes(txn.before)

    def append_latest_changes(dataset: Dataset) -> DataFrame:
        feed_df = feeds.side(dataset)
        applied_df = prefilter_by_keys(
            applied_changes.side(dataset), feed_df, dataset.key
        ).withColumn("is_new", lit(False))
        combined_df = applied_df.unionByName(feed_df.withColumn("is_new", lit(True)))
        latest_df = changes.winning_changes(dataset, combined_df, on_tie=~col("is_new"))
        return txn.append(
            applied_table(dataset), latest_df.filter("is_new").drop("is_new")
        )

    def quarantine_invalid_changes(dataset: Dataset) -> DataFrame:
        invalid_df = changes.find_unusable_changes(dataset, feeds.side(dataset))
        quarantined_df = txn.before.read(
            quarantine_table(dataset), invalid_df.schema
        ).select("change_id")
        new_invalid_df = invalid_df.join(
            prefilter_by_keys(quarantined_df, invalid_df, "change_id"),
            "change_id",
            "left_anti",
        )
        return txn.append(quarantine_table(dataset), new_invalid_df)

    tasks = (
        partial(step, dataset)
        for step in (append_latest_changes, quarantine_invalid_changes)
        for dataset in DATASETS
    )
    invoices, payments, *_ = run_concurrently(txn.spark, *tasks)
    return Ledger(invoices, payments)
