"""Tests for incremental, idempotent merges, stored results and exception register updates."""

from collections import Counter

from pyspark.sql.functions import col

from ledgermatch import reconcile
from ledgermatch.jobs import merge, register
from ledgermatch.operators.changes import find_unusable_changes, winning_changes
from ledgermatch.operators.incremental import compute_result_delta
from ledgermatch.operators.reports import list_records
from ledgermatch.plans.history_sql import MERGE_LEDGER_CHANGES
from ledgermatch.sources.scratch import shared_folder
from ledgermatch.sources.tables import read_changes
from tests.support import (
    as_if_large,
    to_multiset,
    day,
    delete,
    create_change_feeds,
    invoice,
    create_ledger,
    collect_tuples,
    payment,
    count_parquet_rows,
    run_sql,
    upsert,
)


def test_merge_is_order_independent_and_idempotent(spark, store, awkward_dir):
    feeds = read_changes(spark, awkward_dir)
    merge.register_external_ledger(store, awkward_dir)
    merge.store_results(store)
    merge.merge_changes(
        store, feeds.map(lambda _, feed: feed.filter(col("change_id") >= 500))
    )
    merge.merge_changes(
        store, feeds.map(lambda _, feed: feed.filter(col("change_id") < 600))
    )
    snapshot = merge.merge_changes(store, feeds)

    assert to_multiset(list_records(snapshot.ledger())) == to_multiset(
        run_sql(MERGE_LEDGER_CHANGES, awkward_dir)
    )
    assert to_multiset(snapshot.read(merge.RESULTS_TABLE)) == to_multiset(
        reconcile(snapshot.ledger())
    )
    assert snapshot.read(merge.RESULT_CHANGES_TABLE).isEmpty()
    for dataset, feed in feeds.sides():
        quarantined = to_multiset(snapshot.read(merge.quarantine_table(dataset)))
        assert quarantined and quarantined == to_multiset(
            find_unusable_changes(dataset, feed)
        )


def test_merging_one_change_writes_only_the_delta(spark, store, awkward_dir, tmp_path):
    merge.register_external_ledger(store, awkward_dir)
    before = merge.store_results(store)
    rows_before = count_parquet_rows(tmp_path)
    after = merge.merge_changes(
        store, create_change_feeds(spark, payments=[delete(1, "P-SOLE", at=0)])
    )

    assert count_parquet_rows(tmp_path) - rows_before == 4
    assert after.ledger().invoices.inputFiles() == before.ledger().invoices.inputFiles()
    assert after.ledger().payments.count() == before.ledger().payments.count() - 1
    assert to_multiset(after.read(merge.RESULTS_TABLE)) == to_multiset(
        reconcile(after.ledger())
    )


def test_new_payment_for_hot_key_invoice_produces_single_row_delta(spark):
    ledger = create_ledger(
        spark, [invoice("A")], [payment(str(i), "A", "1.00") for i in range(50)]
    )
    feeds = create_change_feeds(spark, payments=[upsert(1, payment("new", "A"), at=0)])
    delta = compute_result_delta(ledger, feeds.map(winning_changes))

    assert collect_tuples(delta.before) == []
    assert collect_tuples(delta.after, "payment_id") == [("new",)]


def test_register_ignores_duplicate_runs_and_reopens_recurring_exceptions(spark, store):
    unpaid_ledger = create_ledger(spark, [invoice("A")])
    paid_ledger = create_ledger(spark, [invoice("A")], [payment("1", "A")])
    runs = [
        (0, unpaid_ledger),
        (7, unpaid_ledger),
        (7, unpaid_ledger),
        (0, paid_ledger),
        (14, paid_ledger),
        (21, unpaid_ledger),
    ]
    for day_offset, ledger in runs:
        snapshot = register.record_run(store, day(day_offset), ledger)

    assert to_multiset(register.read_register(snapshot)) == Counter(
        [
            ("A", None, day(0), "missing_payment", 2, day(14)),
            ("A", None, day(21), "missing_payment", 1, None),
        ]
    )


@as_if_large()
def test_batch_does_not_materialize_unchanged_payments_of_hot_key_invoice(spark):
    payments = [
        payment("moved", "B"),
        *(payment(str(i), "A", "1.00") for i in range(500)),
    ]
    ledger = create_ledger(spark, [invoice("A"), invoice("B")], payments)
    previous_changes = create_change_feeds(
        spark, payments=[upsert(1, payment("moved", "A"), at=0)]
    )
    new_changes = [
        upsert(2, payment("to-A", "A"), at=1),
        upsert(3, payment("to-B", "B"), at=1),
    ]
    rows_before = count_parquet_rows(shared_folder(spark))
    delta = compute_result_delta(
        ledger, create_change_feeds(spark, payments=new_changes), previous_changes
    )

    assert count_parquet_rows(shared_folder(spark)) - rows_before < 10
    assert collect_tuples(delta.before, "invoice_id", "payment_id") == [("B", None)]
    assert sorted(collect_tuples(delta.after, "payment_id")) == [("to-A",), ("to-B",)]
