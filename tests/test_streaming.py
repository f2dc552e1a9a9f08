"""The streaming jobs between batches: late records, corrections, and stops at the worst moment."""

import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException

from ledgermatch import Ledger
from ledgermatch.functions.status import STATUS
from ledgermatch.jobs import merge, uploads
from ledgermatch.schemas import INVOICES, PAYMENTS
from ledgermatch.sources.store import Update
from ledgermatch.sources.tables import SCHEMAS
from ledgermatch.streaming import (
    feed_totals,
    overdue,
    payment_status,
    status_summary,
    two_sided,
    upload_intake,
)
from ledgermatch.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    start_updates,
    watch_folder,
)
from tests.support import (
    day,
    delete,
    create_change_feeds,
    invoice,
    create_ledger,
    collect_tuples,
    payment,
    make_upload_row,
    upsert,
    write_table,
    write_tables,
)

RAW_TABLES = ("raw_invoices", "raw_payments")
CHANGE_TABLES = ("invoice_changes", "payment_changes")


@pytest.fixture
def job(spark, tmp_path):
    """Return a factory for runners that write input files and run a streaming job to completion."""

    def create_runner(tables, start_query):
        file_counter = itertools.count()

        def ingest(*rows_per_table):
            for table, rows in zip(tables, rows_per_table):
                (tmp_path / table).mkdir(exist_ok=True)
                write_table(
                    tmp_path / table / f"{next(file_counter)}.parquet", table, rows
                )
            streams = (
                watch_folder(spark, tmp_path / table, SCHEMAS[table])
                for table in tables
            )
            start_query(*streams).awaitTermination()

        return ingest

    return create_runner


def test_micro_batches_enable_aqe_for_skew_handling(job, store):
    def record_aqe_setting(update, batch_df):
        update.properties["adaptive"] = batch_df.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )

    def start_query(stream):
        return start_updates(stream, store, record_aqe_setting, AVAILABLE_NOW_TRIGGER)

    job(["raw_payments"], start_query)([payment("1", "A")])

    assert store.snapshot().properties["adaptive"] == "true"


def test_two_sided_matches_are_emitted_on_time_and_corrected(job, store):
    ingest = job(
        RAW_TABLES, lambda *streams: two_sided.start_matching(Ledger(*streams), store)
    )

    def collect_matches(**options):
        matches_df = two_sided.read_matches(store.snapshot(), **options)
        return sorted(collect_tuples(matches_df, "invoice_id", STATUS))

    ingest([invoice("A"), invoice("B")], [payment("1", "C", paid=45)])
    assert collect_matches() == [("C", "missing_invoice")]

    ingest([invoice("D", issued=40)], [payment("2", "B", paid=46)])
    late_b = [("B", "missing_invoice"), ("B", "missing_payment")]
    assert collect_matches() == [
        ("A", "missing_payment"),
        *late_b,
        ("C", "missing_invoice"),
    ]

    ingest([invoice("C")], [payment("3", "A", "1.00", paid=45)])
    assert collect_matches() == [("A", "amount_mismatch"), *late_b, ("C", "matched")]
    assert collect_matches(streams_ended=True)[-1] == ("D", "missing_payment")


def test_alerts_are_raised_updated_and_retracted(job, store):
    ingest = job(
        RAW_TABLES, lambda *streams: overdue.start_alerts(Ledger(*streams), store)
    )

    def collect_shortfalls():
        return sorted(
            collect_tuples(
                overdue.read_alerts(store.snapshot()), "invoice_id", "shortfall"
            )
        )

    ingest([invoice(key) for key in "ABCD"], [payment("1", "D", paid=30)])
    assert collect_shortfalls() == []

    ingest([], [payment("2", "A", paid=31)])
    assert collect_shortfalls() == [("A", 100), ("B", 100), ("C", 100)]

    ingest(
        [], [payment("3", "B", "40.00"), payment("4", "C"), payment("5", "D", "-1.00")]
    )
    assert collect_shortfalls() == [("A", 100), ("B", 60), ("D", 1)]


def test_out_of_order_upsert_does_not_restore_deleted_record(job, store, tmp_path):
    merge.register_external_ledger(
        store, write_tables(tmp_path, raw_invoices=[invoice("A")])
    )
    ingest = job(
        CHANGE_TABLES,
        lambda *feeds: status_summary.start_summary(Ledger(*feeds), store),
    )

    def collect_status_counts():
        return collect_tuples(
            status_summary.read_summary(store.snapshot()), STATUS, "row_count"
        )

    ingest([delete(2, "A", at=5)], [upsert(1, payment("1", "A"), at=0)])
    assert collect_status_counts() == [("missing_invoice", 1)]

    ingest([upsert(3, invoice("A"), at=4)], [upsert(1, payment("1", "A"), at=0)])
    assert collect_status_counts() == [("missing_invoice", 1)]
    with pytest.raises(ValueError, match="streaming job"):
        merge.merge_changes(store, create_change_feeds(store.spark))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before-commit", "after-commit"]
)
def test_batch_is_applied_exactly_once_after_failure_around_commit(
    job, store, monkeypatch, published
):
    ingest = job(
        CHANGE_TABLES,
        lambda *feeds: feed_totals.start_feed_totals(Ledger(*feeds), store),
    )
    change = upsert(1, invoice("A"), at=0)
    original_commit = Update.commit

    def inject_failure(update):
        if published:
            original_commit(update)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Update, "commit", inject_failure)
        ingest([change], [])
    ingest([change, upsert(2, invoice("B"), at=1)], [])
    totals_df = feed_totals.read_feed_totals(store.snapshot())

    assert collect_tuples(totals_df, "delivered_rows", "upserts", "upsert_amount") == [
        (3, 2, 200)
    ]


def test_upload_waits_for_both_files_and_is_exported_once(
    job, store, monkeypatch, tmp_path
):
    ingest = job(
        ["upload_files"], lambda files: upload_intake.start_intake(files, store)
    )
    original_commit = Update.commit

    def collect_upload_states():
        states_df = upload_intake.read_upload_states(store.snapshot())
        return sorted(collect_tuples(states_df, "upload_id", "upload_state"))

    def commit_then_fail(update):
        original_commit(update)
        raise RuntimeError("stopped for the test")

    ingest(
        [
            make_upload_row(1, 1, INVOICES, [invoice("A")]),
            make_upload_row(2, 2, PAYMENTS, [["short"]]),
        ]
    )
    assert collect_upload_states() == [(1, "waiting"), (2, "waiting")]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Update, "commit", commit_then_fail)
        ingest(
            [make_upload_row(3, 1, PAYMENTS, []), make_upload_row(4, 2, INVOICES, [])]
        )
    ingest()
    uploads.download_exceptions(store, 1, tmp_path / "1.csv")
    failed_checks_df = store.snapshot().read(uploads.CHECKS).filter("verdict != 'ok'")

    assert collect_upload_states() == [(1, "reconciled"), (2, "rejected")]
    assert [line[:18] for line in (tmp_path / "1.csv").open()][1:] == [
        "missing_payment,A,"
    ]
    assert collect_tuples(failed_checks_df, "upload_id", "verdict") == [
        (2, "short_record")
    ]


def test_backdated_payment_updates_earlier_windows(spark, job, store):
    invoices = create_ledger(spark, [invoice("A")]).invoices
    ingest = job(
        ["raw_payments"],
        lambda stream: payment_status.start_rate_monitor(stream, invoices, store),
    )

    def collect_rates():
        rates_df = payment_status.read_rates(store.snapshot())
        return dict(collect_tuples(rates_df, "span_start", "exception_rate"))

    ingest([payment("1", "A", paid=16)])
    assert collect_rates() == {day(start): 0 for start in range(10, 17)}

    ingest([payment("2", "?", paid=10)])
    updated_rates = collect_rates()
    assert [updated_rates[day(start)] for start in (4, 9, 10, 11)] == [1, 1, 0.5, 0]


def test_running_query_ingests_file_with_old_modification_time(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    query = payment_status.start_classifying(
        watch_folder(spark, tmp_path / "inbox", PAYMENTS.schema),
        create_ledger(spark, [invoice("A")]).invoices,
        store,
        trigger={"processingTime": "100 milliseconds"},
    )
    try:
        for reference, mtime in {"A": 1_700_000_000, "B": 1_000_000_000}.items():
            write_table(
                tmp_path / reference, "raw_payments", [payment(reference, reference)]
            )
            os.utime(tmp_path / reference, (mtime, mtime))
            (tmp_path / reference).rename(tmp_path / "inbox" / reference)
            query.processAllAvailable()
    finally:
        query.stop()
    statuses_df = payment_status.read_statuses(store.snapshot())

    assert dict(collect_tuples(statuses_df, "payment_id", STATUS)) == {
        "A": "matched",
        "B": "missing_invoice",
    }
