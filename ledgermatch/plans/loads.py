"""Queries that load CSV files into stored tables, and export or generate those files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from ledgermatch.functions.money import TOTAL_TYPE
from ledgermatch.functions.status import REPORT_ORDER, STATUS
from ledgermatch.jobs import quarantine
from ledgermatch.jobs.extracts import (
    ExtractArchive,
    build_attempt_log,
    load_in_order,
    load_latest_extract,
    get_stored_extract_date,
)
from ledgermatch.jobs.ledger_files import LedgerFiles, generate_files, write_ledger
from ledgermatch.jobs.load import Load, load_files
from ledgermatch.jobs.report import read_exceptions, reconcile_files, run_report
from ledgermatch.operators.generator import LedgerSpec
from ledgermatch.operators.reconcile import (
    RESULTS_VIEW,
    create_results_view,
    to_invoice_side,
    to_payment_side,
)
from ledgermatch.operators.reports import list_records, status_summary
from ledgermatch.operators.validation import accepted_dates
from ledgermatch.schemas import INVOICES
from ledgermatch.session import map_concurrently
from ledgermatch.sources.scratch import scratch_path
from ledgermatch.sources.store import TableStore
from ledgermatch.sources.tables import (
    read_extracts,
    read_ledger,
    create_local_dataframe,
)


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extract in order as a full refresh, and return its control totals."""
    archive = ExtractArchive(read_extracts(spark, data_dir))
    attempts = load_in_order(
        TableStore.in_scratch(spark), archive.dates(), archive.files
    )
    return build_attempt_log(spark, attempts)


def extract_to_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job: load the latest valid extract, reconcile it and export exceptions."""
    archive = ExtractArchive(read_extracts(spark, data_dir))
    store = TableStore.in_scratch(spark)
    load_latest_extract(store, archive.dates(), archive.files)
    export_path = scratch_path(spark, "exceptions")
    run_report(store.snapshot().ledger(), export_path)
    return read_exceptions(spark, export_path)


def failed_load_keeps_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results view after each load attempt. A rejected load leaves it unchanged."""
    archive = ExtractArchive(read_extracts(spark, data_dir))
    store = TableStore.in_scratch(spark)
    create_results_view(store.snapshot().ledger())
    live_dates, views = {}, {}
    for attempt in load_in_order(store, archive.dates(), archive.files):
        live_dates[attempt.extract_date] = get_stored_extract_date(store)
        views[attempt.extract_date] = spark.table(RESULTS_VIEW)

    summaries = map_concurrently(
        spark, lambda view: status_summary(view).collect(), views.values()
    )
    rows = []
    for (extract_date, live_date), summary in zip(live_dates.items(), summaries):
        metrics = {row[STATUS]: (row.row_count, row.difference) for row in summary}
        rows += [
            (extract_date, status, live_date, *metrics.get(status, (0, 0)))
            for status in REPORT_ORDER
        ]
    columns = f"{STATUS} string, live_extract_date date, row_count bigint, difference {TOTAL_TYPE}"
    return create_local_dataframe(spark, rows, f"extract_date date, {columns}")


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that loads are atomic and idempotent, and return the final stored records.

    Starting from the previous valid extract, load the latest one three times: interrupted between
    its two table writes, restarted, and rerun. The tables must match a single successful load.
    """
    extracts = read_extracts(spark, data_dir)
    store = TableStore.in_scratch(spark)
    recent_files = map_concurrently(
        spark, ExtractArchive(extracts).files, accepted_dates(extracts)[-2:]
    )
    for previous_files in recent_files[:-1]:
        load_files(store, *previous_files)
    for latest_files in recent_files[-1:]:
        snapshot_before = store.snapshot()
        Load(store, *latest_files).stage_table(INVOICES)
        if store.snapshot() != snapshot_before:
            raise RuntimeError("Readers can see a load that was stopped")
        restart_totals = load_files(store, *latest_files)
        rerun_totals = load_files(store, *latest_files)
        if restart_totals.collect() != rerun_totals.collect():
            raise RuntimeError("Repeating the load changed its control totals")
    return list_records(store.snapshot().ledger())


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extract's valid records, quarantine the rest, and return counts by outcome."""
    extracts = read_extracts(spark, data_dir)
    snapshot = quarantine.load_with_quarantine(TableStore.in_scratch(spark), extracts)
    return quarantine.count_load_outcomes(snapshot)


def ledger_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both stored tables as CSV input files, and return the records read back from them."""
    files = write_ledger(
        read_ledger(spark, data_dir), output_dir or scratch_path(spark, "ledger")
    )
    return list_records(files.read(spark))


def generate_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate CSV files the size of the stored ledger, and join each invoice to its payment."""
    invoices, payments = _generate_at_full_size(spark, data_dir).read(spark)
    payment_side = to_payment_side(payments).withColumnRenamed(
        "invoice_id", "paid_invoice_id"
    )
    invoice_seq, payment_seq = (
        substring_index(key, "-", -1) for key in ("invoice_id", "payment_id")
    )
    return to_invoice_side(invoices).join(payment_side, invoice_seq == payment_seq)


def generate_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full-scale end-to-end check: generate, load, reconcile and report injected anomalies."""
    files = _generate_at_full_size(spark, data_dir)
    control_totals, report = reconcile_files(
        TableStore.in_scratch(spark),
        *files,
        export_path=scratch_path(spark, "exceptions"),
    )
    totals_agree = control_totals.first().totals_agree
    return report.summary.drop("status_rank").withColumn(
        "totals_agree", lit(totals_agree)
    )


def _generate_at_full_size(spark: SparkSession, data_dir: str) -> LedgerFiles:
    """Generate files matching the stored invoice count, with a 1% rate for each anomaly type."""
    count = read_ledger(spark, data_dir).invoices.count()
    spec = LedgerSpec(count=count, anomalies_per_type=count // 100)
    return generate_files(spark, scratch_path(spark, "generated"), spec)
