"""The command line: generate, load and report, look after a store, or run a ready-made query."""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.jobs.ledger_files import LedgerFiles, generate_files
from ledgermatch.jobs.load import load_files
from ledgermatch.jobs.register import build_aging_report, record_run
from ledgermatch.jobs.report import Report, attach, reconcile_files, run_report
from ledgermatch.jobs.uploads import download_exceptions, run_uploads
from ledgermatch.operators.generator import LedgerSpec
from ledgermatch.plans.catalog import all_queries
from ledgermatch.session import build_session
from ledgermatch.sources.csv_files import write_csv
from ledgermatch.sources.scratch import scratch_scope
from ledgermatch.sources.store import TableStore
from ledgermatch.sources.tables import read_table

_DEFAULT_DATA_DIR = "data"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Faulty input or arguments are explained in a line, with exit status 1."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        with scratch_scope(spark):
            options.command(spark, options)
    except (ValueError, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write invoice and payment CSV files with a known number of anomalies."""
    spec = LedgerSpec(options.count, options.seed, options.anomalies_per_type)
    for path in generate_files(spark, options.output_dir, spec):
        print(f"{path}: {spec.count} records")


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace both stored tables with two CSV inputs, and show the control totals."""
    store = TableStore(spark, options.store)
    _show("Control totals", load_files(store, options.invoices, options.payments))


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile the stored tables, and optionally export the exceptions."""
    _show_report(
        run_report(attach(spark, options.store).ledger(), options.output),
        options.output,
    )


def register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enter the stored tables' exceptions in the register, as the run of a day."""
    attach(spark, options.store)
    record_run(TableStore(spark, options.store), options.day)


def detail(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or export every result row of the stored tables, with each exception's age."""
    rows = build_aging_report(spark, options.store)
    if options.output:
        write_csv(rows, options.output, rows.columns)
    else:
        _show("Detail", rows)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write merged changes into the stored tables, and list the folders no longer in use."""
    store = TableStore(spark, options.store)
    store.compact()
    print(*store.superseded_folders(), sep="\n")


def uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate, load and reconcile a table of uploaded files, and show each upload's figures."""
    files = read_table(spark, options.data_dir, "upload_files")
    _show("Uploads", run_uploads(TableStore(spark, options.store), files).review())


def download(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy one upload's exceptions into a CSV file."""
    download_exceptions(
        TableStore(spark, options.store), options.upload_id, options.file
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load two CSV inputs and reconcile them, with every review figure."""
    control_totals, outcome = reconcile_files(
        TableStore(spark, options.store),
        options.invoices,
        options.payments,
        options.output,
    )
    _show("Control totals", control_totals)
    _show("Headline counts", outcome.headline_counts)
    _show("Status counts", outcome.status_counts)
    _show_report(outcome, options.output)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a store, or over a folder of Parquet tables."""
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(options.name, result)


def _show_report(outcome: Report, export_path: str | None) -> None:
    _show("Summary by status", outcome.summary)
    if export_path:
        print(f"{export_path}: {outcome.exported_rows} exceptions")


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgermatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    on_store = [load, report, run, register, detail, compact, uploads, download]
    for command in (generate, *on_store, query):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        commands[command].set_defaults(command=command)

    def option(users: list, flag: str, default: object, purpose: str) -> None:
        kind = str if default is None else type(default)
        explanation = purpose if default is None else f"{purpose} [{default}]"
        for user in users:
            commands[user].add_argument(
                flag, type=kind, default=default, help=explanation
            )

    spec = LedgerSpec()
    files = LedgerFiles.under(_DEFAULT_DATA_DIR)
    option([generate], "--count", spec.count, "number of invoices, and of payments")
    option([generate], "--seed", spec.seed, "equal seeds give equal records")
    option(
        [generate],
        "--anomalies-per-type",
        spec.anomalies_per_type,
        "payments spoiled each way",
    )
    option([generate], "--output-dir", _DEFAULT_DATA_DIR, "folder for both outputs")
    option(
        [load, run], "--invoices", files.invoices, "CSV file, or folder of part files"
    )
    option(
        [load, run], "--payments", files.payments, "CSV file, or folder of part files"
    )
    option(on_store, "--store", f"{_DEFAULT_DATA_DIR}/store", "folder of stored tables")
    option([report, run], "--output", None, "folder for the exceptions as CSV")
    option([detail], "--output", None, "folder for the detail as CSV")
    option([query], "--output", None, "new folder for the whole result as Parquet")
    names = sorted(all_queries())
    commands[query].add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    commands[query].add_argument(
        "data_dir", help="a store, or a folder of <table>.parquet"
    )
    commands[uploads].add_argument(
        "data_dir", help="folder that holds upload_files.parquet"
    )
    commands[register].add_argument(
        "day", type=dt.date.fromisoformat, help="YYYY-MM-DD"
    )
    commands[download].add_argument("upload_id", type=int)
    commands[download].add_argument("file", help="new CSV file")
    return parser
