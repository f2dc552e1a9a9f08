"""Reconcile invoices with payments on Apache Spark."""

from ledgermatch.errors import InputError, LoadRejected
from ledgermatch.jobs.ledger_files import generate_files
from ledgermatch.jobs.load import load_files
from ledgermatch.jobs.report import attach, reconcile_files, run_report
from ledgermatch.operators.generator import LedgerSpec
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.schemas import Ledger
from ledgermatch.session import build_session
from ledgermatch.sources.store import TableStore

__all__ = [
    "InputError",
    "Ledger",
    "LedgerSpec",
    "LoadRejected",
    "TableStore",
    "attach",
    "build_session",
    "generate_files",
    "load_files",
    "reconcile",
    "reconcile_files",
    "run_report",
]
