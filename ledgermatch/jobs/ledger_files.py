"""Write stored or generated ledgers as CSV inputs for the load job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from ledgermatch.jobs.load import read_inputs
from ledgermatch.operators.generator import LedgerSpec, generate_ledger
from ledgermatch.operators.validation import typed
from ledgermatch.schemas import DATASETS, Dataset, Ledger
from ledgermatch.session import map_concurrently
from ledgermatch.sources.csv_files import write_csv


class LedgerFiles(NamedTuple):
    """Paths to the invoice and payment CSV inputs."""

    invoices: str
    payments: str

    @classmethod
    def under(cls, base_dir: str) -> LedgerFiles:
        """Return the default paths under ``base_dir``."""
        return cls(f"{base_dir}/invoices.csv", f"{base_dir}/payments.csv")

    def path(self, dataset: Dataset) -> str:
        """Return the path for ``dataset``."""
        return getattr(self, dataset.name)

    def read(self, spark: SparkSession) -> Ledger:
        """Read both files and parse their fields into the storage types."""
        return read_inputs(spark, *self).map(typed)


def write_ledger(ledger: Ledger, output_dir: str) -> LedgerFiles:
    """Write both tables as CSV files that can be reloaded losslessly."""
    files = LedgerFiles.under(output_dir)
    map_concurrently(
        ledger.invoices.sparkSession,
        lambda dataset: write_csv(
            ledger.side(dataset), files.path(dataset), dataset.fields
        ),
        DATASETS,
    )
    return files


def generate_files(
    spark: SparkSession, output_dir: str, spec: LedgerSpec = LedgerSpec()
) -> LedgerFiles:
    """Write a synthetic ledger. The same spec produces the same records on any cluster."""
    return write_ledger(generate_ledger(spark, spec), output_dir)
